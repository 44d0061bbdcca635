"""Detect licences by the digest of their normalized text, using only built-in Spark functions.

Normalization follows the SPDX matching guidelines: case, whitespace, punctuation, list numbers, copyright lines and
spelling variants are ignored. The full text is looked up, as is each complete paragraph and line, since a notice is
usually one of those. Matching is exact, so a passage that only mentions a licence or changes a word does not match.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.llm.expressions import let
from mendwatch.llm.frames import read_table, row_identity, text_or_empty
from mendwatch.llm.licence_texts import (
    TERMS,
    LicenceTemplate,
    generate_licence_templates,
)
from mendwatch.operators.joins import broadcast_if_small

GRANT_VERB_PATTERN = "(?:licen[cs]ed|released|distributed|published|available)"
LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
DATED_COPYRIGHT_PATTERN = (
    LINE_PREFIX_PATTERN
    + r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[\[<]y)|©|\(c\)[ \t]*+[0-9]{4})"
)
# A copyright statement with no symbol or year must start a paragraph, since licence text may wrap before "copyright".
UNDATED_COPYRIGHT_PATTERN = (
    r"(?<![\p{L}\p{N}].{0,8}\n)"
    + LINE_PREFIX_PATTERN
    + r"copyright[ \t:]++(?!(?:notice|holder|owner|law|licen[cs]e|and|is)s?\b)"
)
ITEM_NUMBER_PATTERN = (
    LINE_PREFIX_PATTERN + r"\(?(?:[0-9]{1,2}|[a-h]|i{1,3})[.)](?=[ \t])"
)
# Matches at the start of a line: a copyright statement, up to any notice that follows it, or a list item number.
IGNORED_TEXT_PATTERN = rf"(?md)^(?:(?:{DATED_COPYRIGHT_PATTERN}|{UNDATED_COPYRIGHT_PATTERN}).*?(?={GRANT_VERB_PATTERN} under|all rights reserved|$)|{ITEM_NUMBER_PATTERN})"
# Equivalent notice prefixes and spellings, as they appear after whitespace and punctuation are removed.
NOTICE_PREFIX_PATTERN = (
    "^(?:this(?:work|file|code|software|project|program|library|document|text|page|content)is)?"
    f"{GRANT_VERB_PATTERN}under(?:thetermsof)?(?:the|a(?=creative))?"
)
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
ALL_RIGHTS_RESERVED = "allrightsreserved"


def _normalize_lines(text: Column) -> Column:
    """Normalize text to lowercase letters, digits and line breaks."""
    cleaned = F.replace(
        F.regexp_replace(F.lower(text), IGNORED_TEXT_PATTERN, ""),
        F.lit("&"),
        F.lit("and"),
    )
    return F.regexp_replace(F.replace(cleaned, F.lit(" ")), r"[^\p{L}\p{N}\n]+", "")


def _digest(lines: Column) -> Column:
    """Hash the canonical text. "All rights reserved" is dropped as copyright boilerplate unless it stands alone."""
    text = F.replace(lines, F.lit("\n"))
    for variant, canonical in SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))

    def normalize_notice(notice: Column) -> Column:
        stripped = F.when(notice == ALL_RIGHTS_RESERVED, notice).otherwise(
            F.replace(notice, F.lit(ALL_RIGHTS_RESERVED))
        )
        return F.when(
            notice.contains("under"),
            F.regexp_replace(stripped, NOTICE_PREFIX_PATTERN, "licensedunder"),
        ).otherwise(stripped)

    return F.sha2(let(text, normalize_notice), 256)


def _extract_passages(text: Column) -> Column:
    """Extract (extent, lines) for the full text and for each distinct paragraph and line that differs from it."""

    def split_passages(full_text: Column) -> Column:
        def with_extent(extent: str, parts: Column) -> Column:
            return F.transform(
                parts,
                lambda part: F.struct(
                    F.lit(extent).alias("extent"), part.alias("lines")
                ),
            )

        paragraphs = F.filter(
            F.split(full_text, "\n\n+"),
            lambda part: part.contains("\n") & (part != full_text),
        )
        lines = F.filter(
            F.split(full_text, "\n"), lambda part: (part != "") & (part != full_text)
        )
        return F.concat(
            with_extent("text", F.array(full_text)),
            with_extent("paragraph", F.array_distinct(paragraphs)),
            with_extent("line", F.array_distinct(lines)),
        )

    return let(F.btrim(_normalize_lines(text), F.lit("\n")), split_passages)


def _compute_template_digests(
    spark: SparkSession, templates: Iterable[LicenceTemplate]
) -> DataFrame:
    """Compute template digests with the same expressions used for documents."""
    records = [template._asdict() for template in templates]
    if unknown_terms := {record["terms"] for record in records} - set(TERMS):
        raise ValueError(f"terms must be among {TERMS}, not {sorted(unknown_terms)}")
    parsed = F.from_json(
        F.lit(json.dumps(records)),
        "array<struct<licence: string, terms: string, text: string>>",
    )
    templates_df = spark.range(1, numPartitions=1).select(F.inline(parsed))
    digests = templates_df.select(
        _digest(_normalize_lines(F.col("text"))).alias("digest"), "licence", "terms"
    )
    return broadcast_if_small(digests.distinct(), len(records))


def scan_licences(
    docs: DataFrame, templates: Iterable[LicenceTemplate] | None = None
) -> DataFrame:
    """Detect licences and return one row per input row, including duplicates, with the following columns.

    doc_id, and the `digest` of the full normalized text, which can be used to count and add unknown licences.
    licences: the sorted identifiers of all licences found. `evidence` adds whether a text, paragraph or line matched.
    terms: the strictest of their TERMS, or null if no licence matched.

    Null text is treated as empty and has no licence. Long text is never truncated. Rows with null or duplicate IDs
    each get the result for their own text, and other columns are ignored. `templates` defaults to
    `generate_licence_templates()`.
    """
    template_digests = _compute_template_digests(
        docs.sparkSession,
        generate_licence_templates() if templates is None else templates,
    )
    texts = docs.select(row_identity().alias("document"), "text")
    passages = texts.select("document", F.inline(_extract_passages(text_or_empty())))
    passage_digests = passages.select(
        "document", "extent", _digest(F.col("lines")).alias("digest")
    )
    is_full_text = F.col("extent") == "text"
    is_match = F.col("licence").isNotNull()
    doc_licences = (
        passage_digests.join(template_digests, "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy("document")
        .agg(
            F.count_if(is_full_text).cast("int").alias("rows"),
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.sort_array(
                F.collect_set(F.when(is_match, F.struct("licence", "extent")))
            ).alias("evidence"),
            F.max_by(
                "terms", F.array_position(F.lit(list(TERMS)), F.col("terms"))
            ).alias("terms"),
        )
    )
    return doc_licences.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))
    ).select(
        "document.doc_id",
        "digest",
        F.array_distinct("evidence.licence").alias("licences"),
        "evidence",
        "terms",
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, their strictest terms, and whether its full text is a licence."""
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        "terms",
        F.array_contains("evidence.extent", "text").alias("is_licence_text"),
        "digest",
    )
