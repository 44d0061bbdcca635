"""Detect and redact personal data (PII) using only built-in Spark functions.

Regular expressions find candidate spans, validators such as Luhn and mod 97 confirm them, and context words raise or
lower their score. Each row is processed independently, so there is no shuffle and streaming DataFrames are supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.llm.expressions import array_sum, find_all, let
from mendwatch.llm.frames import read_table, text_or_empty
from mendwatch.llm.spans import (
    count_spans,
    prefilter_text,
    format_spans,
    find_match_spans,
    prefix_max_end,
    redact_spans,
    sort_spans,
)

MIN_SCORE = 0.5
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.25
# Check letters for Spanish identity numbers (DNI), indexed by remainder.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
# Countries whose IBANs end in a full group of four, by length. Only the length rules out a trailing "BIC" or "2024".
IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
FULL_IBAN = "|".join(
    rf"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}"
    for size, codes in IBAN_COUNTRIES.items()
)


def _count_digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]+", ""))


def passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        number = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(number > 9, number - 9).otherwise(number)

    return (
        array_sum(F.transform(F.reverse(find_all(value, "[0-9]")), weight_digit)) % 10
        == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN: move the first four characters to the end, map A-Z to 10-35, and check that mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return F.aggregate(find_all(rotated, "[A-Z0-9]"), F.lit(0), update_remainder) == 1


def _is_card(value: Column) -> Column:
    return _count_digits(value).between(13, 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return _count_digits(value).between(9, 15)


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        find_all(value, "[0-9]+"),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_ipv6(value: Column) -> Column:
    group_count, double_colon_count = (
        F.regexp_count(value, F.lit(pattern)) for pattern in ("[^:]+", "(?=::)")
    )
    return ((double_colon_count == 0) & (group_count == 8)) | (
        (double_colon_count == 1) & group_count.between(3, 7)
    )


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


def _is_dni(value: Column) -> Column:
    return value.endswith(
        F.substring(F.lit(DNI_LETTERS), F.left(value, F.lit(8)).cast("int") % 23 + 1, 1)
    )


@dataclass(frozen=True)
class Recogniser:
    """A detection rule for one kind of PII.

    A match of `pattern` that passes the `confirm` validator gets the base `score`. `supporting` and `doubting` are
    regex alternations of context words that raise and lower the score, respectively. `needs` is a character class used
    for prefiltering: every match must contain one of its characters.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    supporting: str = ""
    doubting: str = ""
    needs: str = "0-9"


EMAIL_CONTEXT_WORDS = "email|e-mail|mail|contact|courriel|kontakt|correo"
CARD_CONTEXT_WORDS = (
    "card|credit|debit|visa|mastercard|amex|carte|karte|kreditkarte|tarjeta"
)
PHONE_CONTEXT_WORDS = "phone|telephone|tel|mobile|cell|call|fax|téléphone|portable|telefon|handy|teléfono|móvil"
IP_CONTEXT_WORDS = "ip|ipv4|ipv6|address|host|client|login|adresse|dirección"
SERIAL_CONTEXT_WORDS = (
    "order|invoice|serial|isbn|sku|tracking|part|version|release|build"
)

# Possessive quantifiers and lookbehinds avoid quadratic time and stack overflows on long runs without changing matches.
BASIC_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting=EMAIL_CONTEXT_WORDS,
        needs="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.8,
        _is_ipv4,
        IP_CONTEXT_WORDS,
        SERIAL_CONTEXT_WORDS,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.85,
        _is_card,
        CARD_CONTEXT_WORDS,
        SERIAL_CONTEXT_WORDS,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.8,
        _is_phone,
        PHONE_CONTEXT_WORDS,
        SERIAL_CONTEXT_WORDS,
    ),
)
RECOGNISERS = (
    *BASIC_RECOGNISERS,
    Recogniser(
        "iban",
        r"(?=[A-Z]{2}[0-9]{2})\b(?:"
        + FULL_IBAN
        + r"|.{4}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        0.9,
        passes_mod_97,
        "iban|account|bank|compte|konto|cuenta",
    ),
    # A card number adjacent to another number, which the basic pattern would match as one long number.
    Recogniser(
        "adjoined_card",
        r"(?<![0-9])[2-6][0-9]{3}(?:[0-9]{9,15}|([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))(?![0-9])",
        0.6,
        passes_luhn,
        CARD_CONTEXT_WORDS,
        SERIAL_CONTEXT_WORDS,
    ),
    Recogniser(
        "area_phone",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.6,
        None,
        PHONE_CONTEXT_WORDS,
        SERIAL_CONTEXT_WORDS,
    ),
    Recogniser(
        "local_phone",
        r"(?<![0-9])[0-9](?:[ ./-]?[0-9])++",
        0.25,
        _is_phone,
        PHONE_CONTEXT_WORDS,
        SERIAL_CONTEXT_WORDS,
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.5,
        _is_ssn,
        "ssn|social security|taxpayer",
        SERIAL_CONTEXT_WORDS,
    ),
    Recogniser(
        "dni",
        r"(?<![0-9A-Za-z])[0-9]{8}-?[A-Z]\b",
        0.55,
        _is_dni,
        "dni|nif|documento",
        SERIAL_CONTEXT_WORDS,
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        0.6,
        _is_ipv6,
        IP_CONTEXT_WORDS,
        needs=":",
    ),
    Recogniser(
        "birth_date",
        r"(?<![0-9])(?:[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])\b",
        0.2,
        supporting="born|birth|birthday|dob|né|née|naissance|geboren|geburtsdatum|nacido|nacida|nacimiento",
    ),
    # An email address obfuscated against scrapers with [at] or (at), and often [dot].
    Recogniser(
        "spelt_email",
        r"(?<![\w.%+-])[\w.%+-]++ ?[\[(](?i:at)[\])] ?[\w-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[\w-]++)++",
        0.6,
        supporting=EMAIL_CONTEXT_WORDS,
        needs=r"\[(",
    ),
)


def _apply_recogniser(text: Column, recogniser: Recogniser) -> Column:
    def score_match(match: Column) -> Column:
        score = F.lit(recogniser.score)
        for words, adjustment in (
            (recogniser.supporting, CONTEXT_BOOST),
            (recogniser.doubting, -CONTEXT_PENALTY),
        ):
            if words:
                score += (
                    match["context"].rlike(rf"(?iU)\b(?:{words})\b").cast("int")
                    * adjustment
                )
        return F.struct(
            F.lit(recogniser.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.round(F.least(score, F.lit(1.0)), 2).alias("score"),
        )

    candidates = find_match_spans(
        prefilter_text(text, recogniser.needs), recogniser.pattern
    )
    if recogniser.confirm:
        candidates = F.filter(
            candidates, lambda match: recogniser.confirm(match["value"])
        )
    return F.transform(candidates, score_match)


def detect_pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the (kind, start, end, score) of each PII span in a text, sorted by start and then longest first.

    Spans from the basic recognisers meet the default `min_score` in any context and may overlap. Any other span is
    dropped if it is contained in an earlier one.
    """
    basic_kinds = [recogniser.kind for recogniser in BASIC_RECOGNISERS]

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            prefix_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: span["kind"].isin(basic_kinds)
                | (span["end"] > max_ends[i]),
            ),
        )

    def find_spans(prefiltered_text: Column) -> Column:
        scored_spans = F.concat(
            *(
                _apply_recogniser(prefiltered_text, recogniser)
                for recogniser in recognisers
            )
        )
        accepted_spans = F.filter(scored_spans, lambda span: span["score"] >= min_score)
        return let(
            sort_spans(accepted_spans, lambda span: [span["start"], -span["end"]]),
            drop_nested_spans,
        )

    prefilter_chars = "".join(
        dict.fromkeys(recogniser.needs for recogniser in recognisers)
    )
    return let(prefilter_text(text, prefilter_chars), find_spans)


@cache
def _build_spans_expr(recognisers: tuple[Recogniser, ...], min_score: float) -> Column:
    """Build the PII detection expression. Cached because an expression this large takes seconds to build."""
    return detect_pii_spans(text_or_empty(), recognisers, min_score)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `spans` to every row, including duplicates. Null or empty text has no spans; long texts are not truncated."""
    return docs.withColumn("spans", _build_spans_expr(tuple(recognisers), min_score))


def redact_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, and update `n_chars` if the column exists.

    All rows and columns are preserved. Null text stays null, and text without PII is unchanged.
    """
    text = F.col("text").cast("string")
    redacted_df = docs.withColumn(
        "text", redact_spans(text, _build_spans_expr(tuple(recognisers), min_score))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast("long"), F.col("n_chars").try_cast("long")),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the basic PII spans, plus all spans sorted by kind and start."""
    kinds = F.lit([recogniser.kind for recogniser in RECOGNISERS])
    basic_kinds = [recogniser.kind for recogniser in BASIC_RECOGNISERS]
    sorted_spans = sort_spans(
        F.col("spans"), lambda span: [F.array_position(kinds, span["kind"])]
    )
    spans_df = find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", sorted_spans.alias("spans")
    )
    spans = F.col("spans")
    return spans_df.select(
        "doc_id",
        *(count_spans(spans, kind).alias(f"n_{kind}") for kind in basic_kinds),
        F.sha2(
            format_spans(F.filter(spans, lambda span: span["kind"].isin(basic_kinds))),
            256,
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        F.array_max(spans["score"]).alias("top_score"),
    )
