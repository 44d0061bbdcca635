"""Filter out documents that deviate from their language's reference distributions, using only built-in functions.

Each document's character class and common word histograms are compared with the reference by Jensen-Shannon distance.
The first detects tables, all-caps text and symbol noise; the second detects keyword lists and looping generated text.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendwatch.llm.expressions import array_sum, let, split_words
from mendwatch.llm.frames import look_up, read_table, text_or_empty
from mendwatch.operators.joins import prepare_lookup
from mendwatch.storage import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"
# In order: lowercase or caseless letters and whitespace, uppercase letters, digits and sentence punctuation. Spaces are
# split out of the first class into their own bin, and a final bin holds all remaining characters.
CHARACTER_CLASSES = (
    r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}\p{Z}]+",
    r"\p{L}+",
    r"""[\p{N}.,;:?'"()\-’“”«»¿、。，]+""",
)
CLASS_BINS = len(CHARACTER_CLASSES) + 2
# The most frequent words per language. For unlisted languages they are learned from the corpus.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem",
    "en": "the of and to a in is that it for was on with as be by",
    "es": "de la que el en y a los del se las por un para con no",
    "fr": "de la le et les des en un du une que est pour qui dans par",
    "it": "di e il la che in a per un del è non una i con le",
    "nl": "de van een en het in is dat op te zijn voor met die niet aan",
    "pt": "de a o que e do da em um para com não uma os no se",
}
NUM_LEARNT_WORDS = 16
# Minimum number of documents with at least MIN_WORDS words needed to fit a reference for a language.
MIN_REFERENCE_DOCUMENTS = 10


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum distance for each histogram, and the minimum text length at which each check applies."""

    class_distance: float = 0.18
    word_distance: float = 0.3
    min_characters: int = 200
    min_words: int = 100


def _class_counts(text: Column) -> Column:
    """Count characters per class. Classes are stripped in sequence, so only the first regex scans the full text."""

    def count_classes(
        remaining: Column, patterns: tuple[str, ...], already_counted: Column
    ) -> Column:
        if not patterns:
            return F.array(F.length(remaining))
        return let(
            F.regexp_replace(remaining, patterns[0], ""),
            lambda stripped: F.array_prepend(
                count_classes(stripped, patterns[1:], F.lit(0)),
                F.length(remaining) - F.length(stripped) - already_counted,
            ),
        )

    space_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return let(
        space_count,
        lambda num_spaces: F.array_prepend(
            count_classes(text, CHARACTER_CLASSES, num_spaces), num_spaces
        ),
    )


def _word_counts(words: Column, common_words: Column) -> Column:
    """Return the exact-match count of each common word, followed by the count of all other words."""

    def build_histogram(vocabulary: Column, matches: Column) -> Column:
        counts = F.transform(
            vocabulary,
            lambda word: F.size(matches) - F.size(F.array_remove(matches, word)),
        )
        return F.concat(counts, F.array(F.size(words) - F.size(matches)))

    def count_matches(vocabulary: Column) -> Column:
        return let(
            F.filter(words, lambda word: F.array_contains(vocabulary, word)),
            lambda matches: build_histogram(vocabulary, matches),
        )

    return let(F.array_distinct(common_words), count_matches)


def _normalize_counts(counts: Column) -> Column:
    def divide_by_total(bins: Column) -> Column:
        return let(
            F.greatest(array_sum(bins), F.lit(1e-9)),
            lambda total: F.transform(bins, lambda n: n / total),
        )

    return let(counts, divide_by_total)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance between two probability arrays: 0 if they are equal, 1 if their supports are disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    return F.sqrt(
        F.abs(
            array_sum(
                F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
            )
        )
        / 2
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicate trigrams adjacent. A fast first pass sorts longs that pack each trigram's hash (high bits)
    and position (low bits). The few remaining candidates are then sorted and compared by their actual words.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def find_candidate_positions(packed_keys: Column) -> Column:
        def has_duplicate_hash(key: Column, index: Column) -> Column:
            return F.shiftright(key, 32).isin(
                *(
                    F.shiftright(F.get(packed_keys, index + offset), 32)
                    for offset in (-1, 1)
                )
            )

        return F.transform(
            F.filter(packed_keys, has_duplicate_hash),
            lambda key: key.bitwiseAND(2**32 - 1).cast("int"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["words"].isin(
                *(F.get(trigrams, index + offset)["words"] for offset in (-1, 1))
            )

        positions = F.transform(
            F.filter(trigrams, is_duplicate)["at"],
            lambda pos: F.array(pos, pos + 1, pos + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def to_trigram_struct(pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("words"), pos.alias("at")
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    packed_keys = F.sort_array(
        F.transform(
            starts,
            lambda pos: F.shiftleft(F.hash(*trigram_at(pos)).cast("long"), 32) + pos,
        )
    )
    return F.when(
        F.size(words) > 3,
        let(
            F.sort_array(
                F.transform(
                    let(packed_keys, find_candidate_positions), to_trigram_struct
                )
            ),
            count_covered_words,
        ),
    ).otherwise(0)


def _basic_text_stats(text: Column, words: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(*(value.cast("long").alias(name) for name, value in counts.items()))


def _learn_common_words(texts: DataFrame) -> DataFrame:
    """Return each language's top words by document frequency. Spark applies the limit per task before ranking."""
    doc_words = texts.select(
        "lang", F.explode(F.array_distinct(split_words(text_or_empty()))).alias("word")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        doc_words.groupBy("lang", "word")
        .count()
        .withColumn("place", rank)
        .filter(F.col("place") <= NUM_LEARNT_WORDS)
    )
    return top_words.groupBy("lang").agg(F.sort_array(F.collect_list("word")))


def fit_references(
    docs: DataFrame, common_words: Mapping[str, str] = COMMON_WORDS
) -> DataFrame:
    """Fit a `reference` per `lang`, including null: its common words and its word and character class distributions.

    Uses all documents with at least MIN_WORDS words. Proportions are medians, so a reference is robust to low-quality
    and duplicate documents as long as they make up less than half of that language's documents.
    """
    text, lang = text_or_empty(), F.col("lang")
    texts = docs.select(lang.cast("string").alias("lang"), "text")
    unlisted_lang_texts = texts.filter(lang.isNull() | ~lang.isin(list(common_words)))
    texts, learned_words_col = look_up(
        texts,
        lang,
        prepare_lookup(materialize(_learn_common_words(unlisted_lang_texts), "words")),
    )
    vocabulary = F.col(learned_words_col)
    for language, words in common_words.items():
        vocabulary = F.when(lang == language, F.split(F.lit(words), " ")).otherwise(
            vocabulary
        )

    def build_profile(words: Column) -> Column:
        distributions = _normalize_counts(_class_counts(text)).alias(
            "classes"
        ), _normalize_counts(_word_counts(words, vocabulary)).alias("words")
        return F.when(
            F.size(words) >= MIN_WORDS,
            F.array(F.struct(vocabulary.alias("common"), *distributions)),
        )

    def median_distribution(name: str, num_bins: int) -> Column:
        # The exact median keeps a count per distinct value, so round first to reduce cardinality.
        medians_sql = ", ".join(
            f"median(rint(1e4 * get({name}, {index})))" for index in range(num_bins)
        )
        return _normalize_counts(F.expr(f"array_compact(array({medians_sql}))")).alias(
            name
        )

    word_bins = 1 + max(
        [NUM_LEARNT_WORDS, *(len(words.split()) for words in common_words.values())]
    )
    reference = F.struct(
        "common",
        median_distribution("classes", CLASS_BINS),
        median_distribution("words", word_bins),
    )
    profiles = texts.select("lang", F.inline(let(split_words(text), build_profile)))
    references = profiles.groupBy("lang", "common").agg(
        reference.alias("reference"), F.count("*").alias("documents")
    )
    valid_references = references.filter(F.col("documents") >= MIN_REFERENCE_DOCUMENTS)
    return materialize(valid_references.select("lang", "reference"), "references")


def _divergence(
    counts: Column, expected: Column, threshold: float, min_length: int
) -> Column:
    """Return a struct of `distance` (null below `min_length` or without a reference) and a `too_far` flag."""

    def compare_to_reference(bins: Column, length: Column) -> Column:
        # Expected squared distance for a sample of this length drawn from the reference itself.
        sampling_noise = (F.size(bins) - 1) / (
            8 * log(2) * F.greatest(length, F.lit(1.0))
        )
        return let(
            F.when(
                length >= min_length,
                jensen_shannon_distance(_normalize_counts(bins), expected),
            ),
            lambda distance: F.struct(
                distance.alias("distance"),
                F.coalesce(
                    distance * distance > threshold**2 + sampling_noise, F.lit(False)
                ).alias("too_far"),
            ),
        )

    return let(
        counts,
        lambda bins: let(
            array_sum(bins), lambda length: compare_to_reference(bins, length)
        ),
    )


def _evaluate_quality(
    text: Column, reference: Column, thresholds: QualityThresholds
) -> Column:
    def compute_metrics(words: Column) -> Column:
        class_counts = _class_counts(text)
        word_counts = _word_counts(words, reference["common"])
        return F.struct(
            _basic_text_stats(text, words).alias("counts"),
            _divergence(
                class_counts,
                reference["classes"],
                thresholds.class_distance,
                thresholds.min_characters,
            ).alias("classes"),
            _divergence(
                word_counts,
                reference["words"],
                thresholds.word_distance,
                thresholds.min_words,
            ).alias("words"),
        )

    def apply_rules(metrics: Column) -> Column:
        counts = metrics["counts"]
        class_divergence = metrics["classes"]
        word_divergence = metrics["words"]
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        return (
            counts.withField("base_failed", base_failed)
            .withField(
                "kept",
                ~(
                    base_failed
                    | class_divergence["too_far"]
                    | word_divergence["too_far"]
                ),
            )
            .withField("class_distance", class_divergence["distance"])
            .withField("word_distance", word_divergence["distance"])
        )

    return let(let(split_words(text), compute_metrics), apply_rules)


def _with_references(
    docs: DataFrame, references: DataFrame | None
) -> tuple[DataFrame, str]:
    references = fit_references(docs) if references is None else references
    return look_up(docs, F.col("lang").cast("string"), prepare_lookup(references))


def score_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add a `quality` struct column with the following fields.

    n_words, word_chars, n_symbols, n_dup_lines: counts of words, code points in words, symbols and duplicate lines.
    n_repeat_words: number of words covered by trigrams that occur more than once.
    base_failed: the text has fewer than 50 words (including null or empty text), or over half of them are repeated.
    class_distance, word_distance: null if the text is too short or its language has no reference.
    kept: the base checks passed and neither distance exceeds its threshold.

    Texts are never truncated, and duplicate rows get the same result. `references` is the output of `fit_references`
    and is fitted on `docs` by default. No text is shuffled.
    """
    joined, reference_col = _with_references(docs, references)
    return joined.withColumn(
        "quality", _evaluate_quality(text_or_empty(), F.col(reference_col), thresholds)
    ).drop(reference_col)


def drop_low_quality_documents(
    docs: DataFrame,
    references: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with their columns unchanged."""
    joined, reference_col = _with_references(docs, references)
    return joined.filter(
        _evaluate_quality(text_or_empty(), F.col(reference_col), thresholds)["kept"]
    ).drop(reference_col)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, distances from its language reference, and pass/fail flags."""
    return score_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "quality.*"
    )
