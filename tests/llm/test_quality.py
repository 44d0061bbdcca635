"""Test quality metrics against a pure Python reference, and filtering against labels and synthetic low-quality text."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mendwatch.llm.quality import (
    drop_low_quality_documents,
    fit_references,
    jensen_shannon_distance,
    score_quality,
    quality_report,
)
from tests.llm.corpus import (
    create_corpus_df,
    document,
    make_documents,
    generate_text,
    read_rows,
    split_words,
    write_corpus,
)


def compute_reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_counts_and_filter_decisions_on_sample_and_fuzzed_data(
    spark, sample_dir, tmp_path
):
    rng, rows = random.Random(1), read_rows(sample_dir)
    fragments = ["a ", "b ", "a b ", *"a#|😀 \n\n\r\t\x0b\x0c\xa0 \x1c\x85"]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)
    ]
    rows += [
        document(-1 - i, text)
        for i, text in enumerate(
            [*fuzzed_texts, None, "a a a", "a a a a", generate_text(150_000, 1)]
        )
    ]
    results = {
        row.doc_id: row
        for row in quality_report(spark, write_corpus(tmp_path, rows)).collect()
    }
    assert {doc_id: row[1:7] for doc_id, row in results.items()} == {
        row["doc_id"]: compute_reference_counts(row["text"]) for row in rows
    }
    assert not any(row.base_failed and row.kept for row in results.values())

    labelled_results = [
        (label["quality"], results[label["doc_id"]])
        for label in read_rows(sample_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled_results if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


@pytest.mark.parametrize("lang", ["en", "unlisted"])
def test_drops_only_low_quality_texts_even_when_one_makes_up_a_third_of_corpus(
    spark, lang
):
    text = generate_text(400, 0)
    low_quality_texts = [
        *[text.upper()] * 25,
        " | ".join(text.split()),
        " ".join(str(i * 7919) for i in range(400)),
        " ".join(f"{word} the" for word in text.split()),
    ]
    texts = [
        generate_text(50 + 20 * seed, seed) for seed in range(40)
    ] + low_quality_texts
    docs_df = create_corpus_df(
        spark, [document(doc_id, text, lang) for doc_id, text in enumerate(texts)]
    )
    assert sorted(
        row.doc_id for row in drop_low_quality_documents(docs_df).collect()
    ) == list(range(40))


def test_distance_is_null_for_short_text_or_missing_reference(spark):
    references = fit_references(
        create_corpus_df(
            spark, make_documents([generate_text(300, seed) for seed in range(12)])
        )
    )
    docs_df = create_corpus_df(
        spark,
        [
            document(0, generate_text(60, 20)),
            document(1, generate_text(300, 21).upper(), "fr"),
        ],
    )
    short, no_reference = (
        row.quality for row in sorted(score_quality(docs_df, references).collect())
    )
    assert short.kept and short.word_distance is None and short.class_distance < 0.05
    assert (
        no_reference.kept
        and no_reference.word_distance is None
        and no_reference.class_distance is None
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs))
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_filters_edge_case_rows_by_base_rules(odd_docs):
    filtered_df = drop_low_quality_documents(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert Counter(filtered_df.collect()) == Counter(
        row for row in odd_docs.collect() if not compute_reference_counts(row.text)[-1]
    )


def test_handles_empty_input(no_docs):
    assert score_quality(no_docs).collect() == []
