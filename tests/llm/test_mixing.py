"""Test raked sampling probabilities against a reference implementation, and samples against their target marginals."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mendwatch.llm import mixing
from mendwatch.llm.mixing import (
    MarginalTarget,
    calibrate_sample,
    infer_keyword_topic,
    mix_documents,
    mixing_plan,
)
from tests.llm.corpus import read_rows, split_words
from tests.plant import create_df

SCHEMA = "doc_id long, source string, lang string, n_tokens long"


def compute_marginal_distribution(rows, column: str, weight_fn) -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[row[column]] += row.n_tokens * weight_fn(row)
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


@pytest.mark.parametrize("cells_per_task", [100, 0])
def test_raked_probabilities_and_sample_match_target_marginals(
    spark, as_if_huge, monkeypatch, cells_per_task
):
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", cells_per_task)
    rng = random.Random(1)
    sources = ["hot", "small", None]
    langs = ["en", "de"]
    doc_counts = np.array([[5000, 1000], [600, 1400], [900, 1100]])
    cells = [
        (source, lang)
        for source, lang_counts in zip(sources, doc_counts)
        for lang, n in zip(langs, lang_counts)
        for _ in range(n)
    ]
    rows = [(doc_id, *cell, rng.randint(5, 15)) for doc_id, cell in enumerate(cells)]
    targets = {
        "source": MarginalTarget({"hot": 0.4}, exponent=0),
        "lang": MarginalTarget({"en": 0.55, "de": 0.45}),
    }
    results = calibrate_sample(
        create_df(spark, SCHEMA, rows), targets, fraction=0.3
    ).collect()

    token_counts = np.array(
        [
            [
                sum(row[3] for row in rows if row[1:3] == (source, lang))
                for lang in langs
            ]
            for source in sources
        ]
    )
    raked = token_counts.astype(float)
    for _ in range(100):
        raked *= (np.array([0.4, 0.3, 0.3]) / raked.sum(axis=1))[:, None]
        raked *= np.array([0.55, 0.45]) / raked.sum(axis=0)
    expected = raked * 0.3 * token_counts.sum() / token_counts
    probabilities = {(row.source, row.lang): row.probability for row in results}
    assert np.array(
        [[probabilities[source, lang] for lang in langs] for source in sources]
    ) == pytest.approx(expected, rel=1e-3)
    sampled_shares = compute_marginal_distribution(
        results, "source", lambda row: row.sampled
    )
    assert sampled_shares == pytest.approx(
        {"hot": 0.4, "small": 0.3, None: 0.3}, abs=0.025
    )


def test_probability_is_one_for_scarce_values_and_zero_for_excluded_values(spark):
    rows = [
        (1, "scarce", "en", 10),
        (2, "plenty", "en", 980),
        (3, "unwanted", "en", 10),
        (4, "plenty", "en", None),
    ]
    results = calibrate_sample(
        create_df(spark, SCHEMA, rows),
        {"source": MarginalTarget({"scarce": 0.5, "plenty": 0.5})},
    ).collect()
    assert [row.probability for row in sorted(results)] == pytest.approx(
        [1, 250 / 980, 0, 250 / 980]
    )


def test_mixing_plan_meets_targets_on_sample_data(spark, sample_dir):
    results = mixing_plan(spark, sample_dir).collect()
    assert {row.doc_id: row.n_tokens for row in results} == {
        row["doc_id"]: len(split_words(row["text"])) for row in read_rows(sample_dir)
    }
    assert compute_marginal_distribution(results, "lang", lambda row: row.probability)[
        "en"
    ] == pytest.approx(0.5, abs=0.005)
    for column, exponent in (("source", 0.5), ("topic", 0.7)):
        smoothed = {
            value: share**exponent
            for value, share in compute_marginal_distribution(
                results, column, lambda row: 1
            ).items()
        }
        expected = {
            value: share / sum(smoothed.values()) for value, share in smoothed.items()
        }
        assert compute_marginal_distribution(
            results, column, lambda row: row.probability
        ) == pytest.approx(expected, abs=0.005)


def test_texts_with_same_top_keyword_get_same_topic(spark):
    texts = [
        "Turbines, turbines and bearings",
        "gearboxes of turbines; TURBINES",
        "bearings bearings turbines",
        "a b",
    ]
    topics = (
        spark.range(1)
        .select(*(infer_keyword_topic(F.lit(text), 2**20) for text in texts))
        .first()
    )
    assert topics[0] == topics[1] != topics[2] and topics[3] is None


def test_rejects_invalid_target_shares():
    with pytest.raises(ValueError, match="shares"):
        MarginalTarget({"a": 0.7, "b": 0.7})


def test_samples_edge_case_rows_by_id_without_modifying_them(odd_docs):
    mixed_df = mix_documents(odd_docs)
    input_counts = Counter(odd_docs.collect())
    sampled_counts = Counter(mixed_df.collect())
    assert mixed_df.columns == odd_docs.columns
    assert sampled_counts and all(
        input_counts[row] == count for row, count in sampled_counts.items()
    )


def test_handles_empty_input(no_docs):
    assert mix_documents(no_docs).collect() == []
