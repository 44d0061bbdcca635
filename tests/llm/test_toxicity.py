"""Test the subsequence kernel against its definition, and the toxicity model on synthetic held-out and obfuscated insults."""

import math
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mendwatch.llm import subsequences
from mendwatch.llm.subsequences import Landmarks
from mendwatch.llm.toxicity import fit_toxicity, toxicity_report
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    make_documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.plant import create_df

INSULTS = ["nincompoop", "blockhead", "dimwit"]
WORDS = ["idiot", "idxiot", "a", "banana", "ananas", "été", "😀😀😀😀"]
LABEL_SCHEMA = "doc_id long, toxic int"


def kernel(left: str, right: str) -> float:
    def vectorize(word: str) -> dict:
        padded = f" {word} ".ljust(subsequences.ORDER)
        weights = Counter()
        for indices in combinations(range(len(padded)), subsequences.ORDER):
            if (
                num_skipped := indices[-1] - indices[0] + 1 - len(indices)
            ) <= subsequences.MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += (
                    subsequences.DECAY**num_skipped
                )
        return {
            subsequence: weight / math.hypot(*weights.values())
            for subsequence, weight in weights.items()
        }

    return sum(
        weight * vectorize(right).get(subsequence, 0)
        for subsequence, weight in vectorize(left).items()
    )


def test_kernel_and_feature_inner_products_match_reference():
    landmarks = Landmarks(WORDS)
    expected = np.array([[kernel(left, right) for right in WORDS] for left in WORDS])
    features = landmarks.project(WORDS, landmarks.whitening())
    assert landmarks.kernel(WORDS) == pytest.approx(
        expected
    ) and features @ features.T == pytest.approx(expected)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(15, seed)} {INSULTS[seed % 3] * (seed % 4 == 0)} {generate_text(25, -seed)}"
        for seed in range(300)
    ]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(seed, int(seed % 4 == 0)) for seed in range(300)]
    )
    return fit_toxicity(create_corpus_df(spark, make_documents(texts)), labels_df)


def test_flags_obfuscated_insults_at_any_position_but_not_clean_text(spark, model):
    obfuscated_insults = [
        "BLOCKHEAD!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "block-head",
        "nincompooop",
        "blocxkhead",
        "dimmwit",
    ]
    toxic_texts = [
        f"{generate_text(30, 1000)} {insult} {generate_text(30, 1001)}"
        for insult in obfuscated_insults
    ]
    toxic_texts.append(f"{generate_text(50_000, 1002)} dimwit")
    clean_texts = [generate_text(10 * seed, 2000 + seed) for seed in range(40)] + [
        "head",
        "with " * 500,
    ]
    results = sorted(
        model.score(
            create_corpus_df(spark, make_documents(toxic_texts + clean_texts))
        ).collect()
    )
    assert [row.predicted for row in results] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    results = sorted(toxicity_report(spark, sample_dir).collect())
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in results
    )
    labels = read_rows(sample_dir, "labels")
    held_out_predictions = {
        row.doc_id: row.predicted for row in results if row.held_out
    }
    confusion_matrix = Counter(
        (row["toxic"], held_out_predictions[row["doc_id"]])
        for row in labels
        if row["doc_id"] in held_out_predictions
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.04 * confusion_matrix[0, 0]
    )

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_predictions)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    relabelled_dir = write_corpus(
        tmp_path,
        [row | {"lang": None, "source": None} for row in read_rows(sample_dir)],
    )
    relabelled_results = sorted(toxicity_report(spark, relabelled_dir).collect())
    assert [row.score for row in relabelled_results] == pytest.approx(
        [row.score for row in results]
    )


def test_scores_every_edge_case_row(model, odd_docs):
    results = model.score(odd_docs).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        row["doc_id"] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score < 0.5 for row in results)


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(5, 0), (6, None), (None, 1), (4, 7)],
        [(1, 1), (2, 0)],
        [(4, 1), (5, 0), (5, 0)],
    ],
)
def test_fit_handles_edge_case_rows_and_insufficient_labels(spark, odd_docs, labels):
    scores = (
        fit_toxicity(odd_docs, create_df(spark, LABEL_SCHEMA, labels))
        .score(odd_docs)
        .collect()
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert not any(row.predicted for row in scores if row.doc_id in (1, 2, 3, 5))


def test_handles_empty_input(spark, no_docs):
    assert (
        fit_toxicity(no_docs, create_df(spark, LABEL_SCHEMA, [(1, 1)]))
        .score(no_docs)
        .collect()
        == []
    )
