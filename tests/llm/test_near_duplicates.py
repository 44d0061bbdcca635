"""Test near-duplicate detection against brute-force pairwise comparison, and sketches against their theoretical properties."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from mendwatch.llm import near_duplicates
from mendwatch.llm.linking import linked_components
from mendwatch.llm.near_duplicates import (
    MatchingConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_report,
)
from mendwatch.llm.setsketch import JointEstimate, build_shingle_sets, compute_sketches
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    make_documents,
    generate_text,
    read_rows,
    split_words,
)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def components(nodes, is_match) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if labels[left] != labels[right] and is_match(left, right):
            new_label, old_label = sorted((labels[left], labels[right]))
            labels = {
                node: new_label if label == old_label else label
                for node, label in labels.items()
            }
    return labels


def brute_force_clusters(rows: list[dict]) -> list[tuple]:
    shingle_sets = {row["doc_id"]: shingles(row["text"]) for row in rows}

    def is_match(left: int, right: int) -> bool:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap > 0 and 4 * overlap >= 3 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    return sorted(
        (doc_id, len(shingle_sets[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in components(shingle_sets, is_match).items()
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    assert sorted(
        near_duplicate_report(spark, sample_dir).collect()
    ) == brute_force_clusters(read_rows(sample_dir))


def test_handles_large_clusters_chains_and_shared_passages_with_small_blocks(
    spark, as_if_huge
):
    base_text = generate_text(150, 1)
    passage = generate_text(70, 2)
    chain_words = generate_text(900, 3).split()
    distinct_words = [f"w{i}" for i in range(200)]
    texts = [
        *(apply_random_edits(base_text, seed % 8, seed) for seed in range(120)),
        *(f"{passage} {generate_text(5 + seed, 100 + seed)}" for seed in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 800, 10)),
        # Jaccard threshold boundary: sharing 75 of 100 shingles is a match, sharing 74 is not.
        *(" ".join(distinct_words[:length]) for length in (104, 79)),
        *(" ".join(reversed(distinct_words[:length])) for length in (104, 78)),
        *(
            base_text.upper(),
            "one two",
            "ONE\ttwo ",
            "one two three",
            "É",
            "é",
            "",
            " ",
            None,
        ),
    ]
    rows = make_documents(random.Random(0).sample(texts, len(texts)))
    clusters_df = near_duplicate_groups(
        create_corpus_df(spark, rows), MatchingConfig(block_nodes=12)
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(rows)


def test_shared_passage_does_not_cause_bucket_skew(spark, monkeypatch):
    max_bucket_sizes = []

    def spy_linked_components(members_df, make_predicate):
        max_bucket_sizes.append(members_df.groupBy().max("size").first()[0])
        return linked_components(members_df, make_predicate)

    monkeypatch.setattr(near_duplicates, "linked_components", spy_linked_components)
    texts = [
        f"{generate_text(100, 0)} {generate_text(45, seed)}" for seed in range(1, 400)
    ]
    rows = make_documents(
        texts + [apply_random_edits(texts[seed], 3, seed) for seed in range(40)]
    )
    clusters_df = near_duplicate_groups(
        create_corpus_df(spark, rows), MatchingConfig(block_nodes=12)
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(rows)
    assert max_bucket_sizes[0] <= 12


def get_rare_buckets(spark, shingle_sets: list[set[int]]) -> list[set[int]]:
    shingles_df = spark.createDataFrame(
        list(enumerate(map(sorted, shingle_sets))), "node long, shingles array<long>"
    )
    assignments = near_duplicates._bucket_by_rarest_shingles(
        shingles_df, MatchingConfig()
    ).collect()
    return [
        {bucket for member, bucket in assignments if member == node}
        for node in range(len(shingle_sets))
    ]


def test_matching_sets_of_any_size_share_a_rare_shingle_bucket(spark):
    rng = random.Random(4)
    shingle_sets = [set(rng.sample(range(16), rng.randint(1, 16))) for _ in range(300)]
    pairs = combinations(zip(shingle_sets, get_rare_buckets(spark, shingle_sets)), 2)
    shared_buckets = [
        left_buckets & right_buckets
        for (left, left_buckets), (right, right_buckets) in pairs
        if 4 * len(left & right) >= 3 * len(left | right)
    ]
    assert len(shared_buckets) > 1000 and all(shared_buckets)


def test_copies_just_below_threshold_are_not_bucketed(spark):
    def make_copy(seed: int, num_changed: int) -> set[int]:
        unique_shingles = range(1000 * seed, 1000 * seed + num_changed)
        return {
            *unique_shingles,
            *random.Random(seed).sample(range(140), 140 - num_changed),
        }

    # With 20 of 140 shingles changed, a copy is exactly at the Jaccard threshold.
    original_buckets, *copy_buckets = get_rare_buckets(
        spark,
        [make_copy(0, 0), *(make_copy(seed, 20 + seed % 2) for seed in range(2, 82))],
    )
    assert all(buckets & original_buckets for buckets in copy_buckets[::2])
    assert not any(copy_buckets[1::2])


def test_finds_all_sparse_edges_across_blocks(spark, as_if_huge):
    def make_predicate(batch: pa.RecordBatch):
        nodes = batch["node"].to_numpy()
        return lambda left, right: abs(nodes[left] - nodes[right]) == 41

    members_df = spark.range(200).selectExpr(
        "7L as group", "id as node", "200L as size", "6L as blocks"
    )
    labels = dict(linked_components(members_df, make_predicate).collect())
    assert len(labels) == 200 and len(set(labels.values())) == 41
    assert all(labels[node] == labels[node % 41] for node in labels)


def test_deduplicates_edge_case_rows(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(deduplicated_df.collect()) == Counter(set(odd_docs.collect()))


def test_returns_one_result_per_edge_case_row(odd_docs):
    expected = [
        (row["doc_id"], len(shingles(row["text"])), row["doc_id"], True)
        for row in EDGE_CASE_ROWS
    ]
    assert Counter(near_duplicate_groups(odd_docs).collect()) == Counter(expected)


def test_handles_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []


def test_sketches_are_mergeable_and_batch_independent():
    left, right, singleton = build_shingle_sets(
        pa.array([generate_text(3000, 1), generate_text(40, 2), "one"]), 5
    )
    sketches = compute_sketches([left, right, np.union1d(left, right), singleton], 240)
    assert (sketches[2] == np.maximum(sketches[0], sketches[1])).all()
    assert (
        sketches[3] == compute_sketches([singleton], 240)[0]
    ).all() and sketches.min() > 0


@pytest.mark.parametrize(
    ("shared", "only_left", "only_right"),
    [(3, 1, 0), (300, 50, 50), (150, 0, 50), (80, 60, 60)],
)
def test_maximum_likelihood_estimates_similarity_without_false_negatives(
    shared, only_left, only_right
):
    hashes = np.random.default_rng(1).integers(
        2**64, size=(400, shared + only_left + only_right), dtype=np.uint64
    )
    left = list(hashes[:, : shared + only_left])
    right = list(hashes[:, only_left:])
    estimate = JointEstimate(
        compute_sketches(left, 240),
        compute_sketches(right, 240),
        np.array(len(left[0])),
        np.array(len(right[0])),
    )
    similarity = shared / hashes.shape[1]
    assert estimate.most_likely().mean() == pytest.approx(similarity, abs=0.01)
    assert estimate.most_likely().std() < 0.035
    assert (estimate.may_reach(0.75) == (similarity >= 0.75)).all()
