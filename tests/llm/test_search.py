"""Test top-k search against brute-force scoring of every pair."""

import math
import random
from operator import mul

import pytest

from mendwatch.llm.search import nearest_embeddings, quantize_embeddings, top_k
from tests.llm.corpus import read_rows, with_conflicting_columns
from tests.plant import create_df

VECTOR_SCHEMA = "vec_id long, weights array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings")
    vectors = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]]) for row in rows
    ]
    expected = brute_force_top_k(
        [vector for vector in vectors if vector[0] % 50 == 0], vectors, 5
    )
    assert sorted(nearest_embeddings(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize(("k", "block_components"), [(3, 150), (500, 10_000)])
def test_handles_sparse_ragged_vectors_with_many_ties(
    spark, as_if_huge, k, block_components
):
    rng = random.Random(1)
    vectors = [
        (vec_id - 100, rng.choices([0, 0, 0, 1, -2], k=rng.randrange(9)))
        for vec_id in range(200)
    ]
    vectors.append((2**62, [2**31] * 3000))
    queries = vectors[:-1:3]
    hits_df = top_k(
        create_df(spark, VECTOR_SCHEMA, queries),
        create_df(spark, VECTOR_SCHEMA, vectors),
        k,
        block_components,
    )
    assert sorted(hits_df.collect()) == brute_force_top_k(queries, vectors, k)


def test_handles_skewed_ids_and_duplicate_rows(spark, as_if_huge):
    rng = random.Random(2)
    vectors = [
        (vec_id, rng.choices(range(-3, 4), k=4)) for vec_id in [*range(60), *[7] * 60]
    ]
    vectors += [(8, [1, 2, 3, 0])] * 60
    hits_df = top_k(
        create_df(spark, VECTOR_SCHEMA, vectors[::4]),
        create_df(spark, VECTOR_SCHEMA, vectors),
        5,
        block_components=150,
    )
    assert sorted(hits_df.collect()) == brute_force_top_k(vectors[::4], vectors, 5)


def test_skips_invalid_vectors_and_keeps_duplicates(spark):
    invalid_rows = [
        (1, None),
        (2, [None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [1.0]),
    ]
    rows = [
        *invalid_rows,
        (5, [0.5, -0.001]),
        (5, [0.5, -0.001]),
        (6, [1.0, 1.0]),
        (6, [2.0]),
        (7, []),
    ]
    vectors_df = quantize_embeddings(
        with_conflicting_columns(
            create_df(spark, "vec_id long, embedding array<float>", rows)
        )
    )
    valid_vectors = [
        (5, [128, -1]),
        (5, [128, -1]),
        (6, [256, 256]),
        (6, [512]),
        (7, []),
    ]
    hits_df = top_k(
        with_conflicting_columns(vectors_df), with_conflicting_columns(vectors_df), 5
    )
    assert sorted(hits_df.collect()) == brute_force_top_k(
        valid_vectors, valid_vectors, 5
    )


def test_returns_no_hits_for_empty_input_or_self_match(spark):
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    single_row_df = create_df(spark, VECTOR_SCHEMA, [(1, [1])])
    assert [
        top_k(*inputs, 5).collect()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [[], [], []]
