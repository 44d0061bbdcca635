"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are partitioned into blocks, and each pair of blocks (a tile) is one task. The task builds an
inverted index of its candidates. For each query, it accumulates the weighted postings of the non-zero terms into a
dense score array and selects the top k with `np.partition`. Spark then merges the results of all tiles.
"""

from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendwatch.llm.batches import (
    flatten_with_parent_indices,
    counts_to_offsets,
    mark_run_starts,
)
from mendwatch.llm.frames import read_table
from mendwatch.operators.joins import join_lookup

# Vector components per block: the maximum bounds task memory, and the minimum justifies the overhead of a task.
BLOCK_COMPONENTS = 2**21
MIN_BLOCK_COMPONENTS = 2**16
# Above this limit, a task processes several tiles sequentially.
MAX_TASKS = 100_000
QUANTIZATION_SCALE = 256
QUERY_ID_MODULUS = 50
NUM_NEIGHBOURS = 5


def quantize_embeddings(
    embeddings: DataFrame, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """Return `vec_id` and `weights`, quantizing each `embedding` component x to floor(scale * x), clamped to int64.

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    vector = F.col("embedding").cast("array<double>")
    valid_embeddings = embeddings.filter(
        F.forall(vector, lambda x: F.abs(x) < float("inf"))
    )
    return valid_embeddings.select(
        "vec_id", F.transform(vector, lambda x: F.floor(x * scale)).alias("weights")
    )


def _to_sparse_coo(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term index and weight of every non-zero component, in row order."""
    components, rows = flatten_with_parent_indices(vectors["weights"].combine_chunks())
    weights = components.fill_null(0).to_numpy()
    terms = np.arange(len(rows)) - counts_to_offsets(np.bincount(rows))[rows]
    is_nonzero = weights != 0
    return rows[is_nonzero], terms[is_nonzero], weights[is_nonzero]


def _build_inverted_index(
    candidates: pa.Table,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    rows, terms, weights = _to_sparse_coo(candidates)
    term_order = np.argsort(terms, kind="stable")
    rows, terms, weights = rows[term_order], terms[term_order], weights[term_order]
    bounds = pairwise([*np.flatnonzero(mark_run_starts(terms)), len(terms)])
    return {
        int(terms[start]): (rows[start:stop], weights[start:stop])
        for start, stop in bounds
    }


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k highest scores, unsorted, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]


def _search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    postings = _build_inverted_index(candidates)
    query_ids = queries["vec_id"].to_numpy()
    copies = np.minimum(candidates["copies"].to_numpy(), k)
    rows, terms, weights = _to_sparse_coo(queries)
    bounds = pairwise(counts_to_offsets(np.bincount(rows, minlength=queries.num_rows)))
    hits = [np.empty((4, 0), dtype=np.int64)]
    for query_id, variant, (start, stop) in zip(
        query_ids, queries["variant"].to_numpy(), bounds
    ):
        scores = np.zeros(len(candidate_ids), dtype=np.int64)
        for term, weight in zip(terms[start:stop].tolist(), weights[start:stop]):
            if term in postings:
                posting_rows, posting_weights = postings[term]
                np.add.at(scores, posting_rows, posting_weights * weight)
        num_self_matches = candidate_ids.searchsorted(
            query_id, "right"
        ) - candidate_ids.searchsorted(query_id)
        top_indices = _top_k_indices(scores, k + num_self_matches)
        top_indices = np.repeat(
            top_indices,
            np.where(candidate_ids[top_indices] == query_id, 0, copies[top_indices]),
        )
        hits.append(
            np.stack(
                np.broadcast_arrays(
                    query_id, variant, candidate_ids[top_indices], scores[top_indices]
                )
            )
        )
    return pa.table(
        list(np.concatenate(hits, axis=1)),
        names=["query_id", "variant", "vec_id", "score"],
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows with a null id or vector and add `variant`, a hash of both that only duplicate rows share."""
    weights = F.transform(
        F.col("weights").cast("array<bigint>"), lambda weight: F.zeroifnull(weight)
    )
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), weights.alias("weights")
    )
    return typed_vectors.dropna().withColumn("variant", F.xxhash64("vec_id", "weights"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` candidates, excluding its own id, as query_id, rank (1-based), vec_id and score.

    Both inputs need a `vec_id` and integer `weights`; other columns are ignored. Ties go to the smaller id, and if there
    are fewer than `k` candidates, all are returned. Null components and those missing from a shorter vector count as 0.
    Rows with a null id or vector are dropped. Duplicate rows and rows that share an id are treated as separate queries
    or candidates. An empty input gives an empty result. Scores are exact as long as they fit in 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    query_components, candidate_components = (
        df.agg(F.sum(F.size("weights") + 1)).first()[0] or 1
        for df in (queries, candidates)
    )
    parallelism = min(
        candidates.sparkSession.sparkContext.defaultParallelism,
        ceil(candidate_components / MIN_BLOCK_COMPONENTS),
    )
    query_blocks = ceil(query_components / block_components)
    candidate_blocks = max(ceil(candidate_components / block_components), parallelism)
    num_tiles = query_blocks * candidate_blocks

    def replicate_to_tiles(
        vectors: DataFrame,
        num_blocks: int,
        stride: int,
        tile_offsets: range,
        is_query: bool,
    ) -> DataFrame:
        first_tile = (F.pmod("variant", F.lit(num_blocks)) * stride).cast("int")
        tile = F.explode(
            F.sequence(
                first_tile, first_tile + tile_offsets[-1], F.lit(tile_offsets.step)
            )
        )
        deduplicated = vectors.groupBy(vectors.columns).agg(
            F.count("*").alias("copies")
        )
        return deduplicated.select(
            "*", F.lit(is_query).alias("is_query"), tile.alias("tile")
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_blocks(
            tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"])), k
        )

    tiled_vectors = replicate_to_tiles(
        queries, query_blocks, candidate_blocks, range(candidate_blocks), True
    ).unionByName(
        replicate_to_tiles(
            candidates,
            candidate_blocks,
            1,
            range(0, num_tiles, candidate_blocks),
            False,
        )
    )
    tile_hits = tiled_vectors.repartitionById(
        min(num_tiles, MAX_TASKS), "tile"
    ).groupBy("tile")
    tile_hits = tile_hits.applyInArrow(
        search_tile, "query_id long, variant long, vec_id long, score long"
    )
    query_keys = queries.select(F.col("vec_id").alias("query_id"), "variant")
    rank = F.row_number().over(
        Window.partitionBy(query_keys.columns).orderBy(F.desc("score"), "vec_id")
    )
    top_hits = tile_hits.withColumn("rank", rank).filter(F.col("rank") <= k)
    return join_lookup(query_keys, top_hits, query_keys.columns, "inner").select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), vectors, NUM_NEIGHBOURS
    )
