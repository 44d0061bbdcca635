"""Find connected members of each group without materializing all pairs or collecting a large group in one task.

Each task maintains a union-find structure, tests only pairs that are not yet connected, and returns a spanning forest.
Large groups are partitioned into blocks. A few anchor nodes are replicated to every block, and one is chosen as the
hub. Members connected to the hub are known to share a component, so only the remaining (`unsettled`) members are then
compared against all blocks. Every pair is therefore either tested or transitively connected, and a group of mutual
near-duplicates takes linear time. Unsettled members cost O(their count * group size), spread over tasks with bounded
memory.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwatch.llm.batches import counts_to_offsets, mark_run_starts, rebatch_by_group
from mendwatch.operators.graphs import connected_components
from mendwatch.operators.joins import join_lookup
from mendwatch.storage import materialize

NUM_ANCHORS = 16
TILE_KEY = ("group", "tile")

# Takes two arrays of row indices and returns a boolean mask of the linked pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
TestMaker = Callable[[pa.RecordBatch], PairPredicate]


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the trees of the given pairs. On entry and exit, every row points directly to the first row of its tree."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _link_matching_pairs(
    roots: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    test: PairPredicate,
) -> np.ndarray:
    """Union each of `rows` with its matches in the range [start, stop). Vectorised across all tiles in a batch."""
    roots = roots.copy()
    while (active := starts < stops).any():
        rows = rows[active]
        starts = starts[active]
        stops = stops[active]
        disconnected = roots[rows] != roots[starts]
        if disconnected.any():
            linked = np.flatnonzero(disconnected)[
                test(rows[disconnected], starts[disconnected])
            ]
            roots = _union_trees(roots, rows[linked], starts[linked])
        starts = starts + 1
    return roots


def _compute_tile_layout(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the probe row indices and, per row, its tile index, probe end offset and tile end offset.

    Probe rows are flagged by the `visitor` column and come first in their tile.
    """
    tiles = np.cumsum(mark_run_starts(*(batch[key].to_numpy() for key in TILE_KEY))) - 1
    probe_rows = np.flatnonzero(batch["visitor"].to_numpy(zero_copy_only=False))
    offsets = counts_to_offsets(np.bincount(tiles))
    probe_ends = offsets[:-1] + np.bincount(tiles[probe_rows], minlength=tiles[-1] + 1)
    return probe_rows, tiles, probe_ends[tiles], offsets[tiles + 1]


def _link_within_blocks(batch: pa.RecordBatch, test: PairPredicate) -> pa.RecordBatch:
    anchors, tiles, anchor_ends, tile_ends = _compute_tile_layout(batch)
    rows = np.arange(batch.num_rows)
    nodes = batch["node"].to_numpy()
    # The hub is the root of the largest anchor-only tree, so every block in a group selects the same hub.
    roots = _link_matching_pairs(rows, anchors, anchors + 1, anchor_ends[anchors], test)
    ranked_anchors = anchors[
        np.lexsort(
            (anchors, -np.bincount(roots, minlength=len(rows))[anchors], tiles[anchors])
        )
    ]
    hubs = ranked_anchors[mark_run_starts(tiles[ranked_anchors])]

    roots = _link_matching_pairs(
        roots, rows, np.maximum(rows + 1, anchor_ends), tile_ends, test
    )
    labels = nodes.copy()
    labels[roots[hubs]] = nodes[hubs]
    unsettled = ~np.isin(roots, roots[hubs]) & (batch["blocks"].to_numpy() > 1)
    forest = pa.record_batch(
        {
            "group": batch["group"],
            "node": nodes,
            "other": labels[roots],
            "unsettled": unsettled,
        }
    )
    return forest.filter(unsettled | (labels[roots] != nodes))


def _link_across_blocks(batch: pa.RecordBatch, test: PairPredicate) -> pa.RecordBatch:
    probe_rows, tiles, probe_ends, tile_ends = _compute_tile_layout(batch)
    trees = batch["tree"].to_numpy()
    _, initial_roots, tree_indices = np.unique(
        np.stack([tiles, trees], axis=1), axis=0, return_index=True, return_inverse=True
    )
    roots = _link_matching_pairs(
        initial_roots[tree_indices],
        probe_rows,
        probe_ends[probe_rows],
        tile_ends[probe_rows],
        test,
    )
    merged_roots = initial_roots[roots[initial_roots] != initial_roots]
    return pa.record_batch(
        {"node": trees[merged_roots], "other": trees[roots[merged_roots]]}
    )


def _map_tiles(
    tiled_members: DataFrame,
    link_fn: Callable[[pa.RecordBatch, PairPredicate], pa.RecordBatch],
    make_predicate: TestMaker,
    schema: str,
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            link_fn(batch, make_predicate(batch))
            for batch in rebatch_by_group(batches, TILE_KEY)
        )

    return (
        tiled_members.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, F.desc("visitor"), "node")
        .mapInArrow(link_partition, schema)
    )


def _hash_bucket(salt: str, num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "node"), F.col(num_buckets_col))


def _index_sequence(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def linked_components(members: DataFrame, make_predicate: TestMaker) -> DataFrame:
    """Return (`node`, `component`) rows for the graph of all pairs that share a group and satisfy a predicate.

    `members` has integer `group` and `node` columns, the group's `size`, the number of `blocks` to partition it into,
    and any columns the predicate reads. `make_predicate` builds the predicate for a batch of these rows. Isolated
    nodes are not returned. Only members of multi-block groups are read a second time.
    """
    is_anchor = (F.col("blocks") > 1) & (_hash_bucket("anchor", "size") < NUM_ANCHORS)
    target_blocks = F.when(is_anchor, _index_sequence("blocks")).otherwise(
        F.array(_hash_bucket("block", "blocks"))
    )
    tiled_members = members.select(
        "*", is_anchor.alias("visitor"), F.explode(target_blocks).alias("tile")
    )
    schema = "group long, node long, other long, unsettled boolean"
    forest = materialize(
        _map_tiles(tiled_members, _link_within_blocks, make_predicate, schema), "forest"
    )
    edges = forest.select("node", "other")

    unsettled = forest.filter("unsettled")
    if not unsettled.isEmpty():
        unsettled_counts = unsettled.groupBy("group").agg(
            F.count_distinct("node").alias("open")
        )
        by_node = forest.groupBy("group", "node")
        node_states = by_node.agg(
            F.min("other").alias("tree"), F.max("unsettled").alias("unsettled")
        )
        candidates = join_lookup(
            members.filter("blocks > 1"), unsettled_counts, ["group"], "inner"
        )
        candidates = join_lookup(
            candidates, node_states, ["group", "node"]
        ).withColumns(
            {
                "tree": F.coalesce("tree", "node"),
                "parties": F.ceil(F.col("open") / F.col("size") * F.col("blocks")),
            }
        )

        # Split unsettled nodes into `parties` chunks of about one block each. Every (chunk, block) pair forms a tile.
        def assign_tile(chunk: Column, block: Column, is_probe: bool) -> Column:
            return F.struct(
                (chunk * F.col("blocks") + block).alias("tile"),
                F.lit(is_probe).alias("visitor"),
            )

        block_tiles = F.transform(
            _index_sequence("parties"),
            lambda chunk: assign_tile(chunk, _hash_bucket("block", "blocks"), False),
        )
        probe_tiles = F.transform(
            _index_sequence("blocks"),
            lambda block: assign_tile(_hash_bucket("party", "parties"), block, True),
        )
        tile_assignments = F.when(
            F.col("unsettled"), F.concat(block_tiles, probe_tiles)
        ).otherwise(block_tiles)
        tiled_members = candidates.select(
            *members.columns, "tree", F.inline(tile_assignments)
        )
        edges = edges.unionByName(
            _map_tiles(
                tiled_members,
                _link_across_blocks,
                make_predicate,
                "node long, other long",
            )
        )
    return connected_components(edges, [])
