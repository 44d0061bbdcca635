"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Node ids are unique within a `scope`, such as a company. Each iteration is materialized to shared storage, so a lost
executor costs at most one iteration.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwatch.operators.joins import join_lookup
from mendwatch.storage import materialize

JUMPS_PER_PASS = 3


def trace_roots(parents: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add `root` and `depth` to (node, parent) rows, one per node. Both are null if the path reaches a cycle.

    Uses pointer jumping: each unresolved path is extended by the known path of its endpoint, so lengths multiply with
    each iteration. A tree has nodes at every depth up to its maximum, so when an iteration resolves no path, all
    remaining paths lead to cycles.
    """
    initial_paths = parents.select(
        *scope, "node", "parent", F.col("parent").alias("root")
    )
    unresolved = materialize(
        initial_paths.withColumns(
            {"depth": F.lit(1).cast("long"), "done": F.lit(False)}
        ),
        "paths",
    )
    resolved: list[DataFrame] = []
    previous_count = None
    unresolved_count = unresolved.count()
    while unresolved_count not in (0, previous_count):
        all_paths = reduce(DataFrame.unionByName, resolved, unresolved)
        jumps = all_paths.select(
            *scope,
            F.col("node").alias("_end"),
            F.struct("root", "depth", "done").alias("_onward"),
        )
        paths = unresolved
        for _ in range(JUMPS_PER_PASS):
            paths = join_lookup(
                paths.withColumnRenamed("root", "_end"), jumps, [*scope, "_end"]
            ).select(
                *scope,
                "node",
                "parent",
                F.coalesce("_onward.root", "_end").alias("root"),
                (F.col("depth") + F.coalesce("_onward.depth", F.lit(0))).alias("depth"),
                F.coalesce("_onward.done", F.lit(True)).alias("done"),
            )
        paths = materialize(paths, "paths")
        resolved.append(paths.filter("done"))
        unresolved = paths.filter("not done")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
    return reduce(DataFrame.unionByName, resolved, unresolved).select(
        *scope,
        "node",
        "parent",
        *(F.when(F.col("done"), F.col(name)).alias(name) for name in ("root", "depth")),
    )


def _symmetrize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    without_self_loops = edges.filter(F.col("node") != F.col("other"))
    return without_self_loops.select(
        *scope, F.inline(F.array(F.struct("node", "other"), reversed_edge))
    ).distinct()


def _choose_leaders(edges: DataFrame, scope: Sequence[str], seed: int) -> DataFrame:
    """Choose each node's leader: the node within two hops that has the lowest seeded hash."""
    node_key, neighbour_key = (
        F.struct(
            F.xxhash64(F.lit(seed), name).alias("lot"), F.col(name).alias("leader")
        )
        for name in ("node", "other")
    )
    one_hop_min = edges.groupBy(*scope, "other").agg(
        F.min(F.least(node_key, neighbour_key)).alias("_lowest")
    )
    two_hop_candidates = join_lookup(edges, one_hop_min, [*scope, "other"], "inner")
    return two_hop_candidates.groupBy(*scope, "node").agg(
        F.min("_lowest")["leader"].alias("component")
    )


def _relabel_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    lookup = leaders.select(
        *scope, F.col("node").alias(column), F.col("component").alias("_leader")
    )
    joined = join_lookup(df, lookup, [*scope, column])
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return one (node, component) row per non-isolated node, given (node, other) edges.

    A component is identified by one of its nodes. Each iteration contracts the nodes that choose the same leader,
    which shrinks the graph by a constant factor (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via
    Local Contractions", 2018).
    """
    edges = materialize(_symmetrize_edges(edges, scope), "links")
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        leaders = materialize(
            _choose_leaders(edges, scope, seed=len(mappings)), "leaders"
        )
        mappings.append(leaders)
        contracted = _relabel_with_leaders(
            _relabel_with_leaders(edges, "node", leaders, scope),
            "other",
            leaders,
            scope,
        )
        edges = materialize(
            contracted.filter(F.col("node") != F.col("other")).distinct(), "links"
        )
    return reduce(
        lambda acc, mapping: _relabel_with_leaders(mapping, "component", acc, scope),
        reversed(mappings),
    )
