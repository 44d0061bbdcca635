"""Find members that co-occur on at least two occasions, without enumerating all pairs per occasion.

Two members with two shared occasions form a 4-cycle in the bipartite member-occasion graph. Each cycle is found
only from its highest-degree node (Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms", 1985). Paths
never pass through a node of higher degree than their start, so the cost of a high-degree occasion or member is
linear in its degree rather than quadratic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwatch.operators.joins import join_lookup
from mendwatch.storage import materialize


def _with_degree(occurrences: DataFrame, scope: Sequence[str], side: str) -> DataFrame:
    """Add the degree of the node in column `side`, dropping degree-1 nodes because they cannot be part of a cycle."""
    degrees = occurrences.groupBy(*scope, side).agg(
        F.count("*").alias(f"{side}_degree")
    )
    return join_lookup(
        occurrences,
        degrees.filter(F.col(f"{side}_degree") > 1),
        [*scope, side],
        "inner",
    )


def build_cooccurrence_edges(occurrences: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Build enough (node, other) edges from (member, occasion) rows to connect all members that co-occur twice or more.

    Members are strings. Every edge joins two members that co-occur at least twice, but not all such pairs are listed.
    """
    occurrences = occurrences.select(*scope, "member", "occasion").distinct()
    shared_occurrences = materialize(
        _with_degree(occurrences, scope, "occasion"), "attendances"
    )
    member, occasion = (
        F.struct(
            F.col(f"{side}_degree").alias("degree"),
            F.lit(side == "member").alias("is_member"),
            F.col(side).cast("string").alias("name"),
        )
        for side in ("member", "occasion")
    )
    directions = (
        F.struct(a.alias("middle"), b.alias("end"))
        for a, b in ((member, occasion), (occasion, member))
    )
    edges = _with_degree(shared_occurrences, scope, "member").select(
        *scope, F.inline(F.array(*directions))
    )

    descending_edges = edges.filter(F.col("end") > F.col("middle")).withColumnRenamed(
        "end", "start"
    )
    paths = join_lookup(descending_edges, edges, [*scope, "middle"], "inner").filter(
        F.col("end") < F.col("start")
    )
    path_keys = [*scope, "start", "end"]
    cycles = paths.groupBy(*path_keys).agg(
        F.count("*").alias("middles"), F.min("middle.name").alias("first_middle")
    )

    # Either the two endpoints are members, or they are occasions and all the middle nodes co-occur on both.
    starts_at_member = F.col("start.is_member")
    return join_lookup(paths, cycles.filter("middles > 1"), path_keys, "inner").select(
        *scope,
        F.when(starts_at_member, F.col("start.name"))
        .otherwise(F.col("first_middle"))
        .alias("node"),
        F.when(starts_at_member, F.col("end.name"))
        .otherwise(F.col("middle.name"))
        .alias("other"),
    )
