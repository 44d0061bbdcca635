"""Low-dimensional nearest neighbour search without a cross join of probes (query points) and candidates.

The candidates of each group are recursively partitioned into cells until each cell fits in a task. A probe searches
one nearby cell first, and then only the cells whose bounding box could contain a sufficiently closer candidate.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from mendwatch.operators.dedupe import first_per_key
from mendwatch.operators.joins import join_lookup, is_auto_broadcastable
from mendwatch.storage import materialize

DEFAULT_CELL_SIZE = 16_384
# A cell with more probes than this is salted so that several tasks can search it.
PROBES_PER_SEARCH = 1024
# Distances computed per batch, sized to fit in the CPU cache.
DISTANCES_PER_STEP = 2**16


def _euclidean_norm(deltas: Sequence[Column]) -> Column:
    return F.sqrt(reduce(add, (F.pow(delta, 2) for delta in deltas)))


def _distance(axes: Sequence[str], point: Column) -> Column:
    return _euclidean_norm([F.col(axis) - point[axis] for axis in axes])


def _distance_to_box(axes: Sequence[str], cell: Column) -> Column:
    return _euclidean_norm(
        [
            F.greatest(
                cell["low"][axis] - F.col(axis),
                F.col(axis) - cell["high"][axis],
                F.lit(0.0),
            )
            for axis in axes
        ]
    )


def _orthant_code(axes: Sequence[str]) -> Column:
    """Encode a point's orthant, relative to its cell's centroid, as one character.

    The minimum and maximum of an axis are separated however the centroid is rounded, so every split makes progress.
    """
    code = F.lit(ord("0"))
    for bit, axis in enumerate(axes):
        value = F.col(axis)
        is_above = (value > F.col("low")[axis]) & (
            value >= F.least(F.col("centre")[axis], F.col("high")[axis])
        )
        code += is_above.cast("int") * 2**bit
    return F.char(code)


def _split_into_cells(
    points: DataFrame, keys: Sequence[str], axes: Sequence[str], cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf `_cell` and, per depth, the children (`_parts`) of each split cell."""
    cell_keys = [*keys, "_cell"]
    cell_stats = [
        F.struct(*(agg_func(axis).alias(axis) for axis in axes)).alias(name)
        for name, agg_func in (("low", F.min), ("centre", F.avg), ("high", F.max))
    ]
    points = points.withColumn("_cell", F.lit(""))
    splits: list[DataFrame] = []
    depth = 0
    while True:
        level_points = points.filter(F.length("_cell") == depth)
        cells = materialize(
            level_points.groupBy(*cell_keys).agg(
                F.count("*").alias("size"), *cell_stats
            ),
            "cells",
        )
        if depth:
            # A cell has at most 2 ** len(axes) children.
            children = F.collect_list(F.struct("_cell", "low", "centre", "high")).alias(
                "_parts"
            )
            splits.append(
                cells.groupBy(
                    *keys, F.substring("_cell", 1, depth - 1).alias("_parent")
                ).agg(children)
            )
        oversized = cells.filter(F.col("size") > cell_size)
        if oversized.isEmpty():
            return points, [
                split.withColumnRenamed("_parent", "_cell") for split in splits
            ]
        child_cell = F.concat_ws(
            "", "_cell", F.when(F.col("size").isNotNull(), _orthant_code(axes))
        )
        points = (
            join_lookup(points, oversized, cell_keys)
            .withColumn("_cell", child_cell)
            .select(*points.columns)
        )
        if not is_auto_broadcastable(oversized):
            points = materialize(points, "points")
        depth += 1


def _search_cells(
    assignments: DataFrame,
    points: DataFrame,
    cell_keys: Sequence[str],
    axes: Sequence[str],
    label: str,
) -> DataFrame:
    """Add the nearest point's `label` and distance to each (probe, cell) pair, breaking ties by smallest label."""

    def find_nearest(probes: pa.Table, cell: pa.Table) -> pa.Table:
        if not cell.num_rows:
            nulls = pa.nulls(probes.num_rows)
            labelled = probes.append_column(
                label, nulls.cast(cell.schema.field(label).type)
            )
            return labelled.append_column("distance", nulls.cast(pa.float64()))
        cell = cell.sort_by(label)
        coordinates = [
            (probes[axis].to_numpy(), cell[axis].to_numpy()) for axis in axes
        ]
        nearest_idx = np.zeros(probes.num_rows, dtype=int)
        min_sq_dists = np.zeros(probes.num_rows)
        batch_size = max(1, DISTANCES_PER_STEP // cell.num_rows)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, probes.num_rows, batch_size)
        ):
            sq_dists = sum(
                (probe_coords[batch, None] - cell_coords) ** 2
                for probe_coords, cell_coords in coordinates
            )
            nearest_idx[batch], min_sq_dists[batch] = sq_dists.argmin(
                axis=1
            ), sq_dists.min(axis=1)
        labelled = probes.append_column(label, cell[label].take(nearest_idx))
        return labelled.append_column("distance", pa.array(np.sqrt(min_sq_dists)))

    salt_counts = assignments.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / PROBES_PER_SEARCH).alias("_searches")
    )
    probe_salt = F.pmod(F.xxhash64(*assignments.columns), F.col("_searches")).alias(
        "_search"
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_searches") - 1)).alias("_search")
    probes = join_lookup(assignments, salt_counts, cell_keys, "inner").select(
        *assignments.columns, probe_salt
    )
    cells = join_lookup(points, salt_counts, cell_keys, "inner").select(
        *cell_keys, *axes, label, all_salts
    )
    schema = (
        StructType(list(probes.schema))
        .add(label, points.schema[label].dataType)
        .add("distance", DoubleType())
    )
    cogrouped = probes.groupBy(*cell_keys, "_search").cogroup(
        cells.groupBy(*cell_keys, "_search")
    )
    return cogrouped.applyInArrow(find_nearest, schema).drop("_search")


def _assign_nearest_cells(
    probes: DataFrame,
    splits: Sequence[DataFrame],
    keys: Sequence[str],
    axes: Sequence[str],
) -> DataFrame:
    """Assign each probe a leaf `_cell` by descending to the child with the nearest centroid at every split."""

    def distance_sort_key(child: Column) -> Column:
        return F.struct(_distance(axes, child["centre"]), child["_cell"].alias("_cell"))

    next_cell = F.coalesce(
        F.array_min(F.transform("_parts", distance_sort_key))["_cell"], "_cell"
    )
    assignments = probes.withColumn("_cell", F.lit(""))
    for split in splits:
        assignments = (
            join_lookup(assignments, split, [*keys, "_cell"])
            .withColumn("_cell", next_cell)
            .drop("_parts")
        )
    return assignments


def _find_cells_in_radius(
    probes: DataFrame,
    radius: Column,
    splits: Sequence[DataFrame],
    keys: Sequence[str],
    axes: Sequence[str],
) -> DataFrame:
    """Pair each probe with every leaf `_cell` whose bounding box is closer than `radius`, or with an unsplit root."""
    child = F.col("_part")
    assignments = probes.withColumn("_cell", F.lit(""))
    for split in splits:
        assignments = (
            join_lookup(assignments, split, [*keys, "_cell"])
            .withColumn("_part", F.explode_outer("_parts"))
            .filter(child.isNull() | (_distance_to_box(axes, child) < radius))
            .select(*probes.columns, F.coalesce(child["_cell"], "_cell").alias("_cell"))
        )
    return assignments


def nearest_neighbours(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    label: str,
    epsilon: float = 0.0,
    cell_size: int = DEFAULT_CELL_SIZE,
) -> DataFrame:
    """Return each distinct probe with the `label` and `distance` of the nearest candidate with the same keys.

    Both are null if there is no candidate. Distances are Euclidean and at most (1 + epsilon) times the true
    minimum. Supports up to seven axes, which must not contain nulls.
    """
    cell_keys = [*keys, "_cell"]
    distinct_points = materialize(
        candidates.groupBy(*keys, *axes).agg(F.min(label).alias(label)), "points"
    )
    points, splits = _split_into_cells(distinct_points, keys, axes, cell_size)
    if not splits:
        assignments = probes.distinct().withColumn("_cell", F.lit(""))
        return _search_cells(assignments, points, cell_keys, axes, label).drop("_cell")

    assignments = materialize(
        _assign_nearest_cells(probes.distinct(), splits, keys, axes), "visits"
    )
    first_pass = _search_cells(
        assignments, points, cell_keys, axes, label
    ).withColumnRenamed("_cell", "_home")
    first_pass = materialize(first_pass, "nearest")
    nearby_cells = _find_cells_in_radius(
        first_pass, F.col("distance") / (1 + epsilon), splits, keys, axes
    ).filter("_cell != _home")
    assignments = materialize(nearby_cells.select(*assignments.columns), "visits")
    second_pass = _search_cells(assignments, points, cell_keys, axes, label)
    matches = first_pass.drop("_home").unionByName(second_pass.drop("_cell"))
    return first_per_key(matches, probes.columns, ["distance", label])
