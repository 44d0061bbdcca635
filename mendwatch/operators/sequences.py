"""Skew-tolerant running aggregates over the preceding or following rows of ordered groups.

A window processes each group in one task. To avoid that, large groups are detected by sampling and recursively split
into slices until none is oversized. Windows run within each slice and are combined with the other slices' aggregates.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendwatch.functions.times import to_epoch_micros
from mendwatch.operators.joins import broadcast_if_small, join_lookup
from mendwatch.storage import materialize

SLICE_ROWS_SETTING = "spark.mendwatch.sliceRows"
DEFAULT_SLICE_ROWS = 250_000
# The sampled row count at which a group or slice is split, and the maximum number of boundaries per split.
MIN_SLICES = 3
CUTS_AT_A_TIME = 127


class RunningAggregate(NamedTuple):
    """An output column that aggregates `value` over all preceding or all following rows, or null if there are none."""

    name: str
    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]

    def over(self, partition_by: Sequence[str], order: str) -> Column:
        # Always use a growing frame, reversing the sort if needed: a shrinking frame takes quadratic time.
        window = Window.partitionBy(*partition_by).orderBy(self.direction(order))
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(name: str, value: Column) -> RunningAggregate:
    return RunningAggregate(name, value, F.max, F.greatest, F.asc)


def min_after(name: str, value: Column) -> RunningAggregate:
    return RunningAggregate(name, value, F.min, F.least, F.desc)


def sum_before(name: str, value: Column) -> RunningAggregate:
    return RunningAggregate(
        name,
        value,
        F.sum,
        lambda left, right: F.coalesce(left + right, left, right),
        F.asc,
    )


class OrderedGroups:
    """Groups of rows, each ordered by the integer column `position`.

    `df` is sampled once, on construction, to choose slice boundaries. It must contain the keys and the position, and
    need not be deduplicated. The boundaries only affect how work is distributed, never the results.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], position: str):
        self.keys = keys
        self.position = position
        rows_per_slice = int(
            df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        sample = materialize(
            df.select(*keys, position).filter(F.rand(seed=1) < 1 / rows_per_slice),
            "sample",
        )
        quantiles = F.expr(
            f"array({', '.join(str(n / (CUTS_AT_A_TIME - 1)) for n in range(CUTS_AT_A_TIME))})"
        )
        bounds = F.array_distinct(F.percentile_approx(position, quantiles)).alias(
            "_cuts"
        )
        # Per level, the boundaries (`_cuts`) for each slice that is still oversized after the previous levels.
        self._levels: list[DataFrame] = []
        self._most_slices = 0
        while True:
            by_slice = (
                self._sliced(sample).filter("_slice.after").groupBy(*keys, "_slice")
            )
            oversized = by_slice.agg(bounds, F.count("*").alias("_size")).filter(
                F.col("_size") >= MIN_SLICES
            )
            if not (num_oversized := oversized.count()):
                break
            level = materialize(oversized.drop("_size"), "cuts")
            self._levels.append(
                broadcast_if_small(level, num_oversized * CUTS_AT_A_TIME)
            )
            self._most_slices += num_oversized * (2 * CUTS_AT_A_TIME + 1)

    def scan(self, df: DataFrame, *aggs: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate. Rows with equal positions may or may not include one another.

        Helper columns are kept in the result so that a subsequent scan needs no further shuffle.
        """
        if not self._levels:
            return df.withColumns(
                {agg.name: agg.over(self.keys, self.position) for agg in aggs}
            )
        if "_slice" not in df.columns:
            # Many identical rows may fall exactly on a boundary, so salt them by source partition ID.
            df = self._sliced(df).withColumn(
                "_salt", F.when(~F.col("_slice.after"), F.spark_partition_id())
            )
        slice_keys = [*self.keys, "_slice"]
        partials = df.withColumns(
            {agg.name: agg.over([*slice_keys, "_salt"], self.position) for agg in aggs}
        )
        slice_totals = (
            df.filter("_large")
            .groupBy(*slice_keys)
            .agg(*(agg.aggregate(agg.value).alias(agg.name) for agg in aggs))
        )
        prefix_cols = [
            agg._replace(value=F.col(agg.name))
            .over(self.keys, "_slice")
            .alias(agg.name)
            for agg in aggs
        ]
        prefix_totals = slice_totals.select(
            *slice_keys, F.struct(*prefix_cols).alias("_beyond")
        )
        return (
            join_lookup(
                partials,
                broadcast_if_small(prefix_totals, self._most_slices),
                slice_keys,
            )
            .withColumns(
                {
                    agg.name: agg.combine(F.col(agg.name), F.col("_beyond")[agg.name])
                    for agg in aggs
                }
            )
            .drop("_beyond")
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice`: the last boundary (`cut`) at or before a row, if any, and whether the row is `after` it."""
        position = F.col(self.position)
        bounds = F.col("_cuts")
        root_slice = F.struct(
            F.lit(None).cast("long").alias("cut"), F.lit(True).alias("after")
        )
        df = df.withColumns({"_slice": root_slice, "_large": F.lit(False)})
        for level in self._levels:
            insertion_index = F.aggregate(
                F.lit(
                    [2**power for power in reversed(range(CUTS_AT_A_TIME.bit_length()))]
                ),
                F.lit(0),
                lambda index, step: F.when(
                    F.get(bounds, index + step - 1) <= position, index + step
                ).otherwise(index),
            )
            lower_bound = F.coalesce(F.get(bounds, insertion_index - 1), "_slice.cut")
            child_slice = F.struct(
                F.col("_cut").alias("cut"),
                (~position.eqNullSafe(F.col("_cut"))).alias("after"),
            )
            df = (
                join_lookup(df, level, [*self.keys, "_slice"])
                .withColumn("_cut", lower_bound)
                .withColumns(
                    {
                        "_slice": child_slice,
                        "_large": F.col("_large") | bounds.isNotNull(),
                    }
                )
                .drop("_cuts", "_cut")
            )
        return df


def label_runs(groups: OrderedGroups, df: DataFrame, value: str) -> DataFrame:
    """Label runs of consecutive rows with equal `value` (null-safe). Positions must be unique within a group.

    Adds run_no, numbered from 1 within the group, and next_run_at, the position at which the next run starts.
    """
    position = F.col(groups.position)
    is_run_start = F.col("_previous").isNull() | ~F.col("_previous")[value].eqNullSafe(
        F.col(value)
    )
    with_previous = groups.scan(df, max_before("_previous", F.struct(position, value)))
    with_run_counts = groups.scan(
        with_previous.withColumn("_starts", is_run_start.cast("long")),
        sum_before("_runs_before", F.col("_starts")),
        min_after("next_run_at", F.when(F.col("_starts") == 1, position)),
    )
    run_no = F.coalesce("_runs_before", F.lit(0)) + F.col("_starts")
    return with_run_counts.select(*df.columns, run_no.alias("run_no"), "next_run_at")


def join_next_event(
    df: DataFrame,
    ts_col: str,
    events: DataFrame,
    event_ts_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join each distinct row of `df` to the first strictly later event in its group (a forward as-of join).

    The new struct column `next` holds the event's timestamp and other columns, or null. Ties resolve to the smallest
    struct. Timestamps must not be null. Both sides are unioned into one timeline to avoid a range join.
    """
    payload_cols = [
        name for name in events.columns if name not in (*keys, event_ts_col)
    ]
    # Events get even positions and rows of `df` odd ones, so a row sorts after an event with the same timestamp.
    timeline = df.withColumn(
        "_position", 2 * to_epoch_micros(F.col(ts_col)) + 1
    ).unionByName(
        events.select(
            *keys,
            (2 * to_epoch_micros(F.col(event_ts_col))).alias("_position"),
            F.struct(event_ts_col, *payload_cols).alias("_event"),
        ),
        allowMissingColumns=True,
    )
    with_next = OrderedGroups(timeline, keys, "_position").scan(
        timeline, min_after("next", F.col("_event"))
    )
    return (
        with_next.filter(F.col("_event").isNull())
        .select(*df.columns, "next")
        .distinct()
    )
