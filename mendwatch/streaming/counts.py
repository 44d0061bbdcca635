"""Streaming counts of OK and not OK work orders per shop and day."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.columns import SHOP, WORK_ORDER_KEY
from mendwatch.functions.codes import is_not_ok, is_ok, shop
from mendwatch.functions.times import cast_to_date
from mendwatch.operators.joins import join_lookup
from mendwatch.plans.changes import get_latest_versions
from mendwatch.sources.tables import Tables
from mendwatch.storage import cached, new_scratch_path
from mendwatch.streaming.live_table import LiveTable, due
from mendwatch.streaming.versions import (
    LOAD_DAY,
    locate_previous_versions,
    track_latest_versions,
)

SHOP_DAY = (*SHOP, "done_day")
COUNT_COLUMNS = ("ok_orders", "not_ok_orders")
COUNTS_SCHEMA = "comp_code string, shop string, done_day date, ok_orders bigint, not_ok_orders bigint"


def _sum_count_deltas(*dfs: DataFrame) -> DataFrame:
    deltas = reduce(
        DataFrame.unionByName, (df.select(*SHOP_DAY, *COUNT_COLUMNS) for df in dfs)
    )
    totals = deltas.groupBy(*SHOP_DAY).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    return totals.filter("ok_orders != 0 or not_ok_orders != 0").withColumn(
        "done_month", F.trunc("done_day", "month")
    )


class DailyOutcomes(LiveTable):
    """Count outcomes using only the latest version of each work order, as tracked in the state store.

    `counted` stores each version's contribution, partitioned by load day, so that the next version can retract it.
    A batch reads it only for previously seen orders and their load days, and rewrites only months whose counts change.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = self._table(
            "counts", f"{COUNTS_SCHEMA}, done_month date", ["done_month"]
        )
        version_ddl = f"work_order_no string, change_no bigint, {LOAD_DAY} date"
        self.counted = self._table(
            "counted", f"{COUNTS_SCHEMA}, {version_ddl}", [LOAD_DAY]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        has_done_date = F.col("done_on").isNotNull()
        indicators = [
            F.when(has_done_date & outcome, 1).otherwise(0).cast("long")
            for outcome in (is_ok(), is_not_ok())
        ]
        counts = (
            indicator.alias(name) for indicator, name in zip(indicators, COUNT_COLUMNS)
        )
        return track_latest_versions(
            stream,
            "change_no",
            shop(),
            cast_to_date("done_on").alias("done_day"),
            *counts,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if marks := due(self.counts, batch_id):
            order_keys, partition_filter = locate_previous_versions(batch)
            previous = join_lookup(
                self.counted.read().filter(partition_filter),
                order_keys,
                WORK_ORDER_KEY,
                "left_semi",
            )
            retractions = get_latest_versions(previous).withColumns(
                {name: -F.col(name) for name in COUNT_COLUMNS}
            )
            with cached(_sum_count_deltas(retractions, batch)) as deltas:
                months = [
                    month
                    for (month,) in deltas.select("done_month").distinct().collect()
                ]
                month_filter = F.col("done_month").isin(months)
                self.counts.replace_where(
                    month_filter,
                    _sum_count_deltas(self.counts.read().filter(month_filter), deltas),
                    marks,
                )
        if marks := due(self.counted, batch_id):
            self.counted.append(batch.drop("seen_before", "load_days"), marks)

    def read(self) -> DataFrame:
        return self.counts.read().drop("done_month")


def stream_daily_outcomes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the feed's OK and not OK orders per shop and day. Reuse `folder` to resume from its checkpoint."""
    live_table = DailyOutcomes(
        spark, folder or new_scratch_path(spark, "daily-outcomes")
    )
    return live_table.catch_up(Tables(spark, data_dir).stream(live_table.source))
