"""Track work order versions in Spark's state store so that batches avoid scanning the stored history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwatch.columns import WORK_ORDER_KEY
from mendwatch.functions.times import cast_to_date

LOAD_DAY = "load_day"


def seen_before() -> Column:
    """Return an aggregate expression that is true if the key appeared in an earlier batch.

    Relies on the current timestamp being fixed per batch, even on replay.
    """
    return (F.min("batch_time") != F.max("batch_time")).alias("seen_before")


def with_batch_time(stream: DataFrame) -> DataFrame:
    return stream.withColumn("batch_time", F.current_timestamp())


def track_latest_versions(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """For each order in a batch, return `columns` and LOAD_DAY from its latest version across all batches so far.

    `seen_before` flags orders that may have an earlier version, and `load_days` lists the LOAD_DAY partitions to check.
    """
    load_day = cast_to_date("loaded_at").alias(LOAD_DAY)
    latest = F.max_by(F.struct(*columns, load_day), "change_no").alias("newest")
    load_days = F.collect_set(load_day).alias("load_days")
    orders = (
        with_batch_time(changes)
        .groupBy(*WORK_ORDER_KEY)
        .agg(latest, seen_before(), load_days)
    )
    return orders.select(*WORK_ORDER_KEY, "newest.*", "seen_before", "load_days")


def locate_previous_versions(versions: DataFrame) -> tuple[DataFrame, Column]:
    """Return the keys of orders that may already be stored and a partition filter on their load days.

    `versions` is a batch from `track_latest_versions`. Only the load days are collected to the driver.
    """
    seen_orders = versions.filter("seen_before")
    load_days = [
        day
        for (day,) in seen_orders.select(F.explode("load_days")).distinct().collect()
    ]
    return seen_orders.select(*WORK_ORDER_KEY), F.col(LOAD_DAY).isin(load_days)
