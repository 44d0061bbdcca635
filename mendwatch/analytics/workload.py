"""Maintenance workload analytics: repair hours, turnaround times and backlog."""

from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendwatch.analytics.populations import get_distinct_rechecks, all_not_null
from mendwatch.columns import SHOP
from mendwatch.defaults import HISTORY_END, HISTORY_START, RUN_AT, RUN_DAY
from mendwatch.functions.codes import (
    CANCELLED_STATUS,
    OPEN_STATUS,
    PENDING_STATUS,
    TERMINAL_STATUSES,
    is_not_ok,
    shop,
)
from mendwatch.functions.times import cast_to_date, seconds_between
from mendwatch.operators.quantiles import exact_quantiles
from mendwatch.plans.changes import current_checks
from mendwatch.plans.ownership import owners_at
from mendwatch.sources.tables import Tables

WAIT_INTERVALS = {
    "to_repair": ("start_time", "end_time"),
    "to_recheck": ("end_time", "close_date"),
}
WAIT_QUANTILES = {
    "median_seconds": Fraction(1, 2),
    "p90_seconds": Fraction(9, 10),
    "max_seconds": Fraction(1),
}
AGE_LIMITS_DAYS = (7, 30, 90)


def allocate_repair_hours(
    checks: DataFrame, departments: DataFrame, run_at: datetime
) -> DataFrame:
    """Sum repair hours by department and month.

    Hours are split equally among a shop's owners. Hours for unowned shops are assigned to a null department.
    """
    rechecks = get_distinct_rechecks(
        checks.filter(F.col("man_hours") > 0),
        "comp_code",
        shop(),
        F.trunc(cast_to_date("done_on"), "month").alias("done_month"),
        "man_hours",
        F.when(is_not_ok(), F.col("man_hours")).otherwise(0.0).alias("not_ok_hours"),
    )
    hour_cols = ("man_hours", "not_ok_hours")
    owners = owners_at(departments, run_at).filter(all_not_null("dept_code"))
    owners = owners.withColumn("owners", F.count("*").over(Window.partitionBy(*SHOP)))
    return (
        rechecks.groupBy(*SHOP, "done_month")
        .agg(*(F.sum(name).alias(name) for name in hour_cols))
        .join(owners, list(SHOP), "left")
        .groupBy("comp_code", "dept_code", "done_month")
        .agg(
            *(
                F.sum(F.col(name) / F.coalesce("owners", F.lit(1))).alias(name)
                for name in hour_cols
            )
        )
    )


def compute_wait_percentiles(checks: DataFrame) -> DataFrame:
    """Compute the exact median, p90 and maximum finding-to-repair and repair-to-recheck times per work group."""
    valid_checks = checks.filter(
        F.col("end_time").between(F.col("start_time"), F.col("close_date"))
    )
    wait_times = get_distinct_rechecks(
        valid_checks,
        "comp_code",
        "grp",
        *(
            seconds_between(*WAIT_INTERVALS[interval]).alias(interval)
            for interval in WAIT_INTERVALS
        ),
    )
    interval_structs = (
        F.struct(F.lit(interval).alias("leg"), F.col(interval).alias("seconds"))
        for interval in WAIT_INTERVALS
    )
    wait_times = wait_times.select(
        "comp_code", "grp", F.inline(F.array(*interval_structs))
    )
    quantiles = exact_quantiles(
        wait_times, ["comp_code", "grp", "leg"], "seconds", WAIT_QUANTILES
    )
    return quantiles.withColumnRenamed("size", "rechecks")


def count_backlog(checks: DataFrame, start: date, end: date) -> DataFrame:
    """Count open orders per shop at the end of each day in [`start`, `end`), omitting days with no open orders.

    Each order contributes a delta of +1 on its open date and -1 on its close date. Deltas are aggregated per shop
    before date ranges are exploded into days, so an order's processing cost does not depend on its duration.
    """
    orders = (
        checks.filter(all_not_null("equipment_code"))
        .groupBy("comp_code", shop(), "work_order_no")
        .agg(
            F.min(cast_to_date("start_time")).alias("opened"),
            F.max(cast_to_date("close_date")).alias("closed"),
            F.count_if(F.col("status") == CANCELLED_STATUS).alias("cancellations"),
        )
    )
    open_day = F.greatest("opened", F.lit(start))
    close_day = F.least("closed", F.lit(end))
    deltas = (
        F.struct(day.alias("day"), F.lit(delta).alias("step"))
        for day, delta in ((open_day, 1), (close_day, -1))
    )
    shop_window = Window.partitionBy(*SHOP).orderBy("day")
    running_totals = (
        orders.filter(
            all_not_null("opened")
            & (F.col("cancellations") == 0)
            & (open_day < close_day)
        )
        .select(*SHOP, F.inline(F.array(*deltas)))
        .groupBy(*SHOP, "day")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "open_orders": F.sum("step").over(shop_window),
                "next_day": F.lead("day").over(shop_window),
            }
        )
    )
    backlog_day = F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias(
        "backlog_day"
    )
    return running_totals.filter("open_orders > 0").select(
        *SHOP, backlog_day, "open_orders"
    )


def compute_backlog_aging(checks: DataFrame, run_day: date) -> DataFrame:
    """Count orders awaiting repair or recheck per shop, in total and above each age threshold.

    An order is open if none of its rows is rechecked or cancelled. Its age is measured from its earliest initial check.
    """
    status = F.col("status")
    orders = (
        checks.filter(
            status.isin(OPEN_STATUS, PENDING_STATUS, *TERMINAL_STATUSES)
            & all_not_null("equipment_code")
        )
        .groupBy("comp_code", shop(), "work_order_no")
        .agg(
            F.bool_or(status.isin(*TERMINAL_STATUSES)).alias("settled"),
            F.when(F.bool_or(status == PENDING_STATUS), "recheck")
            .otherwise("repair")
            .alias("waiting_for"),
            F.datediff(F.lit(run_day), F.min(cast_to_date("start_time")))
            .cast("long")
            .alias("age"),
        )
    )
    overdue_counts = (
        F.count_if(F.col("age") > days).alias(f"over_{days}_days")
        for days in AGE_LIMITS_DAYS
    )
    grouped_open_orders = orders.filter("not settled").groupBy(*SHOP, "waiting_for")
    return grouped_open_orders.agg(
        F.count("*").alias("open_orders"),
        *overdue_counts,
        F.max("age").alias("oldest_days"),
    )


def man_hours_by_department(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Allocate monthly hours to departments. Unlike sums over the daily report, totals reconcile with booked hours."""
    tables = Tables(spark, data_dir)
    return allocate_repair_hours(tables.checks, tables.departments, run_at)


def repair_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repair and recheck turnaround percentiles for each work group."""
    return compute_wait_percentiles(Tables(spark, data_dir).checks)


def open_backlog(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Return the daily count of orders awaiting repair or recheck in each shop."""
    return count_backlog(Tables(spark, data_dir).checks, start, end)


def backlog_aging(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Apply the change feed and summarize the age of open orders, which do not yet appear in either report."""
    tables = Tables(spark, data_dir)
    return compute_backlog_aging(current_checks(tables.checks, tables.changes), run_day)
