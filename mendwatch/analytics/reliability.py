"""Repair reliability: repeat faults, streaks of failed rechecks, time between alarms, and survival analysis."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendwatch.analytics.populations import get_findings, all_not_null
from mendwatch.columns import CHECKPOINT_KEY, MACHINE_KEY
from mendwatch.defaults import HISTORY_END
from mendwatch.functions.codes import (
    CHECK_TYPE_LABELS,
    check_type,
    is_alarm,
    is_not_ok,
    is_ok,
    is_recheck,
)
from mendwatch.functions.times import cast_to_date, timestamp_literal, to_epoch_micros
from mendwatch.operators.sequences import OrderedGroups, min_after, join_next_event
from mendwatch.sources.tables import Tables

HORIZON_DAYS = (7, 30, 90, 180, 365)


def find_repeat_faults(
    checks: DataFrame, max_gap: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return passed rechecks followed by a new finding at the same checkpoint within `max_gap`."""
    passed_rechecks = checks.filter(
        is_ok()
        & all_not_null(*CHECKPOINT_KEY)
        & (F.col("start_time") <= F.col("close_date"))
    )
    passed_rechecks = passed_rechecks.select(
        *CHECKPOINT_KEY, "work_order_no", "close_date"
    )
    findings = get_findings(checks).select(
        *CHECKPOINT_KEY, "start_time", "work_order_no"
    )
    with_next_finding = join_next_event(
        passed_rechecks, "close_date", findings, "start_time", CHECKPOINT_KEY
    )
    return with_next_finding.filter(
        F.col("next.start_time") - F.col("close_date") <= F.lit(max_gap)
    ).select(
        *passed_rechecks.columns,
        F.col("next.work_order_no").alias("next_work_order_no"),
        F.col("next.start_time").alias("next_start_time"),
    )


def find_failure_streaks(checks: DataFrame, min_visits: int = 3) -> DataFrame:
    """Find streaks of at least `min_visits` consecutive failed visits to a checkpoint.

    A visit groups the rechecks with the same timestamp and fails if any of them fails. Failed visits belong to
    the same streak exactly when they share the next passed visit.
    """
    rechecks = checks.filter(is_recheck() & all_not_null(*CHECKPOINT_KEY, "close_date"))
    rechecks = rechecks.withColumn("position", to_epoch_micros(F.col("close_date")))
    visits = rechecks.groupBy(*CHECKPOINT_KEY, "position", "close_date").agg(
        F.bool_or(is_not_ok()).alias("failed")
    )
    return (
        OrderedGroups(
            rechecks.select(*CHECKPOINT_KEY, "position"), CHECKPOINT_KEY, "position"
        )
        .scan(
            visits,
            min_after("recovered_at", F.when(~F.col("failed"), F.col("close_date"))),
        )
        .filter("failed")
        .groupBy(*CHECKPOINT_KEY, "recovered_at")
        .agg(
            F.min("close_date").alias("first_failure"),
            F.max("close_date").alias("last_failure"),
            F.count("*").alias("visits"),
        )
        .filter(F.col("visits") >= min_visits)
        .select(
            *CHECKPOINT_KEY, "first_failure", "last_failure", "visits", "recovered_at"
        )
    )


def measure_alarm_gaps(checks: DataFrame) -> DataFrame:
    """Compute the mean, min and max days between consecutive alarm dates for machines with at least two."""
    alarm_days = (
        checks.filter(is_alarm())
        .select(*MACHINE_KEY, cast_to_date("start_time").alias("day"))
        .distinct()
    )
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy(*MACHINE_KEY).orderBy("day"))
    ).cast("long")
    return (
        alarm_days.withColumn("gap", gap_days)
        .groupBy(*MACHINE_KEY)
        .agg(
            F.count("*").alias("alarm_days"),
            F.max("day").alias("last_alarm_day"),
            F.avg("gap").alias("mean_gap_days"),
            F.min("gap").alias("min_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
        .filter("alarm_days >= 2")
    )


def estimate_survival(
    checks: DataFrame, end: date, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Estimate the Kaplan-Meier survival probability of passed repairs per check type and horizon in days.

    The failure event is the checkpoint's next finding. Repairs that have not failed before `end` are right-censored.
    """
    is_eligible = (
        is_ok() & all_not_null(*CHECKPOINT_KEY) & check_type().isin(*CHECK_TYPE_LABELS)
    )
    repairs = checks.filter(
        is_eligible & (F.col("close_date") < timestamp_literal(end))
    ).select(*CHECKPOINT_KEY, check_type(), "close_date")
    findings = (
        get_findings(checks)
        .filter(F.col("start_time") < timestamp_literal(end))
        .select(*CHECKPOINT_KEY, "start_time")
    )
    duration_days = F.datediff(
        F.coalesce(cast_to_date("next.start_time"), F.lit(end)),
        cast_to_date("close_date"),
    )
    life_table = (
        join_next_event(repairs, "close_date", findings, "start_time", CHECKPOINT_KEY)
        .groupBy("check_type", duration_days.alias("days"))
        .agg(F.count("*").alias("ended"), F.count("next").alias("failed"))
        .withColumn(
            "at_risk",
            F.sum("ended").over(
                Window.partitionBy("check_type").orderBy(F.desc("days"))
            ),
        )
    )
    failures_within_horizon = F.when(
        F.col("days") <= F.col("horizon_days"), F.col("failed")
    ).otherwise(0)
    return (
        life_table.withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .groupBy("check_type", "horizon_days")
        .agg(
            F.sum("ended").alias("spells"),
            F.sum(failures_within_horizon).alias("failures"),
            F.product(1 - failures_within_horizon / F.col("at_risk")).alias("survival"),
        )
    )


def repeat_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repairs that passed their recheck but had a new finding within 30 days."""
    return find_repeat_faults(Tables(spark, data_dir).checks)


def not_ok_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkpoints that failed three or more consecutive rechecks, with their recovery times."""
    return find_failure_streaks(Tables(spark, data_dir).checks)


def time_between_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on the days between alarms for each machine."""
    return measure_alarm_gaps(Tables(spark, data_dir).checks)


def repair_survival(
    spark: SparkSession, data_dir: str, end: date = HISTORY_END
) -> DataFrame:
    """Estimate survival probabilities for passed repairs, censoring those that have not yet failed."""
    return estimate_survival(Tables(spark, data_dir).checks, end)
