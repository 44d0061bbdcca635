"""Recheck pass rates by organisation, day, verdict, machine and countermeasure."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendwatch.analytics.populations import get_distinct_rechecks, all_not_null
from mendwatch.columns import MACHINE_KEY, SHOP, WORK_ORDER_KEY
from mendwatch.defaults import RUN_AT
from mendwatch.functions.codes import (
    check_type,
    is_not_ok,
    is_ok,
    is_recheck,
    shop,
    verdict,
)
from mendwatch.functions.text import normalize_text
from mendwatch.functions.times import cast_to_date
from mendwatch.operators.dedupe import top_n_per_key
from mendwatch.plans.names import machine_texts, sole_name
from mendwatch.plans.ownership import owners_at
from mendwatch.sources.tables import Tables


def roll_up_outcomes(
    checks: DataFrame, departments: DataFrame, run_at: datetime
) -> DataFrame:
    """Count distinct OK and not OK work orders per shop, department and company, plus a grand total.

    Orders in a shared shop belong to two departments, so the lower grains are not additive. Companies share no
    orders, so the grand total is the sum of the company counts.
    """
    rechecks = checks.filter(is_recheck()).select(
        *WORK_ORDER_KEY, shop(), is_ok().alias("ok")
    )
    grouping_sets = [
        [*WORK_ORDER_KEY, "dept_code", "shop"],
        [*WORK_ORDER_KEY, "dept_code"],
        [*WORK_ORDER_KEY],
    ]
    grain = F.when(F.grouping("dept_code") == 1, "company").when(
        F.grouping("shop") == 1, "department"
    )
    order_outcomes = (
        rechecks.join(owners_at(departments, run_at), list(SHOP))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grain.otherwise("shop").alias("grain"),
            F.bool_or("ok").alias("any_ok"),
            F.bool_and("ok").alias("all_ok"),
        )
    )
    output_grains = F.when(
        F.col("grain") == "company", F.lit(["company", "total"])
    ).otherwise(F.array("grain"))
    company = F.when(F.col("grain") != "total", F.col("comp_code")).alias("comp_code")
    return (
        order_outcomes.withColumn("grain", F.explode(output_grains))
        .groupBy("grain", company, "dept_code", "shop")
        .agg(
            F.count("*").alias("work_orders"),
            F.count_if("any_ok").alias("ok_orders"),
            F.count_if(~F.col("all_ok")).alias("not_ok_orders"),
        )
        .withColumn("ok_share", F.col("ok_orders") / F.col("work_orders"))
    )


def trend_outcomes(checks: DataFrame) -> DataFrame:
    """Count rechecks per shop and day, with a rolling 30-day failure rate that includes the current day."""
    rechecks = get_distinct_rechecks(
        checks.filter(all_not_null("done_on", "equipment_code")),
        "comp_code",
        shop(),
        cast_to_date("done_on").alias("done_day"),
        is_not_ok().alias("failed"),
    )
    daily_counts = rechecks.groupBy(*SHOP, "done_day").agg(
        F.count("*").alias("rechecks"), F.count_if("failed").alias("not_ok")
    )
    window_30d = (
        Window.partitionBy(*SHOP).orderBy(F.unix_date("done_day")).rangeBetween(-29, 0)
    )
    total_30d, failed_30d = (
        F.sum(name).over(window_30d) for name in ("rechecks", "not_ok")
    )
    return daily_counts.withColumns(
        {"rechecks_30d": total_30d, "not_ok_share_30d": failed_30d / total_30d}
    )


def count_transitions(checks: DataFrame) -> DataFrame:
    """Count verdict transitions from initial check to recheck, with each one's share of its initial verdict."""
    group_cols = ("comp_code", "check_type", "health_before")
    verdicts = (
        verdict("health1").alias("health_before"),
        verdict("health2").alias("health_after"),
    )
    rechecks = get_distinct_rechecks(checks, "comp_code", check_type(), *verdicts)
    counts = rechecks.groupBy(*group_cols, "health_after").agg(
        F.count("*").alias("rechecks")
    )
    return counts.withColumn(
        "share_of_before",
        F.col("rechecks") / F.sum("rechecks").over(Window.partitionBy(*group_cols)),
    )


def rank_machines(checks: DataFrame, equipment: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each shop's `top_n` machines by number of orders that failed a recheck. Break ties by lowest code."""
    failures = checks.filter(is_not_ok() & all_not_null("equipment_code")).groupBy(
        *MACHINE_KEY
    )
    failure_counts = failures.agg(
        F.count_distinct("work_order_no").alias("not_ok_orders")
    ).select("*", shop())
    ranked = top_n_per_key(
        failure_counts,
        SHOP,
        [F.desc("not_ok_orders"), "equipment_code"],
        top_n,
        "place",
    )
    with_names = ranked.join(
        sole_name(machine_texts(equipment), MACHINE_KEY, "equipment_name"),
        list(MACHINE_KEY),
        "left",
    )
    return with_names.select(
        *SHOP, "place", "equipment_code", "equipment_name", "not_ok_orders"
    )


def rate_countermeasures(checks: DataFrame) -> DataFrame:
    """Compute the pass rate and mean hours per countermeasure (ignoring case and spacing) and check type."""
    booked_hours = F.when(F.col("man_hours") > 0, F.col("man_hours"))
    rechecks = get_distinct_rechecks(
        checks.filter(all_not_null("countermeasure")),
        "countermeasure",
        check_type(),
        is_ok().alias("ok"),
        "man_hours",
    )
    return (
        rechecks.groupBy(normalize_text("countermeasure").alias("remedy"), "check_type")
        .agg(
            F.count("*").alias("rechecks"),
            F.avg(F.col("ok").cast("double")).alias("ok_share"),
            F.avg(booked_hours).alias("mean_hours"),
        )
        .filter(F.col("remedy") != "")
    )


def outcome_rollup(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Roll up recheck outcomes through the organisation hierarchy, with subtotals."""
    tables = Tables(spark, data_dir)
    return roll_up_outcomes(tables.checks, tables.departments, run_at)


def daily_outcome_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's daily recheck counts and rolling failure rate."""
    return trend_outcomes(Tables(spark, data_dir).checks)


def health_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health verdict transitions from before to after repair, per company and check type."""
    return count_transitions(Tables(spark, data_dir).checks)


def worst_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five machines in each shop with the most orders that failed a recheck."""
    tables = Tables(spark, data_dir)
    return rank_machines(tables.checks, tables.equipment)


def countermeasure_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass rate and mean labour hours per countermeasure and check type."""
    return rate_countermeasures(Tables(spark, data_dir).checks)
