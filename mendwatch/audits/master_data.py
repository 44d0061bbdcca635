"""Audits of gaps and overlaps in the plant's master data, with counts of the affected rechecks."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.columns import CHECKPOINT_KEY, MACHINE_KEY, SHOP, WORK_ORDER_KEY
from mendwatch.defaults import RUN_AT, RUN_DAY
from mendwatch.functions.codes import is_recheck, shop, normalize_code
from mendwatch.functions.times import (
    cast_to_date,
    is_effective_at,
    is_effective_on,
    timestamp_literal,
)
from mendwatch.operators.joins import join_lookup
from mendwatch.plans.names import checkpoint_texts, machine_texts
from mendwatch.plans.ownership import (
    filter_to_owned_shops,
    ownership_periods,
    ownership_timeline,
)
from mendwatch.sources.tables import MasterData, Tables
from mendwatch.storage import materialize


def compare_validity_rules(
    departments: DataFrame, checks: DataFrame, run_at: datetime
) -> DataFrame:
    """Evaluate each distinct ownership period under both reports' rules, which differ only on its close date."""
    recheck_counts = checks.filter(is_recheck()).groupBy("comp_code", shop()).count()
    return join_lookup(
        ownership_periods(departments).distinct(), recheck_counts, SHOP
    ).select(
        "comp_code",
        F.col("shop").alias("code"),
        "dept_code",
        "start_date",
        "close_date",
        is_effective_on(F.lit(run_at.date())).alias("valid_by_day"),
        is_effective_at(run_at).alias("valid_by_instant"),
        F.zeroifnull("count").alias("rechecks"),
    )


def find_unowned_rechecks(
    checks: DataFrame, departments: DataFrame, run_at: datetime
) -> DataFrame:
    """Return the rechecked orders and machines whose shop has no owner at `run_at`, with the cause."""
    shops = ownership_periods(departments).groupBy(*SHOP)
    shops = shops.agg(
        F.bool_or(is_effective_at(run_at)).alias("owned"),
        F.max("close_date").alias("last_close_date"),
    )
    cause = (
        F.when(F.col("equipment_code").isNull(), "no_equipment")
        .when(F.col("owned").isNull(), "unknown_shop")
        .otherwise("not_in_force")
    )
    rechecks = checks.filter(is_recheck()).select(
        *WORK_ORDER_KEY, "equipment_code", shop()
    )
    unowned_rechecks = join_lookup(rechecks, shops, SHOP).filter("owned is not true")
    return unowned_rechecks.select(
        *rechecks.columns, cause.alias("cause"), "last_close_date"
    ).distinct()


def _with_owner_as_of(
    df: DataFrame, timeline: DataFrame, day: Column, output_col: str
) -> DataFrame:
    periods = timeline.select(F.struct(*timeline.columns).alias("span"))
    same_shop = [F.col(key) == F.col("span")[key] for key in SHOP]
    in_period = (F.col("span.from_day") <= day) & (
        F.col("span.until_day").isNull() | (day < F.col("span.until_day"))
    )
    return (
        df.join(periods, [*same_shop, in_period], "left")
        .withColumn(output_col, F.col("span.dept_code"))
        .drop("span")
    )


def attribute_owners(
    checks: DataFrame, departments: DataFrame, run_day: date
) -> DataFrame:
    """Assign each recheck a single owner as of its completion date and a single owner as of `run_day`."""
    timeline = materialize(ownership_timeline(departments), "timeline")
    rechecks = (
        checks.filter(is_recheck())
        .select(*WORK_ORDER_KEY, "equipment_code", "done_on")
        .distinct()
    )
    with_historical_owner = _with_owner_as_of(
        rechecks.select("*", shop()), timeline, cast_to_date("done_on"), "dept_then"
    )
    return _with_owner_as_of(
        with_historical_owner, timeline, F.lit(run_day), "dept_now"
    ).drop("shop")


def find_ownership_conflicts(
    checks: DataFrame, departments: DataFrame, run_day: date
) -> DataFrame:
    """Return the periods up to `run_day` in which a shop had no owner or multiple owners, with recheck counts.

    Every shop in the master data or the rechecks starts with an unowned period whose `first_day` is null.
    """
    rechecks = checks.filter(is_recheck() & F.col("equipment_code").isNotNull())
    daily_counts = materialize(
        rechecks.groupBy(
            "comp_code", shop(), cast_to_date("done_on").alias("day")
        ).count(),
        "days",
    )
    timeline = ownership_timeline(departments).drop("dept_code")
    shops = daily_counts.select(*SHOP).union(
        ownership_periods(departments).select(*SHOP)
    )
    initial_gaps = shops.unionByName(timeline, allowMissingColumns=True).groupBy(*SHOP)
    initial_gaps = initial_gaps.agg(
        F.min("from_day").alias("until_day"), F.lit(0).alias("owners")
    )
    conflicts = timeline.filter(
        (F.col("owners") != 1) & (F.col("from_day") <= F.lit(run_day))
    )

    last_day = F.least(F.date_sub("until_day", 1), F.lit(run_day)).alias("last_day")
    periods = conflicts.unionByName(initial_gaps, allowMissingColumns=True)
    periods = periods.select(
        *SHOP, F.col("from_day").alias("first_day"), last_day, "owners"
    )
    nested_counts = daily_counts.select(F.struct(*daily_counts.columns).alias("booked"))
    same_shop = [F.col(key) == F.col("booked")[key] for key in SHOP]
    in_period = F.col("booked.day").between(
        F.coalesce("first_day", "booked.day"), F.col("last_day")
    )
    total_rechecks = F.zeroifnull(F.sum("booked.count")).alias("rechecks")
    return (
        periods.join(nested_counts, [*same_shop, in_period], "left")
        .groupBy(*periods.columns)
        .agg(total_rechecks)
    )


def suggest_machine_codes(checks: DataFrame, equipment: DataFrame) -> DataFrame:
    """Suggest matches for rechecked machine codes missing from `equipment`, ignoring case and surrounding spaces.

    If several codes match, prefer the one that is already normalized, then the lexicographically smallest.
    """
    known_machines = machine_texts(equipment).select(*MACHINE_KEY)
    normalized_code = normalize_code("equipment_code").alias("tidy")
    best_match = F.min(
        F.struct(F.col("equipment_code") != normalized_code, "equipment_code")
    )["equipment_code"]
    return (
        checks.filter(is_recheck())
        .groupBy(*MACHINE_KEY)
        .agg(F.count("*").alias("rechecks"))
        .join(known_machines, list(MACHINE_KEY), "left_anti")
        .select("*", normalized_code)
        .join(
            known_machines.groupBy("comp_code", normalized_code).agg(
                best_match.alias("suggested_code")
            ),
            ["comp_code", "tidy"],
        )
        .select(*MACHINE_KEY, "suggested_code", "rechecks")
    )


def _find_lookup_mismatches(
    recheck_counts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    description_col: str,
    table_name: str,
) -> DataFrame:
    referenced_keys = (
        recheck_counts.dropna(subset=list(join_keys))
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("rechecks"))
    )
    lookup_counts = lookup.groupBy(*join_keys).agg(
        F.count("*").alias("matching_rows"),
        F.count_distinct(description_col).alias("distinct_texts"),
    )
    match_counts = referenced_keys.join(lookup_counts, list(join_keys), "left").fillna(
        0, ["matching_rows", "distinct_texts"]
    )
    return match_counts.filter("matching_rows != 1").withColumn(
        "lookup_table", F.lit(table_name)
    )


def find_description_gaps(checks: DataFrame, master: MasterData) -> DataFrame:
    """Return rechecked machines and checkpoints that do not have exactly one description row."""
    recheck_counts = materialize(
        checks.filter(is_recheck()).groupBy(*CHECKPOINT_KEY).count(), "checkpoints"
    )
    machine_mismatches = _find_lookup_mismatches(
        recheck_counts,
        machine_texts(master.equipment),
        MACHINE_KEY,
        "equipment_name",
        "equipment",
    )
    checkpoint_mismatches = _find_lookup_mismatches(
        recheck_counts,
        checkpoint_texts(master.elements),
        CHECKPOINT_KEY,
        "element_name",
        "elements",
    )
    mismatches = checkpoint_mismatches.unionByName(
        machine_mismatches, allowMissingColumns=True
    )
    return mismatches.select(
        "lookup_table", *CHECKPOINT_KEY, "matching_rows", "distinct_texts", "rechecks"
    )


def find_unchecked(
    checks: DataFrame, master: MasterData, run_at: datetime, months: int = 12
) -> DataFrame:
    """Return master data checkpoints in owned shops with no initial check in the `months` up to `run_at`."""
    checkpoints = checkpoint_texts(master.elements).select(*CHECKPOINT_KEY, shop())
    checkpoints = (
        filter_to_owned_shops(checkpoints, master.departments, run_at)
        .select(*CHECKPOINT_KEY)
        .distinct()
    )
    checks_to_date = checks.filter(F.col("start_time") <= timestamp_literal(run_at))
    latest_checks = checks_to_date.groupBy(*CHECKPOINT_KEY).agg(
        F.max("start_time").alias("last_checked")
    )
    is_stale = F.col("last_checked") < timestamp_literal(run_at) - F.make_ym_interval(
        months=F.lit(months)
    )
    return checkpoints.join(latest_checks, list(CHECKPOINT_KEY), "left").filter(
        F.col("last_checked").isNull() | is_stale
    )


def section_validity(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Report whether each ownership period is effective for a run, and how many rechecks depend on it."""
    tables = Tables(spark, data_dir)
    return compare_validity_rules(tables.departments, tables.checks, run_at)


def unreported_rechecks(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the rechecks that the daily report silently drops."""
    tables = Tables(spark, data_dir)
    return find_unowned_rechecks(tables.checks, tables.departments, run_at)


def owner_at_done_date(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each recheck's point-in-time shop owner, since the reports attribute all history to the current owner."""
    tables = Tables(spark, data_dir)
    return attribute_owners(tables.checks, tables.departments, run_day)


def ownership_conflicts(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return ownership conflicts. A run drops the shop's rows during a gap and duplicates them during an overlap."""
    tables = Tables(spark, data_dir)
    return find_ownership_conflicts(tables.checks, tables.departments, run_day)


def mistyped_machine_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for machine codes with case or whitespace errors.

    These errors leave a recheck without a machine name or exclude it from the report.
    """
    tables = Tables(spark, data_dir)
    return suggest_machine_codes(tables.checks, tables.equipment)


def description_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing descriptions, which appear blank, and duplicate ones, which fan out the daily report's rows."""
    tables = Tables(spark, data_dir)
    return find_description_gaps(tables.checks, tables.master)


def unchecked_checkpoints(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return checkpoints with no work order in the past year, including those that have never had one."""
    tables = Tables(spark, data_dir)
    return find_unchecked(tables.checks, tables.master, run_at)
