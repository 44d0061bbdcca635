"""Change feed audits: work order status history, late or out-of-order changes, and column corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.columns import WORK_ORDER_KEY
from mendwatch.functions.times import cast_to_date
from mendwatch.operators.joins import join_lookup
from mendwatch.operators.sequences import OrderedGroups, label_runs, min_after
from mendwatch.plans.changes import get_latest_versions
from mendwatch.sources.tables import Tables


def _group_versions_by_order(changes: DataFrame) -> OrderedGroups:
    return OrderedGroups(
        changes.select(*WORK_ORDER_KEY, "change_no"), WORK_ORDER_KEY, "change_no"
    )


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Collapse each order's consecutive versions with the same status into one period.

    Returning to an earlier status starts a new period.
    """
    versions = changes.select(
        *WORK_ORDER_KEY, "change_no", "status", "loaded_at"
    ).distinct()
    return (
        label_runs(_group_versions_by_order(changes), versions, "status")
        .groupBy(*WORK_ORDER_KEY, F.col("run_no").alias("period_no"), "status")
        .agg(
            F.min("change_no").alias("from_change"),
            F.min("next_run_at").alias("until_change"),
            F.count("*").alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )


def measure_lateness(changes: DataFrame, backdated_after_days: int = 7) -> DataFrame:
    """Measure duplicate deliveries, out-of-order changes and backdated changes per company and load day."""
    load_day = cast_to_date("loaded_at").alias("load_day")
    age_days = (
        F.datediff(cast_to_date("loaded_at"), cast_to_date("done_on"))
        .cast("long")
        .alias("age")
    )
    versions = changes.groupBy(*WORK_ORDER_KEY, "change_no", "loaded_at", age_days).agg(
        F.count("*").alias("deliveries")
    )
    return (
        _group_versions_by_order(changes)
        .scan(versions, min_after("newer_loaded_at", F.col("loaded_at")))
        .groupBy("comp_code", load_day)
        .agg(
            F.sum("deliveries").alias("delivered_rows"),
            F.count("*").alias("change_count"),
            F.count_if(F.col("newer_loaded_at") < F.col("loaded_at")).alias(
                "overtaken"
            ),
            F.count_if(F.col("age") > backdated_after_days).alias("backdated"),
            F.max("age").alias("max_age_days"),
        )
    )


def count_column_changes(checks: DataFrame, changes: DataFrame) -> DataFrame:
    """Count, per column, existing orders whose latest value in the change feed matches none of their history rows.

    A change counts as `filled` if the column was null in all of those rows, and as `corrected` otherwise.
    """
    non_key_cols = [name for name in checks.columns if name not in WORK_ORDER_KEY]
    latest_versions = get_latest_versions(changes).select(
        *WORK_ORDER_KEY, F.struct(*non_key_cols).alias("newest")
    )
    checks_by_order = join_lookup(
        checks, latest_versions, WORK_ORDER_KEY, "inner"
    ).groupBy(*WORK_ORDER_KEY)
    change_flags = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"bool_and(not {name} <=> newest.{name})").alias("altered"),
            F.expr(f"bool_and({name} is null)").alias("was_null"),
        )
        for name in non_key_cols
    )
    return (
        checks_by_order.agg(F.array(*change_flags).alias("columns"))
        .select(F.inline("columns"))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("changed_orders"),
            F.count_if(F.col("altered") & F.col("was_null")).alias("filled"),
            F.count_if(F.col("altered") & ~F.col("was_null")).alias("corrected"),
        )
    )


def work_order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status periods of every work order in the change feed."""
    return build_status_periods(Tables(spark, data_dir).changes)


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late and out-of-order changes to help size the lookback window for incremental runs."""
    return measure_lateness(Tables(spark, data_dir).changes)


def correction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile corrections by column. Mutable columns are unsafe in an upsert key and can move rows between months."""
    tables = Tables(spark, data_dir)
    return count_column_changes(tables.checks, tables.changes)
