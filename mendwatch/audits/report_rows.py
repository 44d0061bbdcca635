"""Audits that explain why a work order is duplicated in, or missing from, a report."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.columns import WORK_ORDER_KEY
from mendwatch.defaults import RUN_AT
from mendwatch.functions.codes import is_ok
from mendwatch.plans.daily import build_narrow_report
from mendwatch.plans.on_demand import (
    DEFAULT_FORM,
    ReportForm,
    done_between,
    select_rechecks,
)
from mendwatch.sources.tables import MasterData, Tables

CANDIDATE_KEYS = {
    "order": WORK_ORDER_KEY,
    "order_department": (*WORK_ORDER_KEY, "dept_code"),
    "order_department_names": (
        *WORK_ORDER_KEY,
        "dept_code",
        "equipment_name",
        "element_name",
    ),
}
FANOUT_CAUSES = {
    "owners": "dept_code",
    "equipment_names": "equipment_name",
    "element_names": "element_name",
}


def audit_keys(df: DataFrame, candidates: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return duplicate and null statistics for each named candidate key.

    All candidates share one pre-aggregation over their combined columns, so the input is computed and shuffled once.
    """
    all_columns = dict.fromkeys(name for keys in candidates.values() for name in keys)
    base_counts = df.groupBy(*all_columns).count()

    def audit_candidate(candidate: str, keys: Sequence[str]) -> DataFrame:
        has_null_key = reduce(or_, (F.col(key).isNull() for key in keys))
        return (
            base_counts.groupBy(*keys)
            .agg(F.sum("count").alias("held_by"))
            .agg(
                F.lit(candidate).alias("candidate"),
                F.count("*").alias("key_values"),
                F.count_if(F.col("held_by") > 1).alias("repeated_values"),
                F.zeroifnull(F.max("held_by")).alias("most_rows"),
                F.zeroifnull(F.sum(F.when(has_null_key, F.col("held_by")))).alias(
                    "null_rows"
                ),
            )
        )

    return reduce(
        DataFrame.unionByName,
        (audit_candidate(candidate, keys) for candidate, keys in candidates.items()),
    )


def find_fanout(report: DataFrame) -> DataFrame:
    """Return work orders with multiple report rows and their distinct owner and name counts, including nulls."""
    order_stats = report.groupBy(*WORK_ORDER_KEY).agg(
        F.count("*").alias("report_rows"),
        *(
            F.count_distinct(F.struct(column)).alias(cause)
            for cause, column in FANOUT_CAUSES.items()
        ),
        F.sum("man_hours").alias("reported_hours"),
    )
    return order_stats.filter("report_rows > 1")


def reconcile_row_counts(
    checks: DataFrame, master: MasterData, form: ReportForm, run_at: datetime
) -> DataFrame:
    """Return work orders whose row counts differ between the on-demand and daily reports.

    Only OK rechecks for the form's company and date range are compared.
    """
    in_date_range = done_between(F.lit(form.from_date), F.lit(form.to_date))
    in_scope = checks.filter(
        is_ok() & (F.col("comp_code") == form.comp_code) & in_date_range
    )
    on_demand = select_rechecks(in_scope, master.departments, form)
    daily = build_narrow_report(in_scope, master.of_company(form.comp_code), run_at)
    counts = (
        on_demand.select("work_order_no", F.lit(False).alias("daily"))
        .unionByName(daily.select("work_order_no", F.lit(True).alias("daily")))
        .groupBy("work_order_no")
        .agg(
            F.count_if(~F.col("daily")).alias("on_demand_rows"),
            F.count_if("daily").alias("daily_rows"),
        )
    )
    finding = (
        F.when(F.col("daily_rows") == 0, "only_on_demand")
        .when(F.col("on_demand_rows") == 0, "only_daily")
        .otherwise("count_differs")
    )
    return counts.filter("on_demand_rows != daily_rows").withColumn("finding", finding)


def merge_key_audit(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Check whether any candidate key could serve as the report's primary key in an upsert."""
    tables = Tables(spark, data_dir)
    return audit_keys(
        build_narrow_report(tables.checks, tables.master, run_at), CANDIDATE_KEYS
    )


def report_fanout(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return work orders whose hours would be overcounted in a sum over the daily report."""
    tables = Tables(spark, data_dir)
    return find_fanout(build_narrow_report(tables.checks, tables.master, run_at))


def generation_reconciliation(
    spark: SparkSession,
    data_dir: str,
    form: ReportForm = DEFAULT_FORM,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Return the row count differences a user will see when migrating from the on-demand to the daily report."""
    tables = Tables(spark, data_dir)
    return reconcile_row_counts(tables.checks, tables.master, form, run_at)
