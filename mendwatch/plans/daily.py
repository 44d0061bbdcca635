"""The daily report: readings before and after every rechecked repair, OK or not, with its owning department."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mendwatch.columns import DETAIL_COLUMNS, SHOP
from mendwatch.defaults import RUN_AT
from mendwatch.functions.codes import is_recheck, report_type, shop
from mendwatch.functions.times import timestamp_literal
from mendwatch.operators.dedupe import fingerprint
from mendwatch.plans.names import every_name, with_names
from mendwatch.plans.ownership import filter_to_owned_shops, owners_at
from mendwatch.sources.schemas import CHECKS
from mendwatch.sources.tables import MasterData, Tables

REPORT_COLUMNS = (
    "comp_code",
    "dept_code",
    "done_on",
    "grp",
    "report_type",
    *DETAIL_COLUMNS,
)
LOOKUP_COLUMNS = ("dept_code", "equipment_name", "element_name")
FACT_COLUMNS = tuple(name for name in REPORT_COLUMNS if name not in LOOKUP_COLUMNS)
# The work order columns that the report reads.
INPUT_COLUMNS = ("status", *(name for name in FACT_COLUMNS if name in CHECKS.names))
MONTH_COLUMNS = ("year", "month")

# Columns that are not copied from the work order are strings.
REPORT_SCHEMA = StructType(
    [
        CHECKS[name] if name in CHECKS.names else StructField(name, StringType())
        for name in REPORT_COLUMNS
    ]
)

# Maps internal column names to the published names that dashboards use.
PUBLISHED_COLUMN_NAMES = {
    "comp_code": "COMPANY_CODE",
    "dept_code": "DEPARTMENT",
    "done_on": "DONE_DATE",
    "grp": "GROUP",
    "report_type": "REPORT_TYPE",
    "work_order_no": "WORK_ORDER_NO.",
    "shop": "SHOP",
    "equipment_code": "EQUIPMENT_CODE",
    "equipment_name": "EQUIPMENT_NAME",
    "element_code": "ELEMENT_CODE",
    "element_name": "ELEMENT_NAME",
    "c1f1": "PRE_MOTOR/JT-1",
    "c1f2": "PRE_DRIVEN_EQUIPMENT/JT-2",
    "c1f3": "PRE_JT-3",
    "c1f4": "PRE_JT-4",
    "c1f5": "PRE_JT-5",
    "c1f6": "PRE_JT-6",
    "health1": "PRE_HEALTH_CONDITION",
    "start_time": "PRE_CHECKING_DATE",
    "c2f1": "POST_MOTOR/JT-1",
    "c2f2": "POST_DRIVEN_EQUIPMENT/JT-2",
    "c2f3": "POST_JT-3",
    "c2f4": "POST_JT-4",
    "c2f5": "POST_JT-5",
    "c2f6": "POST_JT-6",
    "health2": "POST_HEALTH_CONDITION",
    "close_date": "POST_CHECKING_DATE",
    "work_done": "WORK_DONE_DETAIL",
    "end_time": "ACTION_TAKEN_DATE",
    "man_hours": "MAN_HOURS",
    "remarks": "REMARKS",
}


def report_facts(
    checks: DataFrame, master: MasterData, run_at: datetime, carry: Sequence[str] = ()
) -> DataFrame:
    """Select the report's work order columns for rechecks in owned shops, without deduplicating."""
    rechecks = checks.filter(is_recheck()).select("*", shop(), report_type())
    return filter_to_owned_shops(rechecks, master.departments, run_at).select(
        *FACT_COLUMNS, *carry
    )


def described(
    facts: DataFrame, master: MasterData, run_at: datetime, drop_repeats: bool = False
) -> DataFrame:
    """Enrich facts with master data, returning one row per fact, owner, equipment name and element name.

    The three lookups have no duplicates, so distinct facts yield distinct rows. The report can therefore deduplicate
    before the joins fan out, in the same shuffle as the name lookup.
    """
    return with_names(facts, master, every_name, drop_repeats).join(
        owners_at(master.departments, run_at), list(SHOP)
    )


def recheck_report(
    checks: DataFrame, master: MasterData, run_at: datetime, carry: Sequence[str] = ()
) -> DataFrame:
    """Build the deduplicated report for the given work orders, with ownership as of `run_at`.

    `carry` lists extra input columns to pass through, such as change_no; they are part of the deduplication key.
    """
    facts = report_facts(checks, master, run_at, carry)
    return described(facts, master, run_at, drop_repeats=True).select(
        *REPORT_COLUMNS, *carry
    )


def build_narrow_report(
    checks: DataFrame, master: MasterData, run_at: datetime
) -> DataFrame:
    """Build the report with only codes, names and hours, preserving row counts while shuffling far less data."""
    columns = (*SHOP, "work_order_no", "equipment_code", "element_code", "man_hours")
    facts = report_facts(checks, master, run_at).select(
        *columns, *fingerprint(FACT_COLUMNS)
    )
    return described(facts, master, run_at, drop_repeats=True).select(
        *columns, *LOOKUP_COLUMNS
    )


def with_published_names(report: DataFrame) -> DataFrame:
    return report.toDF(
        *(PUBLISHED_COLUMN_NAMES.get(name, name) for name in report.columns)
    )


def with_internal_names(report: DataFrame) -> DataFrame:
    """Reverse with_published_names, leaving columns that already have internal names unchanged."""
    internal_names = {
        published: name for name, published in PUBLISHED_COLUMN_NAMES.items()
    }
    return report.toDF(*(internal_names.get(name, name) for name in report.columns))


def with_month(report: DataFrame) -> DataFrame:
    """Add the year and month partition columns, derived from done_on."""
    return report.withColumns({"year": F.year("done_on"), "month": F.month("done_on")})


def in_months(first: date, last: date) -> Column:
    """Return a partition filter for the months from `first` to `last`, inclusive."""
    month_index = F.col("year") * 12 + F.col("month")
    return month_index.between(
        first.year * 12 + first.month, last.year * 12 + last.month
    )


def done_within(start: date, end: date) -> Column:
    """Return a predicate for start <= done_on < end that can be pushed down to the Parquet scan."""
    return (F.col("done_on") >= timestamp_literal(start)) & (
        F.col("done_on") < timestamp_literal(end)
    )


def daily_recheck_report(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Build the report for the full history, with published column names."""
    tables = Tables(spark, data_dir)
    return with_published_names(recheck_report(tables.checks, tables.master, run_at))


def report_for_day(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2020, 4, 1),
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Build the report for work booked on `day`. Ownership is as of `run_at`, not `day`."""
    tables = Tables(spark, data_dir)
    return recheck_report(
        tables.checks.filter(done_within(day, day + timedelta(days=1))),
        tables.master,
        run_at,
    )


def report_preview(
    spark: SparkSession, data_dir: str, size: int = 10, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return up to `size` arbitrary report rows to preview before writing.

    Reads one batch of facts, and fetches more only if duplicates leave it short.
    """
    tables = Tables(spark, data_dir)
    facts = report_facts(tables.checks, tables.master, run_at).withColumn(
        "print", fingerprint(FACT_COLUMNS)[0]
    )
    collected = batch = facts.limit(size).toArrow()
    while batch.num_rows == size and len(seen := collected["print"].unique()) < size:
        batch = (
            facts.filter(~F.col("print").isin(seen.to_pylist())).limit(size).toArrow()
        )
        collected = pa.concat_tables([collected, batch])
    preview_facts = (
        spark.createDataFrame(collected, facts.schema).drop("print").distinct()
    )
    return (
        described(preview_facts, tables.master, run_at)
        .select(*REPORT_COLUMNS)
        .limit(size)
    )
