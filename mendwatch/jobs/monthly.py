"""Read and backfill selected year/month partitions of a stored report without touching the others."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.columns import WORK_ORDER_KEY
from mendwatch.defaults import RUN_AT
from mendwatch.functions.codes import NOT_OK_REPORT
from mendwatch.functions.filters import ALL, fits
from mendwatch.functions.times import timestamp_literal
from mendwatch.jobs.daily import LOADED_THROUGH, read_watermark
from mendwatch.operators.joins import broadcast_if_small, join_lookup
from mendwatch.plans.changes import current_checks
from mendwatch.plans.daily import (
    MONTH_COLUMNS,
    PUBLISHED_COLUMN_NAMES,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    done_within,
    in_months,
    recheck_report,
    with_published_names,
    with_month,
    with_internal_names,
)
from mendwatch.sinks.file_lists import name_in_table
from mendwatch.sinks.lake import FILE_NAME, LakeTable
from mendwatch.sources.feed import get_consumed_changes
from mendwatch.sources.tables import MasterData, Tables
from mendwatch.storage import new_scratch_path


@dataclass(frozen=True)
class DashboardSelection:
    """Dashboard filter values. Both dates are inclusive bounds at midnight; see `fits` for the matching rules."""

    comp_code: str
    from_date: date
    to_date: date
    report_type: str = ALL
    dept_code: str = ALL
    grp: str = ALL


DEFAULT_SELECTION = DashboardSelection(
    "C1", date(2022, 10, 1), date(2023, 3, 31), NOT_OK_REPORT, dept_code="DP%"
)


def store_by_month(tables: Tables, folder: str, run_at: datetime) -> LakeTable:
    """Build the report from history and write it partitioned by year and month."""
    table = LakeTable(tables.spark, folder)
    table.replace(
        with_month(recheck_report(tables.checks, tables.master, run_at)), MONTH_COLUMNS
    )
    return table


def backfill(
    table: LakeTable, tables: Tables, first: date, last: date, run_at: datetime
) -> None:
    """Recompute the monthly partitions from `first` through `last` using the latest version of each work order.

    A partition that no longer has rows is emptied. Other partitions are not read. For a table maintained by the daily
    job, only changes up to that job's watermark are applied, since its next run will apply the rest.
    """
    tables.verify("checks", "check_changes", *MasterData._fields)
    has_watermark = LOADED_THROUGH in table.manifest().marks
    changes = (
        get_consumed_changes(tables.changes, read_watermark(table))
        if has_watermark
        else tables.changes
    )
    end_exclusive = date(last.year + last.month // 12, last.month % 12 + 1, 1)
    checks = current_checks(tables.checks, changes).filter(
        done_within(first.replace(day=1), end_exclusive)
    )
    report = with_month(recheck_report(checks, tables.master, run_at))
    has_published_names = (
        PUBLISHED_COLUMN_NAMES["comp_code"] in table.manifest().schema.names
    )
    table.replace_where(
        in_months(first, last),
        with_published_names(report) if has_published_names else report,
    )


def read_dashboard_rows(table: LakeTable, selection: DashboardSelection) -> DataFrame:
    """Return the rows matching the dashboard filters, pruning partitions outside the date range."""
    filtered_df = with_internal_names(table.read()).filter(
        in_months(selection.from_date, selection.to_date)
        & F.col("done_on").between(
            timestamp_literal(selection.from_date), timestamp_literal(selection.to_date)
        )
        & (F.col("comp_code") == selection.comp_code)
    )
    for name in ("report_type", "dept_code", "grp"):
        filtered_df = filtered_df.filter(fits(F.col(name), getattr(selection, name)))
    return filtered_df.select(*REPORT_COLUMNS)


def count_rows_from_manifests(table: LakeTable) -> DataFrame:
    """Count the rows and work orders an external reader sees through each partition manifest.

    The year and month are parsed from the manifest's partition path.
    """
    manifests = table.lists.per_partition()
    entries = pa.Table.from_pylist(
        [
            {"place": partition, "file": path and name_in_table(path)}
            for partition in manifests
            for path in manifests[partition] or [None]
        ],
        pa.schema({"place": pa.string(), "file": pa.string()}),
    )
    partition_columns = (
        F.str_to_map("place", F.lit("/"), F.lit("="))[name].try_cast("int").alias(name)
        for name in MONTH_COLUMNS
    )
    files_df = table.spark.createDataFrame(entries).select(*partition_columns, "file")

    report_df = table.spark.read.schema(REPORT_SCHEMA).parquet(
        *(path for paths in manifests.values() for path in paths)
    )
    counts = (
        report_df.withColumn("file", F.expr(FILE_NAME))
        .join(broadcast_if_small(files_df, len(entries)), "file")
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("report_type") == NOT_OK_REPORT).alias("not_ok_rows"),
            F.count_distinct(*WORK_ORDER_KEY).alias("work_orders"),
        )
    )
    return join_lookup(files_df.drop("file").distinct(), counts, MONTH_COLUMNS).fillna(
        0, counts.columns[2:]
    )


def partition_manifests(
    spark: SparkSession,
    data_dir: str,
    keep_from: date = date(2022, 1, 1),
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Return counts per partition manifest after a full load, an append, and an overwrite that drops old months."""
    tables = Tables(spark, data_dir)
    table = store_by_month(tables, new_scratch_path(spark, "monthly-report"), run_at)
    stage_counts = {"history": count_rows_from_manifests(table)}
    table.append(with_month(recheck_report(tables.changes, tables.master, run_at)))
    stage_counts["appended"] = count_rows_from_manifests(table)
    recent_checks = tables.checks.filter(
        F.col("done_on") >= timestamp_literal(keep_from)
    )
    table.replace(
        with_month(recheck_report(recent_checks, tables.master, run_at)), MONTH_COLUMNS
    )
    stage_counts["replaced"] = count_rows_from_manifests(table)
    return reduce(
        DataFrame.unionByName,
        (
            stage_counts[stage].select(F.lit(stage).alias("stage"), "*")
            for stage in stage_counts
        ),
    )


def report_month_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 4, 1),
    last: date = date(2023, 7, 1),
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Build the report from history, backfill a range of months with the corrections, and return the result."""
    tables = Tables(spark, data_dir)
    table = store_by_month(tables, new_scratch_path(spark, "monthly-report"), run_at)
    backfill(table, tables, first, last, run_at)
    return table.read()


def report_reader_filter(
    spark: SparkSession,
    data_dir: str,
    selection: DashboardSelection = DEFAULT_SELECTION,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Write the partitioned report and return the rows matching the dashboard filters."""
    table = store_by_month(
        Tables(spark, data_dir), new_scratch_path(spark, "monthly-report"), run_at
    )
    return read_dashboard_rows(table, selection)
