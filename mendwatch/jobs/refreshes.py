"""Run the daily job with each refresh mode in a scratch lake directory and return the results.

Use these to preview a mode's effect on your own data before changing a production job.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.columns import WORK_ORDER_KEY
from mendwatch.defaults import RUN_AT
from mendwatch.jobs.daily import DailyJob
from mendwatch.jobs.settings import JobSettings, ReportOutput, replace_by_key
from mendwatch.plans.daily import MONTH_COLUMNS, recheck_report, with_internal_names
from mendwatch.sinks.outputs import (
    APPEND,
    MERGE,
    PROCESS,
    REPLACE,
    UPSERT,
    Lake,
    OutputSpec,
)
from mendwatch.sources.tables import Tables
from mendwatch.storage import new_scratch_path

REPORT_NAME = "recheck_report"


def create_scratch_job(
    spark: SparkSession, data_dir: str, output: ReportOutput, count_rows: bool = False
) -> DailyJob:
    """Create a daily job with a single output named REPORT_NAME in a new scratch lake directory."""
    return DailyJob(
        spark,
        JobSettings(
            data_dir, new_scratch_path(spark, "lake"), {REPORT_NAME: output}, count_rows
        ),
    )


def _run_full_then_incremental(job: DailyJob, run_at: datetime) -> DataFrame:
    job.run(run_at, history_load=True)
    job.run(run_at, history_load=False)
    return job.lake.table(REPORT_NAME).read()


def count_rows_per_report(report: DataFrame) -> DataFrame:
    """Count rows per company and report type. Accepts internal or published column names."""
    return with_internal_names(report).groupBy("comp_code", "report_type").count()


def compare_group_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Combine two groupBy(...).count() results into before and after columns, using 0 for missing groups."""
    group_keys = [name for name in before_df.columns if name != "count"]
    combined_df = before_df.withColumnRenamed("count", "rows_before").unionByName(
        after_df.withColumnRenamed("count", "rows_after"), allowMissingColumns=True
    )
    return combined_df.groupBy(*group_keys).agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("rows_before", "rows_after")
        )
    )


def report_replace(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the typical configuration: a full overwrite of one unpartitioned table with published column names."""
    job = create_scratch_job(
        spark, data_dir, ReportOutput(REPLACE, published_headings=True)
    )
    job.run(run_at, history_load=True)
    return job.lake.table(REPORT_NAME).read()


def report_append(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run a full load, then append an increment. Existing rows never change, so every order version is retained."""
    return _run_full_then_incremental(
        create_scratch_job(spark, data_dir, ReportOutput(MERGE, APPEND)), run_at
    )


def report_append_partitioned(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = datetime(2023, 7, 16),
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Count rows per month before and after appending two increments split at `cut`.

    Late-arriving rows are written to older partitions.
    """
    job = create_scratch_job(
        spark, data_dir, ReportOutput(MERGE, APPEND, partition_columns=MONTH_COLUMNS)
    )
    job.run(run_at, history_load=True)
    before_df = job.lake.table(REPORT_NAME).read()
    for until in (cut, None):
        job.run(run_at, history_load=False, until=until)
    after_df = job.lake.table(REPORT_NAME).read()
    return compare_group_counts(
        before_df.groupBy(*MONTH_COLUMNS).count(),
        after_df.groupBy(*MONTH_COLUMNS).count(),
    )


def report_upsert(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run a full load, then upsert an increment by work order and department, keeping the latest change per key."""
    output = ReportOutput(MERGE, UPSERT, primary_keys=(*WORK_ORDER_KEY, "dept_code"))
    return _run_full_then_incremental(
        create_scratch_job(spark, data_dir, output), run_at
    )


def report_reprocess(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run a full load, then merge an increment with a rule that replaces all existing rows of each incoming order."""
    output = ReportOutput(
        MERGE,
        PROCESS,
        primary_keys=WORK_ORDER_KEY,
        rule=replace_by_key,
        newest_only=True,
    )
    return _run_full_then_incremental(
        create_scratch_job(spark, data_dir, output), run_at
    )


def run_metrics(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run a full load and return the row counts logged for its read, filter, join and write steps."""
    job = create_scratch_job(spark, data_dir, ReportOutput(REPLACE), count_rows=True)
    job.run(run_at, history_load=True)
    return job.run_logs().filter("row_count is not null").select("step", "row_count")


def snapshot_manifest(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Count the rows an external reader sees through the manifest after a full load, an append and a compaction.

    The directory still contains the files superseded by compaction, so a reader that ignored the manifest would
    double-count rows.
    """
    job = create_scratch_job(spark, data_dir, ReportOutput(MERGE, APPEND))
    _run_full_then_incremental(job, run_at)
    table = job.lake.table(REPORT_NAME)
    table.compact()
    return count_rows_per_report(
        spark.read.parquet(*table.listed_files())
    ).withColumnRenamed("count", "row_count")


def _count_stored_rows(lake: Lake, output_names: Iterable[str]) -> DataFrame:
    counts = (
        lake.table(name).read().groupBy().count().withColumn("output_name", F.lit(name))
        for name in output_names
    )
    return reduce(DataFrame.unionByName, counts)


def refresh_outputs(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Apply one increment to four outputs and return the action taken and the before and after row counts for each.

    'replaced' uses replace mode and the others use append mode, but 'fresh' does not exist yet and 'rebuilt' is
    refreshed with `history_load=True`.
    """
    tables = Tables(spark, data_dir)
    append_spec = OutputSpec(MERGE, APPEND)
    specs = {
        "replaced": OutputSpec(REPLACE),
        "appended": append_spec,
        "rebuilt": append_spec,
        "fresh": append_spec,
    }
    lake = Lake(spark, new_scratch_path(spark, "lake"), specs)

    # Write each report to 'replaced' and read it back for the other outputs to avoid recomputing it.
    lake.refresh(
        "replaced",
        recheck_report(tables.checks, tables.master, run_at),
        history_load=True,
    )
    lake.refresh_all(
        dict.fromkeys(("appended", "rebuilt"), lake.table("replaced").read()),
        history_load=True,
    )
    counts_before = _count_stored_rows(lake, ("replaced", "appended", "rebuilt"))

    actions = lake.refresh_all(
        {"replaced": recheck_report(tables.changes, tables.master, run_at)},
        history_load=False,
    )
    increment = lake.table("replaced").read()
    actions |= lake.refresh_all(
        {"appended": increment, "fresh": increment}, history_load=False
    )
    actions |= lake.refresh_all({"rebuilt": increment}, history_load=True)

    action = F.map_from_arrays(F.lit(list(actions)), F.lit(list(actions.values())))[
        F.col("output_name")
    ]
    counts = compare_group_counts(counts_before, _count_stored_rows(lake, specs))
    return counts.select(
        "output_name", action.alias("action"), "rows_before", "rows_after"
    )
