"""Run a suite of reports end to end in one scheduled job, from configuration to warehouse load."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.defaults import RUN_AT
from mendwatch.jobs.daily import DailyJob
from mendwatch.jobs.reports import REPORTS
from mendwatch.jobs.settings import JobSettings, ReportOutput
from mendwatch.plans.daily import with_internal_names
from mendwatch.sinks.warehouse import trial_schema
from mendwatch.storage import materialize, new_scratch_path

MID_JULY = datetime(2023, 7, 16)


def build_standard_suite(schema: str) -> dict[str, ReportOutput]:
    """Return output settings for the daily report, the rechecks it excludes, and man hours per department."""
    return {
        "report": ReportOutput(published_headings=True, warehouse_schema=schema),
        "unreported": ReportOutput(
            report=REPORTS["unreported_rechecks"], warehouse_schema=schema
        ),
        "hours": ReportOutput(
            report=REPORTS["man_hours_by_department"], warehouse_schema=schema
        ),
    }


def compute_stored_totals(job: DailyJob) -> DataFrame:
    """Return lake and warehouse row counts, plus warehouse man hours, per output and company."""

    def tag_rows(output_name: str, df: DataFrame, is_warehouse: bool) -> DataFrame:
        renamed_df = with_internal_names(df)
        hours = (
            F.col("man_hours")
            if is_warehouse and "man_hours" in renamed_df.columns
            else F.lit(None).cast("double")
        )
        hours_df = renamed_df.select("comp_code", hours.alias("hours"))
        return hours_df.withColumns(
            {"output_name": F.lit(output_name), "loaded": F.lit(is_warehouse)}
        )

    tagged_dfs = [
        tag_rows(name, job.lake.table(name).read(), False)
        for name in job.settings.outputs
    ]
    tagged_dfs += [
        tag_rows(name, job.spark.table(job.warehouse_table(name)), True)
        for name in job.settings.outputs
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("output_name", "comp_code")
        .agg(
            F.count_if(~F.col("loaded")).alias("lake_rows"),
            F.count_if("loaded").alias("warehouse_rows"),
            F.sum("hours").alias("man_hours"),
        )
    )


def scheduled_report_suite(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (MID_JULY, MID_JULY),
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Return the standard suite's totals after a full load, a run per cutoff, and a run for the remaining changes."""
    run_totals = []
    with trial_schema(spark) as schema:
        job = DailyJob(
            spark,
            JobSettings(
                data_dir, new_scratch_path(spark, "lake"), build_standard_suite(schema)
            ),
        )
        for run_no, until in enumerate([None, *cuts, None], 1):
            job.run(run_at, history_load=run_no == 1, until=until)
            run_totals.append(
                materialize(
                    compute_stored_totals(job).select(
                        F.lit(run_no).alias("run_no"), "*"
                    ),
                    "totals",
                )
            )
    return reduce(DataFrame.unionByName, run_totals)
