"""Jobs that export on-demand reports to files and parse those files back into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.columns import DETAIL_COLUMNS
from mendwatch.jobs.runlog import RunLog
from mendwatch.operators.dedupe import first_per_key
from mendwatch.plans.export_layout import (
    COMPANY_NAME,
    build_banner_columns,
    format_heading,
    parse_records,
    format_record,
)
from mendwatch.plans.on_demand import (
    DEFAULT_FORM,
    ReportForm,
    ok_report,
    ok_reports,
    request_form_fields,
)
from mendwatch.sinks.exports import ExportFolder
from mendwatch.sinks.lake import LakeTable
from mendwatch.sources.tables import MasterData, Tables
from mendwatch.storage import new_scratch_path


def get_session_user(spark: SparkSession) -> str:
    return spark.sql("select current_user()").first()[0]


def export_form(
    tables: Tables,
    form: ReportForm,
    output_dir: str,
    user_name: str | None = None,
    company_name: str = COMPANY_NAME,
) -> DataFrame:
    """Write a user's export for a form, overwriting their previous one, and return its (sno, line_text) records.

    `user_name` defaults to the session user.
    """
    user_name = user_name or get_session_user(tables.spark)
    with RunLog(tables.spark, f"{output_dir}/run_logs") as log, log.phase(
        f"export for {user_name}"
    ):
        tables.verify("checks", *MasterData._fields)
        request_id = F.lit(1).alias("request_id")
        banner = tables.spark.range(1, numPartitions=1).select(
            *build_banner_columns(form.fields(), company_name)
        )
        records = ExportFolder(tables.spark, output_dir).write(
            banner.select(
                request_id,
                F.lit(user_name).alias("user_name"),
                format_heading().alias("line_text"),
            ),
            ok_report(tables.checks, tables.master, form).select(
                request_id, format_record().alias("line_text")
            ),
        )
    return records.drop("request_id")


def export_latest_requests(
    tables: Tables, output_dir: str, company_name: str = COMPANY_NAME
) -> DataFrame:
    """Write every user's export for their latest stored request, and return its banner and record_count."""
    with RunLog(tables.spark, f"{output_dir}/run_logs") as log, log.phase(
        "export for all users"
    ):
        tables.verify("checks", "report_requests", *MasterData._fields)
        latest = first_per_key(
            tables.requests,
            ["user_name"],
            [F.desc("requested_at"), F.desc("request_id")],
        )
        banners = latest.select(
            "user_name",
            "request_id",
            *build_banner_columns(request_form_fields(), company_name),
        )
        records = ExportFolder(tables.spark, output_dir).write(
            banners.withColumn("line_text", format_heading()),
            ok_reports(tables.checks, tables.master, latest).withColumn(
                "line_text", format_record()
            ),
        )
    counts = records.groupBy("request_id").count()
    record_count = F.zeroifnull("count").alias("record_count")
    return banners.join(counts, "request_id", "left").select(
        *banners.columns, record_count
    )


def import_export(lines: DataFrame, table: LakeTable) -> None:
    """Parse and store every export line with its raw text, partitioned by line_kind: heading, good or quarantined.

    The typed fields are only reliable in the `good` partition.
    """
    line_kind = (
        F.when(F.col("is_heading"), "heading")
        .when(F.col("well_formed"), "good")
        .otherwise("quarantined")
    )
    classified_lines = (
        parse_records(lines)
        .withColumn("line_kind", line_kind)
        .drop("is_heading", "well_formed")
    )
    table.replace(classified_lines, ["line_kind"])


def recheck_ok_export(
    spark: SparkSession,
    data_dir: str,
    form: ReportForm = DEFAULT_FORM,
    user_name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the OK rechecks that match a form, and return the numbered records."""
    return export_form(
        Tables(spark, data_dir),
        form,
        output_dir or new_scratch_path(spark, "exports"),
        user_name,
    )


def user_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each user's latest request, and return one row per export."""
    return export_latest_requests(
        Tables(spark, data_dir), output_dir or new_scratch_path(spark, "exports")
    )


def export_read_back(
    spark: SparkSession, data_dir: str, form: ReportForm = DEFAULT_FORM
) -> DataFrame:
    """Round-trip an export: write it, parse its text, and return the valid lines as typed records."""
    export_dir = new_scratch_path(spark, "exports")
    user_name = get_session_user(spark)
    export_form(Tables(spark, data_dir), form, export_dir, user_name)
    imported = LakeTable(spark, f"{export_dir}/imported", gather=False)
    import_export(ExportFolder(spark, export_dir).read_lines(user_name), imported)
    return imported.read().filter(F.col("line_kind") == "good").select(*DETAIL_COLUMNS)
