"""Tests that replaced outputs match a full rebuild and reprocess the full history only when necessary."""

from datetime import date, datetime
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mendwatch.defaults import RUN_AT
from mendwatch.jobs.daily import DailyJob
from mendwatch.jobs.reports import REPORTS
from mendwatch.jobs.settings import JobSettings, ReportOutput
from mendwatch.plans import changes, daily
from mendwatch.sources.tables import Tables
from tests.comparison import collect_sorted_rows
from tests.plant import (
    make_change,
    make_check,
    append_rows,
    make_machine,
    format_order_no,
    make_department_period,
    write_plant,
)


def overwrite_first_file(data_dir: str, table_name: str, rows: list[dict]) -> None:
    """Overwrite a table's first Parquet file with the given rows, preserving its schema."""
    path = f"{data_dir}/{table_name}.parquet/part-000.parquet"
    pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(path)), path)


def assert_matches_full_rebuild(job: DailyJob, run_at: datetime = RUN_AT) -> None:
    tables = Tables(job.spark, job.settings.data_dir)
    for name, output in job.settings.outputs.items():
        expected_df = output.report(
            changes.current_checks(tables.checks, tables.changes), tables.master, run_at
        )
        assert collect_sorted_rows(
            daily.with_internal_names(job.lake.table(name).read()).select(
                *expected_df.columns
            )
        ) == collect_sorted_rows(expected_df)


def test_incremental_run_joins_only_changed_orders_and_deduplicates_versions_once(
    spark, tmp_path, as_if_huge
):
    data_dir = write_plant(
        tmp_path / "data",
        checks=[make_check(number) for number in (1, 1, 2, 3, 4)],
        check_changes=[
            make_change(20, 2, man_hours=5.0),
            make_change(21, 4, man_hours=6.0),
        ],
        departments=[make_department_period(), make_department_period("DTWO")],
    )
    outputs = {
        "report": ReportOutput(published_headings=True, partition_columns=["year"]),
        "hours": ReportOutput(report=REPORTS["man_hours_by_department"]),
    }
    job = DailyJob(spark, JobSettings(data_dir, str(tmp_path), outputs))
    next_day = datetime(2023, 8, 2)
    job.run(RUN_AT, history_load=False)
    append_rows(
        data_dir,
        "check_changes",
        [
            make_change(10, 2, day=9),
            make_change(30, 3, day=9, status="CANC"),
            make_change(31, 5),
        ],
    )
    with (
        patch.object(
            daily, "report_facts", wraps=daily.report_facts
        ) as report_facts_spy,
        patch.object(
            changes, "first_per_key", wraps=changes.first_per_key
        ) as first_per_key_spy,
    ):
        job.run(next_day, history_load=False)

    assert collect_sorted_rows(
        report_facts_spy.call_args.args[0].select("work_order_no")
    ) == [(format_order_no(number),) for number in (2, 3, 5)]
    assert report_facts_spy.call_count == first_per_key_spy.call_count == 1
    assert_matches_full_rebuild(job, next_day)


@pytest.mark.parametrize(
    "altered",
    ["history", "file", "names", "foreign", "owners", "backdated", "feed", "table"],
)
def test_stored_rows_are_invalidated_when_dependencies_change(spark, tmp_path, altered):
    departments = [
        make_department_period(),
        make_department_period("DNEW", start_date=date(2023, 8, 5)),
    ]
    data_dir = write_plant(
        tmp_path / "data",
        checks=[make_check(1)],
        check_changes=[make_change(5, 2, day=10)],
        departments=departments,
    )
    sources = (
        {"equipment": {"path": f"{data_dir}/equipment.parquet", "format": "parquet"}}
        if altered == "foreign"
        else {}
    )
    job = DailyJob(
        spark,
        JobSettings(
            data_dir, str(tmp_path), {"report": ReportOutput()}, sources=sources
        ),
    )
    job.run(RUN_AT, history_load=False)
    table = job.lake.table("report")
    run_at = datetime(2023, 8, 9) if altered == "owners" else RUN_AT
    match altered:
        case "history":
            append_rows(data_dir, "checks", [make_check(3)])
        case "file":
            overwrite_first_file(data_dir, "checks", [make_check(1, man_hours=3.0)])
        case "names" | "foreign":
            append_rows(data_dir, "equipment", [make_machine("Blower")])
        case "backdated":
            append_rows(data_dir, "check_changes", [make_change(1, 1, man_hours=9.0)])
        case "feed":
            overwrite_first_file(
                data_dir, "check_changes", [make_change(5, 2, day=10, man_hours=3.0)]
            )
        case "table":
            table.append(table.read())
    append_rows(data_dir, "check_changes", [make_change(6, 4, day=20)])
    job.run(run_at, history_load=False)
    assert_matches_full_rebuild(job, run_at)
