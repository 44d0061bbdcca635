"""Tests for scheduled job outputs, logging and failure recovery, mostly through the CLI."""

import json
from datetime import date, datetime
from unittest.mock import patch

import pytest

from mendwatch.cli import main
from mendwatch.defaults import RUN_AT
from mendwatch.jobs.daily import ALREADY_REFRESHED, UNCHANGED, DailyJob, read_watermark
from mendwatch.jobs.incremental import CurrentReport, merge_changes, update_report
from mendwatch.jobs.monthly import backfill
from mendwatch.jobs.runlog import StepFailed
from mendwatch.jobs.settings import JobSettings, ReportOutput
from mendwatch.jobs.star import RecheckStarSchema, warehouse_star_load
from mendwatch.jobs.star_sql import MEMBERS_AND_FACTS_PER_LOAD
from mendwatch.plans.daily import MONTH_COLUMNS, REPORT_COLUMNS
from mendwatch.sinks.lake import LakeTable
from mendwatch.sinks.outputs import APPEND, MERGE
from mendwatch.sinks.warehouse import create_schema, trial_schema
from mendwatch.sources.schemas import SchemaMismatchError
from mendwatch.sources.tables import Tables
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.faults import stop_before_publishing
from tests.plant import (
    make_change,
    make_check,
    append_rows,
    drop_column,
    make_machine,
    format_order_no,
    make_department_period,
    write_plant,
)


def hours(table: LakeTable) -> list[tuple]:
    return [
        (int(order_no[2:]), man_hours)
        for order_no, man_hours in collect_sorted_rows(
            table.read().select("work_order_no", "man_hours")
        )
    ]


def test_daily_job_loads_warehouse_using_settings_file(spark, tmp_path, capsys):
    data_dir = write_plant(
        tmp_path / "data",
        checks=[make_check(1), make_check(2)],
        check_changes=[make_change(1, 2, man_hours=5.0)],
    )
    create_schema(spark, "daily_test", str(tmp_path / "warehouse"))
    output_config = {
        "refresh_type": "merge",
        "merge_type": "process",
        "rule": "mendwatch.jobs.settings:replace_by_key",
        "primary_keys": ["COMPANY_CODE", "WORK_ORDER_NO."],
        "partition_columns": ["year"],
        "published_headings": True,
        "warehouse_schema": "daily_test",
        "verify_load": True,
    }
    outputs = {
        "all": output_config,
        "log": {"refresh_type": "merge", "merge_type": "add_rows"},
    }
    settings_path = tmp_path / "job.json"
    settings_path.write_text(
        json.dumps(
            {
                "data_dir": data_dir,
                "lake_dir": str(tmp_path / "lake"),
                "outputs": outputs,
            }
        )
    )

    assert main(["daily", str(settings_path), "--history"], spark) == 0
    assert main(["daily", str(settings_path)], spark) == 0
    assert (
        capsys.readouterr().out
        == "all: replace\nlog: replace\nall: process\nlog: add_rows\n"
    )
    log_table = LakeTable(spark, str(tmp_path / "lake" / "log"))
    assert log_table.read().columns == list(REPORT_COLUMNS) and hours(log_table) == [
        (1, 2.0),
        (2, 2.0),
        (2, 5.0),
    ]
    warehouse_df = spark.table("daily_test.all").select(
        "`WORK_ORDER_NO.`", "MAN_HOURS", "year"
    )
    assert collect_sorted_rows(warehouse_df) == [
        (format_order_no(1), 2.0, 2022),
        (format_order_no(2), 5.0, 2022),
    ]


@pytest.mark.parametrize(
    "output", [{"refresh": "merge"}, {"rule": "mendwatch.jobs.settings:no_such_rule"}]
)
def test_invalid_settings_file_is_rejected_before_run(spark, tmp_path, capsys, output):
    settings_path = tmp_path / "job.json"
    settings_path.write_text(
        json.dumps(
            {
                "data_dir": "data",
                "lake_dir": str(tmp_path / "lake"),
                "outputs": {"x": output},
            }
        )
    )
    assert main(["daily", str(settings_path)], spark) == 1
    assert (
        "faulty settings" in capsys.readouterr().err
        and not (tmp_path / "lake").exists()
    )


def test_partial_failure_is_logged_and_can_be_retried(spark, tmp_path):
    data_dir = write_plant(tmp_path / "data", check_changes=[make_change(1, 1)])
    notifications = []
    outputs = dict.fromkeys(("first", "second"), ReportOutput(MERGE, APPEND))
    job = DailyJob(
        spark,
        JobSettings(
            data_dir, str(tmp_path / "lake"), outputs, notify=notifications.append
        ),
    )

    with stop_before_publishing("second") as exc_info:
        job.run(RUN_AT, history_load=False)
    assert notifications == [exc_info.value] and exc_info.value.step == "refresh second"
    log_entries = job.run_logs().collect()
    assert [entry.step for entry in log_entries if entry.error] == ["refresh second"]
    assert all(entry.seconds >= 0 for entry in log_entries)

    assert job.run(RUN_AT, history_load=False) == {
        "first": UNCHANGED,
        "second": "replace",
    }
    assert (
        hours(job.lake.table("first")) == hours(job.lake.table("second")) == [(1, 2.0)]
    )


def test_retries_with_same_run_id_skip_completed_refreshes(spark, tmp_path):
    data_dir = write_plant(tmp_path / "data", checks=[make_check(1)])
    outputs = {
        "first": ReportOutput(),
        "second": ReportOutput(warehouse_schema="retry_test"),
    }
    job = DailyJob(
        spark, JobSettings(data_dir, str(tmp_path / "lake"), outputs), run_id="monday"
    )
    with stop_before_publishing("second"):
        job.run(RUN_AT, history_load=True)
    with pytest.raises(StepFailed, match="load second"):
        job.run(RUN_AT, history_load=True)
    create_schema(spark, "retry_test", str(tmp_path / "warehouse"))

    assert job.run(RUN_AT, history_load=True) == dict.fromkeys(
        outputs, ALREADY_REFRESHED
    )
    assert spark.table("retry_test.second").count() == 1
    for table in map(job.lake.table, outputs):
        assert (table.manifest().version, table.superseded_files()) == (1, [])
    next_day_job = DailyJob(spark, job.settings, run_id="tuesday")
    assert next_day_job.run(RUN_AT, history_load=True) == dict.fromkeys(
        outputs, "replace"
    )


def test_retry_writes_file_listing_after_post_publish_failure(spark, tmp_path):
    data_dir = write_plant(tmp_path / "data", checks=[make_check(1)])
    job = DailyJob(
        spark,
        JobSettings(data_dir, str(tmp_path / "lake"), {"report": ReportOutput()}),
        run_id="monday",
    )
    with patch.object(
        LakeTable, "_list", side_effect=OSError("stopped by the test")
    ), pytest.raises(StepFailed):
        job.run(RUN_AT, history_load=True)
    job.run(RUN_AT, history_load=True)
    assert (
        job.lake.table("report").listed_files()
        == job.lake.table("report").manifest().files
    )


def test_failed_run_calls_configured_notifier_and_is_logged(spark, tmp_path, capsys):
    settings_path = tmp_path / "job.json"
    lake_dir = str(tmp_path / "lake")
    config = {
        "data_dir": str(tmp_path / "missing"),
        "lake_dir": lake_dir,
        "outputs": {"x": {}},
        "notify": "builtins:print",
    }
    settings_path.write_text(json.dumps(config))
    assert main(["daily", str(settings_path)], spark) == 1
    assert capsys.readouterr().out.startswith("step 'read' failed")
    assert main(["logs", lake_dir], spark) == 0
    assert "PATH_NOT_FOUND" in capsys.readouterr().out


def test_renew_applies_department_and_equipment_name_changes(spark, tmp_path):
    codes = ["PR1-renamed", "PR1-same", "OLD-1", "NEW-1", "MOV-1", "NEW-2"]
    old_close_date = date(2023, 7, 14)
    new_start_date = date(2023, 7, 15)
    source_tables = {
        "checks": [
            make_check(order_id, equipment_code=code, element_code=None)
            for order_id, code in enumerate(codes)
        ],
        "check_changes": [
            make_change(1, 3, equipment_code="NEW-2"),
            make_change(2, 4, day=20, status="CANC"),
        ],
        "departments": [
            make_department_period(),
            make_department_period("DOLD", code="OLD", close_date=old_close_date),
            make_department_period("DNEW", code="NEW", start_date=new_start_date),
            make_department_period("DFROM", code="MOV", close_date=old_close_date),
            make_department_period("DTO", code="MOV", start_date=new_start_date),
        ],
    }
    old_data_dir = write_plant(
        tmp_path / "then",
        equipment=[make_machine("Fan", code=codes[0])],
        **source_tables,
    )
    new_data_dir = write_plant(
        tmp_path / "now",
        equipment=[make_machine("Blower", code=codes[0])],
        **source_tables,
    )
    update_args = ["update", "--output", str(tmp_path / "out"), "--until", "2023-07-10"]
    assert (
        main(
            [
                *update_args,
                "--data",
                old_data_dir,
                "--run-at",
                "2023-07-01",
                "--history",
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            [*update_args, "--data", new_data_dir, "--run-at", "2023-08-01", "--renew"],
            spark,
        )
        == 0
    )

    report_df = CurrentReport(spark, str(tmp_path / "out")).read()
    assert collect_sorted_rows(
        report_df.select("equipment_code", "dept_code", "equipment_name")
    ) == [
        ("MOV-1", "DTO", None),
        ("NEW-2", "DNEW", None),
        ("NEW-2", "DNEW", None),
        ("PR1-renamed", "DPR", "Blower"),
        ("PR1-same", "DPR", None),
    ]


def test_incremental_runs_resume_and_ignore_late_stale_versions(spark, tmp_path):
    initial_changes = [
        make_change(20, 1, status="CANC"),
        make_change(21, 2, man_hours=7.0),
    ]
    data_dir = write_plant(
        tmp_path / "data",
        checks=[make_check(1), make_check(2), make_check(3)],
        check_changes=initial_changes,
    )
    output_dir = str(tmp_path / "out")
    assert (
        main(["update", "--data", data_dir, "--output", output_dir, "--history"], spark)
        == 0
    )
    current_report = CurrentReport(spark, output_dir)

    with stop_before_publishing("applied"):
        update_report(spark, data_dir, output_dir, RUN_AT, history_load=False)
    assert read_watermark(current_report.applied) is None
    update_report(spark, data_dir, output_dir, RUN_AT, history_load=False)
    assert read_watermark(current_report.applied).loaded_at == datetime(2023, 7, 1)

    append_rows(
        data_dir,
        "check_changes",
        [
            make_change(10, 1, day=9),
            make_change(11, 2, day=9),
            make_change(30, 4, day=9),
        ],
    )
    update_report(spark, data_dir, output_dir, RUN_AT, history_load=False)
    assert hours(current_report.report) == [(2, 7.0), (3, 2.0), (4, 2.0)]


@pytest.mark.parametrize("job", ["update", "daily"])
def test_change_at_watermark_or_before_previous_cutoff_is_applied_exactly_once(
    spark, tmp_path, job
):
    data_dir = write_plant(tmp_path / "data", check_changes=[make_change(5, 1, day=2)])
    output_dir = str(tmp_path / "out")

    def run_job(until: datetime | None = None) -> list[int]:
        if job == "update":
            update_report(spark, data_dir, output_dir, RUN_AT, False, until)
        else:
            settings = JobSettings(
                data_dir, output_dir, {"report": ReportOutput(MERGE, APPEND)}
            )
            DailyJob(spark, settings).run(RUN_AT, False, until)
        return [
            order_id for order_id, _ in hours(LakeTable(spark, f"{output_dir}/report"))
        ]

    assert run_job(until=datetime(2023, 7, 20)) == [1]
    append_rows(
        data_dir, "check_changes", [make_change(4, 2, day=2), make_change(5, 1, day=2)]
    )
    assert run_job() == [1, 2]
    append_rows(
        data_dir, "check_changes", [make_change(3, 3, day=10), make_change(4, 2, day=2)]
    )
    assert run_job() == run_job() == [1, 2, 3]


def test_full_refresh_applies_change_feed_and_rerun_is_noop(spark, tmp_path):
    data_dir = write_plant(
        tmp_path / "data",
        checks=[make_check(1), make_check(2)],
        check_changes=[make_change(1, 2, man_hours=5.0)],
    )
    with trial_schema(spark) as schema:
        job = DailyJob(
            spark,
            JobSettings(
                data_dir,
                str(tmp_path),
                {"report": ReportOutput(warehouse_schema=schema)},
            ),
        )
        job.run(RUN_AT, history_load=True)
        job.run(RUN_AT, history_load=False)
        table = job.lake.table("report")
        previous_manifest = table.manifest()

        assert job.run(RUN_AT, history_load=False) == {"report": UNCHANGED}
        assert table.manifest() == previous_manifest and hours(table) == [
            (1, 2.0),
            (2, 5.0),
        ]
        assert collect_sorted_rows(
            spark.table(job.warehouse_table("report"))
        ) == collect_sorted_rows(table.read())
    assert not spark.catalog.databaseExists(schema)


def test_single_settings_file_refreshes_report_and_audit(spark, tmp_path):
    data_dir = write_plant(
        tmp_path / "data", checks=[make_check(1), make_check(2, equipment_code="XX9-1")]
    )
    outputs = {"dropped": {"report": "unreported_rechecks"}, "report": {}}
    settings_path = tmp_path / "job.json"
    settings_path.write_text(
        json.dumps(
            {"data_dir": data_dir, "lake_dir": str(tmp_path), "outputs": outputs}
        )
    )
    assert main(["daily", str(settings_path), "--history"], spark) == 0
    assert hours(LakeTable(spark, str(tmp_path / "report"))) == [(1, 2.0)]
    unreported_df = LakeTable(spark, str(tmp_path / "dropped")).read()
    assert collect_sorted_rows(unreported_df) == [
        ("C1", format_order_no(2), "XX9-1", "XX9", "unknown_shop", None)
    ]


def test_backfill_avoids_duplicates_on_later_append_and_rejects_schema_mismatch(
    spark, tmp_path
):
    data_dir = write_plant(
        tmp_path / "data",
        checks=[make_check(1)],
        check_changes=[make_change(1, 2), make_change(2, 3, day=9)],
    )
    output_config = ReportOutput(MERGE, APPEND, partition_columns=MONTH_COLUMNS)
    job = DailyJob(
        spark, JobSettings(data_dir, str(tmp_path), {"report": output_config})
    )
    march = date(2022, 3, 1)
    job.run(RUN_AT, history_load=True)
    job.run(RUN_AT, history_load=False, until=datetime(2023, 7, 5))
    table = job.lake.table("report")
    backfill(table, Tables(spark, data_dir), march, march, RUN_AT)
    job.run(RUN_AT, history_load=False)

    drop_column(data_dir, "checks", "grp")
    with pytest.raises(SchemaMismatchError, match="grp is missing"):
        backfill(table, Tables(spark, data_dir), march, march, RUN_AT)
    assert collect_sorted_rows(table.read().select("work_order_no", "grp")) == [
        (format_order_no(order_id), "MECH") for order_id in (1, 2, 3)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_star_schema_counts_each_recheck_once_with_stable_surrogate_keys(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result_df = warehouse_star_load(spark, data_dir)
    assert_matches_sql(
        result_df.drop("checkpoint_key"), data_dir, MEMBERS_AND_FACTS_PER_LOAD
    )
    key_pairs = {(row.checkpoint_key, row[2:5]) for row in result_df.collect()}
    assert sorted(surrogate_key for surrogate_key, _ in key_pairs) == list(
        range(1, len({natural_key for _, natural_key in key_pairs}) + 1)
    )


def test_star_schema_load_is_idempotent(spark, tmp_path):
    tables = Tables(
        spark,
        write_plant(
            tmp_path / "data",
            checks=[make_check(1), make_check(1), make_check(2, element_code=None)],
        ),
    )
    with trial_schema(spark) as schema:
        star_schema = RecheckStarSchema(spark, schema, str(tmp_path / "keys"))
        for _ in range(2):
            star_schema.load(tables.checks, tables.master)
            counts_df = star_schema.rechecks_per_checkpoint().select(
                "checkpoint_key", "element_code", "rechecks"
            )
            assert collect_sorted_rows(counts_df) == [(1, None, 1), (2, "E01", 1)]


def test_merging_older_or_same_version_is_noop(spark, tmp_path):
    versions = [make_change(1, 1, man_hours=1.0), make_change(2, 1, man_hours=None)]
    changes_df = Tables(
        spark, write_plant(tmp_path / "data", check_changes=versions)
    ).changes
    target_table = LakeTable(spark, str(tmp_path / "stored"))
    target_table.replace(changes_df.filter("change_no = 2").drop("loaded_at"))
    for change_no in (1, 2):
        merge_changes(target_table, changes_df.filter(f"change_no = {change_no}"))
    assert hours(target_table) == [(1, None)]


def test_query_command_writes_result(spark, tmp_path):
    data_dir = write_plant(tmp_path / "data", checks=[make_check(1, status="snc")])
    output_dir = str(tmp_path / "out")
    assert (
        main(
            ["query", "status_counts", "--data", data_dir, "--output", output_dir],
            spark,
        )
        == 0
    )
    assert collect_sorted_rows(LakeTable(spark, output_dir).read()) == [
        ("snc", None, 1, 1)
    ]


def test_command_error_reports_failed_step(spark, tmp_path, capsys):
    date_args = ["--from-date", "2022-01-01", "--to-date", "2022-12-31"]
    path_args = ["--data", str(tmp_path / "missing"), "--output", str(tmp_path)]
    assert (
        main(
            ["export", *path_args, *date_args, "--company", "C1", "--user", "ana"],
            spark,
        )
        == 1
    )
    assert "step 'export for ana' failed" in capsys.readouterr().err


def test_help_lists_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert (
        "rework_chains: The original finding behind every follow-up order."
        in capsys.readouterr().out
    )
