"""Test queries against hand-calculated results on small datasets."""

from datetime import date, datetime

import pytest

from mendwatch.analytics.causes import rework_cost
from mendwatch.analytics.health_time import machine_health_time
from mendwatch.analytics.vibration import doubtful_passes
from mendwatch.analytics.workload import backlog_aging
from mendwatch.audits.change_feed import correction_profile
from mendwatch.audits.master_data import mistyped_machine_codes, ownership_conflicts
from mendwatch.defaults import RUN_DAY
from mendwatch.functions.codes import NOT_OK_REPORT, OK_REPORT
from mendwatch.functions.rules_sql import IS_RECHECK, is_effective, owns_shop
from mendwatch.jobs.refreshes import report_replace, run_metrics, snapshot_manifest
from mendwatch.jobs.validation import validate_checks
from mendwatch.plans.changes import report_as_of
from mendwatch.plans.daily import daily_recheck_report
from mendwatch.plans.on_demand import ReportForm, recheck_ok_report
from tests.comparison import collect_sorted_rows, fetch_sql_rows
from tests.plant import (
    MACHINE_CODE,
    make_change,
    make_check,
    make_machine,
    format_order_no,
    make_department_period,
    write_plant,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def shared_shop(tmp_path_factory) -> str:
    """Write a dataset with two shop owners, a machine with two names, a duplicate recheck and rows excluded from reports."""
    return write_plant(
        tmp_path_factory.mktemp("shared_shop"),
        checks=[
            make_check(1),
            make_check(1),
            make_check(2, equipment_code="PR1-PU-2", status="DATC"),
            make_check(3, status="OPEN"),
            make_check(4, equipment_code="XX9-1"),
        ],
        check_changes=[make_change(1, 3, equipment_code="PR1-PU-2")],
        departments=[
            make_department_period("DA"),
            make_department_period("DB"),
            make_department_period("DB"),
            make_department_period("DOLD", close_date=RUN_DAY),
        ],
        equipment=[
            make_machine("Fan 1"),
            make_machine("Fan\t1"),
            make_machine("Blower"),
        ],
        elements=[make_machine("Foot", code="E01", equipment_code=MACHINE_CODE)],
    )


@pytest.mark.parametrize("query", [daily_recheck_report, report_replace])
def test_daily_report_has_one_row_per_department_and_equipment_name(
    spark, shared_shop, query
):
    columns = [
        "`WORK_ORDER_NO.`",
        "DEPARTMENT",
        "EQUIPMENT_NAME",
        "ELEMENT_NAME",
        "REPORT_TYPE",
    ]
    assert collect_sorted_rows(query(spark, shared_shop).select(columns)) == [
        (format_order_no(1), "DA", "Blower", "Foot", OK_REPORT),
        (format_order_no(1), "DA", "Fan 1", "Foot", OK_REPORT),
        (format_order_no(1), "DB", "Blower", "Foot", OK_REPORT),
        (format_order_no(1), "DB", "Fan 1", "Foot", OK_REPORT),
        (format_order_no(2), "DA", None, None, NOT_OK_REPORT),
        (format_order_no(2), "DB", None, None, NOT_OK_REPORT),
    ]


def test_run_metrics_records_row_count_per_step(spark, shared_shop):
    assert dict(run_metrics(spark, shared_shop).collect()) == {
        "checks_read": 5,
        "departments_read": 4,
        "equipment_read": 3,
        "elements_read": 1,
        "departments_active": 2,
        "rechecks": 4,
        "with_department": 6,
        "with_equipment": 14,
        "with_element": 14,
        "written": 6,
    }


def test_snapshot_manifest_counts_historical_and_appended_rows(spark, shared_shop):
    assert collect_sorted_rows(snapshot_manifest(spark, shared_shop)) == [
        ("C1", NOT_OK_REPORT, 2),
        ("C1", OK_REPORT, 6),
    ]


def test_on_demand_report_returns_equipment_name_only_for_unique_match(spark, tmp_path):
    names_by_code = {
        "PR1-once": ["Fan\n1"],
        "PR1-twice": ["Fan", "Fan"],
        "PR1-two": ["Fan", "Blower"],
        "PR1-unlisted": [],
    }
    data_dir = write_plant(
        tmp_path,
        checks=[
            make_check(1, equipment_code=code) for code in ["PR1-once", *names_by_code]
        ],
        departments=[make_department_period("DA"), make_department_period("DB")],
        equipment=[
            make_machine(name, code=code)
            for code in names_by_code
            for name in names_by_code[code]
        ],
    )
    assert collect_sorted_rows(
        recheck_ok_report(spark, data_dir).select("equipment_code", "equipment_name")
    ) == [
        ("PR1-once", "Fan 1"),
        ("PR1-once", "Fan 1"),
        ("PR1-twice", None),
        ("PR1-two", None),
        ("PR1-unlisted", None),
    ]


def test_each_report_form_filter_excludes_non_matching_rows(spark, tmp_path):
    data_dir = write_plant(
        tmp_path,
        checks=[
            make_check(1, grp="G11"),
            make_check(2, grp="G111"),
            make_check(3, grp="G11", equipment_code="PR2-other-owner"),
            make_check(4, grp="G11", equipment_code="WS1-other-section"),
            make_check(5, grp="G11", form_code="CBM-O01"),
        ],
        departments=[
            make_department_period("DPR"),
            make_department_period("DXX", code="PR2"),
            make_department_period("DPR", code="WS1"),
        ],
    )
    form = ReportForm(
        "C1", date(2022, 1, 1), date(2022, 12, 31), RUN_DAY, "G_1", "DP%", "PR%", "V"
    )
    assert collect_sorted_rows(
        recheck_ok_report(spark, data_dir, form).select("work_order_no")
    ) == [(format_order_no(1),)]


def test_validation_reports_every_rule_violation(spark, tmp_path):
    checks = [
        *(make_check(0), make_check(0), make_check(1, status="OPEN", done_on=None)),
        make_check(2, equipment_code="PR"),
        make_check(3, status=" snc"),
        make_check(4, done_on=None),
        make_check(5, end_time=datetime(2022, 3, 1), c2f6=-0.1),
        *(make_check(6), make_check(6, remarks="again")),
    ]
    result_df = validate_checks(spark, write_plant(tmp_path, checks=checks)).select(
        "work_order_no", "reasons"
    )
    assert collect_sorted_rows(result_df) == [
        (format_order_no(2), "bad_equipment"),
        (format_order_no(3), "bad_status"),
        (format_order_no(4), "no_done_date"),
        (format_order_no(5), "time_order,negative_value"),
        (format_order_no(6), "conflict"),
        (format_order_no(6), "conflict"),
    ]


def test_ownership_conflicts_include_gaps_overlaps_period_before_first_owner_and_unknown_shops(
    spark, tmp_path
):
    departments = [
        make_department_period(
            "DA", start_date=date(2021, 1, 1), close_date=date(2021, 12, 31)
        ),
        make_department_period("DB", start_date=date(2022, 6, 1)),
        make_department_period("DC", start_date=date(2023, 1, 1)),
    ]
    checks = [
        make_check(1, done_on=datetime(year, 3, 5))
        for year in (2019, 2020, 2021, 2022, 2023, 2030)
    ]
    data_dir = write_plant(
        tmp_path,
        checks=[*checks, make_check(2, equipment_code="XX9-1")],
        departments=departments,
    )
    assert set(ownership_conflicts(spark, data_dir).collect()) == {
        ("C1", "PR1", None, date(2020, 12, 31), 0, 2),
        ("C1", "PR1", date(2022, 1, 1), date(2022, 5, 31), 0, 1),
        ("C1", "PR1", date(2023, 1, 1), RUN_DAY, 2, 1),
        ("C1", "XX9", None, RUN_DAY, 0, 1),
    }


def test_ownership_gaps_account_for_all_unowned_rechecks(spark, sample_dir):
    unowned_count_sql = f"""
        select count(*) from checks c where {IS_RECHECK} and equipment_code is not null and done_on::date <= '{RUN_DAY}'
        and not exists (from departments d where {owns_shop("c")} and dept_code is not null and {is_effective("done_on::date")})
    """
    result_df = (
        ownership_conflicts(spark, sample_dir)
        .filter("owners = 0")
        .groupBy()
        .sum("rechecks")
    )
    assert collect_sorted_rows(result_df) == fetch_sql_rows(
        sample_dir, unowned_count_sql
    )


def test_master_data_code_is_suggested_even_when_not_normalized(spark, tmp_path):
    entered_codes = ["pr1-a", "pr1-a", "PR1-B", " Pr1-b", "pr1-c ", "PR1-D"]
    data_dir = write_plant(
        tmp_path,
        checks=[make_check(1, equipment_code=code) for code in entered_codes],
        equipment=[
            make_machine("Fan", code=code)
            for code in ("PR1-A", " Pr1-b", " PR1-C", "PR1-C")
        ],
    )
    assert collect_sorted_rows(
        mistyped_machine_codes(spark, data_dir).drop("comp_code")
    ) == [
        ("PR1-B", " Pr1-b", 1),
        ("pr1-a", "PR1-A", 2),
        ("pr1-c ", "PR1-C", 1),
    ]


def test_report_as_of_excludes_later_changes_and_rejects_timestamp_before_history(
    spark, tmp_path
):
    changes = [
        make_change(1, 1, day=10, man_hours=3.0),
        make_change(2, 1, day=20, man_hours=4.0),
        make_change(3, 2, day=20),
    ]
    data_dir = write_plant(tmp_path, checks=[make_check(1)], check_changes=changes)
    assert collect_sorted_rows(
        report_as_of(spark, data_dir, datetime(2023, 7, 20)).select("man_hours")
    ) == [(3.0,)]
    with pytest.raises(ValueError, match="before 2023-07-01"):
        report_as_of(spark, data_dir, datetime(2021, 1, 1))


def test_machine_health_uses_worst_element_status(spark, tmp_path):
    def make_inspection(
        element_code: str,
        health: str,
        detected_at: datetime,
        closed_at: datetime | None,
    ) -> dict:
        return make_check(
            1,
            element_code=element_code,
            health1=health,
            start_time=detected_at,
            close_date=closed_at,
        )

    checks = [
        make_inspection(
            "E01",
            "ALERT",
            datetime(2023, 4, 21, 0, 0, 0, 900_000),
            datetime(2023, 5, 11),
        ),
        make_inspection("E02", " alarm", datetime(2023, 4, 29), datetime(2023, 5, 2)),
        make_inspection("E02", "NORMAL", datetime(2023, 4, 29), None),
        make_inspection("E03", "ALARM", datetime(2023, 6, 30), datetime(2024, 1, 1)),
    ]
    assert collect_sorted_rows(
        machine_health_time(spark, write_plant(tmp_path, checks=checks))
    ) == [
        (
            "C1",
            MACHINE_CODE,
            date(2023, 4, 1),
            0,
            8 * SECONDS_PER_DAY,
            2 * SECONDS_PER_DAY,
        ),
        (
            "C1",
            MACHINE_CODE,
            date(2023, 5, 1),
            21 * SECONDS_PER_DAY,
            9 * SECONDS_PER_DAY,
            SECONDS_PER_DAY,
        ),
        (
            "C1",
            MACHINE_CODE,
            date(2023, 6, 1),
            29 * SECONDS_PER_DAY,
            0,
            SECONDS_PER_DAY,
        ),
    ]


def test_backlog_aging_applies_change_feed(spark, tmp_path):
    start_times = {
        1: datetime(2023, 7, 30),
        2: datetime(2023, 6, 1),
        3: datetime(2023, 1, 1),
        4: datetime(2023, 1, 1),
    }
    checks = [
        make_check(order_no, status="OPEN", start_time=start_times[order_no])
        for order_no in start_times
    ]
    changes = [
        make_change(1, 3, status="PEND", start_time=start_times[3]),
        make_change(2, 4),
    ]
    assert collect_sorted_rows(
        backlog_aging(
            spark, write_plant(tmp_path, checks=checks, check_changes=changes)
        )
    ) == [
        ("C1", "PR1", "recheck", 1, 1, 1, 1, 212),
        ("C1", "PR1", "repair", 2, 1, 1, 0, 61),
    ]


def test_rework_cost_is_attributed_to_root_work_order(spark, tmp_path):
    def make_follow_up(order_no: int, parent_order_no: int, hours: float) -> dict:
        return make_check(
            order_no,
            remarks=f"after {format_order_no(parent_order_no)}",
            man_hours=hours,
        )

    checks = [
        make_check(1),
        make_follow_up(2, 1, 3.0),
        make_follow_up(2, 1, 3.0),
        make_follow_up(3, 2, 0.5),
        make_follow_up(4, 9, 8.0),
    ]
    assert collect_sorted_rows(
        rework_cost(spark, write_plant(tmp_path, checks=checks))
    ) == [("C1", format_order_no(1), 2, 2, 3.5, 2.0)]


def test_doubtful_passes_lists_all_applicable_reasons(spark, tmp_path):
    checks = [
        make_check(1, c1f1=9.0, c2f1=2.0),
        make_check(2, c1f1=9.0, c2f3=12.0, health2="alarm"),
        make_check(3),
    ]
    result_df = doubtful_passes(spark, write_plant(tmp_path, checks=checks)).select(
        "work_order_no", "doubts"
    )
    assert collect_sorted_rows(result_df) == [
        (format_order_no(2), "alarm_verdict,alarm_reading,worse_than_before"),
        (format_order_no(3), "no_readings"),
    ]


def test_correction_profile_distinguishes_corrections_from_filled_nulls(
    spark, tmp_path
):
    changes = [
        make_change(1, 1, grp="ELEC"),
        make_change(2, 1, man_hours=3.0, remarks="late"),
        make_change(3, 2, grp="ELEC"),
    ]
    result_df = correction_profile(
        spark, write_plant(tmp_path, checks=[make_check(1)], check_changes=changes)
    )
    assert collect_sorted_rows(result_df.filter("filled + corrected > 0")) == [
        ("man_hours", 1, 0, 1),
        ("remarks", 1, 1, 0),
    ]
