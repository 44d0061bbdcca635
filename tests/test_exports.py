"""Tests for writing and importing user-facing export files."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from mendwatch.cli import main
from mendwatch.jobs.exports import (
    export_form,
    export_latest_requests,
    recheck_ok_export,
)
from mendwatch.jobs.exports_sql import EXPORT_RECORDS
from mendwatch.jobs.runlog import StepFailed
from mendwatch.plans.export_layout import HEADER
from mendwatch.plans.on_demand import ReportForm
from mendwatch.sinks import exports
from mendwatch.sinks.exports import ExportFolder
from mendwatch.sinks.lake import LakeTable
from mendwatch.sources.tables import Tables
from tests.comparison import collect_sorted_rows, fetch_sql_rows
from tests.faults import stop_before_publishing
from tests.plant import (
    make_check,
    append_rows,
    drop_column,
    make_machine,
    format_order_no,
    make_report_request,
    write_plant,
)


def document(spark, export_dir, user_name: str) -> list[str]:
    part_uris = ExportFolder(spark, str(export_dir)).parts(user_name)
    return "".join(
        Path(urlparse(uri).path).read_text() for uri in part_uris
    ).splitlines()


def form(check_type: str) -> ReportForm:
    return ReportForm(
        "C1",
        date(2022, 1, 1),
        date(2022, 12, 31),
        date(2023, 8, 1),
        "M%",
        check_type=check_type,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_export_records_match_report_and_are_numbered_consecutively(
    spark, request, as_if_huge, folder
):
    data_dir = request.getfixturevalue(folder)
    actual = recheck_ok_export(spark, data_dir).collect()
    expected = fetch_sql_rows(data_dir, EXPORT_RECORDS)
    assert list(map(sorted, zip(*actual))) == list(map(sorted, zip(*expected))) != []


def test_export_is_replaced_atomically(spark, tmp_path):
    checks = [make_check(1, c1f1=0.5, c2f5=5.0, c2f6=6.0)]
    data_dir = write_plant(
        tmp_path / "data", checks=checks, equipment=[make_machine("Fan\t1")]
    )
    tables = Tables(spark, data_dir)
    export_dir = tmp_path / "out"
    export_form(tables, form("V"), str(export_dir), "ana")
    with stop_before_publishing("recheck_ok_ana.xls"):
        export_form(tables, form("O"), str(export_dir), "ana")

    stage_header = "Motor/JT-1 |Driven Equipment/JT-2 |JT-3|JT-4|JT-5|JT-6|Health Condition |Checking Date "
    assert [line.replace("\t", "|") for line in document(spark, export_dir, "ana")] == [
        " | VIBRATION ANALYSIS |Example Works Ltd.",
        " | Group|M%|RECHECK OK DETAIL REPORT",
        " | Department|ALL|From|01-JAN-2022|To31-DEC-2022",
        " | Section|ALL|Vibration Standard (Values in mm/sec) 0-4.4-    Normal   4.5-11.1-  Alert  >11.2- Alarm"
        "|Run Date|01-AUG-2023",
        f"Sno |Work Order No. |Shop |Equipment Code |Equipment Name |Element Code |Element Name |{stage_header}|{stage_header}"
        "|Work Done Detail |Action Taken Date |Man Hours |Remarks ",
        "1|WO0000000001|PR1|PR1-FN-1|Fan 1|E01||0.50||||||ALERT|04-MAR-2022|||||5.00|6.00|NORMAL|06-MAR-2022"
        "||05-MAR-2022|2.00|",
    ]

    export_form(tables, form("O"), str(export_dir), "ana")
    lines = document(spark, export_dir, "ana")
    assert len(lines) == 5 and "OIL ANALYSIS" in lines[0]


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_multipart_exports_preserve_row_order(
    spark, tmp_path, as_if_huge, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(exports, "MAX_BROADCAST_ROWS", broadcast_limit)
    requests = [
        make_report_request(1, "ana", grp="NONE", requested_at=datetime(2023, 7, 1)),
        make_report_request(2, "ana"),
        make_report_request(3, "../ben", grp="ELEC"),
        make_report_request(4, "cy", grp="NONE"),
    ]
    checks = [
        make_check(order_id, grp="ELEC" if order_id <= 20 else "MECH")
        for order_id in range(120, 0, -1)
    ]
    export_dir = tmp_path / "out"
    data_dir = write_plant(
        tmp_path / "data", checks=checks[::2], report_requests=requests
    )
    append_rows(data_dir, "checks", checks[1::2])
    export_latest_requests(Tables(spark, data_dir), str(export_dir))

    export_names = {path.name for path in export_dir.glob("*.xls")}
    assert export_names == {
        "recheck_ok_ana.xls",
        "recheck_ok_..%2Fben.xls",
        "recheck_ok_cy.xls",
    }
    assert len(ExportFolder(spark, str(export_dir)).parts("ana")) > 1
    for user_name, row_count in (("ana", 120), ("../ben", 20), ("cy", 0)):
        lines = [line.split("\t") for line in document(spark, export_dir, user_name)]
        assert lines[4] == list(HEADER)
        assert [fields[0] for fields in lines[5:]] == [
            str(sno) for sno in range(1, row_count + 1)
        ]
        assert sorted(fields[1] for fields in lines[5:]) == [
            format_order_no(order_id) for order_id in range(1, row_count + 1)
        ]


def test_missing_column_fails_export_and_preserves_previous_version(spark, tmp_path):
    data_dir = write_plant(
        tmp_path / "data",
        checks=[make_check(1)],
        report_requests=[make_report_request(1, "ana")],
    )
    export_form(Tables(spark, data_dir), form("V"), str(tmp_path), "ana")
    drop_column(data_dir, "checks", "grp")
    with pytest.raises(StepFailed, match="grp is missing"):
        export_form(Tables(spark, data_dir), form("V"), str(tmp_path), "ana")
    with pytest.raises(StepFailed, match="grp is missing"):
        export_latest_requests(Tables(spark, data_dir), str(tmp_path))
    assert len(document(spark, tmp_path, "ana")) == 6


def test_import_rejects_file_without_header(spark, tmp_path):
    (tmp_path / "export.xls").write_text("1\tWO1\n" * 6)
    with pytest.raises(ValueError, match="not the header"):
        exports.read_export_lines(spark, [str(tmp_path / "export.xls")])


def test_exports_for_long_user_names_do_not_collide(spark, tmp_path):
    group_by_user = {
        "再" * 120 + "1": "MECH",
        "再" * 120 + "2": "ELEC",
        "x" * 300: "UTIL",
    }
    requests = [
        make_report_request(request_id, user_name, grp=group_by_user[user_name])
        for request_id, user_name in enumerate(group_by_user)
    ]
    export_latest_requests(
        Tables(spark, write_plant(tmp_path / "data", report_requests=requests)),
        str(tmp_path),
    )
    assert {
        user_name: document(spark, tmp_path, user_name)[1].split("\t")[2]
        for user_name in group_by_user
    } == group_by_user


def test_import_classifies_every_line(spark, tmp_path):
    def make_line(sno="1", reading="0.50", check_date="05-MAR-2022", remarks=" as is "):
        return "\t".join(
            [sno, "WO1", *[""] * 5, reading, *[""] * 6, check_date, *[""] * 11, remarks]
        )

    # These synthetic lines are deliberately malformed.
    malformed_lines = [
        make_line(sno="x"),
        make_line(sno=""),
        make_line(reading="0.5"),
        make_line(check_date="31-FEB-2022"),
        make_line() + "\t",
        "",
    ]
    header_lines = ["one", "two", "three", "four", "\t".join(HEADER)]
    path = tmp_path / "export.xls"
    path.write_bytes(
        "\r\n".join(
            [
                *header_lines,
                make_line(),
                make_line(remarks="cut\rhere"),
                *malformed_lines,
                "",
            ]
        ).encode()
    )
    table = LakeTable(spark, str(tmp_path / "imported"))
    assert main(["import-export", str(path), "--output", table.folder], spark) == 0

    imported_df = table.read()
    assert collect_sorted_rows(
        imported_df.filter("line_kind = 'good'").select(
            "c1f1", "start_time", "shop", "remarks"
        )
    ) == [
        (0.5, date(2022, 3, 5), None, " as is "),
        (0.5, date(2022, 3, 5), None, "cut"),
    ]
    for kind, lines in (
        ("heading", header_lines),
        ("quarantined", [*malformed_lines, "here"]),
    ):
        assert sorted(
            row.raw_line
            for row in imported_df.filter(f"line_kind = '{kind}'").collect()
        ) == sorted(lines)
