"""Tests for reading source tables and resolving the shared scratch directory."""

import json
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import DateTimeException
from pyspark.sql.types import StructType

from mendwatch.audits.profiles import compare_schema
from mendwatch.jobs.validation import validate_checks
from mendwatch.plans.daily import daily_recheck_report
from mendwatch.sources.feed import next_increment, get_consumed_changes
from mendwatch.sources.schemas import SchemaMismatchError
from mendwatch.sources.tables import Tables
from mendwatch.storage import new_scratch_path, get_shared_folder
from mendwatch.streaming.alerts import stream_alarm_episodes
from tests.comparison import collect_sorted_rows
from tests.plant import make_change, make_check, create_df, write_plant


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(pa.table({"work_order_no": [1]}), tmp_path / "checks.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="work_order_no is bigint, expected string; comp_code is missing",
    ):
        validate_checks(spark, str(tmp_path))


def test_compare_schema_reports_missing_mistyped_and_extra_columns(spark):
    source_df = create_df(
        spark, "code int, `extra.` string", [(1, None), (None, None), (2, "x")]
    )
    assert collect_sorted_rows(
        compare_schema(
            source_df, StructType.fromDDL("code string, descr string"), "equipment"
        )
    ) == [
        ("equipment", "code", "string", "int", 3, 1),
        ("equipment", "descr", "string", None, 3, 3),
        ("equipment", "extra.", None, "string", 3, 2),
    ]


def test_path_override_reads_external_table_and_rejects_unknown_table(spark, tmp_path):
    data_dir = write_plant(tmp_path / "data")
    external_dir = write_plant(tmp_path / "other", checks=[make_check(1)])
    assert (
        Tables(
            spark, data_dir, {"checks": f"{external_dir}/checks.parquet/"}
        ).checks.count()
        == 1
    )
    with pytest.raises(ValueError, match="unknown source tables cheques"):
        Tables(spark, data_dir, {"cheques": external_dir})


def test_mapped_column_names_types_and_formats_match_baseline_results(spark, tmp_path):
    baseline_dir = write_plant(
        tmp_path / "own",
        checks=[
            make_check(1, health1="ALARM"),
            make_check(2, man_hours=None, remarks="a\tb"),
        ],
    )
    external_df = Tables(spark, baseline_dir).checks.selectExpr(
        "* except (work_order_no, man_hours)",
        "work_order_no as `ORDER NO.`",
        "cast(man_hours as decimal(6,2)) as HRS",
    )
    external_df.write.orc(str(tmp_path / "orders"))
    (tmp_path / "owners.csv").write_text(
        "SECTION,comp_code,dept_code,start_date,close_date\nPR1,C1,DPR,2015-01-01,\n"
    )
    sources = {
        "checks": {
            "path": str(tmp_path / "orders"),
            "format": "orc",
            "columns": {"ORDER NO.": "work_order_no", "HRS": "man_hours"},
        },
        "departments": {
            "path": str(tmp_path / "owners.csv"),
            "format": "csv",
            "options": {"header": "true"},
            "columns": {"SECTION": "code"},
        },
    }
    mapped_dir = write_plant(tmp_path / "mapped", departments=[])
    (tmp_path / "mapped" / "sources.json").write_text(json.dumps(sources))

    Tables(spark, mapped_dir).verify("checks", "departments", "equipment")
    for query in (daily_recheck_report, stream_alarm_episodes):
        assert (
            collect_sorted_rows(query(spark, mapped_dir))
            == collect_sorted_rows(query(spark, baseline_dir))
            != []
        )


def test_external_table_raises_on_missing_column_or_invalid_value(spark, tmp_path):
    (tmp_path / "owners.csv").write_text(
        "code,comp_code,dept_code,start_date,close_date\nPR1,C1,DPR,some day,\n"
    )
    source_config = {
        "path": str(tmp_path / "owners.csv"),
        "format": "csv",
        "options": {"header": "true"},
    }
    tables = Tables(
        spark, str(tmp_path), {"departments": source_config, "equipment": source_config}
    )
    with pytest.raises(SchemaMismatchError, match="no stored column stands for descr"):
        tables.verify("equipment")
    with pytest.raises(DateTimeException, match="some day"):
        tables.departments.collect()


def test_incremental_reads_return_each_change_exactly_once(spark, tmp_path):
    feed = Tables(
        spark,
        write_plant(
            tmp_path, check_changes=[make_change(day, 1, day) for day in (1, 2, 5)]
        ),
    ).changes
    watermark_dir = str(tmp_path / "marks")
    first = next_increment(feed, None, watermark_dir, until=datetime(2023, 7, 2))
    second = next_increment(feed, first.mark, watermark_dir)
    assert [row.change_no for row in first.changes.collect()] == [1]
    assert [row.change_no for row in second.changes.collect()] == [2, 5]
    assert [
        get_consumed_changes(feed, watermark).count()
        for watermark in (None, first.mark, second.mark)
    ] == [0, 1, 3]
    assert next_increment(feed, first.mark, watermark_dir).mark == second.mark
    for until in (None, datetime(2023, 7, 1)):
        assert next_increment(feed, second.mark, watermark_dir, until) is None


def test_changes_with_min_and_max_load_timestamps_are_read_once(spark, tmp_path):
    boundary_changes = [
        {**make_change(1, 1), "loaded_at": datetime.min},
        {**make_change(2, 1), "loaded_at": datetime.max},
    ]
    feed = Tables(spark, write_plant(tmp_path, check_changes=boundary_changes)).changes
    watermark_dir = str(tmp_path / "marks")
    first = next_increment(feed, None, watermark_dir, until=datetime(2023, 7, 1))
    last = next_increment(feed, first.mark, watermark_dir)
    assert (
        first.changes.count(),
        last.changes.count(),
        next_increment(feed, last.mark, watermark_dir),
    ) == (1, 1, None)


def test_stream_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Tables(spark, str(tmp_path)).stream("checks")


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
