"""Tests that lake table writes are atomic and rewrite only the affected files."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mendwatch.jobs.settings import refuse_empty
from mendwatch.operators.joins import BROADCAST_BYTES_SETTING
from mendwatch.session import overridden
from mendwatch.sinks.lake import LakeTable
from mendwatch.sinks.outputs import APPEND, MERGE, PROCESS, UPSERT, Lake, OutputSpec
from mendwatch.sinks.warehouse import (
    LoadMismatchError,
    create_schema,
    truncate_load,
    verify_load,
)
from mendwatch.sources.schemas import SchemaMismatchError
from tests.comparison import collect_sorted_rows
from tests.faults import stop_before_publishing
from tests.plant import create_df

ROWS = [(1, "a"), (2, "b"), (None, "c")]
TABLE_NAME = "a table 100%"


def make_lake(table: LakeTable, spec: OutputSpec) -> Lake:
    return Lake(table.spark, str(Path(table.folder).parent), {TABLE_NAME: spec})


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(
        spark, "month int, `No.` string", list(values)
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows):
    lake_table = LakeTable(spark, str(tmp_path / TABLE_NAME))
    lake_table.replace(rows(*ROWS), ["month"], {"mark": 1})
    return lake_table


def test_symlink_manifest_lists_current_files_for_external_readers(table, rows):
    table.replace(rows((3, "d")))
    (manifest_path,) = Path(table.folder, "symlink_manifest").glob("[!._]*")
    paths = manifest_path.read_text().splitlines()
    assert [
        pq.ParquetFile(urlparse(path).path).read().to_pylist() for path in paths
    ] == [[{"month": 3, "No.": "d"}]]
    assert paths == table.listed_files() == table.manifest().files
    assert len(table.superseded_files()) == 3


def test_partition_manifests_track_appends_and_emptied_partitions(table, rows):
    def read_month(month: str) -> list[str]:
        paths = (
            Path(table.folder, "partition_manifests", f"month={month}", "files.txt")
            .read_text()
            .splitlines()
        )
        return sorted(
            row["No."]
            for path in paths
            for row in pq.ParquetFile(urlparse(path).path).read().to_pylist()
        )

    months = ["1", "2", "__HIVE_DEFAULT_PARTITION__"]
    table.append(rows((1, "d")))
    assert list(map(read_month, months)) == [["a", "d"], ["b"], ["c"]]
    table.replace_where(F.col("month") == 2, rows())
    assert list(map(read_month, months)) == [["a", "d"], [], ["c"]]
    table.replace(rows((2, "e")), ["month"])
    assert list(map(read_month, months)) == [[], ["e"], []]


def test_reader_finds_latest_version_after_cached_version_expires(spark, table):
    writer = LakeTable(spark, table.folder)
    assert table.manifest().version == 1
    writer.clear()
    writer.clear()
    assert table.manifest().version == 3
    writer.clear()
    writer.clear()
    for expired in sorted(Path(table.folder, "manifests").glob("v*"))[:-1]:
        expired.unlink()
    assert table.manifest().version == 5


def test_unpublished_write_is_invisible_to_readers(table, rows):
    files_before = table.listed_files()
    with stop_before_publishing("manifests"):
        table.replace(rows((3, "d")))
    assert (
        table.listed_files() == files_before
        and collect_sorted_rows(table.read()) == ROWS
    )
    table.replace(rows((3, "d")))
    assert collect_sorted_rows(table.read()) == [(3, "d")]


def test_retry_publishes_only_completed_writes_from_same_run(spark, table, rows):
    writer = LakeTable(spark, table.folder, run_id="monday")
    failing_df = rows((3, "d")).filter(
        F.assert_true(F.col("month") < 0, "made to fail").isNull()
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="made to fail"):
        writer.append(failing_df)
    with stop_before_publishing("manifests"):
        writer.append(rows((3, "d")))
    writer.append(failing_df)
    assert collect_sorted_rows(table.read().filter("month > 2")) == [(3, "d")]


def test_retry_rewrites_data_when_watermark_has_advanced(spark, table, rows):
    writer = LakeTable(spark, table.folder, run_id="monday")
    with stop_before_publishing("manifests"):
        writer.append(rows((3, "d")), {"mark": 2})
    writer.append(rows((3, "d"), (4, "e")), {"mark": 3})
    assert collect_sorted_rows(table.read().filter("month > 2")) == [(3, "d"), (4, "e")]


def test_replace_removes_stale_partitions(table, rows):
    table.replace(rows((2, "new")), ["month"])
    assert collect_sorted_rows(table.read()) == [(2, "new")]


def test_append_preserves_files_and_watermarks_and_matches_columns_by_name(table, rows):
    manifest_before = table.manifest()
    snapshot_df = table.read()
    table.append(rows((1, "a")).select("`No.`", "month"), {"other": 2})
    assert collect_sorted_rows(table.read()) == [(1, "a"), *ROWS]
    assert collect_sorted_rows(snapshot_df) == ROWS
    assert set(manifest_before.files) < set(table.manifest().files)
    assert table.manifest().marks == {"mark": 1, "other": 2}


def test_failed_appends_leave_manifest_unchanged(table, rows):
    manifest_before = table.manifest()
    df = rows((4, "x"))
    for invalid_df in (
        df.drop("month"),
        df.withColumn("extra", F.lit(1)),
        df.withColumn("month", F.lit("4")),
    ):
        with pytest.raises(SchemaMismatchError):
            table.append(invalid_df)
    with pytest.raises((PySparkException, Py4JJavaError), match="made to fail"):
        table.append(
            df.union(df.withColumn("No.", F.raise_error("made to fail").cast("string")))
        )
    assert table.manifest() == manifest_before


def test_second_concurrent_commit_fails(spark, table, rows):
    stale_writer = LakeTable(
        spark, table.folder, audit=lambda _: table.append(rows((5, "first")))
    )
    with pytest.raises(FileExistsError):
        stale_writer.append(rows((6, "second")))
    assert collect_sorted_rows(table.read().filter("month > 2")) == [(5, "first")]


def test_replace_where_overwrites_matching_range_and_preserves_other_files(table, rows):
    untouched_files = {path for path in table.manifest().files if "month=2" not in path}
    table.replace_where(F.col("month").between(2, 3), rows((3, "new"), (1, "outside")))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (3, "new"), (None, "c")]
    assert untouched_files < set(table.manifest().files)


@pytest.mark.parametrize("broadcast_limit", ["1000", "0"])
def test_replace_keys_preserves_unmatched_rows_in_rewritten_files(
    spark, table, rows, as_if_huge, broadcast_limit
):
    table.append(rows((1, "stays"), (1, "goes"), (1, "goes"), (1, None)))
    untouched_files = {path for path in table.manifest().files if "month=1" not in path}
    with overridden(spark, {BROADCAST_BYTES_SETTING: broadcast_limit}):
        table.replace_keys(
            rows((0, "goes"), (0, None), (0, "absent")).select("`No.`"),
            rows((4, "goes")),
        )
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (1, "stays"),
        (2, "b"),
        (4, "goes"),
        (None, "c"),
    ]
    assert untouched_files < set(table.manifest().files)


@pytest.mark.parametrize("broadcast_limit", ["1000", "0"])
def test_upsert_and_compaction_preserve_bucketing(
    spark, table, rows, as_if_huge, broadcast_limit
):
    expected = {f"k{number}": number % 2 or None for number in range(12)}
    table.replace(
        rows(*((month, key) for key, month in expected.items()), (1, None)),
        ["month"],
        merge_keys=["No."],
    )
    with overridden(
        spark,
        {BROADCAST_BYTES_SETTING: broadcast_limit, "spark.sql.shuffle.partitions": "5"},
    ):
        for updates in (
            {"k1": 3},
            {"k1": 4, "k2": 4, "k3": None, "new": 1},
            {"new": 2, "k4": 1},
        ):
            table.upsert(
                rows(*((month, key) for key, month in updates.items())), ["No."]
            )
            expected |= updates
            if "k2" in updates:
                table.compact()
    assert collect_sorted_rows(table.read().select("`No.`", "month")) == [
        *sorted(expected.items()),
        (None, 1),
    ]
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_table_is_bucketed_once_it_exceeds_broadcast_limit(spark, table, rows):
    table.replace(rows(*ROWS), ["month"], merge_keys=["No."])
    table.upsert(rows((5, "a")), ["No."])
    assert table.manifest().buckets is None
    with overridden(spark, {BROADCAST_BYTES_SETTING: "100"}):
        table.upsert(rows((6, "b")), ["No."])
    table.upsert(rows((7, "c")), ["No."])
    assert table.manifest().buckets == (["No."], 8) and collect_sorted_rows(
        table.read()
    ) == [(5, "a"), (6, "b"), (7, "c")]


def test_upsert_rewrites_only_files_with_matching_keys(table, rows):
    lake = make_lake(table, OutputSpec(MERGE, UPSERT, ["No."], ["month"]))
    untouched_files = {path for path in table.manifest().files if "month=2" not in path}
    assert (
        lake.refresh(TABLE_NAME, rows((7, "b"), (8, "new")), history_load=False)
        == UPSERT
    )
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (7, "b"),
        (8, "new"),
        (None, "c"),
    ]
    assert untouched_files < set(table.manifest().files)


def test_compaction_preserves_rows(table, rows):
    table.append(rows(*ROWS))
    table.compact()
    assert len(table.manifest().files) == 3
    assert collect_sorted_rows(table.read()) == [row for row in ROWS for _ in range(2)]


def test_failing_merge_rule_leaves_table_unchanged(table, rows):
    lake = make_lake(table, OutputSpec(MERGE, PROCESS, rule=lambda *_: 1 / 0))
    with pytest.raises(ZeroDivisionError):
        lake.refresh(TABLE_NAME, rows((9, "z")), history_load=False)
    assert collect_sorted_rows(table.read()) == ROWS


def test_audit_prevents_empty_report_from_overwriting_table(table, rows):
    lake = make_lake(table, OutputSpec(audit=refuse_empty))
    with pytest.raises(ValueError, match="empty"):
        lake.refresh(TABLE_NAME, rows(), history_load=True)
    assert collect_sorted_rows(table.read()) == ROWS
    lake.refresh(TABLE_NAME, rows((9, "z")), history_load=True)
    assert collect_sorted_rows(table.read()) == [(9, "z")]


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"refresh_type": "overwrite"}, "unknown refresh type"),
        ({"refresh_type": MERGE}, "unknown merge type"),
        ({"refresh_type": MERGE, "merge_type": APPEND + "s"}, "unknown merge type"),
        ({"refresh_type": MERGE, "merge_type": UPSERT}, "needs primary keys"),
        ({"refresh_type": MERGE, "merge_type": PROCESS}, "needs a rule"),
    ],
)
def test_output_spec_rejects_invalid_settings(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        OutputSpec(**settings)


def test_truncate_load_preserves_schema_and_removes_stale_partitions(
    spark, tmp_path, rows
):
    create_schema(spark, "truncate_test", str(tmp_path))
    name = "truncate_test.report"
    spark.sql(
        f"create table {name} (`No.` varchar(9) comment 'kept', month int) using parquet partitioned by (month)"
    )
    original_schema = spark.table(name).schema
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        truncate_load(rows(*ROWS), name)
        truncate_load(rows((2, "z")), name)
    with pytest.raises(SchemaMismatchError):
        truncate_load(rows((3, "y")).drop("month"), name)
    assert spark.table(name).schema == original_schema
    assert collect_sorted_rows(spark.table(name)) == [("z", 2)]


def test_verify_load_detects_missing_and_modified_rows(rows):
    rows(*ROWS).select("`No.`", "month").createOrReplaceTempView("loaded")
    verify_load(rows(*reversed(ROWS)), "loaded")
    with pytest.raises(LoadMismatchError, match="holds 3 rows, but 4 were loaded"):
        verify_load(rows(*ROWS, ROWS[0]), "loaded")
    with pytest.raises(LoadMismatchError, match="other values"):
        verify_load(rows((1, "a, before it was cut"), *ROWS[1:]), "loaded")
