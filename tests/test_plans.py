"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwatch.analytics import estimates, outcomes, workload
from mendwatch.audits import report_rows
from mendwatch.defaults import RUN_AT
from mendwatch.jobs import refreshes
from mendwatch.jobs.monthly import (
    DEFAULT_SELECTION,
    read_dashboard_rows,
    store_by_month,
)
from mendwatch.jobs.validation import with_quarantine_reasons
from mendwatch.operators import salting
from mendwatch.operators.joins import BROADCAST_BYTES_SETTING, join_lookup
from mendwatch.operators.merges import get_upsert_rows
from mendwatch.plans import daily, export_layout, on_demand
from mendwatch.plans.changes import get_latest_versions
from mendwatch.session import overridden
from mendwatch.sinks.lake import LakeTable
from mendwatch.sources.tables import Tables
from tests.comparison import collect_sorted_rows
from tests.plant import make_check, make_machine, write_plant


def get_query_plan(df: DataFrame, executed: bool = False) -> str:
    if executed:
        df.collect()
    with overridden(df.sparkSession, {"spark.sql.maxMetadataStringLength": "9999"}):
        with redirect_stdout(StringIO()) as stdout:
            df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def find_checks_table_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/checks.parquet" in line
    ]


def test_form_filters_are_pushed_down_and_unused_columns_are_pruned(spark, messy_dir):
    (scan,) = find_checks_table_scans(
        get_query_plan(on_demand.recheck_ok_report(spark, messy_dir))
    )
    for predicate in (
        "EqualTo(status,SNC)",
        "EqualTo(comp_code,C1)",
        "LessThanOrEqual(done_on,2022-12-31T00:00)",
    ):
        assert predicate in scan
    assert "analysis" not in scan and "countermeasure" not in scan


def test_single_day_filter_is_pushed_down(spark, messy_dir):
    (scan,) = find_checks_table_scans(
        get_query_plan(daily.report_for_day(spark, messy_dir))
    )
    assert (
        "GreaterThanOrEqual(done_on,2020-04-01T00:00), LessThan(done_on,2020-04-02T00:00)"
        in scan
    )


def test_dashboard_read_prunes_month_partitions(spark, messy_dir, tmp_path):
    table = store_by_month(Tables(spark, messy_dir), str(tmp_path), RUN_AT)
    assert re.search(
        r"PartitionFilters: \[[^]]*year[^]]*month",
        get_query_plan(read_dashboard_rows(table, DEFAULT_SELECTION)),
    )


@pytest.fixture
def hot_rows(spark, as_if_huge) -> Iterator[DataFrame]:
    """Yield a DataFrame with one hot key, lowering the AQE thresholds so Spark detects the skew."""
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, skew_conf):
        ids_df = spark.range(90_000, numPartitions=6)
        yield ids_df.selectExpr(
            "if(id % 500 = 0, id, 1) as k", "sha1(string(id)) as text"
        )


def test_join_between_aggregates_splits_skewed_partition(hot_rows):
    joined_df = join_lookup(hot_rows, hot_rows.groupBy("k").count(), ["k"])
    assert "skew=true" in get_query_plan(
        joined_df.groupBy("k").agg({"text": "max", "count": "max"}), executed=True
    )


def test_upsert_splits_skewed_target_partition(spark, hot_rows):
    updates_df = spark.range(5).selectExpr("id as k", "'new' as text")
    assert "skew=true" in get_query_plan(
        get_upsert_rows(hot_rows, updates_df, ["k"]), executed=True
    )


def count_shuffles_with_column(column: str, df: DataFrame) -> int:
    """Count the shuffles in the physical plan whose input includes the given column."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", stdout.getvalue()))


def test_upsert_scans_target_twice_without_shuffling_it(spark, messy_dir, as_if_huge):
    plans, original_write = [], LakeTable._write

    def explain_and_write(table: LakeTable, base, df: DataFrame, *args) -> None:
        with redirect_stdout(StringIO()) as stdout:
            df.explain("formatted")
        plans.append(stdout.getvalue())
        original_write(table, base, df, *args)

    with patch.object(LakeTable, "_write", explain_and_write):
        refreshes.report_upsert(spark, messy_dir)
    scans = re.findall(
        r"\) Scan parquet.*\nOutput \[\d+\]: (.*)\n(?:.+\n)*?Location: .*recheck_report/data",
        plans[-1],
    )
    (target_remarks,) = re.findall(r"remarks#\d+", " ".join(set(scans)))
    assert len(set(scans)) == 2
    assert not re.search(rf"\) Exchange\nInput .*\b{target_remarks}\b", plans[-1])


def test_report_on_large_tables_scans_work_orders_twice(spark, messy_dir, as_if_huge):
    tables = Tables(spark, messy_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    daily.recheck_report(
        tables.checks.mapInArrow(count_rows, tables.checks.schema),
        tables.master,
        RUN_AT,
    ).collect()
    assert rows_read.value == 2 * tables.checks.count()


def test_preview_returns_ten_distinct_rows_despite_leading_duplicates(spark, tmp_path):
    data_dir = write_plant(
        tmp_path,
        checks=[make_check(1)] * 30 + [make_check(number) for number in range(2, 30)],
    )
    preview = collect_sorted_rows(daily.report_preview(spark, data_dir))
    assert len(set(preview)) == len(preview) == 10
    assert set(preview) < set(
        collect_sorted_rows(daily.daily_recheck_report(spark, data_dir))
    )


def test_report_shuffles_wide_rows_once_when_lookups_cannot_be_broadcast(
    spark, sample_dir
):
    with overridden(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "6k", BROADCAST_BYTES_SETTING: "0"},
    ):
        report_df = daily.daily_recheck_report(spark, sample_dir)
        assert (
            len(re.findall(r"(SortMerge|ShuffledHash)Join", get_query_plan(report_df)))
            == 3
        )
        assert count_shuffles_with_column("remarks", report_df) == 1


@pytest.mark.parametrize(("limit", "shuffles"), [("100000", 0), ("100", 1)])
def test_validation_shuffles_full_rows_only_if_conflicts_exceed_broadcast_limit(
    spark, messy_dir, as_if_huge, limit, shuffles
):
    with overridden(spark, {BROADCAST_BYTES_SETTING: limit}):
        assert (
            count_shuffles_with_column(
                "remarks", with_quarantine_reasons(Tables(spark, messy_dir).checks)
            )
            == shuffles
        )


@pytest.mark.parametrize(
    ("key", "part", "shuffles"),
    [
        ("id % 50", "id % 1500", 1),
        ("if(id % 3 > 0, null, id % 50)", "id % 1500", 1),
        ("if(id % 3 > 0, 7, id % 50)", "if(id % 3 > 0, null, id)", 2),
    ],
    ids=["even", "hot key", "hot group of copies"],
)
def test_join_distinct_is_exact_and_balances_partitions(
    spark, as_if_huge, monkeypatch, key, part, shuffles
):
    monkeypatch.setattr(salting, "SAMPLE_SHARE", 0.2)
    df = spark.range(3000, numPartitions=2).selectExpr(f"{key} as k", f"{part} as part")
    lookup_df = spark.range(60).selectExpr(
        "nullif(id % 40, 0) as k", "string(id) as name"
    )
    joined_df = salting.join_distinct(df, lookup_df, ["k"], spread_by="part")
    actual = joined_df.select("*", F.spark_partition_id()).collect()

    lookup_rows = lookup_df.collect()
    expected = [
        (*row, name)
        for row in set(df.collect())
        for name in [n for k, n in lookup_rows if k == row.k] or [None]
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert count_shuffles_with_column("part", joined_df) == shuffles
    assert max(Counter(row[3] for row in actual).values()) < 0.55 * len(actual)


def test_join_distinct_sorts_each_side_once_and_treats_signed_zeros_as_equal(
    spark, as_if_huge
):
    df = spark.range(6).selectExpr(
        "1L as k", "array(0D, -double('0'), null)[int(id % 3)] as reading"
    )
    joined_df = salting.join_distinct(
        df, spark.range(3).toDF("k"), ["k"], spread_by="reading"
    )
    assert get_query_plan(joined_df).count("- Sort [") == 2
    assert Counter(row.reading for row in joined_df.collect()) == {0.0: 1, None: 1}


def test_small_batch_filters_large_lookups_with_semi_join_before_shuffle(
    spark, tmp_path
):
    codes = [f"PR1-{number}" for number in range(5000)]
    data_dir = write_plant(
        tmp_path,
        checks=[
            make_check(1, equipment_code=codes[7]),
            make_check(2, equipment_code="PR1-unlisted"),
        ],
        equipment=[make_machine(f"fan {code}", code=code) for code in codes],
        elements=[
            make_machine(f"foot of {code}", code="E01", equipment_code=code)
            for code in codes
        ],
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        report_df = daily.daily_recheck_report(spark, data_dir).select(
            "EQUIPMENT_NAME", "ELEMENT_NAME"
        )
        plan = get_query_plan(report_df)
        assert collect_sorted_rows(report_df) == [
            ("fan PR1-7", "foot of PR1-7"),
            (None, None),
        ]
    for table in ("equipment", "elements"):
        assert re.search(
            rf"BroadcastHashJoin .*LeftSemi.*\n((?!.*Exchange).*\n){{0,3}}.*/{table}.parquet",
            plan,
        )


def test_export_record_codegen_stays_below_jit_method_size_limit(spark, messy_dir):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}), redirect_stdout(
        StringIO()
    ) as stdout:
        lines_df = on_demand.request_reports(spark, messy_dir).select(
            export_layout.format_record().alias("raw_line")
        )
        export_layout.parse_records(lines_df).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", stdout.getvalue()))) < 8000
    )


def test_window_group_limit_is_applied_before_shuffle(spark, messy_dir):
    for df in (
        get_latest_versions(Tables(spark, messy_dir).changes),
        outcomes.worst_machines(spark, messy_dir),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial",
            get_query_plan(df),
        )


@pytest.mark.parametrize(
    "query",
    [report_rows.merge_key_audit, workload.repair_turnaround, estimates.audit_sample],
)
def test_branching_plans_scan_work_orders_once(spark, messy_dir, query):
    assert (
        len(
            find_checks_table_scans(
                get_query_plan(query(spark, messy_dir), executed=True)
            )
        )
        == 1
    )
