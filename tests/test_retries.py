"""Tests that results stay correct after task failures and simulated executor loss (lost cache or shuffle blocks)."""

import pytest

from mendwatch.operators.numbering import number_rows
from mendwatch.operators.salting import join_distinct
from mendwatch.operators.sequences import join_next_event
from mendwatch.sinks.lake import LakeTable
from mendwatch.storage import cached
from tests.comparison import collect_sorted_rows
from tests.faults import fail_first_attempt, evict_cached_blocks, drop_shuffle_output

SALTED_OPERATIONS = {
    "distinct join": lambda df: join_distinct(
        df, df.groupBy("k").count(), ["k"], spread_by="at"
    ),
    "next event": lambda df: join_next_event(
        df, "at", df.withColumnRenamed("at", "then"), "then", ["k"]
    ),
}


@pytest.mark.parametrize("operator", SALTED_OPERATIONS.values(), ids=SALTED_OPERATIONS)
def test_salting_is_deterministic_when_shuffle_is_partially_recomputed(
    spark, as_if_huge, operator
):
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "if(id % 4 = 0, id % 7, 1) as k",
        "timestamp_ntz '2022-01-01' + make_dt_interval(id % 211) as at",
    )
    result_df = operator(df)
    expected = collect_sorted_rows(result_df)
    assert len(expected) == 7 * 211
    assert drop_shuffle_output(spark) > 0
    assert collect_sorted_rows(result_df) == expected
    assert drop_shuffle_output(spark) > 0, "nothing was made again"


def test_retried_write_stores_each_row_exactly_once(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path))
    table.replace(fail_first_attempt(spark.range(100, numPartitions=2)))
    assert sorted(row.id for row in table.read().collect()) == list(range(100))
    assert table.superseded_files() == []


def test_row_numbers_stay_gapless_across_retries(spark, as_if_huge):
    duplicates_df = spark.range(60, numPartitions=2).selectExpr("id % 3 as v")
    numbered_df = fail_first_attempt(
        number_rows(fail_first_attempt(duplicates_df), ["v"], "sno")
    )
    assert sorted(collect_sorted_rows(numbered_df)) == [
        (sno, (sno - 1) // 20) for sno in range(1, 61)
    ]


def test_merge_recomputes_evicted_cache_blocks(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path))
    table.replace(spark.range(4, numPartitions=1).selectExpr("id", "'old' as version"))
    with cached(
        spark.range(2, 6, numPartitions=2)
        .selectExpr("id", "'new' as version")
        .distinct()
    ) as updates_df:
        updates_df.count()
        evict_cached_blocks(spark)
        table.replace_keys(updates_df.select("id"), updates_df)
    assert collect_sorted_rows(table.read()) == [
        (row_id, "old" if row_id < 2 else "new") for row_id in range(6)
    ]
