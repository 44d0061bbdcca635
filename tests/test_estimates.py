"""Test that approximate and sampled results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest

from mendwatch.analytics import estimates
from mendwatch.functions.rules_sql import (
    CHECK_TYPE,
    IS_NOT_OK,
    IS_RECHECK,
    POST,
    PRE,
    REPORT_TYPE,
    SHOP,
    normalize_text,
)
from mendwatch.plans.daily import report_preview
from mendwatch.plans.daily_sql import HISTORY_REPORT
from mendwatch.sources.tables import Tables
from tests.comparison import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        select comp_code, shop, stage, list(peak order by peak)
        from (
            select comp_code, {SHOP} as shop, unnest(['pre', 'post']) as stage,
                unnest([greatest({PRE}), greatest({POST})]) as peak
            from checks where {CHECK_TYPE} = 'V' and shop is not null
        )
        where peak is not null group by all
    """
    peaks_by_group = {row[:3]: row[3] for row in fetch_sql_rows(data_dir, exact_sql)}
    actual = collect_sorted_rows(estimates.approx_reading_percentiles(spark, data_dir))
    assert sorted(row[:4] for row in actual) == sorted(
        (*group, len(values)) for group, values in peaks_by_group.items()
    )
    for row in actual:
        values, tolerance = peaks_by_group[row[:3]], 0.005 * row[3] + 1
        for quantile, value in zip(estimates.PERCENTILES.values(), row[4:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_machine_counts_are_exact_at_low_cardinality(spark, data_dir):
    exact_sql = """
        select comp_code, year(start_time) as y, month(start_time) as m, count(*), count(distinct equipment_code)
        from checks where equipment_code is not null and start_time is not null group by comp_code, rollup (y, m)
    """
    assert set(
        collect_sorted_rows(estimates.approx_machines_checked(spark, data_dir))
    ) == set(fetch_sql_rows(data_dir, exact_sql))


def test_machine_counts_above_sketch_size_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    checks_df = spark.range(90_000, numPartitions=2).selectExpr(
        "'C1' as comp_code",
        "cast(id % 70000 as string) as equipment_code",
        "make_timestamp_ntz(2022, 1 + id div 50000, 1, 0, 0, 0) as start_time",
    )
    summaries = map(
        estimates.summarise_machines,
        (checks_df, checks_df.union(checks_df).repartition(5)),
    )
    counts, counts_with_duplicates = (
        {row[1:3]: row[4] for row in estimates.roll_up_machines(summary_df).collect()}
        for summary_df in summaries
    )
    exact_counts = {
        (2022, 1): 50_000,
        (2022, 2): 40_000,
        (2022, None): 70_000,
        (None, None): 70_000,
    }
    assert counts == counts_with_duplicates == pytest.approx(exact_counts, rel=0.05)


def assert_frequency_estimates(
    estimated_counts: dict[str, int], exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {
        text for text, count in exact_counts.items() if count >= 0.001 * total
    } <= set(estimated_counts)
    for text, estimate in estimated_counts.items():
        assert (
            exact_counts[text] >= 0.0005 * total
            and abs(estimate - exact_counts[text]) <= 0.0005 * total
        )


def test_frequent_findings(spark, data_dir):
    exact_sql = f"select {normalize_text('analysis')} as text, count(*) from checks where {IS_NOT_OK} and text <> '' group by 1"
    actual = estimates.approx_frequent_findings(spark, data_dir).collect()
    assert_frequency_estimates(dict(actual), dict(fetch_sql_rows(data_dir, exact_sql)))


def test_frequent_findings_when_cardinality_exceeds_sketch_size(spark):
    analysis_expr = "cast(case when id % 4 = 0 then -floor(sqrt(id)) else id end as string) as analysis"
    checks_df = spark.range(150_000, numPartitions=3).selectExpr(
        "'DATC' as status", analysis_expr
    )
    exact_counts = dict(
        zip(*checks_df.groupBy("analysis").count().toArrow().to_pydict().values())
    )
    assert_frequency_estimates(
        dict(estimates.estimate_frequent_findings(checks_df).collect()), exact_counts
    )


def test_audit_sample_is_unbiased_and_reproducible(spark, sample_dir):
    strata_sql = f"""
        select comp_code, {SHOP}, {REPORT_TYPE}, list(distinct work_order_no order by work_order_no)
        from checks where {IS_RECHECK} and equipment_code is not null group by all
    """
    strata = {row[:3]: row[3] for row in fetch_sql_rows(sample_dir, strata_sql)}
    sample = collect_sorted_rows(estimates.audit_sample(spark, sample_dir))
    sampled_ranks = defaultdict(dict)
    for *stratum, draw_no, order, stratum_size in sample:
        orders = strata[tuple(stratum)]
        assert stratum_size == len(orders)
        sampled_ranks[tuple(stratum)][draw_no] = (
            orders.index(order) + 0.5
        ) / stratum_size
    for stratum, orders in strata.items():
        assert sorted(sampled_ranks[stratum]) == list(
            range(1, min(20, len(orders)) + 1)
        )
        assert len(set(sampled_ranks[stratum].values())) == len(sampled_ranks[stratum])
    assert (
        0.4
        < mean(
            rank
            for key in strata
            if len(strata[key]) >= 40
            for rank in sampled_ranks[key].values()
        )
        < 0.6
    )

    checks_df = Tables(spark, sample_dir).checks
    assert (
        collect_sorted_rows(
            estimates.draw_stratified_sample(
                checks_df.union(checks_df).repartition(5), 20, seed=1
            )
        )
        == sample
    )
    assert (
        collect_sorted_rows(estimates.draw_stratified_sample(checks_df, 20, seed=2))
        != sample
    )


def test_preview_returns_ten_distinct_report_rows(spark, messy_dir, as_if_huge):
    preview = collect_sorted_rows(report_preview(spark, messy_dir))
    assert (
        len(preview)
        == len(set(preview) & set(fetch_sql_rows(messy_dir, HISTORY_REPORT)))
        == 10
    )
