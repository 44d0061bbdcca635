"""Compare queries with their reference SQL, and smoke-test those without one on messy and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from mendwatch.audits.profiles import text_column_profile
from mendwatch.catalogue import Query, discover_queries
from mendwatch.session import overridden
from tests.comparison import assert_matches_sql, fetch_sql_rows
from tests.conftest import LARGE_DATA_SETTINGS
from tests.stated_queries import REFERENCE_SQL_BY_QUERY

MAX_CONCURRENCY = 4


def on_sample_tables(spark, data_dir: str, query: Query) -> None:
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query])


def on_messy_rows_with_the_plans_for_huge_tables(
    spark, data_dir: str, query: Query
) -> None:
    with overridden(spark, LARGE_DATA_SETTINGS):
        if query in REFERENCE_SQL_BY_QUERY:
            assert fetch_sql_rows(data_dir, REFERENCE_SQL_BY_QUERY[query])
            assert_matches_sql(
                query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query]
            )
        else:
            assert query(spark, data_dir).collect()


def on_empty_tables(spark, data_dir: str, query: Query) -> None:
    result_df = query(spark, data_dir)
    if query is text_column_profile:
        assert [tuple(row)[2:] for row in result_df.collect()] == [
            (0, 0, 0, 0, None, None)
        ] * 15
    elif query in REFERENCE_SQL_BY_QUERY:
        assert_matches_sql(result_df, data_dir, REFERENCE_SQL_BY_QUERY[query])
    else:
        assert result_df.collect() == []


COMPARISONS = {
    "sample": on_sample_tables,
    "messy": on_messy_rows_with_the_plans_for_huge_tables,
    "empty": on_empty_tables,
}


def _make_case(dataset: str, query: Query):
    is_job = query.__module__.startswith(("mendwatch.jobs", "mendwatch.streaming"))
    is_thorough = is_job and dataset == "empty"
    return pytest.param(
        (dataset, query),
        id=f"{dataset}-{query.__name__}",
        marks=[pytest.mark.thorough] * is_thorough,
    )


CASES = [_make_case("sample", query) for query in REFERENCE_SQL_BY_QUERY]
CASES += [
    _make_case(dataset, query)
    for dataset in ("messy", "empty")
    for query in discover_queries().values()
]


@pytest.fixture(scope="module")
def outcomes(
    request, spark, sample_dir, messy_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently in separate sessions, since a single small query leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "messy": messy_dir, "empty": empty_dir}
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
        yield {
            (dataset, query): pool.submit(
                COMPARISONS[dataset], spark.newSession(), data_dirs[dataset], query
            )
            for dataset, query in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
def test_query_returns_expected_result(outcomes, case):
    outcomes[case].result()
