"""Model tests for out-of-time accuracy, target leakage and edge-case input."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from mendwatch.columns import POST_READINGS
from mendwatch.functions.rules_sql import (
    CHECK_TYPE,
    IS_ALARM,
    IS_NOT_OK,
    IS_RECHECK,
    PRE,
    SHOP,
)
from mendwatch.models import forecast, notes, priorities, repairs, signatures
from mendwatch.sources.tables import Tables
from tests.comparison import collect_sorted_rows, fetch_sql_rows
from tests.plant import make_check, write_plant

PAST_RECHECKS_SQL = f"from checks where {IS_RECHECK} and close_date < '2023-01-01'"
LATER_RECHECKS_SQL = f"from checks where {IS_RECHECK} and close_date >= '2023-01-01'"


def query_scalar(data_dir: str, sql: str):
    return fetch_sql_rows(data_dir, sql)[0][0]


def test_risk_model_ranks_failures_higher_and_beats_base_rate(spark, sample_dir):
    rows = repairs.recheck_risk_model(spark, sample_dir).collect()
    failed = np.array([row.not_ok for row in rows])
    risk = np.array([row.risk for row in rows])
    base_rate = query_scalar(
        sample_dir, f"select avg(({IS_NOT_OK})::int) {PAST_RECHECKS_SQL}"
    )

    assert len(rows) == query_scalar(
        sample_dir, f"select count(*) {LATER_RECHECKS_SQL}"
    )
    assert np.mean(risk[failed][:, None] > risk[~failed]) >= 0.62
    assert np.mean((risk - failed) ** 2) < np.mean((base_rate - failed) ** 2)


def test_man_hours_model_beats_median_baseline(spark, sample_dir):
    rows = repairs.man_hours_model(spark, sample_dir).collect()
    actual, predicted = np.array(
        [row[-2:] for row in rows if (row.man_hours or 0) > 0]
    ).T
    median = query_scalar(
        sample_dir, f"select median(man_hours) {PAST_RECHECKS_SQL} and man_hours > 0"
    )

    assert len(rows) == query_scalar(
        sample_dir, f"select count(*) {LATER_RECHECKS_SQL}"
    )
    assert np.abs(predicted - actual).mean() <= 0.8 * np.abs(median - actual).mean()


@pytest.mark.parametrize(
    ("predict", "hidden", "highest"),
    [
        (
            repairs.score_risk,
            ("status", "health2", "remarks", "close_date", *POST_READINGS),
            1,
        ),
        (
            repairs.estimate_hours,
            ("status", "health2", "remarks", "man_hours", "work_done", "end_time"),
            11.2,
        ),
    ],
)
def test_predictions_on_messy_data_are_in_range_without_target_leakage(
    spark, messy_dir, predict, hidden, highest
):
    checks = Tables(spark, messy_dir).checks.withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    masked_df = checks.withColumns(
        {name: F.lit(None).cast(checks.schema[name].dataType) for name in hidden}
    )
    prediction_counts = Counter(
        row[-2:]
        for row in predict(checks.filter(IS_RECHECK), checks.union(masked_df)).collect()
    )
    assert set(prediction_counts.values()) == {2}
    assert all(0 <= value <= highest for _, value in prediction_counts)


@pytest.mark.parametrize(
    "past",
    [[], [make_check(1, analysis="oil dark", form_code="CBM-O01")]],
    ids=["none", "one"],
)
def test_models_handle_zero_or_one_training_row(spark, tmp_path, past):
    holdout_check = make_check(
        2,
        start_time=datetime(2023, 2, 1),
        close_date=datetime(2023, 2, 2),
        analysis="?",
    )
    data_dir = write_plant(tmp_path, checks=[*past, holdout_check])
    assert 0 <= repairs.recheck_risk_model(spark, data_dir).first().risk <= 1
    assert repairs.man_hours_model(spark, data_dir).first().predicted_hours == (
        2.0 if past else 0.0
    )
    assert notes.check_type_from_notes(spark, data_dir).first().predicted_type == (
        "O" if past else "V"
    )


def test_check_types_are_predicted_from_notes(spark, sample_dir):
    rows = notes.check_type_from_notes(spark, sample_dir).collect()
    assert {row.predicted_type for row in rows} == {"V", "O", "T"}
    assert any(row.known_type is None for row in rows)
    assert (
        np.mean(
            [row.known_type == row.predicted_type for row in rows if row.known_type]
        )
        >= 0.85
    )


def test_check_type_ignores_case_and_whitespace(spark, tmp_path):
    training_checks = [
        make_check(1, analysis="oil dark", form_code="CBM-O01"),
        make_check(2, analysis="fan shakes", form_code="CBM-V01"),
    ]
    expected = {"OIL\t\n  DARK": "O", "oil dark": "O", "Fan Shakes": "V"}
    data_dir = write_plant(
        tmp_path,
        checks=training_checks
        + [make_check(3, analysis=text, form_code=None) for text in expected],
    )
    assert {
        row.analysis: row.predicted_type
        for row in notes.check_type_from_notes(spark, data_dir).collect()
    } == expected


def test_vibration_patterns_have_low_within_cluster_variance(spark, sample_dir):
    rows = signatures.vibration_pattern_clusters(spark, sample_dir).collect()
    readings = np.array([row[2:8] for row in rows])
    labels = np.array([row.pattern_no for row in rows])
    normalised = readings / readings.sum(axis=1, keepdims=True)
    centroids = np.array(
        [normalised[labels == label].mean(axis=0) for label in range(4)]
    )

    assert set(labels) == {0, 1, 2, 3}
    assert (
        np.mean(
            ((normalised[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == labels
        )
        >= 0.98
    )
    assert ((normalised - centroids[labels]) ** 2).sum() <= 0.35 * (
        (normalised - normalised.mean(axis=0)) ** 2
    ).sum()


def test_vibration_clustering_is_scale_invariant(spark, tmp_path):
    checks = [
        make_check(scale, **{f"c1f{n}": float(n * scale) for n in range(1, 7)})
        for scale in (0, 1, 2, 2, 4)
    ]
    rows = signatures.vibration_pattern_clusters(
        spark, write_plant(tmp_path, checks=checks)
    ).collect()
    assert len(rows) == 3 and len({row.pattern_no for row in rows}) == 1


def test_signatures_get_separate_clusters_when_fewer_than_k(spark, tmp_path):
    checks = [
        make_check(peak, **{f"c1f{n}": 9.0 if n == peak else 1.0 for n in range(1, 7)})
        for peak in (1, 2, 3)
    ]
    rows = signatures.vibration_pattern_clusters(
        spark, write_plant(tmp_path, checks=checks)
    ).collect()
    assert len({row.pattern_no for row in rows}) == 3


def test_suggested_repairs_are_nearest_neighbours_regardless_of_cell_size(
    spark, sample_dir
):
    readings_sql = f"""
        select distinct comp_code, {SHOP} as shop, work_order_no, {PRE} from checks
        where {CHECK_TYPE} = 'V' and shop is not null and list_count([{PRE}]) = 6 and status =
    """
    candidates = fetch_sql_rows(sample_dir, f"{readings_sql} 'SNC'")
    rows = signatures.similar_past_repairs(spark, sample_dir).collect()
    assert sorted(row[:9] for row in rows) == sorted(
        fetch_sql_rows(sample_dir, f"{readings_sql} 'OPEN'")
    )
    for row in rows:
        candidate_distances = [
            (other[2], math.dist(row[3:9], other[3:]))
            for other in candidates
            if other[:2] == row[:2]
        ]
        if candidate_distances:
            assert (
                row.match_order_no,
                pytest.approx(row.distance),
            ) in candidate_distances
            assert row.distance == pytest.approx(
                min(distance for _, distance in candidate_distances)
            )
        else:
            assert row[9:] == (None, None)
    small_cell_df = signatures.suggest_repairs(
        Tables(spark, sample_dir).checks, cell_size=64
    )
    assert {row[:9]: row.distance for row in small_cell_df.collect()} == {
        row[:9]: row.distance for row in rows
    }


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    counts_sql = f"select comp_code, {SHOP}, start_time::date, count(distinct work_order_no) from checks group by all"
    order_counts = Counter(
        {
            row[:3]: row[3]
            for row in fetch_sql_rows(sample_dir, counts_sql)
            if None not in row
        }
    )
    first_day = date(2023, 6, 3)
    rows = forecast.workload_forecast(spark, sample_dir).collect()

    shops = {key[:2] for key in order_counts if key[2] < first_day}
    assert sorted(row[:3] for row in rows) == sorted(
        (*s, first_day + timedelta(n)) for s in shops for n in range(28)
    )
    assert all(
        row.actual_orders == order_counts[row[:3]] and row.forecast_orders >= 0
        for row in rows
    )
    baseline = [
        order_counts[
            (*row[:2], first_day + timedelta((row[2] - first_day).days % 7 - 7))
        ]
        for row in rows
    ]
    actual, predicted = np.array([row[3:] for row in rows]).T
    assert ((predicted - actual) ** 2).sum() <= 0.85 * ((baseline - actual) ** 2).sum()


def test_forecast_repeats_weekly_pattern_and_ignores_future_data(spark, tmp_path):
    monday_checks = [
        make_check(n, start_time=datetime(2023, 5, 29) - timedelta(weeks=n // 2))
        for n in range(12)
    ]
    future_checks = [
        make_check(100 + n, start_time=datetime(2023, 6, 3)) for n in range(9)
    ]
    rows = collect_sorted_rows(
        forecast.workload_forecast(
            spark, write_plant(tmp_path, checks=monday_checks * 2 + future_checks)
        )
    )
    assert len(rows) == 28
    for _, _, day, actual, predicted in rows:
        assert (actual, predicted) == (
            9 if day.day == 3 else 0,
            pytest.approx(2 if day.weekday() == 0 else 0),
        )


def test_priorities_rank_machines_with_future_alarms_higher_without_leakage(
    spark, sample_dir
):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    rows = priorities.inspection_priorities(spark, data_dir).collect()
    expected_sql = f"""
        select comp_code, equipment_code,
            count(distinct work_order_no) filter (where start_time < '2023-04-01') as past,
            bool_or({IS_ALARM} and date_trunc('quarter', start_time) = '2023-04-01') is true
        from checks where equipment_code is not null group by all having past > 0
    """
    assert sorted(row[:4] for row in rows) == sorted(
        fetch_sql_rows(data_dir, expected_sql)
    )
    alarmed = np.array([row.had_alarm for row in rows])
    risk = np.array([row.risk for row in rows])
    assert (
        np.mean(risk[alarmed][:, None] > risk[~alarmed]) >= 0.68
        and np.mean((risk - alarmed) ** 2) < alarmed.var()
    )
    for company in {row.comp_code for row in rows}:
        ranked = sorted(
            (-row.risk, row.equipment_code, row.priority)
            for row in rows
            if row.comp_code == company
        )
        assert [priority for *_, priority in ranked] == list(range(1, len(ranked) + 1))

    history_df = Tables(spark, data_dir).checks.filter("start_time < '2023-04-01'")
    history_only_rows = priorities.rank_machines(
        history_df, priorities.NEXT_QUARTER
    ).collect()
    assert {row[:2]: row.risk for row in history_only_rows} == pytest.approx(
        {row[:2]: row.risk for row in rows}
    )


@pytest.mark.parametrize(
    "query", [priorities.inspection_priorities, repairs.recheck_risk_model]
)
def test_risk_scores_are_unchanged_after_session_observes_metrics(
    spark, sample_dir, query
):
    session = spark.newSession()
    before = sorted(row.risk for row in query(session, sample_dir).collect())
    session.range(1).observe(Observation(), F.count("*")).collect()
    after = sorted(row.risk for row in query(session, sample_dir).collect())
    assert before[0] < before[-1] and after == pytest.approx(before)
