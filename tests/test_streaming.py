"""Test that live tables converge to the same result regardless of batching, arrival order and restarts."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mendwatch.cli import main
from mendwatch.defaults import RUN_AT
from mendwatch.sources.tables import Tables
from mendwatch.streaming import alerts_sql, counts_sql, live_table, reports_sql
from mendwatch.streaming.alerts import AlarmEpisodes, OverdueRechecks
from mendwatch.streaming.counts import DailyOutcomes
from mendwatch.streaming.reports import LiveReport, ReportLog
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.faults import stop_before_publishing
from tests.messy_plant import (
    generate_messy_changes,
    generate_messy_checks,
    write_messy_master_data,
)
from tests.plant import (
    make_change,
    make_check,
    append_rows,
    format_order_no,
    write_plant,
)

# Per live table: a factory, the last table it publishes in a batch, and the reference SQL for its final result.
LIVE_TABLES = {
    "report-log": (
        lambda table_args, data_dir: ReportLog(*table_args, data_dir, RUN_AT),
        "report",
        reports_sql.ALL_VERSIONS_REPORT,
    ),
    "report": (
        lambda table_args, data_dir: LiveReport(*table_args, data_dir, RUN_AT),
        "report",
        reports_sql.LATEST_VERSIONS_REPORT,
    ),
    "outcomes": (
        lambda table_args, _: DailyOutcomes(*table_args),
        "counted",
        counts_sql.OUTCOMES_PER_SHOP_AND_DAY,
    ),
    "episodes": (
        lambda table_args, _: AlarmEpisodes(*table_args),
        "episodes",
        alerts_sql.ALARM_EPISODES,
    ),
    "overdue": (
        lambda table_args, _: OverdueRechecks(*table_args, RUN_AT),
        "alerts",
        alerts_sql.OVERDUE_RECHECKS,
    ),
}


@pytest.mark.parametrize(
    ("open_live", "last_table", "sql"), LIVE_TABLES.values(), ids=LIVE_TABLES
)
def test_out_of_order_batches_match_reference_sql_after_restart(
    spark, tmp_path, open_live, last_table, sql
):
    data_dir = write_messy_master_data(tmp_path / "data")
    table_args = (spark, str(tmp_path / "live"))
    source = open_live(table_args, data_dir).source
    rows = generate_messy_checks() if source == "checks" else generate_messy_changes()

    def run_stream():
        return open_live(table_args, data_dir).catch_up(
            Tables(spark, data_dir).stream(source)
        )

    append_rows(data_dir, source, rows[::2])
    run_stream()
    append_rows(data_dir, source, rows[1::2] + rows[:10])
    with stop_before_publishing(last_table):
        run_stream()
    assert_matches_sql(run_stream(), data_dir, sql)


@pytest.mark.parametrize("name", ["report-log", "report", "outcomes", "episodes"])
def test_batch_skips_unrelated_history_files(spark, tmp_path, name):
    open_live, _, sql = LIVE_TABLES[name]
    data_dir = write_plant(tmp_path / "data")
    table = open_live((spark, str(tmp_path / "live")), data_dir)

    def ingest_batch(day: int, order_numbers: range) -> None:
        event_time = datetime(2000 + day, 6, 1)
        rows = [
            make_change(
                100 * day + n,
                n,
                day,
                health1="ALARM",
                start_time=event_time,
                done_on=event_time,
            )
            for n in order_numbers
        ]
        append_rows(data_dir, table.source, rows)
        table.catch_up(Tables(spark, data_dir).stream(table.source))

    ingest_batch(1, range(50))
    # Corrupt the existing data files so that any read of them fails, then restore them afterwards.
    part_files = Path(table.folder).rglob("part-*.parquet")
    original_contents = {
        path: path.read_bytes()
        for path in part_files
        if pq.read_metadata(path).num_rows
    }
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    ingest_batch(2, range(50, 51))
    ingest_batch(3, range(50, 52))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert original_contents
    assert_matches_sql(table.read(), data_dir, sql)


def test_late_arriving_alarm_merges_two_episodes(spark, tmp_path, monkeypatch):
    def make_alarm(order_no: int, day: int) -> dict:
        return make_check(order_no, health1="ALARM", start_time=datetime(2022, 3, day))

    monkeypatch.setattr(live_table, "BATCHES_PER_COMPACTION", 2)
    data_dir = write_plant(
        tmp_path / "data", checks=[make_alarm(1, 1), make_alarm(1, 15)]
    )
    output_dir = str(tmp_path / "live")
    command = ["stream", "episodes", "--data", data_dir, "--output", output_dir]
    assert main(command, spark) == 0
    assert AlarmEpisodes(spark, output_dir).read().count() == 2

    append_rows(data_dir, "checks", [make_alarm(2, 8)])
    assert main(command, spark) == 0
    episodes = AlarmEpisodes(spark, output_dir)
    assert [row[2:] for row in collect_sorted_rows(episodes.read())] == [
        (datetime(2022, 3, 1), datetime(2022, 3, 15), 2)
    ]
    assert len(episodes.recurring.manifest().files) == 1


def test_overdue_alert_fires_without_new_changes(spark, tmp_path):
    tables = Tables(
        spark,
        write_plant(
            tmp_path / "data", check_changes=[make_change(1, 1, day=1, status="PEND")]
        ),
    )
    output_dir = str(tmp_path / "live")
    assert (
        OverdueRechecks(spark, output_dir, datetime(2023, 7, 7))
        .catch_up(tables.stream("check_changes"))
        .count()
        == 0
    )
    overdue_df = OverdueRechecks(spark, output_dir, datetime(2023, 7, 8)).read()
    assert collect_sorted_rows(overdue_df) == [
        ("C1", format_order_no(1), datetime(2023, 7, 1), datetime(2023, 7, 8), None)
    ]
