"""The daily job: read the sources, build the reports, refresh every output, load the warehouse, log the run."""

from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mendwatch.functions.literals import quoted
from mendwatch.jobs.rebuilds import BUILT_FROM, RebuildSources
from mendwatch.jobs.runlog import RunLog, read_run_logs
from mendwatch.jobs.settings import JobSettings, ReportOutput
from mendwatch.plans.changes import get_latest_versions
from mendwatch.plans.daily import (
    MONTH_COLUMNS,
    PUBLISHED_COLUMN_NAMES,
    REPORT_COLUMNS,
    recheck_report,
    with_published_names,
    with_month,
    with_internal_names,
)
from mendwatch.plans.row_flow import row_flow
from mendwatch.sinks.lake import LakeTable, Marks
from mendwatch.sinks.outputs import REPLACE, UPSERT, Lake
from mendwatch.sinks.warehouse import truncate_load, verify_load
from mendwatch.sources.feed import FeedWatermark, Increment, next_increment
from mendwatch.sources.tables import MasterData, Tables

LOADED_THROUGH = "loaded_through"
TAKEN_CHANGES = "taken_changes"
LAST_RUN = "last_run"
# Actions reported for skipped outputs: already refreshed by an earlier attempt of this run, or no new changes.
ALREADY_REFRESHED = "already refreshed"
UNCHANGED = "unchanged"


def read_watermark(table: LakeTable) -> FeedWatermark | None:
    """Return the table's change feed watermark, or None if no changes have been applied."""
    marks = table.manifest().marks if table.exists() else {}
    if not marks.get(LOADED_THROUGH):
        return None
    return FeedWatermark(
        datetime.fromisoformat(marks[LOADED_THROUGH]), marks[TAKEN_CHANGES]
    )


def serialize_watermark(watermark: FeedWatermark | None) -> Marks:
    return {
        LOADED_THROUGH: watermark and watermark.loaded_at.isoformat(),
        TAKEN_CHANGES: watermark and watermark.taken,
    }


def get_pending_increment(
    table: LakeTable, tables: Tables, until: datetime | None
) -> Increment | None:
    """Return the changes not yet applied to the table."""
    return next_increment(
        tables.changes, read_watermark(table), f"{table.folder}/marks", until
    )


def _apply_output_headings(report: DataFrame, output: ReportOutput) -> DataFrame:
    if (
        derived_columns := set(output.partition_columns)
        .intersection(MONTH_COLUMNS)
        .difference(report.columns)
    ):
        report = with_month(report).drop(*set(MONTH_COLUMNS) - derived_columns)
    return with_published_names(report) if output.published_headings else report


def _is_full_daily_report(output: ReportOutput) -> bool:
    stores_all_columns = output.version_column not in (
        *REPORT_COLUMNS,
        *PUBLISHED_COLUMN_NAMES.values(),
    )
    return (
        output.refresh_type == REPLACE
        and output.report is recheck_report
        and stores_all_columns
    )


class _Batch(NamedTuple):
    """One run's data for one output: the source work orders, their report, and the watermark to commit with it."""

    checks: DataFrame
    report: DataFrame
    mark: FeedWatermark | None


class DailyJob:
    """Refreshes the configured outputs, each in a lake directory named after it.

    A history load rebuilds every output from the full history. An incremental run processes the changes since the
    output's watermark, and skips the refresh if there are none. The watermark is committed together with the
    rows, so retrying a partially failed run never applies the same changes twice.

    Attempts with the same `run_id` reuse completed work: an output that is already refreshed is only reloaded into
    the warehouse, and files that are already written are only committed.
    """

    def __init__(
        self, spark: SparkSession, settings: JobSettings, run_id: str | None = None
    ):
        self.spark = spark
        self.settings = settings
        self.lake = Lake(spark, settings.lake_dir, settings.outputs, run_id)
        self._log_dir = f"{settings.lake_dir}/run_logs"

    def warehouse_table(self, name: str) -> str:
        return f"{self.settings.outputs[name].warehouse_schema}.{quoted(name)}"

    def run_logs(self) -> DataFrame:
        return read_run_logs(self.spark, self._log_dir)

    def run(
        self, run_at: datetime, history_load: bool, until: datetime | None = None
    ) -> dict[str, str]:
        """Run once and return the action taken per output. `until` defers later changes to the next run."""
        actions: dict[str, str] = {}
        with RunLog(self.spark, self._log_dir, self.settings.notify) as log:
            with log.phase("read"):
                tables = Tables(
                    self.spark, self.settings.data_dir, self.settings.sources
                )
                tables.verify(
                    "checks" if history_load else "check_changes", *MasterData._fields
                )
            sources = RebuildSources(tables, run_at)
            for name, output in self.settings.outputs.items():
                batch, already_refreshed = None, self._already_refreshed(name)
                if not already_refreshed:
                    with log.phase(f"transform {name}"):
                        if history_load:
                            batch = self._history(output, tables, run_at, done=actions)
                        else:
                            batch = self._increment(name, sources, until)
                if batch:
                    actions[name] = self._refresh(
                        name, batch, history_load, sources, log
                    )
                    if self.settings.count_rows:
                        self._count(
                            name, row_flow(batch.checks, tables.master, run_at), log
                        )
                else:
                    self.lake.table(name).relist()
                    actions[name] = (
                        ALREADY_REFRESHED if already_refreshed else UNCHANGED
                    )
                if output.warehouse_schema:
                    self._load(name, log)
        return actions

    def _already_refreshed(self, name: str) -> bool:
        table = self.lake.table(name)
        run_id = self.lake.run_id
        return (
            bool(run_id)
            and table.exists()
            and table.manifest().marks.get(LAST_RUN) == run_id
        )

    def _refresh(
        self,
        name: str,
        batch: _Batch,
        history_load: bool,
        sources: RebuildSources,
        log: RunLog,
    ) -> str:
        with log.phase(f"refresh {name}"):
            output = self.settings.outputs[name]
            marks = {**serialize_watermark(batch.mark), LAST_RUN: self.lake.run_id}
            if _is_full_daily_report(output):
                marks[BUILT_FROM] = sources.basis(self.lake.table(name), batch.mark)
            return self.lake.refresh(
                name, _apply_output_headings(batch.report, output), history_load, marks
            )

    def _count(self, name: str, row_counts: DataFrame, log: RunLog) -> None:
        with log.phase(f"count {name}"):
            step_counts = (
                row_counts.collect()
                if self.settings.outputs[name].report is recheck_report
                else []
            )
            log.record_counts(
                {**dict(step_counts), "written": self.lake.table(name).read().count()}
            )

    def _load(self, name: str, log: RunLog) -> None:
        with log.phase(f"load {name}"):
            df = self.lake.table(name).read()
            truncate_load(df, self.warehouse_table(name))
            if self.settings.outputs[name].verify_load:
                verify_load(df, self.warehouse_table(name))

    def _history(
        self,
        output: ReportOutput,
        tables: Tables,
        run_at: datetime,
        done: Iterable[str],
    ) -> _Batch:
        """Build the full-history batch, reusing the daily report if a completed output already stores it."""
        for name in done:
            if self.settings.outputs[name].report is output.report is recheck_report:
                stored_report = with_internal_names(self.lake.table(name).read())
                return _Batch(
                    tables.checks, stored_report.select(*REPORT_COLUMNS), mark=None
                )
        return _Batch(
            tables.checks,
            output.report(tables.checks, tables.master, run_at),
            mark=None,
        )

    def _increment(
        self, name: str, sources: RebuildSources, until: datetime | None
    ) -> _Batch | None:
        """Build an output's batch from pending changes. Upserts use the version column, if any, to order changes."""
        output = self.settings.outputs[name]
        table = self.lake.table(name)
        tables, run_at = sources.tables, sources.run_at
        increment = get_pending_increment(table, tables, until)
        if not increment and table.exists():
            return None
        changes, watermark = increment or (tables.changes.limit(0), None)
        if output.refresh_type == REPLACE:
            tables.verify("checks")
            checks = sources.orders(watermark).checks
            if (
                _is_full_daily_report(output)
                and table.exists()
                and sources.still_holds(table, read_watermark(table))
            ):
                return _Batch(
                    checks, sources.renewed_report(table, increment), watermark
                )
        else:
            checks = get_latest_versions(changes) if output.newest_only else changes
        is_upsert = self.lake.action(name, history_load=False) == UPSERT
        if is_upsert and output.version_column and output.report is recheck_report:
            return _Batch(
                checks,
                recheck_report(checks, tables.master, run_at, [output.version_column]),
                watermark,
            )
        return _Batch(checks, output.report(checks, tables.master, run_at), watermark)
