"""Maintain the daily report incrementally by streaming the change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mendwatch.columns import WORK_ORDER_KEY
from mendwatch.defaults import RUN_AT
from mendwatch.functions.codes import is_recheck, report_type, shop
from mendwatch.operators.dedupe import fingerprint
from mendwatch.plans.changes import build_versions_report
from mendwatch.plans.daily import FACT_COLUMNS, INPUT_COLUMNS, REPORT_SCHEMA
from mendwatch.sources.tables import MasterData, Tables
from mendwatch.storage import new_scratch_path
from mendwatch.streaming.live_table import LiveTable, due
from mendwatch.streaming.versions import (
    LOAD_DAY,
    locate_previous_versions,
    track_latest_versions,
)


class _ReportTable(LiveTable):
    """Base class for reports that reload master data from `data_dir` on every batch.

    Shop ownership is resolved as of `run_at`, which defaults to the current time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, data_dir: str, run_at: datetime | None
    ):
        super().__init__(spark, folder)
        self._data_dir = data_dir
        self._run_at = run_at

    def _plant_now(self) -> tuple[MasterData, datetime]:
        return Tables(self.spark, self._data_dir).master, self._run_at or datetime.now()


class ReportLog(_ReportTable):
    """An append-only, deduplicated log of the report rows from all work order versions.

    The state store holds a fingerprint of each version's reported values, so a batch never has to read the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_dir: str,
        run_at: datetime | None = None,
    ):
        super().__init__(spark, folder, data_dir, run_at)
        self.report = self._table("report", REPORT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        rechecks = stream.filter(is_recheck()).select("*", shop(), report_type())
        fingerprinted = rechecks.select(
            *INPUT_COLUMNS, F.struct(*fingerprint(FACT_COLUMNS)).alias("fingerprint")
        )
        return fingerprinted.dropDuplicates(["fingerprint"]).drop("fingerprint")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if marks := due(self.report, batch_id):
            self.report.append(build_versions_report(batch, *self._plant_now()), marks)

    def read(self) -> DataFrame:
        return self.report.read()


class LiveReport(_ReportTable):
    """Upsert report rows for the latest version of each changed work order, partitioned by that version's load day."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_dir: str,
        run_at: datetime | None = None,
    ):
        super().__init__(spark, folder, data_dir, run_at)
        self.report = self._table(
            "report",
            StructType([*REPORT_SCHEMA]).add(LOAD_DAY, "date"),
            [LOAD_DAY],
            WORK_ORDER_KEY,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return track_latest_versions(
            stream, *(name for name in INPUT_COLUMNS if name not in WORK_ORDER_KEY)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if marks := due(self.report, batch_id):
            order_keys, partition_filter = locate_previous_versions(batch)
            updates = build_versions_report(batch, *self._plant_now(), carry=[LOAD_DAY])
            self.report.replace_keys(
                order_keys, updates, marks, within=partition_filter
            )

    def read(self) -> DataFrame:
        return self.report.read().drop(LOAD_DAY)


def stream_recheck_report(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
) -> DataFrame:
    """Return all distinct report rows produced by the feed. Reuse `folder` to resume from its checkpoint."""
    live_table = ReportLog(
        spark, folder or new_scratch_path(spark, "report-log"), data_dir, run_at
    )
    return live_table.catch_up(Tables(spark, data_dir).stream(live_table.source))


def stream_report_upsert(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
) -> DataFrame:
    """Return the report for each changed order's latest version. Reuse `folder` to resume from its checkpoint."""
    live_table = LiveReport(
        spark, folder or new_scratch_path(spark, "live-report"), data_dir, run_at
    )
    return live_table.catch_up(Tables(spark, data_dir).stream(live_table.source))
