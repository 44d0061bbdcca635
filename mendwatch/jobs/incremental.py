"""Incrementally update stored tables to match a full recomputation from the latest version of each work order."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mendwatch.columns import WORK_ORDER_KEY
from mendwatch.defaults import RUN_AT
from mendwatch.jobs.daily import (
    get_pending_increment,
    serialize_watermark,
    read_watermark,
)
from mendwatch.jobs.runlog import Notifier, RunLog
from mendwatch.plans.changes import (
    current_checks,
    filter_to_changed_orders,
    build_versions_report,
    stale_orders,
    get_unapplied_versions,
)
from mendwatch.plans.daily import INPUT_COLUMNS, REPORT_SCHEMA, recheck_report
from mendwatch.sinks.lake import LakeTable, Marks
from mendwatch.sources.feed import get_consumed_changes
from mendwatch.sources.schemas import SCHEMAS
from mendwatch.sources.tables import MasterData, Tables
from mendwatch.storage import cached, materialize, new_scratch_path

APPLIED_SCHEMA = StructType(
    [SCHEMAS["check_changes"][name] for name in (*WORK_ORDER_KEY, "change_no")]
)


class CurrentReport:
    """A stored report that accepts inserts, updates and deletes in any order.

    The `applied` table tracks processed versions, so a late-arriving older version is detected even when the newer
    one produced no report rows. The report is bucketed by work order rather than partitioned by month:
    corrections go back years, so monthly partitions would avoid few file rewrites.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.report = LakeTable(spark, f"{folder}/report").create(
            REPORT_SCHEMA, merge_keys=WORK_ORDER_KEY
        )
        self.applied = LakeTable(spark, f"{folder}/applied").create(APPLIED_SCHEMA)

    def read(self) -> DataFrame:
        return self.report.read()

    def rebuild(self, checks: DataFrame, master: MasterData, run_at: datetime) -> None:
        """Rebuild the report from history. `applied` is cleared first, so a failure at worst reapplies changes."""
        self.applied.clear()
        self.report.replace(
            recheck_report(checks, master, run_at), merge_keys=WORK_ORDER_KEY
        )

    def apply(
        self,
        changes: DataFrame,
        master: MasterData,
        run_at: datetime,
        marks: Marks | None = None,
    ) -> None:
        """Merge unapplied changes into the report.

        The report is committed before `applied` and its marks, so a failure in between only repeats the same merge.
        """
        with cached(
            get_unapplied_versions(
                changes.select("change_no", *INPUT_COLUMNS), self.applied.read()
            )
        ) as versions:
            self.report.replace_keys(
                versions.select(*WORK_ORDER_KEY),
                build_versions_report(versions, master, run_at),
            )
            self._record(versions, marks)

    def apply_and_renew(
        self,
        changes: DataFrame,
        checks: DataFrame,
        master: MasterData,
        run_at: datetime,
        marks: Marks | None = None,
    ) -> None:
        """Apply changes and, in the same write, refresh the work orders whose owners or names have changed.

        `checks` must contain all work orders with these and all earlier changes applied.
        """
        with cached(
            get_unapplied_versions(
                changes.select(*APPLIED_SCHEMA.names), self.applied.read()
            )
        ) as versions:
            stale_keys = stale_orders(self.read(), checks, master, run_at)
            affected_keys = materialize(
                stale_keys.unionByName(versions.select(*WORK_ORDER_KEY)).distinct(),
                "stale-orders",
            )
            self.report.replace_keys(
                affected_keys,
                recheck_report(
                    filter_to_changed_orders(checks, affected_keys), master, run_at
                ),
            )
            self._record(versions, marks)

    def _record(self, versions: DataFrame, marks: Marks | None) -> None:
        self.applied.append(
            versions.select(*APPLIED_SCHEMA.names).hint("rebalance"), marks
        )


def update_report(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    run_at: datetime,
    history_load: bool,
    until: datetime | None = None,
    notify: Notifier | None = None,
    renew_master_data: bool = False,
) -> CurrentReport:
    """Run one scheduled update: rebuild from history, or apply the changes loaded since the stored watermark.

    Unchanged work orders keep their stored owners and names unless `renew_master_data` is set.
    """
    tables = Tables(spark, data_dir)
    report = CurrentReport(spark, folder)
    with RunLog(spark, f"{folder}/run_logs", notify) as log:
        with log.phase("read"):
            tables.verify(
                "checks" if history_load else "check_changes", *MasterData._fields
            )
            if renew_master_data:
                tables.verify("checks")
        with log.phase("refresh"):
            if history_load:
                report.rebuild(tables.checks, tables.master, run_at)
            elif renew_master_data:
                increment = get_pending_increment(report.applied, tables, until)
                changes, watermark = increment or (
                    tables.changes.limit(0),
                    read_watermark(report.applied),
                )
                checks = current_checks(
                    tables.checks, get_consumed_changes(tables.changes, watermark)
                )
                report.apply_and_renew(
                    changes,
                    checks,
                    tables.master,
                    run_at,
                    serialize_watermark(watermark),
                )
            elif increment := get_pending_increment(report.applied, tables, until):
                report.apply(
                    increment.changes,
                    tables.master,
                    run_at,
                    serialize_watermark(increment.mark),
                )
    return report


def merge_changes(target: LakeTable, changes: DataFrame) -> None:
    """Replace each changed work order's rows with its latest version. `target` must have a change_no column."""
    with cached(
        get_unapplied_versions(changes, target.read()).drop("loaded_at")
    ) as versions:
        target.replace_keys(versions.select(*WORK_ORDER_KEY), versions)


def incremental_report_runs(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (datetime(2023, 7, 11), datetime(2023, 7, 21)),
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Return the report after a full load, an incremental run per cutoff, and a run for the remaining changes."""
    folder = new_scratch_path(spark, "current-report")
    report = update_report(spark, data_dir, folder, run_at, history_load=True)
    for until in (*cuts, None):
        update_report(spark, data_dir, folder, run_at, history_load=False, until=until)
    return report.read()


def report_master_refresh(
    spark: SparkSession,
    data_dir: str,
    stored_at: datetime = datetime(2023, 7, 1),
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Build the report as of `stored_at`, then refresh it with the change feed and the current shop owners."""
    folder = new_scratch_path(spark, "current-report")
    update_report(spark, data_dir, folder, stored_at, history_load=True)
    return update_report(
        spark, data_dir, folder, run_at, history_load=False, renew_master_data=True
    ).read()


def current_checks_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history without exact duplicates, merge the change feed into it, and return the result."""
    tables = Tables(spark, data_dir)
    target = LakeTable(spark, new_scratch_path(spark, "current-checks"))
    target.replace(
        tables.checks.distinct().withColumn("change_no", F.lit(None).cast("long")),
        merge_keys=WORK_ORDER_KEY,
    )
    merge_changes(target, tables.changes)
    return target.read()
