"""Rebuild replace-mode outputs, reusing results computed for other outputs or by the previous run."""

from datetime import datetime
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwatch import __version__
from mendwatch.columns import WORK_ORDER_KEY
from mendwatch.operators.dedupe import fingerprint
from mendwatch.operators.merges import replace_groups
from mendwatch.plans.changes import get_latest_versions, filter_to_changed_orders
from mendwatch.plans.daily import (
    INPUT_COLUMNS,
    REPORT_COLUMNS,
    recheck_report,
    with_internal_names,
)
from mendwatch.plans.ownership import owners_at
from mendwatch.sinks.lake import LakeTable
from mendwatch.sources.feed import FeedWatermark, Increment, get_consumed_changes
from mendwatch.sources.tables import Tables
from mendwatch.storage import materialize

BUILT_FROM = "built_from"


def _digest(hashes: DataFrame) -> str:
    """Return an order-independent digest of the distinct values in a single column of 64-bit hashes."""
    distinct_count, xor_hash = (
        hashes.toDF("hash").distinct().agg(F.count("*"), F.bit_xor("hash")).first()
    )
    return f"{distinct_count}:{xor_hash or 0}"


class CurrentOrders(NamedTuple):
    """The latest `versions` of the changed work orders, and all `checks` with those versions merged into history."""

    versions: DataFrame
    checks: DataFrame


class RebuildSources:
    """Shared inputs for the replace-mode outputs of one run.

    A work order's daily report rows depend only on its own checks, the names and the owners. Each stored report is
    tagged with an input fingerprint (`basis`). While it matches, only orders with new changes need to be joined again.
    """

    def __init__(self, tables: Tables, run_at: datetime):
        self.tables = tables
        self.run_at = run_at
        self._orders: dict[str, CurrentOrders] = {}

    def orders(self, watermark: FeedWatermark | None) -> CurrentOrders:
        """Return the work orders as of a watermark, reused across outputs that have consumed the same changes."""
        history = self.tables.checks
        consumed_changes = get_consumed_changes(self.tables.changes, watermark)
        cache_key = _digest(consumed_changes.select(F.xxhash64("change_no")))
        if cache_key not in self._orders:
            versions = materialize(
                get_latest_versions(consumed_changes).select(*history.columns),
                "versions",
            )
            self._orders[cache_key] = CurrentOrders(
                versions,
                replace_groups(history, versions, versions.select(*WORK_ORDER_KEY)),
            )
        return self._orders[cache_key]

    def basis(self, table: LakeTable, watermark: FeedWatermark | None) -> str | None:
        """Return the BUILT_FROM fingerprint for the next table version, or None if source changes could be missed."""
        return self._basis(
            table.manifest().version + 1 if table.exists() else 1, watermark
        )

    def still_holds(self, table: LakeTable, watermark: FeedWatermark | None) -> bool:
        """Check by fingerprint whether the table matches the daily report recomputed at its watermark."""
        manifest = table.manifest()
        stored_fingerprint = manifest.marks.get(BUILT_FROM)
        return bool(stored_fingerprint) and stored_fingerprint == self._basis(
            manifest.version, watermark
        )

    def renewed_report(self, table: LakeTable, increment: Increment) -> DataFrame:
        """Return the full daily report with an increment applied. The table must satisfy `still_holds`."""
        versions = filter_to_changed_orders(
            self.orders(increment.mark).versions, increment.changes
        )
        existing_df = with_internal_names(table.read()).select(*REPORT_COLUMNS)
        updates_df = recheck_report(versions, self.tables.master, self.run_at)
        return replace_groups(existing_df, updates_df, versions.select(*WORK_ORDER_KEY))

    def _basis(self, table_version: int, watermark: FeedWatermark | None) -> str | None:
        """Build the input fingerprint. It is tied to one table version because other writers carry marks forward."""
        if not self._sources:
            return None
        change_hashes = get_consumed_changes(self.tables.changes, watermark).select(
            fingerprint(["change_no", *INPUT_COLUMNS])[0]
        )
        return f"{__version__} {table_version} {self._sources} {_digest(change_hashes)}"

    @cached_property
    def _sources(self) -> str | None:
        """Digest of the history, names and owners.

        None if the history or names come from a foreign table, whose rows are not determined by its files alone.
        """
        tables = self.tables
        if any(map(tables.is_foreign, ("checks", "equipment", "elements"))):
            return None
        file_hash = F.xxhash64(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        file_hash_dfs = (
            df.select(file_hash)
            for df in (tables.checks, tables.equipment, tables.elements)
        )
        owners = owners_at(tables.departments, self.run_at)
        return _digest(
            reduce(
                DataFrame.union,
                file_hash_dfs,
                owners.select(fingerprint(owners.columns)[0]),
            )
        )
