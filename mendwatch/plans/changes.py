"""Apply the change feed to work orders and their report, and detect rows made stale by master data changes.

Each change record is a full work order. The version with the highest change_no is the latest, regardless of
arrival order.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.columns import CHECKPOINT_KEY, WORK_ORDER_KEY
from mendwatch.defaults import HISTORY_END, RUN_AT
from mendwatch.functions.codes import is_recheck, shop
from mendwatch.functions.times import timestamp_literal
from mendwatch.operators.dedupe import fingerprint, first_per_key
from mendwatch.operators.joins import join_lookup, prepare_lookup
from mendwatch.plans.daily import (
    FACT_COLUMNS,
    LOOKUP_COLUMNS,
    REPORT_COLUMNS,
    described,
    recheck_report,
    report_facts,
)
from mendwatch.sources.tables import MasterData, Tables


def get_latest_versions(changes: DataFrame) -> DataFrame:
    return first_per_key(changes, WORK_ORDER_KEY, [F.desc("change_no")])


def get_order_keys(df: DataFrame) -> DataFrame:
    return df.select(*WORK_ORDER_KEY).distinct()


def filter_to_changed_orders(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep only rows of changed orders. Avoids shuffling `df` as long as the changed keys can be broadcast."""
    return join_lookup(
        df, prepare_lookup(get_order_keys(changes)), WORK_ORDER_KEY, "left_semi"
    )


def get_unapplied_versions(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest version of each changed order, unless `applied` has an equal or higher change_no for it."""
    is_superseded = [
        F.col(f"new.{key}") == F.col(f"old.{key}") for key in WORK_ORDER_KEY
    ]
    is_superseded.append(F.col("new.change_no") <= F.col("old.change_no"))
    applied_versions = join_lookup(
        applied, get_order_keys(changes), WORK_ORDER_KEY, "left_semi"
    ).alias("old")
    return (
        get_latest_versions(changes)
        .alias("new")
        .join(applied_versions, is_superseded, "left_anti")
    )


def current_checks(checks: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the history with the latest version of each changed order upserted."""
    unchanged = join_lookup(
        checks, prepare_lookup(get_order_keys(changes)), WORK_ORDER_KEY, "left_anti"
    )
    return unchanged.unionByName(get_latest_versions(changes).select(*checks.columns))


def build_versions_report(
    versions: DataFrame, master: MasterData, run_at: datetime, carry: Sequence[str] = ()
) -> DataFrame:
    """Build the report without the deduplication shuffle. No two versions may produce the same report row."""
    return described(
        report_facts(versions, master, run_at, carry), master, run_at
    ).select(*REPORT_COLUMNS, *carry)


def report_changes(
    checks: DataFrame, changes: DataFrame, master: MasterData, run_at: datetime
) -> DataFrame:
    """Return the report rows added and removed by the changes; an updated row yields one of each.

    Only changed orders can differ, and their lookup columns are determined by their fact columns, so only
    the facts of those orders are compared.
    """
    old_facts = report_facts(filter_to_changed_orders(checks, changes), master, run_at)
    new_facts = report_facts(get_latest_versions(changes), master, run_at)
    combined = old_facts.withColumn("side", F.lit(-1)).unionByName(
        new_facts.withColumn("side", F.lit(1))
    )
    net_changes = combined.groupBy(*FACT_COLUMNS).agg(
        (F.min("side") + F.max("side")).alias("balance")
    )
    delta = F.when(F.col("balance") > 0, "added").otherwise("removed").alias("delta")
    return described(net_changes.filter("balance != 0"), master, run_at).select(
        delta, *REPORT_COLUMNS
    )


def stale_orders(
    report: DataFrame, checks: DataFrame, master: MasterData, run_at: datetime
) -> DataFrame:
    """Return the keys of orders whose owners or names in the stored report of `checks` are outdated at `run_at`.

    Includes orders of shops that gained their first owner or lost their last. Orders are compared individually,
    because another order at the same checkpoint may have been stored later. Only codes and names are read.
    """
    compare_cols = (*WORK_ORDER_KEY, *fingerprint([*CHECKPOINT_KEY, *LOOKUP_COLUMNS]))
    rechecks = checks.filter(is_recheck()).select(
        *CHECKPOINT_KEY, "work_order_no", shop()
    )
    expected = described(rechecks, master, run_at).select(*compare_cols)
    combined = expected.withColumn("due", F.lit(True)).unionByName(
        report.select(*compare_cols).withColumn("due", F.lit(False))
    )
    comparison = combined.groupBy(*expected.columns).agg(
        (F.min("due") == F.max("due")).alias("one_sided")
    )
    return get_order_keys(comparison.filter("one_sided"))


def report_delta(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the rows that applying the full change feed would add to or remove from the history report."""
    tables = Tables(spark, data_dir)
    return report_changes(tables.checks, tables.changes, tables.master, run_at)


def report_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2023, 7, 15, 10),
    history_end: date = HISTORY_END,
) -> DataFrame:
    """Rebuild the report as of `moment`, to audit figures that have since been corrected.

    Uses changes loaded before `moment`, ownership as of `moment`, and current names. Raises ValueError if `moment`
    is before `history_end`, because the history retains only the latest version of each order up to that date.
    """
    if moment.date() < history_end:
        raise ValueError(
            f"the report cannot be rebuilt for a moment before {history_end}"
        )
    tables = Tables(spark, data_dir)
    loaded_changes = tables.changes.filter(
        F.col("loaded_at") < timestamp_literal(moment)
    )
    return recheck_report(
        current_checks(tables.checks, loaded_changes), tables.master, moment
    )
