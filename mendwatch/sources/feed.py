"""Read the change feed incrementally without missing or duplicating changes.

The watermark is the latest load time actually read. Files from that load or a concurrent one may still arrive late,
so the next increment rereads a lookback window before the watermark and excludes the changes already recorded as
consumed.
"""

from datetime import datetime, timedelta
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwatch.functions.times import timestamp_literal
from mendwatch.operators.joins import join_lookup, prepare_lookup
from mendwatch.storage import Location

LOOKBACK_WINDOW = timedelta(days=1)


class FeedWatermark(NamedTuple):
    """A consumer's feed position. `taken` is a Parquet folder of each change_no consumed in the lookback window."""

    loaded_at: datetime
    taken: str


class Increment(NamedTuple):
    changes: DataFrame
    mark: FeedWatermark


def _within_lookback(loaded_at: datetime) -> Column:
    return F.col("loaded_at") >= timestamp_literal(loaded_at) - F.lit(LOOKBACK_WINDOW)


def _join_recent_changes(
    feed: DataFrame, watermark: FeedWatermark, how: str
) -> DataFrame:
    consumed = feed.sparkSession.read.schema("change_no bigint").parquet(
        watermark.taken
    )
    return join_lookup(
        feed.filter(_within_lookback(watermark.loaded_at)),
        prepare_lookup(consumed),
        ["change_no"],
        how,
    )


def get_consumed_changes(feed: DataFrame, watermark: FeedWatermark | None) -> DataFrame:
    """Return all changes consumed up to the watermark, or an empty DataFrame if there is no watermark."""
    if not watermark:
        return feed.limit(0)
    return feed.filter(~_within_lookback(watermark.loaded_at)).unionByName(
        _join_recent_changes(feed, watermark, "left_semi")
    )


def next_increment(
    feed: DataFrame,
    watermark: FeedWatermark | None,
    folder: str,
    until: datetime | None = None,
) -> Increment | None:
    """Return the unconsumed changes, limited to those loaded before `until` if given, or None if there are none.

    The new watermark's consumed change numbers are written under `folder`. They take effect only once the consumer
    commits the watermark with its output.
    """
    pending = _join_recent_changes(feed, watermark, "left_anti") if watermark else feed
    if until:
        pending = pending.filter(F.col("loaded_at") < timestamp_literal(until))
    summary = pending.agg(
        F.max("loaded_at"), F.count("*"), F.bit_xor(F.xxhash64("change_no"))
    ).first()
    if not summary[1]:
        return None
    loaded_at = max(summary[0], watermark.loaded_at) if watermark else summary[0]

    # Use a deterministic name so that a retry over the same changes produces the same watermark.
    digest = sha256(repr((watermark, tuple(summary))).encode()).hexdigest()[:32]
    consumed_dir = Location(feed.sparkSession, folder).finished_or_new(digest)
    if not consumed_dir.exists():
        consumed = (
            pending.unionByName(_join_recent_changes(feed, watermark, "left_semi"))
            if watermark
            else pending
        )
        consumed.filter(_within_lookback(loaded_at)).select(
            "change_no"
        ).distinct().write.parquet(consumed_dir.path)
    return Increment(pending, FeedWatermark(loaded_at, consumed_dir.path))
