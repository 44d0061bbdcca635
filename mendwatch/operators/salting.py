"""Deduplicate rows and join them to a large lookup table in a single shuffle.

Duplicates share a join key, so the shuffle and sort for the join also co-locate them.
Spark cannot split skewed partitions in such a shuffle, so hot keys are detected up front and salted.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendwatch.functions.literals import long_array
from mendwatch.operators.joins import join_lookup, is_auto_broadcastable
from mendwatch.storage import materialize

SAMPLE_SHARE = 0.001
# A key is hot if it has this fraction of an average task's rows. A minimum count also guards against sampling noise.
HOT_KEY_TASK_FRACTION = 0.25
MIN_SAMPLE_COUNT = 10
# Target size of a salt bucket, as a fraction of an average task's rows.
SALT_BUCKET_TASK_FRACTION = 0.05


class KeyStats(NamedTuple):
    """A DataFrame's distinct `keys` and row `counts`: exact per key, and sampled per key and subkey (`_part`)."""

    keys: DataFrame
    counts: DataFrame


def count_keys(rows: DataFrame, keys: Sequence[str], spread_by: str | None) -> KeyStats:
    """Compute key statistics in one pass. A subkey groups the rows of a key that share a `spread_by` value."""
    null_subkey = F.lit(None).cast("long")
    subkeys = F.array(null_subkey)
    if spread_by:
        subkeys = F.when(
            F.col("_draw") < SAMPLE_SHARE, F.array(null_subkey, F.xxhash64(spread_by))
        ).otherwise(subkeys)
    exploded = rows.withColumn("_draw", F.rand(seed=1)).select(
        *keys, F.explode(subkeys).alias("_part")
    )
    counts = materialize(exploded.groupBy(*keys, "_part").count(), "census")
    return KeyStats(counts.filter("_part is null").select(*keys), counts)


def _choose_salt_counts(census: KeyStats) -> Column | None:
    """Return the salt bucket count for a row's key, or None if a single subkey is hot and salting would not help.

    At most four keys per shuffle partition can be hot, which bounds the data collected to the driver.
    """
    is_key_total = F.col("_part").isNull()
    size = F.col("count")
    total, max_subkey_size = census.counts.agg(
        F.sum(F.when(is_key_total, size)), F.max(F.when(~is_key_total, size))
    ).first()
    rows_per_task = (total or 1) / int(
        census.counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if (max_subkey_size or 0) >= max(
        MIN_SAMPLE_COUNT, HOT_KEY_TASK_FRACTION * rows_per_task * SAMPLE_SHARE
    ):
        return None
    hot_keys = census.counts.filter(
        is_key_total
        & (size > max(MIN_SAMPLE_COUNT, HOT_KEY_TASK_FRACTION * rows_per_task))
    )
    key_hash = F.xxhash64(*census.keys.columns)
    salt_counts = dict(
        hot_keys.select(
            key_hash, F.ceil(size / (SALT_BUCKET_TASK_FRACTION * rows_per_task))
        ).collect()
    )
    if not salt_counts:
        return F.lit(1)
    return F.when(
        key_hash.isin(*salt_counts),
        F.map_from_arrays(long_array(salt_counts), long_array(salt_counts.values()))[
            key_hash
        ],
    ).otherwise(1)


def _deduplicate_salted(salted: DataFrame, spread_by: str) -> DataFrame:
    """Deduplicate with a window. Unlike distinct(), it needs no hash table, and the join can reuse its sort."""
    window = Window.partitionBy(
        *dict.fromkeys(["_slot", spread_by, *salted.columns])
    ).orderBy("_slot")
    flagged = salted.repartition("_slot").withColumn(
        "_earlier_copy", F.lag("_slot").over(window)
    )
    return flagged.filter("_earlier_copy is null").drop("_earlier_copy")


def join_distinct(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    census: KeyStats | None = None,
) -> DataFrame:
    """Return the same rows as join_lookup(rows.distinct(), lookup, keys), salting hot keys by `spread_by`.

    Falls back to that unsalted join if either side is small, or if a row may be heavily duplicated, because
    distinct() deduplicates before its first shuffle. Pass precomputed key statistics as `census` to save a scan.
    """
    is_small = is_auto_broadcastable(lookup) or is_auto_broadcastable(rows)
    salt_count = (
        None
        if is_small
        else _choose_salt_counts(census or count_keys(rows, keys, spread_by))
    )
    if salt_count is None:
        return join_lookup(rows.distinct(), lookup, keys)

    salted = rows.withColumn(
        "_slot", F.xxhash64(*keys, F.pmod(F.hash(spread_by), salt_count))
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    ).select(
        F.xxhash64(*keys, "_salt").alias("_lookup_slot"),
        F.struct(*keys).alias("_lookup_key"),
        *(name for name in lookup.columns if name not in keys),
    )
    # An equality condition would add the keys to the join's partitioning and force a second shuffle.
    keys_match = F.struct(*keys).between(F.col("_lookup_key"), F.col("_lookup_key"))
    return (
        _deduplicate_salted(salted, spread_by)
        .join(
            replicated_lookup,
            [F.col("_slot") == F.col("_lookup_slot"), keys_match],
            "left",
        )
        .drop("_slot", "_lookup_slot", "_lookup_key")
    )
