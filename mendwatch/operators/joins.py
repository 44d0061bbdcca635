"""Helpers for joining large DataFrames with lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwatch.functions.literals import quoted
from mendwatch.storage import materialize

# Broadcast limit by row count, for narrow rows of codes and numbers.
MAX_BROADCAST_ROWS = 500_000
# Broadcast limit by measured size of the keys, in bytes. The in-memory size is about four times that.
BROADCAST_BYTES_SETTING = "spark.mendwatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024**2
FIELD_BYTES = 12


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` with null-safe equality, in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from the join's own
    shuffle. A lookup just grouped by the same keys would reuse its partitioning, as would an aggregation after the
    join; either forces a hot key into one task. Null-safe keys are partitioned differently, which prevents both.
    """
    key_aliases = {key: f"_lookup_{i}" for i, key in enumerate(keys)}
    conditions = [
        F.col(quoted(key)).eqNullSafe(F.col(alias))
        for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow lookup if its known row count is small enough; otherwise leave it to a shuffle join."""
    return F.broadcast(lookup) if row_count <= MAX_BROADCAST_ROWS else lookup


def is_auto_broadcastable(lookup: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast join threshold."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _get_broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def fits_broadcast_limit(lookup: DataFrame) -> bool:
    """Return whether the measured size of a string and numeric lookup fits the broadcast limit. Runs a Spark job."""
    string_sizes = (
        f"zeroifnull(octet_length({quoted(name)}))"
        for name, dtype in lookup.dtypes
        if dtype == "string"
    )
    row_bytes = " + ".join([str(FIELD_BYTES * len(lookup.columns)), *string_sizes])
    return (
        lookup.selectExpr(f"sum({row_bytes})").first()[0] or 0
    ) <= _get_broadcast_limit(lookup)


def reads_little(rows: DataFrame) -> bool:
    """Return whether the total size of the input files and cached data fits the broadcast limit. Runs no Spark job."""
    inputs = rows._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(str(inputs.apply(i).stats().sizeInBytes())) for i in range(inputs.size())
    ) <= _get_broadcast_limit(rows)


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup that Spark would not auto-broadcast, and broadcast it if its measured size is small enough.

    Spark greatly overestimates the size of filtered or aggregated data, and AQE corrects the estimate only after it
    has shuffled the other side of the join.
    """
    if is_auto_broadcastable(lookup):
        return lookup
    materialized = materialize(lookup, "lookup")
    return (
        F.broadcast(materialized)
        if fits_broadcast_limit(materialized)
        else materialized
    )
