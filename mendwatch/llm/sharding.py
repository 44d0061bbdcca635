"""Range-partition rows into shards of nearly equal byte size using histogram sort.

Each pass counts the exact rows and bytes below a set of probe keys, using a narrow projection of the input. If no probe
is close enough to a target boundary, the next pass subdivides that bucket. The full rows are shuffled only once, at
the end (Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm", 1993).
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from mendwatch.functions.literals import long_array
from mendwatch.llm.frames import read_table, generate_unique_column_name, text_or_empty
from mendwatch.storage import materialize

DEFAULT_NUM_SHARDS = 40
DEFAULT_TOLERANCE = 0.005
RECORD_OVERHEAD = 16
PROBES_PER_BOUNDARY = 32
# With very many boundaries, each gets fewer probes (at least two) at the cost of more passes.
PROBES_PER_PASS = 200_000
# Shards larger than this are split into partitions that are sorted and numbered by separate tasks.
PART_BYTES = 2**30
INT64_MIN = -(2**63)

Key = tuple[int, int]


class Splitter(NamedTuple):
    """A boundary key, with the exact number of rows and bytes that sort before it."""

    key: Key
    rows: int
    bytes: int


def _find_bucket_index(sort_key: Column, probes: Sequence[Key]) -> Column:
    """Binary search the sorted probes for the index of the last one less than or equal to `sort_key`."""
    probe_keys, probe_ties = (
        long_array(probe[field] for probe in probes) for field in (0, 1)
    )

    def advance(index: Column, step: Column) -> Column:
        probe_key = F.get(probe_keys, index + step)
        probe_tie = F.get(probe_ties, index + step)
        can_advance = (probe_key < sort_key["key"]) | (
            (probe_key == sort_key["key"]) & (probe_tie <= sort_key["tie"])
        )
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(len(probes).bit_length()))]),
        F.lit(0),
        advance,
    )


def _build_histogram(
    keys: DataFrame, probes: Sequence[Key]
) -> tuple[list[Splitter], list[Row]]:
    """Return the splitter and statistics of each non-empty bucket. Collects at most one row per probe to the driver."""
    min_max_exprs = [
        F.expr(f"{agg}(order.{field}) as {agg}_{field}")
        for field in ("key", "tie")
        for agg in ("min", "max")
    ]
    grouped = keys.groupBy(_find_bucket_index(F.col("order"), probes).alias("probe"))
    buckets = sorted(
        grouped.agg(
            F.count("*").alias("rows"), F.sum("size").alias("bytes"), *min_max_exprs
        ).collect()
    )
    splitters = []
    cumulative_rows = 0
    cumulative_bytes = 0
    for bucket in buckets:
        splitters.append(
            Splitter(probes[bucket.probe], cumulative_rows, cumulative_bytes)
        )
        cumulative_rows = cumulative_rows + bucket.rows
        cumulative_bytes = cumulative_bytes + bucket.bytes
    return splitters, buckets


def _refine_probes(bucket: Row, num_splits: int) -> set[Key]:
    """Return probes evenly spaced over a bucket's key range, or over its tiebreaker range if it has only one key."""

    def split_range(low: int, high: int) -> set[int]:
        return (
            {
                low + 1 + (high - low - 1) * i // num_splits
                for i in range(1, num_splits + 1)
            }
            if low < high
            else set()
        )

    key_probes = {
        (key, INT64_MIN) for key in split_range(bucket.min_key, bucket.max_key)
    }
    return key_probes or {
        (bucket.min_key, tie) for tie in split_range(bucket.min_tie, bucket.max_tie)
    }


def find_splitters(
    keys: DataFrame, shards: int, tolerance: float, part_bytes: int
) -> list[list[Splitter]]:
    """Return the splitters at which each shard's partitions start. `keys` has columns `order` (key, tie) and `size`."""
    first_splitter = Splitter((INT64_MIN, INT64_MIN), 0, 0)
    splitters, buckets = _build_histogram(keys, [first_splitter.key])
    total_bytes = sum(bucket.bytes for bucket in buckets)
    if not total_bytes:
        return [[first_splitter]]
    parts_per_shard = ceil(total_bytes / shards / part_bytes)
    while True:
        cumulative_bytes = [splitter.bytes for splitter in splitters]
        selected, probes, unresolved_counts = (
            [first_splitter],
            {first_splitter.key},
            Counter(),
        )
        for boundary in range(1, shards * parts_per_shard):
            target_bytes = total_bytes * boundary / (shards * parts_per_shard)
            index = bisect_right(cumulative_bytes, target_bytes) - 1
            candidates = splitters[index : index + 2]
            selected.append(
                min(candidates, key=lambda splitter: abs(splitter.bytes - target_bytes))
            )
            probes.update(splitter.key for splitter in candidates)
            # Partitions within a shard only distribute work, so they can be less balanced than the shards.
            max_error = (
                total_bytes
                / shards
                * (
                    0.25 / parts_per_shard
                    if boundary % parts_per_shard
                    else tolerance / 2
                )
            )
            if abs(selected[-1].bytes - target_bytes) > max_error:
                unresolved_counts[index] += 1
        splits_per_boundary = max(
            2,
            min(
                PROBES_PER_BOUNDARY,
                PROBES_PER_PASS // max(1, unresolved_counts.total()),
            ),
        )
        refined_probes = {
            probe
            for index, count in unresolved_counts.items()
            for probe in _refine_probes(buckets[index], splits_per_boundary * count)
        }
        if not refined_probes:
            return [
                selected[start : start + parts_per_shard]
                for start in range(0, len(selected), parts_per_shard)
            ]
        splitters, buckets = _build_histogram(keys, sorted(probes | refined_probes))


def shard_by_bytes(
    df: DataFrame,
    shards: int,
    size: Column,
    key: Column,
    tiebreaker: Column,
    tolerance: float = DEFAULT_TOLERANCE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add 0-based `shard` and `slot` (row number within the shard), ordered by the integers `key` and `tiebreaker`.

    A shard's total `size` differs from the mean by at most `tolerance` times the mean, or by one row's size if rows are
    too large for that. Rows with the same key share a shard unless that would violate the tolerance. Rows with the same
    key and tiebreaker always do, and get distinct slots. A null key or tiebreaker sorts first, and a null or negative
    size counts as 0. Small inputs may leave some shards empty. The result is partitioned and sorted by shard and slot,
    ready for `write.partitionBy("shard")`.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    sort_key = F.struct(
        *(
            F.ifnull(x.cast("long"), F.lit(INT64_MIN)).alias(name)
            for name, x in (("key", key), ("tie", tiebreaker))
        )
    )
    keys = df.select(
        sort_key.alias("order"), F.greatest(size.cast("long"), F.lit(0)).alias("size")
    )
    shard_splitters = find_splitters(
        materialize(keys, "keys"), shards, tolerance, part_bytes
    )
    start_keys = [
        splitter.key for splitters in shard_splitters for splitter in splitters
    ]
    slot_offsets = long_array(
        splitter.rows - splitters[0].rows
        for splitters in shard_splitters
        for splitter in splitters
    )

    order_col = generate_unique_column_name(df, "order")
    partition_col = generate_unique_column_name(df, "part")
    bucketed = df.withColumn(order_col, sort_key).withColumn(
        partition_col, _find_bucket_index(F.col(order_col), start_keys)
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy(partition_col).orderBy(
                f"{order_col}.key", f"{order_col}.tie"
            )
        )
        - 1
    )
    shard_columns = {
        "shard": (F.col(partition_col) / len(shard_splitters[0])).cast("int"),
        "slot": slot_offsets[F.col(partition_col)] + row_index,
    }
    return (
        bucketed.repartitionById(len(start_keys), partition_col)
        .withColumns(shard_columns)
        .drop(order_col, partition_col)
    )


def _record_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def shard_documents(
    docs: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Apply `shard_by_bytes` keyed by text hash, which randomizes the corpus order and makes duplicate texts adjacent.

    A document's size is the UTF-8 byte length of its text (0 if null) plus 16 bytes of overhead.
    """
    return shard_by_bytes(
        docs,
        shards,
        _record_bytes(),
        F.xxhash64(text_or_empty()),
        F.col("doc_id"),
        tolerance,
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int = DEFAULT_NUM_SHARDS,
    tolerance: float = DEFAULT_TOLERANCE,
) -> None:
    """Write one `shard=N` Parquet partition per shard to `output_dir`, which must not already exist."""
    shard_documents(docs, shards, tolerance).write.partitionBy("shard").parquet(
        output_dir
    )


def shard_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shard and slot that `shard_documents` assigns each document, with size and checksum instead of text."""
    text = text_or_empty()
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        _record_bytes().alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("hash"),
    )
    sharded = shard_by_bytes(
        materialize(records, "records"),
        DEFAULT_NUM_SHARDS,
        F.col("size"),
        F.col("hash"),
        F.col("doc_id"),
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
