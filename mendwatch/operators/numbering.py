"""Consecutive row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwatch.functions.literals import long_array
from mendwatch.storage import checkpoint_rows

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
ROW_OFFSET_MASK = 2**33 - 1


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Number rows 1..n by `order_by`, ascending with nulls first. Output partitions and rows are in that order.

    Rows are range-partitioned and sorted; a row's number is its position in its partition plus the row count of all
    preceding partitions. Checkpointing keeps the counts and rows consistent if an executor is lost.
    """
    row_offset = F.monotonically_increasing_id().bitwiseAND(ROW_OFFSET_MASK)
    # Rows with equal sort keys would all land in one partition, so break ties by source partition ID to avoid skew.
    sorted_df = checkpoint_rows(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            row_offset.alias("_place")
        )
    )
    sizes = dict(sorted_df.groupBy("_range").count().collect())
    start_numbers = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    return sorted_df.select(
        (long_array(start_numbers)[F.col("_range")] + F.col("_place")).alias(
            output_col
        ),
        *df.columns
    )
