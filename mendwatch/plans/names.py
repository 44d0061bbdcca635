"""Look up machine and checkpoint names.

The description tables can contain duplicate keys. The daily report emits one row per distinct description;
the on-demand report includes a name only if its key is unique.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwatch.columns import CHECKPOINT_KEY, MACHINE_KEY
from mendwatch.functions.text import to_single_line
from mendwatch.operators.joins import (
    join_lookup,
    is_auto_broadcastable,
    fits_broadcast_limit,
)
from mendwatch.operators.salting import count_keys, join_distinct
from mendwatch.sources.tables import MasterData

NameRule = Callable[[DataFrame, Sequence[str], str], DataFrame]
# Salt column used to distribute the rows of a skewed checkpoint key across tasks.
SALT_COLUMN = "work_order_no"


def machine_texts(equipment_df: DataFrame) -> DataFrame:
    """Return single-line equipment descriptions, with key columns renamed to match the work orders."""
    renamed_df = equipment_df.withColumnRenamed("code", "equipment_code")
    return renamed_df.select(
        *MACHINE_KEY, to_single_line("descr").alias("equipment_name")
    ).filter("equipment_code is not null")


def checkpoint_texts(elements_df: DataFrame) -> DataFrame:
    """Return single-line element descriptions, with key columns renamed to match the work orders."""
    renamed_df = elements_df.withColumnRenamed("code", "element_code")
    renamed_df = renamed_df.filter(
        "equipment_code is not null and element_code is not null"
    )
    return renamed_df.select(
        *CHECKPOINT_KEY, to_single_line("descr").alias("element_name")
    )


def every_name(texts: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return texts.select(*keys, name).distinct()


def sole_name(texts: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return the names of keys that occur exactly once. Exact duplicates count as separate rows."""
    counts_df = texts.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.max(name).alias(name)
    )
    return counts_df.filter(F.col("_rows") == 1).drop("_rows")


def with_names(
    df: DataFrame, master: MasterData, name_rule: NameRule, deduplicate: bool = False
) -> DataFrame:
    """Add equipment_name and element_name (null if the rule finds no match), optionally deduplicating the rows.

    Both lookup tables grow with the plant. When they are too large to broadcast, they are first combined into one
    lookup for the checkpoints in the input, so the wide rows are shuffled once instead of twice.
    """
    machines_df = name_rule(
        machine_texts(master.equipment), MACHINE_KEY, "equipment_name"
    )
    checkpoints_df = name_rule(
        checkpoint_texts(master.elements), CHECKPOINT_KEY, "element_name"
    )
    if is_auto_broadcastable(master.equipment):
        join_fn = (
            partial(join_distinct, spread_by=SALT_COLUMN)
            if deduplicate
            else join_lookup
        )
        return join_lookup(
            join_fn(df, checkpoints_df, CHECKPOINT_KEY), machines_df, MACHINE_KEY
        )
    key_stats = count_keys(df, CHECKPOINT_KEY, SALT_COLUMN if deduplicate else None)
    keys_df = key_stats.keys
    if fits_broadcast_limit(keys_df):
        # Spark pushes these semi joins down to the scans, so a small input shuffles only the names it needs.
        machines_df = machines_df.join(
            F.broadcast(keys_df), list(MACHINE_KEY), "left_semi"
        )
        checkpoints_df = checkpoints_df.join(
            F.broadcast(keys_df), list(CHECKPOINT_KEY), "left_semi"
        )
    names_df = join_lookup(
        keys_df.join(checkpoints_df, list(CHECKPOINT_KEY), "left"),
        machines_df,
        MACHINE_KEY,
    )
    if deduplicate:
        return join_distinct(df, names_df, CHECKPOINT_KEY, SALT_COLUMN, key_stats)
    return join_lookup(df, names_df, CHECKPOINT_KEY)
