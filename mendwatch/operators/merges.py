"""Upsert and replace operations for merging source rows into a target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwatch.functions.literals import quoted
from mendwatch.operators.dedupe import first_per_key
from mendwatch.operators.joins import join_lookup, prepare_lookup


def key_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*map(quoted, keys)).distinct()


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], version_col: str | None = None
) -> DataFrame:
    """Keep one row per key deterministically, ordering by `version_col` descending, then other columns ascending."""
    version_order = [F.desc(quoted(version_col))] if version_col else []
    tie_breakers = [
        F.asc_nulls_last(quoted(name)) for name in df.columns if name != version_col
    ]
    return first_per_key(df, keys, version_order + tie_breakers)


def select_non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the key columns, dropping keys that contain a null because they never match in an upsert."""
    if not keys:
        raise ValueError("an upsert needs at least one primary key column")
    return df.select(*map(quoted, keys)).filter(
        " and ".join(f"{quoted(key)} is not null" for key in keys)
    )


def get_upsert_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that a SQL MERGE with UPDATE SET * and INSERT * would write. `source` must be unique by key.

    A source row appears once per matching target row, which preserves duplicate target keys, or once if it has no
    match. Updates and inserts use separate joins because Spark cannot split a skewed partition on the nullable side
    of an outer join.
    """
    target_keys = select_non_null_keys(target, keys)
    updates = join_lookup(target_keys, source, keys, "inner")
    inserts = join_lookup(source, target_keys.distinct(), keys, "left_anti")
    return inserts.unionByName(updates)


def replace_groups(
    target: DataFrame, source: DataFrame, group_keys: DataFrame
) -> DataFrame:
    """Drop the target rows whose key appears in `group_keys`, and append the source rows."""
    return join_lookup(
        target, prepare_lookup(group_keys), group_keys.columns, "left_anti"
    ).unionByName(source)
