"""Deduplicate rows and select the top rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendwatch.functions.literals import quoted


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes that together identify a row by the given columns, treating nulls as equal.

    Spark's hash functions skip nulls, so a null indicator for each column is hashed too.
    """
    hash_args = ", ".join(f"{quoted(name)}, isnull({quoted(name)})" for name in columns)
    return [
        F.expr(f"xxhash64({seed}, {hash_args})").alias(f"_fingerprint_{seed}")
        for seed in (1, 2)
    ]


def deduplicate_by_fingerprint(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Equivalent to rows.distinct().select(*columns), but shuffles a fingerprint instead of the other columns."""
    return (
        rows.select(*columns, *fingerprint(rows.columns))
        .distinct()
        .drop("_fingerprint_1", "_fingerprint_2")
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles at most `n`
    rows per partition.
    """
    ranked = rows.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*map(quoted, keys)).orderBy(*order)),
    )
    return ranked.filter(F.col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, treating null keys as equal."""
    return top_n_per_key(rows, keys, order, 1, "_place").drop("_place")
