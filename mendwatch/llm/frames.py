"""Helpers for reading corpus tables and adding columns without name collisions."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_identity() -> Column:
    """Build a key that distinguishes documents even with null or duplicate IDs. Only duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def generate_unique_column_name(df: DataFrame, prefix: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for name in (f"_{prefix}{suffix}" for suffix in count())
        if name not in existing_names
    )


def look_up(
    df: DataFrame, join_key: Column, lookup: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a (key, value) lookup table. Return the joined DataFrame and the generated value column name.

    The join is null-safe, so null keys match. This also lets adaptive query execution split a skewed key.
    """
    key_col = generate_unique_column_name(df, "key")
    value_col = generate_unique_column_name(df, "value")
    joined = df.join(
        lookup.toDF(key_col, value_col), join_key.eqNullSafe(F.col(key_col)), "left"
    )
    return joined.drop(key_col), value_col
