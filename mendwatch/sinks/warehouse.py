"""Load a lake table into a warehouse table through a Spark catalog."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.functions.literals import quoted, sql_text
from mendwatch.operators.dedupe import fingerprint
from mendwatch.session import overridden
from mendwatch.sources.schemas import require_columns
from mendwatch.storage import new_scratch_path

# Limit Parquet dictionary encoding to low-cardinality columns unless the session overrides this setting. The table is
# fully rewritten on every run, so a faster load is worth files that are up to 20% larger.
DICTIONARY_BYTES_SETTING = "parquet.dictionary.page.size"
DEFAULT_DICTIONARY_BYTES = 32 * 1024


class LoadMismatchError(ValueError):
    """Raised when a warehouse table does not match the rows that were loaded into it."""


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a schema at `location` in the session's catalog if it does not already exist."""
    spark.sql(
        f"create schema if not exists {quoted(schema)} location {sql_text(location)}"
    )


@contextmanager
def trial_schema(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary schema in a scratch folder, then drop it and its tables on exit."""
    schema = f"trial_{uuid4().hex}"
    create_schema(spark, schema, new_scratch_path(spark, "warehouse"))
    try:
        yield schema
    finally:
        spark.sql(f"drop schema {schema} cascade")


def truncate_load(df: DataFrame, table: str) -> None:
    """Truncate a table and load `df` into it, preserving its definition and therefore its grants and views.

    The table is created if it does not exist. A schema mismatch raises an error before the table is truncated.
    """
    spark = df.sparkSession
    parquet_conf = {
        DICTIONARY_BYTES_SETTING: spark.conf.get(
            DICTIONARY_BYTES_SETTING, str(DEFAULT_DICTIONARY_BYTES)
        )
    }
    if not spark.catalog.tableExists(table):
        with overridden(spark, parquet_conf):
            df.writeTo(table).create()
        return
    target_schema = spark.table(table).schema
    require_columns(df.schema, target_schema, table)
    # Dynamic overwrite would leave stale data in partitions that receive no new rows.
    with overridden(
        spark, {**parquet_conf, "spark.sql.sources.partitionOverwriteMode": "static"}
    ):
        df.select(*map(quoted, target_schema.names)).write.insertInto(
            table, overwrite=True
        )


def _control_totals(df: DataFrame) -> tuple:
    """Return the row count and sums of the row hashes, independent of row and column order."""
    hash_sums = (
        F.sum(hash_col.cast("decimal(20,0)"))
        for hash_col in fingerprint(sorted(df.columns))
    )
    return tuple(df.agg(F.count("*"), *hash_sums).first())


def verify_load(df: DataFrame, table: str) -> None:
    """Reconcile a loaded table with `df`, raising on missing, duplicated or altered rows (e.g. truncated strings)."""
    expected = _control_totals(df)
    actual = _control_totals(df.sparkSession.table(table))
    if expected[0] != actual[0]:
        raise LoadMismatchError(
            f"{table} holds {actual[0]} rows, but {expected[0]} were loaded"
        )
    if expected != actual:
        raise LoadMismatchError(f"{table} holds other values than were loaded")
