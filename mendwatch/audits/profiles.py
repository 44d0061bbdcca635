"""Column profiling and schema drift checks for the source tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mendwatch.columns import WORK_ORDER_KEY
from mendwatch.functions.codes import report_type
from mendwatch.functions.literals import quoted
from mendwatch.sources.schemas import SCHEMAS, type_names
from mendwatch.sources.tables import Tables


def count_statuses(checks: DataFrame) -> DataFrame:
    """Count rows and work orders per raw status value. Malformed values such as 'snc' map to no report."""
    counts = checks.groupBy("status").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*WORK_ORDER_KEY).alias("work_orders"),
    )
    return counts.select("status", report_type(), "row_count", "work_orders")


def _build_text_metrics(name: str) -> Column:
    text = F.col(name)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count_if(text.isNull()).alias("null_rows"),
        F.count_if(text == "").alias("empty_rows"),
        F.count_if(text.contains("\t") | text.contains("\n")).alias("tab_or_lf_rows"),
        F.count_if(text.contains("\r")).alias("cr_rows"),
        F.max(F.length(text)).cast("long").alias("max_chars"),
        F.max(F.octet_length(text)).cast("long").alias("max_bytes"),
    )


def profile_text(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Profile nulls, lengths and export-breaking control characters in a single pass, returning one row per column."""
    metrics = df.agg(F.array(*map(_build_text_metrics, columns)).alias("measures"))
    return metrics.select(F.lit(table_name).alias("table_name"), F.inline("measures"))


def compare_schema(
    df: DataFrame, declared_schema: StructType, table_name: str
) -> DataFrame:
    """Return the declared type, stored type and null count of each column in either schema.

    A column missing from `df` is counted as entirely null.
    """
    stored_types = type_names(df.schema)
    declared_types = type_names(declared_schema)

    def build_column_metrics(name: str) -> Column:
        non_null_count = F.count(quoted(name)) if name in stored_types else F.lit(0)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(declared_types.get(name)).cast("string").alias("declared_type"),
            F.lit(stored_types.get(name)).cast("string").alias("stored_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - non_null_count).alias("null_rows"),
        )

    metrics = df.agg(
        F.array(*map(build_column_metrics, declared_types | stored_types)).alias(
            "columns"
        )
    )
    return metrics.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for each status in the check history, with the report it maps to."""
    return count_statuses(Tables(spark, data_dir).checks)


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column that can appear in a report, for sizing warehouse columns."""
    tables = Tables(spark, data_dir)
    text_cols = {
        "checks": [
            name for name, data_type in tables.checks.dtypes if data_type == "string"
        ],
        "equipment": ["descr"],
        "elements": ["descr"],
    }
    return reduce(
        DataFrame.unionByName,
        (profile_text(tables.read(name), name, text_cols[name]) for name in text_cols),
    )


def source_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the source tables for schema drift and column completeness. Use this before the first pipeline run."""
    tables = Tables(spark, data_dir)
    audits = (
        compare_schema(tables.read_as_stored(name), schema, name)
        for name, schema in SCHEMAS.items()
    )
    return reduce(DataFrame.unionByName, audits)
