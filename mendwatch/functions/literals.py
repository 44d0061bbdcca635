"""Helpers for quoting Spark identifiers and building literals safely and efficiently."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark does not parse dots as field access."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def long_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array without a JVM call per element. Requires at least one value."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
