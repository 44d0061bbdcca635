"""Base datasets and filters shared by several analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwatch.columns import CHECKPOINT_KEY
from mendwatch.functions.codes import is_recheck
from mendwatch.operators.dedupe import deduplicate_by_fingerprint


def all_not_null(*col_names: str) -> Column:
    """Build a predicate requiring non-null values in all given columns. Unlike dropna, it is pushed down to Parquet."""
    return F.expr(" and ".join(f"{name} is not null" for name in col_names))


def get_distinct_rechecks(checks: DataFrame, *cols: Column | str) -> DataFrame:
    """Deduplicate rechecks on the full row, then select `cols`."""
    return deduplicate_by_fingerprint(checks.filter(is_recheck()), *cols)


def get_findings(checks: DataFrame) -> DataFrame:
    """Return initial checks of any status with a non-null checkpoint key and start time."""
    return checks.filter(all_not_null(*CHECKPOINT_KEY, "start_time"))
