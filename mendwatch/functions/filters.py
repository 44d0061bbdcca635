"""Report form filters: ALL, an exact value, or a LIKE pattern with % and _."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL = "ALL"


def fits(value: Column, filter_value: Column | str | None) -> Column:
    """Check whether a value matches a filter, given as a literal or a column.

    ALL matches every value that is neither null nor empty. Anything else is a case-sensitive LIKE pattern for the
    whole value, with backslashes treated literally. A null or empty filter matches nothing.
    """
    filter_value = F.lit(filter_value).cast("string")
    pattern = F.replace(filter_value, F.lit("\\"), F.lit("\\\\"))
    # A non-literal pattern is recompiled for every row, so skip LIKE when there are no wildcards.
    has_wildcard = filter_value.contains("%") | filter_value.contains("_")
    return (value != "") & (
        (filter_value == ALL)
        | (value == filter_value)
        | (has_wildcard & F.like(value, pattern))
    )
