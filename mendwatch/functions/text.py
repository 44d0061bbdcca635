"""Clean free text, and format and parse export fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
MONTH_NAMES = [
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
]


def to_single_line(text: Column | str) -> Column:
    """Replace each tab and line feed with a space. Carriage returns are preserved, as report consumers expect."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit(TAB), F.lit(" "))


def normalize_text(text: Column | str) -> Column:
    """Normalize text for grouping: lowercase, collapse whitespace and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\n\r]+", " "))


def words(*texts: Column | str) -> Column:
    """Tokenize text in any script into lowercase words, dropping digits and punctuation. Nulls yield no tokens."""
    return F.array_remove(
        F.split(F.lower(F.concat_ws(" ", *texts)), r"[^\p{L}\p{M}]+"), ""
    )


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def tab_separated(*fields: Column | str) -> Column:
    """Join fields with tabs, writing nulls as empty fields."""
    return F.concat_ws(TAB, *map(or_empty, fields))


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in input order, or null if none is true."""
    return F.nullif(
        F.concat_ws(
            ",", *(F.when(condition, name) for name, condition in conditions.items())
        ),
        F.lit(""),
    )


def number_text(number: Column) -> Column:
    """Format a number with two decimal places, rounding ties away from zero, e.g. 0.50."""
    decimal_text = number.try_cast("decimal(38,2)").cast("string")
    overflow_fallback = F.when(number.isNotNull(), F.format_string("%.2f", number))
    return F.coalesce(decimal_text, overflow_fallback)


def parse_number(text: Column) -> Column:
    """Parse the output of number_text, returning null for any other format."""
    return F.when(text.rlike(r"\A-?[0-9]+\.[0-9]{2}\z"), text.try_cast("double"))


def format_date(value: Column) -> Column:
    """Format a date or timestamp as DD-MON-YYYY, e.g. 05-MAR-2022."""
    return F.upper(F.date_format(value.cast("date"), "dd-MMM-yyyy"))


def parse_date(text: Column) -> Column:
    """Parse the output of format_date, returning null for other formats and invalid dates."""
    month = F.array_position(F.lit(MONTH_NAMES), F.substring(text, 4, 3))
    iso_date = F.concat_ws(
        "-", F.substring(text, 8, 4), month.cast("string"), F.substring(text, 1, 2)
    )
    return F.when(
        text.rlike(r"\A[0-9]{2}-[A-Z]{3}-[0-9]{4}\z"), iso_date.try_cast("date")
    )
