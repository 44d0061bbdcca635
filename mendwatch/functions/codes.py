"""Work order codes and the column expressions that interpret them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Work order statuses. Comparisons are case- and whitespace-sensitive.
OK_STATUS = "SNC"
NOT_OK_STATUSES = ("DATC", "DAMC", "SNAC")
RECHECK_STATUSES = (OK_STATUS, *NOT_OK_STATUSES)
OPEN_STATUS = "OPEN"
PENDING_STATUS = "PEND"
CANCELLED_STATUS = "CANC"
TERMINAL_STATUSES = (*RECHECK_STATUSES, CANCELLED_STATUS)

# Report titles. Downstream consumers filter on these values.
OK_REPORT = "RECHECK OK DETAIL REPORT"
NOT_OK_REPORT = "RECHECK NOT OK DETAIL REPORT"

# Display labels by check type; any other type is shown as a single space.
CHECK_TYPE_LABELS = {
    "V": "VIBRATION ANALYSIS",
    "O": "OIL ANALYSIS",
    "T": "THERMOGRAPHY",
}
UNKNOWN_LABEL = " "

# Inspection verdicts, in increasing order of severity.
VERDICTS = ("NORMAL", "ALERT", "ALARM")
OTHER_VERDICT = "OTHER"


def is_recheck() -> Column:
    return F.col("status").isin(*RECHECK_STATUSES)


def is_ok() -> Column:
    return F.col("status") == OK_STATUS


def is_not_ok() -> Column:
    return F.col("status").isin(*NOT_OK_STATUSES)


def report_type() -> Column:
    """Map the status to its report title, or null if it belongs to neither report."""
    return (
        F.when(is_ok(), OK_REPORT).when(is_not_ok(), NOT_OK_REPORT).alias("report_type")
    )


def shop() -> Column:
    """Extract the shop from the first three characters of the equipment code."""
    return F.substring("equipment_code", 1, 3).alias("shop")


def check_type() -> Column:
    """Extract the fifth character of the form code, or null if the code is too short."""
    return F.when(F.length("form_code") >= 5, F.substring("form_code", 5, 1)).alias(
        "check_type"
    )


def is_vibration() -> Column:
    return F.substring("form_code", 5, 1) == "V"


def check_type_label(code: Column) -> Column:
    labels = (
        F.when(code == known_code, label)
        for known_code, label in CHECK_TYPE_LABELS.items()
    )
    return F.coalesce(*labels, F.lit(UNKNOWN_LABEL))


def normalize_code(column_name: str) -> Column:
    """Trim and uppercase a manually entered code."""
    return F.upper(F.trim(column_name))


def verdict(health_column: str) -> Column:
    """Normalize a health code to one of VERDICTS, or OTHER for any other value, including null."""
    normalized = normalize_code(health_column)
    return F.when(normalized.isin(*VERDICTS), normalized).otherwise(OTHER_VERDICT)


def is_alarm() -> Column:
    """Match rows whose initial verdict is ALARM and whose equipment code and start time are not null."""
    has_equipment_and_time = (
        F.col("equipment_code").isNotNull() & F.col("start_time").isNotNull()
    )
    return has_equipment_and_time & (normalize_code("health1") == "ALARM")
