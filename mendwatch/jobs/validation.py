"""Split work orders into valid and quarantined rows before they reach a report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.columns import POST_READINGS, PRE_READINGS, WORK_ORDER_KEY
from mendwatch.functions.codes import RECHECK_STATUSES, is_recheck, normalize_code
from mendwatch.functions.text import concat_true_condition_names
from mendwatch.operators.dedupe import fingerprint
from mendwatch.operators.joins import join_lookup, prepare_lookup
from mendwatch.sinks.lake import LakeTable
from mendwatch.sources.tables import Tables
from mendwatch.storage import new_scratch_path

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def _build_row_rules() -> dict[str, Column]:
    """Return the failure condition for each row-level rule. A comparison with null is not a violation."""
    start = F.col("start_time")
    end = F.col("end_time")
    close = F.col("close_date")
    return {
        "bad_equipment": F.col("equipment_code").isNull()
        | (F.length("equipment_code") < 3),
        "bad_status": F.col("status").isNull()
        | (~is_recheck() & normalize_code("status").isin(*RECHECK_STATUSES)),
        "no_done_date": is_recheck() & F.col("done_on").isNull(),
        "time_order": (end < start) | (close < start) | (close < end),
        "negative_value": F.least("man_hours", *PRE_READINGS, *POST_READINGS) < 0,
    }


def find_conflicting_orders(checks: DataFrame) -> DataFrame:
    """Return the work orders whose rows are not all identical."""
    fingerprints = checks.select(*WORK_ORDER_KEY, *fingerprint(checks.columns)).toDF(
        *WORK_ORDER_KEY, "left", "right"
    )
    has_conflict = (F.min("left") != F.max("left")) | (F.min("right") != F.max("right"))
    return (
        fingerprints.groupBy(*WORK_ORDER_KEY)
        .agg(has_conflict.alias("conflict"))
        .filter("conflict")
    )


def with_quarantine_reasons(checks: DataFrame) -> DataFrame:
    """Add a `reasons` column with the comma-separated names of the failed rules, or null for a valid row."""
    reasons = concat_true_condition_names(
        {**_build_row_rules(), "conflict": F.col("conflict")}
    )
    flagged_checks = join_lookup(
        checks, prepare_lookup(find_conflicting_orders(checks)), WORK_ORDER_KEY
    )
    return flagged_checks.select(*checks.columns, reasons.alias("reasons"))


def validate(tables: Tables, output_dir: str) -> LakeTable:
    """Write all checks rows in one pass, partitioned into outcome=accepted and outcome=quarantined."""
    tables.verify("checks")
    outcome = F.when(F.col("reasons").isNull(), ACCEPTED).otherwise(QUARANTINED)
    table = LakeTable(tables.spark, output_dir, gather=False)
    table.replace(
        with_quarantine_reasons(tables.checks).withColumn("outcome", outcome),
        ["outcome"],
    )
    return table


def validate_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the check history and return the quarantined rows with their reasons."""
    table = validate(
        Tables(spark, data_dir), output_dir or new_scratch_path(spark, "validated")
    )
    quarantined = table.read().filter(F.col("outcome") == QUARANTINED)
    return quarantined.select(
        *WORK_ORDER_KEY,
        "equipment_code",
        "element_code",
        "status",
        "done_on",
        "reasons"
    )
