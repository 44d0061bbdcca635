"""Listings of all rechecks, supplementing the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.columns import WORK_ORDER_KEY
from mendwatch.functions.codes import check_type, check_type_label, is_recheck, shop
from mendwatch.functions.text import to_single_line
from mendwatch.operators.numbering import number_rows
from mendwatch.sources.tables import Tables

LISTING_ORDER = (
    "done_on",
    "comp_code",
    "work_order_no",
    "equipment_code",
    "element_code",
    "status",
)


def numbered_rechecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every recheck with a deterministic serial number, independent of input partitioning."""
    rechecks = Tables(spark, data_dir).checks.filter(is_recheck())
    return number_rows(rechecks.select(*LISTING_ORDER), LISTING_ORDER, "sno")


def check_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recheck details that both reports omit: check type, analysis, countermeasure and current health."""
    rechecks = Tables(spark, data_dir).checks.filter(is_recheck())
    return rechecks.select(
        *WORK_ORDER_KEY,
        shop(),
        "equipment_code",
        "element_code",
        "status",
        check_type(),
        check_type_label(check_type()).alias("check_type_label"),
        to_single_line("analysis").alias("analysis"),
        to_single_line("countermeasure").alias("countermeasure"),
        F.col("health2").alias("present_status"),
    )
