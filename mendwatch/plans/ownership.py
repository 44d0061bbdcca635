"""Effective-dated ownership of shops by departments."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mendwatch.columns import SHOP
from mendwatch.functions.times import is_effective_at, is_effective_on


def ownership_periods(departments_df: DataFrame) -> DataFrame:
    return departments_df.select(
        "comp_code",
        F.col("code").alias("shop"),
        "dept_code",
        "start_date",
        "close_date",
    )


def owners_at(departments_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return each distinct (comp_code, shop, dept_code) effective at `as_of`. A shop can have multiple owners."""
    return (
        ownership_periods(departments_df)
        .filter(is_effective_at(as_of))
        .select(*SHOP, "dept_code")
        .distinct()
    )


def filter_to_owned_shops(
    df: DataFrame, departments_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Keep the rows whose shop has an owner at `as_of`, without introducing duplicates."""
    return df.join(
        ownership_periods(departments_df).filter(is_effective_at(as_of)),
        list(SHOP),
        "left_semi",
    )


def ownership_timeline(departments_df: DataFrame) -> DataFrame:
    """Split each shop's history into [from_day, until_day) intervals at period boundaries. The last is open-ended.

    `owners` counts the departments that own the shop during an interval. `dept_code` is the responsible department:
    the one with the latest start date, with ties broken by the lowest code. It is null when there is no owner.
    """
    periods_df = ownership_periods(departments_df).dropna(
        subset=["dept_code", "start_date"]
    )
    boundaries_df = periods_df.select(
        *SHOP,
        F.explode(F.array("start_date", F.date_add("close_date", 1))).alias("from_day")
    )
    next_boundary = F.lead("from_day").over(
        Window.partitionBy(*SHOP).orderBy("from_day")
    )
    owner = F.when(
        is_effective_on(F.col("from_day")),
        F.struct(-F.unix_date("start_date"), "dept_code"),
    )
    return (
        boundaries_df.dropna()
        .distinct()
        .withColumn("until_day", next_boundary)
        .join(periods_df, list(SHOP))
        .groupBy(*SHOP, "from_day", "until_day")
        .agg(
            F.min(owner)["dept_code"].alias("dept_code"),
            F.count_distinct(owner["dept_code"]).alias("owners"),
        )
    )
