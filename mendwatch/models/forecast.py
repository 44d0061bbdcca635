"""Forecast the number of new work orders per shop and day.

A single shop's daily load is mostly noise, so the forecast multiplies three more stable estimates: the company's
recent weekly load, the shop's share of it, and the weekday's share of it. Each is exponentially weighted over
whole weeks.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.analytics.populations import all_not_null
from mendwatch.columns import SHOP
from mendwatch.defaults import HISTORY_END
from mendwatch.functions.codes import shop
from mendwatch.functions.times import cast_to_date, timestamp_literal
from mendwatch.sources.tables import Tables

FORECAST_DAYS = 28
# Half-lives in weeks. The level tracks seasonality, while the shares are nearly constant.
LEVEL_HALF_LIFE = 1.5
SHARE_HALF_LIFE = 52.0


def _count_daily_orders(checks: DataFrame, start_date: date) -> DataFrame:
    """Count distinct orders per shop and day_no, which is 0 on the first forecast day and negative before it."""
    day_no = F.datediff(cast_to_date("start_time"), F.lit(start_date)).alias("day_no")
    by_shop_and_day = checks.filter(all_not_null("equipment_code")).groupBy(
        "comp_code", shop(), day_no
    )
    return by_shop_and_day.agg(F.count_distinct("work_order_no").alias("orders"))


def _weeks_ago() -> Column:
    return F.floor((-F.col("day_no") - 1) / 7)


def _decayed_order_sum(half_life: float) -> Column:
    return F.sum(F.col("orders") * F.pow(F.lit(0.5), _weeks_ago() / half_life))


def _company_weekly_profiles(history: DataFrame) -> DataFrame:
    """Return each company's expected load per weekday (`week`) and the denominator of its shops' shares (`total`)."""
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE)
    # Sum the weights of all weeks since the first order, so that weeks without orders count as 0.
    total_weight = (1 - F.pow(F.lit(decay), F.max("oldest_week") + 1)) / (1 - decay)
    weekday_totals = history.groupBy(
        "comp_code", F.pmod("day_no", F.lit(7)).alias("weekday")
    ).agg(
        _decayed_order_sum(LEVEL_HALF_LIFE).alias("recent"),
        _decayed_order_sum(SHARE_HALF_LIFE).alias("usual"),
        F.max(_weeks_ago()).alias("oldest_week"),
    )
    level = F.sum("recent") / total_weight
    shares = (
        F.try_divide(
            F.sum(F.when(F.col("weekday") == day, F.col("usual"))), F.sum("usual")
        )
        for day in range(7)
    )
    return weekday_totals.groupBy("comp_code").agg(
        F.array(*(level * share for share in shares)).alias("week"),
        F.sum("usual").alias("total"),
    )


def forecast_loads(
    checks: DataFrame, start_date: date, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Return forecast and actual orders per shop and day from `start_date`. The forecast uses only earlier orders."""
    start_time = F.col("start_time")
    history = _count_daily_orders(
        checks.filter(start_time < timestamp_literal(start_date)), start_date
    )
    in_horizon = (start_time >= timestamp_literal(start_date)) & (
        start_time < timestamp_literal(start_date + timedelta(days=horizon_days))
    )
    forecast = F.col("week")[F.col("day_no") % 7] * F.try_divide("usual", "total")
    return (
        history.groupBy(*SHOP)
        .agg(_decayed_order_sum(SHARE_HALF_LIFE).alias("usual"))
        .join(_company_weekly_profiles(history), "comp_code")
        .withColumn("day_no", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .join(
            _count_daily_orders(checks.filter(in_horizon), start_date),
            [*SHOP, "day_no"],
            "left",
        )
        .select(
            *SHOP,
            F.date_add(F.lit(start_date), "day_no").alias("forecast_day"),
            F.zeroifnull("orders").alias("actual_orders"),
            F.zeroifnull(forecast).alias("forecast_orders"),
        )
    )


def workload_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = HISTORY_END - timedelta(days=FORECAST_DAYS),
) -> DataFrame:
    """Forecast four weeks of workload per shop. Defaults to the last four weeks of history, for backtesting."""
    return forecast_loads(Tables(spark, data_dir).checks, start_date)
