"""Rank machines for inspection by their probability of an alarm next quarter, training on earlier quarters."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.analytics.populations import all_not_null
from mendwatch.columns import MACHINE_KEY
from mendwatch.functions.codes import verdict
from mendwatch.functions.times import cast_to_date
from mendwatch.models.scoring import with_probability
from mendwatch.operators.joins import join_lookup
from mendwatch.operators.numbering import number_rows
from mendwatch.sources.tables import Tables
from mendwatch.storage import materialize

NEXT_QUARTER = date(2023, 4, 1)
TRAINING_QUARTERS = 6
COUNT_COLUMNS = ("orders", "alerts", "alarms")
# Per-quarter decay of a finding's weight in the recency-weighted features.
DECAY_FACTOR = 0.7


def _aggregate_by_quarter(checks: DataFrame, start: date) -> DataFrame:
    """Count orders, alerts, alarms and new orders per machine and quarter. Quarter 0 begins at `start`."""
    quarter = F.floor(
        F.months_between(F.trunc(cast_to_date("start_time"), "month"), F.lit(start)) / 3
    )
    findings = checks.filter(
        all_not_null("equipment_code", "start_time") & (quarter <= 0)
    )
    observation = F.struct(quarter.alias("quarter"), verdict("health1").alias("health"))
    orders = findings.groupBy(*MACHINE_KEY, "work_order_no").agg(
        F.sort_array(F.collect_set(observation)).alias("sightings")
    )
    return (
        orders.select(*MACHINE_KEY, F.posexplode("sightings").alias("place", "seen"))
        .groupBy(*MACHINE_KEY, "seen.quarter")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("seen.health") == "ALERT").alias("alerts"),
            F.count_if(F.col("seen.health") == "ALARM").alias("alarms"),
            F.count_if(F.col("place") == 0).alias("new_orders"),
        )
    )


def _build_history_features(quarterly_counts: DataFrame) -> DataFrame:
    """Build each machine's point-in-time features and alarm label for the prediction and training quarters."""
    age = F.col("target") - F.col("quarter")

    def sum_history(column: str, decay: float = 1.0) -> Column:
        return F.sum(
            F.when(age > 0, F.col(column) * F.pow(decay, age - 1)).otherwise(0)
        )

    # Unlike totals, rates are comparable across target quarters with different history lengths.
    rates = [
        F.log((sum_history(column) + 0.5) / (F.greatest(F.max(age), F.lit(0)) + 4))
        for column in COUNT_COLUMNS
    ]
    decayed_counts = [
        F.log1p(sum_history(column, DECAY_FACTOR)) for column in COUNT_COLUMNS
    ]
    return (
        quarterly_counts.withColumn(
            "target", F.explode(F.lit(list(range(-TRAINING_QUARTERS, 1))))
        )
        .groupBy(*MACHINE_KEY, "target")
        .agg(
            F.sum(F.when(age > 0, F.col("new_orders"))).alias("past_orders"),
            F.bool_or((age == 0) & (F.col("alarms") > 0)).alias("had_alarm"),
            F.array(*rates, *decayed_counts).alias("features"),
        )
        .filter("past_orders > 0")
    )


def _predict_risk(train_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add `risk` using logistic regression, or a constant smoothed base rate if either class has no training rows."""
    row_count, alarm_count = train_df.agg(F.count("*"), F.count_if("had_alarm")).first()
    if alarm_count in (0, row_count):
        return target_df.withColumn("risk", F.lit((alarm_count + 1) / (row_count + 2)))
    estimator = LogisticRegression(regParam=10 / row_count, maxIter=25, tol=1e-4)
    model = estimator.fit(
        train_df.withColumn("label", F.col("had_alarm").cast("double"))
    )
    return with_probability(target_df, model, "risk")


def rank_machines(checks: DataFrame, start: date) -> DataFrame:
    """Rank machines with prior orders by their `risk` of an alarm in the quarter beginning at `start`.

    `start` must be the first day of a month. `priority` ranks each company's machines by descending risk. `had_alarm`
    is the actual outcome; neither it nor any other data from `start` onwards is used to compute the risk.
    """
    features = materialize(
        _build_history_features(_aggregate_by_quarter(checks, start)), "histories"
    )
    features = features.withColumn("features", array_to_vector("features"))
    scored = _predict_risk(features.filter("target < 0"), features.filter("target = 0"))
    output_cols = (*MACHINE_KEY, "past_orders", "had_alarm", "risk")
    with_sort_key = scored.select(*output_cols, (-F.col("risk")).alias("safety"))
    ranked = number_rows(
        with_sort_key, ["comp_code", "safety", "equipment_code"], "place"
    )
    company_offsets = ranked.groupBy("comp_code").agg(
        F.min("place").alias("first_place")
    )
    priority = (F.col("place") - F.col("first_place") + 1).alias("priority")
    return join_lookup(ranked, company_offsets, ["comp_code"]).select(
        *output_cols, priority
    )


def inspection_priorities(
    spark: SparkSession, data_dir: str, start: date = NEXT_QUARTER
) -> DataFrame:
    """Return each company's machine inspection priorities for next quarter, with the actual alarm outcomes."""
    return rank_machines(Tables(spark, data_dir).checks, start)
