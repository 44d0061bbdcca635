"""Predict how long a repair will take and whether it will pass its recheck."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.columns import WORK_ORDER_KEY
from mendwatch.defaults import TRAINING_END
from mendwatch.functions.codes import is_not_ok, is_recheck
from mendwatch.functions.times import timestamp_literal
from mendwatch.models.features import finding_tokens, size_class, token, with_features
from mendwatch.models.scoring import with_probability
from mendwatch.sources.tables import Tables
from mendwatch.storage import cached

RISK_FEATURES = 2**14
# Small enough to solve least squares in a single pass with the normal equations.
HOURS_FEATURES = 2**10
# L2 regularization strength, as an equivalent number of rows. Its effect decreases as the training set grows.
PRIOR_ROWS = 20.0
DEFAULT_RISK = 0.5


def _train_test_split(
    checks: DataFrame, training_end: date
) -> tuple[DataFrame, DataFrame]:
    rechecks = checks.filter(is_recheck())
    is_train = F.col("close_date") < timestamp_literal(training_end)
    return rechecks.filter(is_train), rechecks.filter(~is_train)


def _repair_tokens() -> Column:
    return finding_tokens(
        [token("hours", size_class(F.col("man_hours"), 2))], ["work_done"]
    )


def score_risk(past: DataFrame, repairs: DataFrame) -> DataFrame:
    """Add `risk`, the probability of a failed recheck, using logistic regression on data known at repair completion."""
    examples = with_features(past, _repair_tokens(), RISK_FEATURES)
    # Cache the features: fitting makes several passes, and featurizing the notes is the most expensive part of each.
    with cached(
        examples.select("features", is_not_ok().cast("double").alias("label"))
    ) as train_df:
        row_count = train_df.count()
        if not row_count:
            return repairs.withColumn("risk", F.lit(DEFAULT_RISK))
        estimator = LogisticRegression(
            regParam=PRIOR_ROWS / row_count, standardization=False, maxIter=25, tol=1e-4
        )
        model = estimator.fit(train_df)
    scored = with_probability(
        with_features(repairs, _repair_tokens(), RISK_FEATURES), model, "risk"
    )
    return scored.select(*repairs.columns, "risk")


def estimate_hours(past: DataFrame, planned: DataFrame) -> DataFrame:
    """Add `predicted_hours` using ridge regression on log hours, which targets the median and is robust to typos."""
    examples = with_features(
        past.filter(F.col("man_hours") > 0), finding_tokens(), HOURS_FEATURES
    )
    with cached(
        examples.select("features", "man_hours", F.log("man_hours").alias("label"))
    ) as train_df:
        row_count, min_hours, max_hours = train_df.agg(
            F.count("*"), F.min("man_hours"), F.max("man_hours")
        ).first()
        if min_hours == max_hours:
            return planned.withColumn("predicted_hours", F.lit(min_hours or 0.0))
        estimator = LinearRegression(
            regParam=PRIOR_ROWS / row_count / 4, standardization=False, solver="normal"
        )
        model = estimator.fit(train_df)
    scored = model.transform(with_features(planned, finding_tokens(), HOURS_FEATURES))
    return scored.select(
        *planned.columns,
        F.least(F.exp("prediction"), F.lit(max_hours)).alias("predicted_hours")
    )


def recheck_risk_model(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on rechecks before `training_end`, and return the predicted risk and actual outcome of later ones."""
    scored = score_risk(
        *_train_test_split(Tables(spark, data_dir).checks, training_end)
    )
    return scored.select(
        *WORK_ORDER_KEY, "close_date", is_not_ok().alias("not_ok"), "risk"
    )


def man_hours_model(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on repairs before `training_end`, and return the predicted and actual hours of later ones."""
    predictions = estimate_hours(
        *_train_test_split(Tables(spark, data_dir).checks, training_end)
    )
    return predictions.select(
        *WORK_ORDER_KEY, "close_date", "man_hours", "predicted_hours"
    )
