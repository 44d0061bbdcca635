"""Classify the check type from the inspector's notes."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.columns import WORK_ORDER_KEY
from mendwatch.defaults import TRAINING_END
from mendwatch.functions.codes import CHECK_TYPE_LABELS, check_type
from mendwatch.functions.text import words
from mendwatch.functions.times import timestamp_literal
from mendwatch.models.features import with_features
from mendwatch.sources.tables import Tables
from mendwatch.storage import cached

WORD_FEATURES = 2**15
# Kept small because most hash buckets are empty and should not absorb probability mass.
WORD_SMOOTHING = 0.01
MOST_COMMON_TYPE = "V"


def predict_check_types(labelled: DataFrame, notes: DataFrame) -> DataFrame:
    """Add `predicted_type` using naive Bayes on the words of `analysis`, trained on rows with a `known_type`."""
    with cached(labelled.groupBy("known_type", "analysis").count()) as text_counts:
        classes = sorted(
            code for (code,) in text_counts.select("known_type").distinct().collect()
        )
        if len(classes) < 2:
            return notes.withColumn(
                "predicted_type", F.lit(classes[0] if classes else MOST_COMMON_TYPE)
            )
        label = (F.array_position(F.lit(classes), F.col("known_type")) - 1).cast(
            "double"
        )
        train_df = with_features(
            text_counts, words("analysis"), WORD_FEATURES
        ).withColumn("label", label)
        model = NaiveBayes(smoothing=WORD_SMOOTHING, weightCol="count").fit(train_df)
    predictions = model.transform(
        with_features(notes, words("analysis"), WORD_FEATURES)
    )
    return predictions.select(
        *notes.columns,
        F.lit(classes)[F.col("prediction").cast("int")].alias("predicted_type")
    )


def check_type_from_notes(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict the check type for orders with an invalid form code, and for later orders held out for testing."""
    checks = Tables(spark, data_dir).checks.filter(F.col("analysis") != "")
    notes = checks.select(
        *WORK_ORDER_KEY, "form_code", "start_time", "analysis"
    ).distinct()
    notes = notes.withColumn(
        "known_type", F.when(check_type().isin(*CHECK_TYPE_LABELS), check_type())
    )
    is_train = F.col("known_type").isNotNull() & (
        F.col("start_time") < timestamp_literal(training_end)
    )
    return predict_check_types(
        notes.filter(is_train), notes.filter(~is_train.eqNullSafe(True))
    )
