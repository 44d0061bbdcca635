"""Apply a fitted model on the executors without serializing the Spark session."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from mendwatch.storage import new_scratch_path


def with_probability(
    df: DataFrame, model: LogisticRegressionModel, output_col: str
) -> DataFrame:
    """Add the predicted probability of label 1 as `output_col`.

    A newly fitted model references its session through its training summary, and a session that has observed metrics is
    not serializable. Saving and reloading the model keeps the weights and drops the summary.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "model")
    model.write().session(spark).save(path)
    scored = LogisticRegressionModel.read().session(spark).load(path).transform(df)
    return scored.withColumn(output_col, vector_to_array("probability")[1])
