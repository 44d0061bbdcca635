"""Clustering and nearest-neighbour search on vibration signatures (the six vibration readings of a finding)."""

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.analytics.populations import all_not_null
from mendwatch.columns import PRE_READINGS, SHOP, WORK_ORDER_KEY
from mendwatch.functions.codes import OPEN_STATUS, is_ok, is_vibration, shop
from mendwatch.models.clustering import with_clusters
from mendwatch.operators.neighbours import DEFAULT_CELL_SIZE, nearest_neighbours
from mendwatch.sources.tables import Tables
from mendwatch.storage import materialize

CLUSTER_SEEDS = (1, 2)


def cluster_patterns(checks: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each vibration finding a `pattern_no` using k-means on its six readings, normalized to sum to 1."""
    findings = checks.filter(
        is_vibration() & all_not_null(*PRE_READINGS) & (F.least(*PRE_READINGS) > 0)
    )
    signatures = materialize(
        findings.select(*WORK_ORDER_KEY, *PRE_READINGS).distinct(), "signatures"
    )
    total = reduce(add, map(F.col, PRE_READINGS))
    normalized = F.array(*(F.col(name) / total for name in PRE_READINGS))
    features = signatures.withColumn("features", array_to_vector(normalized))
    estimator = KMeans(k=num_clusters, predictionCol="pattern_no", maxIter=50)
    return with_clusters(features, estimator, CLUSTER_SEEDS).drop("features")


def suggest_repairs(checks: DataFrame, cell_size: int = DEFAULT_CELL_SIZE) -> DataFrame:
    """Match each open vibration finding to the successful repair in its shop with the nearest pre-repair readings."""
    findings = checks.filter(
        is_vibration() & all_not_null("equipment_code", *PRE_READINGS)
    ).select("*", shop())
    open_findings = findings.filter(F.col("status") == OPEN_STATUS).select(
        *SHOP, "work_order_no", *PRE_READINGS
    )
    passed_repairs = findings.filter(is_ok()).withColumnRenamed(
        "work_order_no", "match_order_no"
    )
    return nearest_neighbours(
        open_findings,
        passed_repairs,
        SHOP,
        PRE_READINGS,
        "match_order_no",
        cell_size=cell_size,
    )


def vibration_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster findings into four vibration patterns, which tend to match faults such as unbalance or a worn bearing."""
    return cluster_patterns(Tables(spark, data_dir).checks)


def similar_past_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most similar past work order for each open finding, as a reference for the planner."""
    return suggest_repairs(Tables(spark, data_dir).checks)
