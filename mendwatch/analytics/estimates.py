"""Approximate aggregates from bounded-size sketches, and stratified sampling for manual audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.analytics.populations import all_not_null
from mendwatch.columns import SHOP
from mendwatch.functions.codes import (
    is_not_ok,
    is_recheck,
    is_vibration,
    report_type,
    shop,
)
from mendwatch.functions.readings import build_stage_readings
from mendwatch.functions.text import normalize_text
from mendwatch.operators.dedupe import top_n_per_key
from mendwatch.sinks.lake import LakeTable
from mendwatch.sources.tables import Tables
from mendwatch.storage import new_scratch_path

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# A sketch retains at most 2 ** 14 hashes: counts are exact up to that size, with a 0.8% standard error above it.
MACHINE_SKETCH_BITS = 14

# With this many counters, a finding's count is overestimated by less than 0.00022 of the total row count.
MAX_TRACKED_FINDINGS = 10_000
# Halfway between the share that must be reported (0.001) and the share that must not (0.0005).
MIN_FREQUENT_SHARE = 0.00075
# Merge sketches in two stages so that no single task receives one from every input partition.
MERGE_GROUPS = 512

STRATUM_COLUMNS = (*SHOP, "report_type")


def estimate_peak_percentiles(checks: DataFrame) -> DataFrame:
    """Estimate peak vibration percentiles per shop and stage. Values are observed readings, never interpolated."""
    vibration_checks = checks.filter(is_vibration() & all_not_null("equipment_code"))
    peaks = vibration_checks.select(
        "comp_code", shop(), F.inline(build_stage_readings())
    ).filter(all_not_null("peak"))
    estimates = F.percentile_approx(
        "peak", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return peaks.groupBy(*SHOP, "stage").agg(
        F.count("*").alias("peaks"),
        *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
    )


def summarise_machines(checks: DataFrame) -> DataFrame:
    """Return the initial check count and a Theta sketch of the checked machines per company and month."""
    # Hash the equipment code because the sketch ignores empty strings.
    machine_sketch = F.theta_sketch_agg(
        F.xxhash64("equipment_code"), MACHINE_SKETCH_BITS
    )
    return (
        checks.filter(all_not_null("equipment_code", "start_time"))
        .groupBy(
            "comp_code",
            F.year("start_time").alias("year"),
            F.month("start_time").alias("month"),
        )
        .agg(F.count("*").alias("row_count"), machine_sketch.alias("machines"))
    )


def roll_up_machines(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate each company's distinct machines per month, per year and overall, using only the monthly sketches."""
    grouping_sets = [
        ["comp_code", "year", "month"],
        ["comp_code", "year"],
        ["comp_code"],
    ]
    return monthly_sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("row_count").alias("row_count"),
        F.theta_sketch_estimate(
            F.theta_union_agg("machines", MACHINE_SKETCH_BITS)
        ).alias("machines_estimate"),
    )


def estimate_frequent_findings(checks: DataFrame) -> DataFrame:
    """Estimate which analysis texts occur in at least 0.1% of failed rechecks, without shuffling the rare ones."""
    findings = (
        checks.filter(is_not_ok())
        .select(normalize_text("analysis").alias("finding"))
        .filter(F.col("finding") != "")
    )
    partial_sketches = (
        findings.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("total"),
            F.expr(
                f"approx_top_k_accumulate(finding, {MAX_TRACKED_FINDINGS}) as summary"
            ),
        )
    )
    # Spark cannot combine zero sketches. Unlike a global aggregate, a grouped one returns no rows for empty input.
    merged_sketch = partial_sketches.groupBy(F.lit(True).alias("everything")).agg(
        F.sum("total").alias("total"),
        F.expr(f"approx_top_k_combine(summary, {MAX_TRACKED_FINDINGS}) as summary"),
    )
    estimates = F.expr(f"approx_top_k_estimate(summary, {MAX_TRACKED_FINDINGS})")
    counts = merged_sketch.select("total", F.inline(estimates))
    frequent_findings = counts.filter(
        F.col("count") >= MIN_FREQUENT_SHARE * F.col("total")
    )
    return frequent_findings.select(
        F.col("item").alias("finding"), F.col("count").alias("rows_estimate")
    )


def draw_stratified_sample(checks: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` orders per shop and report type, uniformly and without replacement.

    Orders are ranked by a hash of the seed and their key, so the sample does not depend on row order.
    """
    rechecks = checks.filter(is_recheck() & all_not_null("equipment_code"))
    orders = rechecks.select(
        "comp_code", shop(), report_type(), "work_order_no"
    ).distinct()
    sample_hash = F.xxhash64(F.lit(seed), *STRATUM_COLUMNS, "work_order_no")
    sample = top_n_per_key(
        orders, STRATUM_COLUMNS, [sample_hash, "work_order_no"], size, "draw_no"
    )
    strata = orders.groupBy(*STRATUM_COLUMNS).agg(F.count("*").alias("stratum_orders"))
    return sample.join(strata, list(STRATUM_COLUMNS)).select(
        *STRATUM_COLUMNS, "draw_no", "work_order_no", "stratum_orders"
    )


def approx_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail vibration levels per shop, for reviewing alarm thresholds."""
    return estimate_peak_percentiles(Tables(spark, data_dir).checks)


def approx_machines_checked(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct machines checked per company by writing monthly sketches and rolling them up."""
    sketch_table = LakeTable(
        spark, sketch_dir or new_scratch_path(spark, "machine-summaries")
    )
    sketch_table.replace(summarise_machines(Tables(spark, data_dir).checks))
    return roll_up_machines(sketch_table.read())


def approx_frequent_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent findings among failed rechecks."""
    return estimate_frequent_findings(Tables(spark, data_dir).checks)


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of rechecked orders for manual audit."""
    return draw_stratified_sample(Tables(spark, data_dir).checks, size, seed)
