"""Vibration analytics: compliance with the standard, pre- and post-repair comparisons, spikes and trends.

Time series are first aggregated to one peak per checkpoint and day, so window size is bounded by the number of days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendwatch.analytics.populations import (
    get_distinct_rechecks,
    get_findings,
    all_not_null,
)
from mendwatch.columns import (
    CHECKPOINT_KEY,
    POST_READINGS,
    PRE_READINGS,
    SHOP,
    WORK_ORDER_KEY,
)
from mendwatch.defaults import RUN_DAY
from mendwatch.functions.codes import check_type, is_ok, is_vibration, shop, verdict
from mendwatch.functions.readings import STAGES, post_peak, pre_peak, vibration_band
from mendwatch.functions.text import concat_true_condition_names
from mendwatch.functions.times import cast_to_date
from mendwatch.sources.tables import Tables

BASELINE_DAYS = 5
SPIKE_FACTOR = 2
MIN_TREND_DAYS = 5
# Fitted values below this magnitude are treated as floating-point error.
NOISE_FLOOR = 1e-9


def compare_with_bands(checks: DataFrame) -> DataFrame:
    """Count vibration rechecks by company, stage, peak reading band and inspector verdict."""
    classification_cols, stage_structs = [], []
    for stage, (reading_cols, health_col) in STAGES.items():
        peak = F.greatest(*reading_cols)
        classification_cols += [
            F.when(peak.isNotNull(), vibration_band(peak)).alias(stage),
            verdict(health_col).alias(health_col),
        ]
        stage_structs.append(
            F.struct(
                F.lit(stage).alias("stage"),
                F.col(stage).alias("band"),
                F.col(health_col).alias("verdict"),
            )
        )
    return (
        get_distinct_rechecks(
            checks.filter(is_vibration()), "comp_code", *classification_cols
        )
        .select("comp_code", F.inline(F.array(*stage_structs)))
        .filter(all_not_null("band"))
        .groupBy("comp_code", "stage", "band", "verdict")
        .agg(F.count("*").alias("rechecks"))
    )


def compare_readings(checks: DataFrame) -> DataFrame:
    """Compare pre- and post-repair readings by shop, check type and position. Exclude negative readings as invalid."""
    valid_checks = checks.filter(
        all_not_null("equipment_code") & check_type().isNotNull()
    )
    rechecks = get_distinct_rechecks(
        valid_checks, "comp_code", shop(), check_type(), *PRE_READINGS, *POST_READINGS
    )
    reading_pairs = (
        F.struct(
            F.lit(joint_no).alias("joint_no"),
            F.col(pre_col).alias("before"),
            F.col(post_col).alias("after"),
        )
        for joint_no, (pre_col, post_col) in enumerate(
            zip(PRE_READINGS, POST_READINGS), start=1
        )
    )
    before, after = F.col("before"), F.col("after")
    return (
        rechecks.select(*SHOP, "check_type", F.inline(F.array(*reading_pairs)))
        .filter((before >= 0) & (after >= 0))
        .groupBy(*SHOP, "check_type", "joint_no")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(before).alias("mean_before"),
            F.avg(after).alias("mean_after"),
            F.count_if(after < before).alias("lowered"),
            F.count_if(after > before).alias("raised"),
        )
    )


def find_suspect_passes(checks: DataFrame) -> DataFrame:
    """Return OK vibration rechecks whose verdict or readings do not support a pass, with the reasons in `doubts`."""
    suspect_conditions = {
        "alarm_verdict": verdict("health2") == "ALARM",
        "alarm_reading": vibration_band(post_peak()) == "ALARM",
        "worse_than_before": post_peak() > pre_peak(),
        "no_readings": post_peak().isNull(),
    }
    ok_rechecks = checks.filter(is_ok() & is_vibration()).select(
        *WORK_ORDER_KEY,
        "equipment_code",
        "element_code",
        "close_date",
        pre_peak().alias("pre_peak"),
        post_peak().alias("post_peak"),
        concat_true_condition_names(suspect_conditions).alias("doubts"),
    )
    return ok_rechecks.filter(all_not_null("doubts")).distinct()


def compute_daily_peaks(checks: DataFrame) -> DataFrame:
    """Return the maximum pre-repair vibration per checkpoint and day, keeping only positive peaks."""
    vibration_findings = get_findings(checks).filter(is_vibration() & (pre_peak() > 0))
    return vibration_findings.groupBy(
        *CHECKPOINT_KEY, cast_to_date("start_time").alias("check_day")
    ).agg(F.max(pre_peak()).alias("peak"))


def find_spikes(checks: DataFrame) -> DataFrame:
    """Return daily peaks that exceed twice the median of the checkpoint's five previous peaks."""
    baseline_window = (
        Window.partitionBy(*CHECKPOINT_KEY)
        .orderBy("check_day")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    peaks = compute_daily_peaks(checks).withColumn(
        "recent", F.sort_array(F.collect_list("peak").over(baseline_window))
    )
    peaks_with_baseline = peaks.filter(F.size("recent") == BASELINE_DAYS).withColumn(
        "baseline", F.get("recent", BASELINE_DAYS // 2)
    )
    return peaks_with_baseline.filter(
        F.col("peak") > SPIKE_FACTOR * F.col("baseline")
    ).drop("recent")


def _apply_noise_floor(value: Column) -> Column:
    return F.when(F.abs(value) < NOISE_FLOOR, 0.0).otherwise(value)


def fit_trends(checks: DataFrame, run_day: date) -> DataFrame:
    """Fit a linear regression to each checkpoint's daily peaks. The intercept is the projected peak on `run_day`."""
    day_offset = F.datediff("check_day", F.lit(run_day))
    peaks_by_checkpoint = compute_daily_peaks(checks).groupBy(*CHECKPOINT_KEY)
    return peaks_by_checkpoint.agg(
        F.count("*").alias("check_days"),
        _apply_noise_floor(F.regr_slope("peak", day_offset)).alias("slope_per_day"),
        _apply_noise_floor(F.regr_intercept("peak", day_offset)).alias(
            "projected_peak"
        ),
    ).filter(F.col("check_days") >= MIN_TREND_DAYS)


def vibration_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit inspector verdicts against the vibration standard shown in the export."""
    return compare_with_bands(Tables(spark, data_dir).checks)


def reading_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how repairs change the readings at each of the six measurement positions."""
    return compare_readings(Tables(spark, data_dir).checks)


def doubtful_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the OK report that need inspector review."""
    return find_suspect_passes(Tables(spark, data_dir).checks)


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes relative to each checkpoint's rolling baseline, which a fixed threshold would miss."""
    return find_spikes(Tables(spark, data_dir).checks)


def vibration_trend(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Estimate each checkpoint's vibration trend to detect gradual wear."""
    return fit_trends(Tables(spark, data_dir).checks, run_day)
