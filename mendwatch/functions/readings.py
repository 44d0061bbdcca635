"""Column expressions over the six readings of a check."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mendwatch.columns import POST_READINGS, PRE_READINGS

# Reading columns and verdict column for each work order stage.
STAGES = {"pre": (PRE_READINGS, "health1"), "post": (POST_READINGS, "health2")}


def pre_peak() -> Column:
    """Return the maximum pre-repair reading, or null if none was taken."""
    return F.greatest(*PRE_READINGS)


def post_peak() -> Column:
    """Return the maximum recheck reading, or null if none was taken."""
    return F.greatest(*POST_READINGS)


def build_stage_readings() -> Column:
    """Build an array of (stage, peak, health) structs, one for the initial check and one for the recheck."""
    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.greatest(*readings).alias("peak"),
            F.col(health).alias("health"),
        )
        for stage, (readings, health) in STAGES.items()
    ]
    return F.array(*stages)


def vibration_band(peak: Column) -> Column:
    """Classify a reading in mm/s using the export banner's thresholds. Values outside every band are UNBANDED."""
    return (
        F.when(peak.between(0, 4.4), "NORMAL")
        .when(peak.between(4.5, 11.1), "ALERT")
        .when(peak > 11.2, "ALARM")
        .otherwise("UNBANDED")
    )
