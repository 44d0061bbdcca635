"""Time each machine spent in normal, alert and alarm states, based on its worst checkpoint at each point in time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.analytics.populations import all_not_null
from mendwatch.columns import CHECKPOINT_KEY, MACHINE_KEY
from mendwatch.defaults import HISTORY_END, HISTORY_START
from mendwatch.functions.codes import VERDICTS, normalize_code
from mendwatch.functions.times import timestamp_literal, to_epoch_micros
from mendwatch.operators.sequences import (
    OrderedGroups,
    max_before,
    min_after,
    sum_before,
)
from mendwatch.sources.tables import Tables
from mendwatch.storage import materialize

# States worse than normal, mapped to their index in VERDICTS.
UNHEALTHY_STATES = {"alerts": 1, "alarms": 2}


def _to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to epoch seconds in plant local time, rounding down."""
    return F.floor(to_epoch_micros(timestamp).cast("decimal(19,0)") / 1_000_000).cast(
        "long"
    )


def _get_checkpoint_states(checks: DataFrame, end: date) -> DataFrame:
    """Return the worst `state` recorded per checkpoint and `second` before `end`, along with its `day`."""
    stages = (
        F.struct(
            F.col(time_col).alias("at"),
            (
                F.array_position(F.lit(list(VERDICTS)), normalize_code(health_col)) - 1
            ).alias("state"),
        )
        for health_col, time_col in (
            ("health1", "start_time"),
            ("health2", "close_date"),
        )
    )
    observations = checks.filter(all_not_null(*CHECKPOINT_KEY)).select(
        *CHECKPOINT_KEY, F.inline(F.array(*stages))
    )
    return (
        observations.filter(
            (F.col("state") >= 0) & (F.col("at") < timestamp_literal(end))
        )
        .groupBy(
            *CHECKPOINT_KEY,
            _to_epoch_seconds(F.col("at")).alias("second"),
            F.col("at").cast("date").alias("day"),
        )
        .agg(F.max("state").alias("state"))
    )


def _build_state_intervals(verdicts: DataFrame) -> DataFrame:
    """Build each machine's `state` intervals, from one checkpoint state change (`second`) to the next (`until`).

    Each change adds a delta to the machine's running checkpoint count per unhealthy state, which avoids comparing
    checkpoints pairwise.
    """
    with_previous = OrderedGroups(verdicts, CHECKPOINT_KEY, "second").scan(
        verdicts, max_before("earlier", F.struct("second", "state"))
    )
    current_state = F.col("state")
    prev_state = F.col("earlier.state")
    deltas = (
        F.sum(
            (current_state == state).cast("int")
            - prev_state.eqNullSafe(state).cast("int")
        ).alias(name)
        for name, state in UNHEALTHY_STATES.items()
    )
    changes = (
        with_previous.filter(~prev_state.eqNullSafe(current_state))
        .groupBy(*MACHINE_KEY, "second", "day")
        .agg(*deltas)
    )
    totals = (sum_before(f"{name}_before", F.col(name)) for name in UNHEALTHY_STATES)
    with_totals = OrderedGroups(verdicts, MACHINE_KEY, "second").scan(
        changes, min_after("until", F.col("second")), *totals
    )
    active_states = (
        F.when(F.col(name) + F.zeroifnull(f"{name}_before") > 0, state)
        for name, state in UNHEALTHY_STATES.items()
    )
    return with_totals.select(
        *MACHINE_KEY,
        "second",
        "day",
        "until",
        F.greatest(F.lit(0), *active_states).alias("state"),
    )


def measure_health_time(checks: DataFrame, start: date, end: date) -> DataFrame:
    """Sum the seconds spent in each health state per machine and month over [`start`, `end`).

    Both bounds must be the first day of a month. A verdict is carried forward until the checkpoint's next one,
    regardless of the gap. A machine has no state before its first verdict.
    """
    last_second = F.coalesce("until", _to_epoch_seconds(timestamp_literal(end))) - 1
    last_day = F.date_from_unix_date(F.floor(last_second / 86_400).cast("int"))
    first_month = F.trunc(F.greatest("day", F.lit(start)), "month")
    month_offsets = F.explode(
        F.sequence(
            F.lit(0),
            F.months_between(F.trunc(last_day, "month"), first_month).cast("int"),
        )
    )

    month = F.col("health_month")
    month_start, month_end = (
        F.unix_date(day).cast("long") * 86_400
        for day in (month, F.add_months(month, 1))
    )
    overlap_seconds = F.least(last_second + 1, month_end) - F.greatest(
        "second", month_start
    )
    totals = (
        F.sum(F.when(F.col("state") == state, overlap_seconds).otherwise(0)).alias(
            f"{verdict.lower()}_seconds"
        )
        for state, verdict in enumerate(VERDICTS)
    )
    return (
        _build_state_intervals(
            materialize(_get_checkpoint_states(checks, end), "verdicts")
        )
        .filter(last_day >= F.lit(start))
        .withColumn("months_on", month_offsets)
        .withColumn("health_month", F.add_months(first_month, "months_on"))
        .groupBy(*MACHINE_KEY, "health_month")
        .agg(*totals)
    )


def machine_health_time(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Return the time each machine spent in normal, alert and alarm states per month."""
    return measure_health_time(Tables(spark, data_dir).checks, start, end)
