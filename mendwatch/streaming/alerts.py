"""Streaming alerts for machine alarm episodes and repairs with overdue rechecks."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendwatch.columns import MACHINE_KEY, WORK_ORDER_KEY
from mendwatch.defaults import RUN_AT
from mendwatch.functions.codes import PENDING_STATUS, TERMINAL_STATUSES, is_alarm
from mendwatch.functions.times import cast_to_date, timestamp_literal
from mendwatch.operators.joins import join_lookup
from mendwatch.operators.merges import key_values
from mendwatch.sources.tables import Tables
from mendwatch.storage import new_scratch_path
from mendwatch.streaming.live_table import LiveTable, due
from mendwatch.streaming.versions import seen_before, with_batch_time

EPISODE_GAP_DAYS = 7
RECHECK_DEADLINE = timedelta(days=7)

RECURRING_SCHEMA = (
    "comp_code string, equipment_code string, work_order_no string, slot bigint"
)
EPISODE_SCHEMA = (
    "comp_code string, equipment_code string, first_alarm timestamp_ntz, last_alarm timestamp_ntz,"
    " work_orders bigint, sightings bigint, quarter int"
)
ALERT_SCHEMA = "comp_code string, work_order_no string, pending_at timestamp_ntz, due_at timestamp_ntz, settled_at timestamp_ntz"


def _quarter(day: Column) -> Column:
    """Encode a date's year and quarter as an integer, e.g. 20231 for Q1 2023."""
    return F.year(day) * 10 + F.quarter(day)


def _aggregate_intervals(df: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    bounds = (
        F.min("first_alarm").alias("first_alarm"),
        F.max("last_alarm").alias("last_alarm"),
    )
    return df.groupBy(*MACHINE_KEY, *keys).agg(
        *bounds, *(expr.alias(name) for name, expr in aggregates.items())
    )


def _merge_intervals(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each machine's intervals that overlap or are at most `gap` apart, summing their `sightings`."""
    machine_window = Window.partitionBy(*MACHINE_KEY).orderBy("first_alarm")
    max_prior_end = F.max("last_alarm").over(
        machine_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "after_gap", F.col("first_alarm") - max_prior_end > F.lit(gap)
    )
    sessionized = flagged.withColumn(
        "episode", F.count_if("after_gap").over(machine_window)
    )
    return _aggregate_intervals(
        sessionized, "episode", sightings=F.sum("sightings")
    ).drop("episode")


class AlarmEpisodes(LiveTable):
    """Sessionize each machine's alarms: those at most `gap_days` apart form one episode and raise one alert.

    Time is bucketed into slots of `gap_days`, so all alarms in a slot belong to the same episode. `sightings` counts
    distinct (work order, slot) pairs. The state store identifies new pairs, and the count is additive when episodes
    extend or merge, so alarms are never reread. The few orders that span multiple slots are stored in `recurring` to
    avoid double counting. Episodes are partitioned by end quarter, and each batch prunes them by its earliest alarm.
    """

    source = "checks"

    def __init__(
        self, spark: SparkSession, folder: str, gap_days: int = EPISODE_GAP_DAYS
    ):
        super().__init__(spark, folder)
        self._gap_days = gap_days
        self.recurring = self._table("recurring", RECURRING_SCHEMA)
        self.episodes = self._table("episodes", EPISODE_SCHEMA, ["quarter"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Aggregate to one row per (work order, slot), plus a null-slot row per order that lists all its `slots`."""
        bounds = (
            F.col("start_time").alias(name) for name in ("first_alarm", "last_alarm")
        )
        slot = F.explode(F.array(self._slot("start_time"), F.lit(None))).alias("slot")
        alarms = with_batch_time(
            stream.filter(is_alarm()).select(
                *MACHINE_KEY, "work_order_no", slot, *bounds
            )
        )
        slots = F.collect_set(self._slot("first_alarm"))
        return _aggregate_intervals(
            alarms, "work_order_no", "slot", slots=slots, seen_before=seen_before()
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if marks := due(self.recurring, batch_id):
            orders = batch.filter(F.size("slots") > 1).withColumn(
                "slot", F.explode("slots")
            )
            self.recurring.append(
                orders.select(*MACHINE_KEY, "work_order_no", "slot").hint("rebalance"),
                marks,
            )
        if marks := due(self.episodes, batch_id):
            incoming = _aggregate_intervals(
                batch.filter("slot is not null"),
                "slot",
                sightings=F.count_if(~F.col("seen_before")),
            )
            (min_quarter,) = batch.agg(
                F.min(_quarter(F.date_sub(cast_to_date("first_alarm"), self._gap_days)))
            ).first()
            partition_filter = F.col("quarter") >= F.lit(min_quarter)
            machines = key_values(batch, MACHINE_KEY)
            existing = join_lookup(
                self.episodes.read().filter(partition_filter),
                machines,
                MACHINE_KEY,
                "left_semi",
            )
            intervals = incoming.unionByName(existing, allowMissingColumns=True)
            merged = self._with_orders(
                _merge_intervals(intervals, timedelta(days=self._gap_days))
            )
            self.episodes.replace_keys(machines, merged, marks, within=partition_filter)

    def read(self) -> DataFrame:
        return self.episodes.read().drop("sightings", "quarter")

    def _slot(self, timestamp_col: str) -> Column:
        return F.floor(F.unix_date(cast_to_date(timestamp_col)) / self._gap_days)

    def _with_orders(self, episodes: DataFrame) -> DataFrame:
        """Add each episode's distinct work order count (`sightings` minus duplicates) and end quarter."""
        in_episode = F.col("slot").between(
            self._slot("first_alarm"), self._slot("last_alarm")
        )
        matched = join_lookup(
            self.recurring.read(), episodes, MACHINE_KEY, "inner"
        ).filter(in_episode)
        duplicate_count = F.count_distinct("work_order_no", "slot") - F.count_distinct(
            "work_order_no"
        )
        duplicates = matched.groupBy(*MACHINE_KEY, "first_alarm").agg(
            duplicate_count.alias("repeats")
        )
        return join_lookup(episodes, duplicates, [*MACHINE_KEY, "first_alarm"]).select(
            *episodes.columns,
            (F.col("sightings") - F.zeroifnull("repeats")).alias("work_orders"),
            _quarter(cast_to_date("last_alarm")).alias("quarter"),
        )


class OverdueRechecks(LiveTable):
    """Track work orders that were reported repaired but not rechecked or cancelled within the deadline.

    The state store holds two timestamps per order. Each alert is stored with its due time and deleted if the order
    is settled by then. It becomes visible once `now` (default: the current time) reaches the due time, even if no
    further changes arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        now: datetime | None = None,
        deadline: timedelta = RECHECK_DEADLINE,
    ):
        super().__init__(spark, folder)
        self._now = now
        self._deadline = deadline
        self.alerts = self._table("alerts", ALERT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_pending = F.col("status") == PENDING_STATUS
        events = stream.filter(F.col("status").isin(PENDING_STATUS, *TERMINAL_STATUSES))
        return events.groupBy(*WORK_ORDER_KEY).agg(
            F.min(F.when(is_pending, F.col("loaded_at"))).alias("pending_at"),
            F.min(F.when(~is_pending, F.col("loaded_at"))).alias("settled_at"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        repaired = batch.filter("pending_at is not null")
        alerts = repaired.withColumn(
            "due_at", F.col("pending_at") + F.lit(self._deadline)
        ).filter("settled_at is null or settled_at > due_at")
        self.alerts.replace_keys(repaired.select(*WORK_ORDER_KEY), alerts)

    def read(self) -> DataFrame:
        return self.alerts.read().filter(
            F.col("due_at") <= timestamp_literal(self._now or datetime.now())
        )


def stream_alarm_episodes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each machine's alarm episodes, including ongoing ones. Reuse `folder` to resume from its checkpoint."""
    live_table = AlarmEpisodes(
        spark, folder or new_scratch_path(spark, "alarm-episodes")
    )
    return live_table.catch_up(Tables(spark, data_dir).stream(live_table.source))


def stream_overdue_rechecks(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
) -> DataFrame:
    """Return repairs whose recheck is overdue as of `run_at`. Reuse `folder` to resume from its checkpoint."""
    live_table = OverdueRechecks(
        spark, folder or new_scratch_path(spark, "overdue-rechecks"), run_at
    )
    return live_table.catch_up(Tables(spark, data_dir).stream(live_table.source))
