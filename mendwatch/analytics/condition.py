"""Current checkpoint condition and health forecasts."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendwatch.analytics.populations import get_findings, all_not_null
from mendwatch.columns import CHECKPOINT_KEY, SHOP
from mendwatch.functions.codes import VERDICTS, is_recheck, shop, normalize_code
from mendwatch.functions.times import cast_to_date
from mendwatch.operators.dedupe import first_per_key
from mendwatch.sources.tables import Tables
from mendwatch.storage import materialize

STATES = range(len(VERDICTS))


def get_latest_conditions(checks: DataFrame) -> DataFrame:
    """Return the latest recheck and the number of rechecked orders for each checkpoint."""
    rechecks = checks.filter(
        is_recheck() & all_not_null(*CHECKPOINT_KEY, "close_date")
    ).select(
        *CHECKPOINT_KEY,
        "work_order_no",
        "close_date",
        "status",
        F.col("health2").alias("present_status")
    )
    newest_first = [
        F.desc("close_date"),
        F.desc("work_order_no"),
        "status",
        F.asc_nulls_last("present_status"),
    ]
    latest_per_order = materialize(
        first_per_key(rechecks, [*CHECKPOINT_KEY, "work_order_no"], newest_first),
        "orders",
    )
    order_counts = latest_per_order.groupBy(*CHECKPOINT_KEY).agg(
        F.count("*").alias("work_orders")
    )
    return first_per_key(latest_per_order, CHECKPOINT_KEY, newest_first).join(
        order_counts, list(CHECKPOINT_KEY)
    )


def _build_shop_markov_chains(checks: DataFrame) -> DataFrame:
    """Return each shop's distribution of latest checkpoint states (`mix`) and transition matrix (`chances`)."""
    state = F.array_position(F.lit(list(VERDICTS)), normalize_code("health1")) - 1
    by_day = (
        get_findings(checks)
        .filter(state >= 0)
        .groupBy(*CHECKPOINT_KEY, cast_to_date("start_time").alias("day"))
    )
    transitions = by_day.agg(F.max(state).alias("state")).withColumn(
        "next_state",
        F.lead("state").over(Window.partitionBy(*CHECKPOINT_KEY).orderBy("day")),
    )
    current_state = F.col("state")
    next_state = F.col("next_state")

    def conditional_prob(event: Column, given: Column) -> Column:
        return F.avg(F.when(given, event.cast("double")))

    def transition_prob(src: int, dst: int) -> Column:
        return F.coalesce(
            conditional_prob(next_state == dst, given=current_state == src),
            F.lit(float(src == dst)),
        )

    return transitions.groupBy("comp_code", shop()).agg(
        F.array(
            *(
                conditional_prob(current_state == i, given=next_state.isNull())
                for i in STATES
            )
        ).alias("mix"),
        F.array(
            *(F.array(*(transition_prob(src, dst) for dst in STATES)) for src in STATES)
        ).alias("chances"),
    )


def forecast_health(checks: DataFrame, steps: int = 12) -> DataFrame:
    """Forecast each shop's verdict distribution over the next `steps` inspections using a Markov chain.

    A checkpoint's daily state is its worst verdict that day. A state with no observed transitions out is absorbing.
    """

    def append_next_distribution(acc: Column, _step: Column) -> Column:
        current = F.element_at(acc, -1)
        next_probs = (
            reduce(add, (current[src] * F.col("chances")[src][dst] for src in STATES))
            for dst in STATES
        )
        return F.concat(acc, F.array(F.array(*next_probs)))

    distributions = F.aggregate(
        F.array_repeat(F.lit(0), steps), F.array("mix"), append_next_distribution
    )
    by_step = _build_shop_markov_chains(checks).select(
        *SHOP, F.posexplode(distributions).alias("step", "mix")
    )
    shares = F.explode(F.map_from_arrays(F.lit(list(VERDICTS)), "mix")).alias(
        "health", "expected_share"
    )
    return by_step.select(*SHOP, "step", shares)


def latest_checkpoint_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current condition of each checkpoint."""
    return get_latest_conditions(Tables(spark, data_dir).checks)


def health_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each shop's share of normal, alert and alarm checkpoints over the next twelve inspections."""
    return forecast_health(Tables(spark, data_dir).checks)
