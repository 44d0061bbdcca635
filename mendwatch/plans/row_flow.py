"""Row counts for each step of the daily report, showing input sizes, filtering and join fan-out."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwatch.columns import CHECKPOINT_KEY, MACHINE_KEY, SHOP
from mendwatch.functions.codes import is_recheck, shop
from mendwatch.functions.times import is_effective_at
from mendwatch.operators.joins import join_lookup
from mendwatch.plans.names import checkpoint_texts, machine_texts
from mendwatch.plans.ownership import ownership_periods
from mendwatch.sources.tables import MasterData


def _sum_by_step(df: DataFrame, **weights: Column) -> DataFrame:
    totals_df = df.agg(
        *(
            F.coalesce(F.sum(weight), F.lit(0)).alias(step)
            for step, weight in weights.items()
        )
    )
    return totals_df.unpivot([], list(weights), "step", "row_count")


def _with_match_count(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], count_column: str
) -> DataFrame:
    return join_lookup(
        df,
        lookup_df.groupBy(*join_keys).agg(F.count("*").alias(count_column)),
        join_keys,
    )


def row_flow(checks_df: DataFrame, master: MasterData, run_at: datetime) -> DataFrame:
    """Return nine (step, row_count) rows, counting duplicate lookup keys as separate matches.

    Join cardinality is the product of the match counts per checkpoint, so the joined rows are never materialized.
    The counts come from aggregations because task metrics would double-count a retried stage.
    """
    active_df = (
        ownership_periods(master.departments).filter(is_effective_at(run_at)).distinct()
    )
    counts_df = checks_df.groupBy(*CHECKPOINT_KEY).agg(
        F.count("*").alias("all"), F.count_if(is_recheck()).alias("rechecks")
    )
    counts_df = _with_match_count(
        counts_df.select("*", shop()), active_df, SHOP, "periods"
    )
    counts_df = _with_match_count(
        counts_df, machine_texts(master.equipment), MACHINE_KEY, "machine_texts"
    )
    counts_df = _with_match_count(
        counts_df, checkpoint_texts(master.elements), CHECKPOINT_KEY, "checkpoint_texts"
    )

    one = F.lit(1)
    with_department = F.col("rechecks") * F.col("periods")
    with_equipment = with_department * F.coalesce("machine_texts", one)
    step_counts = [
        _sum_by_step(master.departments, departments_read=one),
        _sum_by_step(master.equipment, equipment_read=one),
        _sum_by_step(master.elements, elements_read=one),
        _sum_by_step(active_df, departments_active=one),
        _sum_by_step(
            counts_df,
            checks_read=F.col("all"),
            rechecks=F.col("rechecks"),
            with_department=with_department,
            with_equipment=with_equipment,
            with_element=with_equipment * F.coalesce("checkpoint_texts", one),
        ),
    ]
    return reduce(DataFrame.unionByName, step_counts)
