"""Exact quantiles of large groups."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendwatch.operators.joins import join_lookup


def _quantile_rank(size: Column, quantile: Fraction) -> Column:
    """Compute ceil(size * quantile) using integer arithmetic."""
    return F.call_function(
        "div",
        size * quantile.numerator + quantile.denominator - 1,
        F.lit(quantile.denominator),
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    band_bits: int = 14,
) -> DataFrame:
    """Return each group's `size` n and, for each named quantile q > 0, the value at rank ceil(q * n).

    `value_col` must hold non-null integers. A coarse histogram locates the bucket (`_band`) containing each rank, and
    only those buckets are ranked. Per group, a task sees at most the histogram or one bucket's 2 ** band_bits values.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    counts = counts.withColumn("_band", F.shiftright(value_col, band_bits))
    ranks = {
        name: _quantile_rank(F.col("size"), quantile)
        for name, quantile in quantiles.items()
    }

    group_window = Window.partitionBy(*keys)
    histogram = counts.groupBy(*keys, "_band").agg(F.sum("_count").alias("_in_band"))
    histogram = histogram.withColumns(
        {
            "size": F.sum("_in_band").over(group_window),
            "_below": F.sum("_in_band").over(group_window.orderBy("_band"))
            - F.col("_in_band"),
        }
    )
    contains_rank = reduce(
        or_,
        (
            (rank - F.col("_below")).between(1, F.col("_in_band"))
            for rank in ranks.values()
        ),
    )

    running_count = F.col("_below") + F.sum("_count").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        join_lookup(counts, histogram.filter(contains_rank), [*keys, "_band"], "inner")
        .withColumn("_reached", running_count)
        .groupBy(*keys, "size")
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
