"""Sample a corpus to target token shares by source, language and topic, using only built-in Spark functions.

Token counts are aggregated per cell, a combination of one value from each dimension. Iterative proportional fitting
(raking) adjusts the cell weights until every marginal matches its target, and each document is then sampled with its
cell's calibrated probability.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from mendwatch.functions.literals import quoted
from mendwatch.llm.expressions import find_all, let, split_words
from mendwatch.llm.frames import (
    look_up,
    read_table,
    generate_unique_column_name,
    text_or_empty,
)
from mendwatch.operators.joins import broadcast_if_small, join_lookup, prepare_lookup
from mendwatch.storage import materialize

# Raking has converged when a pass reallocates less than this fraction of the sample's tokens between cells.
TOLERANCE = 1e-4
SWEEPS_PER_PASS = 5
MAX_PASSES = 12
# Cap the weights, which would otherwise grow without bound for a value that cannot meet its quota.
MAX_WEIGHT = 1e100
# Up to this many cells are raked in a single partition to avoid shuffles. Larger inputs are raked in parallel.
CELLS_PER_TASK = 100_000
NUM_TOPICS = 8


@dataclass(frozen=True)
class MarginalTarget:
    """The target marginal distribution for one dimension.

    Values listed in `shares` get that share of the tokens. All other values, including null, split the remainder in
    proportion to their token counts raised to `exponent`: 1 preserves their proportions, 0 makes them uniform. Shares
    are normalised to sum to 1 over the values present in the data.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self):
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares must not be negative, nor add up to more than 1")


# Default mix: 50% English, with small sources, languages and topics upweighted relative to large ones.
SOURCE_TARGET = MarginalTarget(exponent=0.5)
LANGUAGE_TARGET = MarginalTarget({"en": 0.5}, exponent=0.7)
TOPIC_TARGET = MarginalTarget(exponent=0.7)
SAMPLE_FRACTION = 0.5


def _compute_token_quotas(
    cells: DataFrame, axis: str, target: MarginalTarget, fraction: float
) -> DataFrame:
    """Return the target number of sampled tokens for each value of `axis`."""
    fixed_share = F.lit(None).cast("double")
    for value, share in target.shares.items():
        fixed_share = F.when(F.col(axis) == str(value), float(share)).otherwise(
            fixed_share
        )
    weight = F.when(fixed_share.isNull(), F.pow("tokens", target.exponent))
    marginal_df = (
        cells.groupBy(axis).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    )
    total_tokens, total_fixed_share, total_weight = marginal_df.agg(
        *(F.zeroifnull(F.sum(x)) for x in ("tokens", fixed_share, weight))
    ).first()
    remaining_share = max(0.0, 1 - sum(target.shares.values())) if total_weight else 0.0
    share = F.coalesce(
        fixed_share, weight * (remaining_share / (total_weight or 1))
    ) / ((total_fixed_share + remaining_share) or 1)
    return marginal_df.select(
        axis, (share * fraction * total_tokens).alias(f"{axis}_quota")
    )


def _run_raking_pass(
    cells: DataFrame, axes: Sequence[str], cell_count: int
) -> DataFrame:
    """Run one raking pass of several sweeps, each scaling the weights to the quotas of every axis in turn."""
    single_partition = cell_count <= CELLS_PER_TASK
    expected_tokens = F.expr("sum(least(weight, 1) * tokens)")
    cells = cells.coalesce(1) if single_partition else cells
    for _ in range(SWEEPS_PER_PASS):
        for axis in axes:
            if single_partition:
                cells = cells.withColumn(
                    "reached", expected_tokens.over(Window.partitionBy(axis))
                )
            else:
                cells = join_lookup(
                    cells,
                    cells.groupBy(axis).agg(expected_tokens.alias("reached")),
                    [axis],
                )
            scaled_weight = F.expr(
                f"weight * coalesce(try_divide({axis}_quota, reached), 1)"
            )
            cells = cells.withColumn(
                "weight", F.least(scaled_weight, F.lit(MAX_WEIGHT))
            ).drop("reached")
        cells = cells if single_partition else materialize(cells, "cells")
    return cells


def rake(
    cells: DataFrame, targets: Mapping[str, MarginalTarget], fraction: float
) -> DataFrame:
    """Compute a sampling `probability` per cell so that all marginals match their targets.

    `cells` holds the target columns and `tokens`. Each weight is a product of one factor per dimension, and the
    probability is that weight capped at 1, so a value with fewer tokens than its quota is sampled in full. If the
    targets cannot all be met, the last dimension gets the closest fit.
    """
    cells = materialize(cells, "cells")
    cell_count, quotas = cells.count(), cells
    for axis, target in targets.items():
        quotas = join_lookup(
            quotas,
            broadcast_if_small(
                _compute_token_quotas(cells, axis, target, fraction), cell_count
            ),
            [axis],
        )
    initial_weight = F.lit(float(fraction))
    cells = materialize(
        quotas.withColumns({"weight": initial_weight, "probability": initial_weight}),
        "cells",
    )

    relative_change = "zeroifnull(try_divide(sum(tokens * abs(least(weight, 1) - probability)), sum(tokens * probability)))"
    for _ in range(MAX_PASSES):
        observation = Observation()
        raked_df = _run_raking_pass(cells, list(targets), cell_count).observe(
            observation, F.expr(relative_change).alias("moved")
        )
        cells = materialize(
            raked_df.withColumn("probability", F.least("weight", F.lit(1.0))), "cells"
        )
        if not cell_count or observation.get["moved"] <= TOLERANCE:
            break
    else:
        logging.getLogger(__name__).warning(
            "the targets conflict: weights still move after %d passes", MAX_PASSES
        )
    return cells.select(*targets, "tokens", "probability")


def _assign_sampling_probabilities(
    df: DataFrame,
    targets: Mapping[str, MarginalTarget],
    tokens_col: str,
    fraction: float,
    seed: int,
) -> tuple[DataFrame, str, Column]:
    """Return `df` with a sampling probability column, that column's name, and a predicate for the sampled rows."""
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    axes = {f"axis{index}": target for index, target in enumerate(targets.values())}
    cell_keys = [
        F.col(quoted(name)).cast("string").alias(axis)
        for name, axis in zip(targets, axes)
    ]
    token_counts = df.select(
        *cell_keys, F.greatest(quoted(tokens_col), F.lit(0)).alias("tokens")
    )
    cells = rake(
        token_counts.groupBy(*axes).agg(F.sum("tokens").alias("tokens")), axes, fraction
    )
    joined_df, probability_col = look_up(
        df,
        F.struct(*cell_keys),
        prepare_lookup(cells.select(F.struct(*axes), "probability")),
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 11)
        / 2**53
    )
    return joined_df, probability_col, uniform_hash < F.col(probability_col)


def calibrate_sample(
    df: DataFrame,
    targets: Mapping[str, MarginalTarget],
    tokens_col: str = "n_tokens",
    fraction: float = SAMPLE_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Add `probability` and `sampled` columns for a sample containing `fraction` of the tokens in `tokens_col`.

    `targets` maps column names to their target marginals. Null is treated as its own category, and null or negative
    token counts are treated as zero. The random draw depends only on `doc_id` and `seed`, so it is the same across task
    retries and for rows with the same id, including null. Empty input gives empty output. Only the cells are shuffled.
    """
    joined_df, probability_col, is_sampled = _assign_sampling_probabilities(
        df, targets, tokens_col, fraction, seed
    )
    return joined_df.withColumns(
        {"probability": F.col(probability_col), "sampled": is_sampled}
    ).drop(probability_col)


def count_tokens(text: Column) -> Column:
    """Approximate the token count by counting words, which needs no tokenizer."""
    return F.size(split_words(text)).cast("long")


def infer_keyword_topic(text: Column, num_topics: int = NUM_TOPICS) -> Column:
    """Hash an unlabelled text's most frequent word of seven or more letters to a topic id, or null if it has none."""

    def most_frequent_hash(hashes: Column) -> Column:
        def longest_run_hash(run_ends: Column) -> Column:
            def build_run(end: Column, index: Column) -> Column:
                return F.struct(
                    (end - F.ifnull(F.get(run_ends, index - 1), F.lit(-1))).alias("n"),
                    hashes[end].alias("hash"),
                )

            return F.array_max(F.transform(run_ends, build_run))["hash"]

        run_end_markers = F.transform(
            hashes,
            lambda word_hash, i: F.when(~word_hash.eqNullSafe(F.get(hashes, i + 1)), i),
        )
        return let(F.array_compact(run_end_markers), longest_run_hash)

    keyword_hashes = F.transform(
        find_all(F.lower(text), r"\p{L}{7,}"), lambda word: F.xxhash64(word)
    )
    return F.pmod(
        let(F.sort_array(keyword_hashes), most_frequent_hash), F.lit(num_topics)
    ).cast("int")


def mix_documents(
    docs: DataFrame,
    source: MarginalTarget = SOURCE_TARGET,
    language: MarginalTarget = LANGUAGE_TARGET,
    topic: MarginalTarget = TOPIC_TARGET,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Return the documents that `calibrate_sample` selects by `source`, `lang` and keyword topic, columns unchanged.

    Null or empty text has no tokens and no topic. Long texts are not truncated.
    """
    topic_col = generate_unique_column_name(docs, "topic")
    tokens_col = generate_unique_column_name(docs, "tokens")
    features_df = docs.withColumns(
        {
            topic_col: infer_keyword_topic(text_or_empty()),
            tokens_col: count_tokens(text_or_empty()),
        }
    )
    targets = {topic_col: topic, "lang": language, "source": source}
    joined_df, probability_col, is_sampled = _assign_sampling_probabilities(
        features_df, targets, tokens_col, fraction, seed
    )
    return joined_df.filter(is_sampled).drop(topic_col, tokens_col, probability_col)


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cell, token count, calibrated probability and `sampled` flag under the default mix."""
    features_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        infer_keyword_topic(text_or_empty()).alias("topic"),
        count_tokens(text_or_empty()).alias("n_tokens"),
    )
    targets = {"topic": TOPIC_TARGET, "lang": LANGUAGE_TARGET, "source": SOURCE_TARGET}
    return calibrate_sample(materialize(features_df, "described"), targets)
