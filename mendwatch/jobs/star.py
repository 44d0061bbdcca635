"""Star schema for dashboards: one fact row per recheck and a checkpoint dimension with stable surrogate keys.

The daily report fans out each recheck by owner and name, which inflates sums. The fact table is safe to aggregate.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mendwatch.columns import CHECKPOINT_KEY
from mendwatch.functions.codes import is_not_ok, is_recheck
from mendwatch.operators.joins import join_lookup
from mendwatch.operators.numbering import number_rows
from mendwatch.operators.salting import join_distinct
from mendwatch.plans.changes import current_checks
from mendwatch.plans.names import sole_name, with_names
from mendwatch.sinks.lake import LakeTable
from mendwatch.sinks.warehouse import trial_schema, truncate_load
from mendwatch.sources.schemas import CHECKS
from mendwatch.sources.tables import MasterData, Tables
from mendwatch.storage import materialize, new_scratch_path

SURROGATE_KEY = "checkpoint_key"
KEYS_SCHEMA = StructType(
    [StructField(SURROGATE_KEY, LongType()), *(CHECKS[name] for name in CHECKPOINT_KEY)]
)


class RecheckStarSchema:
    """The checkpoint dimension and recheck fact tables in a warehouse `schema`.

    Surrogate keys are assigned in an append-only lake table in `folder` with atomic commits, so an interrupted
    or retried load cannot lose a key or reassign it to another checkpoint.
    """

    def __init__(self, spark: SparkSession, schema: str, folder: str):
        self.spark = spark
        self.dimension = f"{schema}.checkpoints"
        self.facts = f"{schema}.rechecks"
        self._keys = LakeTable(spark, folder).create(KEYS_SCHEMA)

    def load(self, checks: DataFrame, master: MasterData) -> None:
        """Add new checkpoints and refresh all names before overwriting the fact table with deduplicated rechecks."""
        rechecks = checks.filter(is_recheck())
        existing_keys = self._keys.read()
        new_checkpoints = join_lookup(
            rechecks.select(*CHECKPOINT_KEY).distinct(),
            existing_keys,
            CHECKPOINT_KEY,
            "left_anti",
        )
        self._keys.append(
            number_rows(new_checkpoints, CHECKPOINT_KEY, SURROGATE_KEY).withColumn(
                SURROGATE_KEY, F.col(SURROGATE_KEY) + existing_keys.count()
            )
        )

        key_lookup = self._keys.read()
        truncate_load(with_names(key_lookup, master, sole_name), self.dimension)
        truncate_load(
            join_distinct(rechecks, key_lookup, CHECKPOINT_KEY, "work_order_no").drop(
                *CHECKPOINT_KEY
            ),
            self.facts,
        )

    def rechecks_per_checkpoint(self) -> DataFrame:
        """Return every checkpoint in the dimension with its total and not-OK recheck counts."""
        grouped_facts = self.spark.table(self.facts).groupBy(SURROGATE_KEY)
        counts = grouped_facts.agg(
            F.count("*").alias("rechecks"), F.count_if(is_not_ok()).alias("not_ok")
        )
        dimension_df = self.spark.table(self.dimension).select(
            SURROGATE_KEY, *CHECKPOINT_KEY, "equipment_name", "element_name"
        )
        return dimension_df.join(counts, SURROGATE_KEY, "left").fillna(
            0, ["rechecks", "not_ok"]
        )


def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recheck counts per checkpoint after loading history and after reloading with the change feed applied."""
    tables, snapshots = Tables(spark, data_dir), []
    tables.verify("checks", "check_changes", "equipment", "elements")
    with trial_schema(spark) as schema:
        star = RecheckStarSchema(
            spark, schema, new_scratch_path(spark, "checkpoint-keys")
        )
        for load_no, checks in enumerate(
            [tables.checks, current_checks(tables.checks, tables.changes)], 1
        ):
            star.load(checks, tables.master)
            counts = star.rechecks_per_checkpoint().select(
                F.lit(load_no).alias("load_no"), "*"
            )
            snapshots.append(materialize(counts, "members"))
    return reduce(DataFrame.unionByName, snapshots)
