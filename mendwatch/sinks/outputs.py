"""Refresh named lake tables using the write strategy configured for each."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mendwatch.operators.merges import deduplicate_by_key
from mendwatch.sinks.lake import Audit, LakeTable, Marks
from mendwatch.storage import cached

logger = logging.getLogger(__name__)

# Refresh types, followed by merge types, as they appear in the job configuration.
REPLACE = "replace"
MERGE = "merge"
APPEND = "add_rows"
UPSERT = "add_rows_upsert"
PROCESS = "process"

# Custom merge function: takes (existing rows, new rows, output spec) and returns the full new table.
MergeRule = Callable[[DataFrame, DataFrame, "OutputSpec"], DataFrame]


@dataclass(frozen=True)
class OutputSpec:
    """Refresh configuration for one output, validated on construction before anything is written.

    In an upsert, `version_column` is used to deduplicate incoming rows by key. That column is never persisted.
    An `audit` can reject a write before it becomes visible to readers.
    """

    refresh_type: str = REPLACE
    merge_type: str | None = None
    primary_keys: Sequence[str] = ()
    partition_columns: Sequence[str] = ()
    version_column: str | None = None
    rule: MergeRule | None = None
    audit: Audit | None = None

    def __post_init__(self):
        if self.refresh_type not in (REPLACE, MERGE):
            raise ValueError(
                f"unknown refresh type {self.refresh_type!r}: use {REPLACE} or {MERGE}"
            )
        if (self.refresh_type == MERGE or self.merge_type) and self.merge_type not in (
            APPEND,
            UPSERT,
            PROCESS,
        ):
            raise ValueError(
                f"unknown merge type {self.merge_type!r}: use {APPEND}, {UPSERT} or {PROCESS}"
            )
        if self.merge_type == UPSERT and not self.primary_keys:
            raise ValueError(f"merge type {UPSERT} needs primary keys")
        if self.merge_type == PROCESS and self.rule is None:
            raise ValueError(f"merge type {PROCESS} needs a rule")


class Lake:
    """A set of output tables, each stored in a directory named after it. See LakeTable for `run_id`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        specs: Mapping[str, OutputSpec],
        run_id: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.specs = specs
        self.run_id = run_id

    def table(self, name: str) -> LakeTable:
        return LakeTable(
            self.spark,
            f"{self.folder}/{name}",
            self.specs[name].audit,
            run_id=self.run_id,
        )

    def action(self, name: str, history_load: bool) -> str:
        """Return the configured merge type or REPLACE. History loads and missing tables always use REPLACE."""
        spec = self.specs[name]
        should_merge = (
            spec.refresh_type == MERGE
            and not history_load
            and self.table(name).exists()
        )
        return spec.merge_type if should_merge else REPLACE

    def refresh(
        self, name: str, df: DataFrame, history_load: bool, marks: Marks | None = None
    ) -> str:
        """Atomically write `df` to an output table and return the action taken."""
        spec = self.specs[name]
        table = self.table(name)
        action = self.action(name, history_load)
        if action == UPSERT:
            df = deduplicate_by_key(df, spec.primary_keys, spec.version_column)
        if spec.version_column:
            df = df.drop(spec.version_column)
        logger.info("%s: %s with schema\n%s", name, action, df.schema.treeString())

        if action == REPLACE:
            table.replace(
                df,
                spec.partition_columns,
                marks,
                spec.primary_keys if spec.merge_type == UPSERT else (),
            )
        elif action == APPEND:
            table.append(df, marks)
        elif action == PROCESS:
            with cached(df):
                table.replace(
                    spec.rule(table.read(), df, spec), spec.partition_columns, marks
                )
        else:
            table.upsert(df, spec.primary_keys, marks)
        return action

    def refresh_all(
        self, outputs: Mapping[str, DataFrame], history_load: bool
    ) -> dict[str, str]:
        return {
            name: self.refresh(name, df, history_load) for name, df in outputs.items()
        }
