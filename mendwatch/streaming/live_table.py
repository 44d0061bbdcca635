"""Base class and helpers for live tables.

Corrections can arrive years late and must still be applied, so no watermark is used to drop late data. Spark's state
store tracks which keys have been seen and where they are stored, so each batch reads only the affected partitions.
Spark replays an interrupted batch on restart, so every `apply` must be idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mendwatch.sinks.lake import LakeTable, Marks
from mendwatch.storage import cached

BATCHES_PER_COMPACTION = 50
LAST_BATCH = "last_batch"


def due(table: LakeTable, batch_id: int) -> Marks | None:
    """Return the progress marks to commit with a batch, or None if the table committed it before a restart."""
    if table.manifest().marks.get(LAST_BATCH) != batch_id:
        return {LAST_BATCH: batch_id}
    table.relist()
    return None


class LiveTable(ABC):
    """A streaming query whose checkpoint and output tables share a folder. They must only be reset together."""

    source = "check_changes"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[LakeTable] = []

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply filters, projections and aggregations to the stream. Pushdown to the scan only works from here.

        After an aggregation, each micro-batch contains only the updated rows.
        """
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one cached micro-batch of prepared rows to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the latest published version of the table."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at the interval `every` (e.g. "5 minutes") or only once if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self.start(stream).awaitTermination()
        return self.read()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Force evaluation: the state store commits only if the whole batch is read, which a replay would skip.
            batch.count()
            self.apply(batch, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in self._tables:
                table.compact()

    def _table(
        self,
        name: str,
        schema: StructType | str,
        partition_columns: Sequence[str] = (),
        merge_keys: Sequence[str] = (),
    ) -> LakeTable:
        """Open or create a table in this folder and register it for periodic compaction."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table = LakeTable(self.spark, f"{self.folder}/{name}").create(
            struct_type, partition_columns, merge_keys
        )
        self._tables.append(table)
        return table
