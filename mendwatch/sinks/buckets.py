"""Native Spark bucketing for files that are not registered in a catalog.

Spark only supports bucketing for catalog tables, so the directory is registered as an external table for a single
read or write. The table is then dropped, which leaves its files intact.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mendwatch.functions.literals import quoted, sql_text


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.mendwatch_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")


class BucketSpec(NamedTuple):
    """A layout that hashes rows on `columns` into `count` buckets. Each file belongs to a single bucket."""

    columns: Sequence[str]
    count: int

    def of_row(self) -> Column:
        return F.pmod(F.hash(*map(quoted, self.columns)), F.lit(self.count))

    def files_in(self, bucket_ids: Iterable[int], paths: Sequence[str]) -> list[str]:
        """Return the paths in the given buckets, using the bucket ID that Spark appends to each file name."""
        selected_ids = set(bucket_ids)
        return [
            path
            for path in paths
            if int(path.rpartition("_")[2].partition(".")[0]) in selected_ids
        ]

    def dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.count, *map(quoted, self.columns))

    def write(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        with _temporary_table_name(spark) as table_name:
            writer.bucketBy(self.count, *self.columns).saveAsTable(
                table_name, "parquet", path=path
            )

    @contextmanager
    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_columns: Sequence[str],
    ) -> Iterator[DataFrame]:
        """Read a partitioned directory as a bucketed table, so joins on the bucket columns do not shuffle it."""
        partition_sql, bucket_sql = (
            ", ".join(map(quoted, names)) for names in (partition_columns, self.columns)
        )
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"create table {table_name} ({schema.toNullable().toDDL()}) using parquet partitioned by ({partition_sql})"
                f" clustered by ({bucket_sql}) into {self.count} buckets location {sql_text(path)}"
            )
            spark.catalog.recoverPartitions(table_name)
            yield spark.table(table_name)
