"""External source tables with their own file formats, column names and types."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mendwatch.sources.schemas import SchemaMismatchError


@dataclass(frozen=True)
class ExternalTable:
    """A table in any file format Spark supports, with the reader `options` for that format.

    `columns` maps source column names to declared names. `schema` is the source schema as DDL, which avoids a schema
    inference pass over JSON files.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the table with its source column names and types."""
        return spark.read.load(self.path, self.format, self.schema, **self.options)

    def renamed(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.toDF(*(self.columns.get(name, name) for name in raw_df.columns))

    def conformed(self, raw_df: DataFrame, target_schema: StructType) -> DataFrame:
        """Rename, select and cast the columns of a batch or streaming DataFrame to match `target_schema`.

        Under Spark's default ANSI mode, an invalid cast fails the job instead of returning null.
        """
        renamed_df = self.renamed(raw_df)
        if missing := [
            name for name in target_schema.names if name not in renamed_df.columns
        ]:
            raise SchemaMismatchError(
                f"{self.path}: no stored column stands for {', '.join(missing)}"
            )
        return renamed_df.select(
            *(F.col(column.name).cast(column.dataType) for column in target_schema)
        )
