"""Read the source tables. By default each is a Parquet file or folder, NAME.parquet, in one data folder."""

import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.sources.foreign import ExternalTable
from mendwatch.sources.schemas import SCHEMAS, require_columns
from mendwatch.storage import Location

DEFAULT_BATCH_BYTES = 64 * 1024**3
SOURCES_FILE = "sources.json"


class MasterData(NamedTuple):
    """Plant reference tables: shop ownership, machine names and checkpoint names."""

    departments: DataFrame
    equipment: DataFrame
    elements: DataFrame

    def of_company(self, comp_code: str) -> "MasterData":
        return MasterData(
            *(table.filter(F.col("comp_code") == comp_code) for table in self)
        )


class Tables:
    """Reader for the source tables that applies their declared schemas.

    A table's files are listed on first access, so all parts of a plan see the same snapshot. Create a new
    Tables instance to pick up files that arrived later.

    `overrides` maps tables stored outside the folder to either a Parquet path or the fields of an ExternalTable.
    A sources.json file in the folder can define the same overrides for all jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, str | Mapping] | None = None,
    ):
        self.spark = spark
        config_file = Location(spark, folder) / SOURCES_FILE
        sources = {
            **(json.loads(config_file.read_text()) if config_file.exists() else {}),
            **(overrides or {}),
        }
        if unknown := sorted(sources.keys() - SCHEMAS.keys()):
            raise ValueError(
                f"unknown source tables {', '.join(unknown)}: use {', '.join(SCHEMAS)}"
            )
        self._foreign = {
            name: ExternalTable(**spec)
            for name, spec in sources.items()
            if isinstance(spec, Mapping)
        }
        self._paths = {
            name: sources.get(name, f"{folder}/{name}.parquet") for name in SCHEMAS
        }
        self._paths |= {name: external.path for name, external in self._foreign.items()}

    def path(self, name: str) -> str:
        return self._paths[name].rstrip("/")

    def is_foreign(self, name: str) -> bool:
        return name in self._foreign

    def read(self, name: str) -> DataFrame:
        if external := self._foreign.get(name):
            return external.conformed(external.load(self.spark), SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def checks(self) -> DataFrame:
        return self.read("checks")

    @cached_property
    def changes(self) -> DataFrame:
        return self.read("check_changes")

    @cached_property
    def departments(self) -> DataFrame:
        return self.read("departments")

    @cached_property
    def equipment(self) -> DataFrame:
        return self.read("equipment")

    @cached_property
    def elements(self) -> DataFrame:
        return self.read("elements")

    @cached_property
    def requests(self) -> DataFrame:
        return self.read("report_requests")

    @cached_property
    def master(self) -> MasterData:
        return MasterData(self.departments, self.equipment, self.elements)

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema. External table columns are renamed but not cast."""
        if external := self._foreign.get(name):
            return external.renamed(external.load(self.spark))
        return self.spark.read.parquet(self.path(name))

    def verify(self, *names: str) -> None:
        """Validate stored schemas against the declared ones; a missing column would otherwise be read as null."""

        def read_for_validation(name: str) -> DataFrame:
            return (
                self.read(name) if name in self._foreign else self.read_as_stored(name)
            )

        with ThreadPoolExecutor() as pool:
            for name, df in zip(names, pool.map(read_for_validation, names)):
                require_columns(df.schema, SCHEMAS[name], name, allow_extra=True)

    def stream(self, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Read a table as a file stream, processing about `batch_bytes` per micro-batch."""
        if not Location(self.spark, self.path(name)).exists():
            raise FileNotFoundError(self.path(name))
        # The file source requires a plain path to be a folder; a glob can also match a single file.
        parent, _, basename = self.path(name).rpartition("/")
        path_glob = f"{parent}/{{{basename}}}"
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if external := self._foreign.get(name):
            raw_stream = reader.load(
                path_glob,
                external.format,
                external.load(self.spark).schema,
                **external.options,
            )
            return external.conformed(raw_stream, SCHEMAS[name])
        return reader.schema(SCHEMAS[name]).parquet(path_glob)
