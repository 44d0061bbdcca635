"""A Parquet table whose current data files are tracked by a versioned manifest.

    data/_write=ID/[year=2023/month=7/]part-*.parquet    immutable data files written by Spark
    manifests/v0000000002                                JSON: file list, schema and the writer's progress markers

Every change writes new data files and then commits the next manifest with a single-file rename, which is atomic for
readers even on an object store. A writer that fails before committing leaves the table unchanged. The symlink manifests
for other engines (see `file_lists`) are regenerated right after the commit. Data files are never deleted, so readers
of older snapshots are unaffected.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mendwatch.functions.literals import quoted, sql_text
from mendwatch.operators.joins import join_lookup, fits_broadcast_limit, reads_little
from mendwatch.operators.merges import select_non_null_keys, get_upsert_rows
from mendwatch.sinks.buckets import BucketSpec
from mendwatch.sinks.file_lists import WRITE_COLUMN, FileManifests, name_in_table
from mendwatch.sources.schemas import require_columns
from mendwatch.storage import Location, cached

SMALL_FILE_BYTES = 16 * 1024**2
# SQL expression for the URL-encoded name_in_table of a row's source file.
FILE_NAME = f"substring_index(_metadata.file_path, '/{WRITE_COLUMN}=', -1)"

# Progress markers that a job commits together with its data, such as the last change loaded.
Marks = Mapping[str, str | int | None]
# Validates written rows before they are published, and raises to reject them.
Audit = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Manifest:
    version: int
    schema: StructType
    partition_columns: Sequence[str] = ()
    files: Sequence[str] = ()
    marks: Marks = field(default_factory=dict)
    merge_keys: Sequence[str] = ()
    buckets: BucketSpec | None = None

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()}, indent=1)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        fields = json.loads(text)
        buckets = BucketSpec(*fields["buckets"]) if fields.get("buckets") else None
        return cls(
            **{
                **fields,
                "schema": StructType.fromJson(fields["schema"]),
                "buckets": buckets,
            }
        )


class LakeTable:
    """A versioned table in the data lake.

    New rows are rebalanced by partition before a write to avoid small files. Tables with only a few
    partitions can skip that shuffle with `gather=False`.

    A merge target should declare its `merge_keys` when it is created or replaced. Once large enough, it is bucketed
    by those keys, with one bucket per shuffle partition of the session, so later merges do not shuffle it.

    Passing a `run_id` requires every attempt with that ID to produce the same rows. If an interrupted attempt finished
    writing its files, the retry audits and publishes them instead of recomputing them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        audit: Audit | None = None,
        gather: bool = True,
        run_id: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._audit = audit
        self._gather = gather
        self._run_id = run_id
        self._data = Location(spark, folder) / "data"
        self._manifests = Location(spark, folder) / "manifests"
        self._seen_version = 0
        self.lists = FileManifests(Location(spark, folder))

    def exists(self) -> bool:
        return self._latest_version() > 0

    def manifest(self) -> Manifest:
        version = self._latest_version()
        if not version:
            raise FileNotFoundError(f"no table has been published in {self.folder}")
        return Manifest.from_json(self._manifests.version(version).read_text())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        current = self.manifest()
        return self._rows(current, current.files)

    def listed_files(self) -> list[str]:
        """Return the data files in the table-level symlink manifest used by external engines."""
        return self.lists.all_files()

    def relist(self) -> None:
        """Regenerate the symlink manifests, which are one version behind if a writer failed right after committing."""
        current = self.manifest()
        self._list(current, current)

    def create(
        self,
        schema: StructType,
        partition_columns: Sequence[str] = (),
        merge_keys: Sequence[str] = (),
    ) -> "LakeTable":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(Manifest(1, schema, partition_columns, merge_keys=merge_keys))
        return self

    def clear(self) -> None:
        """Truncate the table and reset its progress markers."""
        current = self.manifest()
        self._publish(
            replace(current, version=current.version + 1, files=[], marks={}), current
        )

    def replace(
        self,
        df: DataFrame,
        partition_columns: Sequence[str] = (),
        marks: Marks | None = None,
        merge_keys: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        empty_manifest = Manifest(
            self._latest_version(), df.schema, partition_columns, merge_keys=merge_keys
        )
        empty_manifest = self._bucketed(empty_manifest, df) or empty_manifest
        self._write(empty_manifest, self._gathered(empty_manifest, df), marks)

    def append(self, df: DataFrame, marks: Marks | None = None) -> None:
        current = self.manifest()
        self._write(
            current, self._gathered(current, self._conformed(current, df)), marks
        )

    def replace_where(
        self, condition: Column, df: DataFrame, marks: Marks | None = None
    ) -> None:
        """Overwrite the rows matching `condition` with the matching rows of `df`. Only affected files are rewritten."""
        current = self.manifest()
        new_df = self._gathered(current, self._conformed(current, df).filter(condition))
        matched_files = list(
            self._files_of(
                current, self._scan(current, current.files).filter(condition)
            )
        )
        retained_df = self._rows(current, matched_files).filter(
            ~condition.eqNullSafe(True)
        )
        self._write(current, retained_df.unionByName(new_df), marks, matched_files)

    def replace_keys(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        marks: Marks | None = None,
        within: Column | None = None,
    ) -> None:
        """Delete the rows whose key is in `keys_df` and insert `df`. Only affected files are rewritten.

        `within` is a partition predicate that limits the key lookup. `keys_df` is evaluated several times, so
        it should come from cached or persisted data. Nulls in a table's `merge_keys` never match.
        """
        self._merge(keys_df, lambda _: df, marks, within)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], marks: Marks | None = None
    ) -> None:
        """Update the existing rows that match `df` on `keys` and insert its unmatched rows; see get_upsert_rows."""
        self._conformed(self.manifest(), df)
        with cached(df):
            self._merge(
                select_non_null_keys(df, keys),
                lambda matches_df: get_upsert_rows(matches_df, df, keys),
                marks,
            )

    def compact(self) -> None:
        """Compact the small files produced by repeated appends. Larger files are not rewritten."""
        current = self.manifest()
        sizes_df = (
            self.spark.read.format("binaryFile")
            .load(current.files)
            .selectExpr("length", f"{FILE_NAME} as _file")
        )
        small_files = list(
            self._files_of(current, sizes_df.filter(F.col("length") < SMALL_FILE_BYTES))
        )
        if len(small_files) > 1:
            df = self._rows(current, small_files)
            partition_columns = map(quoted, current.partition_columns)
            compacted_df = (
                current.buckets.dealt(df)
                if current.buckets
                else df.hint("rebalance", *partition_columns)
            )
            self._write(current, compacted_df, None, small_files)

    def superseded_files(self) -> list[str]:
        """Return data files that no current manifest references, for cleanup while no job or reader uses the table."""
        referenced_files = set(
            map(name_in_table, [*self.manifest().files, *self.listed_files()])
        )
        all_files = self._data.data_files() if self._data.exists() else []
        return [
            path for path in all_files if name_in_table(path) not in referenced_files
        ]

    def _latest_version(self) -> int:
        self._seen_version = self._manifests.latest_version(self._seen_version)
        return self._seen_version

    def _merge(
        self,
        keys_df: DataFrame,
        build_replacements: Callable[[DataFrame], DataFrame],
        marks: Marks | None,
        within: Column | None = None,
    ) -> None:
        """Merge in two passes: scan the keys for matches and their files, then rewrite them, keeping unmatched rows.

        Small key sets are broadcast. Larger ones are shuffled to match the table's buckets; the table's own rows are
        shuffled only if it is not bucketed.
        """
        current = self.manifest()
        can_broadcast = fits_broadcast_limit(keys_df)
        buckets = (
            current.buckets
            if current.buckets and list(current.buckets.columns) == keys_df.columns
            else None
        )
        candidate_files = current.files
        if buckets:
            keys_df = select_non_null_keys(keys_df, keys_df.columns)
            (bucket_ids,) = keys_df.agg(F.collect_set(buckets.of_row())).first()
            candidate_files = buckets.files_in(bucket_ids, current.files)
        keys_df = F.broadcast(keys_df) if can_broadcast else keys_df

        target_df = self._scan(current, candidate_files).filter(
            F.lit(True) if within is None else within
        )
        target_keys_df = target_df.select(*map(quoted, keys_df.columns), "_file")
        with cached(
            join_lookup(target_keys_df, keys_df, keys_df.columns, "left_semi")
        ) as matches_df:
            matched_files = self._files_of(current, matches_df)
            new_df = self._conformed(
                current, build_replacements(matches_df.drop("_file"))
            )
            if buckets and matched_files and not can_broadcast:
                schema = StructType([*current.schema])
                partition_columns = [WRITE_COLUMN, *current.partition_columns]
                with buckets.read(
                    self.spark,
                    self._data.path,
                    schema.add(WRITE_COLUMN, "string"),
                    partition_columns,
                ) as df:
                    rewrite_df = df.filter(
                        f"{FILE_NAME} in ({', '.join(map(sql_text, matched_files.values()))})"
                    )
                    retained_df = rewrite_df.drop(WRITE_COLUMN).join(
                        buckets.dealt(keys_df).hint("merge"),
                        keys_df.columns,
                        "left_anti",
                    )
                    self._write(
                        current,
                        buckets.dealt(new_df).unionByName(retained_df),
                        marks,
                        list(matched_files),
                    )
                return
            retained_df = join_lookup(
                self._rows(current, list(matched_files)),
                keys_df,
                keys_df.columns,
                "left_anti",
            )
            if bucketed_manifest := self._bucketed(current, target_df, new_df):
                unaffected_df = self._rows(
                    current,
                    [path for path in current.files if path not in matched_files],
                )
                merged_df = unaffected_df.unionByName(retained_df).unionByName(new_df)
                self._write(
                    bucketed_manifest,
                    self._gathered(bucketed_manifest, merged_df),
                    marks,
                    current.files,
                )
            else:
                retained_df = (
                    retained_df
                    if can_broadcast
                    else self._gathered(current, retained_df)
                )
                self._write(
                    current,
                    retained_df.unionByName(self._gathered(current, new_df)),
                    marks,
                    list(matched_files),
                )

    def _bucketed(self, manifest: Manifest, *dfs: DataFrame) -> Manifest | None:
        """Return a bucketed manifest if the table now needs one, else None. Spark cannot bucket by partition columns."""
        keys = list(manifest.merge_keys)
        if manifest.buckets or not keys or set(keys) & set(manifest.partition_columns):
            return None
        buckets = BucketSpec(
            keys, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return (
            None if all(map(reads_little, dfs)) else replace(manifest, buckets=buckets)
        )

    def _scan(self, manifest: Manifest, paths: Sequence[str]) -> DataFrame:
        """Read the given files, adding each row's source file as `_file`."""
        reader = self.spark.read.schema(manifest.schema)
        df = (
            reader.option("basePath", self._data.path).parquet(*paths)
            if paths
            else reader.parquet()
        )
        df = df.selectExpr("*", f"{FILE_NAME} as _file")
        # limit(0) marks the relation as empty, so the optimizer can prune it and the joins that use it.
        return df if paths else df.limit(0)

    def _rows(self, manifest: Manifest, paths: Sequence[str]) -> DataFrame:
        return self._scan(manifest, paths).selectExpr(
            *map(quoted, manifest.schema.names)
        )

    def _conformed(self, manifest: Manifest, df: DataFrame) -> DataFrame:
        require_columns(df.schema, manifest.schema, self.folder)
        return df.selectExpr(*map(quoted, manifest.schema.names))

    def _gathered(self, manifest: Manifest, df: DataFrame) -> DataFrame:
        if manifest.buckets:
            return manifest.buckets.dealt(df)
        if not (manifest.partition_columns and self._gather):
            return df
        # Unlike repartition, rebalance splits skewed partitions that are too large for one task.
        return df.hint("rebalance", *map(quoted, manifest.partition_columns))

    def _files_of(self, manifest: Manifest, scanned_df: DataFrame) -> dict[str, str]:
        """Map each manifest path containing a scanned row to its `_file` value. Only file names are collected."""
        names = {
            unquote(name): name
            for (name,) in scanned_df.select("_file").distinct().collect()
        }
        return {
            path: names[name_in_table(path)]
            for path in manifest.files
            if name_in_table(path) in names
        }

    def _write(
        self,
        base: Manifest,
        df: DataFrame,
        marks: Marks | None,
        replaced_files: Sequence[str] = (),
    ) -> None:
        retained_files = sorted(set(base.files) - set(replaced_files))
        pending = replace(
            base,
            version=base.version + 1,
            files=retained_files,
            marks={**base.marks, **(marks or {})},
        )
        # A previous attempt of this run may have already written the files for the same change to this table.
        write_id = sha256(
            f"{self._run_id or uuid4()} {pending.to_json()}".encode()
        ).hexdigest()[:32]
        folder = self._data.finished_or_new(f"{WRITE_COLUMN}=w{write_id}")
        if not folder.exists():
            writer = df.write.partitionBy(*base.partition_columns)
            if base.buckets:
                base.buckets.write(df.sparkSession, writer, folder.path)
            else:
                writer.parquet(folder.path)
        new_files = folder.data_files()
        if self._audit:
            self._audit(self._rows(base, new_files))
        self._publish(replace(pending, files=retained_files + new_files), base)

    def _publish(self, manifest: Manifest, previous: Manifest | None = None) -> None:
        """Commit the manifest. Fails if a concurrent writer has committed since the table was read."""
        staging_file = self._manifests / f"_staged-{uuid4().hex}"
        staging_file.write_text(manifest.to_json())
        self._manifests.publish(staging_file, manifest.version)
        self._list(manifest, previous)

    def _list(self, manifest: Manifest, previous: Manifest | None) -> None:
        self.lists.renew(manifest.files, previous.files if previous else ())
