"""Per-user exports on shared storage.

An export can be too large for a single task, so it is written as a directory: recheck_ok_USER.xls/VERSION/part-*.txt.
Concatenating the latest version's part files in name order gives the full document. A new export supersedes the
previous one by publishing the next version, so a failed run leaves the user's existing export intact.
"""

from hashlib import sha256
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendwatch.functions.text import TAB
from mendwatch.operators.joins import MAX_BROADCAST_ROWS
from mendwatch.plans.export_layout import HEADER, HEADING_LINES
from mendwatch.storage import Location, checkpoint_rows

EXPORT_PREFIX = "recheck_ok_"
EXPORT_SUFFIX = ".xls"
# File names are limited to 255 bytes, and one percent-encoded character can take up to 12.
MAX_NAME_LENGTH = 200


def _to_safe_filename(user_name: str) -> str:
    """Percent-encode a user name to prevent path traversal. Long names are truncated and suffixed with a hash."""
    escaped = quote(user_name, safe="")
    if len(escaped) <= MAX_NAME_LENGTH:
        return escaped
    return f"{escaped[:MAX_NAME_LENGTH].rsplit('%', 1)[0]}@{sha256(user_name.encode()).hexdigest()[:32]}"


def _number_lines(
    headings_df: DataFrame, records_df: DataFrame, export_count: int
) -> DataFrame:
    """Return (request_id, sno, line_text), numbering each export sequentially across partitions. The heading is 0.

    Lines are checkpointed and numbered within their partitions. Only the counts per export and partition are shuffled.
    """
    lines_df = headings_df.select(
        "request_id", F.lit(False).alias("is_record"), "line_text"
    ).unionByName(
        records_df.select("request_id", F.lit(True).alias("is_record"), "line_text")
    )
    lines_df = checkpoint_rows(
        lines_df.sortWithinPartitions("request_id", "is_record").select(
            "request_id",
            "line_text",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("id"),
        )
    )
    preceding_partitions = (
        Window.partitionBy("request_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(F.sum(F.count("*")).over(preceding_partitions)) - F.min("id")
    offsets_df = lines_df.groupBy("request_id", "part").agg(offset.alias("shift"))
    if export_count * lines_df.rdd.getNumPartitions() <= MAX_BROADCAST_ROWS:
        lines_df = lines_df.join(F.broadcast(offsets_df), ["request_id", "part"])
    else:
        lines_df = lines_df.join(offsets_df, ["request_id", "part"]).repartitionByRange(
            "request_id", "id"
        )
    return lines_df.select(
        "request_id", (F.col("id") + F.col("shift")).alias("sno"), "line_text"
    )


class ExportFolder:
    """A directory containing one export per user."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._root = Location(spark, folder)

    def location(self, user_name: str) -> Location:
        return (
            self._root / f"{EXPORT_PREFIX}{_to_safe_filename(user_name)}{EXPORT_SUFFIX}"
        )

    def write(self, headings_df: DataFrame, records_df: DataFrame) -> DataFrame:
        """Write all exports in one job and return their records as (request_id, sno, line_text).

        `headings_df` has one (request_id, user_name, line_text) row per export, and `records_df` has
        (request_id, line_text) rows. The input order of the records is preserved.
        """
        exports = headings_df.select("request_id", "user_name").collect()
        lines_df = _number_lines(headings_df, records_df, len(exports))
        text = F.concat_ws(
            TAB, F.when(F.col("sno") > 0, F.col("sno").cast("string")), "line_text"
        )

        staging_dir = self._root / "_staged" / uuid4().hex
        sorted_df = lines_df.sortWithinPartitions("request_id", "sno").select(
            "request_id", text.alias("value")
        )
        sorted_df.write.partitionBy("request_id").text(staging_dir.path)
        for request_id, user_name in exports:
            export_dir = self.location(user_name)
            export_dir.publish(
                staging_dir / f"request_id={request_id}",
                export_dir.latest_version() + 1,
            )
        return lines_df.filter("sno > 0")

    def parts(self, user_name: str) -> list[str]:
        """Return the part files of the user's latest export, in read order."""
        export_dir = self.location(user_name)
        version = export_dir.latest_version()
        if not version:
            raise FileNotFoundError(
                f"no export has been published in {export_dir.path}"
            )
        return sorted(export_dir.version(version).data_files(), key=len)

    def read_lines(self, user_name: str) -> DataFrame:
        return read_export_lines(self.spark, self.parts(user_name))


def read_export_lines(spark: SparkSession, parts: list[str]) -> DataFrame:
    """Read an export's physical lines from one or more part files as (raw_line, is_heading).

    A parallel read has no line numbers, so the banner and header are identified by content. A file without them
    is rejected, because its first records would be mistaken for heading lines.
    """
    heading_lines = [line for (line,) in spark.read.text(parts[0]).take(HEADING_LINES)]
    if heading_lines[HEADING_LINES - 1 :] != [TAB.join(HEADER)]:
        raise ValueError(
            f"line {HEADING_LINES} of {parts[0]} is not the header of an export"
        )
    lines_df = spark.read.text(parts).withColumnRenamed("value", "raw_line")
    return lines_df.withColumn("is_heading", F.col("raw_line").isin(heading_lines))
