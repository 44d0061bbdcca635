"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and encode raw documents into token ids.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its result is written as
Parquet to the session's shared directory and read back, so losing an executor recomputes at most part of one stage.
All stages except the last preserve the input columns, and every stage accepts an empty DataFrame.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mendwatch.llm.frames import read_table
from mendwatch.llm.mixing import mix_documents
from mendwatch.llm.near_duplicates import drop_near_duplicates
from mendwatch.llm.personal_data import redact_personal_data
from mendwatch.llm.pieces import encode_documents
from mendwatch.llm.quality import drop_low_quality_documents
from mendwatch.session import build_session
from mendwatch.storage import Location, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or atypical for its language."""
    return drop_low_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the default marginals. A null source or language is its own category."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids. Null or empty text produces no tokens."""
    return encode_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Stage outputs are written to `folder`, which defaults to a new scratch directory. Passing the folder of an
    interrupted run resumes after its last completed stage, so use a new folder whenever the documents change.
    """
    output_root = Location(spark, folder or new_scratch_path(spark, "pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = output_root.finished_or_new(name)
        if not stage_output.exists():
            stage(spark, docs, sf_dir).write.parquet(stage_output.path)
        docs = spark.read.parquet(stage_output.path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a job and print each stage's row count and output path."""
    parser = ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages; a stopped run resumes from it",
    )
    parser.add_argument("--master", help="by default the one given to spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run(spark, args.data, args.output)
    for name, _ in STAGES:
        path = Location(spark, args.output).finished_or_new(name).path
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
