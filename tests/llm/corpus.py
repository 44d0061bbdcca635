"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwatch.llm.quality import COMMON_WORDS

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()
# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "spans quality kept count size key order part slot shard node group digest document score word words topic "
    "n_tokens probability weight toxic _key0 _value0 _order0 _part0 _topic0 _lookup_0 a.b"
).split()


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words mixed with common words of the given language."""
    rng = random.Random(seed)
    common_words = COMMON_WORDS[lang].split()
    words = []
    for i in range(num_words):
        if rng.random() < 0.3:
            (word,) = rng.choices(
                common_words, [1 / rank for rank in range(1, len(common_words) + 1)]
            )
        else:
            word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        words.append(word.capitalize() if i % 10 == 0 else word + "." * (i % 10 == 9))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text or ""),
    }


def make_documents(texts: list[str | None]) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def create_corpus_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(3)


def write_corpus(data_dir: Path, rows: list[dict]) -> str:
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


EDGE_CASE_ROWS = [
    document(1, None),
    document(2, ""),
    document(3, " \t\r\n\x0b\x0c"),
    document(4, generate_text(80, 1), None, None) | {"n_chars": None},
    document(None, generate_text(80, 2)),
    document(None, generate_text(80, 3)),
    document(5, generate_text(80, 4)),
    document(5, generate_text(80, 4)),
    document(6, generate_text(80, 5)),
    document(6, generate_text(80, 6)),
    document(-(2**63), "﻿😀 İß\x00  数据\xa0x"),
    document(2**63 - 1, generate_text(60_000, 7)),
    dict.fromkeys(SCHEMA.names),
]
