"""Test sharding against a plain sort: shards are contiguous in key order, balanced by bytes, and have no gaps in slot numbers."""

import random
from collections import Counter, defaultdict
from contextlib import redirect_stdout
from io import StringIO
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from mendwatch.llm.sharding import (
    DEFAULT_TOLERANCE,
    shard_by_bytes,
    shard_documents,
    shard_listing,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, read_rows
from tests.plant import create_df


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def assert_balanced_shards(rows, num_shards: int) -> None:
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    mean_size = sizes.total() / num_shards
    assert set(sizes) <= set(range(num_shards))
    assert max(abs(sizes[shard] - mean_size) for shard in range(num_shards)) <= max(
        DEFAULT_TOLERANCE * mean_size, *(row.size for row in rows)
    )


@pytest.mark.parametrize("part_bytes", [2**30, 20_000])
def test_shards_stay_ordered_and_balanced_with_skewed_keys(
    spark, as_if_huge, part_bytes
):
    rng = random.Random(1)
    keys = [
        7 if i % 3 == 0 else rng.choice([-1, 1]) * 2 ** rng.randrange(63) + i
        for i in range(12_000)
    ]
    rows = [
        (key, tiebreaker, rng.randrange(100)) for tiebreaker, key in enumerate(keys)
    ]
    df = create_df(spark, "key long, tie long, size long", rows)
    sharded_df = shard_by_bytes(
        df, 7, F.col("size"), F.col("key"), F.col("tie"), part_bytes=part_bytes
    )
    with redirect_stdout(StringIO()) as plan:
        sharded_df.explain()
    results = sharded_df.collect()
    assert plan.getvalue().count("Exchange") == 1 and len(results) == len(keys)
    assert sorted(results) == sorted(results, key=lambda row: (row.shard, row.slot))
    assert_contiguous_slots(results)
    assert_balanced_shards(results, 7)


def test_listing_matches_written_shards_on_sample_data(spark, sample_dir, tmp_path):
    listing = shard_listing(spark, sample_dir).collect()
    texts = {row["doc_id"]: row["text"].encode() for row in read_rows(sample_dir)}
    expected = [(doc_id, len(text) + 16, crc32(text)) for doc_id, text in texts.items()]
    assert sorted(row[:3] for row in listing) == sorted(expected)
    assert_contiguous_slots(listing)
    assert_balanced_shards(listing, 40)

    write_shards(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "shard", "slot"
    )
    assert sorted(written_df.collect()) == sorted(
        (row.doc_id, row.shard, row.slot) for row in listing
    )


def test_assigns_slot_to_every_edge_case_row(odd_docs):
    sharded_df = shard_documents(odd_docs)
    results = sharded_df.collect()
    assert sharded_df.columns == odd_docs.columns
    assert Counter(row[:2] for row in results) == Counter(
        (row["doc_id"], row["text"]) for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.shard < 40 for row in results)
    assert_contiguous_slots(results)


def test_handles_empty_input(no_docs):
    assert shard_documents(no_docs).collect() == []
