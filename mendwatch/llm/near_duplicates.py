"""Group near-duplicate documents by the similarity of their word shingle sets, and keep one document per group.

1. Sketch every text in one pass. All documents with identical shingle sets collapse into a single node.
2. Split the registers into LSH bands and bucket nodes by band. Oversized buckets are regrouped by prefix filtering.
3. Prune most pairs in each bucket by the joint likelihood of their sketches. The rest link nodes into neighbourhoods.
4. Gather each neighbourhood's full shingle sets once, and verify its links by exact Jaccard similarity.

Bucket and neighbourhood sizes are not capped. There are no false positives. The false negative rate is about 1 in
400,000 for a pair exactly at the threshold, and 1 in 200 million at a similarity of 0.8.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from mendwatch.llm.batches import slice_text_batches
from mendwatch.llm.frames import (
    look_up,
    read_table,
    row_identity,
    generate_unique_column_name,
    text_or_empty,
)
from mendwatch.llm.linking import PairPredicate, linked_components
from mendwatch.llm.setsketch import (
    REGISTER_DTYPE,
    JointEstimate,
    build_shingle_sets,
    compute_sketches,
)
from mendwatch.operators.joins import broadcast_if_small, join_lookup
from mendwatch.storage import materialize


@dataclass(frozen=True)
class MatchingConfig:
    """Similarity threshold and candidate search settings for near-duplicate matching.

    Texts are linked if their sets of `width`-word shingles have a Jaccard similarity of at least `percent`. The default
    bands are tuned for 75 percent; a lower threshold needs narrower ones. A block holds about `block_nodes` nodes or
    `block_shingles` shingles, which bounds memory per task without affecting the results.
    """

    width: int = 5
    percent: int = 75
    bands: int = 48
    band_registers: int = 5
    block_nodes: int = 1024
    block_shingles: int = 2**21

    def likely(self, batch: pa.RecordBatch) -> PairPredicate:
        """Return a predicate that checks whether node pairs could match, given their set sizes and sketch registers."""
        sizes = batch["n_shingles"].to_numpy()
        registers = np.frombuffer(
            b"".join(batch["registers"].to_pylist()), REGISTER_DTYPE
        ).reshape(batch.num_rows, -1)

        def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = 100 * np.minimum(
                sizes[left], sizes[right]
            ) >= self.percent * np.maximum(sizes[left], sizes[right])
            left, right = left[mask], right[mask]
            estimate = JointEstimate(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            mask[mask] = estimate.may_reach(self.percent / 100)
            return mask

        return predicate

    def confirmed(self, batch: pa.RecordBatch) -> PairPredicate:
        """Return a predicate that verifies node pairs by the exact Jaccard similarity of their shingle sets."""
        is_candidate = self.likely(batch)
        shingle_sets = [shingles.values.to_numpy() for shingles in batch["shingles"]]

        def meets_threshold(left_index: int, right_index: int) -> bool:
            merged = np.sort(
                np.concatenate([shingle_sets[left_index], shingle_sets[right_index]])
            )
            intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
            return 100 * intersection_size >= self.percent * (
                len(merged) - intersection_size
            )

        def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = is_candidate(left, right)
            mask[mask] = list(
                map(meets_threshold, left[mask].tolist(), right[mask].tolist())
            )
            return mask

        return predicate


def _compute_sketches(texts: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Compute the size, 128-bit digest and sketch registers of each document's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], matching.width)
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                    "registers": [
                        row.tobytes()
                        for row in compute_sketches(
                            shingle_sets, matching.bands * matching.band_registers
                        )
                    ],
                }
            )

    document_type = texts.schema["document"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches,
        f"document {document_type}, n_shingles long, digest binary, registers binary",
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct non-empty shingle set, represented by its document with the smallest id."""
    representative = F.min(
        F.struct(
            F.isnull("document.doc_id").alias("nameless"),
            "document",
            "n_shingles",
            "registers",
        )
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(representative.alias("first"))
    )
    return distinct_sets.select(
        F.monotonically_increasing_id().alias("node"), "digest", "first.*"
    ).drop("nameless")


def _compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Recompute `shingles` for the given materialized nodes, skipping all other texts."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in build_shingle_sets(batch["text"], matching.width)
            ]
            yield pa.record_batch({"node": batch["node"], "shingles": shingle_sets})

    node_lookup = broadcast_if_small(nodes.select("document", "node"), nodes.count())
    node_texts = join_lookup(texts, node_lookup, ["document"], "inner").select(
        "node", "text"
    )
    return node_texts.mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    ).dropDuplicates(["node"])


def _bucket_by_lsh_bands(nodes: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Return one (`node`, `bucket`) row per LSH band of each node's registers."""
    band_bytes = matching.band_registers * REGISTER_DTYPE.itemsize
    bands = nodes.select(
        "node", "registers", F.explode(F.lit(list(range(matching.bands)))).alias("band")
    )
    band_values = F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    return bands.select("node", F.xxhash64("band", band_values).alias("bucket"))


def _bucket_by_rarest_shingles(
    shingle_sets: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Return a (`node`, `bucket`) row for each shingle that could be the rarest one a set shares with a match.

    This is prefix filtering: the shingle and the set's more frequent ones must be enough to match the smallest set that
    contains it. No match is lost, and a copy with too many unique shingles is excluded from its group's buckets (Xiao,
    Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    """
    size = F.col("n_shingles")
    percent = matching.percent
    sized_sets = shingle_sets.withColumn("n_shingles", F.size("shingles").cast("long"))
    postings = materialize(
        sized_sets.select("node", size, F.explode("shingles").alias("bucket")),
        "shingles",
    )
    shingle_stats = postings.groupBy("bucket").agg(
        F.count("*").alias("holders"), F.min(size).alias("smallest")
    )
    rarity_rank = (
        F.row_number().over(Window.partitionBy("node").orderBy("holders", "bucket")) - 1
    )
    ranked_df = join_lookup(postings, shingle_stats, ["bucket"]).withColumn(
        "most_shared", size - rarity_rank
    )
    min_match_size = F.greatest("smallest", F.ceil(size * percent / 100))
    can_match = 100 * F.col("most_shared") >= percent * (
        size + min_match_size - F.col("most_shared")
    )
    return ranked_df.filter(can_match & (F.col("holders") > 1)).select("node", "bucket")


def _get_bucket_members(assignments: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Return the members of multi-node buckets. Near duplicates share many, so identical buckets are deduplicated."""
    buckets = assignments.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("group")
    )
    members = (
        join_lookup(assignments, buckets.filter("size > 1"), ["bucket"], "inner")
        .drop("bucket")
        .distinct()
    )
    return materialize(
        members.withColumn("blocks", F.ceil(F.col("size") / matching.block_nodes)),
        "buckets",
    )


def _find_candidates(
    texts: DataFrame, nodes: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Return the members of all candidate buckets, with their sketches.

    Boilerplate shared by many texts creates oversized buckets of dissimilar nodes. Those nodes are rebucketed by their
    rarest shingles, which exclude the boilerplate.
    """
    members = _get_bucket_members(_bucket_by_lsh_bands(nodes, matching), matching)
    oversized_buckets = members.filter("blocks > 1")
    if not oversized_buckets.isEmpty():
        nodes_to_rebucket = materialize(
            nodes.select("node", "document").join(
                oversized_buckets, "node", "left_semi"
            ),
            "crowded",
        )
        rebucketed_df = _get_bucket_members(
            _bucket_by_rarest_shingles(
                _compute_shingle_sets(texts, nodes_to_rebucket, matching), matching
            ),
            matching,
        )
        members = members.filter("blocks = 1").unionByName(rebucketed_df)
    return members.join(nodes.select("node", "n_shingles", "registers"), "node")


def _get_neighbourhood_members(
    texts: DataFrame,
    nodes: DataFrame,
    neighbourhoods: DataFrame,
    matching: MatchingConfig,
) -> DataFrame:
    """Return the nodes that have a candidate match, with their sketches and full shingle sets."""
    members = materialize(
        neighbourhoods.toDF("node", "group").join(nodes.drop("digest"), "node"),
        "neighbours",
    )
    blocks_needed = F.greatest(
        F.count("*") / matching.block_nodes,
        F.sum("n_shingles") / matching.block_shingles,
    )
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"), F.ceil(blocks_needed).alias("blocks")
    )
    return _compute_shingle_sets(texts, members, matching).join(
        join_lookup(members.drop("document"), groups, ["group"]), "node"
    )


def _assign_duplicate_groups(docs: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Return each row's `document`, `n_shingles` and `keeper`, the document retained for its duplicate group."""
    texts = docs.select(row_identity().alias("document"), text_or_empty().alias("text"))
    sketches = materialize(_compute_sketches(texts, matching), "sketches")
    nodes = materialize(_build_nodes(sketches), "nodes")
    neighbourhoods = linked_components(
        _find_candidates(texts, nodes, matching), matching.likely
    )
    members = materialize(
        _get_neighbourhood_members(texts, nodes, neighbourhoods, matching), "sets"
    )
    components = linked_components(members, matching.confirmed)

    node_components = nodes.select("node", "digest", "document").join(
        components, "node", "left"
    )
    node_components = materialize(
        node_components.withColumn("component", F.coalesce("component", "node")),
        "components",
    )
    min_document = F.min(F.struct(F.isnull("document.doc_id"), "document"))["document"]
    representatives = join_lookup(
        node_components,
        node_components.groupBy("component").agg(min_document.alias("keeper")),
        ["component"],
    )
    joined_df = join_lookup(
        sketches.drop("registers"),
        representatives.select("digest", "keeper"),
        ["digest"],
    )
    return joined_df.select(
        "document", "n_shingles", F.coalesce("keeper", "document").alias("keeper")
    )


def near_duplicate_groups(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and the document with that id is kept. Null, empty or
    wordless text has no shingles and matches nothing. Long texts are not truncated. Duplicate rows get the same result.
    Null ids sort last, and if different texts in a group share an id, only one is kept. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, matching).select(
        "document.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("keeper") == F.col("document")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, even if that row is duplicated. Columns are unchanged."""
    document_counts = (
        _assign_duplicate_groups(docs, matching)
        .groupBy("document", F.expr("keeper = document as kept"))
        .count()
    )
    duplicates = materialize(
        document_counts.filter("not kept or count > 1").drop("count"), "duplicates"
    )
    duplicate_count, kept_duplicate_count = duplicates.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    joined_df, kept_col = look_up(
        docs, row_identity(), broadcast_if_small(duplicates, duplicate_count)
    )
    unique_df = joined_df.filter(F.isnull(kept_col)).drop(kept_col)
    if not kept_duplicate_count:
        return unique_df
    identity_col = generate_unique_column_name(joined_df, "identity")
    deduplicated_df = (
        joined_df.filter(F.col(kept_col))
        .withColumn(identity_col, row_identity())
        .dropDuplicates([identity_col])
    )
    return unique_df.union(deduplicated_df.drop(kept_col, identity_col))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
