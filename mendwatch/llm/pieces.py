"""Encode and decode text with a SentencePiece model.

An Aho-Corasick automaton over the vocabulary scans each word once. At each position its output links yield every piece
that ends there, and each piece updates that position's best score, giving a single-pass Viterbi search.

A unigram model scores a piece by its log probability. A BPE model has merge priorities instead, so a transition is
allowed only between two pieces that BPE would leave adjacent and unmerged. Exactly one path consists of such
transitions, and it is the BPE segmentation. In both cases the ids match those of the `sentencepiece` library, which is
used only to load the model and apply its normalisation.
"""

import gc
import os
import re
from array import array
from collections.abc import Callable, Collection, Iterator
from itertools import groupby, islice, pairwise
from math import inf
from pathlib import Path
from string import ascii_letters
from sys import intern

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from mendwatch.llm.batches import counts_to_offsets, release_memory, slice_text_batches
from mendwatch.llm.frames import read_table

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Maximum entries in each of a worker's word and piece-pair caches. Words over the length limit are not cached.
MEMO_ENTRIES = 2**18
MAX_CACHED_WORD_LENGTH = 40

# The BPE merge steps that build a piece from its characters, as (first symbol, last symbol, next merge priority).
MergeHistory = list[tuple[str, str, float]]


class _BoundedCache(dict):
    """A size-limited memoisation cache. Cache hits run no Python code.

    When full, it evicts the newer half. Frequent keys tend to appear early, so the older half holds most of them.
    """

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= MEMO_ENTRIES:
            oldest_entries = dict(islice(self.items(), MEMO_ENTRIES // 2))
            self.clear()
            self.update(oldest_entries)
        value = self.compute(key)
        if len(key) <= MAX_CACHED_WORD_LENGTH:
            self[key] = value
        return value


def _merge_history(piece: str, priorities: dict[str, float]) -> MergeHistory | None:
    """Return the BPE merge steps that build `piece` from its characters, or None if merging never produces it."""
    symbols, history = list(piece), []
    while len(symbols) > 1:
        pair_priorities = [
            priorities.get(left + right, -inf) for left, right in pairwise(symbols)
        ]
        if (best_priority := max(pair_priorities)) == -inf:
            return None
        history.append((intern(symbols[0]), intern(symbols[-1]), best_priority))
        index = pair_priorities.index(best_priority)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return [*history, (piece, piece, -inf)]


def _build_pretokenizer_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a regex that splits text into words that can be encoded independently because no piece spans a boundary.

    Boundaries fall before spaces, and around runs of letters and any characters that share a piece with them.
    """
    word_chars, new_chars = set(), set(ascii_letters)
    while new_chars:
        word_chars |= new_chars
        new_chars = (
            set("".join(piece for piece in pieces if not new_chars.isdisjoint(piece)))
            - word_chars
            - {SPACE}
        )
    char_class = re.escape("".join(sorted(word_chars)))
    pattern = re.compile(
        f"{SPACE}*+(?:[{char_class}]+|[^{SPACE}{char_class}]+)|{SPACE}+"
    )
    return pattern if all(map(pattern.fullmatch, pieces)) else re.compile("(?s).+")


class SentencePieceModel:
    """A unigram or BPE tokenizer model. Models with user-defined or unused pieces are not supported."""

    def __init__(self, serialized: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        piece_type = model.SentencePiece
        spec = model.trainer_spec
        has_unsupported_pieces = any(
            entry.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
            for entry in model.pieces
        )
        if (
            has_unsupported_pieces
            or spec.model_type not in (spec.UNIGRAM, spec.BPE)
            or spec.treat_whitespace_as_suffix
        ):
            raise ValueError("only plain unigram and BPE models are supported")

        self.normaliser = SentencePieceProcessor(model_proto=serialized)
        self.prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self.unknown = self.normaliser.unk_id()
        self.scores = {
            entry.piece: entry.score
            for entry in model.pieces
            if entry.type == piece_type.NORMAL
        }
        self.alphabet = {piece for piece in self.scores if len(piece) == 1}
        is_bpe = spec.model_type == spec.BPE
        self.histories = (
            {piece: _merge_history(piece, self.scores) for piece in self.scores}
            if is_bpe
            else {}
        )
        self.word = _build_pretokenizer_pattern(self.scores)

        self.automaton = ahocorasick.Automaton()
        self.byte_ids = {}
        surfaces = []
        for piece_id, entry in enumerate(model.pieces):
            piece = entry.piece
            if entry.type == piece_type.BYTE:
                self.byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif entry.type == piece_type.NORMAL:
                surfaces.append(piece.replace(SPACE, " ").encode())
                if not is_bpe or self.histories[piece]:
                    self.automaton.add_word(
                        piece,
                        (piece, len(piece), 0.0 if is_bpe else entry.score, piece_id),
                    )
            else:
                surfaces.append(
                    spec.unk_surface.encode()
                    if entry.type == piece_type.UNKNOWN
                    else b""
                )
        self.automaton.make_automaton()
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.encoded, self.stay_apart = _BoundedCache(self._encode_word), _BoundedCache(
            self._stay_apart
        )

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Replay two adjacent pieces' merges and check that no merge crosses their boundary. The leftmost wins ties."""
        left_steps = iter(self.histories[pair[0]])
        right_steps = iter(self.histories[pair[1]])
        (_, left_symbol, left_priority), (right_symbol, _, right_priority) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_priority = self.scores.get(left_symbol + right_symbol, -inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -inf:
                return True
            if left_priority >= right_priority:
                _, left_symbol, left_priority = next(left_steps)
            else:
                right_symbol, _, right_priority = next(right_steps)

    def _viterbi(self, word: str) -> list[int]:
        """Return the best path's piece ids. All characters must be in the alphabet. Index -1 is the start state."""
        best_scores = [-inf] * len(word) + [0.0]
        backpointers = [None] * len(word)
        is_valid_pair = self.stay_apart
        is_unigram = not self.histories
        for end, match in self.automaton.iter(word):
            prev_end = end - match[1]
            score = best_scores[prev_end] + match[2]
            if score > best_scores[end] and (
                is_unigram
                or prev_end < 0
                or is_valid_pair[backpointers[prev_end][0], match[0]]
            ):
                best_scores[end], backpointers[end] = score, match
        path, end = [], len(word) - 1
        while end >= 0:
            _, length, _, piece_id = backpointers[end]
            path.append(piece_id)
            end -= length
        return path[::-1]

    def _encode_word(self, word: str) -> bytes:
        if self.alphabet.issuperset(word):
            return array("i", self._viterbi(word)).tobytes()
        ids = array("i")
        for in_alphabet, characters in groupby(word, self.alphabet.__contains__):
            run = "".join(characters)
            if in_alphabet:
                ids.extend(self._viterbi(run))
            else:
                ids.extend(
                    [self.byte_ids[byte] for byte in run.encode()]
                    if self.byte_ids
                    else [self.unknown]
                )
        return ids.tobytes()

    def encode(self, texts: list[str]) -> pa.ListArray:
        words_per_text = (
            self.word.findall(self.normaliser.normalize(text)) for text in texts
        )
        id_buffers = [
            b"".join(map(self.encoded.__getitem__, words)) for words in words_per_text
        ]
        ids = np.frombuffer(b"".join(id_buffers), dtype=np.int32)
        return pa.ListArray.from_arrays(
            counts_to_offsets([len(buffer) // ids.itemsize for buffer in id_buffers]),
            ids,
        )

    def decode(self, sequences: pa.Array) -> list[str]:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        surfaces = self.surfaces.take(
            np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        )
        offsets = counts_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, surfaces),
            pa.scalar(b"", pa.large_binary()),
        )
        return [
            text.decode(errors="replace").removeprefix(self.prefix)
            for text in joined.to_pylist()
        ]


def _make_batch_mapper(
    spark: SparkSession,
    model_path: str | None,
    convert: Callable[[SentencePieceModel, pa.RecordBatch], pa.RecordBatch],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a batch mapper that loads the broadcast model, applies `convert`, then frees the model and its caches."""
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    model_broadcast = spark.sparkContext.broadcast(path.read_bytes())

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None
        for batch in batches:
            model = model or SentencePieceModel(model_broadcast.value)
            yield convert(model, batch)
        del model
        gc.collect()
        release_memory()

    return map_batches


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and `round_trip` for each input row, including duplicates.

    `round_trip` is true if decoding reproduces the text. It is false if normalisation changes the text or if the text
    contains the model's whitespace marker. Null text is treated as empty and has no tokens. Long texts are not
    truncated, null ids stay null, and other columns are ignored. The default model file is read from TOKENIZER_DIR.
    """

    def encode_batch(
        model: SentencePieceModel, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        texts = batch["text"].fill_null("").to_pylist()
        ids = model.encode(texts)
        round_trip = [
            text == decoded for text, decoded in zip(texts, model.decode(ids))
        ]
        counts = pc.list_value_length(ids).cast(pa.int64())
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": counts,
                "token_ids": ids,
                "round_trip": round_trip,
            }
        )

    map_batches = _make_batch_mapper(docs.sparkSession, model_path, encode_batch)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
    schema = "doc_id long, n_tokens long, token_ids array<int>, round_trip boolean"
    return texts.mapInArrow(
        lambda batches: map_batches(slice_text_batches(batches)), schema
    )


def decode_documents(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode (`doc_id`, `token_ids`) rows into (`doc_id`, `text`) rows.

    A null or empty array decodes to an empty string, and control ids produce no output. Null or out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """

    def decode_batch(
        model: SentencePieceModel, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        texts = pa.array(model.decode(batch["token_ids"]), pa.string())
        return pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids_df = encoded_df.selectExpr(
        "cast(doc_id as long) as doc_id",
        "cast(token_ids as array<bigint>) as token_ids",
    )
    return ids_df.mapInArrow(
        _make_batch_mapper(encoded_df.sparkSession, model_path, decode_batch),
        "doc_id long, text string",
    )


def encoded_corpus(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the token ids of every document, with a round-trip decoding check."""
    return encode_documents(read_table(spark, data_dir, "documents"), model_path)
