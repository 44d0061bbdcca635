"""Test automaton-based tokenization against the sentencepiece library, and decoding against the original text."""

import math
import os
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from mendwatch.llm import pieces as piece_coding
from mendwatch.llm.pieces import (
    DEFAULT_MODEL,
    SentencePieceModel,
    decode_documents,
    encode_documents,
    encoded_corpus,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, read_rows

BPE = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
FRAGMENTS = [
    *" \n\taé的😀▁",
    "  ",
    " " * 17,
    "aaaa",
    "the",
    "ing",
    "Inter",
    "==",
    "...",
    "),",
    "12",
]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


def altered(mutate_fn) -> bytes:
    model_proto = sentencepiece_model_pb2.ModelProto.FromString(BPE)
    mutate_fn(model_proto)
    return model_proto.SerializeToString()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=BPE)


@pytest.fixture(scope="module")
def model() -> SentencePieceModel:
    return SentencePieceModel(BPE)


@settings(max_examples=500, deadline=None, database=None)
@given(text=TEXT_STRATEGY)
def test_bpe_encoding_matches_sentencepiece_and_round_trips(model, library, text):
    token_ids = model.encode([text])
    assert token_ids.to_pylist() == [library.encode(text)]
    assert model.decode(token_ids) == [text.replace("▁", " ")]


def test_bpe_encoding_matches_sentencepiece_for_adjacent_vocab_pieces(model, library):
    pieces = list(model.scores)
    texts = [left + right for left, right in zip(pieces, pieces[1:])]
    assert model.encode(texts).to_pylist() == library.encode(texts, num_threads=1)


def test_unigram_encoding_matches_sentencepiece():
    def convert_to_unigram(model_proto) -> None:
        model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
        for rank, piece in enumerate(model_proto.pieces):
            piece.score = -math.log(rank + 1) if piece.type == piece.NORMAL else 0

    unigram_bytes = altered(convert_to_unigram)
    texts = [generate_text(8, seed) + " 数😀" for seed in range(200)]
    expected = SentencePieceProcessor(model_proto=unigram_bytes).encode(
        texts, num_threads=1
    )
    assert SentencePieceModel(unigram_bytes).encode(texts).to_pylist() == expected


def test_rejects_unsupported_model():
    with pytest.raises(ValueError, match="plain"):
        SentencePieceModel(
            altered(
                lambda model_proto: setattr(
                    model_proto.pieces[300],
                    "type",
                    model_proto.SentencePiece.USER_DEFINED,
                )
            )
        )


def test_encoding_matches_sentencepiece_on_sample_data(spark, sample_dir, library):
    expected = {
        row["doc_id"]: library.encode(row["text"]) for row in read_rows(sample_dir)
    }
    results = encoded_corpus(spark, sample_dir).collect()
    assert sorted(results) == [
        (doc_id, len(token_ids), token_ids, True)
        for doc_id, token_ids in sorted(expected.items())
    ]


def test_edge_case_rows_round_trip(odd_docs):
    decoded_df = decode_documents(encode_documents(odd_docs))
    assert Counter(decoded_df.collect()) == Counter(
        (row["doc_id"], row["text"] or "") for row in EDGE_CASE_ROWS
    )


def test_decodes_invalid_token_ids_as_unknown(spark, library):
    token_ids = library.encode("word")
    rows = [
        (1, None),
        (2, [1, *token_ids, 2]),
        (3, [*token_ids, None, -1, 2**40]),
        (4, [library.piece_to_id("<0xFF>")]),
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, token_ids array<long>").coalesce(1)
    )
    assert dict(decoded_df.collect()) == {
        1: "",
        2: "word",
        3: "word" + " ⁇ " * 3,
        4: "�",
    }


def test_handles_empty_input(no_docs):
    assert decode_documents(encode_documents(no_docs)).collect() == []


def test_full_cache_stays_bounded_and_retains_earliest_entries(monkeypatch):
    monkeypatch.setattr(piece_coding, "MEMO_ENTRIES", 8)
    cache = piece_coding._BoundedCache(str.upper)
    assert all(cache[f"word{i}"] == f"WORD{i}" and len(cache) <= 8 for i in range(100))
    assert list(cache)[:4] == ["word0", "word1", "word2", "word3"] and "word99" in cache
