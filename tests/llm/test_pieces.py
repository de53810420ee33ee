"""Tests for whole-document and chunked encoding against the SentencePiece library, and for round-trip decoding."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import create_documents_df, edge_case_documents, random_text
from tests.support import read_rows
from worthcast.llm.pieces import DEFAULT_MODEL, decode_pieces, encode_pieces, max_plus
from worthcast.llm.queries import document_pieces


@pytest.fixture(scope="module")
def model() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    # Synthetic text, deliberately garbled to fuzz the tokenizer.
    rng = random.Random(5)
    fragments = [
        " ",
        " " * 9,
        "\n",
        "the",
        "ing",
        "a",
        "=" * 7,
        "漢",
        "😀",
        "\0",
        "<s>",
        "𝔘",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(40)]
    texts += [
        " " * 70,
        "a" * 333,
        random_text(1, 100).replace(" ", ""),
        "The straightforward responsibilities " * 9,
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize("chunk_chars", [16, 37, 5_000])
def test_token_ids_match_sentencepiece_regardless_of_chunk_size(
    spark, model, rows, chunk_chars
):
    tokenizer = SentencePieceProcessor(model_proto=model)
    rows = rows + edge_case_documents()[: None if chunk_chars > 100 else -1]
    decoded = decode_pieces(
        encode_pieces(create_documents_df(spark, rows), chunk_chars=chunk_chars)
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.text) for row in decoded
    ) == Counter(
        (doc_id, tuple(tokenizer.encode(text or "")), text or "")
        for doc_id, text in rows
    )


def test_unigram_encoding_finds_highest_scoring_segmentation(spark, model, tmp_path):
    # The appended protobuf field sets the model type to unigram, keeping the same pieces and scores.
    (tmp_path / "unigram.model").write_bytes(model + b"\x12\x02\x18\x01")
    tokenizer = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    texts = ["the" + random_text(seed, 30).replace(" ", "") for seed in range(20)]
    encoded = encode_pieces(
        create_documents_df(spark, list(enumerate(texts))),
        str(tmp_path / "unigram.model"),
        20,
    ).collect()
    for row in encoded:
        assert tokenizer.decode(row.ids) == texts[row.doc_id]
        assert sum(map(tokenizer.get_score, row.ids)) == sum(
            map(tokenizer.get_score, tokenizer.encode(texts[row.doc_id]))
        )


def test_max_plus_product_is_associative():
    rng = random.Random(1)
    states = [(0, 1), (0, 2), (-1, 1)]
    first, second, third = (
        {(a, b): (rng.randrange(10**9), ()) for a in states for b in states}
        for _ in range(3)
    )
    assert max_plus(max_plus(first, second), third) == max_plus(
        first, max_plus(second, third)
    )


def test_decoding_edge_case_ids_matches_sentencepiece(spark, model):
    tokenizer = SentencePieceProcessor(model_proto=model)
    hello_ids = tokenizer.encode("Hello")
    lead_byte_id = tokenizer.piece_to_id("<0xC3>")
    input_ids = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, lead_byte_id],
        [*hello_ids, None, 10**6, -1],
    ]
    normalized_ids = [[], *input_ids[1:4], [*hello_ids, 0, 0, 0]]
    encoded_df = spark.createDataFrame(
        [(ids, "old") for ids in input_ids], "ids array<int>, text string"
    )
    assert [row.text for row in decode_pieces(encoded_df).collect()] == [
        tokenizer.decode(ids) for ids in normalized_ids
    ]


def test_empty_input_returns_no_rows(spark):
    assert decode_pieces(encode_pieces(create_documents_df(spark, []))).isEmpty()


def test_sample_corpus_encoding_matches_sentencepiece(spark, model, sample_dir):
    tokenizer = SentencePieceProcessor(model_proto=model)
    encoded = {
        row["doc_id"]: tokenizer.encode(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded.items()]
    assert sorted(document_pieces(spark, sample_dir).collect()) == expected
