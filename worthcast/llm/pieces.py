"""SentencePiece encoding and decoding, using a max-plus scan to distribute long documents across tasks.

Encoding finds the best path through a lattice; see `lattice`. Long documents are split into chunks at arbitrary
offsets. The *state* at a chunk boundary is the piece that spans it. Each chunk yields a transfer matrix with the best
score from each start state to each end state. Max-plus multiplication is associative, so a pairwise tree reduction
of the matrices resolves the state at every boundary. Each chunk is then backtracked independently.
"""

import os
import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, product
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    explode,
    flatten,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
)
from sentencepiece import SentencePieceProcessor

from worthcast.llm.arrays import flatten_bytes, rebatch_by_size, lengths_to_offsets
from worthcast.llm.corpus import select_keyed_texts, map_to_rows, store
from worthcast.llm.lattice import SPACE, Lattice, Vocabulary, read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

_BATCH_BYTES = 3 << 20
_WORD_START = re.compile(f"(?<!{SPACE}){SPACE}")
_KEY_SCHEMA = "key struct<doc_id: long, variant: int>"
_CHUNK_SCHEMA = f"{_KEY_SCHEMA}, number int, text string, low int, high int"

# Start and stop offsets of the piece spanning a chunk boundary, relative to that boundary.
State = tuple[int, int]
# Maps (start state, end state) to the best score and the states at the intermediate boundaries.
TransferMatrix = dict[tuple[State, State], tuple[float, tuple[State, ...]]]
_BOUNDARY_STATE: State = (0, 0)


class _Chunk(NamedTuple):
    """A document chunk covering `text[low:high]`; the rest of `text` overlaps the adjacent chunks."""

    key: dict
    number: int
    text: str
    low: int
    high: int

    def without_inner_words(self) -> "_Chunk":
        """Drop whole words between the boundaries, since they add the same score to every matrix entry."""
        first_word = _WORD_START.search(self.text, self.low + 1, self.high + 1)
        if not first_word:
            return self
        inner_end = len(
            self.text[: self.text.rindex(SPACE, 0, self.high + 1)].rstrip(SPACE)
        )
        return self._replace(
            text=self.text[: first_word.start()] + self.text[inner_end:],
            high=self.high - inner_end + first_word.start(),
        )

    def reaches(self, pieces: set[str], max_length: int) -> list[tuple[int, int]]:
        """Pair the start offset of each piece spanning `low` with the stop offset of each piece spanning `high`."""

        def candidate_states(boundary: int) -> list[State]:
            spans = product(
                range(1 - max_length, 1),
                range(1, min(max_length, len(self.text) - boundary) + 1),
            )
            states = [
                (a, b)
                for a, b in spans
                if boundary
                and (b - a == 1 or self.text[boundary + a : boundary + b] in pieces)
            ]
            return states or [_BOUNDARY_STATE]

        return sorted(
            {
                (start, stop)
                for (start, _), (_, stop) in product(
                    candidate_states(self.low), candidate_states(self.high)
                )
            }
        )

    def entry(
        self, start: int, stop: int, path: np.ndarray, lattice: Lattice
    ) -> tuple[list[int], float] | None:
        """Return a path's boundary states and score, or None if its outer pieces do not span the boundaries.

        The score excludes the last piece, except in the final chunk.
        """
        is_first = self.number == 0
        is_last = self.high == len(self.text)
        first_len, last_len = (
            lattice.lengths[path[[0, -1]]].tolist() if len(path) else (0, 0)
        )
        if (not is_first and start + first_len <= 0) or stop - last_len > 0:
            return None
        start_state = (start, start + first_len * (not is_first))
        end_state = (stop - last_len * (not is_last), stop)
        return [*start_state, *end_state], lattice.vocabulary.scores[
            path if is_last else path[:-1]
        ].sum()


def encode_pieces(
    docs: DataFrame,
    model_file: str | None = None,
    chunk_chars: int = 32_768,
    *,
    and_decode: bool = False,
) -> DataFrame:
    """Return each row's `key`, `doc_id` and token `ids`, matching the output of the SentencePiece library.

    `model_file` defaults to `DEFAULT_MODEL` in `TOKENIZER_DIR`. Only documents longer than `chunk_chars` are
    shuffled. Chunking does not affect the result, except for tie-breaking between unigram paths with equal scores.
    Null or empty text produces no ids. Duplicate rows and rows with null ids are preserved. Other columns are
    ignored, and empty input returns no rows.

    `and_decode` applies `decode_pieces` to the result in the same Python UDF.
    """
    vocabulary = read_vocabulary(_read_model(model_file))
    if chunk_chars < _max_piece_length(vocabulary):
        raise ValueError("A chunk must be at least as long as the longest piece")
    texts = select_keyed_texts(docs)
    is_long = (octet_length("text") > chunk_chars) & (length("text") > chunk_chars)

    def encode_unchunked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode_batches(batches, vocabulary, normalize=True)
        return _decode_batches(encoded, vocabulary.model) if and_decode else encoded

    long_docs = _encode_in_chunks(texts.filter(is_long), vocabulary, chunk_chars)
    long_docs = decode_pieces(long_docs, model_file) if and_decode else long_docs
    short_docs = texts.filter(~is_long).mapInArrow(
        encode_unchunked, long_docs.schema.toNullable()
    )
    return short_docs.union(long_docs).select(
        "key", "key.doc_id", *long_docs.columns[1:]
    )


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode `ids` into a `text` column, replacing any existing column of that name.

    The result is the original text after model normalization; as in the library, U+2581 decodes to a space. Null
    arrays are treated as empty, null or out-of-range ids map to the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    encoded = encoded.drop("text")
    schema = encoded.withColumn("text", lit("")).schema
    return encoded.mapInArrow(
        partial(_decode_batches, model=_read_model(model_file)), schema
    )


def max_plus(left: TransferMatrix, right: TransferMatrix) -> TransferMatrix:
    """Return the max-plus product of the transfer matrices of two adjacent text spans."""
    combined: TransferMatrix = {}
    for ((start, left_end), (left_score, left_states)), (
        (right_start, stop),
        (right_score, right_states),
    ) in product(left.items(), right.items()):
        if (
            left_end == right_start
            and left_score + right_score > combined.get((start, stop), (-np.inf,))[0]
        ):
            combined[start, stop] = left_score + right_score, (
                *left_states,
                left_end,
                *right_states,
            )
    return combined


def _encode_in_chunks(texts: DataFrame, vocabulary: Vocabulary, size: int) -> DataFrame:
    chunks = store(
        map_to_rows(
            texts,
            partial(_split_into_chunks, vocabulary=vocabulary, size=size),
            _CHUNK_SCHEMA,
        )
    )
    chunks = chunks.repartition("key", "number")
    matrix_schema = f"{_KEY_SCHEMA}, number int, entries array<struct<states: array<int>, score: double>>"
    matrices = map_to_rows(
        chunks,
        partial(_compute_transfer_matrices, vocabulary=vocabulary),
        matrix_schema,
    )
    doc_matrices = matrices.groupBy("key").agg(
        collect_list(struct("number", "entries")).alias("matrices")
    )
    boundaries = map_to_rows(
        doc_matrices,
        _resolve_chunk_boundaries,
        f"{_KEY_SCHEMA}, number int, start int, stop int, copies int",
    )
    encode_chunks = partial(_encode_batches, vocabulary=vocabulary, normalize=False)
    encoded_chunks = (
        chunks.dropDuplicates(["key", "number"])
        .join(boundaries, ["key", "number"])
        .selectExpr(
            "key",
            "number",
            "copies",
            "substring(text, low + start + 1, high + stop - low - start) AS text",
        )
        .mapInArrow(
            encode_chunks, f"{_KEY_SCHEMA}, number int, copies int, ids array<int>"
        )
    )
    ordered_ids = flatten(sort_array(collect_list(struct("number", "ids")))["ids"])
    encoded_docs = encoded_chunks.groupBy("key", "copies").agg(ordered_ids.alias("ids"))
    return encoded_docs.select(
        explode(array_repeat("key", col("copies"))).alias("key"), "ids"
    )


def _read_model(model_file: str | None) -> bytes:
    return Path(
        model_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL
    ).read_bytes()


def _max_piece_length(vocabulary: Vocabulary) -> int:
    return max(map(len, vocabulary.pieces))


def _encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, normalize: bool
) -> Iterator[pa.RecordBatch]:
    lattice = Lattice(vocabulary)
    processor = SentencePieceProcessor(model_proto=vocabulary.model)
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        texts = [
            processor.normalize(text) if normalize else text
            for text in batch["text"].to_pylist()
        ]
        yield batch.drop_columns("text").append_column("ids", lattice.paths(texts))


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, size: int
) -> Iterator[tuple]:
    processor = SentencePieceProcessor(model_proto=vocabulary.model)
    overlap = _max_piece_length(vocabulary)
    for row in (
        row
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES)
        for row in batch.to_pylist()
    ):
        key = row["key"]
        text = processor.normalize(row["text"])
        for index, offset in enumerate(range(0, max(len(text), 1), size)):
            start = max(offset - overlap, 0)
            yield key, index, text[
                start : offset + size + overlap
            ], offset - start, min(offset + size, len(text)) - start


def _compute_transfer_matrices(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple]:
    """Yield the finite entries of each chunk's transfer matrix.

    Any subpath of an optimal path is optimal for its own text, so it is enough to find the best path from each
    candidate start of the first piece to each candidate stop of the last.
    """
    lattice = Lattice(vocabulary)
    pieces = set(vocabulary.pieces)
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES // 8):
        chunks = [_Chunk(**row) for row in batch.to_pylist()]
        chunks = [
            chunk.without_inner_words() if vocabulary.splits_at_spaces else chunk
            for chunk in chunks
        ]
        chunk_spans = [
            chunk.reaches(pieces, int(lattice.lengths.max())) for chunk in chunks
        ]
        texts = [
            chunk.text[chunk.low + a : chunk.high + b]
            for chunk, spans in zip(chunks, chunk_spans)
            for a, b in spans
        ]
        text_batches = rebatch_by_size(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        )
        paths = (
            path
            for text_batch in text_batches
            for path in lattice.paths(
                text_batch["text"].to_pylist(), byte_fallback=False
            )
        )
        for chunk, spans in zip(chunks, chunk_spans):
            entries = (
                chunk.entry(*span, path.values.to_numpy(), lattice)
                for span, path in zip(spans, paths)
            )
            yield chunk.key, chunk.number, list(filter(None, entries))


def _resolve_chunk_boundaries(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the start offsets of the pieces spanning each chunk's two boundaries.

    Each input row is a document with one small transfer matrix per chunk.
    """
    for document in (row for batch in batches for row in batch.to_pylist()):
        entries_by_chunk = {
            matrix["number"]: matrix["entries"] for matrix in document["matrices"]
        }
        matrices = [
            {
                tuple(batched(entry["states"], 2)): (entry["score"], ())
                for entry in entries_by_chunk[index]
            }
            for index in range(len(entries_by_chunk))
        ]
        while len(matrices) > 1:
            matrices = [reduce(max_plus, pair) for pair in batched(matrices, 2)]
        starts = [
            0,
            *(start for start, _ in matrices[0][_BOUNDARY_STATE, _BOUNDARY_STATE][1]),
            0,
        ]
        num_copies = len(document["matrices"]) // len(entries_by_chunk)
        yield from (
            (document["key"], index, starts[index], starts[index + 1], num_copies)
            for index in entries_by_chunk
        )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], model: bytes
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)

    def piece_to_bytes(piece_id: int) -> bytes:
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        piece = processor.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(piece_id)
            else piece.replace(SPACE, " ").encode()
        )

    piece_bytes = pa.array(
        map(piece_to_bytes, range(len(processor))), pa.large_binary()
    )
    dummy_prefix = b" " if processor.normalize("a").startswith(SPACE) else b""
    for batch in rebatch_by_size(batches, "ids", _BATCH_BYTES // 4):
        ids = batch["ids"].flatten().fill_null(-1).to_numpy()
        data, offsets = flatten_bytes(
            piece_bytes.take(
                np.where((ids >= 0) & (ids < len(piece_bytes)), ids, processor.unk_id())
            )
        )
        row_bytes = np.split(
            data,
            offsets[
                lengths_to_offsets(
                    batch["ids"].value_lengths().fill_null(0).to_numpy()
                )[1:-1]
            ],
        )
        texts = [
            part.tobytes().removeprefix(dummy_prefix).decode(errors="replace")
            for part in row_bytes
        ]
        yield batch.append_column("text", pa.array(texts, pa.string()))
