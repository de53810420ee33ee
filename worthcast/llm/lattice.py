"""Viterbi decoding over the lattice of a SentencePiece vocabulary, vectorized across words.

For a unigram model, the best path maximizes the sum of piece scores. A BPE model has no such objective, but its
encoding is the only path in which every adjacent pair is compatible: encoding the pair on its own returns the same
two pieces. Incompatible pairs are given a prohibitive cost. The best unigram path has no incompatible pairs either,
so one max-plus recurrence handles both model types.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from worthcast.errors import InvalidModelError
from worthcast.llm.arrays import (
    ODD_MULTIPLIER,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
    stable_argsort,
)

SPACE = "▁"

_IMPOSSIBLE_SCORE = -1e30
_CACHE_BITS = 21
_POSITIONS_PER_BATCH = 1 << 14
# Appending this protobuf field to a model disables the dummy prefix and whitespace collapsing.
_NO_NORMALIZATION_SPEC = b"\x1a\x04\x18\x00\x20\x00"


class Vocabulary(NamedTuple):
    """A model's pieces and scores, indexed by id, and their double-array trie. Special pieces are empty strings.

    The child of trie node `n` for symbol `s` is node `bases[n] + s`, provided that node's parent is `n`.
    """

    model: bytes
    pieces: list[str]
    scores: np.ndarray
    unknown: int
    byte_ids: np.ndarray
    symbols: np.ndarray
    bases: np.ndarray
    parents: np.ndarray
    piece_at: np.ndarray
    splits_at_spaces: bool


def read_vocabulary(model: bytes) -> Vocabulary:
    """Load the vocabulary of a serialized SentencePiece model, which must have byte fallback enabled."""
    processor = SentencePieceProcessor(model_proto=model)
    ids = range(len(processor))
    unk_id = processor.unk_id()
    special_checks = (
        processor.is_unknown,
        processor.is_control,
        processor.is_byte,
        processor.is_unused,
    )
    pieces = [
        "" if any(check(i) for check in special_checks) else processor.id_to_piece(i)
        for i in ids
    ]
    byte_ids = np.array(
        [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    if unk_id in byte_ids:
        raise InvalidModelError(
            "The SentencePiece model has no byte fallback, so it cannot encode every text"
        )
    scores = np.array([processor.get_score(i) for i in ids])
    scores[unk_id] = scores.min() - 10

    # Frequent characters get small symbol ids, which keeps the children of a node close together.
    symbol_ids = {
        char: symbol
        for symbol, (char, _) in enumerate(Counter("".join(pieces)).most_common(), 1)
    }
    symbols = np.zeros(max(map(ord, symbol_ids)) + 2, np.int32)
    symbols[list(map(ord, symbol_ids))] = list(symbol_ids.values())
    can_split = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
    return Vocabulary(
        model,
        pieces,
        scores,
        unk_id,
        byte_ids,
        symbols,
        *_build_trie(pieces, symbol_ids),
        can_split,
    )


def _build_trie(pieces: list[str], symbol_ids: dict[str, int]) -> np.ndarray:
    children = defaultdict(set)
    for piece in pieces:
        for length, char in enumerate(piece):
            children[piece[:length]].add(char)
    node_ids, bases, size = {"": 0}, {}, 1
    for prefix, chars in children.items():
        codes = [symbol_ids[char] for char in chars]
        bases[prefix] = base = size - min(codes)
        node_ids |= {prefix + char: base + symbol_ids[char] for char in chars}
        size = base + max(codes) + 1
    piece_ids = {piece: index for index, piece in enumerate(pieces)}
    table = np.full((size, 3), -1, np.int32)
    for text, node in node_ids.items():
        table[node] = bases.get(text, 0), node_ids[text[:-1]], piece_ids.get(text, -1)
    table[0, 1:] = -1
    return table.T.copy()


class Lattice:
    """Viterbi decoder for normalized text. It caches piece-pair compatibility, so reuse one instance per task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.lengths = np.array([max(len(piece), 1) for piece in vocabulary.pieces])
        self._verbatim = SentencePieceProcessor(
            model_proto=vocabulary.model + _NO_NORMALIZATION_SPEC
        )
        self._known_pairs = np.full(1 << _CACHE_BITS, -1, np.int64)

    def paths(self, texts: list[str], byte_fallback: bool = True) -> pa.ListArray:
        """Return the piece ids on each text's best path. Pieces never span words, so words are deduplicated first."""
        data, offsets = flatten_bytes(pa.array(texts, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.vocabulary.splits_at_spaces:
            first, second, third = SPACE.encode()
            spaces = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[spaces[np.diff(spaces, prepend=-4) != 3]] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        word_paths = self._word_paths(words.dictionary, byte_fallback).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            word_paths.offsets.take(np.searchsorted(boundaries, offsets)),
            word_paths.values,
        )

    def _word_paths(self, words: pa.Array, byte_fallback: bool) -> pa.ListArray:
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        codepoints = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        # Terminate each word with a sentinel outside the Unicode range, which no piece can match.
        codepoints = np.insert(codepoints, offsets[1:], 0x110000)
        offsets = offsets + np.arange(len(offsets))
        last_piece, last_length = self._best_prefixes(
            self.vocabulary.symbols.take(codepoints, mode="clip"), offsets
        )

        on_path = np.zeros(len(codepoints), bool)
        positions = offsets[1:] - 1
        while len(positions := positions[last_length[positions] > 0]):
            on_path[positions], positions = True, positions - last_length[positions]
        stops = np.flatnonzero(on_path)
        ids = last_piece[stops]
        offsets = np.searchsorted(stops, offsets)
        unknown = np.flatnonzero(ids == self.vocabulary.unknown)
        if byte_fallback and len(unknown):
            chars = codepoints[stops[unknown] - 1]
            widths = np.ones(len(ids), np.int64)
            widths[unknown] = np.searchsorted([0, 0x80, 0x800, 0x10000], chars, "right")
            ids = np.repeat(ids, widths)
            new_index = lengths_to_offsets(widths)
            utf8 = np.frombuffer(chars.tobytes().decode("utf-32-le").encode(), np.uint8)
            ids[expand_ranges(new_index[unknown], widths[unknown])], offsets = (
                self.vocabulary.byte_ids[utf8],
                new_index[offsets],
            )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _best_prefixes(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass, returning the id and length of the last piece on each word prefix's best path.

        All words advance together, one character per step, so positions are temporarily grouped by step.
        """
        steps = (
            np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
        ).astype(np.int32)
        order = stable_argsort(steps)
        inverse_order = np.empty(len(symbols), np.int64)
        inverse_order[order] = np.arange(len(symbols))
        next_pos = inverse_order.take(order + 1, mode="clip")
        next_pos[inverse_order[offsets[1:] - 1]] = -1

        best_score = np.full(len(symbols), -np.inf)
        last_piece = np.full(len(symbols), self.vocabulary.unknown, np.int32)
        best_score[: len(offsets) - 1] = 0
        for start, stop, piece in self._edges(
            symbols.take(order), next_pos, lengths_to_offsets(np.bincount(steps))
        ):
            score = best_score.take(start) + self.vocabulary.scores.take(piece)
            score += _IMPOSSIBLE_SCORE * self._clash(last_piece.take(start), piece)
            improved = np.flatnonzero(score > best_score.take(stop))
            stop = stop.take(improved)
            best_score[stop], last_piece[stop] = score.take(improved), piece.take(
                improved
            )
        last_piece = last_piece.take(inverse_order)
        return last_piece, np.minimum(self.lengths.take(last_piece), steps)

    def _edges(
        self, symbols: np.ndarray, next_pos: np.ndarray, step_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each step's lattice edges as (start, stop, piece id). Out-of-vocabulary characters map to unknown."""
        trie = self.vocabulary
        for batch_start in range(0, len(symbols), _POSITIONS_PER_BATCH):
            pos = starts = batch_start + np.flatnonzero(
                next_pos[batch_start : batch_start + _POSITIONS_PER_BATCH] >= 0
            )
            nodes, by_length = np.zeros(len(starts), np.int64), []
            while len(starts):
                children = np.clip(
                    trie.bases.take(nodes) + symbols.take(pos),
                    0,
                    len(trie.bases) - 1,
                    dtype=np.int64,
                )
                active, pos = trie.parents.take(children) == nodes, next_pos.take(pos)
                pieces = (trie.piece_at.take(children) + 1) * active - 1
                if not by_length:
                    pieces[pieces < 0] = trie.unknown
                matched, active = np.flatnonzero(pieces >= 0), np.flatnonzero(active)
                by_length.append(
                    np.stack([column.take(matched) for column in (starts, pos, pieces)])
                )
                starts, pos, nodes = (
                    starts.take(active),
                    pos.take(active),
                    children.take(active),
                )
            bounds = np.unique(
                step_offsets.clip(batch_start, batch_start + _POSITIONS_PER_BATCH)
            )
            for spans in zip(
                *(
                    pairwise(np.searchsorted(edges[0], bounds).tolist())
                    for edges in by_length
                )
            ):
                yield np.concatenate(
                    [
                        edges[:, start:stop]
                        for edges, (start, stop) in zip(by_length, spans)
                    ],
                    axis=1,
                )

    def _clash(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Flag incompatible piece pairs: those whose concatenation the model encodes differently."""
        pair_keys = left.astype(np.int64) << 30 | right
        slots = (
            pair_keys.view(np.uint64) * ODD_MULTIPLIER >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._known_pairs.take(slots)
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            pieces = self.vocabulary.pieces
            pairs = list(
                zip((new_keys >> 30).tolist(), (new_keys & (1 << 30) - 1).tolist())
            )
            encoded = self._verbatim.encode(
                [pieces[a] + pieces[b] for a, b in pairs], num_threads=1
            )
            incompatible = np.array(
                [
                    ids != [i for i in pair if pieces[i]]
                    for ids, pair in zip(encoded, pairs)
                ]
            )
            self._known_pairs[slots[cache_misses]] = entries[cache_misses] = (
                new_keys << 1 | incompatible
            )[inverse]
        return entries & 1
