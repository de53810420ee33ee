"""Small numpy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The rows in batches with about `size` bytes, or list elements, in a column; a larger row ends its batch."""
    for batch in batches:
        measure = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        before = lengths_to_offsets(measure(batch[column]).fill_null(0).to_numpy() + 1)[
            :-1
        ]
        cuts = [
            *np.flatnonzero(np.diff(before // size, prepend=-1)).tolist(),
            len(batch),
        ]
        yield from (batch[start:stop] for start, stop in pairwise(cuts))
        # A Python worker outlives its task, and would otherwise keep all that Arrow has ever allocated.
        pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and the offsets that separate them."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of texts, end to end, and the offsets that separate them."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive ranges starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the ranges with the given starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each of the consecutive ranges that make up `values`; zero for an empty range."""
    filled = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(filled), np.result_type(values.dtype, np.int64))
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The indices that sort keys of up to 32 bits, equal ones in their given order: a radix sort."""
    order = np.argsort(keys.astype(np.uint16), kind="stable")
    if keys.max(initial=0) < 1 << 16:
        return order
    return order.take(
        np.argsort((keys >> 16).astype(np.uint16).take(order), kind="stable")
    )


def logistic(margins: np.ndarray) -> np.ndarray:
    """Log-odds as probabilities, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
