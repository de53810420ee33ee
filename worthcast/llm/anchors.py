"""Route identical byte windows to the same group without shuffling every window.

A window's *anchor* is its minimizer: the minimum hash of its shorter substrings. Identical windows have the same
anchor, and adjacent windows usually share one. A window whose anchor occurs once in the corpus has no duplicate and
is not routed. All others go to the group of a representative text chunk (`piece`) containing their anchor. The
anchors of a duplicated passage usually select the same chunk, so the passage is shuffled as one contiguous range.

There are about 100 anchors per document, so they are packed into binary blobs for the shuffles.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from worthcast.llm.arrays import (
    ODD_MULTIPLIER,
    flatten_bytes,
    rebatch_by_size,
    stable_argsort,
)
from worthcast.llm.corpus import task_count

# A run covers windows [`first`, `stop`) of a chunk. `label` initially holds the anchor and later the group ID.
_RUN_DTYPE = np.dtype(
    [
        ("label", "u8"),
        ("piece", "u8"),
        ("first", "i2"),
        ("stop", "i2"),
        ("crowded", "?"),
    ]
)
_PACKED_RUNS_SCHEMA = "bucket long, runs binary"
_ROUTES_SCHEMA = "piece long, first short, stop short, group long, crowded boolean"
_HASH_BATCH_BYTES = 1 << 15
_RUNS_PER_BATCH = 400_000


def route_windows(
    chunks: DataFrame, window_bytes: int, reach: int, max_count: int
) -> DataFrame:
    """Return the window ranges [`first`, `stop`) of each chunk and the `group` each range is routed to.

    `chunks` has a random ID column `piece` and a `bytes` column holding 1 to 32,767 windows. An anchor starts at
    most `reach` bytes into its window. Skewed anchors, with more than `max_count` occurrences, are flagged as
    `crowded` and salted across several groups.
    """
    num_partitions = task_count(chunks.sparkSession)
    density = 2 / (reach + 2)
    total_bytes = chunks.select(F.sum(length("bytes"))).first()[0] or 0
    buckets = max(math.ceil(total_bytes * density / _RUNS_PER_BATCH), num_partitions)
    pack = partial(
        _pack_anchors,
        window_bytes=window_bytes,
        reach=reach,
        max_count=max_count,
        buckets=buckets,
    )

    def partition_by_bucket(df: DataFrame):
        return df.repartitionById(
            num_partitions, col("bucket").cast("int")
        ).sortWithinPartitions("bucket")

    def assign_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_runs(_group_shared_runs(runs, max_count), "piece", buckets)
            for runs in _unpack_runs(batches)
        )

    anchors = chunks.select("piece", "bytes").mapInArrow(pack, _PACKED_RUNS_SCHEMA)
    routed = partition_by_bucket(anchors).mapInArrow(assign_groups, _PACKED_RUNS_SCHEMA)
    return partition_by_bucket(routed).mapInArrow(
        lambda batches: map(_merge_adjacent_runs, _unpack_runs(batches)), _ROUTES_SCHEMA
    )


def _pack_anchors(
    batches: Iterable[pa.RecordBatch],
    window_bytes: int,
    reach: int,
    max_count: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    hash_batches = rebatch_by_size(batches, "bytes", _HASH_BATCH_BYTES)
    anchor_runs = (_find_anchors(batch, window_bytes, reach) for batch in hash_batches)
    for run_arrays in batched(
        anchor_runs, _RUNS_PER_BATCH * (reach + 2) // (2 * _HASH_BATCH_BYTES)
    ):
        yield _pack_runs(
            _salt_skewed_anchors(
                np.frombuffer(b"".join(run_arrays), _RUN_DTYPE), max_count
            ),
            "label",
            buckets,
        )


def _find_anchors(batch: pa.RecordBatch, window_bytes: int, reach: int) -> np.ndarray:
    """Return the runs of consecutive windows that share the same anchor occurrence."""
    data, offsets = flatten_bytes(batch["bytes"])
    hashes = (
        _rolling_reduce(data.astype(np.uint64), window_bytes - reach, _combine_hashes)
        * ODD_MULTIPLIER
    )
    anchors = _rolling_reduce(hashes, reach + 1, np.minimum)
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
        hashes[: len(anchors) - 1] == anchors[:-1]
    )
    window_stops = offsets[1:] - window_bytes + 1
    is_boundary[offsets[:-1]] = is_boundary[window_stops] = True
    bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    valid_idx = np.flatnonzero(bounds[:-1] < window_stops[rows])
    rows = rows[valid_idx]
    labels = anchors[bounds[valid_idx]]
    # Periodic text repeats the same anchor. Two runs are enough to mark it as shared, so merge the rest into the second.
    keep_boundary = np.ones(len(valid_idx) + 1, bool)
    is_repeat = (labels[1:] == labels[:-1]) & (rows[1:] == rows[:-1])
    keep_boundary[2:-1] = ~(is_repeat[1:] & is_repeat[:-1])
    first_idx = np.flatnonzero(keep_boundary[:-1])
    last_idx = np.flatnonzero(keep_boundary[1:])

    rows = rows[first_idx]
    runs = np.zeros(len(first_idx), _RUN_DTYPE)
    runs["label"], runs["piece"] = (
        labels[first_idx],
        batch["piece"].to_numpy().view(np.uint64)[rows],
    )
    runs["first"], runs["stop"] = (
        bounds[valid_idx[first_idx]] - offsets[rows],
        bounds[valid_idx[last_idx] + 1] - offsets[rows],
    )
    return runs


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining subwindows of doubling length."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _salt_skewed_anchors(runs: np.ndarray, max_count: int) -> np.ndarray:
    """Salt anchors that exceed `max_count` in this batch alone, so that no bucket receives all their runs.

    An empty sentinel run keeps the original label so that the anchor's other occurrences are also flagged as skewed.
    """
    runs, starts, counts = _group_by_label(runs)
    is_hot_key = counts > max_count
    runs["crowded"] = is_skewed = np.repeat(is_hot_key, counts)
    sentinels = runs.take(starts[is_hot_key])
    runs["label"][is_skewed] = np.repeat(
        _combine_hashes(sentinels["label"], sentinels["piece"]), counts[is_hot_key]
    )
    sentinels["stop"] = sentinels["first"]
    return np.frombuffer(b"".join([runs, sentinels]), _RUN_DTYPE)


def _group_shared_runs(runs: np.ndarray, max_count: int) -> np.ndarray:
    """Return the runs with a shared anchor, labelled with their group ID."""
    runs, starts, counts = _group_by_label(runs)
    is_skewed = np.logical_or.reduceat(runs["crowded"], starts) | (counts > max_count)
    representative_ids = np.minimum.reduceat(runs["piece"], starts)
    # Round up to a power of two so that adjacent anchors with similar counts are salted the same way.
    num_salts = np.exp2(np.ceil(np.log2(np.ceil(counts / max_count)))).astype(np.uint64)
    runs["label"] = _combine_hashes(
        np.repeat(representative_ids, counts),
        runs["piece"] % np.repeat(num_salts, counts),
    )
    runs["crowded"] = np.repeat(is_skewed, counts)
    return runs.compress(
        np.repeat((counts > 1) | is_skewed, counts) & (runs["stop"] > runs["first"])
    )


def _merge_adjacent_runs(runs: np.ndarray) -> pa.RecordBatch:
    runs = runs.take(np.lexsort((runs["first"], runs["piece"])))
    is_start = np.ones(len(runs), bool)
    is_start[1:] = runs["first"][1:] > runs["stop"][:-1]
    for name in ("piece", "label", "crowded"):
        is_start[1:] |= runs[name][1:] != runs[name][:-1]
    first_runs = runs.compress(is_start)
    stops = np.maximum.reduceat(runs["stop"], np.flatnonzero(is_start))
    chunk_ids, group_ids = (
        first_runs[name].astype(np.int64) for name in ("piece", "label")
    )
    columns = [chunk_ids, first_runs["first"], stops, group_ids, first_runs["crowded"]]
    return pa.record_batch(
        [column.copy() for column in columns],
        ["piece", "first", "stop", "group", "crowded"],
    )


def _group_by_label(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the runs sorted by label, with the start index and count of each label."""
    runs = runs.take(np.argsort(runs["label"].copy()))
    starts = np.flatnonzero(np.append(True, runs["label"][1:] != runs["label"][:-1]))
    return runs, starts, np.diff(starts, append=len(runs))


def _pack_runs(runs: np.ndarray, bucket_key: str, buckets: int) -> pa.RecordBatch:
    bucket_ids = (runs[bucket_key] % np.uint64(buckets)).astype(np.int64)
    order = stable_argsort(bucket_ids)
    runs, bucket_ids = runs.take(order), bucket_ids[order]
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    blobs = pa.array(
        [bucket_runs.tobytes() for bucket_runs in np.split(runs, starts)[1:]],
        pa.binary(),
    )
    return pa.record_batch({"bucket": bucket_ids[starts], "runs": blobs})


def _unpack_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield one array of runs per bucket from batches sorted by bucket."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["runs"])
    )
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        yield np.frombuffer(
            b"".join(blob.as_buffer() for _, blob in bucket_rows), _RUN_DTYPE
        )
