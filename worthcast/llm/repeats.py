"""Exact substring deduplication with suffix arrays: remove every passage that occurs earlier in the corpus.

A *window* is a `min_bytes`-byte substring of one document. It is a duplicate if the same bytes occur in a document
with a smaller id, or at a lower offset in the same document. Per-shard suffix arrays compare the actual bytes.
Hashes are only used to colocate equal windows in one shard, so collisions cannot affect the result.

1. Candidate duplicate windows are routed to shards by their anchors; see `anchors`.
2. The suffixes of each shard's distinct passages are sorted by external induced sorting. In a run of suffixes with
   a common prefix of `min_bytes` bytes, every window except the earliest is a duplicate.
3. Windows with a skewed anchor are salted across multiple shards. The earliest occurrences in each shard are
   reprocessed with longer anchors until no skewed anchors remain.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from worthcast.errors import WorthcastError
from worthcast.functions.sql import quoted
from worthcast.llm.anchors import route_windows
from worthcast.llm.arrays import flatten_bytes, rebatch_by_size, expand_ranges
from worthcast.llm.corpus import (
    bind,
    join_on_document_key,
    select_keyed_texts,
    store,
    task_count,
    text_or_empty,
)
from worthcast.llm.induced_sort import sorted_suffixes
from worthcast.llm.spilling import SpillConfig
from worthcast.runtime import get_shared_dir

SPILL_DIR = "spark.worthcast.spillDir"

_PIECE_WINDOWS = 4096
# Shards encode byte b as symbol b + 2. Symbol 1 terminates each passage, and 0 terminates the shard.
_SHARD_ALPHABET = 258
_SHARD_RESULT_SCHEMA = (
    "key struct<doc_id: long, variant: int>, start long, stop long, undecided binary"
)


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    max_anchor_count: int = 128,
    shard_bytes: int = 3 << 20,
    memory_bytes: int = 128 << 20,
) -> DataFrame:
    """Return the `key` of each document with duplicate windows and the maximal `spans` (`start`, `stop`) they cover.

    The keyword-only arguments affect only speed and memory use. An anchor that occurs more than `max_anchor_count`
    times is salted across multiple shards. Tasks that exceed `memory_bytes` spill to `spark.worthcast.spillDir` if
    set, otherwise to the shared directory; the directory must be mounted on the executors.
    """
    if min_bytes < 1 or max_anchor_count < 2:
        raise ValueError("min_bytes must be 1 or more, and max_anchor_count 2 or more")
    spark = docs.sparkSession
    find_repeats = partial(
        _find_shard_repeats,
        min_bytes=min_bytes,
        spill=SpillConfig(_get_spill_dir(spark), memory_bytes),
    )
    chunks = _split_into_chunks(docs, min_bytes)
    max_anchor_offset = min_bytes // 2
    duplicate_spans = []
    while True:
        chunks = chunks.withColumn("piece", xxhash64("key", "start"))
        routes = store(
            route_windows(chunks, min_bytes, max_anchor_offset, max_anchor_count)
        )
        total_bytes, has_skew = routes.select(
            F.sum(col("stop") - col("first") + min_bytes), bool_or("crowded")
        ).first()
        num_tasks = task_count(spark)
        shards = _partition_into_shards(
            chunks,
            routes,
            min_bytes,
            num_tasks,
            math.ceil((total_bytes or 1) / num_tasks / shard_bytes),
        )
        shard_results = store(shards.mapInArrow(find_repeats, _SHARD_RESULT_SCHEMA))
        duplicate_spans.append(shard_results.filter("undecided IS NULL"))
        if not has_skew:
            return _merge_spans(reduce(DataFrame.union, duplicate_spans))
        chunks = shard_results.filter("undecided IS NOT NULL").select(
            "key", "start", col("undecided").alias("bytes")
        )
        max_anchor_offset //= 4


def cut_repeats(docs: DataFrame, min_bytes: int = 100, **tuning: int) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 length `n_bytes`, removed duplicate `spans`, and remaining bytes as `kept`.

    Windows are compared on the original input and never cross documents. Null or empty text has zero bytes. Rows with
    the same id and text count as one document and get the same result; different texts with the same id are ordered
    by hash, and null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    joined = join_on_document_key(
        docs, find_repeated_spans(docs, min_bytes, **tuning), "left"
    )
    content = text_or_empty("doc.text").cast("binary")
    spans = coalesce("found.spans", array())
    deduped_bytes = _remove_spans(content, spans, whole_characters=False).cast("binary")
    return joined.select(
        "doc.doc_id",
        F.length(content).alias("n_bytes"),
        spans.alias("spans"),
        deduped_bytes.alias("kept"),
    )


def drop_repeats(docs: DataFrame, min_bytes: int = 100, **tuning: int) -> DataFrame:
    """Remove duplicate spans from `text` as in `cut_repeats`, preserving all other columns.

    A character is removed entirely if any of its bytes is removed. Documents whose text is removed completely are
    dropped. Documents without duplicate spans are unchanged, even if their text is null or empty.
    """
    joined = join_on_document_key(
        docs, find_repeated_spans(docs, min_bytes, **tuning), "left"
    )
    spans = col("found.spans")
    deduped_text = _remove_spans(
        col("doc.text").cast("binary"), spans, whole_characters=True
    )
    text = when(spans.isNull(), col("doc.text")).otherwise(deduped_text).alias("text")
    remaining = joined.filter(spans.isNull() | (deduped_text != ""))
    return remaining.select(
        *(text if name == "text" else f"doc.{quoted(name)}" for name in docs.columns)
    )


def _get_spill_dir(spark: SparkSession) -> str:
    spill_uri = urlparse(spark.conf.get(SPILL_DIR, None) or get_shared_dir(spark))
    if spill_uri.scheme not in ("", "file"):
        raise WorthcastError(
            f"Set {SPILL_DIR} to a folder that is mounted on all executors"
        )
    return spill_uri.path


def _split_into_chunks(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split documents into overlapping chunks of bounded size, so that each window belongs to exactly one chunk."""
    contents = select_keyed_texts(docs).select(
        "key", col("text").cast("binary").alias("bytes")
    )
    starts = sequence(
        lit(0), F.length("bytes").cast("long") - min_bytes, lit(_PIECE_WINDOWS)
    )
    return (
        contents.filter(F.length("bytes") >= min_bytes)
        .withColumn("start", explode(starts))
        .withColumn(
            "bytes",
            substring("bytes", col("start") + 1, _PIECE_WINDOWS + min_bytes - 1),
        )
    )


def _partition_into_shards(
    chunks: DataFrame,
    routes: DataFrame,
    min_bytes: int,
    num_tasks: int,
    shards_per_task: int,
) -> DataFrame:
    """Repartition the routed passages and sort each partition by shard, then by corpus order."""
    first, stop = col("first"), col("stop")
    passage = substring("bytes", first + 1, stop - first + min_bytes - 1)
    return (
        chunks.join(routes, "piece")
        .select(
            "group",
            "crowded",
            "key",
            (col("start") + first).alias("start"),
            passage.alias("bytes"),
        )
        .repartition(num_tasks, "group")
        .withColumn("shard", pmod("group", lit(shards_per_task)))
        .sortWithinPartitions(
            "shard", asc_nulls_last("key.doc_id"), "key.variant", "start"
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("key").orderBy("start")
    continues_run = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    ) >= col("start")
    return (
        spans.withColumn(
            "run", F.sum(when(continues_run, 0).otherwise(1)).over(window_spec)
        )
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(content: Column, spans: Column, whole_characters: bool) -> Column:
    """Remove `spans` from `content` and concatenate the remaining bytes into a string."""

    def align_offset(data: Column, offset: Column, step: int) -> Column:
        aligned = offset + 3 * step
        for candidate in (offset + 2 * step, offset + step, offset):
            is_continuation_byte = substring(data, candidate + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            aligned = when(is_continuation_byte, aligned).otherwise(candidate)
        return aligned if whole_characters else offset

    def concat_gaps(data: Column) -> Column:
        starts = transform(
            array_prepend(spans["stop"], 0),
            lambda offset: align_offset(data, offset, 1),
        )
        stops = transform(
            array_append(spans["start"], F.length(data)),
            lambda offset: align_offset(data, offset, -1),
        )
        gaps = zip_with(
            starts,
            stops,
            lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
        )
        return array_join(gaps, "")

    return bind(content, concat_gaps)


def _find_shard_repeats(
    batches: Iterable[pa.RecordBatch], min_bytes: int, spill: SpillConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's duplicate spans. For salted passages, also yield the other spans as `undecided`."""
    shard_batches = _rebatch_by_shard(rebatch_by_size(batches, "bytes", spill.batch))
    for _, shard in groupby(shard_batches, lambda batch: batch["shard"][0].as_py()):
        with spill.file() as file:
            first_batch = next(shard)
            with pa.ipc.new_stream(file, first_batch.schema) as writer:
                for distinct, duplicates in _split_duplicate_passages(
                    chain([first_batch], shard), spill.share
                ):
                    writer.write(distinct)
                    yield _windows_to_spans(
                        duplicates,
                        _window_start_mask(duplicates, min_bytes),
                        min_bytes,
                        undecided=False,
                    )

            symbols = spill.joined(
                chain(map(_encode_symbols, _read_spilled_batches(file)), [np.zeros(1)]),
                np.uint16,
            )
            is_window = spill.joined(
                (
                    _window_start_mask(batch, min_bytes)
                    for batch in _read_spilled_batches(file)
                ),
                bool,
            )
            is_first, start = (
                _mark_earliest_windows(symbols, is_window, min_bytes, spill),
                0,
            )
            for batch in _read_spilled_batches(file):
                batch_slice = slice(start, start + _symbol_offsets(batch)[-1])
                yield _windows_to_spans(
                    batch,
                    is_window[batch_slice] & ~is_first[batch_slice],
                    min_bytes,
                    undecided=False,
                )
                yield _windows_to_spans(
                    batch, is_first[batch_slice], min_bytes, undecided=True
                )
                start = batch_slice.stop


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by shard, dropping the extra passages produced by duplicate input rows."""
    last_key = None
    for batch in batches:
        passage_keys = list(
            zip(
                batch["key"].to_pylist(),
                batch["start"].to_pylist(),
                batch["group"].to_pylist(),
            )
        )
        batch = batch.filter(
            [
                key != prev_key
                for key, prev_key in zip(passage_keys, [last_key, *passage_keys])
            ]
        )
        last_key = passage_keys[-1]
        yield from (
            batch.filter(pc.equal(batch["shard"], shard))
            for shard in pc.unique(batch["shard"])
        )


def _split_duplicate_passages(
    batches: Iterable[pa.RecordBatch], memory_bytes: int
) -> Iterator[tuple[pa.RecordBatch, ...]]:
    """Split each batch into new and duplicate passages. A passage evicted from the cache is just sorted again."""
    seen, seen_bytes = set(), 0
    for batch in batches:
        is_duplicate = np.ones(len(batch), bool)
        for row, passage in enumerate(batch["bytes"].to_pylist()):
            if passage not in seen:
                seen.add(passage)
                is_duplicate[row], seen_bytes = False, seen_bytes + len(passage)
        yield batch.filter(~is_duplicate), batch.filter(is_duplicate)
        if seen_bytes > memory_bytes:
            seen, seen_bytes = set(), 0


def _read_spilled_batches(file) -> pa.RecordBatchReader:
    file.seek(0)
    return pa.ipc.open_stream(file)


def _encode_symbols(passages: pa.RecordBatch) -> np.ndarray:
    data, offsets = flatten_bytes(passages["bytes"])
    return np.insert(data.astype(np.uint16) + 2, offsets[1:], 1)


def _symbol_offsets(passages: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(passages["bytes"])[1] + np.arange(len(passages) + 1)


def _window_start_mask(passages: pa.RecordBatch, min_bytes: int) -> np.ndarray:
    offsets = _symbol_offsets(passages)
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1]) > min_bytes


def _mark_earliest_windows(
    symbols: np.ndarray, is_window: np.ndarray, min_bytes: int, spill: SpillConfig
) -> np.ndarray:
    """Mark the earliest window in each run of sorted suffixes with a common prefix of `min_bytes` symbols."""
    sentinel = len(symbols) - 1
    is_first = spill.zeros(len(symbols), bool)
    earliest = np.array([sentinel])
    for suffixes in sorted_suffixes(symbols, _SHARD_ALPHABET, min_bytes, spill):
        window_starts = np.where(
            is_window.take(suffixes["position"], mode="clip"),
            suffixes["position"],
            sentinel,
        )
        # The last run in a batch may continue into the next batch.
        run_starts = np.flatnonzero(np.append(True, suffixes["lcp"] < min_bytes))
        earliest = np.minimum.reduceat(
            np.append(earliest[-1], window_starts), run_starts
        )
        is_first[earliest[:-1]] = True
    is_first[earliest[-1]] = True
    return is_first


def _windows_to_spans(
    passages: pa.RecordBatch, mask: np.ndarray, min_bytes: int, undecided: bool
) -> pa.RecordBatch:
    """Convert runs of windows selected by `mask` into byte spans within their documents."""
    offsets = _symbol_offsets(passages)
    if undecided:
        mask = mask & np.repeat(
            passages["crowded"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
    run_starts, run_stops = (
        np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    start = passages["start"].to_numpy()[rows] + run_starts - offsets[rows]
    length = run_stops - run_starts + min_bytes - 1
    content = pa.nulls(len(rows), pa.binary())
    if undecided and len(rows):
        data = flatten_bytes(passages["bytes"])[0][
            expand_ranges(run_starts - rows, length)
        ]
        content = pa.array(
            [part.tobytes() for part in np.split(data, np.cumsum(length)[:-1])],
            pa.binary(),
        )
    key = (
        passages["key"]
        .take(rows)
        .cast(pa.struct({"doc_id": pa.int64(), "variant": pa.int32()}))
    )
    return pa.record_batch(
        {"key": key, "start": start, "stop": start + length, "undecided": content}
    )
