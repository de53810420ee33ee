"""Near-duplicate detection with SimHash and the pigeonring filter of Qin and Xiao.

Split the bits of a fingerprint into a ring of `m` segments. If two fingerprints differ in at most `d` bits, there is
a segment from which every chain of `n` consecutive segments has at most `n * d / m` differing bits. Short chains
have a distance threshold of zero, so their bits serve as the bucket key. Longer chains prune the candidate pairs
in each bucket, and only the remaining pairs get the full Hamming distance check.

An oversized bucket is split the same way, using the ring of bits that are not yet in its key. Splitting loses no
edges, and because fingerprints are deduplicated first, every bucket eventually becomes small.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    struct,
    translate,
)

from worthcast.functions.sql import join_expressions
from worthcast.llm.arrays import rebatch_by_size
from worthcast.llm.components import connected_components, build_star_edges
from worthcast.llm.corpus import (
    join_on_document_key,
    select_keyed_texts,
    store,
    split_words,
)

FINGERPRINT_BITS = 64
_MAX_PAIRS_PER_CHUNK = 1 << 24


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    max_bucket_size: int = 512,
) -> DataFrame:
    """Return each document's `key`, `doc_id`, `fingerprint`, `component_id` and whether it `is_first` in its component.

    Fingerprints within Hamming distance `max_bits` are connected, and a component is identified by its smallest id.
    `max_bucket_size` affects only performance. Text shorter than a shingle counts as one shingle. Null, empty or
    blank text has fingerprint zero. Rows with the same id and text are deduplicated. Null ids sort last, so
    `component_id` is null only if every id in the component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    fingerprints_df = store(compute_simhash_fingerprints(docs, shingle_words))
    sort_key = struct(col("key.doc_id").isNull(), "key")
    distinct_df = store(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("place"))
    )
    roots_df = connected_components(
        build_similarity_edges(distinct_df, max_bits, max_bucket_size)
    ).toDF("fingerprint", "root")
    members_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives_df = members_df.groupBy("root").agg(
        F.min("place")["key"].alias("first")
    )
    return fingerprints_df.join(
        members_df.join(representatives_df, "root"), "fingerprint"
    ).select(
        "key",
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_by_simhash` component, preserving all columns."""
    representatives_df = (
        cluster_by_simhash(docs, shingle_words, max_bits)
        .filter("is_first")
        .select("key")
    )
    matched_df = join_on_document_key(docs, representatives_df, "inner").select(
        "found.key", struct("doc.*").alias("row")
    )
    return matched_df.dropDuplicates(["key"]).select("row.*")


def compute_simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's `key` and `fingerprint`: the bits set in over half of its shingles' XXH64 hashes."""
    words = split_words(translate("text", ascii_uppercase, ascii_lowercase))
    shingle = f"concat_ws(' ', {join_expressions(f'get(words, start + {offset})' for offset in range(shingle_words))})"
    # Each sum packs the counts for two bit positions into its low and high 32 bits.
    bit_counts = [
        expr(f"sum(shiftrightunsigned(hash, {bit}) & {1 << 32 | 1}L) AS ones{bit}")
        for bit in range(32)
    ]
    majority_bits = (
        f"if(2 * (shiftright(ones{bit % 32}, {bit & 32}) & {(1 << 32) - 1}L) > shingles, shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    return (
        select_keyed_texts(docs)
        .select("key.*", words.alias("words"))
        .withColumn(
            "start",
            explode(sequence(lit(0), greatest(size("words") - shingle_words, lit(0)))),
        )
        .withColumn("hash", expr(f"if(size(words) > 0, xxhash64({shingle}), 0L)"))
        .groupBy("doc_id", "variant")
        .agg(count("*").alias("shingles"), *bit_counts)
        .selectExpr(
            "struct(doc_id, variant) AS key",
            f"aggregate(array({join_expressions(majority_bits)}), 0L, (bits, bit) -> bits | bit) AS fingerprint",
        )
    )


def build_similarity_edges(
    distinct_df: DataFrame, max_bits: int, max_bucket_size: int = 512
) -> DataFrame:
    """Return (`high`, `low`) edges giving the same components as all distinct `fingerprint` pairs within `max_bits`."""
    if not 0 <= max_bits < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_bits must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    bucket_keys = ["chains", "value"]
    entries_df, key_masks, final_dfs = (
        distinct_df.selectExpr("fingerprint", "0L AS keyed"),
        [0],
        [],
    )
    while key_masks:
        rings_sql = join_expressions(
            f"{mask}L, {_to_long_literal(_build_chain_masks(mask, max_bits))}"
            for mask in key_masks
        )
        entries_df = entries_df.selectExpr(
            "fingerprint", f"explode(map({rings_sql})[keyed]) AS chains"
        )
        entries_df = entries_df.withColumn("value", expr("fingerprint & chains[0]"))
        # A ring needs at least one bit per segment. With fewer free bits, the bucket cannot be large.
        should_split = f"count > {max_bucket_size} AND bit_count(~chains[0]) > {2 * max_bits} AS splits"
        sizes_df = (
            entries_df.groupBy(bucket_keys)
            .count()
            .filter("count > 1")
            .selectExpr(*bucket_keys, should_split)
        )
        bucketed_df = store(entries_df.join(sizes_df, bucket_keys))
        final_dfs.append(bucketed_df.filter("NOT splits"))
        entries_df = (
            bucketed_df.filter("splits")
            .selectExpr("fingerprint", "chains[0] AS keyed")
            .distinct()
        )
        key_masks = (
            bucketed_df.filter("splits").selectExpr("collect_set(chains[0])").first()[0]
        )
    buckets_df = (
        reduce(DataFrame.union, final_dfs)
        .groupBy(bucket_keys)
        .agg(collect_set("fingerprint").alias("members"))
    )
    return buckets_df.mapInArrow(
        partial(
            _emit_bucket_edges, portion=_MAX_PAIRS_PER_CHUNK // max_bucket_size + 1
        ),
        "high long, low long",
    )


def _build_chain_masks(key_mask: int, max_bits: int) -> list[list[int]]:
    """Return the longest chain's mask for each start and distance threshold, on the ring of bits outside `key_mask`.

    With `2 * max_bits + 1` segments, the longest chain for threshold `t` has `2 * t + 2`. The last is the full ring.
    """
    free_bits = [1 << bit for bit in range(FINGERPRINT_BITS) if not key_mask >> bit & 1]
    n_segments = 2 * max_bits + 1
    segments = [
        sum(
            free_bits[
                len(free_bits)
                * i
                // n_segments : len(free_bits)
                * (i + 1)
                // n_segments
            ]
        )
        for i in range(n_segments)
    ]
    prefix_masks = (
        list(accumulate(segments[start:] + segments[:start], initial=key_mask))
        for start in range(n_segments)
    )
    return [
        [masks[min(2 * threshold + 2, n_segments)] for threshold in range(max_bits + 1)]
        for masks in prefix_masks
    ]


def _to_long_literal(value: list | int) -> str:
    if isinstance(value, list):
        return f"array({join_expressions(map(_to_long_literal, value))})"
    return f"{(value + (1 << 63)) % (1 << 64) - (1 << 63)}L"


def _emit_bucket_edges(
    batches: Iterable[pa.RecordBatch], portion: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "members", portion):
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        chain_masks = np.repeat(
            batch["chains"].flatten().to_numpy().reshape(len(batch), -1).T,
            sizes,
            axis=1,
        )
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        active = np.arange(len(members))
        pairs = []
        for offset in range(1, sizes.max()):
            candidates = active = active[active + offset < bucket_ends[active]]
            for threshold, masks in enumerate(chain_masks):
                diff_bits = (
                    members[candidates] ^ members[candidates + offset]
                ) & masks[candidates]
                candidates = candidates[
                    np.bitwise_count(diff_bits.view(np.uint64)) <= threshold
                ]
            pairs.append([members[candidates], members[candidates + offset]])
        yield pa.record_batch(
            list(build_star_edges(*np.concatenate(pairs, axis=1))), ["high", "low"]
        )
