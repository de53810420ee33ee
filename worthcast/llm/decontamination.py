"""Detect benchmark contamination in documents using only built-in DataFrame functions.

1. Compute a SimHash fingerprint of the shingle-length window at every word position in documents and items.
2. Split each fingerprint into `radius + 1` blocks. Two fingerprints within Hamming distance `radius` share at
   least one block, so joining on the blocks finds every such pair.
3. A passage's similarity is bounded above by the fraction of the item's weight covered by its matched windows.
   Compute the exact similarity for every passage whose bound meets the threshold.

A shared shingle always produces a candidate pair, so no step introduces false negatives; with a longer window, an
edit could break the match. Words are uppercased runs of letters and digits. Fingerprints are built from overlapping
phrases, because a common word would otherwise determine every bit in such a short window.
"""

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from worthcast.functions.sql import join_expressions
from worthcast.llm.corpus import (
    bind,
    join_on_document_key,
    select_keyed_texts,
    store,
    text_or_empty,
)
from worthcast.operators.skew import lookup_join

_MIN_ITEM_WORDS = 4
# Must be odd to avoid ties in the per-bit majority vote, and below 64 so that each count fits in a byte.
_PHRASES_PER_WINDOW = 3
_BYTE_LSB_MASK = 0x0101010101010101


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    radius: int = 5,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    max_index_rows: int = 1_000_000,
) -> DataFrame:
    """Return the best match per document and benchmark item: `key`, `doc_id`, `item_id`, `similarity`, `start_word`.

    Similarity is the weighted Jaccard index between the shingles of the item and of a passage with the same word
    count. Shingles are weighted by length, and passages may be truncated at either end of the document. The result
    equals a brute-force comparison at every word position, ignoring case and punctuation; `radius` only widens the
    candidate set. The index is broadcast in chunks of about `max_index_rows` rows, with one document scan per chunk.

    Null and empty documents never match. Items shorter than one shingle or four words are skipped because they can
    occur by chance. Duplicate documents and items count once, and null ids are valid ids. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if not 0 <= radius < 32:
        raise ValueError("radius must be from 0 to 31")
    items = items.select(
        "item_id", _tokenize(text_or_empty()).alias("words")
    ).distinct()
    items = items.filter(F.size("words") >= max(shingle_words, _MIN_ITEM_WORDS))
    items = store(items.withColumn("item", xxhash64("item_id", "words")))
    num_shingles = (
        items.select(F.sum(F.size("words") - shingle_words + 1)).first()[0] or 0
    )
    num_chunks = math.ceil(num_shingles * (radius + 1) / max_index_rows) or 1
    size = _PHRASES_PER_WINDOW if shingle_words >= _PHRASES_PER_WINDOW else 1

    def build_blocks(df: DataFrame) -> DataFrame:
        return _explode_fingerprint_blocks(
            _fingerprint_windows(df, [size], phrase_words=shingle_words - size + 1),
            radius,
        )

    shingles = array_distinct(_shingles(col("words"), shingle_words))
    texts = select_keyed_texts(docs)
    shingles_df = items.select("item", posexplode(shingles).alias("offset", "shingle"))
    shingles_df = shingles_df.selectExpr(
        "item", "offset", "length(shingle) AS weight", "split(shingle, ' ') AS words"
    )
    index = store(
        build_blocks(shingles_df).selectExpr(
            "block", "item", "offset", "weight", "fingerprint AS item_print"
        )
    )
    probes = build_blocks(texts.select("key", _tokenize(col("text")).alias("words")))
    chunk_id = pmod(F.hash("item", "offset"), num_chunks)
    chunk_pairs = (
        _find_candidate_positions(probes, index.filter(chunk_id == i), radius)
        for i in range(num_chunks)
    )
    pairs = reduce(DataFrame.union, map(store, chunk_pairs))

    hits = pairs.groupBy("key", "item", "start").agg(F.max("weight").alias("weight"))
    hits = hits.groupBy("key", "item").agg(
        sort_array(collect_list(struct("start", "weight"))).alias("hits")
    )
    item_stats = items.select(
        "item",
        F.size("words").alias("length"),
        _shingle_weight(shingles).alias("total"),
    )
    starts = explode(_candidate_starts(shingle_words, min_similarity)).alias("start")
    candidates = store(
        lookup_join(hits, item_stats, ["item"], "inner").select(
            "key", "item", "length", starts
        )
    )
    spans = candidates.groupBy("key").agg(
        collect_set(struct("item", "start", "length")).alias("places")
    )
    # Few documents have candidate matches, so filter first to avoid shuffling the text of the rest.
    candidate_docs = lookup_join(
        texts, candidates.select("key").distinct(), ["key"], "inner"
    )
    passages = candidate_docs.join(spans, "key").select(
        "key", inline(bind(_tokenize(col("text")), _slice_passages))
    )
    item_texts = items.select(
        "item", "item_id", array_join("words", " ").alias("original")
    )
    similarity = _weighted_jaccard(col("passage"), col("original"), shingle_words)
    return (
        lookup_join(passages, item_texts, ["item"], "inner")
        .groupBy("key", "item_id")
        .agg(
            F.max(
                struct(
                    similarity.alias("similarity"), (-col("start")).alias("earliness")
                )
            ).alias("best")
        )
        .filter(col("best.similarity") >= min_similarity)
        .select(
            "key",
            "key.doc_id",
            "item_id",
            "best.similarity",
            (-col("best.earliness")).alias("start_word"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **kwargs) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all input columns."""
    return join_on_document_key(
        docs,
        store(find_contamination(docs, items, **kwargs).select("key")),
        "left_anti",
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(upper(text), lit(r"[\p{L}\p{N}]+"), 0)


def _fingerprint_windows(
    df: DataFrame, sizes: list[int], stride: int = 1, phrase_words: int = 1
) -> DataFrame:
    """Explode `words` into sliding windows with `start`, `size` and `fingerprint`, preserving the other columns.

    A window starts every `stride` words and contains `size` phrases of `phrase_words` words, each offset by one word.

    Lane `k` packs bits `k`, `k + 8`, ... of a hash into one byte each, so one addition updates eight bit counters.
    Windows with the same start are nested, so longer windows reuse the partial counts of shorter ones.
    """
    other_cols = [name for name in df.columns if name != "words"]
    max_size = sizes[-1]
    lane_counts = (
        " + ".join(
            f"(shiftright(hash{i}, {lane}) & {_BYTE_LSB_MASK}L)"
            for i in range(prev_size, size)
        )
        + f" AS ones{size}_{lane}"
        for prev_size, size in pairwise([0, *sizes])
        for lane in range(8)
    )

    def build_majority_expr(size: int, lane: int) -> str:
        counts = " + ".join(
            f"ones{segment_end}_{lane}" for segment_end in sizes if segment_end <= size
        )
        return f"shiftleft(shiftright({counts} + {(63 - size // 2) * _BYTE_LSB_MASK}L, 6) & {_BYTE_LSB_MASK}L, {lane})"

    fingerprints = (
        f"{' | '.join(build_majority_expr(size, lane) for lane in range(8))} AS print{size}"
        for size in sizes
    )
    windows = join_expressions(
        f"named_struct('size', {size}, 'fingerprint', print{size})" for size in sizes
    )

    def build_phrase_hash_expr(offset: int) -> str:
        word_hashes = join_expressions(
            f"coalesce(get(hashes, start + {offset + i}), 0L)"
            for i in range(phrase_words)
        )
        return f"xxhash64({word_hashes})" if phrase_words > 1 else word_hashes

    phrase_hashes = (f"{build_phrase_hash_expr(i)} AS hash{i}" for i in range(max_size))
    num_phrases = f"size(hashes) - {phrase_words - 1}"
    starts = f"explode(sequence(0, greatest({num_phrases} - {sizes[0]}, 0), {stride})) AS start"
    return (
        df.selectExpr(*other_cols, "transform(words, word -> xxhash64(word)) AS hashes")
        .selectExpr("*", starts)
        .selectExpr(
            *other_cols, "start", f"{num_phrases} - start AS remaining", *phrase_hashes
        )
        .selectExpr(*other_cols, "start", "remaining", *lane_counts)
        .selectExpr(*other_cols, "start", "remaining", *fingerprints)
        .selectExpr(*other_cols, "start", "remaining", f"inline(array({windows}))")
        .filter("size <= remaining")
        .drop("remaining")
    )


def _explode_fingerprint_blocks(windows: DataFrame, radius: int) -> DataFrame:
    """Emit one row per fingerprint block, with a `block` join key that hashes its bits, offset and window size."""
    boundaries = [64 * i // (radius + 1) for i in range(radius + 2)]
    blocks = (
        f"xxhash64(shiftleft(shiftright(fingerprint, {low}), {64 - high + low}) ^ (size * 64 + {low}))"
        for low, high in pairwise(boundaries)
    )
    return windows.selectExpr(
        "*", f"explode(array({join_expressions(blocks)})) AS block"
    )


def _find_candidate_positions(
    probes: DataFrame, index: DataFrame, radius: int
) -> DataFrame:
    """Find the `start` of each document window within Hamming distance `radius` of an `item` window."""
    matches = probes.join(broadcast(index), "block").filter(
        f"bit_count(fingerprint ^ item_print) <= {radius}"
    )
    return matches.drop(
        "block", "size", "fingerprint", "offset", "item_print"
    ).distinct()


def _candidate_starts(shingle_words: int, min_similarity: float) -> Column:
    """Return the start positions of all `length`-word passages that could match the item.

    A passage qualifies if its `hits`, which must be sorted, cover at least `min_similarity` of the `total` weight.
    """
    max_offset = col("length") - shingle_words

    def meets_threshold(acc: Column) -> Column:
        return acc["weight"] / col("total") >= min_similarity

    def add_hit(acc: Column, hit: Column) -> Column:
        updated = struct(
            hit["start"].alias("last"), (acc["weight"] + hit["weight"]).alias("weight")
        )
        return when(meets_threshold(acc), acc).otherwise(updated)

    def get_starts_for_first_hit(hit: Column, hit_index: Column) -> Column:
        initial = struct(
            hit["start"].alias("last"), lit(0).cast("long").alias("weight")
        )

        def get_start_range(acc: Column) -> Column:
            earliest = greatest(
                acc["last"] - max_offset, get("hits", hit_index - 1)["start"] + 1
            )
            return when(
                meets_threshold(acc) & (earliest <= hit["start"]),
                sequence(earliest, hit["start"]),
            )

        hit_indices = sequence(
            hit_index, least(hit_index + max_offset, F.size("hits") - 1)
        )
        return aggregate(
            hit_indices,
            initial,
            lambda acc, i: add_hit(acc, get("hits", i)),
            get_start_range,
        )

    return flatten(array_compact(transform("hits", get_starts_for_first_hit)))


def _slice_passages(words: Column) -> Column:
    """Extract the passage for each span in `places`, clipping spans that extend past either end of the document."""

    def slice_passage(span: Column) -> Column:
        start = greatest(span["start"], lit(0))
        tokens = F.slice(words, start + 1, span["start"] + span["length"] - start)
        return struct(
            span["item"].alias("item"),
            start.alias("start"),
            array_join(tokens, " ").alias("passage"),
        )

    return transform("places", slice_passage)


def _shingles(words: Column, shingle_words: int) -> Column:
    starts = sequence(lit(1), greatest(F.size(words) - shingle_words + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, shingle_words), " ")
    )


def _shingle_weight(shingles: Column) -> Column:
    return aggregate(
        shingles, lit(0).cast("long"), lambda acc, shingle: acc + length(shingle)
    )


def _weighted_jaccard(left: Column, right: Column, shingle_words: int) -> Column:
    shingles = transform(
        array(split(left, " "), split(right, " ")),
        lambda words: _shingles(words, shingle_words),
    )
    return bind(
        shingles,
        lambda pair: _shingle_weight(array_intersect(pair[0], pair[1]))
        / _shingle_weight(array_union(pair[0], pair[1])),
    )
