"""Toxicity detection with a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

The method follows Wang and Manning, "Baselines and Bigrams". Each feature is a hashed n-gram of a
lowercased, space-padded word, scaled by the log ratio of its document frequency in toxic and clean
documents. Term frequency is saturated, which distinguishes sustained abuse in a long text from an
incidental match.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthcast.llm.arrays import code_points, logistic
from worthcast.llm.classifiers import (
    Example,
    clean_labels,
    fit_sgd,
    sample_labelled_documents,
    ngram_hashes,
    predictions,
    score_column,
    iter_text_batches,
)
from worthcast.llm.corpus import store, text_or_empty
from worthcast.operators.skew import lookup_join
from worthcast.runtime import collect_bounded

_NGRAM_SIZES = range(4, 7)
_BUCKET_BITS = 20
# Every document has this bucket, so it holds the per-class document counts and its weight is the intercept.
_INTERCEPT_BUCKET = 0
_LEARNING_RATE = 0.3
_TRAINING_ROUNDS = 3
_SHRINKAGE_STD_ERRORS = 1.5
# BM25-style term frequency saturation: one occurrence has value 1, and repeats add at most this much in total.
_SATURATION = 6
_SPACE = np.uint32(32)


class ToxicityModel(NamedTuple):
    """A linear model with one weight per n-gram bucket, premultiplied by the bucket's log-count ratio."""

    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        margins = [
            (self.weights.take(buckets) * values).sum()
            for buckets, values in _extract_features(texts, self.weights)
        ]
        return logistic(np.array(margins))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train on the documents whose `doc_id` has a `label` (1 means toxic).

    Log-count ratios use all labelled documents. The linear weights are fitted on a sample of at most `max_examples`.
    Null labels and ids are dropped, and null text is treated as empty. With no labels, all scores are just below 0.5.
    """
    labels = store(clean_labels(labels))
    labelled_df = lookup_join(
        docs.select("doc_id", text_or_empty().alias("text")),
        labels,
        ["doc_id"],
        "inner",
    )
    counts_df = labelled_df.mapInArrow(
        _count_ngrams, "bucket long, clean long, toxic long"
    ).groupBy("bucket")
    counts_df = counts_df.agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    table = collect_bounded(counts_df, 1 << _BUCKET_BITS, "table of n-grams")
    counts = np.zeros((2, 1 << _BUCKET_BITS))
    counts[:, table["bucket"].to_numpy()] = (
        table["clean"].to_numpy(),
        table["toxic"].to_numpy(),
    )
    ratios = compute_log_count_ratios(counts)

    def iter_examples(texts: list[str], batch_labels: list[int]) -> Iterator[Example]:
        for (buckets, values), label in zip(
            _extract_features(texts, ratios), batch_labels
        ):
            yield Example(
                buckets, ratios.take(buckets) * values.astype(np.float32), label
            )

    initial_weights = np.zeros_like(ratios)
    initial_weights[_INTERCEPT_BUCKET] = np.log(
        (counts[1, _INTERCEPT_BUCKET] + 1) / (counts[0, _INTERCEPT_BUCKET] + 1.1)
    )
    sample = sample_labelled_documents(docs, labels, max_examples)
    return ToxicityModel(
        ratios
        * fit_sgd(
            sample, initial_weights, iter_examples, _update_weights, _TRAINING_ROUNDS
        )
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, full-text `score` from 0 to 1, and `predicted` (1 if the score is at least 0.5).

    Null text is treated as empty and scored by the intercept alone. Duplicate rows and null ids get no special
    handling. Other columns are ignored, and empty input returns no rows.
    """
    return predictions(docs, model.scores)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns."""
    return docs.filter(score_column(model.scores) < threshold)


def compute_log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each bucket's log-count ratio from its clean and toxic document counts.

    Each ratio is shrunk towards zero by a multiple of its standard error. Otherwise, thousands of n-grams that
    correlate with a class by chance would outweigh the few offensive ones in a long text.
    """
    totals = counts[:, [_INTERCEPT_BUCKET]] + 1
    smoothed = counts + 2 * totals / totals.sum()
    ratios = np.log(smoothed[1] / totals[1]) - np.log(smoothed[0] / totals[0])
    shrunk = np.sign(ratios) * np.maximum(
        np.abs(ratios) - _SHRINKAGE_STD_ERRORS * np.sqrt((1 / smoothed).sum(axis=0)), 0
    )
    shrunk[_INTERCEPT_BUCKET] = 1
    return shrunk.astype(np.float32)


def _extract_features(
    texts: list[str], scales: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and saturated term frequencies, skipping buckets whose scale is zero."""
    for buckets in _hash_ngrams(texts):
        unique_buckets, counts = np.unique(
            buckets.compress(scales.take(buckets) != 0), return_counts=True
        )
        yield unique_buckets, counts * (_SATURATION + 1) / (counts + _SATURATION)


def _hash_ngrams(texts: list[str]) -> Iterator[np.ndarray]:
    """Return the hash buckets of each text's n-grams, including the intercept bucket exactly once."""
    chars, offsets = code_points([f" {text.lower()} " for text in texts])
    in_word = np.append(chars > _SPACE, np.zeros(_NGRAM_SIZES.stop, bool))
    buckets_by_size = []
    for size, hashes in ngram_hashes(np.maximum(chars, _SPACE), _NGRAM_SIZES):
        positions = np.flatnonzero(
            reduce(
                np.logical_and,
                (in_word[i : i + len(chars)] for i in range(1, size - 1)),
            )
        )
        buckets = np.maximum(
            hashes.take(positions) >> 32 - _BUCKET_BITS, _INTERCEPT_BUCKET + 1
        )
        buckets_by_size.append(
            np.split(buckets, np.searchsorted(positions, offsets[1:]))[:-1]
        )
    return (
        np.concatenate([np.array([_INTERCEPT_BUCKET], np.uint32), *parts])
        for parts in zip(*buckets_by_size)
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int64)
    for batch in iter_text_batches(batches):
        for buckets, label in zip(
            _hash_ngrams(batch["text"].to_pylist()), batch["label"].to_pylist()
        ):
            # Repeated buckets all write the same new count, so each document is counted once per bucket.
            counts[label].put(buckets, counts[label].take(buckets) + 1)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _update_weights(weights: np.ndarray, example: Example, decay: float) -> None:
    current_weights = weights.take(example.buckets)
    error = example.label - logistic(current_weights @ example.values)
    weights[example.buckets] = (
        current_weights + _LEARNING_RATE * decay * error * example.values
    )
