"""A fastText-style quality classifier with supervised subword embeddings (Joulin et al., "Bag of Tricks").

Words, word n-grams and within-word character n-grams are hashed into an embedding table. Each document is represented
by the mean of its embeddings and classified by a softmax layer. The embeddings and the layer are trained jointly.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from worthcast.llm.arrays import code_points, logistic, range_sums
from worthcast.llm.classifiers import (
    Example,
    clean_labels,
    fit_sgd,
    sample_labelled_documents,
    ngram_hashes,
    predictions,
)

_CHAR_NGRAMS = range(3, 6)
_WORD_NGRAMS = range(1, 3)
_REPETITION_GAPS = range(1, 4)
_BUCKET_BITS = 17
_NUM_CLASSES = 2
_LEARNING_RATE = 0.5
_ROUNDS = 3
_SPACE = np.uint32(32)


class QualityModel(NamedTuple):
    """Model weights: one embedding per hash bucket and one output vector per class."""

    embeddings: np.ndarray
    output: np.ndarray

    def scorer(self):
        """Return a function that maps texts to the probability of class 1.

        Mean pooling and the output layer are both linear, so each bucket's margin contribution can be precomputed.
        """
        margins = self.embeddings @ (self.output[1] - self.output[0])

        def score_texts(texts: list[str]) -> np.ndarray:
            feature_groups = list(_extract_features(texts))
            margin_sums = sum(
                range_sums(margins.take(buckets), offsets)
                for buckets, offsets in feature_groups
            )
            return logistic(
                margin_sums / sum(np.diff(offsets) for _, offsets in feature_groups)
            )

        return score_texts


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 15_000, dimensions: int = 8
) -> QualityModel:
    """Train on a sample of at most `max_examples` documents, joined to their `label` (1 = good) on `doc_id`.

    Rows with null labels or ids are dropped, and null text is treated as empty. With no labels, every text scores 0.5.
    """
    initial_weights = np.zeros(
        ((1 << _BUCKET_BITS) + _NUM_CLASSES, dimensions), np.float32
    )
    initial_weights[-_NUM_CLASSES:] = np.random.default_rng(0).normal(
        0, dimensions**-0.5, (_NUM_CLASSES, dimensions)
    )
    weights = fit_sgd(
        sample_labelled_documents(docs, clean_labels(labels), max_examples),
        initial_weights,
        _build_examples,
        _sgd_step,
        _ROUNDS,
    )
    return QualityModel(weights[:-_NUM_CLASSES], weights[-_NUM_CLASSES:])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id`, full-text `score` in [0, 1], and `predicted` (1 if the score is at least 0.5).

    Null or empty text has only the end-of-text feature shared by all texts. Duplicate rows and rows with null ids
    are preserved. Other columns are ignored, and empty input returns no rows.
    """
    return predictions(docs, model.scorer())


def _extract_features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the hash bucket of every occurrence and the offsets that delimit the texts."""
    chars, offsets = code_points([f" {text} " for text in texts])
    chars = np.maximum(chars, _SPACE)
    in_word = np.append(chars != _SPACE, np.zeros(_CHAR_NGRAMS.stop, bool))
    yield np.zeros(len(texts), np.uint32), np.arange(len(texts) + 1)

    is_subword = np.ones(len(chars), bool)
    for size, hashes in ngram_hashes(chars, _CHAR_NGRAMS):
        is_subword &= in_word[size - 2 : size - 2 + len(chars)]
        positions = np.flatnonzero(is_subword)
        yield hashes.take(positions) >> 32 - _BUCKET_BITS, np.searchsorted(
            positions, offsets
        )
        if size == _CHAR_NGRAMS.start:
            # Hash each word by summing its trigram hashes.
            word_starts = np.flatnonzero(is_subword & ~in_word[: len(chars)])
            word_hashes = np.add.reduceat(
                hashes * is_subword, word_starts, dtype=np.uint32
            )

    word_offsets = np.searchsorted(word_starts, offsets)
    words_remaining = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
        len(word_hashes)
    )
    for size, hashes in ngram_hashes(word_hashes, _WORD_NGRAMS):
        positions = np.flatnonzero(words_remaining >= size)
        yield hashes.take(positions) >> 32 - _BUCKET_BITS, np.searchsorted(
            positions, word_offsets
        )
    # N-grams with the same first and last word also share one bucket per size, to detect repetition of unseen words.
    for gap in _REPETITION_GAPS:
        positions = np.flatnonzero(
            (word_hashes[:-gap] == word_hashes[gap:]) & (words_remaining[:-gap] > gap)
        )
        yield np.full(len(positions), gap, np.uint32), np.searchsorted(
            positions, word_offsets
        )


def _build_examples(texts: list[str], labels: list[int]) -> Iterator[Example]:
    feature_groups = list(_extract_features(texts))
    for row, label in enumerate(labels):
        row_buckets = np.concatenate(
            [
                buckets[offsets[row] : offsets[row + 1]]
                for buckets, offsets in feature_groups
            ]
        )
        buckets, counts = np.unique(row_buckets, return_counts=True)
        yield Example(
            buckets.astype(np.int64),
            (counts / len(row_buckets)).astype(np.float32),
            label,
        )


def _sgd_step(parameters: np.ndarray, example: Example, decay: float) -> None:
    """Apply one in-place SGD step on the cross-entropy loss.

    The embedding update is scaled so that its effect on the mean embedding is independent of document length.
    """
    embeddings = parameters.take(example.buckets, axis=0)
    output = parameters[-_NUM_CLASSES:]
    frequencies = example.values
    mean_embedding = frequencies @ embeddings
    exp_logits = np.exp((logits := output @ mean_embedding) - logits.max())
    step = np.float32(_LEARNING_RATE * decay) * (
        (np.arange(_NUM_CLASSES) == example.label) - exp_logits / exp_logits.sum()
    )
    parameters[example.buckets] = embeddings + np.outer(
        frequencies / (frequencies @ frequencies), step @ output
    )
    output += 0.01 * np.outer(step, mean_embedding)
