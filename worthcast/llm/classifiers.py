"""Shared text classifier utilities: n-gram hashing, labelled sampling and sharded stochastic gradient descent."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from worthcast.llm.arrays import rebatch_by_size
from worthcast.llm.corpus import sample_rows, store, text_or_empty

HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_BATCH_BYTES = 1 << 17
_SHARD_ROWS = 2_500


class Example(NamedTuple):
    """A document's distinct feature buckets, their values, and its label."""

    buckets: np.ndarray
    values: np.ndarray
    label: int


def ngram_hashes(symbols: np.ndarray, sizes: range) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size with the 32-bit hash of the n-gram at every position.

    The input is zero-padded at the end. The high bits of each hash are the best distributed.
    """
    padded = np.append(symbols, np.zeros(sizes[-1], np.uint32))
    hashes = np.ones(len(symbols), np.uint32)
    for size in range(1, sizes.stop):
        hashes = (
            (hashes ^ hashes >> 15) + padded[size - 1 : size - 1 + len(symbols)]
        ) * HASH_MULTIPLIER
        if size in sizes:
            yield size, hashes


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch by `text` size so that each batch's features fit in the CPU cache."""
    return rebatch_by_size(batches, "text", _BATCH_BYTES)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one binary `label` per `doc_id`, dropping rows with nulls and resolving conflicting labels to 1."""
    valid_df = labels.select(
        "doc_id", (col("label").cast("double") > 0).cast("int").alias("label")
    ).dropna()
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` cleaned labels by id hash and materialize their `text` and `label`."""
    sampled_labels = broadcast(sample_rows(labels, "doc_id", max_examples))
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return store(
        examples.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def fit_sgd(
    sample: DataFrame,
    start: np.ndarray,
    featurize: Callable[[list[str], list[int]], Iterable[Example]],
    update: Callable[[np.ndarray, Example, float], None],
    rounds: int,
) -> np.ndarray:
    """Run stochastic gradient descent on each shard of a sample, averaging the parameters after every round.

    `update` applies one step in place; its last argument is a learning rate multiplier that decays from one to zero.
    Small shards get several passes per round. Sharding and row order are based on a hash of the text, so the result
    is deterministic across clusters and task retries.
    """
    num_shards = math.ceil(sample.count() / _SHARD_ROWS)
    shards = sample.withColumn("draw", xxhash64("text")).groupBy(
        pmod("draw", lit(num_shards)).alias("shard")
    )

    def run_round(current: np.ndarray, round_index: int) -> np.ndarray:
        def fit_shard(shard: pa.Table) -> pa.Table:
            parameters = current.copy()
            passes = max(_SHARD_ROWS // len(shard), 1)
            batches = (
                shard.sort_by(
                    [("draw", "ascending"), ("label", "ascending")]
                ).to_batches()
                * passes
            )
            text_batches = iter_text_batches(batches)
            featurized = (
                featurize(batch["text"].to_pylist(), batch["label"].to_pylist())
                for batch in text_batches
            )
            for step, example in enumerate(
                example for examples in featurized for example in examples
            ):
                update(
                    parameters,
                    example,
                    1 - (round_index + step / (passes * len(shard))) / rounds,
                )
            return pa.table({"parameters": [parameters.tobytes()]})

        fitted = sorted(
            shards.applyInArrow(fit_shard, "parameters binary")
            .toArrow()["parameters"]
            .to_pylist()
        )
        return sum(np.frombuffer(buffer, current.dtype) for buffer in fitted).reshape(
            current.shape
        ) / len(fitted)

    return reduce(run_round, range(rounds if num_shards else 0), start)


def score_column(score_fn: Callable[[list[str]], np.ndarray]) -> Column:
    """Apply a batch scoring function to the `text` column as an Arrow UDF."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = iter_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    np.zeros(0),
                    *(score_fn(batch["text"].to_pylist()) for batch in batches),
                ]
            )
        )

    return score(text_or_empty())


def predictions(
    docs: DataFrame, score_fn: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least 0.5, else 0) for each row."""
    scored_df = docs.select("doc_id", score_column(score_fn).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))
