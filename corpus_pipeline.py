"""Corpus preprocessing pipeline, from raw documents to token IDs.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the `documents`, `labels` and
`benchmark` tables. Every stage except the last preserves the input columns, including any extra ones. Null text is
treated as empty, and empty input produces empty output. See the individual operators for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from worthcast.llm.corpus import read_table, store
from worthcast.llm.decontamination import drop_contaminated
from worthcast.llm.queries import encode_with_round_trip_check, toxicity_model
from worthcast.llm.repeats import drop_repeats
from worthcast.llm.simhash import drop_near_duplicates
from worthcast.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of duplicate 100-byte substrings, drop documents left empty, and recompute `n_chars`."""
    deduped_df = drop_repeats(docs, min_bytes=100)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and decode it to check the round trip."""
    return encode_with_round_trip_check(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeats),
    ("benchmark_decontamination", without_benchmark_items),
    ("sentencepiece", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
