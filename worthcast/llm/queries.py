"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from worthcast.llm.corpus import read_table
from worthcast.llm.decontamination import find_contamination
from worthcast.llm.extraction import (
    extract_main_text,
    fit_extractor,
    generate_layout_examples,
)
from worthcast.llm.licences import scan_licences
from worthcast.llm.pieces import encode_pieces
from worthcast.llm.quality import fit_quality, score_quality
from worthcast.llm.repeats import cut_repeats
from worthcast.llm.rules import apply_rules
from worthcast.llm.simhash import cluster_by_simhash
from worthcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# (number of folds, index of the fold held out from training)
QUALITY_FOLD = 3, 1
TOXICITY_FOLD = 5, 0


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    return cut_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        col("n_bytes").cast("long"),
        (col("n_bytes") - length("kept")).cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    clusters = cluster_by_simhash(read_table(spark, folder, "documents"))
    return clusters.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it is in the held-out fold (one of three)."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(
        docs, _read_training_labels(spark, folder, "quality", QUALITY_FOLD)
    )
    return score_quality(docs, model).select(
        "doc_id", _is_held_out(*QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return contaminated documents with each matching benchmark item, its similarity and its starting word offset."""
    docs, benchmark_items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_items).drop("key")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licences(read_table(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out fold (one of five)."""
    return fit_toxicity(
        read_table(spark, folder, "documents"),
        _read_training_labels(spark, folder, "toxic", TOXICITY_FOLD),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the held-out fold (one of five)."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return scored.select(
        "doc_id", _is_held_out(*TOXICITY_FOLD).alias("held_out"), "score", "predicted"
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_with_round_trip_check(read_table(spark, folder, "documents"))


def encode_with_round_trip_check(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `ids`, `n_tokens` and `round_trip` (whether decoded and original text hashes match)."""
    decoded = encode_pieces(docs, and_decode=True)
    round_trip = F.hash("text") == col("key.variant")
    return decoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes all quality rules."""
    return apply_rules(read_table(spark, folder, "documents")).drop("rejected_by")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, fit_extractor(generate_layout_examples(pages)))


def _is_held_out(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out_fold: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~_is_held_out(*held_out_fold))
    return labels.select("doc_id", col(label_col).alias("label"))
