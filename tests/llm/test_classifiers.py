"""Tests for the quality and toxicity classifiers: held-out accuracy, data leakage and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.books import write_table_like
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    edge_case_documents,
    random_text,
    create_df,
)
from tests.support import index_by_key, read_rows
from worthcast.llm import classifiers
from worthcast.llm.quality import fit_quality, score_quality
from worthcast.llm.queries import quality_scores, toxicity_scores
from worthcast.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    compute_log_count_ratios,
    score_toxicity,
)

QUERIES = [(quality_scores, "quality", 3, 1), (toxicity_scores, "toxic", 5, 0)]
OPERATORS = [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]


def create_labels_df(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def make_labelled_text(seed: int, label: int) -> str:
    """Generate random text, with a synthetic marker word repeated throughout if `label` is 1."""
    return " ".join(
        f"{random_text(seed * 10 + part, 8)}{' xyzzyq' * label}" for part in range(6)
    )


@pytest.mark.parametrize(("query", "column", "folds", "fold"), QUERIES)
def test_held_out_accuracy_and_recall_exceed_thresholds(
    spark, largest_dir, query, column, folds, fold
):
    scored = index_by_key(query(spark, largest_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, row in scored.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored.values()
    )
    held_out = [
        row
        for row in read_rows(largest_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(row[column], scored[row["doc_id"]]["predicted"]) for row in held_out]
    ).T
    assert (y_true == y_pred).mean() > 0.98
    assert min((y_pred[y_true == label] == label).mean() for label in (0, 1)) > 0.85


@pytest.mark.parametrize(("query", "column", "folds", "fold"), QUERIES)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, column, folds, fold
):
    scored = index_by_key(query(spark, sample_dir), "doc_id")
    labels = read_rows(sample_dir, "labels")
    flipped_labels = [
        row | {column: row[column] ^ scored[row["doc_id"]]["held_out"]}
        for row in labels
    ]
    masked_docs = [
        row | {"lang": None, "source": "other"}
        for row in read_rows(sample_dir, "documents")
    ]
    for name, rows in (("labels", flipped_labels), ("documents", masked_docs[::-1])):
        write_table_like(tmp_path / f"{name}.parquet", sample_dir, name, rows)
    assert index_by_key(query(spark, str(tmp_path)), "doc_id") == scored


@pytest.mark.parametrize(("fit", "score"), OPERATORS)
def test_sharded_training_on_capped_sample_handles_edge_cases(
    spark, monkeypatch, fit, score
):
    monkeypatch.setattr(classifiers, "_SHARD_ROWS", 70)
    rows = [
        (doc_id, make_labelled_text(doc_id, doc_id % 2)) for doc_id in range(340)
    ] + edge_case_documents()
    labels = [(doc_id, doc_id % 2) for doc_id in range(300)] + [
        (9001, 0),
        (9005, 0),
        (9005, 0),
        (9006, None),
        (None, 1),
    ]
    docs = create_documents_df(spark, rows)
    scored = score(
        docs, fit(docs, create_labels_df(spark, labels), max_examples=200)
    ).collect()

    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(
        row.predicted == row.doc_id % 2 for row in scored if row.doc_id in range(340)
    )
    assert len({row.score for row in scored if row.doc_id in (9001, 9002)}) == 1


@pytest.mark.parametrize(("fit", "score"), OPERATORS)
def test_scores_are_neutral_without_labels(spark, fit, score):
    model = fit(create_documents_df(spark, []), create_labels_df(spark, []))
    assert score(
        create_documents_df(spark, [(1, "text")]), model
    ).first().score == pytest.approx(0.5, abs=0.03)
    assert score(create_documents_df(spark, []), model).isEmpty()


def test_drops_long_document_ending_in_toxic_word(spark):
    train_df = create_documents_df(
        spark,
        [(doc_id, make_labelled_text(doc_id, doc_id % 2)) for doc_id in range(300)],
    )
    model = fit_toxicity(
        train_df,
        create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(300)]),
    )
    long_text = random_text(1, 50) * 3_000
    actual = drop_toxic(
        create_documents_df(spark, [(1, long_text), (2, f"{long_text} XYZZYQ")]), model
    ).collect()
    assert actual == [(1, long_text, *CONFLICTING_COLUMNS)]


def test_distinguishes_repeated_word_from_single_occurrence(spark):
    def make_text(doc_id: int) -> str:
        return random_text(doc_id, 48) + " xyzzyq" * (
            8 if doc_id % 2 else doc_id % 8 == 0
        )

    docs = create_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    )
    model = fit_toxicity(
        docs, create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(400)])
    )
    test_ids = range(400, 440)
    assert (
        model.scores([make_text(doc_id) for doc_id in test_ids]) >= 0.5
    ).tolist() == [doc_id % 2 for doc_id in test_ids]


def test_log_count_ratios_converge_to_unsmoothed_values_as_counts_grow():
    counts = np.array([[900, 9, 450, 90, 0], [100, 50, 5, 10, 0]], float)
    assert compute_log_count_ratios(counts * 1e6)[1:] == pytest.approx(
        np.log([50, 0.1, 1, 1]), abs=0.01
    )
    assert 0 < compute_log_count_ratios(counts)[1] < np.log(50)
