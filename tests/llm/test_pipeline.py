"""Tests that each pipeline stage removes the test data it targets and passes the rest downstream."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.books import write_table_like
from tests.llm.corpora import CONFLICTING_COLUMNS, edge_case_documents, random_text
from worthcast.llm.corpus import read_table, store
from worthcast.llm.pieces import decode_pieces

PASSAGE = random_text(500, 60)
ITEM = random_text(501, 30)
CLEAN = {doc_id: random_text(doc_id, 100) for doc_id in range(150)}
# "xyzzyq" is a synthetic placeholder for a toxic word.
TOXIC = {
    doc_id: f"{random_text(doc_id, 50)} xyzzyq {random_text(-doc_id - 1_000, 50)}"
    for doc_id in range(200, 240)
}
DUPLICATE_DOCS = {
    300: CLEAN[1].replace("a", "A"),
    301: f"{random_text(301, 80)} {PASSAGE}",
    302: f"{random_text(302, 80)}.{PASSAGE}",
}
DUPLICATE_DOCS[303] = f"{random_text(303, 80)} {ITEM}"


def write_corpus(output_dir, reference_dir: str, rows: list[tuple]) -> str:
    docs = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None}
        for doc_id, text in rows
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in TOXIC)}
        for doc_id, _ in rows
        if doc_id in range(235)
    ]
    for name, records in (
        ("documents", docs),
        ("labels", labels),
        ("benchmark", [{"item_id": 1, "text": ITEM}]),
    ):
        write_table_like(output_dir / f"{name}.parquet", reference_dir, name, records)
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, sample_dir) -> str:
    rows = [*(CLEAN | TOXIC | DUPLICATE_DOCS).items(), *edge_case_documents()]
    return write_corpus(tmp_path_factory.mktemp("corpus"), sample_dir, rows)


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs = read_table(spark, corpus, "documents").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit(1))
    )
    affected_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs, corpus))
        assert output_df.dtypes == docs.dtypes
        affected_ids_by_stage.append(
            {row.doc_id for row in docs.exceptAll(output_df).collect()}
        )
        docs = output_df

    assert affected_ids_by_stage == [
        TOXIC.keys(),
        {300, 9002, 9003, 9005, None},
        {302},
        {303},
    ]
    docs_by_id = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert docs_by_id[302] == (
        f"{random_text(302, 80)}.",
        len(random_text(302, 80)) + 1,
    )
    decoded_df = decode_pieces(
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus)
    ).filter("round_trip")
    assert set(decoded_df.select("doc_id", "text").collect()) == set(
        docs.fillna("").select("doc_id", "text").collect()
    )


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, sample_dir, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "ids", "n_tokens", "round_trip"],
        0,
    )
