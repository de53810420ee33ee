"""Extract the main text of web pages using gradient-boosted trees over DOM nodes and tree-constrained decoding.

The model predicts the log-odds that each node contains article text. Classifying nodes independently could keep a
paragraph inside a dropped sidebar, so the decoder selects the most likely set in which every node's parent is kept.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from worthcast.llm.arrays import rebatch_by_size
from worthcast.llm.boosting import BoostedTrees, fit_boosted
from worthcast.llm.corpus import map_to_rows, sample_rows, text_or_empty
from worthcast.llm.dom import (
    TEXT,
    Nodes,
    node_features,
    parse_pages,
    path_sums,
    subtree_sums,
)
from worthcast.llm.layouts import generate_page
from worthcast.runtime import collect_bounded

_BATCH_BYTES = 1 << 20
_NUM_FEATURES = len(node_features(parse_pages([""])))


def generate_layout_examples(pages: DataFrame, count: int = 1_000) -> DataFrame:
    """Generate `count` labelled pages (`html`, `text`) with random layouts, using text from up to `count` pages."""

    def generate_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        sources = [html for batch in batches for html in batch["html"].to_pylist()] or [
            ""
        ]
        for seed in range(count):
            yield generate_page(
                " ".join(parse_pages([sources[seed % len(sources)]]).texts).split(),
                seed,
            )

    sample = sample_rows(
        pages.select("page_id", text_or_empty("html").alias("html")), "page_id", count
    )
    return map_to_rows(sample, generate_examples, "html string, text string")


def fit_extractor(
    examples: DataFrame,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    max_nodes: int = 500_000,
) -> BoostedTrees:
    """Train a node classifier on `html` labelled with its main `text`. Fails if the sample exceeds `max_nodes`."""
    labelled_df = examples.select(
        text_or_empty("html").alias("html"), text_or_empty().alias("text")
    )
    labelled_df = labelled_df.mapInArrow(
        _label_nodes, "features array<float>, label boolean"
    )
    nodes = collect_bounded(labelled_df, max_nodes, "sample of labelled nodes")
    features = (
        nodes["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
        .T
    )
    return fit_boosted(
        features, nodes["label"].to_numpy().astype(float), trees, depth, learning_rate
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Extract the main text from each row's full `html`, returning `page_id`, `url`, `text` and `n_chars`.

    HTML entities are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    Null or empty HTML produces an empty string. Duplicate rows and rows with null ids or URLs are preserved. Other
    columns are ignored, and an empty input produces no rows.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "html", _BATCH_BYTES):
            nodes = parse_pages(batch["html"].to_pylist())
            selected = np.flatnonzero(
                decode_tree(nodes, model.log_odds(node_features(nodes)))
                & (nodes.kind == TEXT)
            )
            indices_by_page = np.split(
                selected, np.searchsorted(selected, nodes.roots[1:])
            )
            texts = [
                " ".join([nodes.texts[index] for index in indices.tolist()])
                for indices in indices_by_page
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    extracted_df = df.mapInArrow(extract, "page_id long, url string, text string")
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def decode_tree(nodes: Nodes, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds, where a node can be selected only if its parent is."""
    gains = log_odds.tolist()
    parents = nodes.parent.tolist()
    for index in range(len(gains) - 1, -1, -1):
        if gains[index] > 0 and parents[index] != index:
            gains[parents[index]] += gains[index]
    return path_sums(nodes, np.array(gains) <= 0) == 0


def _label_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield node features and labels. Text nodes matching the main text in order are positive, as are ancestors."""
    for page in (row for batch in batches for row in batch.to_pylist()):
        nodes = parse_pages([page["html"]])
        main_text = " ".join([*page["text"].split(), ""])
        offset = 0
        is_main = np.zeros(len(nodes.texts), bool)
        for index, text in enumerate(nodes.texts):
            if text and main_text.startswith(f"{text} ", offset):
                is_main[index], offset = True, offset + len(text) + 1
        features = pa.FixedSizeListArray.from_arrays(
            node_features(nodes).T.ravel(), _NUM_FEATURES
        )
        labels = subtree_sums(nodes, is_main) > 0
        yield pa.record_batch(
            {"features": features.cast(pa.list_(pa.float32())), "label": labels}
        )
