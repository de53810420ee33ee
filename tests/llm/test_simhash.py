"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    edge_case_documents,
    random_text,
    create_df,
)
from worthcast.llm.components import connected_components
from worthcast.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    cluster_by_simhash,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_components(
    fingerprints: set[int], max_bits: int
) -> dict[int, frozenset[int]]:
    components = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_bits and right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def test_fingerprints_and_components_match_reference(spark):
    base_text = random_text(1, 3_000)
    rows = [(10 + i, f"{base_text} {random_text(i, i)}") for i in range(12)]
    rows += [
        (3, "One  TWO\tthree\nÉcole"),
        (4, "one two three École"),
        (5, "one two three école"),
        (6, "one two"),
    ]
    rows += edge_case_documents()
    fingerprints = {row: fingerprint(row[1]) for row in rows}
    components = expected_components(set(fingerprints.values()), 2)

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for (doc_id, _), simhash in fingerprints.items()
                if simhash in components[value] and doc_id
            ),
            default=None,
        )

    actual = cluster_by_simhash(create_documents_df(spark, rows)).collect()
    assert any(len(component) > 2 for component in components.values())
    assert len(actual) == len(fingerprints)
    assert {
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    } == {
        (doc_id, value, get_min_doc_id(value))
        for (doc_id, _), value in fingerprints.items()
    }


@pytest.mark.parametrize(
    ("max_bits", "max_bucket"), [(0, 512), (1, 8), (2, 8), (4, 100)]
)
def test_pruning_and_bucket_splitting_preserve_connectivity(
    spark, max_bits, max_bucket
):
    rng, fingerprints = random.Random(max_bits), set()
    for _ in range(6):
        current = center = rng.getrandbits(64)
        for _ in range(70):
            current ^= sum(
                1 << bit
                for bit in rng.sample(range(64), max_bits + (rng.random() < 0.1))
            )
            fingerprints |= {
                current,
                center ^ sum(1 << bit for bit in rng.sample(range(64), max_bits + 1)),
            }
    fingerprints = {value - (value >> 63 << 64) for value in fingerprints}

    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], fingerprint=pa.int64()
    )
    roots = dict(
        connected_components(
            build_similarity_edges(fingerprints_df, max_bits, max_bucket)
        ).collect()
    )
    assert roots == {
        value: min(group)
        for value, group in expected_components(fingerprints, max_bits).items()
        if value != min(group)
    }


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = [(doc_id, random_text(1, 50)) for doc_id in (None, 7, 2, 2, 9)] + [
        (3, random_text(2, 50)),
        (4, None),
        (5, ""),
    ]
    actual = drop_near_duplicates(create_documents_df(spark, rows)).collect()
    assert sorted(actual) == [
        (*row, *CONFLICTING_COLUMNS)
        for row in [(2, random_text(1, 50)), (3, random_text(2, 50)), (4, None)]
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
