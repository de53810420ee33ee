"""Tests that decontamination detects benchmark items at any offset, without false positives."""

import random
from itertools import product

import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    edge_case_documents,
    random_text,
    uses_python_worker,
    create_df,
)
from worthcast.llm import decontamination
from worthcast.llm.decontamination import drop_contaminated, find_contamination

LENGTHS = (5, 6, 9, 10, 13, 14, 20, 29, 30, 47, 66, 150)


def create_benchmark_df(spark, rows):
    return create_df(spark, rows, item_id=pa.int64(), text=pa.string())


def weighted_jaccard(left: list[str], right: list[str]) -> float:
    left_shingles, right_shingles = (
        {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in (left, right)
    )
    return sum(map(len, left_shingles & right_shingles)) / sum(
        map(len, left_shingles | right_shingles)
    )


def test_detects_items_regardless_of_offset_case_and_punctuation(spark):
    items = [(length, random_text(length, length)) for length in LENGTHS]
    rows, expected = [], set()
    for length, item in items:
        for offset in range(5):
            variant = item.upper().replace(" ", "!,\n") if offset % 2 else item
            rows.append(
                (
                    length * 10 + offset,
                    f"{random_text(-1, offset)} {variant} {random_text(1_000 + length, offset * 7)}",
                )
            )
            expected.add((length * 10 + offset, length, 1.0, offset))
    rows += [*edge_case_documents(), (None, items[3][1]), rows[0]]
    edge_case_items = [
        items[0],
        (200, None),
        (201, ""),
        (202, "an be"),
        (None, random_text(9006, 80)),
    ]

    matches_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items + edge_case_items),
        max_index_rows=700,
    )
    assert not uses_python_worker(matches_df)
    assert sorted(map(tuple, matches_df.drop("key").collect()), key=str) == sorted(
        expected | {(None, 10, 1.0, 0), (9006, None, 1.0, 0)}, key=str
    )


def test_reports_exact_similarity_for_near_duplicates(spark):
    item = random_text(1, 120).split()
    variants = {
        1: [*item[:30], "other", *item[31:]],
        2: item[8:],
        3: [word if i % 12 else "other" for i, word in enumerate(item)],
        4: random.Random(0).sample(item, len(item)),
    }
    docs = create_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in variants.items()]
    )
    matches_df = find_contamination(
        docs, create_benchmark_df(spark, [(0, " ".join(item))])
    )
    expected = {doc_id: weighted_jaccard(item, variants[doc_id]) for doc_id in (1, 2)}
    assert dict(matches_df.select("doc_id", "similarity").collect()) == pytest.approx(
        expected
    )


def test_near_duplicate_detection_matches_brute_force_at_every_offset(spark):
    items = {
        length: random_text(length, length).split()
        for length in (15, 20, 21, 30, 37, 46, 53, 60)
    }
    items[24] = random_text(24, 6).split() * 4
    rows, expected = [], {}
    for length, item in items.items():
        variants = [
            variant for trim in range(1, 6) for variant in (item[trim:], item[:-trim])
        ] + [item[:-2] + item]
        for i in (0, 1, 2, length // 2, length - 2, length - 1):
            variants += [
                item[:i] + replacement + item[i + 1 :]
                for replacement in ([], ["other"], ["other", item[i]])
            ]
        for variant, offset, suffix_length in product(variants, range(4), (0, 9)):
            words = [
                *random_text(-1, offset).split(),
                *variant,
                *random_text(-2, suffix_length).split(),
            ]
            windows = ((max(i, 0), i + length) for i in range(1 - length, len(words)))
            max_similarity, negated_start = max(
                (weighted_jaccard(item, words[start:end]), -start)
                for start, end in windows
            )
            if max_similarity >= 0.8:
                expected[len(rows), length] = (max_similarity, -negated_start)
            rows.append((len(rows), " ".join(words)))

    docs = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(
        spark, [(key, " ".join(item)) for key, item in items.items()]
    )
    actual = {
        row[1:3]: row[3:] for row in find_contamination(docs, benchmark_df).collect()
    }
    assert (
        actual == expected
    ), f"{len(expected.keys() - actual.keys())} of {len(expected)} copies are missed"
    assert drop_contaminated(docs, benchmark_df).count() == len(rows) - len(expected)


def test_window_fingerprints_match_reference_simhash(spark):
    words = random_text(2, 70).split()
    sizes = [3, 11, 63]

    def simhash(window: list[str]) -> int:
        hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in window]
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )

    windows = decontamination._fingerprint_windows(
        spark.createDataFrame([(words,)], "words array<string>"), sizes, 4
    ).collect()
    assert {(start, size): value % 2**64 for start, size, value in windows} == {
        (start, size): simhash(words[start : start + size])
        for size in sizes
        for start in range(0, 71 - size, 4)
    }


def test_block_index_returns_exactly_the_fingerprints_within_hamming_radius(spark):
    rng = random.Random(3)
    base_fingerprint = 0x1234_5678_9ABC_DEF0
    flipped_bits = [rng.sample(range(64), rng.randint(3, 7)) for _ in range(500)]
    fingerprints = [
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in flipped_bits
    ]
    probes = [
        (key, 0, 11, value - (value >> 63 << 64))
        for key, value in enumerate(fingerprints)
    ]
    schema = "key long, start int, size int, fingerprint long"
    window_dfs = (
        spark.createDataFrame(rows, schema)
        for rows in (probes, [(0, 0, 11, base_fingerprint)])
    )
    probes, index = (
        decontamination._explode_fingerprint_blocks(df, 5) for df in window_dfs
    )
    index = index.selectExpr(
        "block", "key AS item", "start AS offset", "fingerprint AS item_print"
    )
    matched_keys = {
        row.key
        for row in decontamination._find_candidate_positions(probes, index, 5).collect()
    }
    assert matched_keys == {
        key for key, bits in enumerate(flipped_bits) if len(bits) <= 5
    }


@pytest.mark.parametrize("items", [[], [(1, random_text(9006, 80))]])
def test_preserves_uncontaminated_rows_and_all_columns(spark, items):
    actual = drop_contaminated(
        create_documents_df(spark, edge_case_documents()),
        create_benchmark_df(spark, items),
    ).collect()
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in edge_case_documents()
        if (1, row[1]) not in items
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert find_contamination(
        create_documents_df(spark, []),
        create_benchmark_df(spark, [(1, random_text(1, 20))]),
    ).isEmpty()
