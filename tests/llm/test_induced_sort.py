"""Tests for induced suffix sorting, using a naive suffix sort as the reference."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from worthcast.llm.induced_sort import SUFFIX_DTYPE, sorted_suffixes
from worthcast.llm.spilling import PriorityQueue, SpillConfig


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("spill"))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    stretches=st.lists(
        st.tuples(st.lists(st.integers(1, 4), max_size=12), st.integers(1, 8)),
        max_size=8,
    ),
    max_lcp=st.sampled_from([1, 5, 1000]),
    memory=st.sampled_from([64, 1 << 14, 1 << 24]),
)
def test_suffix_order_and_lcp_match_naive_sort(folder, stretches, max_lcp, memory):
    text = [
        *(symbol for pattern, repeats in stretches for symbol in pattern * repeats),
        0,
    ]
    actual = np.concatenate(
        list(sorted_suffixes(np.array(text), 5, max_lcp, SpillConfig(folder, memory)))
    )

    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected_order, expected_order[1:])
    ]
    assert actual["position"].tolist() == expected_order
    assert actual["lcp"].tolist() == [
        0,
        *(min(length, max_lcp) for length in lcp_lengths),
    ]


def test_sorts_oversized_shard_within_memory_limit(folder):
    rng = random.Random(1)
    blocks = [rng.choices(range(1, 30), k=500) for _ in range(200)]
    text = np.array(
        [*(symbol for block in rng.choices(blocks, k=800) for symbol in block), 0]
    )
    memory_limit = 1 << 21
    expected = np.concatenate(
        list(sorted_suffixes(text, 30, 100, SpillConfig(folder, 1 << 30)))
    )[["position", "lcp"]]

    tracemalloc.start()
    offset = 0
    for batch in sorted_suffixes(text, 30, 100, SpillConfig(folder, memory_limit)):
        assert np.array_equal(
            batch[["position", "lcp"]], expected[offset : offset + len(batch)]
        )
        offset += len(batch)
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert offset == len(text)
    assert peak_memory < memory_limit < len(text) * SUFFIX_DTYPE.itemsize / 3
    assert not os.listdir(folder)


def test_priority_queue_is_stable_across_spills(folder):
    keys = np.random.default_rng(0).choice([0, 1, 2, 3, 3, 3, 3, 7], 3_000)
    records = np.zeros(len(keys), SUFFIX_DTYPE)
    records["key"], records["position"] = keys, range(len(keys))
    queue = PriorityQueue(
        np.array([0, 3, 4, 8]), SUFFIX_DTYPE, SpillConfig(folder, 1 << 14)
    )
    for chunk in np.split(records, 30):
        queue.push(chunk[np.argsort(chunk["key"], kind="stable")])
    drained = np.concatenate([batch for batch, _ in queue.drain()])
    assert drained["position"].tolist() == np.argsort(keys, kind="stable").tolist()
