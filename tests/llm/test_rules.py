"""Test quality metrics against a Python reference, and the rule cascade's ordering and verdicts."""

import random
import re
from collections import Counter

from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    uses_python_worker,
)
from tests.support import index_by_key, read_rows
from worthcast.llm.queries import rule_verdicts
from worthcast.llm.rules import (
    QUALITY_METRICS,
    RULES,
    apply_rules,
    measure,
    order_rules,
    plan_cascade,
)


def expected_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_quality_metrics_match_reference(spark):
    # Synthetic text, intentionally garbled.
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "😀",
        "#",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x85",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=3 * i))) for i in range(200)]
    rows += [
        (300, "a a a"),
        (301, "a a a a"),
        (302, "la " * 20_000),
        *edge_case_documents(),
    ]
    actual = (
        measure(create_documents_df(spark, rows))
        .select("doc_id", *QUALITY_METRICS, "base_failed")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *expected_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    lines = [random_text(seed, 12) for seed in range(8)]
    bad_text_by_rule = {
        "too_long": random_text(1, 100_001),
        "odd_word_length": " ".join(word * 4 for word in random_text(1, 80).split()),
        "many_symbols": random_text(1, 80).replace(" ", "# "),
        "duplicate_lines": "\n".join(f"{line}\nmore" for line in lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "trailing_ellipses": "\n".join(f"{line}..." for line in lines),
        "words_without_letters": " ".join(
            f"{word} {1_000 + i}" for i, word in enumerate(random_text(1, 50).split())
        ),
        "shouting": random_text(1, 80).upper(),
        "placeholder_text": f"Lorem Ipsum {random_text(1, 80)}",
    }
    rows = [
        *enumerate(bad_text_by_rule.values()),
        (20, "\n".join(lines)),
        (21, "TOO SHORT"),
        (22, None),
    ]
    verdicts_df = apply_rules(create_documents_df(spark, rows))

    assert bad_text_by_rule.keys() == RULES.keys()
    assert not uses_python_worker(verdicts_df)
    expected = [(doc_id, False, rule) for doc_id, rule in enumerate(bad_text_by_rule)]
    expected += [(20, True, None), (21, False, None), (22, False, None)]
    assert (
        sorted(verdicts_df.select("doc_id", "kept", "rejected_by").collect())
        == expected
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"slow": 10.0, "broad": 1.0, "shadowed": 1.0, "narrow": 1.0, "idle": 0.5}
    outcomes = [
        (["slow", "broad", "shadowed"], 40),
        (["broad"], 10),
        (["narrow"], 5),
        (["slow"], 20),
        ([], 25),
    ]
    steps = order_rules(costs, outcomes)
    assert [step.rule for step in steps] == [
        "broad",
        "narrow",
        "slow",
        "idle",
        "shadowed",
    ]
    assert [step.rejected_share for step in steps[:2]] == [0.5, 0.1]


def test_plan_cascade_orders_expensive_rule_last(spark):
    expensive_predicate = (
        "aggregate(sequence(1, n_words * 5000), 0L, (sum, n) -> sum + hash(n)) <> 0"
    )
    rules = {"costly": expensive_predicate, "cheap": "n_words > 0"}
    sample_df = measure(
        create_documents_df(spark, [(i, random_text(i, 60)) for i in range(60)])
    )
    assert [step.rule for step in plan_cascade(sample_df.coalesce(1), rules)] == [
        "cheap",
        "costly",
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(
        create_documents_df(spark, []), {"short": "n_words < 99"}
    ).isEmpty()


def test_verdicts_agree_with_quality_labels(spark, larger_dir):
    verdicts = index_by_key(rule_verdicts(spark, larger_dir), "doc_id")
    labelled_verdicts = [
        (verdicts[row["doc_id"]], row["quality"])
        for row in read_rows(larger_dir, "labels")
    ]
    matches = [
        verdict["kept"] == quality
        for verdict, quality in labelled_verdicts
        if not verdict["base_failed"]
    ]
    assert sum(matches) > 0.98 * len(matches)
