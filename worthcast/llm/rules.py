"""Heuristic quality rules as a short-circuit cascade, using only built-in DataFrame functions.

A document is kept if no rule rejects it, so rule order affects only the cost. Each rule's cost and rejections are
measured on a sample. The cascade is built greedily, by repeatedly picking the rule that rejects the most remaining
documents per second, and is evaluated as a single CASE expression that stops at the first rejection.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from worthcast.llm.corpus import bind, sample_rows, store, text_or_empty, split_words

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# SQL predicates that reject a document, over its `text`, its non-blank `lines` and the quality metrics. Thresholds
# follow the filters published with the Gopher (Rae et al.) and C4 (Raffel et al.) corpora.
RULES = {
    "too_long": "n_words > 100000",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * size(lines)",
    "bullet_lines": r"10 * size(filter(lines, line -> line RLIKE r'^\s*[-*•]\s')) > 9 * size(lines)",
    "trailing_ellipses": "10 * size(filter(lines, line -> rtrim(line) LIKE ANY ('%...', '%…'))) > 3 * size(lines)",
    "words_without_letters": r"5 * regexp_count(text, r'\p{L}\S*') < 4 * n_words",
    "shouting": r"2 * length(regexp_replace(text, r'\P{Lu}+', '')) > word_chars",
    "placeholder_text": "text RLIKE '(?i)lorem ipsum'",
}

# Job timings vary by about this much, so it is the lower bound on a rule's cost.
_TIMING_NOISE_SECONDS = 0.005


class CascadeStep(NamedTuple):
    """A rule in a cascade, with its runtime on the sample and the fraction of its input rows that it rejects."""

    rule: str
    seconds: float
    rejected_share: float


def apply_rules(
    docs: DataFrame, rules: Mapping[str, str] = RULES, sample_size: int = 2_000
) -> DataFrame:
    """Return each row's `doc_id`, `QUALITY_METRICS`, `base_failed`, `kept` and first rejecting rule (`rejected_by`).

    Only `rejected_by` depends on the sample of `sample_size` rows and on its timing; it is null for a row that is
    kept or fails the base check. A rule that evaluates to null does not reject. Null or empty text has no words and
    fails the base check. Duplicate rows and null ids get no special handling. Other columns are ignored, and empty
    input returns no rows.
    """
    steps = plan_cascade(
        measure(sample_rows(docs.select("doc_id", "text"), "doc_id", sample_size)),
        rules,
    )
    rejected_by = when(col("base_failed"), lit(None).cast("string"))
    for step in steps:
        rejected_by = rejected_by.when(expr(rules[step.rule]), step.rule)
    evaluated_df = measure(docs).withColumn("rejected_by", rejected_by)
    is_kept = ~col("base_failed") & col("rejected_by").isNull()
    return evaluated_df.select(
        "doc_id", *QUALITY_METRICS, "base_failed", is_kept.alias("kept"), "rejected_by"
    )


def measure(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `text`, non-blank `lines`, `QUALITY_METRICS` and `base_failed`."""
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": octet_length(regexp_replace("text", "[^#*$%&|<>]+", "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(col("words")),
    }
    return (
        docs.select(
            "doc_id",
            text.alias("text"),
            split_words(text).alias("words"),
            lines.alias("lines"),
        )
        .select(
            "doc_id",
            "text",
            "lines",
            *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        )
        .withColumn("base_failed", expr(BASE_FAILURE_CONDITION))
    )


def plan_cascade(sample_df: DataFrame, rules: Mapping[str, str]) -> list[CascadeStep]:
    """Order the rules by cost and rejection rate on the sampled `measure` rows that pass the base check."""
    sample_df = store(sample_df).filter("NOT base_failed")

    def time_condition(condition: str) -> float:
        start = time.perf_counter()
        sample_df.selectExpr(
            f"count_if({condition})", "count(text)", "count(lines)"
        ).first()
        return time.perf_counter() - start

    # The first run of a condition includes compilation, so use the faster of two runs.
    scan_seconds = min(time_condition("false") for _ in range(2))
    costs = {
        name: min(time_condition(rule) for _ in range(2)) - scan_seconds
        for name, rule in rules.items()
    }
    failed_rules = array_compact(
        array(*(when(expr(rule), name) for name, rule in rules.items()))
    )
    outcomes = (
        sample_df.select(failed_rules.cast("array<string>").alias("rules"))
        .groupBy("rules")
        .count()
        .collect()
    )
    return order_rules(
        {name: max(cost, _TIMING_NOISE_SECONDS) for name, cost in costs.items()},
        outcomes,
    )


def order_rules(
    costs: Mapping[str, float], outcomes: Sequence[tuple[Sequence[str], int]]
) -> list[CascadeStep]:
    """Order rules greedily, given the document count for each set of failed rules. Ties go to the cheaper rule."""
    steps, remaining = [], dict(costs)
    while remaining:
        rejected = {
            name: sum(count for names, count in outcomes if name in names)
            for name in remaining
        }
        best = max(
            remaining,
            key=lambda name: (rejected[name] / remaining[name], -remaining[name]),
        )
        steps.append(
            CascadeStep(
                best,
                remaining.pop(best),
                rejected[best] / max(sum(count for _, count in outcomes), 1),
            )
        )
        outcomes = [(names, count) for names, count in outcomes if best not in names]
    return steps


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words in repeated trigrams. Sort by hash to find candidates, then sort those by text to confirm."""
    n_trigrams = size(words) - 2

    def encode_trigram(pos: Column) -> Column:
        return shiftleft(xxhash64(words[pos], words[pos + 1], words[pos + 2]), 32) + pos

    def decode_trigram(entry: Column) -> Column:
        pos = entry.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, pos + 1, 3)).alias("words"),
            pos.alias("place"),
        )

    candidates = _filter_to_duplicates(
        transform(sequence(lit(0), n_trigrams - 1), encode_trigram),
        lambda entry: shiftright(entry, 32),
    )
    positions = _filter_to_duplicates(
        transform(candidates, decode_trigram), lambda trigram: trigram["words"]
    )["place"]
    covered = array_distinct(
        flatten(transform(positions, lambda pos: array(pos, pos + 1, pos + 2)))
    )
    return when(n_trigrams > 1, size(covered)).otherwise(0)


def _filter_to_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries with a duplicate key. Sorting the entries must also order them by key."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: (key(entry) == key(get(ordered, i - 1)))
            | (key(entry) == key(get(ordered, i + 1))),
        )

    return bind(sort_array(entries), keep_duplicates)
