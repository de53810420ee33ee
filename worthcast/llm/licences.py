"""Detect licences by hashing normalized text, using only built-in DataFrame functions.

Normalization keeps only lower-case letters and digits, strips copyright lines and list markers, and standardizes
spelling variants. Each document is joined to the known licence texts on its digest. Most documents only contain a
notice, so whole paragraphs and lines are matched the same way. A passing mention of a licence never matches.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
    locate,
    lower,
    nullif,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from worthcast.llm.corpus import bind, select_keyed_texts, store, text_or_empty
from worthcast.llm.licence_texts import (
    CATEGORIES,
    FULL_TEXTS,
    LICENCES,
    NOTICES,
    RESERVED,
    RESERVED_NOTICE,
    SPELLINGS,
    TITLES,
)
from worthcast.operators.skew import lookup_join

_LINE_PREFIX = r"\n[^\p{L}\p{N}\n(©]*+"
# Stop matching a copyright line where a licence notice starts on the same line.
_COPYRIGHT = (
    r"(?:copyright:? *+(?:\(c\)|©|\d{4}|[<\[{]y)|©|\(c\) *+\d{4})[^\n]*?"
    r"(?=\n|\z|all rights reserved|(?:licen[sc]ed|released|distributed) under)"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)] +(?=\S)"
_RESERVED = "allrightsreserved"


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each document's `doc_id`, text `digest`, sorted `licences`, and their `category` and `scope`.

    `catalogue` defaults to `builtin_catalogue` and must have the same columns. `category` is the most restrictive
    one matched; "All rights reserved" applies only if no licence is granted. `scope` is the largest matching unit:
    `document`, `paragraph` or `line`. Both are null if no licence matches, including for null or empty text. Rows
    are deduplicated by id and text, and null ids are treated like any other id. Other columns are ignored, and
    empty input returns no rows.
    """
    catalogue = builtin_catalogue(docs.sparkSession) if catalogue is None else catalogue
    entry = struct("licence_id", "category")
    licence_digests = (
        catalogue.select(
            entry.alias("entry"),
            _join_lines(canonical_lines(text_or_empty())).alias("text"),
        )
        .filter("text != ''")
        .groupBy(sha2("text", 256).alias("digest"))
        .agg(F.min("entry").alias("entry"))
        .select("digest", "entry.*")
    )
    units = select_keyed_texts(docs).select(
        "key", inline(bind(canonical_lines(col("text")), _split_match_units))
    )
    matched = lookup_join(
        units.withColumn("digest", sha2("unit", 256)),
        store(licence_digests),
        ["digest"],
    )
    doc_hits = matched.groupBy("key").agg(
        F.max(when(col("level") == 0, col("digest"))).alias("digest"),
        expr(
            "collect_set(struct(level, licence_id, category)) FILTER (WHERE licence_id IS NOT NULL) AS hits"
        ),
    )
    grants = F.filter("hits", lambda hit: hit["licence_id"] != RESERVED.licence_id)
    category_order = lit(list(CATEGORIES))
    category_ranks = transform(
        "hits.category",
        lambda name: struct(array_position(category_order, name), name.alias("name")),
    )
    return doc_hits.withColumn(
        "hits", when(size(grants) > 0, grants).otherwise(col("hits"))
    ).select(
        "key.doc_id",
        "digest",
        array_sort(array_distinct("hits.licence_id")).alias("licences"),
        array_max(category_ranks)["name"].alias("category"),
        get(lit(["document", "paragraph", "line"]), array_min("hits.level")).alias(
            "scope"
        ),
    )


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in licence texts as `licence_id`, `category` and `text`. Add rows to detect other licences."""
    entries = [
        {"id": licence.licence_id, "category": licence.category, "name": name}
        for licence in LICENCES
        for name in (licence.licence_id, *licence.names)
    ]
    entries += [
        entry | {"body": body}
        for entry in entries
        for body in FULL_TEXTS.get(entry["name"], ())
    ]
    schema = "array<struct<id: string, category: string, name: string, body: string>>"
    titled_texts = transform(
        lit(list(TITLES)), lambda title: concat_ws("\n", title, "body")
    )
    templates = when(
        col("body").isNull(), split(lit("\n".join(NOTICES)), "\n")
    ).otherwise(titled_texts)
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(from_json(lit(json.dumps(entries)), schema)))
        .withColumn("form", explode(templates))
        .select(
            col("id").alias("licence_id"),
            "category",
            replace("form", lit("{}"), "name").alias("text"),
        )
        .union(
            spark.range(0, 1, 1, 1).select(
                *map(lit, (RESERVED.licence_id, RESERVED.category, RESERVED_NOTICE))
            )
        )
    )


def canonical_lines(text: Column) -> Column:
    """Normalize text for matching, preserving line breaks and prepending a newline."""
    lines = concat(lit("\n"), replace(lower(text), lit("&"), lit("and")))
    stripped = regexp_replace(
        lines, f"{_LINE_PREFIX}(?:{_COPYRIGHT}|{_LIST_MARKER})", "\n"
    )
    alphanumeric = regexp_replace(stripped, r"[^\p{L}\p{N}\n]+", "")

    def normalize_spelling(cleaned: Column) -> Column:
        replaced = reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), SPELLINGS.items(), cleaned
        )
        return when(cleaned.rlike("|".join(SPELLINGS)), replaced).otherwise(cleaned)

    return bind(alphanumeric, normalize_spelling)


def _join_lines(lines: Column) -> Column:
    """Concatenate normalized lines, dropping "All rights reserved" as copyright boilerplate unless it is the only text."""

    def concat_lines(text: Column) -> Column:
        without_reserved = replace(replace(text, lit(f"\n{_RESERVED}")), lit("\n"))
        return coalesce(nullif(without_reserved, lit("")), replace(text, lit("\n")))

    return bind(lines, concat_lines)


def _split_match_units(lines: Column) -> Column:
    """Return (`level`, `unit`) structs for the document (0), its multi-line paragraphs (1) and its lines (2)."""

    def with_level(level: int, units: Column) -> Column:
        return transform(
            units, lambda unit: struct(lit(level).alias("level"), unit.alias("unit"))
        )

    paragraphs = F.filter(
        split(lines, "\n(?=\n)"),
        lambda part: (part != lines) & (locate("\n", part, 2) > 0),
    )
    distinct_lines = array_distinct(split(lines, "\n"))
    return concat(
        with_level(0, array(_join_lines(lines))),
        with_level(1, transform(paragraphs, _join_lines)),
        with_level(2, distinct_lines),
    )
