"""Helpers that build small synthetic corpora for the tests."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_physical_plan

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "start",
    "words",
    "score",
    "spans",
    "fingerprint",
    "ids",
    "label",
    "doc",
    "found",
    "row",
    "position",
)

Documents = Sequence[tuple[int | None, str | None]]


def random_text(seed: int, num_words: int) -> str:
    """Generate `num_words` random words of one to four syllables each."""
    rng = random.Random(seed)
    syllables = "an be ci do el fu ga hi in jo ka lu mé no or pa ri su tö ve".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_documents() -> Documents:
    """Return rows covering null, empty, blank and very long text, duplicate rows, conflicting IDs and null IDs."""
    special_rows = [(9001, None), (9002, ""), (9003, " \t\n"), (9004, "Ünï 😀 漢字")]
    duplicates = [(9005, random_text(9005, 80))] * 2 + [
        (9006, random_text(9006, 80)),
        (9006, random_text(9007, 80)),
    ]
    return [
        *special_rows,
        *duplicates,
        (None, random_text(9008, 80)),
        (None, None),
        (9009, random_text(9009, 12_000)),
    ]


def create_df(
    spark: SparkSession, rows: Sequence[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given columns, plus extra columns that collide with internal column names."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: lit(name) for name in CONFLICTING_COLUMNS if name not in column_types
    }
    return spark.createDataFrame(pa.table(columns)).withColumns(extra_columns)


def create_documents_df(spark: SparkSession, rows: Documents) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples."""
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to a Python worker."""
    return any(
        operator in get_physical_plan(df)
        for operator in ("Python", "Pandas", "InArrow")
    )
