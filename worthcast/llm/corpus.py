"""Shared corpus utilities: table reads, document keys and materialization of intermediate results.

A document table has `doc_id` and `text` columns. Null text is treated as an empty string. Operators that
compare documents use id and text as a composite key: rows that match on both are the same document.
A null id is a valid id and sorts last.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from worthcast.runtime import materialize_as_parquet
from worthcast.sources.files import Files

_SMALL_TABLE_BYTES = 64 << 20
_ROWS_PER_BATCH = 256
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `base_dir`, repartitioning a small table with few files to use all cores."""
    path = f"{base_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < parallelism
        and Files(spark).size(path) < _SMALL_TABLE_BYTES
    ):
        return df.repartition(parallelism)
    return df


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


def document_key(alias: str | None = None) -> Column:
    """Build a composite key from the document id and a hash that distinguishes texts sharing that id."""
    prefix = f"{alias}." if alias else ""
    doc_id = col(f"{prefix}doc_id").cast("long")
    text_hash = F.hash(text_or_empty(f"{prefix}text"))
    return struct(doc_id.alias("doc_id"), text_hash.alias("variant"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the document `key` and `text` of each row."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def join_on_document_key(docs: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    """Join `docs` (alias `doc`) to `keyed_df` (alias `found`) on its `key` column. Column names may overlap."""
    return docs.alias("doc").join(
        keyed_df.alias("found"), document_key("doc") == col("found.key"), how
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def map_to_rows(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields row tuples instead of record batches."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(func(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return rows.mapInArrow(map_batches, schema)


def sample_rows(rows: DataFrame, key_col: str, size: int) -> DataFrame:
    """Sample up to `size` rows by a hash of `key_col`, filtering before the sort to minimize data transfer."""
    hash_bucket = pmod(xxhash64(key_col), lit(max(rows.count(), 1)))
    return rows.where(hash_bucket < 2 * size).orderBy(hash_bucket, key_col).limit(size)


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage with small but expensive rows, which must not be coalesced by size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def store(rows: DataFrame, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize `rows` to shared storage to survive executor loss, and clean up upstream shuffle files."""
    with _session_settings(rows.sparkSession, _RELEASE_SHUFFLES | dict(settings or {})):
        return materialize_as_parquet(rows)


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
