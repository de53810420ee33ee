"""Shared stateful streaming transformations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows by key over the lifetime of the stream.

    A streaming `dropDuplicates` shuffles all duplicates of a key to the same task. To limit skew, each
    Arrow batch is deduplicated first, so a hot key is shuffled at most once per Arrow batch.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_row_indices = indexed_keys.group_by(
                keys, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_row_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )
