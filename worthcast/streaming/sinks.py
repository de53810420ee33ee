"""Streaming table sinks with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from worthcast.sources.keyed_table import KeyedTable
from worthcast.sources.workspace import Workspace

# State holds one row per request or account and never expires, so use RocksDB to keep it on disk and off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    workspace: Workspace,
    writer: DataStreamWriter,
    output_name: str,
    interval: str | None,
) -> None:
    """Run the query until all available input is processed or, with an `interval` such as "1 minute", until stopped.

    Checkpoints are written to the output `<output_name>_progress`, which must be kept and moved with the table.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", workspace.output_path(f"{output_name}_progress")
    ).trigger(**trigger)
    with _temporary_conf_defaults(workspace.spark, _STATE_STORE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    workspace: Workspace, stream_df: DataFrame, output_name: str, interval: str | None
) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the table."""
    path = workspace.output_path(output_name)
    run_stream(
        workspace,
        stream_df.writeStream.format("parquet").option("path", path),
        output_name,
        interval,
    )
    return workspace.spark.read.schema(stream_df.schema).parquet(path)


def upsert_stream(
    workspace: Workspace,
    stream_df: DataFrame,
    output_name: str,
    keys: Sequence[str],
    interval: str | None,
    compute_updates: Callable[
        [DataFrame, int | None, KeyedTable], DataFrame
    ] = lambda batch_df, batch_id, table: batch_df,
) -> DataFrame:
    """Upsert a stream into a table with one row per key and return the table.

    `compute_updates` transforms a micro-batch into the rows to upsert. The batch ID is used as the table
    version, so replaying a batch after a restart is idempotent. If no batch has ever been committed,
    `compute_updates` is called with an empty DataFrame and a batch ID of None to get the result schema.
    """
    table = KeyedTable(workspace.spark, workspace.output_path(output_name), keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(compute_updates(batch_df, batch_id, table), batch_id):
            # Force evaluation with a no-op write: Spark only commits aggregation state when the batch is computed.
            batch_df.write.format("noop").mode("overwrite").save()

    run_stream(
        workspace,
        stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_name,
        interval,
    )
    if table.version() is None:
        return compute_updates(
            workspace.spark.createDataFrame([], stream_df.schema), None, table
        )
    return table.read()
