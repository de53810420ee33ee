"""Jobs that ingest uploaded CSV files and merge them incrementally into the test batch.

The merge jobs process new files in batches and record each batch in a checkpoint once it is merged.
Merges are idempotent, so it is safe to rerun a job that fails between the merge and the checkpoint
write.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from worthcast.domain import ACCOUNT_COLUMNS, KEY, LABEL, QUOTE_COLUMNS, TEST
from worthcast.functions.sql import join_expressions
from worthcast.jobs.features import ensure_encodings
from worthcast.jobs.prediction import report_predictions
from worthcast.operators import uploads
from worthcast.operators.cleaning import clean_accounts
from worthcast.operators.columns import derive_columns, union_all
from worthcast.operators.features import (
    Batch,
    add_derived_features,
    add_encoded_features,
)
from worthcast.operators.joins import join_rollups
from worthcast.operators.rollups import roll_up_quotes
from worthcast.operators.scoring import score_batch
from worthcast.operators.skew import lookup_join
from worthcast.plans import book
from worthcast.runtime import run_in_parallel, materialize, materialize_as_parquet
from worthcast.sources.keyed_table import KeyedTable
from worthcast.sources.model_store import load_model
from worthcast.sources.workspace import DataSource, Workspace

_UPLOADED_QUOTE_AGGREGATES = {"uploaded_quotes": "count(export_id)"}


def _ingest(workspace: Workspace, kind: str) -> DataFrame:
    files = workspace.read_texts("upload_files").select("file_id", "kind", "content")
    records, _ = run_in_parallel(
        workspace.spark,
        lambda: workspace.write(f"ingested_{kind}", uploads.read_records(files, kind)),
        lambda: workspace.write(
            f"rejected_{kind}", uploads.get_rejected_records(files, kind)
        ),
    )
    return records


def ingest_account_files(spark: SparkSession, data: DataSource) -> DataFrame:
    """Load uploaded account files into a typed table and quarantine invalid files and records."""
    return _ingest(Workspace.of(spark, data), uploads.ACCOUNTS)


def ingest_quote_files(spark: SparkSession, data: DataSource) -> DataFrame:
    """Load uploaded quote files, labelled or not, into a typed table and quarantine invalid files and records."""
    return _ingest(Workspace.of(spark, data), uploads.QUOTES)


def iter_pending_batches(
    workspace: Workspace, kind: str, count: int
) -> Iterator[DataFrame]:
    """Yield the unprocessed files of the given kind in up to `count` batches, ordered by file ID.

    A batch is checkpointed only when the caller requests the next one.
    """
    checkpoint_path = workspace.output_path(f"merged_{kind}_files")
    files = workspace.read_texts("upload_files").filter(col("kind") == kind)
    if workspace.files.exists(checkpoint_path):
        files = files.join(
            workspace.spark.read.schema("file_id bigint").parquet(checkpoint_path),
            "file_id",
            "left_anti",
        )

    upper_bounds = percentile_approx("file_id", [(i + 1) / count for i in range(count)])
    first_id, last_ids = files.select(F.min("file_id"), upper_bounds).first()
    for last_id in sorted(set(last_ids or ())):
        batch = files.filter(f"file_id BETWEEN {first_id}L AND {last_id}L")
        first_id = last_id + 1
        yield batch
        batch.select("file_id").write.mode("append").parquet(checkpoint_path)


class AccountSnapshot:
    """Snapshot of the accounts to score: the test batch, upserted with each account's latest uploaded record."""

    def __init__(self, workspace: Workspace):
        self._spark = workspace.spark
        self._accounts = KeyedTable(
            self._spark, workspace.output_path("current_accounts"), [KEY]
        )
        self._keyless = KeyedTable(
            self._spark,
            workspace.output_path("keyless_accounts"),
            ["file_id", "record_no"],
        )
        if self._accounts.version() is None:
            null_metadata = {
                "exported_at": "timestamp(NULL)",
                "file_id": "bigint(NULL)",
                "record_no": "bigint(NULL)",
            }
            self._accounts.upsert(
                derive_columns(
                    book.load_raw_accounts(workspace, TEST).select(*ACCOUNT_COLUMNS),
                    null_metadata,
                )
            )

    def merge(self, files: DataFrame) -> None:
        """Upsert records from `files` that are newer than the stored ones, and quarantine those with a null key."""
        records = materialize(
            uploads.read_records(files, uploads.ACCOUNTS).select(
                *ACCOUNT_COLUMNS, *uploads.RECENCY_COLUMNS
            )
        )
        recency = f"struct({join_expressions(uploads.RECENCY_COLUMNS)})"
        existing = (
            self._accounts.read(near=records)
            .filter("file_id IS NOT NULL")
            .selectExpr(KEY, f"{recency} AS _stored")
        )
        candidates = uploads.get_latest_records(records).join(existing, KEY, "left")
        updates = candidates.filter(f"_stored IS NULL OR {recency} > _stored")
        run_in_parallel(
            self._spark,
            lambda: self._accounts.upsert(updates.drop("_stored")),
            lambda: self._keyless.upsert(records.filter(f"{KEY} IS NULL")),
        )

    def read(self) -> DataFrame:
        """Return the current row for each account, with its source file ID."""
        return self._accounts.read().selectExpr(
            *ACCOUNT_COLUMNS, "file_id AS source_file_id"
        )


class QuoteRollup:
    """Per-account rollup of the test quotes and all uploaded quotes.

    Quartiles and distinct counts cannot be updated incrementally, so uploaded quotes are retained
    and the rollup of each account affected by a batch is recomputed from all its quotes.
    """

    def __init__(self, workspace: Workspace):
        spark = workspace.spark
        self._original = book.load_raw_quotes(workspace, TEST).selectExpr(
            *QUOTE_COLUMNS, "string(NULL) AS export_id"
        )
        self._uploaded = KeyedTable(
            spark, workspace.output_path("uploaded_quotes"), ["export_id", "record_no"]
        )
        self._rollup = KeyedTable(spark, workspace.output_path("current_rollup"), [KEY])
        if self._rollup.version() is None:
            self._rollup.upsert(
                roll_up_quotes(self._original, _UPLOADED_QUOTE_AGGREGATES)
            )

    def merge(self, files: DataFrame) -> None:
        """Upsert the quotes from `files` and refresh the rollup. A re-uploaded file replaces only its own records."""
        records = uploads.read_records(
            uploads.deduplicate_exports(files), uploads.QUOTES
        )
        records = materialize(
            records.select("export_id", "record_no", *QUOTE_COLUMNS).filter(
                f"{KEY} IS NOT NULL"
            )
        )
        self._uploaded.upsert(records)

        quotes = union_all([self._original, self._uploaded.read().drop("record_no")])
        affected_quotes = lookup_join(
            quotes, records.select(KEY).distinct(), [KEY], "inner"
        )
        self._rollup.upsert(
            roll_up_quotes(materialize(affected_quotes), _UPLOADED_QUOTE_AGGREGATES)
        )

    def read(self) -> DataFrame:
        """Return the current statistics and uploaded quote count for each account."""
        return self._rollup.read()


def upsert_accounts(
    spark: SparkSession, data: DataSource, deliveries: int = 3
) -> DataFrame:
    """Upsert new and corrected accounts from uploaded files into the account snapshot."""
    workspace = Workspace.of(spark, data)
    snapshot = AccountSnapshot(workspace)
    for files in iter_pending_batches(workspace, uploads.ACCOUNTS, deliveries):
        snapshot.merge(files)
    return snapshot.read()


def refresh_quote_rollup(
    spark: SparkSession, data: DataSource, deliveries: int = 3
) -> DataFrame:
    """Merge uploaded quote files into the stored rollup, updating only the affected accounts."""
    workspace = Workspace.of(spark, data)
    rollup = QuoteRollup(workspace)
    for files in iter_pending_batches(workspace, uploads.QUOTES, deliveries):
        rollup.merge(files)
    return rollup.read()


def rescore_after_uploads(
    spark: SparkSession, data: DataSource, deliveries: int = 1
) -> DataFrame:
    """Merge pending uploads, score the updated batch, and return each account's previous and new value.

    Missing values are imputed from the updated batch, so predictions can also change for accounts with no uploads.
    """
    workspace = Workspace.of(spark, data)

    def build_updated_accounts() -> DataFrame:
        accounts, rollup = run_in_parallel(
            spark,
            lambda: clean_accounts(
                upsert_accounts(spark, workspace, deliveries), workspace.regions()
            ),
            lambda: refresh_quote_rollup(spark, workspace, deliveries),
        )
        return add_derived_features(join_rollups(accounts, rollup))

    model, encodings, original_accounts, updated_accounts = run_in_parallel(
        spark,
        lambda: load_model(workspace),
        lambda: ensure_encodings(workspace),
        lambda: materialize_as_parquet(book.quoted_accounts(workspace, TEST)),
        lambda: materialize_as_parquet(build_updated_accounts()),
    )

    def score(accounts: DataFrame) -> DataFrame:
        return score_batch(
            Batch.of(
                add_encoded_features(accounts, encodings, training=False),
                model.features,
            ),
            model,
        )

    old_scores, new_scores = run_in_parallel(
        spark, partial(score, original_accounts), partial(score, updated_accounts)
    )
    comparison = new_scores.join(
        old_scores.withColumnRenamed(LABEL, "previous_value"), KEY, "left"
    )
    predictions = workspace.write(
        "current_predictions",
        comparison.selectExpr(
            KEY, "previous_value IS NULL AS is_new", "previous_value", LABEL
        ),
    )
    report_predictions(predictions.select(KEY, LABEL))
    return predictions
