"""The named inputs and outputs of a job."""

import logging
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from worthcast.domain import ACCOUNT_COLUMNS, QUOTE_COLUMNS, REQUEST_COLUMNS
from worthcast.errors import MissingInputError
from worthcast.functions.csv_text import FLAG
from worthcast.functions.sql import to_ddl_schema
from worthcast.runtime import collect_bounded, run_in_parallel, get_shared_dir
from worthcast.sources.csv import read_csv, write_csv
from worthcast.sources.files import Files

logger = logging.getLogger(__name__)

_CSV_TYPES = {**ACCOUNT_COLUMNS, **QUOTE_COLUMNS, **REQUEST_COLUMNS, "convert": FLAG}
_CSV_TYPES |= {"region": "string", "category": "string", "accounts": "bigint"}
_MAX_STATES = 10_000
_ROW_GROUP_BYTES = 64 << 20


class Workspace:
    """Resolves, reads and writes a job's input and output tables by name.

    Input `NAME` resolves to `NAME.parquet` in `input_dir`, falling back to `NAME.csv`; either may be a file or a
    directory. Output `NAME` is a subdirectory of `output_dir`, which defaults to a new directory under
    `spark.checkpoint.dir`. `locations` overrides individual paths; those ending in `.csv` are treated as CSV.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.files = Files(spark)
        self.input_dir = str(input_dir).rstrip("/")
        self._output_dir = str(output_dir).rstrip("/") if output_dir else None
        self._own_folder = f"worthcast-{uuid.uuid4().hex}"
        self._schemas = {}
        self._regions = {}
        self._regions_lock = Lock()
        self.locations = {name: str(path) for name, path in (locations or {}).items()}

    @classmethod
    def of(cls, spark: SparkSession, data: "Data") -> "Workspace":
        """Return `data` if it is a workspace, otherwise create one with `data` as the input directory."""
        return data if isinstance(data, Workspace) else cls(spark, data)

    @property
    def output_dir(self) -> str:
        """The output directory, resolved lazily so that reports that write nothing need no shared directory."""
        return self._output_dir or f"{get_shared_dir(self.spark)}/{self._own_folder}"

    def input_path(self, name: str) -> str:
        """Return the path of an input, whether or not it exists."""
        if name in self.locations:
            return self.locations[name]
        parquet_path, csv_path = (
            f"{self.input_dir}/{name}.{extension}" for extension in ("parquet", "csv")
        )
        return (
            parquet_path
            if self.files.exists(parquet_path) or not self.files.exists(csv_path)
            else csv_path
        )

    def output_path(self, name: str) -> str:
        """Return the path of an output, whether or not it exists."""
        return self.locations.get(name, f"{self.output_dir}/{name}")

    def require(self, *paths: str, advice: str = "") -> None:
        """Raise `MissingInputError` listing all missing paths, if there are any."""
        if missing_paths := [path for path in paths if not self.files.exists(path)]:
            raise MissingInputError(missing_paths, advice)

    def read(self, name: str) -> DataFrame:
        """Read an input table."""
        return self.read_path(self.input_path(name))

    def read_texts(self, name: str) -> DataFrame:
        """Read an input table whose rows are expensive to parse.

        A small table may be a single row group read by one task, so it is repartitioned across all cores.
        A large table already has enough partitions and is not shuffled.
        """
        df = self.read(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if self.files.size(self.input_path(name)) < parallelism * _ROW_GROUP_BYTES
            else df
        )

    def read_output(self, name: str, made_by: str) -> DataFrame:
        """Read an output table written by the upstream job `made_by`."""
        return self.read_path(self.output_path(name), f"Run {made_by} first.")

    def read_path(self, path: str, advice: str = "") -> DataFrame:
        """Read the CSV or Parquet table at `path`."""
        self.require(path, advice=advice)
        if path.endswith(".csv"):
            return read_csv(self.spark, path, _CSV_TYPES)
        # Schema inference triggers a Spark job, so cache the schema until the files change.
        fingerprint = self.files.fingerprint(path)
        if fingerprint not in self._schemas:
            self._schemas[fingerprint] = self.spark.read.parquet(path).schema
        return self.spark.read.schema(self._schemas[fingerprint]).parquet(path)

    def read_stream(
        self, name: str, columns: Mapping[str, str], files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a Parquet input as a stream of existing and newly arriving files."""
        path = self.input_path(name)
        self.require(path)
        if not any(entry.is_folder for entry in self.files.glob(path)):
            # A streaming file source must be a directory or a glob, so wrap a single file in a glob pattern.
            parent_dir, _, file_name = path.rpartition("/")
            path = f"{parent_dir or '.'}/{{{file_name}}}"
        reader = self.spark.readStream.schema(to_ddl_schema(columns))
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).parquet(path)

    def regions(self) -> dict[str, str]:
        """Return the state-to-region mapping from the `state_regions` table."""
        fingerprint = self.files.fingerprint(self.input_path("state_regions"))
        with self._regions_lock:
            if fingerprint not in self._regions:
                table = collect_bounded(
                    self.read("state_regions"), _MAX_STATES, "state_regions table"
                )
                self._regions[fingerprint] = dict(
                    zip(table["state"].to_pylist(), table["region"].to_pylist())
                )
        return self._regions[fingerprint]

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output table and return a DataFrame backed by the written files."""
        path = self.output_path(name)
        if path.endswith(".csv"):
            write_csv(df, path)
            stored_df = read_csv(self.spark, path, dict(df.dtypes))
        else:
            df.write.mode("overwrite").parquet(path)
            stored_df = self.spark.read.schema(df.schema).parquet(path)
            self._schemas[self.files.fingerprint(path)] = stored_df.schema
        logger.info("Wrote %s to %s", name, path)
        return stored_df

    def report(
        self, reports: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Compute reports concurrently, write each under `reports/`, and return the written tables by name."""

        def write_report(name: str) -> DataFrame:
            return self.write(f"reports/{name}", reports[name]())

        return dict(
            zip(
                reports,
                run_in_parallel(
                    self.spark, *(partial(write_report, name) for name in reports)
                ),
            )
        )


# The input accepted by every job and report: a workspace or an input directory path.
DataSource = Workspace | str
