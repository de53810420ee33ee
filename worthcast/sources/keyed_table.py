"""A table with upserts and one current row per key, for clusters without a table format that supports MERGE."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from worthcast.errors import MissingInputError
from worthcast.runtime import materialize
from worthcast.sources.files import Files

# A bucket's snapshot alternates between slots 0 and 1. Its deltas start at this slot.
_FIRST_CHANGE = 2


class KeyedTable:
    """A hash-bucketed, merge-on-read Parquet table. Each bucket holds a snapshot and the deltas written since.

    An upsert writes only the changed rows, and a bucket is compacted into a new snapshot only once it
    has accumulated `max_changes` deltas. An upsert is committed when the manifest records it, so an
    interrupted write leaves the previous version intact. Stale directories are reused, which bounds
    storage use. Only one writer may run at a time.

    Rows are bucketed by `bucket_by`, which defaults to all key columns. The number of `buckets` is fixed by
    the first upsert and defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_changes: int = 8,
        buckets: int | None = None,
        bucket_by: Sequence[str] | None = None,
    ):
        self._spark = spark
        self._files = Files(spark)
        self._path = path
        self._keys = list(keys)
        self._max_changes = max_changes
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._bucket_by = list(bucket_by or keys)

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed."""
        return self._manifest().get("version")

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key. If `near` is given, read only the buckets that its rows hash to."""
        manifest = self._manifest()
        if not manifest:
            raise MissingInputError([self._path])
        return self._read(
            manifest,
            (
                range(len(manifest["slots"]))
                if near is None
                else self._touched(near, manifest)
            ),
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Upsert the rows of `df`, which must have unique keys and is evaluated once.

        Return True if a new version was committed, or False without writing if `version` is not newer than the table's.
        """
        initial_manifest = {
            "commit": -1,
            "version": -1,
            "schema": df.schema.jsonValue(),
            "slots": [[]] * self._buckets,
        }
        manifest = self._manifest() or initial_manifest
        version = manifest["version"] + 1 if version is None else version
        if version <= manifest["version"]:
            return False

        df, slots = materialize(df), manifest["slots"]
        affected_buckets = self._touched(df, manifest)
        new_slots = {
            bucket: [*slots[bucket], len(slots[bucket]) + 1] if slots[bucket] else [0]
            for bucket in affected_buckets
        }
        manifest = self._commit(df, new_slots, manifest | {"version": version})
        if compaction_slots := {
            bucket: [1 - slot_ids[0]]
            for bucket, slot_ids in new_slots.items()
            if len(slot_ids) > self._max_changes
        }:
            self._commit(
                self._read(manifest, compaction_slots), compaction_slots, manifest
            )
        return True

    def _commit(
        self, df: DataFrame, new_slots: dict[int, list[int]], manifest: dict
    ) -> dict:
        """Write each row to its bucket's last slot in `new_slots`, then commit those slots to the manifest."""
        if new_slots:
            target_slots = ",".join(
                str(new_slots.get(bucket, [0])[-1])
                for bucket in range(len(manifest["slots"]))
            )
            bucketed_df = df.withColumn("_bucket", self._bucket(manifest))
            bucketed_df = bucketed_df.withColumn(
                "_slot", expr(f"array({target_slots})[_bucket]")
            )
            writer = bucketed_df.hint("rebalance", "_bucket").write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.mode("overwrite").partitionBy("_bucket", "_slot").parquet(
                f"{self._path}/rows"
            )
        active_slots = [
            new_slots.get(bucket, slot_ids)
            for bucket, slot_ids in enumerate(manifest["slots"])
        ]
        manifest = manifest | {"commit": manifest["commit"] + 1, "slots": active_slots}
        self._files.write_text(
            f"{self._path}/manifest-{manifest['commit'] % 2}.json",
            json.dumps(manifest) + "\n",
        )
        return manifest

    def _read(self, manifest: dict, buckets: Iterable[int]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"]).toNullable()
        partitions = [
            (bucket, slot) for bucket in buckets for slot in manifest["slots"][bucket]
        ]
        if not partitions:
            return self._spark.createDataFrame([], schema)
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._path}/rows"
        )
        stored_df = reader.parquet(
            *(
                f"{self._path}/rows/_bucket={bucket}/_slot={slot}"
                for bucket, slot in partitions
            )
        )
        if all(slot < _FIRST_CHANGE for _, slot in partitions):
            return stored_df.select(schema.names)

        keyed_df = stored_df.select(
            struct(self._keys).alias("key"), struct(schema.names).alias("row"), "_slot"
        )
        changes_df = (
            keyed_df.filter(col("_slot") >= _FIRST_CHANGE)
            .groupBy("key")
            .agg(max_by("row", "_slot").alias("row"))
        )
        snapshot_df = stored_df.filter(col("_slot") < _FIRST_CHANGE).select(
            schema.names
        )
        changed_keys_df = changes_df.select(col("key").alias("_key"))
        snapshot_df = snapshot_df.join(
            changed_keys_df, struct(self._keys) == col("_key"), "left_anti"
        )
        return snapshot_df.union(changes_df.select("row.*"))

    def _bucket(self, manifest: dict) -> Column:
        return pmod(xxhash64(*self._bucket_by), lit(len(manifest["slots"]))).cast("int")

    def _touched(self, df: DataFrame, manifest: dict) -> list[int]:
        return df.select(collect_set(self._bucket(manifest))).first()[0]

    def _manifest(self) -> dict:
        """Load the newer of the two alternating manifests, skipping partial writes (no trailing newline)."""
        contents = (
            self._files.read_text(entry.path)
            for entry in self._files.glob(f"{self._path}/manifest-*.json")
        )
        complete_manifests = (
            json.loads(content) for content in contents if content.endswith("\n")
        )
        return max(
            complete_manifests, key=lambda manifest: manifest["commit"], default={}
        )
