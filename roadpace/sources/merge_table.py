"""A partitioned Parquet table with atomic, key-based updates."""

from collections import deque
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from roadpace import workspace
from roadpace.sources import files
from roadpace.sources.versions import Versions

# A partition with fewer folders than this is not worth compacting.
_MIN_FOLDERS_TO_COMPACT = 8


class MergeTable:
    """A versioned table: each update writes new partition folders, then commits a manifest of the current ones.

    `merge` rewrites the affected partitions, which suits a daily job. `append` writes only the new rows, which
    suits a stream. `partition_by` names a non-null date or integer column; an existing table keeps its original
    partition column. Folders that this instance wrote and later superseded are deleted after `grace_commits` commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str = "day",
        grace_commits: int = 100,
    ) -> None:
        self._spark = spark
        self._versions = Versions(spark, path)
        self._grace_commits = grace_commits
        self._own_folders: set[str] = set()
        self._expiring: deque[set[str]] = deque()
        self.partition_by = self._manifest.get("partition_by", partition_by)

    @property
    def exists(self) -> bool:
        return bool(self._manifest)

    @property
    def last_batch(self) -> str | None:
        """The name of the micro-batch that produced the current version, if any."""
        return self._manifest.get("batch")

    @property
    def partitions(self) -> dict[str, dict[str, int]]:
        """A mapping from each partition value (as a string) to its write IDs and the batch count of each write."""
        stored = self._manifest.get("partitions", {})
        return {
            value: {writes: 1} if isinstance(writes, str) else writes
            for value, writes in stored.items()
        }

    def create_if_missing(
        self, schema: StructType, keys: Sequence[str] = (), order: Sequence[str] = ()
    ) -> None:
        """Create the table if needed. Reads deduplicate on `keys`, keeping the highest `order`, then the latest write."""
        if not self.exists or (keys and not self._manifest.get("keys")):
            self._commit(
                schema,
                self.partitions,
                self.last_batch,
                keys=list(keys),
                order=list(order),
            )

    def read(self, only: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the partition values in `only`."""
        if not self.exists:
            raise FileNotFoundError(
                f"nothing has been committed to {self._versions.data}"
            )
        partitions = self.partitions
        return self._read(
            {
                value: partitions[value]
                for value in (
                    partitions.keys() if only is None else partitions.keys() & set(only)
                )
            }
        )

    def replace(self, rows: DataFrame, batch: str | None = None) -> None:
        """Atomically overwrite the partitions present in `rows`."""
        write_id, partition_values = self._write(rows)
        self._commit(
            rows.schema,
            self.partitions | {value: {write_id: 1} for value in partition_values},
            batch,
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: str | None = None,
    ) -> None:
        """Rewrite the affected partitions as `merge_fn(existing_df, updates_df)`, skipping a replayed `batch`."""
        if batch and batch == self.last_batch:
            return
        if not self.partitions:
            self.replace(
                merge_fn(
                    self.read() if self.exists else updates_df.limit(0), updates_df
                ),
                batch,
            )
            return
        with workspace.cached(updates_df):
            affected_partitions = (
                updates_df.select(col(self.partition_by).cast("string"))
                .distinct()
                .collect()
            )
            self.replace(
                merge_fn(
                    self.read(only=[value for (value,) in affected_partitions]),
                    updates_df,
                ),
                batch,
            )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert or update rows by `keys`. `updates_df` must have at most one row per key."""
        self.create_if_missing(updates_df.schema, keys)
        self.append(updates_df)

    def append(
        self,
        rows: DataFrame,
        batch: str | None = None,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append `rows` (at most one per key) without reading the table, skipping a replayed `batch`.

        A partition consists of a base write plus the batches appended since. Once there are as many appended
        batches as the base contains, one Spark job compacts them into a new base, deduplicating by key and applying
        `fold`. Each base doubles in size, so compaction writes at most twice the appended data in total.
        """
        if batch and batch == self.last_batch:
            # A streaming query commits its state only if the batch is evaluated, even if it was already written.
            rows.write.format("noop").mode("overwrite").save()
            return
        write_id, partition_values = self._write(rows)
        partitions = self.partitions
        if partition_values:
            self._commit(
                rows.schema,
                partitions
                | {
                    value: partitions.get(value, {}) | {write_id: 1}
                    for value in partition_values
                },
                batch,
            )
        else:
            self._expiring.append({f"{self._versions.data}/{write_id}"})

        if to_compact := {
            value: writes
            for value, writes in self.partitions.items()
            if _needs_compaction(writes)
        }:
            write_id, partition_values = self._write(
                self._read(to_compact).transform(fold or (lambda df: df))
            )
            unchanged = {
                value: writes
                for value, writes in self.partitions.items()
                if value not in to_compact
            }
            compacted = {
                value: {write_id: sum(to_compact[value].values())}
                for value in partition_values
            }
            self._commit(rows.schema, unchanged | compacted, self.last_batch)

    def superseded_folders(self) -> list[str]:
        """List the folders of earlier versions, which a retention policy may delete once they have no readers."""
        data_path = self._versions.data
        current_folders = self._folders(self.partitions)
        all_folders = (
            f"{data_path}/{write_id}/{name}"
            for write_id in self._versions.finished_writes()
            for name in files.list_names(self._spark, f"{data_path}/{write_id}")
        )
        return [folder for folder in all_folders if folder not in current_folders]

    @property
    def _manifest(self) -> dict:
        return self._versions.current or {}

    def _folders(self, partitions: dict[str, Iterable[str]]) -> set[str]:
        data_path = self._versions.data
        return {
            f"{data_path}/{write_id}/{self.partition_by}={value}"
            for value, writes in partitions.items()
            for write_id in writes
        }

    def _read(self, partitions: dict[str, dict[str, int]]) -> DataFrame:
        schema = StructType.fromJson(self._manifest["schema"])
        keys = self._manifest.get("keys")
        if not partitions:
            return workspace.create_local_df(self._spark, [], schema)
        reader = self._spark.read.schema(
            StructType(list(schema.fields)).add("write", "string")
        )
        df = reader.option("basePath", self._versions.data).parquet(
            *sorted(self._folders(partitions))
        )
        if keys and any(len(writes) > 1 for writes in partitions.values()):
            group_cols = list(dict.fromkeys([*keys, self.partition_by]))
            value_struct = struct(
                *[name for name in schema.names if name not in group_cols]
            )
            latest = max_by(
                value_struct, struct(*self._manifest["order"], "write")
            ).alias("latest")
            df = df.groupBy(*group_cols).agg(latest).select(*group_cols, "latest.*")
        return df.select(*schema.names)

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        write_id = self._versions.new_write()
        folder = f"{self._versions.data}/{write_id}"
        rows.hint("rebalance", self.partition_by).write.partitionBy(
            self.partition_by
        ).parquet(folder)
        partition_values = [
            name.partition("=")[2] for name in files.list_names(self._spark, folder)
        ]
        self._own_folders |= self._folders(dict.fromkeys(partition_values, [write_id]))
        return write_id, partition_values

    def _commit(
        self,
        schema: StructType,
        partitions: dict[str, dict[str, int]],
        batch: str | None,
        **settings: list[str],
    ) -> None:
        layout = {
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
            "partitions": dict(sorted(partitions.items())),
        }
        self._versions.commit(self._manifest | settings | layout | {"batch": batch})
        superseded = self._own_folders - self._folders(partitions)
        self._own_folders -= superseded
        self._expiring.append(superseded)
        while len(self._expiring) > self._grace_commits:
            for folder in self._expiring.popleft():
                files.remove(self._spark, folder)


def _needs_compaction(writes: dict[str, int]) -> bool:
    base_batch_count, *appended_batch_counts = writes.values()
    return (
        len(writes) >= _MIN_FOLDERS_TO_COMPACT
        and len(appended_batch_counts) >= base_batch_count
    )
