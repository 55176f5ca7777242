"""A commit log for atomically replacing the contents of a folder.

Data is written to a new subfolder of `data/`, then a numbered JSON file in `commits/` makes it the
current version. A job that fails midway commits nothing, and readers keep the version they opened.
Commit files must not be deleted. Only one writer at a time is supported; a concurrent writer
fails on commit.
"""

import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from roadpace.sources import files


class Versions:
    """The commit log of one folder, as of this instance's creation or its last commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._commits = f"{path}/commits"
        self.data = f"{path}/data"
        self.number = self._last_commit()
        self.current: dict[str, Any] | None = (
            files.read_json(spark, self._commit_path(self.number))
            if self.number
            else None
        )

    def new_write(self) -> str:
        """Return a unique write ID to use as a subfolder name under `data`."""
        return f"{self._next_prefix()}-{uuid.uuid4().hex[:12]}"

    def finished_writes(self) -> list[str]:
        """List the subfolders of `data`, excluding in-flight writes that may still be committed."""
        write_ids = files.list_names(self._spark, self.data)
        return [write_id for write_id in write_ids if write_id < self._next_prefix()]

    def commit(self, manifest: dict[str, Any]) -> None:
        files.create_json(self._spark, self._commit_path(self.number + 1), manifest)
        self.number += 1
        self.current = manifest

    def _last_commit(self) -> int:
        """Find the latest version by exponential search.

        A stream commits thousands of times a day. Versions are contiguous, so listing the folder is unnecessary.
        """

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self._spark, self._commit_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def _next_prefix(self) -> str:
        return f"write=v{self.number + 1:010d}"

    def _commit_path(self, version: int) -> str:
        return f"{self._commits}/{version:010d}.json"
