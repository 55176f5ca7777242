"""Deliver line protocol points from the executors to a time-series store in size-limited requests."""

import gzip
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, lit, split

from roadpace import workspace

# Status codes that indicate a bad payload rather than an authentication or endpoint problem.
_BAD_CONTENT_STATUSES = (
    HTTPStatus.BAD_REQUEST,
    HTTPStatus.REQUEST_ENTITY_TOO_LARGE,
    HTTPStatus.UNPROCESSABLE_ENTITY,
)
_MAX_REASON_BYTES = 1_000

_OUTCOME_TYPE = pa.struct(
    {
        "lines": pa.int64(),
        "resent": pa.int64(),
        "line": pa.string(),
        "reason": pa.string(),
    }
)


class RetryableError(Exception):
    """The request was not acknowledged, and a retry may succeed."""


class DeliveryError(Exception):
    """The store permanently rejected a request, or retries were exhausted."""


class ContentRejectedError(DeliveryError):
    """The store rejected a request's payload, but may accept a subset of its lines."""


class Receiver(Protocol):
    """A destination for requests. Instances are pickled to the executors, so they must connect only in `send`."""

    def send(self, body: bytes) -> None:
        """Block until the store accepts the lines. Raise `RetryableError` to retry, or `ContentRejectedError`."""


@dataclass(frozen=True)
class InfluxReceiver:
    """A client for the InfluxDB 2 write endpoint, using millisecond timestamps."""

    url: str
    org: str
    bucket: str
    token: str = field(repr=False)
    timeout_seconds: float = 30.0

    def send(self, body: bytes) -> None:
        query = urllib.parse.urlencode(
            {"org": self.org, "bucket": self.bucket, "precision": "ms"}
        )
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/api/v2/write?{query}",
            data=gzip.compress(body, compresslevel=1),
            headers={
                "Authorization": f"Token {self.token}",
                "Content-Type": "text/plain; charset=utf-8",
                "Content-Encoding": "gzip",
            },
        )
        try:
            urllib.request.urlopen(request, timeout=self.timeout_seconds).close()
        except urllib.error.HTTPError as error:
            is_transient = error.code in (
                HTTPStatus.REQUEST_TIMEOUT,
                HTTPStatus.TOO_MANY_REQUESTS,
            )
            if is_transient or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR:
                raise RetryableError(f"the store answered {error.code}") from error
            if error.code in _BAD_CONTENT_STATUSES:
                raise ContentRejectedError(
                    f"{error.code} {error.read(_MAX_REASON_BYTES).decode(errors='replace')}"
                ) from error
            raise DeliveryError(
                f"the store refused a request with {error.code}"
            ) from error
        except (OSError, HTTPException) as error:
            raise RetryableError(f"the store is unreachable: {error}") from error


@dataclass(frozen=True)
class FolderReceiver:
    """A file-based substitute for the store that writes each request to a text file in a shared folder.

    Executors open `path` directly, so on a cluster it must include the URI scheme (see `files.qualify_path`).
    """

    path: str

    def send(self, body: bytes) -> None:
        filesystem, folder = self._locate()
        filesystem.create_dir(folder)
        file_name = f"{uuid.uuid4().hex}.txt"
        # Spark ignores files with a leading underscore, so readers never see a partially written request.
        with filesystem.open_output_stream(f"{folder}/_{file_name}") as stream:
            stream.write(body)
        filesystem.move(f"{folder}/_{file_name}", f"{folder}/{file_name}")

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the accepted requests, one row per `line`."""
        return spark.read.text(self.path).toDF("line")

    def _locate(self) -> tuple[fs.FileSystem, str]:
        uri = urllib.parse.urlsplit(self.path)
        if uri.scheme in ("", "file"):
            return fs.LocalFileSystem(), uri.path
        return fs.FileSystem.from_uri(self.path.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class AppendingFolderReceiver(FolderReceiver):
    """A folder receiver for many small requests, such as those from bisection. Each task appends to its own files.

    Each request is written before `send` returns and is terminated by an empty comment and a blank line, which lets
    `lines` skip partial writes from failed tasks. Object stores do not support appends and use one file per request.
    """

    file_bytes: int = 64 * 2**20
    _filled: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def send(self, body: bytes) -> None:
        filesystem, folder = self._locate()
        payload = body + b"#\n\n"
        if filesystem.type_name not in ("local", "hdfs"):
            return super().send(payload)
        # The file is tracked again only after a successful write, so nothing is ever appended to a partial request.
        if self._filled:
            file_path, file_size = self._filled.popitem()
        else:
            file_path = f"{folder}/{uuid.uuid4().hex}.txt"
            file_size = 0
            filesystem.create_dir(folder)
        with (
            filesystem.open_append_stream
            if file_size
            else filesystem.open_output_stream
        )(file_path) as stream:
            stream.write(payload)
        if file_size + len(payload) < self.file_bytes:
            self._filled[file_path] = file_size + len(payload)

    def lines(self, spark: SparkSession) -> DataFrame:
        requests_df = spark.read.text(self.path, lineSep="\n\n").filter(
            col("value").endswith("\n#")
        )
        return requests_df.select(explode(split("value", "\n")).alias("line")).filter(
            col("line") != "#"
        )

    def __reduce__(self) -> tuple:
        """Pickle without the current file's state, so each copy writes to its own file."""
        return type(self), (self.path, self.file_bytes)


@dataclass(frozen=True)
class DeliveryPolicy:
    """Request size limits and retry settings."""

    max_lines: int = 5_000
    max_bytes: int = 4 * 2**20
    attempts: int = 5
    first_pause_seconds: float = 0.5


@dataclass(frozen=True)
class DeliveryStats:
    lines: int
    requests: int
    resent: int
    refused: int


def get_rejected_lines_path(rejects_path: str) -> str:
    """Return the path for lines rejected by the store, derived from the job's path for rejected rows."""
    return f"{rejects_path.rstrip('/')}-refused"


def deliver(
    lines_df: DataFrame,
    receiver: Receiver,
    policy: DeliveryPolicy = DeliveryPolicy(),
    set_aside: Callable[[DataFrame], None] | None = None,
) -> DeliveryStats:
    """Send the `line` column to `receiver` and wait for all requests to complete.

    Delivery is at-least-once: request and task retries can send duplicate lines. Writes are
    idempotent because the store identifies a point by its series and timestamp.

    A request rejected for its content is bisected to isolate the bad lines, so all other lines are delivered.
    `set_aside` receives each rejected `line` with the store's `reason`. Without it, a bad line fails the job.
    """
    capture_rejected = set_aside is not None

    def send_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_lines = (
            line for batch in batches for line in batch.column(0).to_pylist()
        )
        for request_lines in _batch_lines(encoded_lines, policy):
            outcomes = list(
                _send_with_bisection(receiver, request_lines, policy, capture_rejected)
            )
            yield pa.RecordBatch.from_struct_array(pa.array(outcomes, _OUTCOME_TYPE))

    encoded_df = lines_df.select(concat("line", lit("\n")).cast("binary"))
    sent_df = encoded_df.mapInArrow(
        send_partition, "lines long, resent long, line string, reason string"
    )
    with workspace.cached(sent_df) as outcomes_df:
        totals = outcomes_df.agg(
            F.sum("lines"), count("lines"), F.sum("resent"), count("line")
        ).first()
        stats = DeliveryStats(*(total or 0 for total in totals))
        if stats.refused:
            set_aside(outcomes_df.select("line", "reason").dropna(subset=["line"]))
    return stats


def _send_with_bisection(
    receiver: Receiver,
    lines: list[bytes],
    policy: DeliveryPolicy,
    capture_rejected: bool,
) -> Iterator[dict]:
    """Yield an outcome per accepted request and per rejected line. One bad line in n costs 2 log n extra requests."""
    try:
        yield {
            "lines": len(lines),
            "resent": _send_with_retries(receiver, b"".join(lines), policy),
        }
    except ContentRejectedError as error:
        if len(lines) > 1:
            for half in (lines[: len(lines) // 2], lines[len(lines) // 2 :]):
                yield from _send_with_bisection(
                    receiver, half, policy, capture_rejected
                )
        elif capture_rejected:
            yield {"line": lines[0][:-1].decode(errors="replace"), "reason": str(error)}
        else:
            raise


def _batch_lines(
    lines: Iterable[bytes], policy: DeliveryPolicy
) -> Iterator[list[bytes]]:
    batch: list[bytes] = []
    batch_bytes = 0
    for line in lines:
        if batch and (
            len(batch) == policy.max_lines or batch_bytes + len(line) > policy.max_bytes
        ):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(line)
        batch_bytes += len(line)
    if batch:
        yield batch


def _send_with_retries(receiver: Receiver, body: bytes, policy: DeliveryPolicy) -> int:
    """Send one request, retrying with exponential backoff, and return the number of retries."""
    failures = 0
    while True:
        try:
            receiver.send(body)
            return failures
        except RetryableError as error:
            failures += 1
            if failures >= policy.attempts:
                raise DeliveryError(
                    f"a request failed {failures} times: {error}"
                ) from error
            time.sleep(policy.first_pause_seconds * 2 ** (failures - 1))
