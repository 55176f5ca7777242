"""Versioned, append-only dictionaries that add the topic's new labels daily while keeping existing indices stable.

Each date appends one Parquet increment with that date's label counts and an index for each new label. A version is
the aggregate of all increments up to and including its own. Extending therefore reads the known labels but no
earlier readings, and writes only that date's rows. Each increment is committed atomically.
"""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from roadpace import workspace
from roadpace.functions.times import utc_date
from roadpace.models.dictionary import FIELDS, TABLE_SCHEMA, Dictionary, count_labels
from roadpace.operators.lookup import Size, measure_table_sizes
from roadpace.operators.ordering import with_rank
from roadpace.operators.readings import all_not_null
from roadpace.sources.versions import Versions

INITIAL_VERSION = "history"

_LABEL_KEYS = ["field", "label"]


class GrowingDictionary:
    """Versioned id, event second and type dictionaries stored in one directory. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._versions = Versions(spark, path)

    @property
    def names(self) -> list[str]:
        """Version names in creation order: `INITIAL_VERSION`, then dates."""
        return list(self._saved)

    def start(self, dictionary: Dictionary) -> None:
        """Save `dictionary` unchanged as the initial version. Does nothing if a version already exists."""
        if not self.names:
            self._add(INITIAL_VERSION, dictionary.table)

    def extend(self, readings: DataFrame, through: date | None = None) -> list[str]:
        """Create a version per UTC `record_time` date in complete readings, oldest first, and return the new names.

        New labels get the next available indices, by descending frequency on that date and then by code point.
        Dates that already have a version are skipped, so pass only completed dates or set `through` to the last one.
        """
        if not self.names:
            raise FileNotFoundError(
                f"no dictionary has been started at {self._versions.data}"
            )
        day = utc_date("record_time")
        pending = readings.filter(
            ~day.cast("string").isin(self.names)
            & (day <= through if through else lit(True))
        )
        counts = workspace.spool(
            count_labels(
                pending.withColumn("day", day), FIELDS, lit(1), by=["day"]
            ).sortWithinPartitions("day")
        )
        days = (
            counts.select("day")
            .distinct()
            .orderBy("day")
            .select(col("day").cast("string"))
            .collect()
        )
        for (name,) in days:
            self._add(name, self._indexed(counts.filter(col("day") == name)))
        return [name for (name,) in days]

    def version(self, name: str | None = None) -> Dictionary:
        """Return the named version, or the latest by default.

        `frequency` is cumulative up to that version. `added_on` is null for labels from the initial version.
        """
        name = name or self.names[-1]
        table = (
            self._parts(name)
            .groupBy(*_LABEL_KEYS)
            .agg(
                F.max("second").alias("second"),
                F.sum("frequency").alias("frequency"),
                F.max("label_index").alias("label_index"),
                F.max("added_on").alias("added_on"),
            )
        )
        return Dictionary(table, self._sizes(name))

    @property
    def _saved(self) -> dict[str, dict]:
        return self._versions.current or {}

    def _sizes(self, name: str) -> dict[str, Size]:
        return {
            field: Size(**size) for field, size in self._saved[name]["sizes"].items()
        }

    def _parts(self, last_version: str) -> DataFrame:
        return self._read(
            *[
                self._saved[name]["folder"]
                for name in self.names[: self.names.index(last_version) + 1]
            ]
        )

    def _read(self, *folders: str) -> DataFrame:
        reader = self._spark.read.schema(f"{TABLE_SCHEMA}, added_on date")
        return reader.parquet(
            *[f"{self._versions.data}/{folder}" for folder in folders]
        )

    def _indexed(self, counts: DataFrame) -> DataFrame:
        """Return one date's counts, with `label_index` and `added_on` set for labels not in the latest version."""
        known_labels = (
            self._parts(self.names[-1])
            .filter(all_not_null("label_index"))
            .select(*_LABEL_KEYS, lit(True).alias("known"))
        )
        joined = workspace.spool(counts.join(known_labels, _LABEL_KEYS, "left"))
        sizes = self._sizes(self.names[-1])
        next_index = coalesce(
            *[when(col("field") == field, size.rows) for field, size in sizes.items()]
        )
        new_labels = with_rank(
            joined.filter(~all_not_null("known")),
            ["field"],
            [desc("frequency"), "label"],
            "rank",
        )
        indexed = new_labels.withColumns(
            {"label_index": next_index + col("rank"), "added_on": col("day")}
        )
        return indexed.unionByName(
            joined.filter(all_not_null("known")), allowMissingColumns=True
        ).drop("day", "known", "rank")

    def _add(self, name: str, increment: DataFrame) -> None:
        folder = f"{self._versions.new_write()}/{name}"
        increment.write.parquet(f"{self._versions.data}/{folder}")
        increment_sizes = measure_table_sizes(
            self._read(folder),
            "frequency",
            struct("field", all_not_null("label_index")),
        )
        previous_sizes = (
            self._sizes(self.names[-1]) if self.names else dict.fromkeys(FIELDS, Size())
        )
        sizes = {}
        for field, size in previous_sizes.items():
            new, known = (
                increment_sizes.get((field, is_new), Size()) for is_new in (True, False)
            )
            sizes[field] = Size(
                size.rows + new.rows,
                size.bytes + new.bytes,
                size.weight + new.weight + known.weight,
            )
        metadata = {
            "folder": folder,
            "sizes": {field: asdict(size) for field, size in sizes.items()},
        }
        self._versions.commit(self._saved | {name: metadata})
