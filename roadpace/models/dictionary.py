"""Frequency-ranked dictionary encoding for vehicle id, event second and type.

Cardinality grows with the fleet size and the time range, so each dictionary is a distributed lookup table
rather than an in-memory list as in MLlib's StringIndexer. The indices match those of StringIndexer.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    inline,
    lit,
    raise_error,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    timestamp_seconds,
    unix_seconds,
    when,
)

from roadpace import workspace
from roadpace.functions.geo import cell_columns
from roadpace.functions.times import format_second_label, utc_date, utc_hour
from roadpace.operators.lookup import (
    STREAMING_SALT_BUCKETS,
    LookupTable,
    Size,
    measure_table_sizes,
)
from roadpace.operators.ordering import with_rank
from roadpace.operators.readings import all_not_null

FIELDS = ("id", "timestamp", "type")

# Feature crosses capture interactions between two categories, such as rush hour on a particular street. Only
# the first component of a crossed label is free text, so distinct pairs never collide.
FEATURE_CROSSES = {
    "cell_hour": ("cell", "hour"),
    "type_hour": ("type", "hour"),
    "type_cell": ("type", "cell"),
}

# Models with per-label weights also accept the hour of day, the map cell and the crosses as categorical features.
CATEGORIES = (*FIELDS, "hour", "cell", *FEATURE_CROSSES)

# How to handle a reading with an unseen label: "keep" assigns the dictionary size as its index, "skip"
# drops the reading, and "error" fails the job.
ON_UNSEEN_MODES = ("keep", "skip", "error")

# Event seconds are aggregated and joined on the numeric `second` column. The string label breaks ties, and is
# formatted once per distinct second instead of once per reading.
TABLE_SCHEMA = (
    "field string, label string, second long, frequency long, label_index long"
)

# Extra double columns for models with per-label weights. Lookups add them as `<field>_deviation` and `<field>_weight`.
LABEL_VALUE_COLUMNS = ("deviation", "weight")

_PARTITION_BYTES = 128 * 2**20


def index_name(field: str) -> str:
    return f"{field}_num"


def _lookup_key(field: str) -> Column:
    """Return the expression used as the grouping and join key for `field`."""
    match field:
        case "timestamp":
            return unix_seconds("event_time")
        case "hour":
            return utc_hour("event_time").cast("string")
        case "cell":
            return concat_ws(":", *cell_columns().values())
        case _ if field in FEATURE_CROSSES:
            return concat_ws("@", *map(_lookup_key, FEATURE_CROSSES[field]))
        case _:
            return col(field)


def count_labels(
    readings: DataFrame, fields: Sequence[str], weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the weighted `frequency` of each field's labels, grouped by the `by` columns."""

    def build_entry(field: str) -> Column:
        label, second = (
            (lit(None), _lookup_key(field))
            if field == "timestamp"
            else (_lookup_key(field), lit(None))
        )
        cols = (
            lit(field).alias("field"),
            label.cast("string").alias("label"),
            second.cast("long").alias("second"),
        )
        return struct(*cols)

    return (
        readings.select(
            *by, weight.alias("weight"), inline(array(*map(build_entry, fields)))
        )
        .groupBy(*by, "field", "label", "second")
        .agg(F.sum("weight").alias("frequency"))
        .withColumn(
            "label", coalesce("label", format_second_label(timestamp_seconds("second")))
        )
    )


@dataclass(frozen=True)
class Dictionary:
    """A label-to-index lookup table with the measured size of each field.

    If the table is only a subset of the full dictionary, `excerpt` holds the sizes for that subset.
    """

    table: DataFrame
    sizes: Mapping[str, Size]
    excerpt: Mapping[str, Size] | None = None

    @classmethod
    def learn(
        cls,
        readings: DataFrame,
        fields: Sequence[str] = FIELDS,
        weight: Column | None = None,
        by: Sequence[str] = (),
    ) -> Self:
        """Assign zero-based indices to the labels of complete readings, by descending frequency and then code point.

        Each row counts as `weight` readings. If `by` is given, the table holds separate dictionaries for
        each group.
        """
        spark = readings.sparkSession
        if not fields:
            return cls(workspace.create_local_df(spark, [], TABLE_SCHEMA), {})
        counts = workspace.checkpoint(
            count_labels(readings, fields, lit(1) if weight is None else weight, by)
        )
        sizes = measure_table_sizes(counts, "frequency", col("field"))

        partition_cols = [*by, "field"]
        order_cols = [desc("frequency"), "label"]
        if all(size.fits_one_task(spark) for size in sizes.values()):
            row_number = F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy(*order_cols)
            )
            ranked = counts.withColumn("label_index", row_number.cast("long") - 1)
        else:
            ranked = with_rank(counts, partition_cols, order_cols, "label_index")
        return cls(
            workspace.checkpoint(ranked),
            {field: sizes.get(field, Size()) for field in fields},
        )

    def look_up(
        self, readings: DataFrame, field: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Add `<field>_num` to a batch or streaming DataFrame. Unseen labels get null."""
        value_cols = {index_name(field): "label_index"}
        value_cols |= {
            f"{field}_{name}": name
            for name in LABEL_VALUE_COLUMNS
            if name in self.table.columns
        }
        key_col = "second" if field == "timestamp" else "label"
        entries = self.table.filter(f"field = '{field}'").selectExpr(
            *by,
            f"{key_col} AS _key",
            *[f"{column} AS {name}" for name, column in value_cols.items()],
            "frequency",
        )
        lookup = LookupTable(
            entries, [*by, "_key"], "frequency", (self.excerpt or self.sizes)[field]
        )
        return lookup.join(
            readings.withColumn("_key", _lookup_key(field)),
            list(value_cols),
            STREAMING_SALT_BUCKETS,
        ).drop("_key")

    def index(self, readings: DataFrame, on_unseen: str = "keep") -> DataFrame:
        """Add `<field>_num` for every field, handling unseen labels per `on_unseen` (see `ON_UNSEEN_MODES`)."""
        if on_unseen not in ON_UNSEEN_MODES:
            raise ValueError(
                f"on_unseen must be one of {ON_UNSEEN_MODES}, not {on_unseen!r}"
            )
        for field, size in self.sizes.items():
            index_col = index_name(field)
            readings = self.look_up(readings, field)
            if on_unseen == "skip":
                readings = readings.filter(all_not_null(index_col))
            elif on_unseen == "error":
                unseen_error = raise_error(
                    f"a reading's {field} is not in the model's dictionary"
                )
                readings = readings.withColumn(
                    index_col, coalesce(index_col, unseen_error)
                )
            else:
                readings = readings.withColumn(
                    index_col, coalesce(index_col, lit(size.rows))
                )
        return readings

    def unseen(self, messages: DataFrame) -> DataFrame:
        """Count messages with unseen labels, and distinct unseen labels, per record date and field."""
        dated_messages = messages.withColumn("record_date", utc_date("record_time"))
        counts = count_labels(
            dated_messages, list(self.sizes), lit(1), by=["record_date"]
        )
        joined = counts.join(
            self.table.select("field", "label", "label_index"),
            ["field", "label"],
            "left",
        )
        is_unseen = col("label_index").isNull()
        sizes = create_map(
            *[
                lit(item)
                for field, size in self.sizes.items()
                for item in (field, size.rows)
            ]
        )
        return (
            joined.groupBy("record_date", "field")
            .agg(
                F.sum("frequency").alias("messages"),
                F.sum(when(is_unseen, col("frequency")).otherwise(0)).alias(
                    "unseen_messages"
                ),
                count_if(is_unseen).alias("unseen_labels"),
            )
            .withColumn("dictionary_size", sizes[col("field")].cast("long"))
        )


class CachedDictionary:
    """A dictionary that is read once and cached on the executors, partitioned by entry key, for streaming lookups.

    Each micro-batch joins its distinct labels against the cached partitions to fetch only the matching entries, so
    the full dictionary is never shuffled or broadcast again. Lost partitions are recomputed from a copy in the
    shared directory rather than from the saved model, which may be deleted while the stream is running.
    """

    def __init__(self, dictionary: Dictionary) -> None:
        self._whole = dictionary
        sc = dictionary.table.sparkSession.sparkContext
        n_partitions = max(
            sc.defaultParallelism,
            sum(size.bytes for size in dictionary.sizes.values()) // _PARTITION_BYTES,
        )
        entries = workspace.spool(dictionary.table).withColumn("entry", _entry_key())
        self._entries = entries.repartition(n_partitions, "entry").persist()
        self._entries.count()

    def release(self) -> None:
        self._entries.unpersist()

    def entries_for(self, readings: DataFrame) -> DataFrame:
        labels = count_labels(readings, list(self._whole.sizes), lit(1)).select(
            _entry_key().alias("entry")
        )
        return self._entries.join(labels.hint("shuffle_hash"), "entry").drop("entry")

    @contextmanager
    def excerpt_for(self, readings: DataFrame) -> Iterator[Dictionary]:
        """Yield the subset of the dictionary needed for `readings`, with the same indices as the full dictionary.

        The subset's size is measured only if the full dictionary is too large to broadcast.
        """
        full, spark = self._whole, readings.sparkSession
        if not full.sizes:
            yield full
            return
        with workspace.cached(self.entries_for(readings)) as entries:
            can_broadcast = all(
                size.fits_one_task(spark) for size in full.sizes.values()
            )
            sizes = (
                full.sizes
                if can_broadcast
                else measure_table_sizes(entries, "frequency", col("field"))
            )
            yield replace(
                full,
                table=entries,
                excerpt={field: sizes.get(field, Size()) for field in full.sizes},
            )


def _entry_key() -> Column:
    return concat_ws(":", "field", coalesce(col("second").cast("string"), "label"))


def estimate_cardinalities(readings: DataFrame) -> DataFrame:
    """Estimate each field's distinct label count to within about 1%, without shuffling the labels.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    field_cols = {
        "id": col("id"),
        "timestamp": unix_seconds("event_time"),
        "type": col("type"),
    }
    estimates = [
        struct(
            lit(field).alias("field"),
            count("*").alias("readings"),
            theta_sketch_estimate(theta_sketch_agg(column, 14)).alias("labels"),
        )
        for field, column in field_cols.items()
    ]
    return readings.agg(array(*estimates).alias("fields")).select(inline("fields"))
