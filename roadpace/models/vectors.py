"""Any numbers and categories of a reading as sparse vector columns, which every MLlib learner accepts.

A number takes one slot, and a category one for each of its training labels. The slots come from joining the
dictionary table, so unlike MLlib's indexer and one-hot encoder this keeps no list of labels on the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    from_json,
    lit,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from roadpace.models.dictionary import CATEGORIES, Dictionary, index_name
from roadpace.models.features import NothingToLearn
from roadpace.models.moments import compute_moments_by_group
from roadpace.models.scaler import Scaler
from roadpace.operators.readings import all_not_null
from roadpace.schemas import MEASURES


def get_numeric_features(features: Sequence[str]) -> list[str]:
    """Validate a feature list and return the names in `MEASURES`. All other names must be in `CATEGORIES`."""
    if (
        not features
        or set(features) - {*MEASURES, *CATEGORIES}
        or len(set(features)) < len(features)
    ):
        raise ValueError(
            f"list each feature once, from {[*MEASURES, *CATEGORIES]}, not {list(features)}"
        )
    return [name for name in features if name in MEASURES]


@dataclass(frozen=True)
class VectorLayout:
    """Feature vector layout: the scaler's numeric features first, then each category's labels in index order."""

    scaler: Scaler
    dictionary: Dictionary

    @classmethod
    def learn(cls, training_df: DataFrame, features: Sequence[str]) -> Self:
        """Fit the labels and each slot's sample standard deviation on readings with no null numeric features."""
        numeric_features = get_numeric_features(features)
        complete_df = training_df.filter(all_not_null(*numeric_features))
        moments = compute_moments_by_group(complete_df, numeric_features, lit(True))
        if not moments:
            raise NothingToLearn("no training row has all the listed features")
        scaler = Scaler.of(moments[True])
        dictionary = Dictionary.learn(
            complete_df, [name for name in features if name not in numeric_features]
        )
        label_fraction = col("frequency") / scaler.n
        stddev = sqrt(
            label_fraction * (1 - label_fraction) * scaler.n / max(scaler.n - 1, 1)
        )
        return cls(
            scaler,
            replace(dictionary, table=dictionary.table.withColumn("deviation", stddev)),
        )

    @property
    def first_slots(self) -> dict[str, int]:
        cardinalities = (size.rows for size in self.dictionary.sizes.values())
        return dict(
            zip(
                self.dictionary.sizes,
                accumulate(cardinalities, initial=len(self.scaler.features)),
            )
        )

    @property
    def size(self) -> int:
        return len(self.scaler.features) + sum(
            size.rows for size in self.dictionary.sizes.values()
        )

    def labels(self) -> DataFrame:
        """Return the dictionary table with each label's vector index in `slot`."""
        offsets = [
            when(col("field") == field, offset)
            for field, offset in self.first_slots.items()
        ]
        return self.dictionary.table.withColumn(
            "slot", col("label_index") + coalesce(*offsets, lit(0))
        )

    def with_vectors(self, readings_df: DataFrame) -> DataFrame:
        """Add `features` and `scaled_features` (each slot divided by its standard deviation) to a batch or stream.

        Labels unseen in training set no slot, constant slots scale to 0, and readings with a null numeric
        feature are dropped.
        """
        indexed_df = self.dictionary.index(
            readings_df.filter(all_not_null(*self.scaler.features))
        )
        raw_entries = self.entries([col(name) for name in self.scaler.features])
        scaled_entries = self.entries(self.scaler.by_deviation(), scale_labels=True)
        passthrough_cols = [
            name
            for name in readings_df.columns
            if name not in ("features", "scaled_features")
        ]
        return indexed_df.select(
            *passthrough_cols,
            self.vector(raw_entries, "features"),
            self.vector(scaled_entries, "scaled_features"),
        )

    def entries(
        self, numeric_cols: Sequence[Column], scale_labels: bool = False
    ) -> Column:
        """Build an array of (`slot`, `value`) structs for `numeric_cols` and a dictionary-indexed row's known labels."""

        def build_entry(slot: Column, value: Column) -> Column:
            return struct(
                slot.cast("long").alias("slot"), value.cast("double").alias("value")
            )

        entry_cols = [
            build_entry(lit(slot), numeric_col)
            for slot, numeric_col in enumerate(numeric_cols)
        ]
        for field, offset in self.first_slots.items():
            index = col(index_name(field))
            indicator = lit(1.0)
            value = (
                zeroifnull(try_divide(indicator, f"{field}_deviation"))
                if scale_labels
                else indicator
            )
            entry_cols.append(
                when(
                    index < self.dictionary.sizes[field].rows,
                    build_entry(offset + index, value),
                )
            )
        return array_compact(array(*entry_cols))

    def vector(self, entries: Column, name: str) -> Column:
        """Build a sparse vector column from `entries`.

        Spark cannot cast to its vector type, but can parse one from JSON losslessly and without a Python worker.
        """
        sparse_struct = struct(
            lit(0).alias("type"),
            lit(self.size).cast("int").alias("size"),
            entries["slot"].alias("indices"),
            entries["value"].alias("values"),
        )
        parsed = from_json(
            to_json(struct(sparse_struct.alias(name))),
            StructType([StructField(name, VectorUDT())]),
        )
        return parsed[name].alias(name, metadata={"ml_attr": {"num_attrs": self.size}})
