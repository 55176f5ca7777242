"""Feature sets, and the labelled examples used to train and test models."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from roadpace import workspace
from roadpace.functions.times import utc_hour
from roadpace.models.dictionary import FIELDS, Dictionary, index_name
from roadpace.operators.readings import (
    parse_complete_readings,
    congestion_flag,
    is_training,
    with_split,
)
from roadpace.schemas import MEASURES

SPEED = "speed_kmh"
CONGESTED = "congested"


class NothingToLearn(Exception):
    """Raised when a model cannot be fitted because the input has no training rows."""


@dataclass(frozen=True)
class FeatureSet:
    """A model's ordered input features: measures, `hour`, or dictionary indices such as `id_num`."""

    names: tuple[str, ...]
    dictionaries_see_test_rows: bool = False

    def __post_init__(self) -> None:
        known = {*MEASURES, "hour", *map(index_name, FIELDS)}
        if unknown := set(self.names) - known - {CONGESTED}:
            raise ValueError(
                f"unknown features {sorted(unknown)}; choose from {sorted(known)}"
            )

    @property
    def categories(self) -> list[str]:
        return [field for field in FIELDS if index_name(field) in self.names]

    def check_label(self, label: str) -> None:
        """Reject features that cause target leakage. Congestion is a speed threshold, so each leaks the other."""
        leaky_cols = (
            {label, CONGESTED, SPEED} if label in (SPEED, CONGESTED) else {label}
        )
        if leaky_features := leaky_cols & set(self.names):
            raise ValueError(
                f"{sorted(leaky_features)} cannot be used to predict {label}"
            )


# Each event second is its own category, so this feature set only suits historical data: every future
# second is an unseen label. For the same reason, the dictionaries are fitted before the train/test split.
PER_SECOND_FEATURES = FeatureSet(
    ("latitude", "longitude", "timestamp_num", "id_num", "type_num"),
    dictionaries_see_test_rows=True,
)
# Features for scoring future data: the hour of day replaces the event second.
HOURLY_FEATURES = FeatureSet(("latitude", "longitude", "hour", "id_num", "type_num"))
# Location, hour and vehicle type, for the tree models.
PLACE_TIME_TYPE_FEATURES = FeatureSet(("latitude", "longitude", "hour", "type_num"))


def with_features(
    readings: DataFrame, dictionary: Dictionary, on_unseen: str = "keep"
) -> DataFrame:
    """Add the derived features. Shared by training and serving to avoid training-serving skew."""
    return dictionary.index(
        readings.withColumn("hour", utc_hour("event_time")), on_unseen
    )


@dataclass(frozen=True)
class Examples:
    """Readings with their features, labels and train/test split, and the dictionary used to index them."""

    rows: DataFrame
    features: FeatureSet
    dictionary: Dictionary

    @classmethod
    def from_history(cls, history: DataFrame, features: FeatureSet) -> Self:
        """Build examples from the complete rows of the raw history."""
        return cls.from_readings(parse_complete_readings(history), features)

    @classmethod
    def stored_from_history(
        cls, history: DataFrame, features: FeatureSet, *extra_cols: str
    ) -> Self:
        """Combine `from_history` and `spooled`, reading and parsing the raw text only once."""
        required_cols = dict.fromkeys(
            ("row_id", "event_time", "id", "type", SPEED, *features.names, *extra_cols)
        )
        readings = parse_complete_readings(history)
        parsed_df = workspace.spool(
            readings.select(
                *[name for name in required_cols if name in readings.columns]
            )
        )
        return cls.from_readings(parsed_df, features).spooled(*extra_cols)

    @classmethod
    def from_readings(cls, readings: DataFrame, features: FeatureSet) -> Self:
        labelled_df = with_split(readings).withColumn(CONGESTED, congestion_flag())
        fit_df = (
            labelled_df
            if features.dictionaries_see_test_rows
            else labelled_df.filter(is_training())
        )
        dictionary = Dictionary.learn(fit_df, features.categories)
        return cls(with_features(labelled_df, dictionary), features, dictionary)

    def spooled(self, *extra_cols: str) -> Self:
        """Materialize the examples, including `extra_cols`, so repeated passes do not parse and index them again."""
        columns = dict.fromkeys(
            ("row_id", "split", SPEED, CONGESTED, *self.features.names, *extra_cols)
        )
        return replace(self, rows=workspace.spool(self.rows.select(*columns)))

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(is_training())

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(~is_training())
