"""Feature scaling based on training set statistics."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit

from roadpace.models.moments import Moments


@dataclass(frozen=True)
class Scaler:
    """Per-feature statistics, in the same order as `features`."""

    features: list[str]
    n: int
    mean: list[float]
    stddev: list[float]
    minimum: list[float]
    maximum: list[float]

    @classmethod
    def of(cls, training_moments: Moments) -> Self:
        statistics = (
            training_moments.mean,
            training_moments.stddev,
            training_moments.minimum,
            training_moments.maximum,
        )
        return cls(
            list(training_moments.variables),
            training_moments.n,
            *(values.tolist() for values in statistics)
        )

    def by_deviation(self) -> list[Column]:
        """Divide each feature by its standard deviation, without centring. Constant features map to 0."""
        return [
            col(name) / stddev if stddev else lit(0.0)
            for name, stddev in zip(self.features, self.stddev, strict=True)
        ]

    def by_range(self) -> list[Column]:
        """Min-max scale each feature by its training range, clipping below at 0. Constant features map to 0.5."""
        return [
            (
                greatest((col(name) - low) / (high - low), lit(0.0))
                if high > low
                else lit(0.5)
            )
            for name, low, high in zip(
                self.features, self.minimum, self.maximum, strict=True
            )
        ]
