"""Tree models for congestion and speed, trained and applied with MLlib.

All are regression trees. On the binary congestion label their splits match those of Gini impurity, and
each leaf's value is its congested fraction. Classification trees would merge leaves that predict the same class.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadpace import workspace
from roadpace.models.classifiers import with_class_prediction
from roadpace.models.features import CONGESTED
from roadpace.models.scaler import Scaler

_ROWS_PER_PARTITION = 50_000
_MAX_PARTITIONS = 100_000
_COMMON_PARAMS = {"featuresCol": "_vector", "seed": 42}


@dataclass(frozen=True)
class Trees:
    """A fitted decision tree or random forest, together with its vector assembler."""

    pipeline: PipelineModel

    @classmethod
    def fit_tree(
        cls, training_df: DataFrame, scaler: Scaler, max_depth: int = 5
    ) -> Self:
        """Fit a single tree, shallow enough to interpret. Its predictions include a `leaf` column."""
        tree = DecisionTreeRegressor(
            maxDepth=max_depth,
            maxBins=128,
            leafCol="leaf",
            labelCol=CONGESTED,
            **_COMMON_PARAMS,
        )
        return cls._fit(tree, training_df, scaler)

    @classmethod
    def fit_forest(
        cls,
        training_df: DataFrame,
        scaler: Scaler,
        label_col: str = CONGESTED,
        num_trees: int = 20,
        max_depth: int = 8,
    ) -> Self:
        forest = RandomForestRegressor(
            numTrees=num_trees,
            maxDepth=max_depth,
            maxBins=64,
            featureSubsetStrategy="sqrt",
            labelCol=label_col,
            **_COMMON_PARAMS,
        )
        return cls._fit(forest, training_df, scaler)

    @classmethod
    def _fit(
        cls,
        estimator: DecisionTreeRegressor | RandomForestRegressor,
        training_df: DataFrame,
        scaler: Scaler,
    ) -> Self:
        # MLlib samples by partition and row position. Repartitioning and sorting by `row_id` makes the
        # model deterministic regardless of the input's storage layout or task retries.
        num_partitions = min(math.ceil(scaler.n / _ROWS_PER_PARTITION), _MAX_PARTITIONS)
        partitioned_df = (
            training_df.select("row_id", estimator.getLabelCol(), *scaler.features)
            .repartition(num_partitions, "row_id")
            .sortWithinPartitions("row_id")
        )
        assembler = VectorAssembler(inputCols=scaler.features, outputCol="_vector")
        with workspace.cached(partitioned_df):
            return cls(Pipeline(stages=[assembler, estimator]).fit(partitioned_df))

    def predict(self, df: DataFrame, scaler: Scaler) -> DataFrame:
        scored_df = self.pipeline.transform(df).drop("_vector")
        if self.pipeline.stages[-1].getLabelCol() == CONGESTED:
            scored_df = with_class_prediction(scored_df, col("prediction"))
        return (
            scored_df.withColumn("leaf", col("leaf").cast("int"))
            if "leaf" in scored_df.columns
            else scored_df
        )

    def importances(self, features: Sequence[str]) -> dict[str, float]:
        feature_importances = (
            self.pipeline.stages[-1].featureImportances.toArray().tolist()
        )
        return dict(zip(features, feature_importances, strict=True))

    def rules(self, features: Sequence[str]) -> list[str]:
        """Return the decision rules as lines of text, with feature names and each leaf's congested fraction."""
        debug_string = self.pipeline.stages[-1].toDebugString
        rules_text = re.sub(
            r"feature (\d+)", lambda match: features[int(match[1])], debug_string
        )
        return rules_text.splitlines()[1:]
