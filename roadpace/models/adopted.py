"""A predictor that wraps externally fitted MLlib stages and runs them unchanged."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, zeroifnull

from roadpace.models.scaler import Scaler


@dataclass(frozen=True)
class AdoptedStages:
    """A pipeline that maps numeric features and dictionary indices to `prediction` (and a classifier's `probability`)."""

    pipeline: PipelineModel

    def predict(self, df: DataFrame, scaler: Scaler) -> DataFrame:
        """Apply the pipeline and drop its intermediate columns. A classifier uses its own threshold."""
        scored_df = self.pipeline.transform(df)
        passthrough_columns = [name for name in df.columns if name in scored_df.columns]
        if "probability" not in scored_df.columns:
            return scored_df.select(*passthrough_columns, "prediction")
        congestion_probability = zeroifnull(get(vector_to_array("probability"), 1))
        return scored_df.select(
            *passthrough_columns,
            congestion_probability.alias("probability"),
            col("prediction").cast("int")
        )
