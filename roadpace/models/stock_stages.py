"""Convert any roadpace model to a pipeline of built-in MLlib stages that gives the same predictions."""

import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel
from pyspark.ml.common import callJavaFunc
from pyspark.ml.feature import (
    MinMaxScalerModel,
    OneHotEncoder,
    SQLTransformer,
    StandardScalerModel,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col

from roadpace import workspace
from roadpace.models.adopted import AdoptedStages
from roadpace.models.classifiers import (
    GaussianBayes,
    LogisticRegression,
    MultinomialBayes,
)
from roadpace.models.dictionary import FEATURE_CROSSES, Dictionary, index_name
from roadpace.models.features import SPEED
from roadpace.models.model import Model
from roadpace.models.regression import LinearRegression
from roadpace.models.trees import Trees
from roadpace.models.wide import WideRegression
from roadpace.operators.lookup import BROADCAST_LIMIT_SETTING
from roadpace.operators.readings import SCORING_COLUMNS

# Category labels that must be derived from a reading's columns. Times are in UTC regardless of the session time zone.
_UTC_TIMESTAMP_SQL = "timestampadd(SECOND, unix_seconds(event_time), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
_DERIVED_LABELS = {
    "timestamp": (
        "event_second",
        rf"regexp_replace(string({_UTC_TIMESTAMP_SQL}), r'^(.+?)-(\d\d-\d\d) ', '$2-$1 ')",
    ),
    "hour": ("event_hour", f"string(hour({_UTC_TIMESTAMP_SQL}))"),
    "cell": (
        "cell",
        "concat_ws(':', try_cast(floor(latitude * 100) AS INT), try_cast(floor(longitude * 100) AS INT))",
    ),
}
_LABEL_EXPRESSIONS = {"type": "type"} | {
    field: expr for field, (_, expr) in _DERIVED_LABELS.items()
}
_DERIVED_LABELS |= {
    field: (
        field,
        f"concat_ws('@', {_LABEL_EXPRESSIONS[left]}, {_LABEL_EXPRESSIONS[right]})",
    )
    for field, (left, right) in FEATURE_CROSSES.items()
}


def to_pipeline_model(model: Model) -> PipelineModel:
    """Build an MLlib pipeline that adds `prediction` to the scorable typed readings of a batch or stream.

    Classifiers also add `probability`, MLlib's two-class vector with congestion at index 1. MLlib's
    StringIndexer holds all its labels in one process, so dictionaries over the broadcast limit are rejected.
    """
    if model.predictor is None:
        raise ValueError(
            "dictionaries and a scaler alone cannot be exported; train a model first"
        )
    for field, size in model.dictionary.sizes.items():
        if not size.fits_one_task(model.dictionary.table.sparkSession):
            raise ValueError(
                f"the labels of {field} exceed {BROADCAST_LIMIT_SETTING}, too many for a stock indexer"
            )
    preprocessing_stage = build_preprocessing_stage(
        model.scaler.features, model.dictionary.sizes
    )
    return PipelineModel(
        [
            preprocessing_stage,
            *_build_indexers(model.dictionary),
            *_build_predictor_stages(model),
        ]
    )


def build_preprocessing_stage(
    features: Sequence[str], categories: Iterable[str]
) -> SQLTransformer:
    """Build the stage that filters to scorable readings and derives the hour and category labels the model needs."""
    derived_labels = [
        _DERIVED_LABELS[field]
        for field in sorted(categories)
        if field in _DERIVED_LABELS
    ]
    derived_numerics = (
        [("hour", f"hour({_UTC_TIMESTAMP_SQL})")] if "hour" in features else []
    )
    select_clause = ", ".join(
        [
            "*",
            *(f"{expr} AS {name}" for name, expr in derived_numerics + derived_labels),
        ]
    )
    where_clause = " AND ".join(f"{name} IS NOT NULL" for name in SCORING_COLUMNS)
    return SQLTransformer(
        statement=f"SELECT {select_clause} FROM __THIS__ WHERE {where_clause}"
    )


def get_label_column(field: str) -> str:
    """Return the name of the column that holds a category's label after the preprocessing stage."""
    return _DERIVED_LABELS[field][0] if field in _DERIVED_LABELS else field


def _build_indexers(dictionary: Dictionary) -> Iterator[Transformer]:
    """Yield one indexer per field, because a multi-column indexer pads every label list to the longest."""
    for field in dictionary.sizes:
        labels = _collect_in_index_order(dictionary, field, "label")
        yield StringIndexerModel.from_labels(
            labels, get_label_column(field), index_name(field), handleInvalid="keep"
        )


def _build_predictor_stages(model: Model) -> list[Transformer]:
    match model.predictor:
        case Trees(pipeline):
            return pipeline.stages + (
                [] if model.label == SPEED else _build_classifier_output_stages()
            )
        case AdoptedStages(pipeline):
            return pipeline.stages
        case WideRegression():
            return _build_one_hot_regression_stages(model)
        case LinearRegression(intercept=intercept, weights=weights):
            scaler_stages = _build_standard_scaler_stages(model)
            predictor = _create_mllib_model(
                model, LinearRegressionModel, DenseVector(weights), intercept
            )
        case (
            MultinomialBayes([only_class])
            | GaussianBayes([only_class])
            | LogisticRegression(only_class=int(only_class))
        ):
            # Zero weights and an infinite intercept match what MLlib fits on single-class data.
            constant_params = DenseVector([0.0] * len(model.scaler.features)), (
                np.inf if only_class else -np.inf
            )
            scaler_stages = _build_standard_scaler_stages(model)
            predictor = _create_mllib_model(
                model, LogisticRegressionModel, *constant_params
            )
        case LogisticRegression(intercept, weights):
            fitted_params = DenseVector(weights), intercept
            scaler_stages = _build_standard_scaler_stages(model)
            predictor = _create_mllib_model(
                model, LogisticRegressionModel, *fitted_params
            )
        case MultinomialBayes(log_prior=log_prior, log_theta=log_theta):
            fitted_params = (
                DenseVector(log_prior),
                _to_dense_matrix(log_theta),
                DenseMatrix(0, 0, []),
            )
            scaler_stages = _build_min_max_scaler_stages(model)
            predictor = _create_mllib_model(model, NaiveBayesModel, *fitted_params)
        case GaussianBayes(class_rows=class_counts, mean=mean, variance=variance):
            fitted_params = (
                DenseVector(np.log(np.divide(class_counts, sum(class_counts)))),
                _to_dense_matrix(mean),
                _to_dense_matrix(variance),
            )
            scaler_stages = _build_standard_scaler_stages(model)
            predictor = _create_mllib_model(model, NaiveBayesModel, *fitted_params)
            predictor.set(predictor.modelType, "gaussian")
    return [*scaler_stages, predictor.setFeaturesCol("scaled_features")]


def _build_standard_scaler_stages(model: Model) -> list[Transformer]:
    scaler_model = _create_mllib_model(
        model,
        StandardScalerModel,
        DenseVector(model.scaler.stddev),
        DenseVector(model.scaler.mean),
    )
    return [
        _build_assembler(model.scaler.features),
        scaler_model.setInputCol("features").setOutputCol("scaled_features"),
    ]


def _build_min_max_scaler_stages(model: Model) -> list[Transformer]:
    """Clip values to the training minimum before scaling, because MLlib's naive Bayes fails on negative input."""
    scaler = model.scaler
    clipped_exprs = {
        f"{name}_raised": f"greatest({name}, {low!r}D)"
        for name, low in zip(scaler.features, scaler.minimum)
    }
    select_clause = ", ".join(
        f"{expr} AS {name}" for name, expr in clipped_exprs.items()
    )
    where_clause = " AND ".join(f"{name} IS NOT NULL" for name in scaler.features)
    scaler_model = _create_mllib_model(
        model,
        MinMaxScalerModel,
        DenseVector(scaler.minimum),
        DenseVector(scaler.maximum),
    )
    return [
        SQLTransformer(
            statement=f"SELECT *, {select_clause} FROM __THIS__ WHERE {where_clause}"
        ),
        _build_assembler(list(clipped_exprs)),
        scaler_model.setInputCol("features").setOutputCol("scaled_features"),
    ]


def _build_one_hot_regression_stages(model: Model) -> list[Transformer]:
    """Build the one-hot and linear model stages. Unseen labels get the last index, which the encoder drops."""
    dictionary = model.dictionary
    scaler = model.scaler
    predictor = model.predictor
    weights = [
        weight / stddev if stddev else 0.0
        for weight, stddev in zip(predictor.weights, scaler.stddev, strict=True)
    ]
    encoders = []
    for field, size in dictionary.sizes.items():
        unseen_index_df = workspace.create_local_df(
            dictionary.table.sparkSession, [(size.rows,)], f"{index_name(field)} long"
        )
        encoders.append(
            OneHotEncoder(inputCol=index_name(field), outputCol=f"{field}_slots").fit(
                unseen_index_df
            )
        )
        weights += _collect_in_index_order(dictionary, field, "weight")
    assembler = _build_assembler(
        [*scaler.features, *(encoder.getOutputCol() for encoder in encoders)]
    )
    model_class = (
        LinearRegressionModel if model.label == SPEED else LogisticRegressionModel
    )
    return [
        *encoders,
        assembler,
        _create_mllib_model(
            model, model_class, DenseVector(weights), predictor.intercept
        ),
    ]


def _build_classifier_output_stages() -> list[Transformer]:
    """Convert a regression tree's congested fraction to an MLlib classifier's `prediction` and `probability`."""
    select_clause = "1 - prediction AS free_share, prediction AS congested_share, double(prediction > 0.5) AS prediction"
    return [
        SQLTransformer(
            statement=f"SELECT * EXCEPT (prediction), {select_clause} FROM __THIS__"
        ),
        VectorAssembler(
            inputCols=["free_share", "congested_share"], outputCol="probability"
        ),
    ]


def _create_mllib_model(
    model: Model, model_class: type, *fitted_params: object
) -> Transformer:
    """Call the model's JVM constructor directly, because MLlib's Python API only creates models by fitting."""
    spark = model.dictionary.table.sparkSession
    class_name = model_class.__name__
    jvm_class = getattr(
        spark._jvm,
        f"{model_class.__module__.replace('pyspark', 'org.apache.spark')}.{class_name}",
    )
    return model_class(
        callJavaFunc(
            spark.sparkContext,
            jvm_class,
            f"{class_name}_{uuid.uuid4().hex[:12]}",
            *fitted_params,
        )
    )


def _collect_in_index_order(dictionary: Dictionary, field: str, column: str) -> list:
    entries = (
        dictionary.table.filter(col("field") == field)
        .select("label_index", column)
        .toArrow()
    )
    return entries.sort_by("label_index")[column].to_pylist()


def _build_assembler(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(
        inputCols=columns, outputCol="features", handleInvalid="skip"
    )


def _to_dense_matrix(rows: list[list[float]]) -> DenseMatrix:
    return DenseMatrix(len(rows), len(rows[0]), np.ravel(rows, order="F"))
