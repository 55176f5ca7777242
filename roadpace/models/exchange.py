"""Import and export models in MLlib's native persistence format.

Importing reads the indexer labels as a DataFrame, so they are never collected to the driver, and converts a linear
model to its coefficients. Adopting handles the indexers the same way, but keeps the other stages as they are.
Exporting writes a `PipelineModel` of built-in stages only, which any Spark application can use without this library.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegressionModel,
    NaiveBayesModel,
    ProbabilisticClassificationModel,
)
from pyspark.ml.feature import SQLTransformer, StandardScalerModel, VectorAssembler
from pyspark.ml.regression import LinearRegressionModel, RegressionModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode, when

from roadpace import workspace
from roadpace.functions.times import parse_second_label
from roadpace.models.adopted import AdoptedStages
from roadpace.models.classifiers import LogisticRegression
from roadpace.models.dictionary import CATEGORIES, TABLE_SCHEMA, Dictionary, index_name
from roadpace.models.features import CONGESTED, PER_SECOND_FEATURES, SPEED, FeatureSet
from roadpace.models.model import Model
from roadpace.models.regression import LinearRegression
from roadpace.models.scaler import Scaler
from roadpace.models.stock_stages import (
    to_pipeline_model,
    get_label_column,
    build_preprocessing_stage,
)
from roadpace.operators.lookup import Size, measure_table_sizes
from roadpace.sources import files

_IMPORTABLE_STAGES = (
    "StringIndexerModel",
    "VectorAssembler",
    "StandardScalerModel",
    "SQLTransformer",
)


def import_model(
    spark: SparkSession,
    indexer_path: str,
    scaler_path: str,
    predictor_path: str,
    features: FeatureSet = PER_SECOND_FEATURES,
) -> Model:
    """Build a `Model`, ready to score or save, from three saved MLlib stages without refitting.

    The paths must hold a `StringIndexerModel` for `id`, `timestamp` (UTC string, MM-dd-yyyy HH:mm:ss) and `type`, a
    `StandardScalerModel`, and either a linear regression for speed or a logistic regression or multinomial naive
    Bayes for congestion. The saved stages do not name the vector's elements, so `features` supplies the names.
    They also lack training counts, so the training row count is set to 0 and each label's frequency to 1.
    """
    return _build_imported_model(
        spark, [indexer_path], scaler_path, predictor_path, features
    )


def import_pipeline(spark: SparkSession, path: str) -> Model:
    """Import a saved `PipelineModel` as `import_model` would, taking the feature names from its assembler.

    The predictor may be preceded by any number of indexers, exactly one assembler, and at most one standard scaler
    on the assembled vector. Any other stage could silently alter the features and is rejected, except for the
    preprocessing stage that `export_model` writes.
    """
    *feature_stage_paths, predictor_path = _list_stage_paths(spark, path)
    paths_by_class = defaultdict(list)
    for stage_path in feature_stage_paths:
        paths_by_class[_read_class_name(spark, stage_path)].append(stage_path)
    indexer_paths, assembler_paths, scaler_paths, sql_paths = (
        paths_by_class.pop(name, []) for name in _IMPORTABLE_STAGES
    )
    if paths_by_class:
        raise ValueError(
            f"the stages {sorted(paths_by_class)} of {path} cannot be imported"
        )
    if len(assembler_paths) != 1 or len(scaler_paths) > 1:
        raise ValueError(f"{path} must have one assembler and at most one scaler")

    assembler = VectorAssembler.load(assembler_paths[0])
    scaler_path = next(iter(scaler_paths), None)
    if (
        scaler_path
        and StandardScalerModel.load(scaler_path).getInputCol()
        != assembler.getOutputCol()
    ):
        raise ValueError(f"the scaler of {path} does not read the assembled vector")
    renames = {
        col: index_name(field)
        for stage_path in indexer_paths
        for field, col in _read_indexed_fields(spark, stage_path)
    }
    features = FeatureSet(
        tuple(renames.get(name, name) for name in assembler.getInputCols())
    )
    expected_sql = build_preprocessing_stage(
        features.names, features.categories
    ).getStatement()
    if any(
        SQLTransformer.load(stage_path).getStatement() != expected_sql
        for stage_path in sql_paths
    ):
        raise ValueError(f"{path} runs SQL of its own, which cannot be imported")
    return _build_imported_model(
        spark, indexer_paths, scaler_path, predictor_path, features
    )


def adopt_pipeline(spark: SparkSession, path: str) -> Model:
    """Wrap a saved `PipelineModel` that ends in a speed regressor or a binary congestion classifier.

    Indexers for `CATEGORIES` are converted to the dictionary table. All other stages (e.g. encoders, bucketizers,
    scalers, boosted trees or a perceptron) are kept and may read those indices, the measures and `hour`. Readings
    with unseen labels are dropped unless the indexer has `handleInvalid="keep"`, because the downstream stages
    were not fitted with that index.

    Non-MLlib stages and SQL other than the export preprocessing stage are rejected. So are pipelines that read
    the speed or unknown columns, and pipelines that index the target label, which may swap its classes.
    """
    stage_paths = _list_stage_paths(spark, path)
    indexer_paths = [
        stage_path
        for stage_path in stage_paths
        if _read_class_name(spark, stage_path) == "StringIndexerModel"
    ]
    stages = [
        _load_mllib_stage(spark, stage_path)
        for stage_path in stage_paths
        if stage_path not in indexer_paths
    ]
    statements = [
        stage.getStatement() for stage in stages if isinstance(stage, SQLTransformer)
    ]
    stages = [stage for stage in stages if not isinstance(stage, SQLTransformer)]
    label = _resolve_target_label(stages[-1] if stages else None, path)

    index_sources = {
        col: (field, stage_path)
        for stage_path in indexer_paths
        for field, col in _read_indexed_fields(spark, stage_path)
    }
    if stages[-1].getLabelCol() in index_sources:
        raise ValueError(f"{path} indexes its label, so its classes may be swapped")
    required_cols = _get_required_columns(stages)
    field_by_col = {
        col: index_sources[col][0] for col in required_cols if col in index_sources
    }
    if unknown := set(field_by_col.values()) - set(CATEGORIES):
        raise ValueError(
            f"unknown categories {sorted(unknown)}; choose from {CATEGORIES}"
        )
    numeric_features = FeatureSet(
        tuple(name for name in required_cols if name not in index_sources)
    )
    numeric_features.check_label(label)
    if numeric_features.categories:
        raise ValueError(f"{path} has no indexer of {numeric_features.categories}")
    if any(
        sql
        != build_preprocessing_stage(
            numeric_features.names, field_by_col.values()
        ).getStatement()
        for sql in statements
    ):
        raise ValueError(f"{path} runs SQL of its own, which cannot be imported")

    dictionary = _import_dictionary(spark, indexer_paths, list(field_by_col.values()))
    strict_fields = [
        field
        for col, field in field_by_col.items()
        if not _keeps_unknown_labels(spark, index_sources[col][1])
    ]
    adapters = (
        [
            _build_index_adapter(
                field_by_col,
                {field: dictionary.sizes[field].rows for field in strict_fields},
            )
        ]
        if field_by_col
        else []
    )
    inputs = [*numeric_features.names, *map(index_name, field_by_col.values())]
    identity_scaler = Scaler(
        inputs, 0, [0.0] * len(inputs), [1.0] * len(inputs), minimum=[], maximum=[]
    )
    return Model(
        dictionary,
        identity_scaler,
        AdoptedStages(PipelineModel(adapters + stages)),
        label,
        {"adopted_from": path},
    )


def _load_mllib_stage(spark: SparkSession, path: str) -> Transformer:
    """Load a saved stage. Only MLlib classes are allowed, because loading imports the class named in the metadata."""
    if not (class_name := _read_metadata(spark, path)["class"]).startswith(
        "org.apache.spark.ml."
    ):
        raise ValueError(
            f"the stage {class_name} is not MLlib's and cannot be imported"
        )
    return DefaultParamsReader.loadParamsInstance(path, spark)


def _resolve_target_label(last_stage: Transformer | None, path: str) -> str:
    """Return the label that the last stage predicts, and set its output columns to the names the scorer expects."""
    if isinstance(last_stage, RegressionModel):
        last_stage.setPredictionCol("prediction")
        return SPEED
    if (
        isinstance(last_stage, ProbabilisticClassificationModel)
        and last_stage.numClasses == 2
    ):
        last_stage.setPredictionCol("prediction").setProbabilityCol("probability")
        return CONGESTED
    raise ValueError(
        f"{path} must end in a regression, or in a classifier with probabilities of two classes"
    )


def _get_required_columns(stages: Sequence[Transformer]) -> list[str]:
    """Return the stages' input columns that are not produced by an earlier stage."""

    def get_columns(stage: Transformer, *params: str) -> list[str]:
        values = [
            stage.getOrDefault(name)
            for name in params
            if stage.hasParam(name) and stage.isDefined(name)
        ]
        return [
            name
            for value in values
            for name in ([value] if isinstance(value, str) else value)
        ]

    required, produced = [], set()
    for stage in stages:
        required += [
            name
            for name in get_columns(
                stage, "inputCol", "inputCols", "featuresCol", "offsetCol"
            )
            if name not in produced
        ]
        produced.update(get_columns(stage, "outputCol", "outputCols"))
    return list(dict.fromkeys(filter(None, required)))


def _keeps_unknown_labels(spark: SparkSession, indexer_path: str) -> bool:
    return (
        _read_metadata(spark, indexer_path)["paramMap"].get("handleInvalid") == "keep"
    )


def _build_index_adapter(
    field_by_col: dict[str, str], sizes: dict[str, int]
) -> SQLTransformer:
    """Build a stage that restores the pipeline's index column names and keeps only rows with indices below `sizes`."""
    index_cols = ", ".join(map(index_name, field_by_col.values()))
    aliases = ", ".join(
        f"double({index_name(field)}) AS `{name.replace('`', '``')}`"
        for name, field in field_by_col.items()
    )
    predicate = (
        " AND ".join(f"{index_name(field)} < {size}" for field, size in sizes.items())
        or "true"
    )
    return SQLTransformer(
        statement=f"SELECT * EXCEPT ({index_cols}), {aliases} FROM __THIS__ WHERE {predicate}"
    )


def _build_imported_model(
    spark: SparkSession,
    indexer_paths: Sequence[str],
    scaler_path: str | None,
    predictor_path: str,
    features: FeatureSet,
) -> Model:
    label, features_col, intercept, weights = _load_linear_coefficients(
        spark, predictor_path
    )
    features.check_label(label)
    scaler = StandardScalerModel.load(scaler_path) if scaler_path else None
    mean = scaler.mean.toArray() if scaler else np.zeros(len(weights))
    stddev = np.ones(len(weights))
    if not len(weights) == len(mean) == len(features.names):
        raise ValueError(
            f"{len(features.names)} features, but {len(mean)} scales and {len(weights)} weights"
        )

    if scaler and features_col != scaler.getInputCol():
        if scaler.getWithStd():
            stddev = scaler.std.toArray()
        if scaler.getWithMean():
            intercept -= weights @ np.divide(
                mean, stddev, out=np.zeros(len(mean)), where=stddev > 0
            )
    predictor_cls = LinearRegression if label == SPEED else LogisticRegression
    return Model(
        _import_dictionary(spark, indexer_paths, features.categories),
        Scaler(
            list(features.names),
            0,
            mean.tolist(),
            stddev.tolist(),
            minimum=[],
            maximum=[],
        ),
        predictor_cls(float(intercept), weights.tolist()),
        label,
        {
            "imported_from": list(
                filter(None, [*indexer_paths, scaler_path, predictor_path])
            )
        },
    )


def _load_linear_coefficients(
    spark: SparkSession, path: str
) -> tuple[str, str, float, np.ndarray]:
    """Return a saved model's label, features column, intercept and weights (on the log-odds scale for classifiers)."""
    match _read_class_name(spark, path):
        case "LinearRegressionModel":
            linear = LinearRegressionModel.load(path)
            return (
                SPEED,
                linear.getFeaturesCol(),
                linear.intercept,
                linear.coefficients.toArray(),
            )
        case "LogisticRegressionModel" if (
            logistic := LogisticRegressionModel.load(path)
        ).getThreshold() == 0.5:
            return (
                CONGESTED,
                logistic.getFeaturesCol(),
                logistic.intercept,
                logistic.coefficients.toArray(),
            )
        case "NaiveBayesModel" if (
            bayes := NaiveBayesModel.load(path)
        ).getModelType() == "multinomial":
            (neg_log_prior, pos_log_prior), (neg_theta, pos_theta) = (
                bayes.pi.toArray(),
                bayes.theta.toArray(),
            )
            return (
                CONGESTED,
                bayes.getFeaturesCol(),
                pos_log_prior - neg_log_prior,
                pos_theta - neg_theta,
            )
        case class_name:
            raise ValueError(
                f"the {class_name} at {path} is of a kind that cannot be imported"
            )


def _import_dictionary(
    spark: SparkSession, indexer_paths: Sequence[str], fields: list[str]
) -> Dictionary:
    if not fields:
        return Dictionary(workspace.create_local_df(spark, [], TABLE_SCHEMA), {})
    fields_by_path = {
        path: [field for field, _ in _read_indexed_fields(spark, path)]
        for path in indexer_paths
    }
    if invalid := [
        field
        for field in fields
        if sum(names.count(field) for names in fields_by_path.values()) != 1
    ]:
        raise ValueError(
            f"the indexers at {list(indexer_paths)} need exactly one list of labels for each of {invalid}"
        )

    def read_entries(path: str) -> DataFrame:
        label_arrays = spark.read.parquet(f"{path}/data").select(
            posexplode("labelsArray").alias("at", "labels")
        )
        field = lit(fields_by_path[path])[F.col("at")]
        return label_arrays.select(
            field.alias("field"), posexplode("labels").alias("label_index", "label")
        )

    entries = reduce(DataFrame.union, map(read_entries, indexer_paths))
    table = workspace.spool(
        entries.filter(F.col("field").isin(fields))
        .hint("rebalance")
        .select(
            "field",
            "label",
            when(
                F.col("field") == "timestamp", parse_second_label(F.col("label"))
            ).alias("second"),
            lit(1).cast("long").alias("frequency"),
            F.col("label_index").cast("long"),
        )
    )
    sizes = measure_table_sizes(table, "frequency", F.col("field"))
    return Dictionary(table, {field: sizes.get(field, Size()) for field in fields})


def _read_indexed_fields(
    spark: SparkSession, indexer_path: str
) -> list[tuple[str, str | None]]:
    """Return the (field, output column) pairs of a saved indexer, in input column order."""
    params = _read_metadata(spark, indexer_path)["paramMap"]
    inputs, outputs = (
        params.get(f"{prefix}Cols") or [params.get(f"{prefix}Col")]
        for prefix in ("input", "output")
    )
    field_by_col = {get_label_column(field): field for field in CATEGORIES}
    return [
        (field_by_col.get(input_col, input_col), output_col)
        for input_col, output_col in zip(inputs, outputs)
    ]


def _list_stage_paths(spark: SparkSession, path: str) -> list[str]:
    """List a saved pipeline's stage paths in order. Loading the pipeline would collect all labels to the driver."""
    if _read_class_name(spark, path) != PipelineModel.__name__ or not (
        uids := _read_metadata(spark, path)["paramMap"]["stageUids"]
    ):
        raise ValueError(f"{path} holds no fitted pipeline")
    digits = len(str(len(uids)))
    return [f"{path}/stages/{i:0{digits}}_{uid}" for i, uid in enumerate(uids)]


def export_model(model: Model, path: str) -> None:
    """Save `to_pipeline_model(model)` for `PipelineModel.load(path)`, replacing any previous export.

    Spark's overwrite mode clears the directory first. This instead adds the new stages alongside the old ones and
    replaces the metadata file that lists them last, so an interrupted export leaves the previous one in use.
    """
    spark = model.dictionary.table.sparkSession
    pipeline = to_pipeline_model(model)
    existing_metadata = files.list_names(spark, f"{path}/metadata")
    if existing_metadata and _read_class_name(spark, path) != PipelineModel.__name__:
        raise ValueError(
            f"{path} holds something other than a pipeline; give the export a path of its own"
        )

    staging_path = f"{path}/draft-{uuid.uuid4().hex}"
    pipeline.save(staging_path)
    for stage in files.list_names(spark, f"{staging_path}/stages"):
        if not files.exists(spark, f"{path}/stages/{stage}"):
            files.move(
                spark, f"{staging_path}/stages/{stage}", f"{path}/stages/{stage}"
            )
    (metadata_file,) = files.list_names(spark, f"{staging_path}/metadata")
    files.copy(
        spark,
        f"{staging_path}/metadata/{metadata_file}",
        f"{path}/metadata/{next(iter(existing_metadata), metadata_file)}",
    )
    files.remove(spark, staging_path)


def _read_class_name(spark: SparkSession, path: str) -> str:
    return _read_metadata(spark, path)["class"].rpartition(".")[2]


def _read_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/metadata").first()[0])
