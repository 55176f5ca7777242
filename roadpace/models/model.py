"""A fitted model that bundles the feature list, dictionaries, scaler and predictor.

The components are saved and loaded together, so a scoring job cannot mix components from different
training runs or build features that differ from those used in training.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadpace.models.adopted import AdoptedStages
from roadpace.models.classifiers import (
    GaussianBayes,
    LogisticRegression,
    MultinomialBayes,
)
from roadpace.models.dictionary import LABEL_VALUE_COLUMNS, TABLE_SCHEMA, Dictionary
from roadpace.models.features import (
    CONGESTED,
    SPEED,
    Examples,
    NothingToLearn,
    with_features,
)
from roadpace.models.moments import Moments, compute_moments_by_group
from roadpace.models.regression import LinearRegression, Penalty
from roadpace.models.scaler import Scaler
from roadpace.models.trees import Trees
from roadpace.models.wide import WideClassifier, WideRegression
from roadpace.operators.lookup import Size
from roadpace.operators.readings import all_not_null, is_scorable
from roadpace.sources.versions import Versions

Predictor = (
    LinearRegression
    | WideRegression
    | MultinomialBayes
    | GaussianBayes
    | LogisticRegression
    | Trees
    | AdoptedStages
)

CLASSIFIERS = ("multinomial", "gaussian", "logistic", "tree", "forest")

_PREDICTOR_CLASSES = {
    predictor_class.__name__: predictor_class
    for predictor_class in (
        LinearRegression,
        WideRegression,
        WideClassifier,
        MultinomialBayes,
        GaussianBayes,
        LogisticRegression,
    )
}


@dataclass(frozen=True)
class Model:
    """The components fitted so far. Dictionaries and a scaler can be saved without a predictor."""

    dictionary: Dictionary
    scaler: Scaler | None = None
    predictor: Predictor | None = None
    label: str | None = None
    report: Mapping[str, Any] = field(default_factory=dict)

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add the prediction to rows that already have their feature columns."""
        return self.predictor.predict(features_df, self.scaler)

    def score(self, readings_df: DataFrame, on_unseen: str = "keep") -> DataFrame:
        """Add features and the prediction to a batch or stream of readings, dropping unscorable rows."""
        features_df = with_features(
            readings_df.filter(is_scorable()), self.dictionary, on_unseen
        )
        return self.predict(features_df.filter(all_not_null(*self.scaler.features)))

    def with_report(self, **entries: Any) -> Self:
        return replace(self, report={**self.report, **entries})

    def save(self, path: str) -> None:
        """Save the model as the current version at `path`. Running scoring jobs keep the version they loaded."""
        version_log = Versions(self.dictionary.table.sparkSession, path)
        existing_label = version_log.current and version_log.current["label"]
        if existing_label and existing_label != self.label:
            raise ValueError(
                f"{path} holds a model of {existing_label}; give this one a path of its own"
            )

        write_id = version_log.new_write()
        self.dictionary.table.write.parquet(f"{version_log.data}/{write_id}/dictionary")
        parameters = None
        if isinstance(self.predictor, Trees):
            self.predictor.pipeline.save(f"{version_log.data}/{write_id}/trees")
        elif isinstance(self.predictor, AdoptedStages):
            self.predictor.pipeline.save(f"{version_log.data}/{write_id}/stages")
        elif self.predictor:
            parameters = asdict(self.predictor)
        version_log.commit(
            {
                "write": write_id,
                "label": self.label,
                "dictionary": {
                    name: asdict(size) for name, size in self.dictionary.sizes.items()
                },
                "scaler": self.scaler and asdict(self.scaler),
                "predictor": self.predictor and type(self.predictor).__name__,
                "parameters": parameters,
                "report": self.report,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the current version of the model at `path`."""
        version_log = Versions(spark, path)
        metadata = version_log.current
        if metadata is None:
            raise FileNotFoundError(f"no model has been saved at {path}")

        model_dir = f"{version_log.data}/{metadata['write']}"
        is_wide = metadata["predictor"] in (
            WideRegression.__name__,
            WideClassifier.__name__,
        )
        value_fields = [f"{name} double" for name in LABEL_VALUE_COLUMNS if is_wide]
        dictionary_df = spark.read.schema(
            ", ".join([TABLE_SCHEMA, *value_fields])
        ).parquet(f"{model_dir}/dictionary")
        sizes = {name: Size(**size) for name, size in metadata["dictionary"].items()}
        predictor = None
        if metadata["predictor"] == Trees.__name__:
            predictor = Trees(PipelineModel.load(f"{model_dir}/trees"))
        elif metadata["predictor"] == AdoptedStages.__name__:
            predictor = AdoptedStages(PipelineModel.load(f"{model_dir}/stages"))
        elif metadata["predictor"]:
            predictor = _PREDICTOR_CLASSES[metadata["predictor"]](
                **metadata["parameters"]
            )
        scaler = metadata["scaler"] and Scaler(**metadata["scaler"])
        return cls(
            Dictionary(dictionary_df, sizes),
            scaler,
            predictor,
            metadata["label"],
            metadata["report"],
        )


def compute_training_moments(examples: Examples, *label_cols: str) -> Moments:
    """Compute the moments of the features, followed by `label_cols`, over the training rows."""
    moments_by_group = compute_moments_by_group(
        examples.training, [*examples.features.names, *label_cols], lit(True)
    )
    if not moments_by_group:
        raise NothingToLearn("no complete row falls on the training side of the split")
    return moments_by_group[True]


def fit_regression_from_moments(
    dictionary: Dictionary, training_moments: Moments, penalty: Penalty
) -> Model:
    """Fit a regression with the last variable as the label and the others as features."""
    *features, label = training_moments.variables
    scaler = Scaler.of(training_moments.select(features))
    return Model(
        dictionary, scaler, LinearRegression.fit(training_moments, penalty), label
    )


def fit_regression(
    examples: Examples, penalty: Penalty = Penalty(), label: str = SPEED
) -> Model:
    """Fit the elastic-net regression in one pass over the training rows."""
    examples.features.check_label(label)
    return fit_regression_from_moments(
        examples.dictionary, compute_training_moments(examples, label), penalty
    )


def fit_speed_forest(examples: Examples) -> Model:
    """Fit a random forest that predicts speed, capturing road and rush-hour effects that a linear model cannot."""
    examples.features.check_label(SPEED)
    scaler = Scaler.of(compute_training_moments(examples))
    return Model(
        examples.dictionary,
        scaler,
        Trees.fit_forest(examples.training, scaler, SPEED),
        SPEED,
    )


def fit_classifier(examples: Examples, method: str) -> Model:
    """Fit a congestion classifier on the training rows. `method` must be one of `CLASSIFIERS`."""
    if method not in CLASSIFIERS:
        raise ValueError(f"method must be one of {CLASSIFIERS}, not {method!r}")
    examples.features.check_label(CONGESTED)
    moments_by_class = compute_moments_by_group(
        examples.training, examples.features.names, col(CONGESTED)
    )
    if not moments_by_class:
        raise NothingToLearn("no complete row falls on the training side of the split")

    scaler = Scaler.of(Moments.pool(moments_by_class.values()))
    match method:
        case "multinomial":
            predictor = MultinomialBayes.fit(moments_by_class, scaler)
        case "gaussian":
            predictor = GaussianBayes.fit(moments_by_class, scaler)
        case "logistic":
            predictor = LogisticRegression.fit(
                examples.training, moments_by_class, scaler
            )
        case "tree":
            predictor = Trees.fit_tree(examples.training, scaler)
        case _:
            predictor = Trees.fit_forest(examples.training, scaler)
    return Model(examples.dictionary, scaler, predictor, CONGESTED)
