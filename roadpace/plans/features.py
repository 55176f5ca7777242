"""Queries for category dictionaries, feature scaling and feature statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit, unwrap_udt

from roadpace import workspace
from roadpace.jobs.training import WIDE_FEATURES, build_vector_examples
from roadpace.models.dictionary import (
    FIELDS,
    Dictionary,
    estimate_cardinalities,
    index_name,
)
from roadpace.models.features import (
    CONGESTED,
    PER_SECOND_FEATURES,
    Examples,
    NothingToLearn,
    with_features,
)
from roadpace.models.growth import GrowingDictionary
from roadpace.models.model import Model, compute_training_moments
from roadpace.models.moments import compute_correlations
from roadpace.models.scaler import Scaler
from roadpace.operators.messages import parse_message_readings
from roadpace.operators.quality import describe
from roadpace.operators.readings import (
    parse_complete_readings,
    is_complete,
    is_scorable,
)
from roadpace.plans.dataset import (
    empty_if_no_training_data,
    observations,
    topic_messages,
)
from roadpace.schemas import MEASURES, MESSAGE_KEY

_INDEX_COLUMNS = [index_name(field) for field in FIELDS]


def _fit_dictionary(spark: SparkSession, data_dir: str) -> Dictionary:
    return Dictionary.learn(parse_complete_readings(observations(spark, data_dir)))


def _build_examples(spark: SparkSession, data_dir: str) -> Examples:
    return Examples.from_history(observations(spark, data_dir), PER_SECOND_FEATURES)


def _save_and_reload(spark: SparkSession, model: Model) -> Model:
    path = workspace.new_scratch_path(spark, "features")
    model.save(path)
    return Model.load(spark, path)


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the dictionaries for id, event second and type, with labels ranked by frequency."""
    return _save_and_reload(
        spark, Model(_fit_dictionary(spark, data_dir))
    ).dictionary.table.drop("second")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each message's categories with the saved dictionaries; unseen labels get the next unused index."""
    dictionary = _save_and_reload(
        spark, Model(_fit_dictionary(spark, data_dir))
    ).dictionary
    indexed_df = dictionary.index(
        parse_message_readings(topic_messages(spark, data_dir), filtered_on=())
    )
    return indexed_df.select(*MESSAGE_KEY, *_INDEX_COLUMNS)


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many scorable messages per day have unseen labels, as a signal to retrain."""
    scorable_df = parse_message_readings(topic_messages(spark, data_dir)).filter(
        is_scorable()
    )
    return _fit_dictionary(spark, data_dir).unseen(scorable_df)


def dictionary_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the fitted dictionaries with each day's new labels from the topic, and return the latest version."""
    path = workspace.new_scratch_path(spark, "dictionaries")
    versioned_dictionary = GrowingDictionary(spark, path)
    versioned_dictionary.start(_fit_dictionary(spark, data_dir))
    versioned_dictionary.extend(
        parse_message_readings(topic_messages(spark, data_dir)).filter(is_complete())
    )
    latest_version = GrowingDictionary(spark, path).version()
    return latest_version.table.select(
        "field", "label", "label_index", "added_on", "frequency"
    )


def dictionary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dictionary's cardinality as a cheap check before training."""
    return estimate_cardinalities(
        parse_complete_readings(observations(spark, data_dir))
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-numeric training table: complete rows with categories replaced by their indices."""
    return _build_examples(spark, data_dir).rows.drop(
        "id", "type", "event_time", "hour", "bucket", "split"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five unscaled scoring features for each message, dropping unscorable messages."""
    scorable_df = parse_message_readings(topic_messages(spark, data_dir)).filter(
        is_scorable()
    )
    features_df = with_features(scorable_df, _fit_dictionary(spark, data_dir))
    return features_df.select(
        *MESSAGE_KEY, *[col(name).cast("double") for name in PER_SECOND_FEATURES.names]
    )


@empty_if_no_training_data(
    "row_id long, split string, slot int, value double, scaled double"
)
def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each located row's sparse vectors (position, vehicle, type, hour, cell) into their active entries."""
    examples_df = build_vector_examples(
        observations(spark, data_dir), ("latitude", "longitude", *WIDE_FEATURES)
    )
    raw_vector = unwrap_udt("features")
    scaled_vector = unwrap_udt("scaled_features")
    entries = inline(
        arrays_zip(raw_vector["indices"], raw_vector["values"], scaled_vector["values"])
    )
    return examples_df.select(
        "row_id", "split", entries.alias("slot", "value", "scaled")
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each training table column."""
    return describe(
        _build_examples(spark, data_dir).rows, [*MEASURES, CONGESTED, *_INDEX_COLUMNS]
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between candidate features, including speed."""
    optional_cols = ["acceleration", "distance"]
    feature_cols = sorted(
        [*optional_cols, "hour", "speed_kmh", *PER_SECOND_FEATURES.names]
    )
    return compute_correlations(
        _build_examples(spark, data_dir).rows, feature_cols, optional_cols
    )


_STATISTICS_SCHEMA = "feature string, slot int, n long, mean double, stddev double, minimum double, maximum double"


@empty_if_no_training_data(_STATISTICS_SCHEMA)
def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scaler, and return each feature's training set mean, standard deviation and range."""
    examples = _build_examples(spark, data_dir)
    scaler = _save_and_reload(
        spark, Model(examples.dictionary, Scaler.of(compute_training_moments(examples)))
    ).scaler
    rows = [
        (
            name,
            i,
            scaler.n,
            scaler.mean[i],
            scaler.stddev[i],
            scaler.minimum[i],
            scaler.maximum[i],
        )
        for i, name in enumerate(scaler.features)
    ]
    return workspace.create_local_df(spark, rows, _STATISTICS_SCHEMA)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each complete row's features by their training standard deviation; use 0 if it is zero or undefined."""
    examples = _build_examples(spark, data_dir).spooled()
    try:
        scaled_cols = Scaler.of(compute_training_moments(examples)).by_deviation()
    except NothingToLearn:
        scaled_cols = [lit(0.0) for _ in PER_SECOND_FEATURES.names]
    scaled_names = [
        f"z_{name.removesuffix('_num')}" for name in PER_SECOND_FEATURES.names
    ]
    return examples.rows.select("row_id", "split", *scaled_cols).toDF(
        "row_id", "split", *scaled_names
    )
