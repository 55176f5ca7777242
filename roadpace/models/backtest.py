"""Walk-forward backtest of daily retraining: one model per date, evaluated on the day after its training window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    sequence,
)

from roadpace import workspace
from roadpace.functions.aggregates import mae, rmse
from roadpace.functions.times import utc_date, utc_hour
from roadpace.models import cohorts
from roadpace.models.dictionary import Dictionary, index_name
from roadpace.models.features import HOURLY_FEATURES, SPEED
from roadpace.models.regression import Penalty, fit_per_group, predict_with_slopes
from roadpace.operators.lookup import LookupTable
from roadpace.operators.readings import all_not_null


def run_backtest(
    readings: DataFrame,
    window_days: int = 7,
    min_rows: int = 50,
    penalty: Penalty = Penalty(),
) -> DataFrame:
    """Return error metrics per date for the hourly speed model trained on the preceding days.

    All dates are fitted in a single query plan. Only the cohort summaries, not the readings, are
    replicated for each training window they belong to.
    """
    readings_df = workspace.spool(
        readings.select(
            utc_date("event_time").alias("day"),
            "event_time",
            "id",
            "type",
            "latitude",
            "longitude",
            SPEED,
        )
    )
    daily_cohorts_df = workspace.checkpoint(
        cohorts.summarise_cohorts(readings_df, by=["day"])
    )
    test_days = sequence(date_add("day", 1), date_add("day", window_days))
    window_cohorts_df = daily_cohorts_df.withColumn("day", explode(test_days))
    windows_df = (
        window_cohorts_df.groupBy("day")
        .agg(F.sum("n").alias("train_rows"), cohorts.global_means().alias("centre"))
        .filter(col("train_rows") >= min_rows)
        .join(daily_cohorts_df.select("day").distinct(), "day")
    )
    train_df = (
        LookupTable.of(windows_df, ["day"], "train_rows")
        .join(window_cohorts_df, ["centre"])
        .filter(all_not_null("centre"))
    )

    dictionaries = _DailyDictionaries(train_df)
    moments_df = (
        dictionaries.index(train_df)
        .groupBy("day")
        .agg(*cohorts.pooled_moment_columns())
    )
    model_lookup = LookupTable.of(
        fit_per_group(moments_df, "day", cohorts.VARIABLES, penalty),
        ["day"],
        "train_rows",
    )

    # Look up indices per cohort: its row count identifies a hot key even if the vehicle is in no dictionary.
    cohort_keys = ["day", "id", "type"]
    index_lookup = LookupTable.of(
        dictionaries.index(daily_cohorts_df.select(*cohort_keys, "n")), cohort_keys, "n"
    )
    features_df = index_lookup.join(
        readings_df.withColumn("hour", utc_hour("event_time")), ["id_num", "type_num"]
    )
    test_df = model_lookup.join(
        features_df, ["train_rows", "label_mean", "intercept", "slopes"]
    )
    error = predict_with_slopes(HOURLY_FEATURES.names) - col(SPEED)
    return (
        test_df.filter(all_not_null("train_rows"))
        .groupBy("day", "train_rows")
        .agg(
            count("*").alias("test_rows"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
            rmse(col("label_mean") - col(SPEED)).alias("baseline_rmse"),
        )
    )


class _DailyDictionaries:
    """The id and type dictionaries for each date's training window, stored in a single table."""

    def __init__(self, training_cohorts: DataFrame) -> None:
        self._labels = Dictionary.learn(
            training_cohorts, HOURLY_FEATURES.categories, col("n"), by=["day"]
        )
        size_columns = [
            count_if(col("field") == name).alias(f"{name}_size")
            for name in HOURLY_FEATURES.categories
        ]
        sizes_df = self._labels.table.groupBy("day").agg(
            F.sum("frequency").alias("frequency"), *size_columns
        )
        self._sizes = LookupTable.of(sizes_df, ["day"], "frequency")

    def index(self, df: DataFrame) -> DataFrame:
        df = self._sizes.join(
            df, [f"{field}_size" for field in HOURLY_FEATURES.categories]
        )
        for field in HOURLY_FEATURES.categories:
            index_column = index_name(field)
            df = self._labels.look_up(df, field, by=["day"]).withColumn(
                index_column, coalesce(index_column, f"{field}_size")
            )
        return df
