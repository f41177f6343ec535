"""Predict the travel time of a leg."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, hour, log, percentile_approx, when

from roadpace.functions import clamp, clock
from roadpace.models import HOLDOUT_START
from roadpace.models.evaluation import Evaluation, evaluate, mean_absolute_error
from roadpace.models.learners import AdditiveEffectsRegressor
from roadpace.plans.distances import with_road
from roadpace.plans.readings import filter_identified_vehicles, read_readings
from roadpace.plans.tracks import MAX_GAP_SECONDS, MIN_LEG_SECONDS, build_legs
from roadpace.sources.scratch import materialize
from roadpace.sources.tables import Tables, read_parquet_tables

# Fallback speed (36 km/h) for segments with no duration in the distance matrix.
_DEFAULT_METRES_PER_SECOND = 10
_FEATURE_GROUPS = (["weekend", "hour"], ["from_site", "to_site"], ["plate"])
# A leg that takes over 1.65 times as long as predicted probably includes a stop.
_MAX_LOG_RESIDUAL = 0.5


def with_features(legs: DataFrame, tables: Tables) -> DataFrame:
    """Keep legs of positive length and add the features known at departure and the `log_seconds` label."""
    expected_seconds = when(col("expected_seconds") > 0, col("expected_seconds"))
    return (
        with_road(legs, tables["sites"], tables["site_distances"])
        .filter(col("metres") > 0)
        .withColumns(
            {
                "weekend": clock.is_weekend("from_time"),
                "hour": hour("from_time"),
                "log_expected": log(
                    coalesce(
                        expected_seconds, col("metres") / _DEFAULT_METRES_PER_SECOND
                    )
                ),
                "log_seconds": log("travel_seconds"),
            }
        )
    )


def evaluate_travel_times(
    legs: DataFrame, tables: Tables, hold_out_from: date = HOLDOUT_START
) -> Evaluation:
    """Evaluate travel time predictions on the held-out legs.

    A prediction is the distance matrix duration multiplied by one factor each for the hour, segment and vehicle.
    The baseline assumes the median speed of the training legs.
    """
    examples = materialize(with_features(legs, tables))
    is_training = col("from_time") < clock.timestamp_literal(hold_out_from)
    training_examples = examples.filter(is_training)
    model = AdditiveEffectsRegressor.fit(
        training_examples,
        "log_seconds",
        "log_expected",
        _FEATURE_GROUPS,
        _MAX_LOG_RESIDUAL,
        shrinkage=2,
    )
    median_speed = training_examples.agg(
        percentile_approx(col("metres") / col("travel_seconds"), 0.5)
    ).scalar()
    predictions = model.predict(examples.filter(~is_training)).select(
        "plate",
        "from_time",
        "from_site",
        "to_site",
        "metres",
        "travel_seconds",
        clamp(exp("prediction"), MIN_LEG_SECONDS, MAX_GAP_SECONDS).alias(
            "predicted_seconds"
        ),
        (col("metres") / median_speed).alias("baseline"),
    )
    return evaluate(
        predictions, "travel_seconds", "predicted_seconds", mean_absolute_error
    )


def travel_time_model(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Train a travel time model on route, departure time and vehicle, and return predictions for the held-out legs."""
    legs = build_legs(filter_identified_vehicles(read_readings(spark, data_dir)))
    return evaluate_travel_times(
        legs, read_parquet_tables(spark, data_dir), hold_out_from
    ).predictions
