"""Predict the next radar site that a vehicle passes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, when

from roadpace.functions import clock
from roadpace.models import HOLDOUT_START
from roadpace.models.evaluation import Evaluation, accuracy, evaluate
from roadpace.models.learners import MajorityVoteClassifier
from roadpace.operators.scans import lag
from roadpace.plans.readings import filter_identified_vehicles, read_readings
from roadpace.plans.tracks import continues_trip, is_leg, build_tracks
from roadpace.sources.scratch import materialize

_CURRENT_SITE_KEYS = ["from_site"]
# Per-vehicle features (by previous site and by half of the day) come first, then features across all vehicles.
_FEATURE_GROUPS = (
    ["plate", "came_from", *_CURRENT_SITE_KEYS],
    ["plate", "afternoon", *_CURRENT_SITE_KEYS],
    ["came_from", *_CURRENT_SITE_KEYS],
    _CURRENT_SITE_KEYS,
)


def build_legs_with_previous_site(readings: DataFrame) -> DataFrame:
    """Build legs with the vehicle's previous site as `came_from`. The first leg of a trip uses its own start site."""
    previous_site = when(continues_trip(), col("from_site")).otherwise(col("to_site"))
    return (
        build_tracks(readings)
        .scan(came_from=lag(previous_site))
        .rows()
        .filter(is_leg())
        .select("plate", "from_time", "from_site", "to_site", "came_from")
        .withColumn("afternoon", hour("from_time") >= 12)
    )


def evaluate_next_sites(
    readings: DataFrame, hold_out_from: date = HOLDOUT_START
) -> Evaluation:
    """Evaluate end-site predictions on held-out legs. The baseline is each start site's most frequent successor."""
    examples = materialize(build_legs_with_previous_site(readings))
    is_training = col("from_time") < clock.timestamp_literal(hold_out_from)
    model = MajorityVoteClassifier.fit(
        examples.filter(is_training), "to_site", _FEATURE_GROUPS, doubt=1
    )
    predictions = (
        model.predict(examples.filter(~is_training))
        .join(model.winners(_CURRENT_SITE_KEYS, "baseline"), _CURRENT_SITE_KEYS, "left")
        .select(
            "plate",
            "from_time",
            "from_site",
            "to_site",
            col("prediction").alias("predicted_site"),
            "baseline",
        )
    )
    return evaluate(predictions, "to_site", "predicted_site", accuracy)


def next_site_prediction(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Train a next-site classifier on each vehicle's most recent sites and return predictions for the held-out legs."""
    return evaluate_next_sites(
        filter_identified_vehicles(read_readings(spark, data_dir)), hold_out_from
    ).predictions
