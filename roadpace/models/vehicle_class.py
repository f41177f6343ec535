"""Impute missing vehicle classes, since the load drops passages that have no class."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadpace.functions import clock, plates
from roadpace.models import HOLDOUT_START
from roadpace.models.evaluation import Evaluation, accuracy, evaluate
from roadpace.models.learners import MajorityVoteClassifier
from roadpace.plans.readings import filter_identified_vehicles, read_readings
from roadpace.sources.tables import read_table

# Use the classes recorded for the normalized plate; for unseen vehicles, fall back to the site's class distribution.
_FEATURE_GROUPS = (["vehicle"], ["site_id"])


def build_labelled_sightings(
    readings: DataFrame, vehicle_classes: DataFrame
) -> DataFrame:
    """Label each sighting with `recorded_code`, the minimum class code of its readings, or null if there is none."""
    return (
        readings.join(
            vehicle_classes.withColumnRenamed("id", "class_id"), "class_id", "left"
        )
        .groupBy("plate", "seen_at", "site_id")
        .agg(F.min("codigo").alias("recorded_code"))
    )


def evaluate_classes(
    readings: DataFrame, vehicle_classes: DataFrame, hold_out_from: date = HOLDOUT_START
) -> Evaluation:
    """Evaluate class code predictions on the held-out sightings. The baseline is the most frequent code."""
    examples = build_labelled_sightings(readings, vehicle_classes).withColumn(
        "vehicle", plates.normalize_plate("plate")
    )
    is_training = col("seen_at") < clock.timestamp_literal(hold_out_from)
    # Recorded classes are mostly correct, so even one reading of a vehicle outweighs the site's class distribution.
    model = MajorityVoteClassifier.fit(
        examples.filter(is_training).dropna(),
        "recorded_code",
        _FEATURE_GROUPS,
        doubt=0.1,
    )
    predictions = model.predict(examples.filter(~is_training)).select(
        "plate",
        "seen_at",
        "site_id",
        "recorded_code",
        col("prediction").alias("predicted_code"),
        lit(model.commonest).cast("int").alias("baseline"),
    )
    return evaluate(predictions, "recorded_code", "predicted_code", accuracy)


def vehicle_class_imputation(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Learn each vehicle's class from earlier sightings, and predict it for every held-out sighting."""
    readings = filter_identified_vehicles(read_readings(spark, data_dir))
    return evaluate_classes(
        readings, read_table(spark, data_dir, "vehicle_classes"), hold_out_from
    ).predictions
