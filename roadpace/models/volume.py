"""Per-site traffic volume forecasting and speed-flow regression."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    weekday,
    when,
    window,
)

from roadpace.models.evaluation import Evaluation, evaluate, mean_absolute_error
from roadpace.plans.readings import detections, read_readings, filter_valid_speeds
from roadpace.sources.scratch import materialize
from roadpace.traffic.sites import compute_daily_volumes

FORECAST_START = date(2023, 5, 20)
FORECAST_DAYS = 14

# Exponential decay factor: the weight of a day relative to the same weekday one week later.
_WEEKLY_DECAY = 0.75


def forecast_volumes(
    volumes: DataFrame, first_day: date, days: int = FORECAST_DAYS
) -> DataFrame:
    """Return `forecast_volume` per site and `forecast_day`, using only the daily volumes before `first_day`.

    A forecast is the site's recent share of citywide traffic times the recent citywide volume on that weekday.
    Weekly seasonality is estimated citywide because a single site has too few vehicles to separate it from noise.
    """
    weight = F.pow(lit(_WEEKLY_DECAY), datediff(lit(first_day), "passage_day") / 7)
    history = volumes.filter(col("passage_day") < first_day).withColumn(
        "weighted", weight * col("volume")
    )
    city_volumes = (
        history.groupBy("passage_day")
        .agg(F.sum("weighted").alias("weighted"))
        .groupBy(weekday("passage_day").alias("weekday"))
        .agg(try_divide(F.sum("weighted"), F.sum(weight)).alias("city_volume"))
    )
    site_share = try_divide("weighted", history.agg(F.sum("weighted")).scalar())
    return (
        history.groupBy("site_id")
        .agg(F.sum("weighted").alias("weighted"))
        .withColumn(
            "forecast_day",
            explode(sequence(lit(first_day), lit(first_day + timedelta(days - 1)))),
        )
        .join(city_volumes, weekday("forecast_day") == col("weekday"), "left")
        .select(
            "site_id",
            "forecast_day",
            (site_share * col("city_volume")).alias("forecast_volume"),
        )
        .fillna(0)
    )


def evaluate_forecast(
    readings: DataFrame, first_day: date = FORECAST_START, days: int = FORECAST_DAYS
) -> Evaluation:
    """Evaluate the forecast against actual volumes. The baseline repeats each site's last week before `first_day`."""
    volumes = materialize(compute_daily_volumes(readings))
    day_in_last_week = date_add(
        lit(first_day), datediff("forecast_day", lit(first_day)) % 7 - 7
    )
    predictions = (
        forecast_volumes(volumes, first_day, days)
        .withColumn("day_in_last_week", day_in_last_week)
        .join(
            volumes.toDF("site_id", "forecast_day", "actual_volume"),
            ["site_id", "forecast_day"],
            "left",
        )
        .join(
            volumes.toDF("site_id", "day_in_last_week", "baseline"),
            ["site_id", "day_in_last_week"],
            "left",
        )
        .select(
            "site_id", "forecast_day", "actual_volume", "forecast_volume", "baseline"
        )
        .fillna(0)
    )
    return evaluate(
        predictions, "actual_volume", "forecast_volume", mean_absolute_error
    )


def fit_speed_to_volume(readings: DataFrame) -> DataFrame:
    """Regress hourly mean speed on volume per site by least squares. Coefficients are null if volume is constant."""
    volume_varies = F.min("volume") < F.max("volume")
    return (
        detections(filter_valid_speeds(readings))
        .groupBy("site_id", window("seen_at", "1 hour"))
        .agg(count("*").alias("volume"), avg("speed").alias("speed"))
        .groupBy("site_id")
        .agg(
            count("*").alias("points"),
            F.max("volume").alias("max_volume"),
            when(volume_varies, regr_intercept("speed", "volume")).alias("free_speed"),
            when(volume_varies, regr_slope("speed", "volume")).alias("slope"),
        )
    )


def site_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FORECAST_START,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast each site's daily traffic (two weeks ahead by default) and return it with the actual volumes."""
    return evaluate_forecast(
        read_readings(spark, data_dir), first_day, days
    ).predictions


def speed_flow_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each site's speed-flow relationship to estimate its free-flow speed and sensitivity to volume."""
    return fit_speed_to_volume(read_readings(spark, data_dir))
