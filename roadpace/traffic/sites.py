"""Traffic metrics for individual sites and lanes.

Windows partitioned by site run over rows pre-aggregated per quarter hour or day, so partition size is bounded by the
date range regardless of a site's traffic volume.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    row_number,
    sequence,
    to_date,
    weekday,
    when,
    window,
)

from roadpace.functions import clock, speed
from roadpace.operators.ordered import build_ordered_groups
from roadpace.operators.percentiles import (
    percentile,
    rank_values,
    value_count,
    value_mean,
)
from roadpace.operators.scans import lag
from roadpace.plans.batches import LAST_DAY, days_between, is_on_days
from roadpace.plans.readings import (
    DETECTION_KEYS,
    detections,
    read_readings,
    filter_valid_speeds,
)
from roadpace.sources.scratch import materialize
from roadpace.sources.tables import read_table

SLOW_KMH = 25.0
CLOSE_HEADWAY_SECONDS = 2.0
FIRST_CHECKED_DAY = date(2023, 3, 1)

_QUARTER_HOUR_SECONDS = 15 * clock.MINUTE
_LAST_PEAK_START = 23 * 4
_BASELINE_WEEKS = 4


def aggregate_hourly_traffic(readings: DataFrame) -> DataFrame:
    """Compute the detection count and the mean, harmonic mean and 85th percentile of speed per site and hour."""
    rows = readings.withColumns(
        {
            "hour_start": window("seen_at", "1 hour").start,
            "valid": when(speed.is_valid_reading("speed"), col("speed")),
        }
    )
    return rank_values(
        rows, ["site_id", "hour_start"], "valid", identity=DETECTION_KEYS
    ).aggregate(
        [],
        count("*").alias("detections"),
        value_count().alias("valid_speeds"),
        value_mean("valid").alias("mean_speed"),
        (1 / value_mean(1 / col("valid"))).alias("harmonic_speed"),
        percentile("valid", 0.85).alias("p85_speed"),
    )


def find_congestion_periods(
    readings: DataFrame, slow_kmh: float = SLOW_KMH
) -> DataFrame:
    """Find runs of two or more consecutive quarter hours in which most vehicles at a site are below `slow_kmh`."""
    site_window = Window.partitionBy("site_id").orderBy("quarter.start")
    return (
        detections(filter_valid_speeds(readings))
        .groupBy("site_id", window("seen_at", "15 minutes").alias("quarter"))
        .agg(
            count("*").alias("detections"),
            count_if(col("speed") < slow_kmh).alias("slow"),
            F.sum("speed").alias("speed_sum"),
        )
        .filter(2 * col("slow") > col("detections"))
        .withColumn(
            "spell",
            clock.time_bucket("quarter.start", _QUARTER_HOUR_SECONDS)
            - row_number().over(site_window),
        )
        .groupBy("site_id", "spell")
        .agg(
            F.min("quarter.start").alias("start_time"),
            F.max("quarter.end").alias("end_time"),
            F.sum("detections").alias("detections"),
            (F.sum("speed_sum") / F.sum("detections")).alias("mean_speed"),
        )
        .filter(
            clock.whole_seconds_between("start_time", "end_time")
            > _QUARTER_HOUR_SECONDS
        )
        .drop("spell")
    )


def find_peak_hours(readings: DataFrame) -> DataFrame:
    """Find the peak hour and peak-hour factor per site and day, in 15-minute steps. Ties go to the earliest hour."""
    latest_start = least("quarter", lit(_LAST_PEAK_START))
    site_day_window = Window.partitionBy("site_id", "passage_day")
    return (
        detections(readings)
        .withColumns(
            {
                "passage_day": to_date("seen_at"),
                "quarter": floor(clock.minute_of_day("seen_at") / 15),
            }
        )
        .groupBy("site_id", "passage_day", "quarter")
        .count()
        .withColumn("day_volume", F.sum("count").over(site_day_window))
        .withColumn(
            "start",
            explode(sequence(greatest(col("quarter") - 3, lit(0)), latest_start)),
        )
        .groupBy("site_id", "passage_day", "day_volume", "start")
        .agg(
            F.sum("count").alias("peak_volume"), F.max("count").alias("busiest_quarter")
        )
        .withColumn(
            "rank",
            row_number().over(site_day_window.orderBy(desc("peak_volume"), "start")),
        )
        .filter(col("rank") == 1)
        .select(
            "site_id",
            "passage_day",
            "day_volume",
            (
                clock.start_of_day("passage_day")
                + clock.interval(col("start") * _QUARTER_HOUR_SECONDS)
            ).alias("peak_start"),
            "peak_volume",
            (col("peak_volume") / (4 * col("busiest_quarter"))).alias("peak_factor"),
        )
    )


def compute_daily_volumes(readings: DataFrame) -> DataFrame:
    """Count detections as `volume` per site and `passage_day`. Days without detections are omitted."""
    day = to_date("seen_at").alias("passage_day")
    return detections(readings).groupBy("site_id", day).agg(count("*").alias("volume"))


def find_volume_anomalies(
    readings: DataFrame, first_day: date = FIRST_CHECKED_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Find days when a site's volume deviates from its baseline, the median for that weekday over the prior four weeks.

    The deviation must exceed both three Poisson standard deviations and half the baseline. A day without detections
    has volume 0.
    """
    baseline_start = first_day - timedelta(weeks=_BASELINE_WEEKS)
    volumes = compute_daily_volumes(
        readings.filter(is_on_days("seen_at", days_between(baseline_start, last_day)))
    )
    weekday_window = Window.partitionBy("site_id", weekday("passage_day")).orderBy(
        "passage_day"
    )
    deviation = col("volume") - col("baseline")
    return (
        readings.select("site_id")
        .distinct()
        .withColumn(
            "passage_day", explode(sequence(lit(baseline_start), lit(last_day)))
        )
        .join(volumes, ["site_id", "passage_day"], "left")
        .fillna({"volume": 0})
        .withColumn(
            "baseline",
            F.percentile("volume", 0.5).over(
                weekday_window.rowsBetween(-_BASELINE_WEEKS, -1)
            ),
        )
        .filter(col("passage_day").between(first_day, last_day))
        .filter(
            (deviation * deviation > 9 * greatest("baseline", lit(1)))
            & (F.abs(deviation) > col("baseline") / 2)
        )
        .withColumn("direction", when(deviation > 0, "high").otherwise("low"))
    )


def build_headway_profile(
    passages: DataFrame, lanes: DataFrame, close_seconds: float = CLOSE_HEADWAY_SECONDS
) -> DataFrame:
    """Compute headway count, median and share below `close_seconds` by known lane and the hour of day each gap ends."""
    passage_times = (
        passages.select(
            col("faixa_id").alias("lane_id"), col("datahorapassagem").alias("seen_at")
        )
        .dropna()
        .join(lanes.select(col("id").alias("lane_id")), "lane_id", "left_semi")
    )
    headways = (
        build_ordered_groups(passage_times, ["lane_id"], ["seen_at"])
        .distinct()
        .scan(before=lag("seen_at"))
        .rows()
        .dropna(subset="before")
        .withColumns(
            {
                "hour_of_day": hour("seen_at"),
                "gap": clock.seconds_between("before", "seen_at"),
            }
        )
        .select("lane_id", "hour_of_day", "gap")
    )
    return rank_values(
        materialize(headways), ["lane_id", "hour_of_day"], "gap"
    ).aggregate(
        [],
        value_count().alias("headways"),
        percentile("gap", 0.5).alias("median_seconds"),
        (value_count(col("gap") < close_seconds) / value_count()).alias("close_share"),
    )


def site_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly traffic volume and spot speeds at every radar site."""
    return aggregate_hourly_traffic(read_readings(spark, data_dir))


def congestion_episodes(
    spark: SparkSession, data_dir: str, slow_kmh: float = SLOW_KMH
) -> DataFrame:
    """Report continuous periods of congestion at each site, with start, end and severity."""
    return find_congestion_periods(read_readings(spark, data_dir), slow_kmh)


def site_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's daily peak hour and peak-hour factor, as used in road capacity studies."""
    return find_peak_hours(read_readings(spark, data_dir))


def site_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_CHECKED_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Report days when a site's volume is anomalous for that weekday, which may indicate events, closures or faults."""
    return find_volume_anomalies(read_readings(spark, data_dir), first_day, last_day)


def lane_headways(
    spark: SparkSession, data_dir: str, close_seconds: float = CLOSE_HEADWAY_SECONDS
) -> DataFrame:
    """Report time gaps between consecutive vehicles per lane and hour of day, showing saturation and tailgating."""
    return build_headway_profile(
        read_table(spark, data_dir, "passages"),
        read_table(spark, data_dir, "lanes"),
        close_seconds,
    )
