"""Radar device health checks: plate read quality, outages, delivery lag and speed drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lead,
    lit,
    unix_date,
    when,
)

from roadpace.functions import clock, plates, speed
from roadpace.operators.ordered import build_ordered_groups
from roadpace.operators.percentiles import percentile, rank_values, value_count
from roadpace.operators.scans import running_max
from roadpace.sources.tables import read_table

MAX_SILENT_HOURS = 6.0
HEAVY_HITTER_SHARE = 0.015
BASELINE_WEEKS = 4

_GRADES = ("blank", "placeholder", "well_formed", "repairable", "malformed")


def _filter_with_device(passages: DataFrame) -> DataFrame:
    """Select passages with a non-null device id, whether or not it exists in the devices table."""
    return passages.dropna(subset="equipamento_id").select(
        col("equipamento_id").alias("device_id"),
        col("datahorapassagem").alias("seen_at"),
        col("datahorarecebimento").alias("arrived_at"),
        col("placaveiculo").alias("plate"),
        col("velocidademedida").alias("speed"),
    )


def grade_reads(passages: DataFrame) -> DataFrame:
    """Count rows by plate read grade and compute the share of well-formed plates, per device and month."""
    grade = (
        when(~plates.is_present("plate"), "blank")
        .when(col("plate") == plates.PLACEHOLDER, "placeholder")
        .when(plates.is_well_formed("plate"), "well_formed")
        .when(plates.is_well_formed(plates.normalize_plate("plate")), "repairable")
        .otherwise("malformed")
    )
    return (
        _filter_with_device(passages)
        .dropna(subset="seen_at")
        .withColumn("grade", grade)
        .groupBy("device_id", clock.start_of_month("seen_at").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            *(count_if(col("grade") == name).alias(name) for name in _GRADES)
        )
        .withColumn("read_rate", col("well_formed") / col("row_count"))
    )


def find_heavy_hitter_plates(
    passages: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return plates whose estimated fraction of a device's rows is at least `share`.

    Only one frequent-items sketch per device and task is shuffled. At this sketch size, the error is bounded
    below a quarter of `share`, as a fraction of the device's rows.
    """
    top_k = int(2 / share)
    frequent_plates = call_function(
        "approx_top_k", col("plate"), lit(top_k), lit(8 * top_k)
    )
    return (
        _filter_with_device(passages)
        .filter(plates.is_present("plate"))
        .groupBy("device_id")
        .agg(count("*").alias("device_rows"), frequent_plates.alias("frequent"))
        .select(
            "device_id",
            "device_rows",
            inline("frequent").alias("plate", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= share * col("device_rows"))
        .select("device_id", "plate", "device_rows", "estimated_rows")
    )


def find_outages(
    passages: DataFrame, devices: DataFrame, hours: float = MAX_SILENT_HOURS
) -> DataFrame:
    """Return gaps longer than `hours` for each known device. A gap that reaches the end of the data is `ongoing`.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last timestamps are
    shuffled, and a device's window partition holds a few rows per day regardless of traffic volume.
    """
    max_gap_seconds = hours * clock.HOUR
    latest_time = passages.agg(F.max("datahorapassagem")).scalar()
    resumed_at = lead("first").over(Window.partitionBy("device_id").orderBy("first"))
    return (
        _filter_with_device(passages)
        .dropna(subset="seen_at")
        .groupBy("device_id", clock.time_bucket("seen_at", int(max_gap_seconds)))
        .agg(F.min("seen_at").alias("first"), F.max("seen_at").alias("silent_from"))
        .withColumn("resumed", resumed_at)
        .withColumns(
            {
                "silent_until": coalesce("resumed", latest_time),
                "ongoing": col("resumed").isNull(),
            }
        )
        .withColumn(
            "silent_seconds", clock.seconds_between("silent_from", "silent_until")
        )
        .filter(col("silent_seconds") > max_gap_seconds)
        .join(devices.withColumnRenamed("id", "device_id"), "device_id")
        .select(
            "device_id",
            "numeroserie",
            "silent_from",
            "silent_until",
            "silent_seconds",
            "ongoing",
        )
    )


def measure_delivery(passages: DataFrame) -> DataFrame:
    """Compute each device's delivery lag distribution (arrival minus passage time) and out-of-order row count."""
    deliveries = _filter_with_device(passages).dropna(subset=["seen_at", "arrived_at"])
    lags = deliveries.select(
        "device_id", clock.seconds_between("seen_at", "arrived_at").alias("lag")
    )
    lag_stats = rank_values(lags, ["device_id"], "lag").aggregate(
        [],
        value_count().alias("row_count"),
        percentile("lag", 0.5).alias("median_lag"),
        percentile("lag", 0.95).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
        value_count(col("lag") > clock.DAY).alias("over_one_day"),
    )
    # Ties on arrival time are broken by passage time, so tied rows are never out of order relative to each other.
    out_of_order_rows = when(col("seen_at") < col("newest"), col("copies")).otherwise(0)
    out_of_order_counts = (
        build_ordered_groups(deliveries, ["device_id"], ["arrived_at", "seen_at"])
        .distinct(count("*").alias("copies"))
        .scan(newest=running_max("seen_at"))
        .aggregate([], F.sum(out_of_order_rows).alias("out_of_order"))
    )
    return lag_stats.join(out_of_order_counts, "device_id")


def measure_drift(
    passages: DataFrame, baseline_weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Compute each device's weekly mean speed and its ratio to the mean over the preceding calendar weeks."""
    window = (
        Window.partitionBy("device_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -7)
    )

    def sum_prior(value: Column) -> Column:
        return F.sum(value).over(window)

    return (
        _filter_with_device(passages)
        .filter(col("seen_at").isNotNull() & speed.is_valid_reading("speed"))
        .drop("arrived_at")
        .distinct()
        .groupBy("device_id", clock.start_of_week("seen_at").alias("week_start"))
        .agg(count("*").alias("readings"), avg("speed").alias("mean_speed"))
        .withColumn(
            "baseline_speed",
            sum_prior(col("mean_speed") * col("readings")) / sum_prior(col("readings")),
        )
        .withColumn("drift_ratio", col("mean_speed") / col("baseline_speed"))
    )


def plate_read_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly plate read quality per device, to find cameras that need service."""
    return grade_reads(read_table(spark, data_dir, "passages"))


def approx_heavy_plates(
    spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter plates per device (e.g. placeholders, stuck cameras): by default all over 2%, none under 1%."""
    return find_heavy_hitter_plates(read_table(spark, data_dir, "passages"), share)


def device_outages(
    spark: SparkSession, data_dir: str, hours: float = MAX_SILENT_HOURS
) -> DataFrame:
    """Report periods in which a device recorded nothing, to explain gaps in counts and speeds."""
    return find_outages(
        read_table(spark, data_dir, "passages"),
        read_table(spark, data_dir, "devices"),
        hours,
    )


def device_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving and out-of-order data per device, to decide when a day is safe to load."""
    return measure_delivery(read_table(spark, data_dir, "passages"))


def device_speed_drift(
    spark: SparkSession, data_dir: str, baseline_weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Compare each device's weekly mean speed with its own previous weeks, to detect calibration drift."""
    return measure_drift(read_table(spark, data_dir, "passages"), baseline_weeks)
