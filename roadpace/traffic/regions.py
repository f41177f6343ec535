"""Regional reports on the `loaded_speeds` table. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from roadpace.functions import clock
from roadpace.operators.percentiles import percentile, rank_values, value_count
from roadpace.sources import schemas
from roadpace.sources.tables import read_table

SMOOTHING_MINUTES = 7

_LEVELS = ("regiao", "bairro", "cod_veiculo")
_MEASURES = ("velocidade_medida", "velocidade_media", "distancia", "tempo")
_MINUTES_PER_DAY = clock.DAY // clock.MINUTE


def roll_up(speeds: DataFrame) -> DataFrame:
    """Aggregate rows, plates and speeds at each `group_depth`, from 3 (region, neighbourhood, class) to 0 (overall)."""
    row_count = F.sum("rows")
    return (
        speeds.select(*schemas.SPEEDS)
        .distinct()
        # Pre-aggregate by plate to reduce the rows that the rollup replicates for each level.
        .groupBy(*_LEVELS, "placa_veiculo")
        .agg(count("*").alias("rows"), *(F.sum(name).alias(name) for name in _MEASURES))
        .rollup(*_LEVELS)
        .agg(
            (len(_LEVELS) - bit_count(grouping_id())).alias("group_depth"),
            row_count.alias("row_count"),
            count_distinct("placa_veiculo").alias("plates"),
            (F.sum("velocidade_medida") / row_count).alias("mean_measured"),
            (F.sum("velocidade_media") / row_count).alias("mean_derived"),
            try_divide(
                clock.HOUR * F.sum("distancia").cast("double"), F.sum("tempo")
            ).alias("overall_speed"),
        )
        .select(
            "group_depth",
            *_LEVELS,
            "row_count",
            "plates",
            "mean_measured",
            "mean_derived",
            "overall_speed"
        )
    )


def build_minute_profile(
    speeds: DataFrame, smoothing_minutes: int = SMOOTHING_MINUTES
) -> DataFrame:
    """Compute the median speed per region, day type and minute, and its moving average weighted by row count."""
    profile_keys = ["regiao", "weekend"]
    rows = speeds.withColumns(
        {
            "weekend": clock.is_weekend("data_hora"),
            "minute": clock.minute_of_day("data_hora"),
        }
    )
    dedup_keys = [
        name for name in schemas.SPEEDS if name not in ("regiao", "velocidade_media")
    ]
    is_window_centre = col("offset") == 0
    return (
        rank_values(rows, [*profile_keys, "minute"], "velocidade_media", dedup_keys)
        .aggregate(
            [],
            value_count().alias("rows"),
            percentile("velocidade_media", 0.5).alias("median"),
        )
        .withColumn(
            "offset", explode(sequence(lit(-smoothing_minutes), lit(smoothing_minutes)))
        )
        .withColumn(
            "hora_minuto",
            clock.format_minute_of_day(
                pmod(col("minute") + col("offset"), _MINUTES_PER_DAY)
            ),
        )
        .groupBy(*profile_keys, "hora_minuto")
        .agg(
            F.max(when(is_window_centre, col("rows"))).alias("row_count"),
            F.max(when(is_window_centre, col("median"))).alias("median_speed"),
            (F.sum(col("median") * col("rows")) / F.sum("rows")).alias(
                "smoothed_speed"
            ),
        )
        .dropna(subset="row_count")
    )


def speed_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loaded speeds by region, neighbourhood and vehicle class, with subtotals and a grand total."""
    return roll_up(read_table(spark, data_dir, "loaded_speeds"))


def speed_profile_by_minute(
    spark: SparkSession, data_dir: str, smoothing_minutes: int = SMOOTHING_MINUTES
) -> DataFrame:
    """Build each region's speed profile by minute of the day, for weekdays and weekends."""
    return build_minute_profile(
        read_table(spark, data_dir, "loaded_speeds"), smoothing_minutes
    )
