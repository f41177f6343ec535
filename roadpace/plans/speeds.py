"""The core transform: distance, elapsed time and average speed between the radars that a vehicle passes.

There are two methods. The *original* method, which the target table has always used, produces one row per passage:

    tempo  = whole seconds since the previous passage; the first passage uses the second passage's value
    metres = distance to the next radar, or if that is unknown, back to the previous one

A passage in the middle of a track thus divides the distance of the next leg by the time of the previous one. The
*aligned* method produces one row per arrival and takes distance and time from the same leg.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from roadpace.functions import clock, plates, speed
from roadpace.operators.ordered import (
    OrderedGroups,
    build_groups_by_period,
    build_ordered_groups,
)
from roadpace.operators.scans import lead, group_sum, lag
from roadpace.operators.slicing import SLICE
from roadpace.plans.batches import CLOSED_DAYS, WHOLE_DAYS, Batching
from roadpace.plans.distances import road_distances, with_metres
from roadpace.plans.extract import CLEAN_COLUMN_MAPPING, clean_extract, with_dimensions
from roadpace.sources import schemas
from roadpace.sources.tables import Tables, read_parquet_tables

# Sort order of a plate's passages: by time, with ties broken by the other clean columns.
TRACK_ORDER = tuple(name for name in schemas.CLEAN if name != "placa_veiculo")


def _time_and_location() -> Column:
    return struct("data_hora", "latitude", "longitude")


def sequence_clean_passages(
    cleaned: DataFrame, batching: Batching, only: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and sequence clean passages within each plate and batch. The result is clustered by batch.

    Adds `batch_start`, the occurrence count `copies`, the group size `contador`, and the time and location of the
    previous (`before`) and next (`after`) passage. `only` lists the groups to keep.
    """
    groups = _group_by_plate_and_batch(cleaned, batching, clustered=True)
    return _with_neighbours(groups.matching(only).distinct(_count_copies())).rows()


def build_sequenced_groups(
    passages: DataFrame, tables: Tables, batching: Batching, clustered: bool
) -> OrderedGroups:
    """Extract, clean and sequence raw passages. Rows are shuffled with their foreign keys, then joined to dimensions.

    Set `clustered` for rows that will be written by day; see `build_groups_by_period`.
    """

    def enrich_and_clean(rows: DataFrame) -> DataFrame:
        raw = rows.withColumnsRenamed(
            {
                clean_name: raw_name
                for raw_name, clean_name in CLEAN_COLUMN_MAPPING.items()
            }
        )
        extra_columns = [
            name for name in ("batch_start", SLICE) if name in rows.columns
        ]
        return clean_extract(
            with_dimensions(raw, tables, *extra_columns), *extra_columns
        )

    eligible_passages = passages.filter(
        batching.covers("datahorapassagem") & plates.is_present("placaveiculo")
    )
    groups = _group_by_plate_and_batch(
        eligible_passages.withColumnsRenamed(CLEAN_COLUMN_MAPPING), batching, clustered
    )
    return _with_neighbours(groups.distinct(_count_copies(), widen=enrich_and_clean))


def sequence_raw_passages(
    passages: DataFrame, tables: Tables, batching: Batching, clustered: bool = False
) -> DataFrame:
    """Return the rows of `build_sequenced_groups`, equivalent to cleaning followed by `sequence_clean_passages`."""
    return build_sequenced_groups(passages, tables, batching, clustered).rows()


def _group_by_plate_and_batch(
    rows: DataFrame, batching: Batching, clustered: bool
) -> OrderedGroups:
    batched = rows.withColumn("batch_start", batching.start_of("data_hora"))
    if clustered:
        return build_groups_by_period(
            batched, "batch_start", "placa_veiculo", TRACK_ORDER
        )
    return build_ordered_groups(batched, ["placa_veiculo", "batch_start"], TRACK_ORDER)


def _count_copies() -> Column:
    return count("*").alias("copies")


def _with_neighbours(groups: OrderedGroups) -> OrderedGroups:
    return groups.scan(
        contador=group_sum(lit(1)),
        before=lag(_time_and_location()),
        after=lead(_time_and_location()),
    )


def measure_original(sequence: DataFrame, site_distances: DataFrame) -> DataFrame:
    """Add `tempo`, `metres` and the rejection `reason`, if any, using the original method.

    A forward distance of 0 is not treated as missing and does not fall back to the backward distance.
    """
    roads = road_distances(site_distances)
    seconds_since_previous = clock.whole_seconds_between(
        "before.data_hora", "data_hora"
    )
    seconds_until_next = clock.whole_seconds_between("data_hora", "after.data_hora")
    return (
        sequence.transform(
            with_metres, roads, _time_and_location(), col("after"), "forward_metres"
        )
        .transform(
            with_metres, roads, _time_and_location(), col("before"), "backward_metres"
        )
        .transform(_with_outcome, coalesce(seconds_since_previous, seconds_until_next))
    )


def measure_aligned(sequence: DataFrame, site_distances: DataFrame) -> DataFrame:
    """Add `tempo`, `metres` and `reason` for the leg that ends at each passage.

    Falls back to the opposite direction if the leg is missing from the distance matrix.
    """
    roads = road_distances(site_distances)
    return (
        sequence.transform(
            with_metres, roads, col("before"), _time_and_location(), "forward_metres"
        )
        .transform(
            with_metres, roads, _time_and_location(), col("before"), "backward_metres"
        )
        .transform(
            _with_outcome, clock.whole_seconds_between("before.data_hora", "data_hora")
        )
    )


def _with_outcome(rows: DataFrame, tempo: Column) -> DataFrame:
    """Add `tempo`, `metres` and the rejection `reason`.

    Rows are rejected only after sequencing, so they still contribute to lag/lead values and to `contador`.
    """
    reason = (
        when(col("contador") == 1, "seen_once")
        .when(col("metres").isNull(), "no_distance")
        .when(col("metres") == 0, "zero_distance")
        .when(col("velocidade_medida") > speed.MAX_READING, "over_400")
        .when(col("tempo") == 0, "zero_time")
    )
    metres = coalesce("forward_metres", "backward_metres")
    return rows.withColumns({"tempo": tempo, "metres": metres}).withColumn(
        "reason", reason
    )


def measure_passages(
    passages: DataFrame, tables: Tables, batching: Batching = CLOSED_DAYS
) -> DataFrame:
    """Sequence raw passages and measure them using the original method."""
    return measure_original(
        sequence_raw_passages(passages, tables, batching), tables["site_distances"]
    )


def yields_speed() -> Column:
    """Check whether a measured passage has no rejection reason and is therefore published."""
    return col("reason").isNull()


def average_speed() -> Column:
    """Compute the published speed of a measured passage, in km/h. The value is not capped."""
    return speed.round_to_three_places(speed.average_speed_kmh("metres", "tempo"))


def derive_published_columns() -> dict[str, Column]:
    """Return the derived columns of the speed table. They are defined only for passages that yield a speed."""
    return {
        "distancia": speed.to_kilometres("metres"),
        "velocidade_media": average_speed(),
        "hora_minuto": clock.format_minute_of_day(clock.minute_of_day("data_hora")),
    }


def select_speed_rows(measured: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the measured passages that yield a speed and select `extra_columns` followed by the speed table columns."""
    return (
        measured.filter(yields_speed())
        .withColumns(derive_published_columns())
        .select(*extra_columns, *schemas.SPEEDS)
    )


def compute_plate_day_speeds(
    cleaned: DataFrame, plate_days: DataFrame, site_distances: DataFrame
) -> DataFrame:
    """Compute speed rows for each `day` and `placa_veiculo` in `plate_days`. `cleaned` must hold all their passages."""
    group_keys = plate_days.select(
        "placa_veiculo", clock.start_of_day("day").alias("batch_start")
    )
    return select_speed_rows(
        measure_original(
            sequence_clean_passages(cleaned, CLOSED_DAYS, only=group_keys),
            site_distances,
        )
    )


def average_speed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, time and average speed between radars for every vehicle seen more than once in a day."""
    tables = read_parquet_tables(spark, data_dir)
    return select_speed_rows(measure_passages(tables["passages"], tables))


def average_speed_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average speeds from the distance and time of the same leg, including the last second of each day."""
    tables = read_parquet_tables(spark, data_dir)
    sequence = sequence_raw_passages(tables["passages"], tables, WHOLE_DAYS)
    return select_speed_rows(measure_aligned(sequence, tables["site_distances"]))


def average_speed_by_window(
    spark: SparkSession, data_dir: str, hours: int = 12
) -> DataFrame:
    """Compute average speeds in half-open batches of the given number of hours, as a dry run of a backfill."""
    tables = read_parquet_tables(spark, data_dir)
    return select_speed_rows(
        measure_passages(tables["passages"], tables, Batching(hours)), "batch_start"
    )


def speed_derivation_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each speed calculation: adjacent passages, both distance lookups, and the speed or rejection reason."""
    tables = read_parquet_tables(spark, data_dir)
    neighbour_columns = (
        col(f"{struct_name}.{field}").alias(f"{prefix}_{suffix}")
        for struct_name, prefix in (("before", "previous"), ("after", "next"))
        for field, suffix in (
            ("data_hora", "time"),
            ("latitude", "latitude"),
            ("longitude", "longitude"),
        )
    )
    return (
        measure_passages(tables["passages"], tables)
        .filter(col("contador") > 1)
        .select(
            *schemas.CLEAN,
            "contador",
            *neighbour_columns,
            "tempo",
            "forward_metres",
            "backward_metres",
            "metres",
            "reason",
            when(yields_speed(), average_speed()).alias("velocidade_media"),
        )
    )
