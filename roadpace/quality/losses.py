"""Reports on where and why source rows are dropped before they reach the speed table."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from roadpace.functions import clock, plates
from roadpace.plans.extract import EXTRACT_COLUMNS, clean_extract, extract, is_filled
from roadpace.plans.speeds import measure_passages, yields_speed
from roadpace.sources import schemas
from roadpace.sources.scratch import create_scratch_folder
from roadpace.sources.tables import Tables, read_parquet_tables

_EARLY_STAGES = ("last_second", "blank_plate")
_MEASURING_STAGES = (
    "seen_once",
    "no_distance",
    "zero_distance",
    "over_400",
    "zero_time",
    "output_rows",
)

# Foreign keys that a passage depends on: (link name, key column, referenced table, parent link).
_FOREIGN_KEYS = (
    ("device", "equipamento_id", "devices", None),
    ("class", "classificacaoveiculo_id", "vehicle_classes", None),
    ("lane", "faixa_id", "lanes", None),
    ("site", "local_id", "sites", "lane"),
    ("region", "regiao_id", "city_regions", "site"),
)


def count_funnel(tables: Tables) -> DataFrame:
    """Count source rows and the rows each rule drops, per `passage_day`. A row counts under its first matching rule."""
    early_stage = (
        when(clock.in_last_second("datahorapassagem"), "last_second")
        .when(~plates.is_present("placaveiculo"), "blank_plate")
        .otherwise("extracted")
    )
    # The early stages need no dimension joins. Extracted rows not accounted for in `copies` were incomplete.
    source = tables["passages"].select(to_date("datahorapassagem"), early_stage, lit(0))
    deduplicated = measure_passages(tables["passages"], tables).select(
        to_date("data_hora"), coalesce("reason", lit("output_rows")), "copies"
    )

    def count_in_stages(*stages: str) -> Column:
        return count_if(col("stage").isin(*stages))

    return (
        source.union(deduplicated)
        .toDF("passage_day", "stage", "copies")
        .groupBy("passage_day")
        .agg(
            count_in_stages(*_EARLY_STAGES, "extracted").alias("source_rows"),
            *(count_in_stages(stage).alias(stage) for stage in _EARLY_STAGES),
            (count_in_stages("extracted") - F.sum("copies")).alias("incomplete"),
            (F.sum("copies") - count_in_stages(*_MEASURING_STAGES)).alias("duplicates"),
            *(count_in_stages(stage).alias(stage) for stage in _MEASURING_STAGES),
        )
    )


def count_nulls(extracted: DataFrame) -> DataFrame:
    """Count nulls per `passage_day` and extract column, and the rows where that column is the only null."""
    day = to_date("datahorapassagem").alias("passage_day")
    null_flags = extracted.select(
        day, *((~is_filled(name)).alias(name) for name in EXTRACT_COLUMNS)
    )
    has_single_null = (
        reduce(add, (col(name).cast("int") for name in EXTRACT_COLUMNS)) == 1
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        null_flags.groupBy(*null_flags.columns)
        .count()
        .withColumn("alone", has_single_null)
        .unpivot(
            ["passage_day", "count", "alone"],
            list(EXTRACT_COLUMNS),
            "column_name",
            "is_null",
        )
        .groupBy("passage_day", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_where(col("is_null")).alias("null_rows"),
            count_where(col("is_null") & col("alone")).alias("sole_null_rows"),
        )
        .withColumn("null_share", col("null_rows") / col("row_count"))
    )


def find_orphans(tables: Tables) -> DataFrame:
    """Return null or orphaned foreign keys by `link_name`, with the count and time range of affected passages."""
    df = (
        tables["passages"]
        .withColumnRenamed("datahorapassagem", "time")
        .groupBy(
            *(key for _, key, _, parent_link in _FOREIGN_KEYS if parent_link is None)
        )
        .agg(
            count("*").alias("rows"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
        )
    )
    checks = []
    for name, key, table, parent_link in _FOREIGN_KEYS:
        df = df.join(
            tables[table].withColumnRenamed("id", key).withColumn(name, lit(True)),
            key,
            "left",
        )
        is_orphan = col(name).isNull() & (
            col(parent_link) if parent_link else lit(True)
        )
        checks.append(
            struct(
                lit(name).alias("link_name"),
                col(key).alias("missing_id"),
                is_orphan.alias("broken"),
            )
        )
    return (
        df.select("rows", "first", "last", inline(array(*checks)))
        .filter("broken")
        .groupBy("link_name", "missing_id")
        .agg(
            F.sum("rows").alias("passage_rows"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
        )
    )


def count_repeats(clean_passages: DataFrame) -> DataFrame:
    """Return passage count, location count and time range per day and plate with two or more distinct passages."""
    return (
        clean_passages.distinct()
        .groupBy(to_date("data_hora").alias("passage_day"), "placa_veiculo")
        .agg(
            count("*").alias("contador"),
            count_distinct("latitude", "longitude").alias("places"),
            F.min("data_hora").alias("first_time"),
            F.max("data_hora").alias("last_time"),
        )
        .filter(col("contador") > 1)
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily source row counts: how many rows each transform rule removes, and how many remain."""
    return count_funnel(read_parquet_tables(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extract's nulls per column and day, with the rows that fixing only that column would recover."""
    tables = read_parquet_tables(spark, data_dir)
    return count_nulls(extract(tables["passages"], tables))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and unknown device, lane, class, site and region ids, with the number of passages each affects."""
    return find_orphans(read_parquet_tables(spark, data_dir))


def repeat_plate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plates seen more than once in a day, which are the only ones that can yield a speed."""
    tables = read_parquet_tables(spark, data_dir)
    return count_repeats(clean_extract(extract(tables["passages"], tables)))


def rejected_passages(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Write the passages of repeated plates that yield no speed to a new quarantine table, each with its reason."""
    tables = read_parquet_tables(spark, data_dir)
    rejected = (
        measure_passages(tables["passages"], tables)
        .filter((col("contador") > 1) & ~yields_speed())
        .select(*schemas.CLEAN, "contador", "tempo", "metres", "reason")
    )
    path = (
        quarantine_path
        or f"{create_scratch_folder(spark, 'quarantine')}/rejected_passages"
    )
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)
