"""Data quality checks on the target table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    count,
    count_distinct,
    inline,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from roadpace.functions.speed import to_thousandths
from roadpace.operators.ordered import build_ordered_groups
from roadpace.operators.percentiles import nearest_rank, rank_values
from roadpace.operators.scans import lag
from roadpace.sources import schemas
from roadpace.sources.scratch import materialize
from roadpace.sources.tables import read_table

IQR_MULTIPLIER = 3.0


def find_id_gaps_and_duplicates(target: DataFrame) -> DataFrame:
    """Return each maximal run of `missing` or `repeated` ids, without generating the full id range."""
    is_duplicate = col("copies") > 1
    continues_run = (col("before.id") + 1 == col("id")) & (
        (col("before.copies") > 1) == is_duplicate
    )
    runs = (
        build_ordered_groups(target.select("id"), [], ["id"])
        .distinct(count("*").alias("copies"))
        .scan(before=lag(struct("id", "copies")))
        .number_runs("run", continues_run)
        .aggregate(
            ["run"],
            F.min("id").alias("low"),
            F.max("id").alias("high"),
            min_by("before.id", "id").alias("below"),
            F.sum("copies").alias("rows"),
            bool_and(is_duplicate).alias("repeated"),
        )
    )

    def build_issue(kind: str, *values: Column) -> Column:
        return struct(lit(kind), *values).cast(
            "struct<kind:string, first_id:long, last_id:long, row_count:long>"
        )

    gap = when(
        col("below") + 1 < col("low"),
        build_issue("missing", col("below") + 1, col("low") - 1, lit(0)),
    )
    duplicate = when(
        col("repeated"), build_issue("repeated", col("low"), col("high"), col("rows"))
    )
    return runs.select(inline(array_compact(array(gap, duplicate))))


def summarise_days(target: DataFrame, history: DataFrame) -> DataFrame:
    """Return row and plate counts, time and id ranges and a load history flag per `load_day`, plus the next free id."""
    day = to_date("data_hora").alias("load_day")
    return (
        target.groupBy(day)
        .agg(
            count("*").alias("row_count"),
            count_distinct("placa_veiculo").alias("plates"),
            F.min("data_hora").alias("first_time"),
            F.max("data_hora").alias("last_time"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .join(
            history.select(day).distinct().withColumn("in_history", lit(True)),
            "load_day",
            "left",
        )
        .fillna({"in_history": False})
        .withColumn("next_id", target.agg(F.max("id")).scalar() + 1)
    )


def find_high_outliers(target: DataFrame, factor: float = IQR_MULTIPLIER) -> DataFrame:
    """Return rows whose average speed exceeds Q3 + `factor` * IQR for their location."""
    location_keys = ["latitude", "longitude"]
    quartiles = rank_values(target, location_keys, "velocidade_media").aggregate(
        [],
        nearest_rank("velocidade_media", 0.25).alias("q1"),
        nearest_rank("velocidade_media", 0.75).alias("q3"),
    )
    upper_bound = to_thousandths("q3") + factor * (
        to_thousandths("q3") - to_thousandths("q1")
    )
    return (
        target.join(materialize(quartiles), location_keys)
        .filter(to_thousandths("velocidade_media") > upper_bound)
        .select(
            "id",
            "data_hora",
            "placa_veiculo",
            *location_keys,
            "velocidade_media",
            "q1",
            "q3"
        )
    )


def target_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and duplicates in the target's ids, which should be contiguous and unique."""
    return find_id_gaps_and_duplicates(read_table(spark, data_dir, "loaded_speeds"))


def loaded_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the target table per day, and flag whether each day is recorded in the load history."""
    return summarise_days(
        read_table(spark, data_dir, "loaded_speeds"),
        read_table(spark, data_dir, "load_history"),
    )


def target_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview the target's first rows before a load, ordered by id and then by the other columns."""
    return (
        read_table(spark, data_dir, "loaded_speeds")
        .orderBy(*schemas.TARGET)
        .limit(rows)
    )


def derived_speed_outliers(
    spark: SparkSession, data_dir: str, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Report loaded average speeds that are implausibly high for their radar location. The load never caps them."""
    return find_high_outliers(read_table(spark, data_dir, "loaded_speeds"), factor)
