"""Denormalize raw passages into a flat extract and clean it."""

import logging
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnan, to_date

from roadpace.functions import plates
from roadpace.functions.coordinates import normalize_decimal_separator
from roadpace.plans.batches import CLOSED_DAYS, Batching, is_on_days
from roadpace.sources import schemas
from roadpace.sources.tables import Tables, read_parquet_tables

log = logging.getLogger(__name__)

SPEED_COLUMNS = ("velocidademedida", "velocidadeconsiderada")
EXTRACT_COLUMNS = (
    "datahorapassagem",
    "placaveiculo",
    *SPEED_COLUMNS,
    "latitude",
    "longitude",
    "numeroserie",
    "bairro",
    "regiao",
    "cod_veiculo",
    "desc_veiculo",
)
CLEAN_COLUMN_MAPPING = {
    "datahorapassagem": "data_hora",
    "placaveiculo": "placa_veiculo",
    "velocidademedida": "velocidade_medida",
    "numeroserie": "numero_serie",
}


def with_dimensions(
    passages: DataFrame, tables: Tables, *extra_columns: str
) -> DataFrame:
    """Left-join the device, lane, site, region and class dimensions, keeping `extra_columns`. Unknown ids give nulls."""
    return (
        passages.join(
            tables["devices"].withColumnRenamed("id", "equipamento_id"),
            "equipamento_id",
            "left",
        )
        .join(tables["lanes"].withColumnRenamed("id", "faixa_id"), "faixa_id", "left")
        .join(tables["sites"].withColumnRenamed("id", "local_id"), "local_id", "left")
        .join(
            tables["city_regions"].withColumnRenamed("id", "regiao_id"),
            "regiao_id",
            "left",
        )
        .join(
            tables["vehicle_classes"],
            col("classificacaoveiculo_id") == col("id"),
            "left",
        )
        .withColumnsRenamed(
            {"nome": "regiao", "codigo": "cod_veiculo", "descricao": "desc_veiculo"}
        )
        .select(*EXTRACT_COLUMNS, *extra_columns)
    )


def extract(
    passages: DataFrame, tables: Tables, batching: Batching = CLOSED_DAYS
) -> DataFrame:
    """Return the passages that have a plate and fall within a batch, with their dimensions. Duplicates are kept."""
    return with_dimensions(
        passages.filter(
            batching.covers("datahorapassagem") & plates.is_present("placaveiculo")
        ),
        tables,
    )


def is_filled(column: str) -> Column:
    """Check whether an extract column is populated. Null and NaN count as missing; an empty string does not."""
    is_not_null = col(column).isNotNull()
    return is_not_null & ~isnan(column) if column in SPEED_COLUMNS else is_not_null


def is_complete() -> Column:
    """Check whether all extract columns are populated, including the considered speed, which is never published."""
    return reduce(and_, map(is_filled, EXTRACT_COLUMNS))


def clean_extract(extracted: DataFrame, *extra_columns: str) -> DataFrame:
    """Return an extract's complete rows in the clean schema. Duplicates are kept so callers can choose the shuffle."""
    return (
        extracted.filter(is_complete())
        .withColumns(
            {
                name: normalize_decimal_separator(name)
                for name in ("latitude", "longitude")
            }
        )
        .withColumnsRenamed(CLEAN_COLUMN_MAPPING)
        .select(*schemas.CLEAN, *extra_columns)
    )


def extract_passages(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Denormalize passages with their device, lane, site, region and vehicle class, optionally for a single day."""
    tables = read_parquet_tables(spark, data_dir)
    passages = (
        tables["passages"]
        if day is None
        else tables["passages"].filter(is_on_days("datahorapassagem", [day]))
    )
    return extract(passages, tables).select(
        to_date("datahorapassagem").alias("passage_day"), "*"
    )


def clean_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated passages with decimal-point coordinates, and log the incomplete row count."""
    tables = read_parquet_tables(spark, data_dir)
    extracted = extract(tables["passages"], tables)
    total_count, complete_count = extracted.agg(
        count("*"), count_if(is_complete())
    ).first()
    log.info(
        "%d rows extracted, %d left after dropping %d incomplete ones",
        total_count,
        complete_count,
        total_count - complete_count,
    )
    return clean_extract(extracted).distinct()
