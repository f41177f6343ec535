"""The declared schemas of the input tables and of the speed table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Maps column names to Spark types, in column order.
Schema = dict[str, str]

PASSAGES: Schema = {
    "datahorapassagem": "timestamp_ntz",
    "placaveiculo": "string",
    "velocidademedida": "double",
    "velocidadeconsiderada": "double",
    "equipamento_id": "bigint",
    "faixa_id": "bigint",
    "classificacaoveiculo_id": "bigint",
    "datahorarecebimento": "timestamp_ntz",
}

SITE_DISTANCES: Schema = {
    "id": "bigint",
    "radarbase": "string",
    "latitudebase": "string",
    "longitudebase": "string",
    "radarcomparacao": "string",
    "latitudecomparacao": "string",
    "longitudecomparacao": "string",
    "enderecodestino": "string",
    "enderecoorigem": "string",
    "distanciatexto": "string",
    "distanciavalor": "bigint",
    "duracaotexto": "string",
    "duracaovalor": "bigint",
}

# A cleaned passage. These ten columns form its unique key and, in this order, break timestamp ties.
CLEAN: Schema = {
    "data_hora": "timestamp_ntz",
    "placa_veiculo": "string",
    "velocidade_medida": "double",
    "latitude": "string",
    "longitude": "string",
    "numero_serie": "string",
    "bairro": "string",
    "regiao": "string",
    "cod_veiculo": "int",
    "desc_veiculo": "string",
}

SPEEDS: Schema = {
    **CLEAN,
    "contador": "bigint",
    "distancia": "decimal(12,3)",
    "tempo": "bigint",
    "velocidade_media": "double",
    "hora_minuto": "string",
}

TARGET: Schema = {"id": "bigint", **SPEEDS}

TABLES: dict[str, Schema] = {
    "passages": PASSAGES,
    "devices": {"id": "bigint", "numeroserie": "string"},
    "lanes": {"id": "bigint", "local_id": "bigint", "bairro": "string"},
    "sites": {
        "id": "bigint",
        "regiao_id": "bigint",
        "latitude": "string",
        "longitude": "string",
    },
    "city_regions": {"id": "bigint", "nome": "string"},
    "vehicle_classes": {"id": "bigint", "codigo": "int", "descricao": "string"},
    "site_distances": SITE_DISTANCES,
    "loaded_speeds": TARGET,
    "load_history": {"data_hora": "timestamp_ntz"},
    "snapshot_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "incident_reports": {
        "report_id": "bigint",
        "site_id": "bigint",
        "reported_from": "timestamp_ntz",
        "reported_until": "timestamp_ntz",
    },
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns declared in its schema."""


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(rows: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select the declared columns by case-insensitive name and cast them to the declared types.

    Passing the schema to the reader instead would fill a missing column with nulls, and the cleaning rules would
    then silently drop every row. A string that cannot be cast fails the job under ANSI mode.
    """
    source_columns = {name.lower(): name for name in rows.columns}
    if missing := [name for name in schema if name not in source_columns]:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )
    return rows.select(
        *(
            col(source_columns[name]).cast(dtype).alias(name)
            for name, dtype in schema.items()
        )
    )
