"""A small synthetic city for the tests, and helpers to write its tables. All plates are fictitious."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadpace.sources import schemas

ARROW_TYPES = {
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "decimal(12,3)": pa.decimal128(12, 3),
}

# Each site has one lane and one device, both sharing the site's id.
A, B, C, D = SITES = (1, 2, 3, 4)
# The distance matrix is asymmetric and incomplete, with one zero distance and one duplicate pair.
ROADS = [
    (A, B, 1000),
    (B, A, 1200),
    (B, C, 3000),
    (C, B, 3300),
    (A, A, 0),
    (D, A, 2500),
    (A, B, 1000),
]


def at(text: str, seconds: float = 0) -> datetime:
    """Parse a full timestamp, or a time of day on 2023-06-01, and add `seconds`."""
    return datetime.fromisoformat(
        text if "-" in text else f"2023-06-01 {text}"
    ) + timedelta(seconds=seconds)


def get_site_coordinates(site: int) -> tuple[str, str]:
    return f"-17.9{site}", f"-31.9{site}"


def make_passage(
    plate: str | None,
    time: str | datetime | None,
    site: int | None,
    speed: float | None = 50.0,
    considered: float | None = 43.0,
    arrival_time: datetime | None = None,
) -> tuple:
    return (
        at(time) if isinstance(time, str) else time,
        plate,
        speed,
        considered,
        site,
        site,
        1,
        arrival_time,
    )


def make_speed_row(
    row_id: int, time: str, plate: str = "OLD0001", speed: float = 36.0
) -> tuple:
    passage_fields = (
        at(time),
        plate,
        50.0,
        *get_site_coordinates(A),
        "S1",
        "Centro",
        "Sul",
        1,
        "Automóvel",
    )
    return (
        row_id,
        *passage_fields,
        2,
        Decimal("1.000"),
        100,
        speed,
        at(time).strftime("%H:%M"),
    )


def make_distance_rows(roads: Iterable[tuple[int, int, int | None]]) -> list[tuple]:
    """Build `site_distances` rows with an expected speed of 36 km/h."""
    return [
        (
            row_id,
            "from",
            *get_site_coordinates(a),
            "to",
            *get_site_coordinates(b),
            "",
            "",
            "",
            metres,
            "",
            metres and metres // 10,
        )
        for row_id, (a, b, metres) in enumerate(roads)
    ]


def make_dimension_tables(sites: Sequence[int] = SITES) -> dict[str, list[tuple]]:
    return {
        "devices": [(site, f"S{site}") for site in sites],
        "lanes": [(site, site, "Centro") for site in sites],
        "sites": [
            (site, 1, *(text.replace(".", ",") for text in get_site_coordinates(site)))
            for site in sites
        ],
        "city_regions": [(1, "Sul")],
        "vehicle_classes": [(1, 1, "Automóvel")],
    }


def add_parquet_file(
    folder: Path | str, table_name: str, rows: Sequence[tuple]
) -> None:
    """Add one Parquet file to a table's directory."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in schemas.TABLES[table_name].items()
        ]
    )
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(folder: Path, **given: Sequence[tuple]) -> str:
    """Write all tables to a data directory. Omitted tables default to the test city's data, or are empty."""
    tables = {
        **make_dimension_tables(),
        "site_distances": make_distance_rows(ROADS),
        **given,
    }
    for table_name in schemas.TABLES:
        add_parquet_file(folder, table_name, tables.get(table_name, []))
    return str(folder)
