"""Coordinate expressions. Coordinates stay strings because sites join to the distance matrix on exact text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace

from roadpace.functions import ColumnOrName, as_column

NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def normalize_decimal_separator(coordinate: ColumnOrName) -> Column:
    """Replace the decimal comma used by sites with the decimal point used by the distance matrix."""
    return replace(coordinate, lit(","), lit("."))


def are_numeric(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that both coordinates are plain decimal numbers, ignoring leading and trailing spaces."""
    return as_column(latitude).rlike(NUMBER_PATTERN) & as_column(longitude).rlike(
        NUMBER_PATTERN
    )


def are_in_valid_range(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that latitude is in [-90, 90] and longitude in [-180, 180]. Non-numeric text is treated as null."""
    abs_lat, abs_lon = (
        F.abs(as_column(coordinate).try_cast("double"))
        for coordinate in (latitude, longitude)
    )
    return (abs_lat <= 90) & (abs_lon <= 180)
