"""Column expressions for speeds in km/h, computed from metres and seconds."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, rint, try_divide, when

from roadpace.functions import ColumnOrName, as_column, clock

# Readings above this indicate a radar fault.
MAX_READING = 400
# Maximum plausible average speed between two radars in a city.
MAX_AVERAGE = 200
SPEED_LIMIT = 60


def is_valid_reading(speed: ColumnOrName) -> Column:
    """Check that the reading is in (0, `MAX_READING`], excluding stationary vehicles and radar faults."""
    return (as_column(speed) > 0) & (as_column(speed) <= MAX_READING)


def null_if_faulty(speed: ColumnOrName) -> Column:
    """Replace readings outside [0, `MAX_READING`] with null. Zero (a stationary vehicle) is kept."""
    return when(as_column(speed).between(0, MAX_READING), as_column(speed))


def average_speed_kmh(metres: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the average speed in km/h, or null if the elapsed time is zero."""
    return try_divide(as_column(metres).cast("double"), seconds) * 3.6


def is_faster_than(
    metres: ColumnOrName, seconds: ColumnOrName, limit_kmh: float
) -> Column:
    """Check whether the average speed exceeds the limit.

    Cross-multiplying whole numbers avoids rounding errors that could flag a speed exactly at the limit.
    """
    return as_column(metres) * 3.6e6 > clock.to_micros(seconds) * float(limit_kmh)


def to_thousandths(speed: ColumnOrName) -> Column:
    """Convert a speed to whole thousandths of km/h, rounding half to even."""
    return rint(as_column(speed) * 1000)


def round_to_three_places(speed: ColumnOrName) -> Column:
    """Round to three decimal places using doubles. `round` and `bround` use decimals and differ near ties."""
    return to_thousandths(speed) / 1000


def to_kilometres(metres: ColumnOrName) -> Column:
    """Convert whole metres to kilometres as an exact decimal."""
    return (
        as_column(metres).cast("decimal(12,0)") * lit("0.001").cast("decimal(3,3)")
    ).cast("decimal(12,3)")
