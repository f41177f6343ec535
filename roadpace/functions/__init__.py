"""Column expressions for timestamps, plates, coordinates and speeds. All of them run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. Columns pass through unchanged."""
    return col(value) if isinstance(value, str) else value


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [`low`, `high`]."""
    return greatest(least(value, lit(high)), lit(low))
