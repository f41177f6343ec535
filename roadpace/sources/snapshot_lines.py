"""Strict line-by-line parsing of archived snapshots.

Spark's CSV reader accepts stray quotes, padded numbers and alternative date formats. In an archive those indicate
corruption, and a partially parsed line must not reach the target table.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    when,
)

from roadpace.sources import schemas
from roadpace.sources.snapshots import SEPARATOR

HEADER = SEPARATOR.join(schemas.TARGET)

# Possessive quantifiers prevent backtracking and stack overflows on very long lines.
_ANY_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^;"]*+'
# The accepted text format for each data type.
_TYPE_PATTERNS = {
    "int": r"-?[0-9]++",
    "bigint": r"-?[0-9]++",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "decimal(12,3)": r"-?[0-9]++(?:\.[0-9]{1,3})?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}


def read_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Recursively read the CSV files under `folders`, with one row per snapshot line."""
    return spark.read.text(
        folders, pathGlobFilter="*.csv", recursiveFileLookup=True
    ).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line_text"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `status` (blank, header, ok or bad) and, for ok lines, its 16 typed values."""
    text = col("line_text")
    fields = regexp_extract_all(
        concat(text, lit(SEPARATOR)), lit(f"({_ANY_FIELD_PATTERN}){SEPARATOR}"), 1
    )
    values = (
        _try_cast_field(get("_fields", index), dtype).alias(name)
        for index, (name, dtype) in enumerate(schemas.TARGET.items())
    )
    status = (
        when(text.isNull() | (text == ""), "blank")
        .when(text == HEADER, "header")
        .when(reduce(and_, (col(name).isNotNull() for name in schemas.TARGET)), "ok")
        .otherwise("bad")
    )
    return (
        lines.withColumn("_fields", when(text.rlike(_build_line_pattern()), fields))
        # The generator blocks predicate pushdown, so a filter on `status` does not split the line once per column.
        .select(*lines.columns, inline(array(struct(*values))))
        .withColumn("status", status)
        .withColumns(
            {name: when(col("status") == "ok", col(name)) for name in schemas.TARGET}
        )
        .select(*lines.columns, "status", *schemas.TARGET)
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows, with their line ID and source file."""
    return parsed.filter(col("status") == "ok").select(
        "line_id", "file_name", *schemas.TARGET
    )


def select_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their raw text."""
    return parsed.filter(col("status") == "bad").select(
        *schemas.TABLES["snapshot_lines"]
    )


def replace_field(line_column: str, field_name: str, value: Column) -> Column:
    """Replace one field of a valid line. The field must not be the first or last, and `value` must not need quoting."""
    field_index = list(schemas.TARGET).index(field_name)
    pattern = rf"(?s)\A((?:(?:{_ANY_FIELD_PATTERN}){SEPARATOR}){{{field_index}}})(?:{_ANY_FIELD_PATTERN})({SEPARATOR}.*)"
    return concat(
        regexp_extract(line_column, pattern, 1),
        value,
        regexp_extract(line_column, pattern, 2),
    )


def _build_line_pattern() -> str:
    type_patterns = (_TYPE_PATTERNS.get(dtype) for dtype in schemas.TARGET.values())
    field_patterns = (
        f'{pattern}|"{pattern}"' if pattern else _ANY_FIELD_PATTERN
        for pattern in type_patterns
    )
    return (
        r"\A"
        + SEPARATOR.join(f"(?:{field_pattern})" for field_pattern in field_patterns)
        + r"\z"
    )


def _try_cast_field(field: Column, dtype: str) -> Column:
    """Unquote and cast a well-formed field, returning null on overflow or an invalid date."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    value = when(field.startswith('"'), unquoted).otherwise(field).try_cast(dtype)
    return when(F.abs(value) < float("inf"), value) if dtype == "double" else value
