"""Validation of raw licence plate reads. Plates are never trimmed or case-folded for matching."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import rtrim, translate

from roadpace.functions import ColumnOrName, as_column

# Sentinel value that a camera writes when it cannot read the plate.
PLACEHOLDER = "0000000"
PLATE_LENGTH = 7
# Three letters, a digit, a letter or digit, then two digits, e.g. ABC1234 or ABC1D23.
PLATE_PATTERN = r"\A[A-Z]{3}[0-9][A-Z0-9][0-9]{2}\z"


def is_present(plate: ColumnOrName) -> Column:
    """Check that the plate is not null, empty or all spaces. Tabs and other whitespace count as content."""
    return as_column(plate).isNotNull() & (rtrim(plate) != "")


def is_readable(plate: ColumnOrName) -> Column:
    """Check that the plate is present and not the placeholder, so it identifies a single vehicle."""
    return is_present(plate) & (as_column(plate) != PLACEHOLDER)


def is_well_formed(plate: ColumnOrName) -> Column:
    """Check that the plate matches the official format exactly."""
    return as_column(plate).rlike(PLATE_PATTERN)


def normalize_plate(plate: ColumnOrName) -> Column:
    """Remove spaces and hyphens and uppercase ASCII letters, leaving other characters unchanged."""
    return translate(plate, ascii_lowercase + " -", ascii_uppercase)
