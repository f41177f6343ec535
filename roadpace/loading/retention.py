"""Enforce a retention period on licence plates in the target and the snapshot line archive.

Expired plates are replaced with pseudonyms keyed by a secret and the day. Journeys remain traceable within a day and
the two stores stay consistent, but linking days or recovering a plate requires the secret. Each pseudonym ends with
a keyed checksum, so later runs can detect and skip it.
"""

import hashlib
import logging
import secrets
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    sha2,
    substring,
    to_date,
    unhex,
    when,
)

from roadpace.functions import clock, plates
from roadpace.sources import schemas
from roadpace.sources.partitioned import (
    PartitionedTable,
    cluster_by_partition,
    distinct_values,
)
from roadpace.sources.scratch import create_scratch_folder
from roadpace.sources.snapshot_lines import (
    select_valid_rows,
    parse_lines,
    replace_field,
)
from roadpace.sources.tables import read_table
from roadpace.sources.target import ParquetTarget, working_copy

log = logging.getLogger(__name__)

RETENTION_CUTOFF = date(2023, 2, 1)

_PLATE_COLUMN = "placa_veiculo"
_TAG_DIGITS, _CHECK_DIGITS = 32, 16
# HMAC-SHA-256 block size and inner/outer padding bytes, from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


class LineArchive:
    """Archive of snapshot lines, partitioned by day for valid lines and by status otherwise."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(
            spark, path, {**schemas.TABLES["snapshot_lines"], "shelf": "string"}
        )

    def add(self, lines: DataFrame) -> None:
        """Append rows of `line_id`, `file_name` and `line_text` unchanged."""
        partition_key = coalesce(to_date("data_hora").cast("string"), "status")
        self.table.append(
            cluster_by_partition(
                parse_lines(lines).withColumn("shelf", partition_key), "shelf"
            )
        )


def pseudonymize_expired_plates(
    target: ParquetTarget, archive: LineArchive, cut_off: date, secret: str
) -> list[str]:
    """Pseudonymize plates dated before `cut_off` and delete malformed lines, whose dates are unknown.

    Placeholder plates are preserved. Only partitions that still contain raw plates are rewritten, and old versions
    written through these table instances are deleted immediately. Returns the obsolete folders from earlier runs,
    which the caller must delete to complete the purge.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    pseudonymizer = _Pseudonymizer(target.table.spark, secret)
    is_expired = (
        (col("data_hora") < clock.timestamp_literal(cut_off))
        & (col(_PLATE_COLUMN) != plates.PLACEHOLDER)
        & ~pseudonymizer.is_one()
    )

    old_rows = target.table.read([day for day in target.days() if day < cut_off])
    rows = target.table.read(distinct_values(old_rows.filter(is_expired)))
    target.table.replace(
        rows.withColumn(
            _PLATE_COLUMN,
            when(is_expired, pseudonymizer.of_plate()).otherwise(col(_PLATE_COLUMN)),
        )
    )

    old_lines = archive.table.read(
        [
            partition
            for partition in archive.table.partitions()
            if partition < cut_off.isoformat()
        ]
    )
    lines = parse_lines(
        archive.table.read(
            distinct_values(parse_lines(old_lines).filter(is_expired), "shelf")
        )
    )
    updated_text = when(
        is_expired, replace_field("line_text", _PLATE_COLUMN, pseudonymizer.of_plate())
    ).otherwise(col("line_text"))
    archive.table.replace(lines.withColumn("line_text", updated_text), ["bad"])

    obsolete_folders = []
    for table in (target.table, archive.table):
        table.sweep(kept_versions=1)
        obsolete_folders += table.obsolete()
    if obsolete_folders:
        log.warning(
            "%d replaced folders of earlier runs may still hold expired plates",
            len(obsolete_folders),
        )
    return obsolete_folders


class _Pseudonymizer:
    """Builds HMAC pseudonyms. The key is a scalar subquery, not a literal, to keep it out of plans and event logs."""

    def __init__(self, spark: SparkSession, secret: str) -> None:
        key = hashlib.sha256(secret.encode()).digest().ljust(_BLOCK_BYTES, b"\0")
        pads = [bytes(byte ^ pad for byte in key) for pad in (_INNER_PAD, _OUTER_PAD)]
        self._pads = spark.createDataFrame(pa.table({"pads": [pads]})).scalar()

    def of_plate(self) -> Column:
        """Return the pseudonym for a row's plate and day."""
        tag = self._keyed_hash(
            concat(to_date("data_hora").cast("string"), lit(" "), _PLATE_COLUMN),
            _TAG_DIGITS,
        )
        return concat(tag, self._keyed_hash(tag, _CHECK_DIGITS))

    def is_one(self) -> Column:
        """Check whether a row's plate is already pseudonymized with this secret."""
        tag = substring(_PLATE_COLUMN, 1, _TAG_DIGITS)
        has_expected_length = length(_PLATE_COLUMN) == _TAG_DIGITS + _CHECK_DIGITS
        return has_expected_length & (
            col(_PLATE_COLUMN) == concat(tag, self._keyed_hash(tag, _CHECK_DIGITS))
        )

    def _keyed_hash(self, message: Column, num_digits: int) -> Column:
        inner_hash = unhex(sha2(concat(self._pads[0], message.cast("binary")), 256))
        return substring(sha2(concat(self._pads[1], inner_hash), 256), 1, num_digits)


def plate_retention(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = RETENTION_CUTOFF,
    secret: str | None = None,
) -> DataFrame:
    """Dry-run pseudonymizing expired plates on copies of the target and archive, and return the rows of both.

    If `secret` is omitted, a random one is generated and discarded after use.
    """
    target = working_copy(spark, data_dir)
    archive = LineArchive(spark, create_scratch_folder(spark, "archive"))
    archive.add(read_table(spark, data_dir, "snapshot_lines"))
    pseudonymize_expired_plates(
        target, archive, cut_off, secrets.token_hex() if secret is None else secret
    )
    target_rows = target.read().select(
        lit("target").alias("store"), lit(None).cast("long").alias("line_id"), "*"
    )
    return target_rows.union(
        select_valid_rows(parse_lines(archive.table.read())).select(
            lit("archive"), "line_id", *schemas.TARGET
        )
    )
