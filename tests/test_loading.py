"""Tests for write jobs across runs: reruns, interruptions, and daily partitions that must stay unchanged."""

from dataclasses import replace
from datetime import date
from fnmatch import fnmatch

import pytest

from roadpace.loading.archive import recover_rows, snapshot_import
from roadpace.loading.maintenance import (
    reload_days,
    remove_duplicates,
    open_id_mapping_table,
    repair_ids,
    sync_history,
    find_missing_timestamps,
)
from roadpace.plans.speeds import average_speed_daily
from roadpace.sources.partitioned import daily_table
from tests.awkward import MALFORMED_LINES, VALID_LINES
from tests.city import A, B, at, make_passage, make_speed_row

# Two vehicles drive from A to B on each of the first five days. On the sixth, one is seen only once.
PASSAGES = [
    *(
        make_passage(plate, at(f"2023-06-0{day} 08:00:00", seconds), site)
        for day in range(1, 6)
        for plate in ("P2", "P1")
        for site, seconds in ((A, 0), (B, 60.5))
    ),
    make_passage("P1", "2023-06-06 08:00:00", A),
]
LOADED_TABLES = {
    "loaded_speeds": [make_speed_row(41, "2023-06-02 23:00:00")],
    "load_history": [(at("2023-06-04 01:00:00"),)],
}


def get_partition_files(table, day_pattern="*"):
    return {
        file
        for file in table.read().inputFiles()
        if fnmatch(file, f"*/day={day_pattern}/*")
    }


def test_import_writes_valid_rows_and_quarantines_malformed_lines(
    spark, awkward_dir, tmp_path
):
    snapshot_import(spark, awkward_dir, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "rows")).count() == len(VALID_LINES)
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted(row.line_text for row in quarantined) == sorted(MALFORMED_LINES)


def test_finds_all_missing_copies_of_heavily_duplicated_timestamp(spark):
    def make_duplicates(count):
        return spark.range(count).selectExpr(
            "timestamp_ntz'2023-06-01 08:00:00' AS data_hora"
        )

    assert (
        find_missing_timestamps(make_duplicates(7), make_duplicates(25_000)).count()
        == 24_993
    )
