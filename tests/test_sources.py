"""Tests for schema enforcement, atomic partition writes, snapshot parsing and the shared folder."""

from datetime import date
from itertools import groupby
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, expr, lit, md5

from roadpace.sources import schemas
from roadpace.sources.folders import ManagedFolder
from roadpace.sources.partitioned import MAX_PIECES, PartitionedTable
from roadpace.sources.scratch import materialized, get_shared_folder
from roadpace.sources.snapshot_lines import HEADER, parse_lines
from roadpace.sources.tables import read_table
from tests.awkward import MALFORMED_LINES, VALID_LINES
from tests.city import at
from tests.faults import Stopped, stopping_at_publish


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), {"value": "string", "part": "bigint"}
    )
    table.append(rows(spark, "old", 1, 2, 3))
    return table


def rows(spark, value, *partitions):
    return spark.range(2).select(
        lit(value).alias("value"), explode(lit(list(partitions))).alias("part")
    )


def read_distinct_rows(table):
    return sorted(table.read().select("part", "value").distinct().collect())


def test_columns_are_matched_case_insensitively_and_cast(spark, tmp_path):
    source_df = spark.sql(
        "SELECT 1 AS Id, 2 AS Regiao_id, -17.91D AS Latitude, -31.5D AS Longitude, 'x' AS other"
    )
    source_df.write.parquet(str(tmp_path / "sites.parquet"))
    assert read_table(spark, str(tmp_path), "sites").first().asDict() == {
        "id": 1,
        "regiao_id": 2,
        "latitude": "-17.91",
        "longitude": "-31.5",
    }


def test_timestamp_strings_are_parsed_or_raise(spark):
    def parse_timestamp(text):
        source_df = spark.range(1).select(lit(text).alias("data_hora"))
        return (
            schemas.conform_to_schema(
                source_df, schemas.TABLES["load_history"], "history"
            )
            .first()
            .data_hora
        )

    assert parse_timestamp("2023-06-01 08:00:00.5") == at("08:00:00.5")
    with pytest.raises(PySparkException):
        parse_timestamp("yesterday noon")


def test_read_table_raises_on_missing_columns(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "lanes.parquet"))
    with pytest.raises(schemas.MissingColumnsError, match="local_id, bairro"):
        read_table(spark, str(tmp_path), "lanes")


def test_interrupted_append_commits_no_rows(spark, table):
    with stopping_at_publish(1), pytest.raises(Stopped):
        table.append(rows(spark, "new", 3, 9))
    assert read_distinct_rows(table) == [(1, "old"), (2, "old"), (3, "old")]
    assert len(table.obsolete()) == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = rows(spark, "new", 1, 2).withColumn(
        "value", expr("if(part = 2, raise_error('lost'), value)")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert read_distinct_rows(table) == [(1, "old"), (2, "old"), (3, "old")]


def test_overwrite_is_atomic_and_reads_have_no_side_effects(
    spark, table, tmp_path, monkeypatch
):
    snapshots = []

    def wrap_with_reads(operation):
        def record_snapshot():
            files = set(tmp_path.rglob("*"))
            snapshots.append(
                read_distinct_rows(
                    PartitionedTable(spark, str(tmp_path / "table"), table.schema)
                )
            )
            assert set(tmp_path.rglob("*")) == files

        return lambda *args: (record_snapshot(), operation(*args), record_snapshot())

    for name in ("create", "write_text", "move_to", "remove_entry", "remove"):
        monkeypatch.setattr(
            ManagedFolder, name, wrap_with_reads(getattr(ManagedFolder, name))
        )
    table.replace(rows(spark, "new", 1, 2))
    table.sweep(kept_versions=1)
    states = [state for state, _ in groupby(snapshots)]
    assert states == [
        [(1, "old"), (2, "old"), (3, "old")],
        [(1, "new"), (2, "new"), (3, "old")],
    ]


def test_read_started_before_overwrite_returns_old_rows(spark, table):
    snapshot_df = table.read([1])
    table.replace(rows(spark, "new", 1))
    assert {row.value for row in snapshot_df.collect()} == {"old"}


def test_overwrite_can_empty_a_partition(spark, table):
    table.replace(rows(spark, "new", 1, 4), partitions=[1, 2])
    assert read_distinct_rows(table) == [(1, "new"), (3, "old"), (4, "new")]
    assert table.read().count() == 6


def test_run_deletes_own_obsolete_files_and_only_lists_those_of_earlier_runs(
    spark, table, tmp_path
):
    reopened_table = PartitionedTable(spark, str(tmp_path / "table"), table.schema)
    for i in range(6):
        reopened_table.replace(rows(spark, f"new {i}", 1))
    versions = sorted(
        path.parent.name for path in tmp_path.glob("table/_versions/*/part=1")
    )
    assert versions == ["version=1", "version=5", "version=6", "version=7"]
    reopened_table.sweep(kept_versions=1)
    assert reopened_table.obsolete() == [f"{tmp_path}/table/_versions/version=1/part=1"]


def test_compaction_merges_small_files_and_skips_large_ones(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), {"value": "string", "part": "bigint"}
    )
    table.append(
        spark.range(50_000).select(
            md5(col("id").cast("string")).alias("value"), lit(1).alias("part")
        )
    )
    for i in range(MAX_PIECES):
        table.append(rows(spark, f"small {i}", 1))
        table.compact()
    assert table.pieces() == {1: [1, MAX_PIECES + 2]}
    assert table.read().count() == 50_000 + 2 * MAX_PIECES


def test_parse_lines_assigns_status_to_each_line(spark):
    expected = [(None, "blank"), ("", "blank"), (HEADER, "header")]
    expected += [
        *((line, "ok") for line in VALID_LINES),
        *((line, "bad") for line in MALFORMED_LINES),
    ]
    parsed_rows = parse_lines(
        spark.createDataFrame(expected, "line_text string, expected string")
    ).collect()
    assert [row.line_text for row in parsed_rows if row.status != row.expected] == []
    assert {"", 'a;"b"', " padded\\ "} <= {row.placa_veiculo for row in parsed_rows}
    assert date(2024, 2, 29) in {
        row.data_hora.date() for row in parsed_rows if row.data_hora
    }


def test_intermediate_table_is_removed_after_use(spark):
    with materialized(spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
        folder = materialized_df.inputFiles()[0].split("/")[-3]
        assert folder in get_shared_folder(spark).names()
    assert folder not in get_shared_folder(spark).names()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
