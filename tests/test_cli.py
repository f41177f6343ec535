"""Tests for the CLI, run against the test Spark session."""

import pytest

from roadpace.catalog import QUERIES, STREAM_JOBS
from roadpace.cli import main
from roadpace.sources.tables import read_parquet_tables
from tests.city import A, B, at, make_passage, make_speed_row, write_tables


@pytest.fixture
def run(spark, tmp_path):
    passages = [make_passage("P", "08:00:00", A), make_passage("P", "08:01:00", B)]
    write_tables(
        tmp_path / "data",
        passages=passages,
        loaded_speeds=[make_speed_row(7, "2023-05-31 08:00:00")] * 2,
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [
        line.partition("(")[0] for line in capsys.readouterr().out.splitlines()[::2]
    ] == list(QUERIES)


def test_query_accepts_typed_parameters(spark, run, tmp_path):
    run(
        "query missing_days --data ~/data --output ~/out --set first_day=2023-05-30 last_day=2023-06-01"
    )
    assert sorted(
        row.load_day.day for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ) == [1, 30]
    with pytest.raises(SystemExit, match="no parameter 'colour'"):
        run("query missing_days --data ~/data --set colour=red")


def test_expire_plates_reports_obsolete_partitions(run, tmp_path, capsys):
    # Dummy secret, for testing only.
    (tmp_path / "secret").write_text("correct horse")
    run("adopt --data ~/data --target ~/target")
    run("archive-lines --data ~/data --archive ~/archive")
    run(
        "expire-plates --target ~/target --archive ~/archive --before 2023-06-01 --secret-file ~/secret"
    )
    run("obsolete ~/target")
    assert (
        capsys.readouterr().out.splitlines()
        == [f"{tmp_path}/target/_versions/version=1/day=2023-05-31"] * 2
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            "--target ~/data/loaded_speeds.parquet --last-day 2023-06-02",
            "not a table partitioned by day",
        ),
        ("--target ~/target --last-day 2023-05-01", "before it starts"),
    ],
)
def test_load_rejects_invalid_arguments(run, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(
            f"load --data ~/data --snapshots ~/snapshots --first-day 2023-06-01 {arguments}"
        )


def test_stream_stops_after_processing_available_data(spark, run, tmp_path):
    run("stream average_speed --data ~/data --folder ~/live")
    job = STREAM_JOBS["average_speed"](
        spark,
        str(tmp_path / "live"),
        read_parquet_tables(spark, str(tmp_path / "data")),
    )
    assert job.result().count() == 2
