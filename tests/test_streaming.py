"""Streaming results must match the batch definitions under incremental input, out-of-order data and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadpace.catalog import STREAM_JOBS
from roadpace.sources import partitioned
from roadpace.sources.schemas import MissingColumnsError
from roadpace.sources.tables import read_parquet_tables
from roadpace.streaming.jobs import LateArrivalRoutingJob, read_stream
from roadpace.streaming.state import ChangeLog
from roadpace.streaming.vehicles import stream_last_seen_upsert
from tests.awkward import MALFORMED_LINES, VALID_LINES, make_edge_case_tables
from tests.city import A, B, C, add_parquet_file, at, make_passage, write_tables
from tests.compare import assert_matches_definition, assert_same_rows
from tests.faults import stopping_at_publish

# The table that each job writes last. A failure there leaves all its other tables ahead of the checkpoint.
FINAL_OUTPUT_BY_JOB = {
    "clean_passages": "clean",
    "average_speed": "speeds",
    "site_traffic": "windows",
    "section_speeding": "alerts",
    "vehicle_trips": "sightings",
    "last_seen_upsert": "last_seen",
    "snapshot_ingest": "manifest",
}
PASSAGE_JOBS = [name for name, job in STREAM_JOBS.items() if job.source == "passages"]


def run(spark, name, folder):
    """Run a new job instance from its persisted state only, processing each new file as one micro-batch."""
    data_dir = str(folder / "data")
    job = STREAM_JOBS[name](
        spark, str(folder / name), read_parquet_tables(spark, data_dir)
    )
    job.start(
        read_stream(spark, data_dir, job.source, files_per_batch=1)
    ).awaitTermination()
    return job


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """Return all jobs after three out-of-order micro-batches, with a failure injected while committing the second."""
    folder = tmp_path_factory.mktemp("streams")
    tables = make_edge_case_tables()
    streams = {name: tables.pop(name) for name in ("passages", "snapshot_lines")}
    # The first batch omits one whole day, so that the second has a new partition to commit in every table.
    streams["passages"].sort(key=lambda row: row[0] is not None and row[0].day == 10)
    write_tables(
        folder / "data",
        **tables,
        **{name: rows[: len(rows) // 3] for name, rows in streams.items()},
    )

    def run_all_jobs():
        with ThreadPoolExecutor(len(STREAM_JOBS)) as pool:
            return {name: pool.submit(run, spark, name, folder) for name in STREAM_JOBS}

    for first_run in run_all_jobs().values():
        first_run.result()
    for name, rows in streams.items():
        remaining_rows = rows[len(rows) // 3 :]
        add_parquet_file(folder / "data", name, remaining_rows[0::2])
        add_parquet_file(folder / "data", name, remaining_rows[1::2])
    with ExitStack() as faults:
        for name, table in FINAL_OUTPUT_BY_JOB.items():
            faults.enter_context(stopping_at_publish(1, f"{name}/{table}"))
        for failed_run in run_all_jobs().values():
            with pytest.raises(StreamingQueryException, match="Stopped"):
                failed_run.result()
    return {
        name: recovery_run.result() for name, recovery_run in run_all_jobs().items()
    }


def test_late_passages_are_routed_to_side_output_exactly_once(streamed):
    delays = [
        arrival_time - event_time
        for event_time, *_, arrival_time in make_edge_case_tables()["passages"]
        if event_time and arrival_time
    ]
    counts = {
        job.late.read().count()
        for job in streamed.values()
        if isinstance(job, LateArrivalRoutingJob)
    }
    assert counts == {sum(delay > timedelta(hours=72) for delay in delays)}


def test_each_snapshot_line_is_stored_or_quarantined_exactly_once(streamed):
    job = streamed["snapshot_ingest"]
    assert job.rows.read().count() == len(VALID_LINES)
    assert sorted(row.line_text for row in job.quarantine.read().collect()) == sorted(
        MALFORMED_LINES
    )


def test_alert_is_retracted_when_out_of_order_passage_splits_its_leg(spark, tmp_path):
    write_tables(
        tmp_path / "data",
        passages=[
            make_passage("P", "23:59:45", A),
            make_passage("P", "2023-06-02 00:00:15", B),
        ],
    )
    (alert,) = run(spark, "section_speeding", tmp_path).result().collect()
    assert alert.speed_kmh == pytest.approx(120)
    add_parquet_file(
        tmp_path / "data", "passages", [make_passage("P", "2023-06-02 00:00:05", C)]
    )
    assert run(spark, "section_speeding", tmp_path).result().isEmpty()


def test_single_batch_updates_existing_days_and_inserts_new_day(spark, tmp_path):
    # Synthetic data. The second batch redelivers the first, including the rows with nulls.
    rows_with_nulls = [
        make_passage(None, "08:00:10", A),
        make_passage("P", None, A),
        make_passage("P", "08:00:20", None),
    ]
    first_batch = [
        make_passage("P", "08:00:00", A),
        make_passage("P", "08:01:00", B),
        make_passage("P", "2023-06-02 08:00:00", A),
        *rows_with_nulls,
    ]
    third_day = [
        make_passage("P", "2023-06-03 08:00:00", A),
        make_passage("P", "2023-06-03 08:01:00", B),
    ]
    second_batch = [
        *first_batch,
        make_passage("P", "08:05:00", C),
        make_passage("P", "2023-06-02 08:01:00", B),
        *third_day,
        *third_day,
    ]
    data_dir = write_tables(tmp_path / "data", passages=first_batch)
    run(spark, "average_speed", tmp_path)
    add_parquet_file(data_dir, "passages", second_batch)
    job = run(spark, "average_speed", tmp_path)
    assert job.clean.read().count() == 7
    assert_matches_definition(job.result(), "stream_average_speed", data_dir)


def test_restart_computes_speeds_for_day_cleaned_before_failure(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        passages=[make_passage("P", "08:00:00", A), make_passage("P", "08:01:00", B)],
    )
    with stopping_at_publish(1, "speeds"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run(spark, "average_speed", tmp_path)
    assert_matches_definition(
        run(spark, "average_speed", tmp_path).result(), "stream_average_speed", data_dir
    )


def test_compaction_preserves_counts_of_corrected_day(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned, "MAX_PIECES", 1)
    passages = [
        make_passage("P", f"2023-06-0{day} 08:0{site}:00", site)
        for day in (1, 2)
        for site in (A, B)
    ]
    data_dir = write_tables(tmp_path / "data", passages=passages)
    run(spark, "average_speed", tmp_path)
    add_parquet_file(data_dir, "passages", [make_passage("P", "08:05:00", C)])
    job = run(spark, "average_speed", tmp_path)
    assert [len(versions) for versions in job.speeds.table.pieces().values()] == [1, 1]
    assert_matches_definition(job.result(), "stream_average_speed", data_dir)


def test_out_of_order_passage_merges_two_multi_day_trips(spark, tmp_path):
    half_hourly_passages = [
        make_passage("P", at("12:00:00", 1800 * i), A) for i in range(200)
    ]
    delayed_passage = half_hourly_passages.pop(119)
    write_tables(tmp_path / "data", passages=half_hourly_passages)
    assert run(spark, "vehicle_trips", tmp_path).result().count() == 2
    add_parquet_file(tmp_path / "data", "passages", [delayed_passage])
    assert run(spark, "vehicle_trips", tmp_path).result().collect() == [
        ("P", at("12:00:00"), at("12:00:00", 1800 * 199), A, A, 200)
    ]


@pytest.fixture(scope="module")
def busy_day(spark, tmp_path_factory):
    """Return the folder and each job's written row counts for a day of 12,000 passages, then for three more passages."""
    folder = tmp_path_factory.mktemp("busy")
    trips = [
        (f"P{number}" if number % 3 else "0000000", 10 * number)
        for number in range(6_000)
    ]
    passages = [
        make_passage(plate, at("01:00:00", start + 30 * site), site)
        for plate, start in trips
        for site in (A, B)
    ]
    write_tables(folder / "data", passages=passages)

    def run_and_count_written_rows(name):
        existing_files = set((folder / name).rglob("*.parquet"))
        run(spark, name, folder)
        return sum(
            pq.read_metadata(file).num_rows
            for file in set((folder / name).rglob("*.parquet")) - existing_files
        )

    with ThreadPoolExecutor(len(PASSAGE_JOBS)) as pool:
        initial_counts = list(pool.map(run_and_count_written_rows, PASSAGE_JOBS))
        add_parquet_file(
            folder / "data",
            "passages",
            [make_passage(plate, "01:03:02", C) for plate in ("P1", "0000000", "NEW")],
        )
        incremental_counts = list(pool.map(run_and_count_written_rows, PASSAGE_JOBS))
    return folder, dict(
        zip(
            PASSAGE_JOBS,
            zip(initial_counts, incremental_counts, strict=True),
            strict=True,
        )
    )


def test_change_log_retains_bounded_number_of_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned, "MAX_PIECES", 3)
    change_log = ChangeLog(spark, str(tmp_path), {"value": "bigint"})
    for value in range(14):
        change_log.exchange(
            change_log.read(),
            spark.sql(f"SELECT {value}L AS value, DATE'2023-06-01' AS day"),
        )
    assert [row.value for row in change_log.read().collect()] == [13]
    assert (
        len(list(tmp_path.glob("_versions/*")))
        <= partitioned.MAX_PIECES + partitioned.RETAINED_VERSIONS
    )


def test_single_file_flat_and_partitioned_layouts_give_same_result(
    spark, awkward_dir, tmp_path
):
    passages = pq.read_table(f"{awkward_dir}/passages.parquet")
    layouts = [tmp_path / name for name in ("file", "by_month", "by_lane")]
    for layout in layouts:
        shutil.copytree(f"{awkward_dir}/lanes.parquet", layout / "lanes.parquet")
    pq.write_table(passages, layouts[0] / "passages.parquet")
    with_month = passages.append_column(
        "month", [[i % 3 for i in range(len(passages))]]
    )
    pq.write_to_dataset(with_month, layouts[1] / "passages.parquet", ["month"])
    pq.write_to_dataset(passages, layouts[2] / "passages.parquet", ["faixa_id"])
    expected_df = stream_last_seen_upsert(spark, awkward_dir)
    assert not expected_df.isEmpty()
    for layout in layouts:
        assert_same_rows(stream_last_seen_upsert(spark, str(layout)), expected_df)


def test_read_stream_raises_on_missing_columns(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "passages.parquet"))
    with pytest.raises(MissingColumnsError, match="placaveiculo"):
        read_stream(spark, str(tmp_path), "passages")
