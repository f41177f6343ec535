"""Tests for the core average speed transform against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from roadpace.plans.batches import (
    WHOLE_DAYS,
    Batching,
    missing_days,
    missing_half_days,
    is_on_days,
)
from roadpace.plans.extract import clean_passages, extract_passages
from roadpace.plans.speeds import (
    average_speed_aligned,
    average_speed_daily,
    measure_passages,
    select_speed_rows,
)
from roadpace.quality.losses import cleaning_funnel
from roadpace.sources.tables import read_parquet_tables
from tests.city import (
    A,
    B,
    C,
    D,
    at,
    make_distance_rows,
    make_passage,
    make_speed_row,
    write_tables,
)

PASSAGES = [
    # The first row uses the second row's elapsed time; a middle row uses the forward distance, the last the reverse.
    make_passage("P01", "08:00:00", A),
    make_passage("P01", "08:01:00", B),
    make_passage("P01", "08:05:00", C),
    # A single sighting, and two rows that deduplicate to one once the considered speed is dropped.
    make_passage("P02", "08:10:00", A),
    make_passage("P03", "08:20:00", A, considered=43),
    make_passage("P03", "08:20:00", A, considered=44),
    # A forward distance of zero does not fall back to the reverse distance.
    make_passage("P04", "08:58:00", B),
    make_passage("P04", "09:00:00", A),
    make_passage("P04", "09:10:00", A),
    make_passage("P04", "09:12:00", B),
    # The distance matrix lacks A to D, and a first row has no reverse distance to fall back to.
    make_passage("P05", "10:00:00", A),
    make_passage("P05", "10:02:00", D),
    # A speed reading above 400 is dropped but is still used to compute the adjacent row.
    make_passage("P06", "11:00:00", A, speed=401),
    make_passage("P06", "11:01:10", B, speed=400),
    # Elapsed time is truncated to whole seconds: 0.9 s becomes 0 and 59.2 s becomes 59.
    make_passage("P07", "12:00:00.5", A),
    make_passage("P07", "12:00:01.4", B),
    make_passage("P08", "13:00:00.9", A),
    make_passage("P08", "13:01:00.1", B),
    # Day boundaries: one leg crosses midnight and one ends in the day's last second.
    make_passage("P09", "23:59:00", A),
    make_passage("P09", "2023-06-02 00:01:00", B),
    make_passage("P10", "23:58:00", A),
    make_passage("P10", "23:59:59.5", B),
    # A null in a column that is not in the output, and an unknown lane.
    make_passage("P11", "14:00:00", A),
    make_passage("P11", "14:01:00", B, considered=None),
    make_passage("P12", "15:00:00", A),
    make_passage("P12", "15:01:00", None),
    # The distance matrix lacks both B to D and D to B.
    make_passage("P13", "16:00:00", A),
    make_passage("P13", "16:02:00", B),
    make_passage("P13", "16:05:00", D),
    # Empty, whitespace-only and null plates.
    make_passage("", "17:00:00", A),
    make_passage("", "17:01:00", B),
    make_passage("  ", "17:02:00", A),
    make_passage("  ", "17:03:00", B),
    make_passage(None, "17:04:00", A),
]

# Plate, time, contador, distancia, tempo, velocidade_media.
EXPECTED_SPEEDS = [
    ("P01", "08:00:00", 3, "1.000", 60, 60.0),
    ("P01", "08:01:00", 3, "3.000", 60, 180.0),
    ("P01", "08:05:00", 3, "3.300", 240, 49.5),
    ("P04", "08:58:00", 4, "1.200", 120, 36.0),
    ("P04", "09:10:00", 4, "1.000", 600, 6.0),
    ("P04", "09:12:00", 4, "1.200", 120, 36.0),
    ("P05", "10:02:00", 2, "2.500", 120, 75.0),
    ("P06", "11:01:10", 2, "1.200", 70, 61.714),
    ("P08", "13:00:00.9", 2, "1.000", 59, 61.017),
    ("P08", "13:01:00.1", 2, "1.200", 59, 73.22),
    ("P13", "16:00:00", 3, "1.000", 120, 30.0),
    ("P13", "16:02:00", 3, "1.200", 120, 36.0),
]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), passages=PASSAGES)


def get_speeds_for_plate(df, plate):
    return [
        row.velocidade_media
        for row in df.filter(col("placa_veiculo") == plate)
        .orderBy("data_hora")
        .collect()
    ]


def test_original_method_returns_expected_speeds(spark, worked_dir):
    columns = (
        "placa_veiculo",
        "data_hora",
        "contador",
        "distancia",
        "tempo",
        "velocidade_media",
        "hora_minuto",
    )
    rows = average_speed_daily(spark, worked_dir).select(*columns).collect()
    assert sorted(rows) == [
        (plate, at(t), n, Decimal(km), s, kmh, t[:5])
        for plate, t, n, km, s, kmh in EXPECTED_SPEEDS
    ]


def test_whole_day_batches_include_last_second(spark, worked_dir):
    tables = read_parquet_tables(spark, worked_dir)
    assert get_speeds_for_plate(
        select_speed_rows(measure_passages(tables["passages"], tables, WHOLE_DAYS)),
        "P10",
    ) == [30.252, 36.303]


def test_aligned_method_uses_distance_and_time_from_same_leg(spark, worked_dir):
    assert get_speeds_for_plate(average_speed_aligned(spark, worked_dir), "P01") == [
        60.0,
        45.0,
    ]


def test_funnel_accounts_for_every_row(spark, worked_dir):
    assert sorted(cleaning_funnel(spark, worked_dir).collect()) == [
        (date(2023, 6, 1), 33, 1, 5, 2, 1, 6, 2, 1, 1, 2, 12),
        (date(2023, 6, 2), 1, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0),
    ]


def test_cleaning_logs_dropped_row_count(spark, worked_dir, caplog):
    with caplog.at_level("INFO", "roadpace"):
        clean_passages(spark, worked_dir)
    assert "28 rows extracted, 26 left after dropping 2 incomplete ones" in caplog.text


def test_extract_passages_filters_by_day(spark, worked_dir):
    assert [
        row.placaveiculo
        for row in extract_passages(spark, worked_dir, date(2023, 6, 2)).collect()
    ] == ["P09"]


def test_speed_rounds_to_three_decimals_using_double_scaling(spark, tmp_path):
    passages = [make_passage("P", "08:00:00", A), make_passage("P", "08:02:40", B)]
    data_dir = write_tables(
        tmp_path, passages=passages, site_distances=make_distance_rows([(A, B, 1431)])
    )
    assert get_speeds_for_plate(average_speed_daily(spark, data_dir), "P") == [32.197]


def test_coordinates_are_joined_as_strings(spark, tmp_path):
    sites = [(A, 1, "-17,910", "-31,91"), (B, 1, "-17,92", "-31,92")]
    data_dir = write_tables(tmp_path, passages=PASSAGES[:2], sites=sites)
    assert average_speed_daily(spark, data_dir).isEmpty()


def test_single_row_marks_whole_day_as_loaded(spark, tmp_path):
    loaded_tables = {
        "load_history": [(at("03:00:00"),)],
        "loaded_speeds": [make_speed_row(1, "2023-02-10 03:00:00")],
    }
    data_dir = write_tables(tmp_path, **loaded_tables)
    assert missing_days(
        spark, data_dir, date(2023, 6, 1), date(2023, 6, 2)
    ).collect() == [
        (date(2023, 6, 2), at("2023-06-02 00:00:00"), at("2023-06-02 23:59:59"))
    ]
    windows = sorted(missing_half_days(spark, data_dir).collect())
    assert len(windows) == 54
    assert windows[-1] == (at("2023-02-28 12:00:00"), at("2023-03-01 00:00:00"))


@pytest.mark.parametrize("count", [0, 3, 100])
def test_filters_non_contiguous_days(spark, count):
    days = [date(2023, 1, 1) + timedelta(days=2 * i) for i in range(count)]
    timestamps_df = spark.range(300).selectExpr(
        "timestamp_ntz'2023-01-01 23:59:59.9' + make_dt_interval(int(id)) AS time"
    )
    assert (
        sorted(
            row.time.date()
            for row in timestamps_df.filter(is_on_days("time", days)).collect()
        )
        == days
    )


def test_batch_interval_must_divide_day_evenly():
    with pytest.raises(ValueError, match="5 hours"):
        Batching(hours=5)
