"""Tests that expired plates are pseudonymized in both stores and nothing else changes. All secrets are dummy values."""

from datetime import date

import pandas as pd
import pytest

from roadpace.definitions import get_sql_definition
from roadpace.loading.retention import (
    LineArchive,
    pseudonymize_expired_plates,
    plate_retention,
)
from roadpace.sources.tables import read_table
from tests.compare import run_sql

CUTOFF_DATES = {"medium_dir": date(2023, 2, 1), "awkward_dir": date(2024, 1, 1)}


@pytest.mark.parametrize("data", CUTOFF_DATES)
def test_pseudonymizes_per_day_and_plate_and_preserves_other_data(spark, request, data):
    data_dir = request.getfixturevalue(data)
    cutoff = CUTOFF_DATES[data]
    after = (
        plate_retention(spark, data_dir, cutoff, "first secret").toArrow().to_pandas()
    )
    valid_lines = run_sql(
        f"FROM ({get_sql_definition('snapshot_import')}) WHERE status = 'ok'", data_dir
    )
    archive_df = valid_lines.to_pandas().assign(store="archive")
    target_df = (
        run_sql("FROM loaded_speeds", data_dir).to_pandas().assign(store="target")
    )
    before = pd.concat([target_df, archive_df])[after.columns]

    def group_by_day_and_plate(df):
        non_plate_values = (
            df.drop(columns="placa_veiculo")
            .fillna({"line_id": -1})
            .apply(tuple, axis=1)
        )
        return sorted(
            non_plate_values.groupby(
                [df.data_hora.dt.date.values, df.placa_veiculo.values]
            ).agg(sorted)
        )

    def is_expired(df):
        return (df.data_hora < pd.Timestamp(cutoff)) & (df.placa_veiculo != "0000000")

    assert group_by_day_and_plate(after) == group_by_day_and_plate(before)
    assert sorted(after[~is_expired(after)].placa_veiculo) == sorted(
        before[~is_expired(before)].placa_veiculo
    )
    pseudonymized_df = after[is_expired(after)]
    assert set(pseudonymized_df.store) == {"target", "archive"}
    assert not set(pseudonymized_df.placa_veiculo) & set(before.placa_veiculo)
    assert (
        pseudonymized_df.data_hora.dt.date.groupby(pseudonymized_df.placa_veiculo)
        .nunique()
        .max()
        == 1
    )


def test_pseudonyms_depend_on_secret(spark, awkward_dir):
    def collect_plates(secret):
        return {
            row.placa_veiculo
            for row in plate_retention(spark, awkward_dir, date.max, secret).collect()
        }

    assert not collect_plates("first secret") & collect_plates("second secret")
