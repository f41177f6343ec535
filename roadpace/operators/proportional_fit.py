"""Iterative proportional fitting of a sparse matrix to row and column totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadpace.sources.scratch import materialize

_ITERATIONS_PER_PLAN = 5


def fit_to_totals(
    cells: DataFrame, value_col: str, target_cols: dict[str, str], iterations: int
) -> DataFrame:
    """Scale the positive values in `value_col` to sum to the target total along each axis in turn.

    `target_cols` maps each axis column to the column holding its target total. Each window spans one row or column
    of the matrix, which is already aggregated, so its size does not depend on the number of source records.
    """
    for iteration in range(iterations):
        if iteration % _ITERATIONS_PER_PLAN == 0:
            cells = materialize(cells)
        for axis_col, target_col in target_cols.items():
            cells = cells.withColumn(
                value_col,
                col(value_col)
                * col(target_col)
                / F.sum(value_col).over(Window.partitionBy(axis_col)),
            )
    return cells
