"""Evaluate a model's predictions on holdout data against a simple baseline."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from roadpace.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Predictions with the model and baseline scores. Both scores are None if no row has a ground truth value."""

    predictions: DataFrame
    model: float | None
    baseline: float | None


def mean_absolute_error(predicted: Column, truth: Column) -> Column:
    """Return the mean absolute error (MAE); lower is better."""
    return avg(F.abs(predicted - truth))


def accuracy(predicted: Column, truth: Column) -> Column:
    """Return the fraction of labelled rows predicted correctly. Null predictions count as incorrect."""
    return try_divide(count_if(predicted == truth), count(truth))


def evaluate(
    df: DataFrame,
    truth: str,
    predicted: str,
    metric: Callable[[Column, Column], Column],
) -> Evaluation:
    """Score the columns `predicted` and `baseline` against `truth`, and log the scores."""
    df = materialize(df)
    model_score, baseline_score = df.agg(
        *(metric(col(name), col(truth)) for name in (predicted, "baseline"))
    ).first()
    log.info(
        "%s of %s: model %s, baseline %s",
        metric.__name__,
        predicted,
        model_score,
        baseline_score,
    )
    return Evaluation(df.drop("baseline"), model_score, baseline_score)
