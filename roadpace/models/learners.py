"""Two estimators for high-cardinality categorical features. Both fit with aggregations and predict with joins.

Model tables are materialized, so Spark can broadcast the small ones and apply skew join handling to the large ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
)

from roadpace.functions import clamp
from roadpace.sources.scratch import materialize

# The feature columns that form the key of one model table.
FeatureGroup = Sequence[str]


@dataclass(frozen=True)
class AdditiveEffectsRegressor:
    """Predicts a numeric target as an offset plus one effect per feature group. Unseen levels have no effect."""

    guess: str
    effects: Sequence[tuple[FeatureGroup, DataFrame]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target_col: str,
        offset_col: str,
        feature_groups: Sequence[FeatureGroup],
        max_residual: float,
        shrinkage: float,
    ) -> Self:
        """Fit the feature groups sequentially, each to the residuals of the previous ones.

        Each effect is the mean of its residuals, clipped to +/- `max_residual` to limit outliers, and is shrunk
        towards zero as if there were `shrinkage` extra examples with zero residual. Put a feature group with a large
        table last to avoid joining it during fitting.
        """
        model = cls(offset_col, [])
        residual = clamp(
            col(target_col) - col("prediction"), -max_residual, max_residual
        )
        effect = (F.sum(residual) / (count("*") + shrinkage)).alias("_effect")
        for group in feature_groups:
            table = materialize(model.predict(train_df).groupBy(*group).agg(effect))
            model = cls(offset_col, [*model.effects, (group, table)])
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column."""
        df = df.withColumn("prediction", col(self.guess))
        for group, table in self.effects:
            adjusted = col("prediction") + coalesce("_effect", lit(0))
            df = (
                df.join(table, list(group), "left")
                .withColumn("prediction", adjusted)
                .drop("_effect")
            )
        return df


@dataclass(frozen=True)
class MajorityVoteClassifier:
    """Predicts an integer label as the most frequent label in the feature group with the highest confidence."""

    votes: Sequence[tuple[FeatureGroup, DataFrame]]
    commonest: int | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        feature_groups: Sequence[FeatureGroup],
        doubt: float,
    ) -> Self:
        """Count the labels in each feature group, breaking ties in favour of the smaller label.

        Confidence is the top label's share of the votes, smoothed by adding the pseudocount `doubt` to the total.
        """
        feature_cols = dict.fromkeys(name for group in feature_groups for name in group)
        counts = materialize(
            train_df.groupBy(*feature_cols, col(label_col).alias("label")).count()
        )

        def aggregate_votes(group: FeatureGroup) -> DataFrame:
            label_counts = counts.groupBy(*group, "label").agg(
                F.sum("count").alias("votes")
            )
            confidence = F.max("votes") / (F.sum("votes") + doubt)
            top_label = min_by("label", struct(-col("votes"), "label"))
            return label_counts.groupBy(*group).agg(
                confidence.alias("_confidence"), top_label.alias("_label")
            )

        return cls(
            [(group, materialize(aggregate_votes(group))) for group in feature_groups],
            aggregate_votes([]).first()["_label"],
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column, which is null only if the training set was empty."""
        candidate_cols = [f"_opinion_{i}" for i in range(len(self.votes))]
        for candidate_col, (group, table) in zip(
            candidate_cols, self.votes, strict=True
        ):
            candidates = table.select(
                *group, struct("_confidence", "_label").alias(candidate_col)
            )
            df = df.join(candidates, list(group), "left")
        best_label = array_max(array(*candidate_cols))["_label"]
        return df.withColumn(
            "prediction", coalesce(best_label, lit(self.commonest))
        ).drop(*candidate_cols)

    def winners(self, feature_group: FeatureGroup, output_col: str) -> DataFrame:
        """Return the most frequent label for each level of a fitted feature group as `output_col`."""
        table = next(
            table for fitted_group, table in self.votes if fitted_group == feature_group
        )
        return table.select(*feature_group, col("_label").alias(output_col))
