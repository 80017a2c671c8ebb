"""Train/test splitting of facilities, and feature scaling fitted on the training set only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, right, when

from wardlake.functions.numbers import clamp
from wardlake.operators.quantiles import quantile_sketch

RANK_ERROR = 0.001

# Features are clamped this many interquartile ranges beyond their quartiles: wide enough to keep
# real extremes, and narrow enough that a misplaced decimal point doesn't distort a fit.
_OUTER_FENCE_MULTIPLIER = 3.0
_TEST_CCN_SUFFIXES = ("0", "1")


def split_name(label: str, unlabeled_split: str) -> Column:
    """Assign a deterministic split: ``test`` if the certification number ends in 0 or 1, otherwise ``train``.

    Rows with a null label are assigned to ``unlabeled_split``.
    """
    return (
        when(col(label).isNull(), unlabeled_split)
        .when(right("ccn", lit(1)).isin(*_TEST_CCN_SUFFIXES), "test")
        .otherwise("train")
    )


@dataclass(frozen=True)
class Scaler:
    """A robust scaler holding the training set's feature quartiles and label statistics."""

    features: Sequence[str]
    quartiles: Sequence[Sequence[float]]
    label_mean: float | None
    label_varies: bool

    @property
    def outputs(self) -> list[str]:
        """The names of the columns that ``transform`` adds."""
        return [f"scaled_{name}" for name in self.features]

    @property
    def spreads(self) -> list[float]:
        """The scaling divisor for each feature: its interquartile range (IQR), or 1 if the IQR is 0."""
        return [q3 - q1 or 1.0 for q1, _, q3 in self.quartiles]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a clamped, median-centred, IQR-scaled column per feature. Nulls are imputed as 0, the scaled median."""
        scaled_cols = []
        for name, (q1, median, q3), iqr in zip(
            self.features, self.quartiles, self.spreads, strict=True
        ):
            clamped = clamp(
                col(name),
                q1 - _OUTER_FENCE_MULTIPLIER * iqr,
                q3 + _OUTER_FENCE_MULTIPLIER * iqr,
            )
            scaled_cols.append(coalesce((clamped - median) / iqr, lit(0.0)))
        return df.withColumns(dict(zip(self.outputs, scaled_cols, strict=True)))

    def restore(self, feature: str, scaled_col: Column) -> Column:
        """Inverse-transform a scaled column to the original units of ``feature``."""
        index = self.features.index(feature)
        return scaled_col * self.spreads[index] + self.quartiles[index][1]


def fit_scaler(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Scaler:
    """Fit a ``Scaler`` in one scan of the training set. ``label_mean`` is None if the set is empty."""
    sketches = [
        quantile_sketch(name, (0.25, 0.5, 0.75), RANK_ERROR) for name in feature_cols
    ]
    label_mean, label_varies, *quartiles = train_df.agg(
        avg(label), F.min(label) < F.max(label), *sketches
    ).first()
    return Scaler(
        feature_cols,
        [values or (0.0, 0.0, 0.0) for values in quartiles],
        label_mean,
        bool(label_varies),
    )
