"""Fit models to the provider and performance tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.models import effects, peers, prediction
from wardlake.sources.datasets import read_dataset, read_datasets

_BOTH = ("provider_info", "facility_performance")


def readmission_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of readmission rate on nurse hours, turnover, rating and beds.

    Returns each term's coefficient and standard error, using the facilities that report all five variables.
    """
    return effects.fit_readmission_coefficients(*read_datasets(spark, data_dir, *_BOTH))


def staffing_increase_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's current readmission rate and the rate its regression projects with 15% more nurse hours.

    The regression measures association and does not establish a causal effect.
    """
    return effects.project_readmission_rates(*read_datasets(spark, data_dir, *_BOTH))


def robust_staffing_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress readmission rate on nurse hours per state, using Huber loss to downweight outliers.

    A state needs at least five pairs and two distinct nurse hours values to be fitted.
    """
    return effects.fit_robust_slopes(*read_datasets(spark, data_dir, *_BOTH))


def avoided_penalty_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's annual fines avoided with 15% more nurse hours, and the additional hours to fund."""
    return effects.estimate_avoided_penalties(
        *read_datasets(spark, data_dir, *_BOTH, "penalties")
    )


def predict_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every facility's readmission rate, for use where the actual rate is suppressed.

    Facilities whose ``ccn`` ends in 0 or 1 are excluded from training and form the holdout set for
    model evaluation.
    """
    return prediction.predicted_rates(*read_datasets(spark, data_dir, *_BOTH))


def classify_high_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each facility's probability of a readmission rate of 22% or more, as an early warning.

    Uses the same holdout set as ``predict_readmission``.
    """
    return prediction.readmission_risks(*read_datasets(spark, data_dir, *_BOTH))


def impute_hours_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every facility's nurse hours, imputing missing values from its state and other attributes."""
    return prediction.impute_nurse_hours(read_dataset(spark, data_dir, "provider_info"))


def facility_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into six peer groups by size, staffing, turnover and rating, for fair comparisons.

    A large ``distance`` indicates that a facility is an outlier within its own cluster.
    """
    return peers.assign_peer_groups(read_dataset(spark, data_dir, "provider_info"))
