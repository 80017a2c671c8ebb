"""Models relating staffing to readmissions and fines. These are associations, not causal effects."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, log, try_divide

from wardlake.functions.facility import STAFFING_INCREASE, filter_valid_ccn, state_code
from wardlake.metrics.facilities import deduplicate_facts, compute_facility_means
from wardlake.metrics.readmission import compute_staffing_moments
from wardlake.models.features import fit_scaler
from wardlake.operators.huber import fit_huber_regression
from wardlake.operators.pairs import build_weighted_pairs
from wardlake.operators.regression import fit_least_squares
from wardlake.session import create_local_dataframe
from wardlake.sources.scratch import ScratchSpace

READMISSION_FACTORS = (
    "nurse_hours",
    "turnover_pct",
    "overall_rating",
    "certified_beds",
)
_DAYS_PER_YEAR = 365.25


def fit_readmission_coefficients(
    providers: DataFrame, performance: DataFrame
) -> DataFrame:
    """Fit a multiple least-squares regression of facility readmission rate on ``READMISSION_FACTORS``.

    Returns one row per term. Estimates are null if there are too few facilities or the fit is not unique.
    """
    facilities = compute_facility_means(providers, READMISSION_FACTORS).join(
        compute_facility_means(performance, ["readmission_rate"]), "ccn"
    )
    fit = fit_least_squares(facilities, "readmission_rate", READMISSION_FACTORS)
    terms = ["intercept", *READMISSION_FACTORS]
    estimates = std_errors = [None] * len(terms)
    if fit.std_errors:
        estimates, std_errors = [fit.intercept, *fit.coefficients], fit.std_errors
    rows = [
        (*row, fit.n_rows) for row in zip(terms, estimates, std_errors, strict=True)
    ]
    return create_local_dataframe(
        providers.sparkSession,
        rows,
        "term string, coefficient double, std_error double, n bigint",
    )


def project_readmission_rates(
    providers: DataFrame,
    performance: DataFrame,
    staffing_increase: float = STAFFING_INCREASE,
) -> DataFrame:
    """Return each state's mean rate and its least-squares projection if hours rise by the fraction ``staffing_increase``."""
    return (
        compute_staffing_moments(
            providers, _filter_and_normalize_states(performance), ["state"], pad=True
        )
        .withColumn(
            "projected_rate",
            col("mean_y") + col("slope") * col("mean_x") * staffing_increase,
        )
        .selectExpr(
            "state",
            "n_pairs",
            "mean_y AS avg_rate",
            "projected_rate",
            "try_divide(projected_rate, mean_y) AS rate_ratio",
        )
    )


def fit_robust_slopes(
    providers: DataFrame,
    performance: DataFrame,
    delta: float = 0.02,
    min_pairs: int = 5,
) -> DataFrame:
    """Fit a Huber regression of readmission rate on nurse hours per state, over all row pairs sharing a ``ccn``."""
    hours = filter_valid_ccn(providers).selectExpr("ccn", "nurse_hours AS x")
    rates = filter_valid_ccn(_filter_and_normalize_states(performance)).selectExpr(
        "ccn", "state", "readmission_rate AS y"
    )
    points, grids = build_weighted_pairs(hours, rates, "ccn", "state")
    return fit_huber_regression(
        points, "state", delta, min_pairs, grids=grids
    ).withColumnRenamed("n", "n_pairs")


def estimate_avoided_penalties(
    providers: DataFrame,
    performance: DataFrame,
    penalties: DataFrame,
    staffing_increase: float = STAFFING_INCREASE,
) -> DataFrame:
    """Estimate annual savings and added hours per state if nurse hours rise by the fraction ``staffing_increase``.

    Only facilities reporting positive hours are included. ``yearly_fines`` is their deduplicated fines,
    annualized over the penalty date range (at least one year). ``fine_elasticity``, the percent change
    in fines per percent change in hours, comes from a national Poisson regression of fines on log hours.
    It determines ``avoided_fines``, which never exceeds ``yearly_fines``. Readmissions are penalized
    through the payment multiplier, so ``payment_gain_pct`` is its fitted increase, in percent of payments.
    ``avoided_per_added_hour`` is the wage cost per added hour that avoided fines would offset.
    """
    min_date, max_date = penalties.agg(
        F.min("penalty_date"), F.max("penalty_date")
    ).first()
    years = (
        max(((max_date - min_date).days + 1) / _DAYS_PER_YEAR, 1.0) if min_date else 1.0
    )
    yearly_fines = (
        deduplicate_facts(penalties)
        .groupBy("ccn")
        .agg((F.sum("fine_amount") / years).alias("fines"))
    )
    facilities = ScratchSpace(providers.sparkSession).keep(
        compute_facility_means(
            providers,
            ["nurse_hours", "residents_per_day"],
            F.min(state_code()).alias("state"),
        )
        .filter("nurse_hours > 0")
        .join(yearly_fines, "ccn", "left")
        .join(
            compute_facility_means(performance, ["incentive_multiplier"]), "ccn", "left"
        )
        .withColumns(
            {"fines": greatest("fines", lit(0.0)), "log_hours": log("nurse_hours")}
        )
    )
    elasticity, multiplier_slope = _fit_log_hours_slopes(facilities)
    avoided_fines = F.sum("fines") * (1 - (1 + staffing_increase) ** elasticity)
    added_hours = (
        F.sum(col("nurse_hours") * col("residents_per_day"))
        * staffing_increase
        * _DAYS_PER_YEAR
    )
    return facilities.groupBy("state").agg(
        count("*").alias("n_facilities"),
        F.sum("fines").alias("yearly_fines"),
        lit(elasticity).alias("fine_elasticity"),
        avoided_fines.alias("avoided_fines"),
        lit(100 * multiplier_slope * math.log1p(staffing_increase)).alias(
            "payment_gain_pct"
        ),
        added_hours.alias("added_nurse_hours"),
        try_divide(avoided_fines, added_hours).alias("avoided_per_added_hour"),
    )


def _fit_log_hours_slopes(facilities: DataFrame) -> tuple[float, float]:
    """Fit the slopes of log expected fines and the payment multiplier on log hours, clamped to the IQR fences."""
    scaler = fit_scaler(facilities, ["log_hours"], label=col("fines"))
    scaled_df, (iqr,) = scaler.transform(facilities), scaler.spreads
    multiplier_slope = (
        fit_least_squares(
            scaled_df, "incentive_multiplier", scaler.outputs
        ).coefficients[0]
        / iqr
    )
    if not scaler.label_varies:
        return 0.0, multiplier_slope
    features_df = VectorAssembler(
        inputCols=scaler.outputs, outputCol="features"
    ).transform(scaled_df)
    train_df = features_df.withColumn("label", col("fines") / scaler.label_mean)
    model = GeneralizedLinearRegression(family="poisson", regParam=1e-6, tol=1e-4).fit(
        train_df
    )
    return float(model.coefficients[0]) / iqr, multiplier_slope


def _filter_and_normalize_states(df: DataFrame) -> DataFrame:
    return df.filter(col("state").isNotNull()).withColumn("state", state_code())
