"""Fit models on the training split and score every facility."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, greatest, lit

from wardlake.functions.facility import HIGH_READMISSION, state_code
from wardlake.functions.numbers import TOLERANCE, clamp
from wardlake.metrics.facilities import compute_facility_means
from wardlake.models.features import fit_scaler, split_name
from wardlake.operators.joins import salted_join
from wardlake.operators.regression import LinearFit, fit_least_squares
from wardlake.sources.scratch import ScratchSpace

# Exclude the performance score and payment multiplier to avoid target leakage: both are derived from the rate.
_PROVIDER_FEATURES = ("nurse_hours", "turnover_pct", "overall_rating")
_RATE_FEATURES = ("baseline_rate", *_PROVIDER_FEATURES)
_HOURS_FEATURES = (
    "turnover_pct",
    "overall_rating",
    "certified_beds",
    "residents_per_day",
    "hospital",
)

# Shrink each state's mean towards the national median, as if it had this many extra facilities at that median.
_STATE_PRIOR = 1


def predicted_rates(providers: DataFrame, performance: DataFrame) -> DataFrame:
    """Return each facility's ``actual_rate`` and a linear model's ``predicted_rate``, even where the rate is suppressed."""
    facilities = _materialize_facility_features(providers, performance)
    scaler = fit_scaler(
        _filter_train_split(facilities), _RATE_FEATURES, col("readmission_rate")
    )
    scaled_df = scaler.transform(facilities)
    fit = fit_least_squares(
        _filter_train_split(scaled_df), "readmission_rate", scaler.outputs
    )
    return scaled_df.select(
        "ccn",
        "split_name",
        col("readmission_rate").alias("actual_rate"),
        clamp(fit.predict(), 0.0, 1.0).alias("predicted_rate"),
    )


def readmission_risks(
    providers: DataFrame, performance: DataFrame, high_rate: float = HIGH_READMISSION
) -> DataFrame:
    """Return each facility's ``is_high`` rate flag and its probability, ``risk``, from a logistic regression.

    If the training set has only one class, every facility gets the training set's share of high rates.
    """
    is_high = col("readmission_rate") >= high_rate - TOLERANCE
    facilities = _materialize_facility_features(providers, performance).withColumn(
        "label", is_high.cast("double")
    )
    scaler = fit_scaler(_filter_train_split(facilities), _RATE_FEATURES, col("label"))
    scaled_df = scaler.transform(facilities)
    risk = (
        _fit_logistic_regression(_filter_train_split(scaled_df), scaler.outputs)
        if scaler.label_varies
        else lit(scaler.label_mean or 0.0)
    )
    return scaled_df.select(
        "ccn", "split_name", is_high.alias("is_high"), risk.alias("risk")
    )


def impute_nurse_hours(providers: DataFrame) -> DataFrame:
    """Impute missing nurse hours from other features, returning reported, predicted and filled hours per facility.

    The model is linear with a per-state intercept. Slopes are fitted on values demeaned by state,
    so that between-state differences are not attributed to the other features.
    """
    encoded_df = providers.withColumn("hospital", col("in_hospital").cast("double"))
    facilities = ScratchSpace(providers.sparkSession).keep(
        compute_facility_means(
            encoded_df,
            ["nurse_hours", *_HOURS_FEATURES],
            F.min(state_code()).alias("state"),
            pad=False,
        )
    )
    facilities = facilities.withColumn(
        "split_name", split_name("nurse_hours", "missing")
    )
    scaler = fit_scaler(
        _filter_train_split(facilities),
        ["nurse_hours", *_HOURS_FEATURES],
        col("nurse_hours"),
    )
    scaled_df, (label_col, *feature_cols) = scaler.transform(facilities), scaler.outputs

    state_mean_exprs = [
        (F.sum(name) / (count("*") + _STATE_PRIOR)).alias(f"state_{name}")
        for name in scaler.outputs
    ]
    state_means = _filter_train_split(scaled_df).groupBy("state").agg(*state_mean_exprs)
    demeaned_df = (
        salted_join(scaled_df, state_means, ["state"])
        .fillna(0.0, state_means.columns[1:])
        .withColumns(
            {name: col(name) - col(f"state_{name}") for name in scaler.outputs}
        )
    )
    predicted_hours = lit(None).cast("double")
    if scaler.label_mean is not None:
        scaled_prediction = (
            col(f"state_{label_col}")
            + fit_least_squares(
                _filter_train_split(demeaned_df), label_col, feature_cols
            ).predict()
        )
        predicted_hours = greatest(
            scaler.restore("nurse_hours", scaled_prediction), lit(0.0)
        )
    return demeaned_df.select(
        "ccn",
        "split_name",
        col("nurse_hours").alias("reported_hours"),
        predicted_hours.alias("predicted_hours"),
        coalesce("nurse_hours", predicted_hours).alias("filled_hours"),
    )


def _materialize_facility_features(
    providers: DataFrame, performance: DataFrame
) -> DataFrame:
    """Materialize features for facilities present in both tables, since fitting scans them several times."""
    rates = compute_facility_means(performance, ["baseline_rate", "readmission_rate"])
    facilities = ScratchSpace(providers.sparkSession).keep(
        compute_facility_means(providers, _PROVIDER_FEATURES).join(rates, "ccn")
    )
    return facilities.withColumn(
        "split_name", split_name("readmission_rate", "unlabeled")
    )


def _filter_train_split(facilities: DataFrame) -> DataFrame:
    return facilities.filter(col("split_name") == "train")


def _fit_logistic_regression(train_df: DataFrame, feature_cols: list[str]) -> Column:
    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-5).fit(
        features_df
    )
    log_odds = LinearFit(
        feature_cols, model.intercept, model.coefficients.toArray().tolist()
    ).predict()
    return 1 / (1 + exp(-log_odds))
