"""Readmission rates and their correlation with nurse staffing.

Certification numbers in the performance file often lack their leading zeros. By default, join keys
must match exactly, which excludes those facilities; ``pad=True`` zero-pads the keys before joining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, avg, col, count, count_if

from wardlake.functions.facility import HIGH_READMISSION, filter_valid_ccn
from wardlake.functions.numbers import round_half_away
from wardlake.operators.joins import salted_join
from wardlake.operators.moments import compute_pair_moments

_CORRELATION_COLUMN = "correlation_staffing_readmission"


def compute_rate_by_provider(performance: DataFrame) -> DataFrame:
    """Compute the mean readmission rate per provider name and state, sorted ascending. Null rates are dropped."""
    return (
        performance.filter(col("readmission_rate").isNotNull())
        .groupBy("provider_name", "state")
        .agg(round_half_away(avg("readmission_rate"), 2).alias("avg_readmission_rate"))
        .orderBy("avg_readmission_rate", "provider_name", "state")
    )


def compute_national_rate(
    performance: DataFrame, high_rate: float = HIGH_READMISSION
) -> DataFrame:
    """Return one row with the non-null rate count, the unweighted mean and the count at or above ``high_rate``."""
    rate = col("readmission_rate")
    return performance.agg(
        count(rate).alias("n"),
        avg(rate).alias("avg_rate"),
        count_if(rate >= high_rate).alias("n_high"),
    )


def build_staffing_pairs(
    providers: DataFrame, performance: DataFrame, pad: bool = False
) -> DataFrame:
    """Inner join non-null readmission rates to non-null nurse hours on ``ccn`` (many-to-many)."""
    rates = filter_valid_ccn(performance, pad).select(
        "ccn", "provider_name", "state", "readmission_rate"
    )
    hours = (
        filter_valid_ccn(providers, pad)
        .select("ccn", "nurse_hours")
        .filter(col("nurse_hours").isNotNull())
    )
    return salted_join(
        rates.filter(col("readmission_rate").isNotNull()), hours, ["ccn"], "inner"
    )


def compute_staffing_moments(
    providers: DataFrame,
    performance: DataFrame,
    group_cols: Sequence[str] = (),
    pad: bool = False,
) -> DataFrame:
    """Apply ``compute_pair_moments`` to hours (x) and rate (y) over the pairs ``build_staffing_pairs`` would return."""
    return compute_pair_moments(
        filter_valid_ccn(providers, pad),
        "nurse_hours",
        filter_valid_ccn(performance, pad),
        "readmission_rate",
        "ccn",
        group_cols,
    )


def compute_state_correlations(
    providers: DataFrame, performance: DataFrame, pad: bool = False
) -> DataFrame:
    """Compute the staffing-readmission correlation per state in the performance table. The result is unsorted."""
    moments = compute_staffing_moments(providers, performance, ["state"], pad)
    return moments.select(
        "state", round_half_away(col("correlation"), 4).alias(_CORRELATION_COLUMN)
    )


def compute_sorted_state_correlations(
    providers: DataFrame, performance: DataFrame, pad: bool = False
) -> DataFrame:
    """Return the output of ``compute_state_correlations`` sorted by correlation ascending, nulls last."""
    return compute_state_correlations(providers, performance, pad).orderBy(
        asc_nulls_last(_CORRELATION_COLUMN), "state"
    )


def compute_overall_correlation(
    providers: DataFrame, performance: DataFrame, pad: bool = False
) -> DataFrame:
    """Return one row with the number of (hours, rate) pairs and their correlation."""
    return compute_staffing_moments(providers, performance, pad=pad).select(
        col("n_pairs").alias("n"),
        round_half_away(col("correlation"), 4).alias("correlation"),
    )


def find_correlation_extremes(state_correlations: DataFrame) -> DataFrame:
    """Return the ``lowest`` and ``highest`` rows of ``compute_sorted_state_correlations``, breaking ties by state ascending."""
    valid_correlations = state_correlations.select(
        "state", col(_CORRELATION_COLUMN).alias("correlation")
    ).filter("correlation IS NOT NULL")
    extremes = valid_correlations.selectExpr(
        "min_by(struct(state, correlation), struct(correlation, state IS NULL, state)) AS lowest",
        "min_by(struct(state, correlation), struct(-correlation, state IS NULL, state)) AS highest",
    )
    return (
        extremes.unpivot([], None, "extreme", "found")
        .filter("found IS NOT NULL")
        .select("extreme", "found.*")
    )
