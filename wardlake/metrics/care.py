"""Care quality and vaccination metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, explode, lit, when

from wardlake.functions.facility import HIGH_TURNOVER, filter_valid_ccn, state_code
from wardlake.functions.numbers import TOLERANCE, parse_percentage
from wardlake.metrics.facilities import compute_facility_means
from wardlake.operators.joins import null_safe_join, salted_join
from wardlake.operators.moments import correlation
from wardlake.operators.quantiles import compute_exact_quantiles


def summarize_scores_by_area(measures: DataFrame) -> DataFrame:
    """Compute the mean and exact median yearly score of each measure, per state and over all rows nationwide."""
    keys = ["area", "measure_code", "state"]
    scores = (
        _filter_scored_measures(measures)
        .withColumn("area", explode(lit(["state", "nation"])))
        .withColumn("state", when(col("area") == "state", state_code()))
    )
    means = scores.groupBy(*keys).agg(avg("year_score").alias("avg_score"))
    medians = compute_exact_quantiles(scores, ["year_score"], [0.5], keys)
    return null_safe_join(means, medians, keys).selectExpr(
        *keys, "n", "avg_score", "quantiles[0] AS median_score"
    )


def summarize_scores_by_turnover(
    providers: DataFrame, measures: DataFrame, turnover_threshold: float = HIGH_TURNOVER
) -> DataFrame:
    """Compute each measure's score-turnover correlation and its mean score for high-turnover and other facilities."""
    turnover = compute_facility_means(providers, ["turnover_pct"])
    is_high_turnover = col("turnover_pct") > turnover_threshold + TOLERANCE
    return (
        salted_join(
            filter_valid_ccn(_filter_scored_measures(measures)), turnover, ["ccn"]
        )
        .filter(col("turnover_pct").isNotNull())
        .groupBy("measure_code")
        .agg(
            count("*").alias("n_pairs"),
            correlation("turnover_pct", "year_score").alias("correlation"),
            avg(when(is_high_turnover, col("year_score"))).alias("avg_score_high"),
            avg(when(~is_high_turnover, col("year_score"))).alias("avg_score_other"),
        )
    )


def summarize_vaccination_by_state(vaccinations: DataFrame) -> DataFrame:
    """Compute the count and unweighted mean of the parseable resident and staff percentages per state."""
    resident_pct = parse_percentage(col("resident_pct"))
    staff_pct = parse_percentage(col("staff_pct"))
    return vaccinations.groupBy(state_code()).agg(
        count("*").alias("n_rows"),
        count(resident_pct).alias("n_resident"),
        avg(resident_pct).alias("avg_resident_pct"),
        count(staff_pct).alias("n_staff"),
        avg(staff_pct).alias("avg_staff_pct"),
    )


def _filter_scored_measures(measures: DataFrame) -> DataFrame:
    return measures.filter("measure_code IS NOT NULL AND year_score IS NOT NULL")
