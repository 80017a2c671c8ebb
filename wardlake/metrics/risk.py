"""Facilities and states that combine low staffing with high readmission."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    struct,
    try_divide,
)

from wardlake.functions.facility import (
    HIGH_READMISSION,
    LOW_HOURS,
    is_harm,
    filter_valid_ccn,
    state_code,
)
from wardlake.metrics.facilities import deduplicate_facts
from wardlake.operators.ranking import with_ranks

DEFAULT_TOP_STATES = 9


def find_high_risk_facilities(
    providers: DataFrame,
    performance: DataFrame,
    low_hours: float = LOW_HOURS,
    high_rate: float = HIGH_READMISSION,
) -> DataFrame:
    """Return one row per facility with minimum hours below ``low_hours`` and maximum rate at or above ``high_rate``."""
    low_staffing = (
        filter_valid_ccn(providers)
        .groupBy("ccn")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("provider_name", "state", "nurse_hours")
            )
        )
        .filter(col("nurse_hours") < low_hours)
    )
    high_readmission = (
        filter_valid_ccn(performance)
        .filter(col("readmission_rate") >= high_rate)
        .groupBy("ccn")
        .agg(F.max("readmission_rate").alias("readmission_rate"))
    )
    return low_staffing.join(high_readmission, "ccn")


def rank_states_by_risk(
    providers: DataFrame,
    performance: DataFrame,
    top_n: int = DEFAULT_TOP_STATES,
    low_hours: float = LOW_HOURS,
    high_rate: float = HIGH_READMISSION,
) -> DataFrame:
    """Return the ``top_n`` states ranked by the share of their (hours, rate) pairs that are high-risk.

    Pairs are counted by multiplying per-facility counts from both tables, which avoids a row-level join.
    """
    hours_counts = (
        filter_valid_ccn(providers)
        .groupBy("ccn")
        .agg(
            count("nurse_hours").alias("n_hours"),
            count_if(col("nurse_hours") < low_hours).alias("n_low"),
        )
    )
    rate = col("readmission_rate")
    rate_counts = (
        filter_valid_ccn(performance)
        .filter(col("state").isNotNull())
        .groupBy("ccn", state_code())
        .agg(count(rate).alias("n_rates"), count_if(rate >= high_rate).alias("n_high"))
    )
    sort_order = [desc("risk_score"), desc("n_pairs"), asc("state")]
    return (
        rate_counts.join(hours_counts, "ccn")
        .groupBy("state")
        .agg(
            expr("sum(n_hours * n_rates) AS n_pairs"),
            expr("sum(n_low * n_high) AS n_high_risk"),
        )
        .filter("n_pairs > 0")
        .withColumn("risk_score", try_divide("n_high_risk", "n_pairs"))
        .orderBy(*sort_order)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("risk_rank"), "*")
    )


def rank_by_inspection_priority(
    facilities: DataFrame, citations: DataFrame
) -> DataFrame:
    """Rank ``facilities`` from 1 by harm citation count descending, then last citation date ascending, nulls first."""
    harm_counts = (
        deduplicate_facts(citations.filter(is_harm()))
        .groupBy("ccn")
        .agg(count("*").alias("n_harm"))
    )
    last_citation_dates = (
        filter_valid_ccn(citations)
        .groupBy("ccn")
        .agg(F.max("survey_date").alias("last_cited"))
    )
    citation_stats = (
        facilities.select("ccn")
        .join(harm_counts, "ccn", "left")
        .join(last_citation_dates, "ccn", "left")
        .fillna(0, "n_harm")
    )
    sort_key = struct((-col("n_harm")).alias("less_harm"), "last_cited", "ccn")
    ranked, _ = with_ranks(citation_stats, sort_key, "ccn", {"priority": []})
    return ranked
