"""Inspection citations and fines, compared with facility-reported data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    sort_array,
    struct,
    upper,
    when,
)

from wardlake.functions.columns import quoted
from wardlake.functions.facility import (
    ADEQUATE_HOURS,
    is_harm,
    filter_valid_ccn,
    padded_ccn,
)
from wardlake.metrics.facilities import deduplicate_facts
from wardlake.metrics.history import get_latest_release_rows
from wardlake.operators.joins import salted_join, split_hot_keys
from wardlake.operators.quantiles import compute_exact_quantiles
from wardlake.sources.datasets import drop_arrival_time
from wardlake.sources.scratch import ScratchSpace

_FINE_TOLERANCE_USD = 0.005

_INSPECTION_KEYS = ("ccn", "survey_id")
# A facility with at most this many citations is not worth splitting across tasks.
_CITATION_SKEW_THRESHOLD = 5_000


def with_category(citations: DataFrame, tags: DataFrame) -> DataFrame:
    """Add the ``category`` of each citation's tag, or null if the tag is unknown. Supports streaming DataFrames."""
    return citations.join(tags.select("tag_code", "category"), "tag_code", "left")


def count_citations_by_staffing_level(
    citations: DataFrame,
    providers: DataFrame,
    tags: DataFrame,
    adequate_hours: float = ADEQUATE_HOURS,
) -> DataFrame:
    """Count distinct citations by tag category and facility staffing level (below, adequate or unknown)."""
    facility_counts = (
        with_category(drop_arrival_time(citations).distinct(), tags)
        .groupBy(padded_ccn().alias("ccn"), "category")
        .agg(count("*").alias("n_citations"), count_if(is_harm()).alias("n_harm"))
    )
    min_hours = (
        filter_valid_ccn(providers)
        .groupBy("ccn")
        .agg(F.min("nurse_hours").alias("hours"))
    )
    hours = col("hours")
    staffing_level = (
        when(hours < adequate_hours, "below")
        .when(hours >= adequate_hours, "adequate")
        .otherwise("unknown")
    )
    return (
        facility_counts.join(min_hours, "ccn", "left")
        .groupBy(staffing_level.alias("staffing"), "category")
        .agg(
            F.sum("n_citations").alias("n_citations"),
            F.sum("n_harm").alias("n_harm"),
            count("ccn").alias("n_facilities"),
        )
    )


def summarize_correction_times(citations: DataFrame) -> DataFrame:
    """Compute the count and exact quartiles of valid (non-negative) ``days_to_correct`` per uppercased severity."""
    corrected = citations.filter("days_to_correct >= 0").withColumn(
        "severity", upper("severity")
    )
    return compute_exact_quantiles(
        corrected, ["days_to_correct"], [0.25, 0.5, 0.75], ["severity"]
    ).selectExpr(
        "severity",
        "n",
        "quantiles[0] AS q1",
        "quantiles[1] AS median",
        "quantiles[2] AS q3",
    )


def with_published_staffing(citations: DataFrame, releases: DataFrame) -> DataFrame:
    """Add ``release_date`` and ``nurse_hours`` from the facility's latest release as of ``survey_date``.

    Each facility's releases are collected into a small array with one entry per release date. This turns
    the as-of join into a lookup, which can be salted for skewed facilities. Citations that predate
    the first release cannot match, so they skip the shuffle.
    """
    timelines = (
        get_latest_release_rows(
            releases.select("ccn", "release_date", "update_id", "nurse_hours")
        )
        .groupBy("ccn")
        .agg(
            sort_array(
                collect_list(struct("release_date", "nurse_hours")), asc=False
            ).alias("newest_first")
        )
    )
    as_of_release = get(
        F.filter(
            "newest_first",
            lambda release: release["release_date"] <= col("survey_date"),
        ),
        0,
    )
    may_match = col("survey_date") >= releases.agg(F.min("release_date")).first()[0]
    return (
        salted_join(
            citations.filter(may_match), timelines, ["ccn"], spread_by=["survey_date"]
        )
        .withColumn("published", as_of_release)
        .select(*citations.columns, "published.*")
        .unionByName(
            citations.filter(may_match.isNull() | ~may_match), allowMissingColumns=True
        )
    )


def build_inspection_history(
    citations: DataFrame, few_citations: int = _CITATION_SKEW_THRESHOLD
) -> DataFrame:
    """Return one row per inspection, compared with the facility's previous dated one (by date, then ``survey_id``).

    A facility's citations are normally shuffled once, to a single task that builds its full history. Skewed
    facilities are split across tasks instead, at the cost of one shuffle per step.
    """
    valid_citations = drop_arrival_time(citations).dropna(subset=_INSPECTION_KEYS)
    non_skewed, skewed = split_hot_keys(valid_citations, ["ccn"], few_citations)
    return (
        _with_previous_inspection(non_skewed)
        .unionByName(_with_previous_inspection_skewed(skewed))
        .selectExpr(
            *_INSPECTION_KEYS,
            "survey_date",
            "n_citations",
            "worst_severity",
            "previous.survey_id AS prev_survey_id",
            "datediff(survey_date, previous.survey_date) AS days_since_prev",
            "bigint(array_size(array_intersect(tags, previous.tags))) AS n_repeat_tags",
        )
    )


def reconcile_fines(providers: DataFrame, penalties: DataFrame) -> DataFrame:
    """Compare the maximum reported fine total with the sum of itemized fines for each facility in either table."""
    reported = (
        filter_valid_ccn(providers)
        .groupBy("ccn")
        .agg(F.max("fines_usd").alias("reported_usd"), lit(True).alias("known"))
    )
    itemized = (
        deduplicate_facts(penalties)
        .groupBy("ccn")
        .agg(F.sum("fine_amount").alias("itemized_usd"))
    )
    status = (
        when(col("known").isNull(), "no_provider")
        .when(col("reported_usd").isNull(), "not_reported")
        .when(
            F.abs(col("reported_usd") - col("itemized_usd")) < _FINE_TOLERANCE_USD,
            "match",
        )
        .otherwise("mismatch")
    )
    return (
        reported.join(itemized, "ccn", "full")
        .fillna(0.0, "itemized_usd")
        .select("ccn", "reported_usd", "itemized_usd", status.alias("status"))
    )


def _with_previous_inspection(citations: DataFrame) -> DataFrame:
    """Summarize each inspection and add the ``previous`` one. Input partitioned by ``ccn`` is not reshuffled."""
    citation_window = Window.partitionBy(*_INSPECTION_KEYS).orderBy(
        *map(quoted, citations.drop(*_INSPECTION_KEYS).columns)
    )
    unbounded_window = citation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    facility_window = Window.partitionBy("ccn").orderBy("survey_date", "survey_id")
    return (
        citations.select(
            *_INSPECTION_KEYS,
            *(
                agg_expr.over(unbounded_window).alias(name)
                for name, agg_expr in _inspection_aggregates().items()
            ),
            # Duplicates share a dense rank, so the rank of an inspection's last row is its distinct row count.
            dense_rank().over(citation_window).cast("bigint").alias("n_citations"),
            lead("survey_id").over(citation_window).isNull().alias("is_last"),
        )
        .filter("is_last")
        .drop("is_last")
        .withColumn(
            "previous", lag(_inspection_struct_if_dated()).over(facility_window)
        )
    )


def _with_previous_inspection_skewed(citations: DataFrame) -> DataFrame:
    """Summarize each inspection and add the ``previous`` one, handling skewed facilities and inspections.

    The previous inspection is the preceding one on the same day, falling back to the latest one on an earlier day.
    This limits each window partition to a facility's inspections on one day, or to one inspection per day.
    """
    agg_exprs = [
        agg_expr.alias(name) for name, agg_expr in _inspection_aggregates().items()
    ]
    inspections = ScratchSpace(citations.sparkSession).keep(
        citations.distinct()
        .groupBy(*_INSPECTION_KEYS)
        .agg(*agg_exprs, count("*").alias("n_citations"))
    )
    day_keys = ["ccn", "survey_date"]
    summary = _inspection_struct_if_dated()
    previous_by_day = (
        inspections.dropna(subset="survey_date")
        .groupBy(*day_keys)
        .agg(max_by(summary, "survey_id").alias("last"))
        .select(
            *day_keys,
            lag("last")
            .over(Window.partitionBy("ccn").orderBy("survey_date"))
            .alias("day_before"),
        )
    )
    previous_same_day = lag(summary).over(
        Window.partitionBy(*day_keys).orderBy("survey_id")
    )
    previous = coalesce(previous_same_day, "day_before").alias("previous")
    # Avoid a broadcast join: the daily lookup grows with the input, and the window shuffles the rows by day anyway.
    return inspections.join(previous_by_day.hint("merge"), day_keys, "left").select(
        *inspections.columns, previous
    )


def _inspection_aggregates() -> dict[str, Column]:
    """Return the per-inspection aggregate expressions that are unaffected by duplicate citations."""
    severity = when(col("severity").rlike(r"\A[B-Lb-l]\z"), upper("severity"))
    # The collected set is bounded by the number of tag codes, regardless of an inspection's citation count.
    return {
        "survey_date": F.min("survey_date"),
        "worst_severity": F.max(severity),
        "tags": collect_set("tag_code"),
    }


def _inspection_struct_if_dated() -> Column:
    return when(isnotnull("survey_date"), struct("survey_id", "survey_date", "tags"))
