"""Data quality checks: referential integrity, conflicting rows, late-arriving data and the impact of cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    trunc,
    when,
)

from wardlake.functions.columns import union_with_label, quoted
from wardlake.functions.facility import (
    LATE_AFTER_DAYS,
    arrival_delay_days,
    filter_valid_ccn,
    padded_ccn,
)
from wardlake.operators.joins import null_safe_join, salted_join
from wardlake.operators.quantiles import compute_exact_quantiles
from wardlake.session import create_local_dataframe


def compute_key_coverage(
    providers: DataFrame, fact_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each fact table's rows by how their join key matches ``providers``, plus the rows a join would produce."""
    # At most seven raw values pad to the same key, which bounds the collected set.
    provider_keys = (
        filter_valid_ccn(providers.withColumn("spelling", col("ccn")))
        .groupBy(col("ccn").alias("facility"))
        .agg(
            count("*").alias("n_provider_rows"),
            collect_set("spelling").alias("spellings"),
        )
    )
    fact_keys = union_with_label(
        {name: table.select("ccn") for name, table in fact_tables.items()}, "table_name"
    )
    placeholder_rows = create_local_dataframe(
        providers.sparkSession,
        [(name, None, 0) for name in fact_tables],
        "table_name string, ccn string, count bigint",
    )
    match_type = (
        when(col("ccn").isNull(), "null_key")
        .when(col("spellings").isNull(), "orphan")
        .when(array_contains("spellings", col("ccn")), "exact")
        .otherwise("padded_only")
    )
    n_rows = col("count")
    return (
        fact_keys.groupBy("table_name", "ccn")
        .count()
        .unionByName(placeholder_rows)
        .join(provider_keys, padded_ccn() == col("facility"), "left")
        .groupBy("table_name")
        .agg(
            *(
                F.sum(when(match_type == kind, n_rows).otherwise(0)).alias(f"n_{kind}")
                for kind in ("null_key", "exact", "padded_only", "orphan")
            ),
            F.sum(n_rows * coalesce("n_provider_rows", lit(0))).alias("n_joined"),
        )
    )


def find_conflicting_keys(df: DataFrame, key: str = "ccn") -> DataFrame:
    """Find keys with multiple distinct rows and list the columns in which those rows differ."""

    def has_conflict(name: str) -> Column:
        return expr(
            f"count({name}) BETWEEN 1 AND count(*) - 1 OR min({name}) < max({name})"
        )

    differing_columns = [
        when(has_conflict(quoted(name)), name)
        for name in sorted(df.columns)
        if name != key
    ]
    return (
        df.filter(col(key).isNotNull())
        .groupBy(*map(quoted, df.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(key)
        .agg(
            F.sum("_copies").alias("n_rows"),
            count("*").alias("n_versions"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .filter("n_versions > 1")
    )


def find_identity_mismatches(providers: DataFrame, performance: DataFrame) -> DataFrame:
    """Find name and state pairs of known facilities that appear in ``performance`` but not in ``providers``."""
    identity_columns = ["ccn", "provider_name", "state"]
    listed, reported = (
        filter_valid_ccn(table).select(*identity_columns).distinct()
        for table in (providers, performance)
    )
    provider_lookup = listed.groupBy("ccn").agg(
        F.min("provider_name").alias("listed_name"),
        F.min("state").alias("listed_state"),
    )
    mismatches = null_safe_join(reported, listed, identity_columns, "left_anti")
    return salted_join(mismatches, provider_lookup, ["ccn"], "inner")


def summarize_delays_by_quarter(
    feed: DataFrame, event_date_column: str, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize arrival delays in days and count late rows for each quarter of ``event_date_column``.

    The exact median and 99th percentile indicate how long a period's metrics keep changing.
    """
    delays = feed.filter(col(event_date_column).isNotNull()).select(
        trunc(event_date_column, "quarter").alias("quarter_start"),
        arrival_delay_days(event_date_column).alias("days"),
    )
    delay_stats = delays.groupBy("quarter_start").agg(
        count_if(col("days") > late_after_days).alias("n_late"),
        F.max("days").alias("max_days"),
    )
    return delay_stats.join(
        compute_exact_quantiles(delays, ["days"], [0.5, 0.99], ["quarter_start"]),
        "quarter_start",
    ).selectExpr(
        "quarter_start",
        "n AS n_rows",
        "n_late",
        "quantiles[0] AS median_days",
        "quantiles[1] AS p99_days",
        "max_days",
    )


def compare_raw_and_cleaned(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Compare row counts, mean nurse hours and total fines of the raw and cleaned provider tables, per raw state."""

    def aggregate_by_state(providers: DataFrame, stage: str) -> DataFrame:
        return providers.groupBy("state").agg(
            count("*").alias(f"{stage}_rows"),
            avg("nurse_hours").alias(f"{stage}_avg_hours"),
            F.sum("fines_usd").alias(f"{stage}_fines"),
        )

    return null_safe_join(
        aggregate_by_state(raw, "raw"),
        aggregate_by_state(cleaned, "clean"),
        ["state"],
        "left",
    ).fillna(0, "clean_rows")
