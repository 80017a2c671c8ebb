"""Build the dashboard tables: an overview with tiles, a correlation tab and a risk tab."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from wardlake.functions.columns import union_all
from wardlake.functions.facility import LOW_HOURS, mean_utilization
from wardlake.functions.numbers import round_half_away
from wardlake.metrics.occupancy import (
    compute_national_utilization,
    utilization_aggregates,
)
from wardlake.metrics.readmission import (
    compute_sorted_state_correlations,
    find_correlation_extremes,
    compute_state_correlations,
)
from wardlake.metrics.staffing import filter_at_risk_groups, risk_aggregates
from wardlake.operators.joins import null_safe_join
from wardlake.session import run_concurrently
from wardlake.sources.catalog import qualified_name
from wardlake.sources.loaded import PERFORMANCE_TABLE, PROVIDER_TABLE, conform_to_schema
from wardlake.sources.scratch import ScratchSpace
from wardlake.sources.store import Store

# Maps each panel to its measures and their source columns.
_MEASURES = {
    "overview": {
        "avg_residents": "avg_residents",
        "avg_beds": "avg_beds",
        "bed_utilization": "avg_bed_utilization_ratio",
    },
    "tiles": {
        "national_utilization_pct": "national_bed_utilization_pct",
        "states_covered": "states_covered",
    },
    "correlation": {"correlation": "correlation_staffing_readmission"},
    "risk": {"avg_nurse_hours": "avg_nurse_hours", "total_fines": "total_fines"},
}


def read_sources(
    spark: SparkSession,
    database: str,
    provider_table: str = PROVIDER_TABLE,
    performance_table: str = PERFORMANCE_TABLE,
) -> tuple[DataFrame, DataFrame]:
    """Read the provider and performance tables from ``database``, accepting published or short column names."""
    if not database:
        raise ValueError("the database is not set")
    return (
        conform_to_schema(
            spark.table(qualified_name(database, provider_table)), PROVIDER_TABLE
        ),
        conform_to_schema(
            spark.table(qualified_name(database, performance_table)), PERFORMANCE_TABLE
        ),
    )


def refresh_dashboard(
    spark: SparkSession,
    database: str,
    output_path: str,
    provider_table: str = PROVIDER_TABLE,
    performance_table: str = PERFORMANCE_TABLE,
) -> dict[str, DataFrame]:
    """Write one table per panel to ``output_path`` and return the saved tables.

    The panels are ``overview``, ``tiles``, ``correlation``, ``extremes`` and ``risk``. A failed query
    raises and leaves its panel's previous table in place, so a failure is never mistaken for "no risk".
    """
    store = Store(spark, output_path, prefix="")
    providers, performance = read_sources(
        spark, database, provider_table, performance_table
    )

    def refresh_provider_panels() -> dict[str, DataFrame]:
        # Three panels share one aggregation. The risk panel excludes fines from rows with null nurse hours.
        masked_providers = providers.withColumn(
            "fines_usd", when(col("nurse_hours").isNotNull(), col("fines_usd"))
        )
        agg_exprs = struct(*utilization_aggregates()).alias("overview"), struct(
            *risk_aggregates()
        ).alias("risk")
        with ScratchSpace(spark) as scratch:
            state_metrics = scratch.keep(
                masked_providers.groupBy("state").agg(*agg_exprs)
            )
            overview = state_metrics.select("state", "overview.*")
            risk = filter_at_risk_groups(state_metrics.select("state", "risk.*"))
            return store.replace_tables(
                {
                    "overview": overview,
                    "tiles": compute_national_utilization(overview),
                    "risk": risk,
                }
            )

    def refresh_correlation_panels() -> dict[str, DataFrame]:
        panels = store.replace_tables(
            {"correlation": compute_sorted_state_correlations(providers, performance)}
        )
        return panels | store.replace_tables(
            {"extremes": find_correlation_extremes(panels["correlation"])}
        )

    provider_panels, correlation_panels = run_concurrently(
        spark,
        lambda task: task(),
        [refresh_provider_panels, refresh_correlation_panels],
    )
    return provider_panels | correlation_panels


def unpivot_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the panels into ``measure``, ``state`` and ``measure_value``; ``state`` is null for tiles."""
    unpivoted = []
    for name, measures in _MEASURES.items():
        state_expr = (
            "state"
            if "state" in panels[name].columns
            else "CAST(NULL AS string) AS state"
        )
        measure_exprs = [
            f"CAST({source_col} AS double) AS {measure}"
            for measure, source_col in measures.items()
        ]
        unpivoted.append(
            panels[name]
            .selectExpr(state_expr, *measure_exprs)
            .unpivot("state", None, "measure", "measure_value")
        )
    return union_all(unpivoted).select("measure", "state", "measure_value")


def state_figures(
    providers: DataFrame, performance: DataFrame, hours_threshold: float = LOW_HOURS
) -> DataFrame:
    """Return the key metrics of each dashboard tab, with one row per state in the provider table."""
    state_metrics = providers.groupBy("state").agg(
        round_half_away(mean_utilization(), 3).alias("bed_utilization"),
        *risk_aggregates(hours_threshold),
    )
    correlations = compute_state_correlations(providers, performance).select(
        "state", col("correlation_staffing_readmission").alias("correlation")
    )
    return null_safe_join(state_metrics, correlations, ["state"], "left")
