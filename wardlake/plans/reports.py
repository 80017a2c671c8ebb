"""Publish the standard SQL metrics and the dashboard from catalog tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardlake.functions.names import with_published_names
from wardlake.operators.merge import union_aligned
from wardlake.plans.workspace import Workspace
from wardlake.reporting import weekly
from wardlake.reporting.dashboard import (
    unpivot_panels,
    read_sources,
    refresh_dashboard,
    state_figures,
)
from wardlake.reporting.sql_script import metrics_script, run_query, run_script
from wardlake.session import child_session, create_local_dataframe
from wardlake.sources.catalog import crawl_store, private_database, register_table
from wardlake.sources.datasets import SCHEMAS, dataset_path, read_dataset, read_datasets
from wardlake.sources.filesystem import FileSystem, escape_glob, join_path
from wardlake.sources.loaded import (
    PERFORMANCE_TABLE,
    PROVIDER_TABLE,
    get_expected_schema,
)
from wardlake.sources.scratch import new_run_folder
from wardlake.sources.store import Store, StoredTable

_DATASETS = {PROVIDER_TABLE: "provider_info", PERFORMANCE_TABLE: "facility_performance"}

_OVERCROWDING = """
    -- name: overcrowding
    SELECT state, count(*) AS n_overcrowded, sum(lacking) AS beds_short
    FROM (
        SELECT min("state") AS state, max("average number of residents per day" - "number of certified beds") AS lacking
        FROM provider_parquet
        WHERE "number of certified beds" > 0 AND "average number of residents per day" > "number of certified beds"
          AND "cms certification number (ccn)" IS NOT NULL
        GROUP BY "cms certification number (ccn)"
    )
    GROUP BY state
"""

_FINES_RANKING = """
    SELECT state, provider_type, max_fines,
           CAST(rank() OVER (ORDER BY max_fines) AS BIGINT) AS rank_unstated,
           CAST(rank() OVER (ORDER BY max_fines ASC) AS BIGINT) AS rank_ascending,
           CAST(rank() OVER (ORDER BY max_fines DESC) AS BIGINT) AS rank_descending,
           round(r + sign(r) * 1e-9, 4) AS correlation
    FROM (
        SELECT "state" AS state, "provider type" AS provider_type, max("total amount of fines in dollars") AS max_fines,
               CORR("reported total nurse staffing hours per resident per day",
                    round(abs("number of certified beds" - "average number of residents per day"))) AS r
        FROM provider_parquet
        GROUP BY 1, 2
    )
    ORDER BY correlation
"""


def metrics_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard metrics script, save each result, and return their union in long format."""
    results = _run_on_named_tables(spark, data_dir, metrics_script())
    labelled = [
        result.withColumn("metric", lit(name)) for name, result in results.items()
    ]
    return union_aligned(*labelled).select(
        "metric", "provider_name", "state", "provider_type", "metric_value"
    )


def overcrowding_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facilities with more residents than beds and sum their bed shortfall per state, using SQL.

    Each facility is counted once, using the maximum shortfall and minimum state value of its overcrowded rows.
    """
    return _run_on_named_tables(spark, data_dir, _OVERCROWDING)["overcrowding"]


def run_user_sql(
    spark: SparkSession, data_dir: str, statement: str = _FINES_RANKING
) -> DataFrame:
    """Run an ad hoc query against the provider table, using its published column names, and save the result.

    The default query ranks (state, provider type) groups by maximum fines and correlates staffing with the
    absolute difference between beds and residents.
    """
    store = Store(spark, new_run_folder(spark, "sql"))
    store.table(PROVIDER_TABLE).replace(
        with_published_names(read_dataset(spark, data_dir, "provider_info"))
    )
    with private_database(spark) as database:
        crawl_store(store, database)
        return run_query(spark, statement, database, join_path(store.root, "result"))


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly point-in-time reports of staffing, new citations and new fines per state.

    Late-arriving rows count from their arrival week, so a published week never changes.
    """
    output_path = join_path(new_run_folder(spark, "weekly"), "reports")
    sources = read_datasets(
        spark, data_dir, "provider_releases", "penalties", "health_citations"
    )
    weekly.write_weekly_reports(weekly.compute_weekly_metrics(*sources), output_path)
    return weekly.read_weekly_reports(spark, output_path)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all dashboard panels from the parsed datasets and return their metrics in long format."""
    root = FileSystem(spark, data_dir).qualify(data_dir)
    with private_database(spark) as database:
        for table, dataset in _DATASETS.items():
            location = escape_glob(dataset_path(root, dataset))
            register_table(
                spark, database, table, location, StructType.fromDDL(SCHEMAS[dataset])
            )
        return unpivot_panels(
            refresh_dashboard(spark, database, new_run_folder(spark, "dashboard"))
        )


def landing_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: land, clean, merge and register the CSV files, then publish state metrics."""
    workspace = Workspace(spark, data_dir, *_DATASETS)
    row_counts = workspace.fetch().load().rows_stored
    missing_tables = [name for name in _DATASETS if name not in row_counts]
    workspace.store.replace_tables(
        {
            name: create_local_dataframe(spark, [], get_expected_schema(name))
            for name in missing_tables
        }
    )
    output_table = StoredTable(
        spark, join_path(workspace.folder, "output", "state_figures")
    )
    with private_database(spark) as database:
        crawl_store(workspace.store, database)
        output_table.replace(state_figures(*read_sources(spark, database)))
    return output_table.read()


def _run_on_named_tables(
    spark: SparkSession, data_dir: str, script: str
) -> dict[str, DataFrame]:
    """Run a script in an isolated session, exposing both datasets as temp views with published column names."""
    session = child_session(spark)
    output_store = Store(spark, new_run_folder(spark, "sql"), prefix="")
    for table, dataset in _DATASETS.items():
        with_published_names(read_dataset(session, data_dir, dataset)).createTempView(
            table
        )
    return {
        name: output_store.table(name).read()
        for name in run_script(session, script, output_store.root)
    }
