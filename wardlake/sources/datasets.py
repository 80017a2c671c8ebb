"""Schemas and readers for the input datasets of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.columns import nan_to_null
from wardlake.sources.filesystem import escape_glob, join_path

SCHEMAS = {
    "landing_files": """
        file_id bigint, run_no int, folder string, file_name string, mime_type string,
        trashed boolean, header_text string""",
    "landing_records": "record_id bigint, file_id bigint, record_text string",
    "dataset_registry": "file_name string, table_name string",
    "provider_info": """
        ccn string, provider_name string, city string, state string, provider_type string,
        ownership_type string, chain_id bigint, in_hospital boolean, certified_beds bigint,
        residents_per_day double, nurse_hours double, therapy_hours double, turnover_pct double,
        overall_rating double, fines_usd double, payment_denials bigint, footnote string""",
    "facility_performance": """
        ccn string, provider_name string, state string, baseline_rate double,
        readmission_rate double, performance_score double, incentive_multiplier double""",
    "provider_releases": """
        update_id bigint, arrived_at timestamp_ntz, release_date date, ccn string, state string,
        certified_beds bigint, residents_per_day double, nurse_hours double, turnover_pct double,
        overall_rating double""",
    "quality_measures": """
        ccn string, state string, measure_code string, measure_name string, resident_type string,
        q1_score double, q2_score double, q3_score double, q4_score double, year_score double,
        footnote string""",
    "penalties": """
        ccn string, state string, penalty_date date, penalty_type string, fine_amount double,
        denial_days bigint, arrived_at timestamp_ntz""",
    "vaccinations": "ccn string, state string, resident_pct string, staff_pct string",
    "facility_owners": "ccn string, owner_id bigint, owner_name string, owner_role string, share_pct double",
    "health_citations": """
        ccn string, survey_id bigint, state string, survey_date date, survey_type string,
        tag_code string, severity string, days_to_correct bigint, finding string,
        arrived_at timestamp_ntz""",
    "citation_tags": "tag_code string, category string, tag_text string",
}

FACT_DATASETS = (
    "facility_performance",
    "quality_measures",
    "penalties",
    "vaccinations",
    "facility_owners",
    "health_citations",
)
FACILITY_DATASETS = ("provider_info", *FACT_DATASETS)

# Event date column for each dataset that arrives as a feed.
EVENT_DATES = {
    "provider_releases": "release_date",
    "penalties": "penalty_date",
    "health_citations": "survey_date",
}

# Facility attributes in a monthly release, excluding delivery metadata.
RELEASE_CONTENT = (
    "ccn",
    "state",
    "certified_beds",
    "residents_per_day",
    "nurse_hours",
    "turnover_pct",
    "overall_rating",
)
QUALITY_SCORES = ("q1_score", "q2_score", "q3_score", "q4_score", "year_score")


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset's Parquet file or folder."""
    return join_path(data_dir, f"{name}.parquet")


def read_raw_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, preserving NaN so numeric filters push down to the Parquet scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(dataset_path(data_dir, name))
    )


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, replacing NaN with null."""
    return nan_to_null(read_raw_dataset(spark, data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple datasets, in the order of ``names``."""
    return [read_dataset(spark, data_dir, name) for name in names]


def drop_arrival_time(df: DataFrame) -> DataFrame:
    """Drop ``arrived_at``, leaving the deduplication key: redelivered rows differ only in arrival time."""
    return df.drop("arrived_at")
