"""Profile and clean the parsed datasets."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, DoubleType, NumericType, StringType

from wardlake.functions.columns import columns_of_type, union_with_label
from wardlake.functions.numbers import TOLERANCE
from wardlake.metrics.integrity import compare_raw_and_cleaned
from wardlake.operators import profiling
from wardlake.operators.cleaning import (
    Rules,
    cap_at_fences,
    clean,
    clean_and_audit,
    clean_to_fixed_point,
    impute_nulls,
)
from wardlake.operators.frequencies import (
    estimate_distinct_counts,
    find_frequent_values,
)
from wardlake.session import run_concurrently
from wardlake.sources.datasets import (
    FACILITY_DATASETS,
    QUALITY_SCORES,
    read_dataset,
    drop_arrival_time,
)
from wardlake.sources.scratch import new_run_folder
from wardlake.sources.store import Store

RANK_ERROR = 0.001

_RULES = Rules(protect=("ccn", "chain_id"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the number of null or NaN values for each column of every dataset."""
    return _profile_datasets(
        spark, data_dir, FACILITY_DATASETS, profiling.count_missing
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's row count and the number of rows that deduplication would remove.

    Rows that differ only in arrival time count as duplicates.
    """
    return _profile_datasets(
        spark,
        data_dir,
        FACILITY_DATASETS,
        lambda df: profiling.count_duplicates(drop_arrival_time(df)),
    )


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate citations. The shuffle partitions on all columns, so a high-volume facility causes no skew."""
    return drop_arrival_time(
        read_dataset(spark, data_dir, "health_citations")
    ).distinct()


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode that imputation would use for each citation string column, with its frequency and ties."""
    return profiling.describe_modes(
        _select_columns_by_type(
            read_dataset(spark, data_dir, "health_citations"), StringType
        )
    )


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier bounds for each numeric measure in the provider, performance, quality and penalty datasets.

    Returns the exact quartiles and median, and the fences at Q1 - 1.5 * IQR and Q3 + 1.5 * IQR.
    """
    names = ("provider_info", "facility_performance", "quality_measures", "penalties")
    return _profile_datasets(
        spark,
        data_dir,
        names,
        lambda df: profiling.describe_quartiles(
            _select_columns_by_type(df, NumericType)
        ),
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in numeric provider columns with each column's exact median."""
    providers = read_dataset(spark, data_dir, "provider_info")
    return impute_nulls(providers.select("ccn", *_RULES.measures(providers)), _RULES)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in categorical provider columns with each column's mode, falling back to 'Unknown'."""
    providers = read_dataset(spark, data_dir, "provider_info")
    return impute_nulls(providers.select("ccn", *_RULES.categories(providers)), _RULES)


def impute_mode_within_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute provider city and footnote with the per-state mode, or 'Unknown' if a state has only nulls."""
    providers = read_dataset(spark, data_dir, "provider_info").select(
        "ccn", "state", "city", "footnote"
    )
    return impute_nulls(providers, Rules(protect=["ccn"], by=["state"]))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap numeric provider columns at the IQR fences so that outliers do not dominate the mean.

    All rows and nulls are preserved. A column with an IQR of zero becomes constant.
    """
    providers = read_dataset(spark, data_dir, "provider_info")
    return cap_at_fences(providers.select("ccn", *_RULES.measures(providers)), _RULES)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the provider table by imputing nulls, deduplicating and capping outliers, in that order."""
    return clean(read_dataset(spark, data_dir, "provider_info"), _RULES).rows


def clean_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the quality scores using per-measure medians and fences, since typical scores differ by measure."""
    return clean(
        _read_quality_scores(spark, data_dir),
        Rules(protect=["ccn"], by=["measure_code"]),
    ).rows


def clean_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and cap the penalties until no duplicates remain, and return them with the iteration count.

    One pass is not enough: capping can create new duplicates, and removing them shifts the quartiles.
    """
    cleaned_df, n_iterations = clean_to_fixed_point(
        drop_arrival_time(read_dataset(spark, data_dir, "penalties")), _RULES
    )
    return cleaned_df.withColumn("n_rounds", lit(n_iterations))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how cleaning changes each quality score column, to assess whether the cleaned scores are reliable.

    Returns the median used, the counts of values imputed, raised and lowered, and the mean before and after.
    """
    _, audit = clean_and_audit(
        read_dataset(spark, data_dir, "quality_measures"), _RULES, TOLERANCE
    )
    return audit.select(
        "column_name",
        "fill_value",
        "n_filled",
        "n_raised",
        "n_lowered",
        "mean_before",
        "mean_after",
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-state row counts, staffing and fines between the raw and cleaned provider tables.

    Capping affects fines the most. Rows with a null state are assigned to the most frequent state.
    """
    providers = read_dataset(spark, data_dir, "provider_info")
    return compare_raw_and_cleaned(providers, clean(providers, _RULES).distinct_rows)


def optimize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the size of three datasets by downcasting whole-number columns to the smallest integer type that fits.

    Returns each numeric column's original and new type, and its value count in the written table.
    """
    store = Store(spark, new_run_folder(spark, "narrowed"))

    def downcast_and_store(name: str) -> DataFrame:
        source_df = read_dataset(spark, data_dir, name)
        table = store.table(name)
        table.replace(profiling.downcast_integers(source_df))
        return profiling.describe_conversion(source_df, table.read())

    names = ("provider_info", "penalties", "health_citations")
    return union_with_label(
        dict(
            zip(names, run_concurrently(spark, downcast_and_store, names), strict=True)
        ),
        "table_name",
    )


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and fences for the large tables' double columns in one scan, within ``RANK_ERROR``."""
    names = ("quality_measures", "provider_releases", "penalties")
    return _profile_datasets(
        spark,
        data_dir,
        names,
        lambda df: profiling.describe_quartiles(
            _select_columns_by_type(df, DoubleType), RANK_ERROR
        ),
    )


def approx_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store the quality scores using approximate quantiles; return the estimates and exact audit counts."""
    rules = Rules(protect=["ccn", "measure_code"], rank_error=RANK_ERROR)
    cleaned_df, audit = clean_and_audit(_read_quality_scores(spark, data_dir), rules)
    Store(spark, new_run_folder(spark, "cleaned")).table("quality_measures").replace(
        cleaned_df
    )
    return audit.selectExpr(
        "column_name",
        "fill_value",
        "q1",
        "q3",
        "n_filled",
        "n_rows",
        "n_raised + n_lowered AS n_capped",
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column, to help distinguish categorical columns from keys."""
    return _profile_datasets(
        spark,
        data_dir,
        FACILITY_DATASETS,
        lambda df: estimate_distinct_counts(df, columns_of_type(df, StringType)),
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 1% in each citation string column, to identify likely modes and skew."""
    string_df = _select_columns_by_type(
        read_dataset(spark, data_dir, "health_citations"), StringType
    )
    return find_frequent_values(
        string_df, string_df.columns, min_share=0.01
    ).selectExpr(
        "column_name", "value AS frequent_value", "n AS approx_count", "n_values"
    )


def _read_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "quality_measures").select(
        "ccn", "measure_code", *QUALITY_SCORES
    )


def _select_columns_by_type(df: DataFrame, kind: type[DataType]) -> DataFrame:
    return df.select(columns_of_type(df, kind, exclude=["chain_id"]))


def _profile_datasets(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    describe: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``describe`` to each dataset concurrently and union the results, labeled by ``table_name``."""
    profiles = run_concurrently(
        spark, lambda name: describe(read_dataset(spark, data_dir, name)), names
    )
    return union_with_label(dict(zip(names, profiles, strict=True)), "table_name")
