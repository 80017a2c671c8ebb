"""Validate parsed rows against declarative data quality rules and quarantine the invalid ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnan,
    isnull,
    lit,
    nullif,
    when,
)

from wardlake.functions.columns import column, union_with_label, numeric_columns
from wardlake.operators.joins import salted_join
from wardlake.session import run_concurrently
from wardlake.sources.datasets import QUALITY_SCORES
from wardlake.sources.scratch import ScratchSpace
from wardlake.sources.store import Store

ACCEPTED = "accepted"
# Percentages must not exceed 100, and rates must not exceed 1.
UPPER_LIMITS = {
    **dict.fromkeys(["turnover_pct", *QUALITY_SCORES], 100),
    "baseline_rate": 1,
    "readmission_rate": 1,
}


@dataclass(frozen=True)
class ForeignKeyRule:
    """Require values of column ``name`` to exist in the reference table ``known``; ``spelled`` normalizes both sides."""

    name: str
    known: DataFrame
    spelled: Callable[[str], Column] = column


@dataclass(frozen=True)
class RowRules:
    """Row-level validation rules. A rule is skipped if its column is absent; null and NaN can only fail ``required``.

    required: maps a rule name to a column that must not be null.
    patterns: maps a rule name to a column and a regex that its values must fully match.
    references: maps a rule name to a foreign key check against another table.
    least: lower bound for the ``negative`` rule, applied to all numeric columns not ending in ``_id``.
    upper_limits: per-column upper bounds for the ``too_large`` rule.
    """

    required: Mapping[str, str] = field(default_factory=lambda: {"missing_key": "ccn"})
    patterns: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {"bad_state": ("state", "[A-Z]{2}")}
    )
    references: Mapping[str, ForeignKeyRule] = field(default_factory=dict)
    least: float = 0
    upper_limits: Mapping[str, float] = field(default_factory=UPPER_LIMITS.copy)


def with_validation_outcome(df: DataFrame, rules: RowRules) -> DataFrame:
    """Add an ``outcome`` column: the sorted, comma-separated names of the violated rules, or ``accepted``."""
    input_columns = df.columns
    measures = [name for name in numeric_columns(df) if not name.endswith("_id")]
    limits = {
        name: limit
        for name, limit in rules.upper_limits.items()
        if name in input_columns
    }
    violations = {
        "negative": _any_of(column(name) < rules.least for name in measures),
        "too_large": _any_of(
            (column(name) > limit) & ~isnan(column(name))
            for name, limit in limits.items()
        ),
        **{
            rule: column(name).isNull()
            for rule, name in rules.required.items()
            if name in input_columns
        },
    }
    for rule, (name, pattern) in rules.patterns.items():
        if name in input_columns:
            violations[rule] = ~column(name).rlike(rf"\A(?:{pattern})\z")
    for index, (rule, reference) in enumerate(rules.references.items()):
        if reference.name in input_columns:
            join_key = reference.spelled(reference.name)
            match_flag = f"_is_known_{index}"
            lookup_df = reference.known.select(
                join_key.alias("_value"), lit(True).alias(match_flag)
            ).distinct()
            df = salted_join(df.withColumn("_value", join_key), lookup_df, ["_value"])
            violations[rule] = join_key.isNotNull() & isnull(match_flag)
    failed_rules = concat_ws(
        ",", *(when(violations[rule], rule) for rule in sorted(violations))
    )
    return df.select(
        *map(column, input_columns),
        coalesce(nullif(failed_rules, lit("")), lit(ACCEPTED)).alias("outcome"),
    )


def set_aside_invalid_rows(
    datasets: Mapping[str, DataFrame], rules: RowRules, store: Store
) -> DataFrame:
    """Overwrite each dataset's table with its valid rows, and its quarantine with the invalid rows and their outcome.

    Row values are not modified. Returns the written row counts (``n_rows``) by ``table_name`` and ``outcome``.
    """

    def validate_and_write(name: str) -> DataFrame:
        target = store.table(name)
        quarantine = store.quarantine(name)
        with ScratchSpace(store.spark) as scratch:
            validated_df = scratch.keep(with_validation_outcome(datasets[name], rules))
            target.replace(
                validated_df.filter(col("outcome") == ACCEPTED).drop("outcome")
            )
            quarantine.replace(validated_df.filter(col("outcome") != ACCEPTED))
        return (
            quarantine.read()
            .select("outcome")
            .union(target.read().select(lit(ACCEPTED)))
        )

    outcomes = dict(
        zip(
            datasets,
            run_concurrently(store.spark, validate_and_write, datasets),
            strict=True,
        )
    )
    return (
        union_with_label(outcomes, "table_name")
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("n_rows"))
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda acc, condition: acc | condition, conditions, lit(False))
