"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Among all sampling rates that meet each source's token target, entropy balancing picks those closest
to a uniform rate of 1 in relative entropy (Hainmueller, Political Analysis 20, 2012). They have the
form ``rate = min(max_copies, exp(tilt * size))`` with one tilt per source, and the tilts minimise a
convex dual whose gradient is expected tokens minus target. The mix therefore changes as few documents
as possible: long documents are the first to be repeated when upsampling and dropped when downsampling.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.functions.columns import column
from wardlake.llm.rows import JoinFunction, look_up, unique_column_name
from wardlake.llm.running_totals import with_exclusive_prefix_sum
from wardlake.operators.joins import lookup_join
from wardlake.sources.scratch import ScratchSpace

MAX_BROADCAST_BYTES = 8 << 20
TOLERANCE = 1e-5
_NEGLIGIBLE_TOKENS = 0.1
_FIGURE_BYTES = 64
_TILT_OF_NOTHING = -1000.0
_BEYOND_ALL_LOG_ODDS = 1000.0

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    total: float | None = None,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's ``size``, sampling ``rate``, integer ``copies``, ``source_size`` and ``target``.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is assigned round-robin to the
    sources in code point order. Null is treated as its own source and sorts last. ``size`` is a document's
    token count, by default the word count of ``text``; null counts as 0. The ``total`` token budget, by default
    the input size, is split across sources by weight. Each target is capped at ``max_copies`` times its source's
    size, and the excess is redistributed to the other sources.

    Each source's output is within half a document of its target, and ``copies`` is ``rate`` rounded up or down.
    A document of size 0 gets one copy. The result depends on ``seed`` but not on row order, so rows with the
    same id, source and size get the same number of copies and count as one document for that error bound.
    """
    all_weights = weights.values() if isinstance(weights, Mapping) else weights
    if max_copies < 1 or min(all_weights, default=-1) < 0:
        raise ValueError(
            "max_copies must be positive, and weights must be given and not negative"
        )
    size = greatest(
        (word_count(col("text")) if size is None else size).cast("bigint"), lit(0)
    )
    source = column(source_column).cast("string")
    draw = _hash_to_uniform(xxhash64(lit(seed), column(id_column), "size"))
    sized_docs = docs.withColumn("size", size)

    with ScratchSpace(docs.sparkSession) as scratch:
        sampling_units = scratch.keep(
            sized_docs.groupBy(
                source.alias("source"), "size", draw.alias("draw")
            ).count()
        )
        histogram = scratch.keep(
            sampling_units.groupBy("source", "size").agg(
                expr("sum(count * size) AS tokens")
            )
        )
        sources, n_bytes = scratch.keep_summed(
            _with_weights(_source_sizes(histogram), weights, scratch),
            zeroifnull(octet_length("source")) + _FIGURE_BYTES,
        )
        join = partial(lookup_join, is_small=n_bytes <= MAX_BROADCAST_BYTES)
        tilts = _solve_tilts(
            histogram,
            _with_targets(sources, total, max_copies),
            max_copies,
            join,
            scratch,
        )
        source_plans = ScratchSpace(docs.sparkSession).keep(
            _with_cutoffs(sampling_units, tilts, max_copies, join, scratch)
        )

    def build_columns(plan: Column) -> dict[str, Column]:
        rate = _rate(plan.tilt, max_copies)
        priority = _pareto_priority(draw, rate, plan.spare)
        is_trimmed = struct("size", priority.alias("priority")) <= plan.trimmed
        extra_copy = when(is_trimmed, 0).when(priority <= plan.cutoff, 1).otherwise(0)
        copies = (floor(rate) + extra_copy).cast("int")
        return {
            "source_size": plan.source_size,
            "target": plan.target,
            "rate": rate,
            "copies": copies,
        }

    return look_up(sized_docs, source_plans, {"source": source}, build_columns, join)


def replicate_rows(planned_docs: DataFrame) -> DataFrame:
    """Repeat each row of a planned mixture ``copies`` times."""
    copy_column = unique_column_name(planned_docs, "copy")
    return planned_docs.withColumn(
        copy_column, explode(array_repeat(lit(0), "copies"))
    ).drop(copy_column)


def _source_sizes(histogram: DataFrame) -> DataFrame:
    return histogram.groupBy("source").agg(
        F.sum("tokens").alias("source_size"),
        expr("min(nullif(size, 0)) AS least_size"),
        expr("try_divide(sum(double(tokens) * size), sum(tokens)) AS typical_size"),
    )


def _with_weights(
    sources: DataFrame, weights: Weights, scratch: ScratchSpace
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    indexed = with_exclusive_prefix_sum(
        sources, lit(1), col("source").asc_nulls_last(), scratch
    )
    return indexed.withColumn(
        "weight", lit(list(map(float, weights)))[col("before") % len(weights)]
    )


def _with_targets(
    sources: DataFrame, total: float | None, max_copies: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the tokens per unit weight until no further source hits its limit."""
    limit = col("source_size").cast("double") * max_copies
    budget = F.sum("source_size") if total is None else lit(total)
    level = 0.0
    while True:
        is_capped = col("weight") * level > limit
        remaining = budget - F.sum(when(is_capped, limit).otherwise(0))
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(limit, col("weight") * level))
        level = next_level


def _rate(tilt: Column, max_copies: int) -> Column:
    return least(exp(tilt * col("size")), lit(float(max_copies)))


def _solve_tilts(
    histogram: DataFrame,
    sources: DataFrame,
    max_copies: int,
    join: JoinFunction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Solve the dual with Newton's method. The Hessian is diagonal, so one aggregation updates all sources.

    Returns each source's ``tilt`` and ``spare``, the token budget remaining after rounding all rates down.
    """
    limit = col("source_size").cast("double") * max_copies
    log_ratio = log(try_divide("target", "source_size"))
    initial_tilt = (
        when(col("target") <= 0, _TILT_OF_NOTHING)
        .when(col("target") >= limit, math.log(max_copies) + 1)
        .otherwise(log_ratio / col("typical_size"))
    )
    # At this tilt even the smallest document reaches the target mean rate, which bounds the solution's magnitude.
    tilt_bound = log_ratio / col("least_size")
    state = sources.select(
        "source",
        "source_size",
        "target",
        initial_tilt.alias("tilt"),
        least(tilt_bound, lit(0.0)).alias("low"),
        greatest(tilt_bound, lit(0.0)).alias("high"),
    )
    state_columns = state.columns
    rate = _rate(col("tilt"), max_copies)
    tokens = col("tokens")
    while True:
        moments = (
            join(histogram, state.select(*state_columns), ["source"])
            .groupBy(*state_columns)
            .agg(
                F.sum(tokens * rate).alias("expected"),
                F.sum(when(rate < max_copies, tokens * rate * col("size"))).alias(
                    "curvature"
                ),
                F.sum(tokens * floor(rate)).alias("certain"),
            )
        )
        state, n_unsolved = scratch.keep_summed(
            _newton_step(moments, limit), ~col("is_solved")
        )
        if not n_unsolved:
            return state.selectExpr(
                "source", "source_size", "target", "tilt", "target - certain AS spare"
            )


def _newton_step(moments: DataFrame, limit: Column) -> DataFrame:
    """Take a Newton step in log-odds space, where the gradient is nearly linear; bisect if it leaves the bracket."""
    expected = col("expected")
    target = col("target")
    tilt = col("tilt")
    residual = log(expected) - log(limit - expected) - log(target) + log(limit - target)
    newton_tilt = tilt - try_divide(
        residual * expected * (limit - expected), col("curvature") * limit
    )
    abs_tolerance = greatest(
        TOLERANCE * least(target, limit - target), lit(_NEGLIGIBLE_TOKENS)
    )
    bracketed = moments.withColumns(
        {
            "is_solved": F.abs(expected - target) <= abs_tolerance,
            "low": when(expected < target, tilt).otherwise(col("low")),
            "high": when(expected > target, tilt).otherwise(col("high")),
        }
    )
    in_bracket = (newton_tilt > col("low")) & (newton_tilt < col("high"))
    midpoint = (col("low") + col("high")) / 2
    return bracketed.withColumn(
        "tilt",
        when(col("is_solved"), tilt).when(in_bracket, newton_tilt).otherwise(midpoint),
    )


def _hash_to_uniform(hashed: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(hashed, 12) + 0.5) / 2.0**52


def _pareto_priority(draw: Column, rate: Column, remaining_tokens: Column) -> Column:
    """Compute Rosén's Pareto sampling key.

    Selecting the smallest keys rounds each rate up with a probability given by its fractional part. The key is
    null for integer rates, and documents larger than ``remaining_tokens`` sort after those that fit.
    """
    fraction = rate % 1
    log_odds = log(draw) - log(1 - draw) + log(1 - fraction) - log(fraction)
    return log_odds + when(
        col("size") > remaining_tokens, _BEYOND_ALL_LOG_ODDS
    ).otherwise(0)


def _with_cutoffs(
    sampling_units: DataFrame,
    tilts: DataFrame,
    max_copies: int,
    join: JoinFunction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add the per-source ``cutoff`` and ``trimmed`` thresholds that determine which documents are rounded up.

    Documents are selected in priority order until the source's ``spare`` budget is used up; ``cutoff`` is the last
    priority selected. That document may overshoot the budget considerably, so the smallest documents are deselected
    to offset the excess; ``trimmed`` is the size and priority of the last one deselected.
    """
    tokens = col("tokens")
    priority = _pareto_priority(
        col("draw"), _rate(col("tilt"), max_copies), col("spare")
    )
    candidates = (
        join(sampling_units, tilts, ["source"])
        .select(
            "source",
            "spare",
            "size",
            expr("count * size AS tokens"),
            priority.alias("priority"),
        )
        .dropna(subset="priority")
    )
    cumulative = with_exclusive_prefix_sum(
        candidates, tokens, col("priority"), scratch, ["source"]
    )
    selected = scratch.keep(cumulative.filter("before < spare"))
    cutoffs = selected.groupBy("source").agg(
        expr("max(priority) AS cutoff"), expr("sum(tokens) - max(spare) excess")
    )
    trim_order = struct("size", "priority")
    trim_candidates = join(selected.drop("before"), cutoffs, ["source"]).filter(
        "size / 2 <= excess"
    )
    trim_thresholds = (
        with_exclusive_prefix_sum(
            trim_candidates, tokens, trim_order, scratch, ["source"]
        )
        .filter("before + tokens / 2 <= excess")
        .groupBy("source")
        .agg(F.max(trim_order).alias("trimmed"))
    )
    return join(join(tilts, cutoffs, ["source"]), trim_thresholds, ["source"])
