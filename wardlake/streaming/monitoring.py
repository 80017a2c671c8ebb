"""Live per-state metrics and alerts from the stream of facility updates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, explode, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.facility import (
    ADEQUATE_HOURS,
    HIGH_TURNOVER,
    filter_valid_ccn,
    state_code,
)
from wardlake.ingest.releases import (
    CURRENT_SCHEMA,
    select_facility_updates,
    get_latest_records,
    upsert_current,
)
from wardlake.operators.merge import get_latest_rows, prefilter_stored_rows
from wardlake.session import create_local_dataframe
from wardlake.sources.scratch import ScratchSpace
from wardlake.sources.store import StoredTable
from wardlake.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    append_batch_once,
    deduplicate_stream,
    start_stream,
    get_stream_marker_key,
)

# Maps each alert name to the SQL predicate that triggers it for an update.
ALERT_RULES = {
    "understaffed": f"nurse_hours < {ADEQUATE_HOURS}",
    "over_capacity": "certified_beds > 0 AND residents_per_day > certified_beds",
    "high_turnover": f"turnover_pct > {HIGH_TURNOVER}",
}

# Measures with a running count and sum per state. Sums use decimals so that values can be retracted exactly.
_MEASURES = ("nurse_hours", "residents_per_day", "certified_beds")
_SUM_TYPE = "decimal(38, 15)"
_TOTALS_SCHEMA = "state string, n_facilities bigint, n_below bigint" + "".join(
    f", n_{name} bigint, sum_{name} {_SUM_TYPE}" for name in _MEASURES
)

ALERTS_SCHEMA = (
    "ccn string, alert string, first_release date, last_release date, n_releases bigint"
)


def track_state_metrics(
    updates_df: DataFrame,
    facilities_path: str,
    states_path: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the latest record for each facility and incrementally update per-state metrics on every batch.

    An update replaces a facility's previous values and may move it to another state. Streaming aggregations
    cannot retract rows, so each batch looks up its facilities' previous records, subtracts them from the state
    totals and adds the new ones. The totals are committed first, along with the batch ID, and the upsert that
    follows is idempotent, so each batch is applied exactly once regardless of where a failure occurs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        facilities, states = (
            StoredTable(batch_df.sparkSession, path)
            for path in (facilities_path, states_path)
        )
        if batch_id > states.recover().marks.get(get_stream_marker_key(batch_df), -1):
            n_stored = facilities.version().n_rows
            incoming_df = select_facility_updates(batch_df)
            with ScratchSpace(batch_df.sparkSession) as scratch:
                existing_df = prefilter_stored_rows(
                    facilities.read(CURRENT_SCHEMA),
                    n_stored,
                    incoming_df.select("ccn"),
                    scratch,
                )
                deltas_df = _facility_contributions(
                    get_latest_records(existing_df.union(incoming_df)), "+"
                ).union(_facility_contributions(get_latest_records(existing_df), "-"))
                totals_df = (
                    states.read(_TOTALS_SCHEMA)
                    .select(*deltas_df.columns)
                    .union(deltas_df)
                )
                states.replace(
                    _aggregate_state_metrics(totals_df),
                    {get_stream_marker_key(batch_df): batch_id},
                )
            states.expire()
        upsert_current(facilities, batch_df)

    return start_stream(updates_df, process_batch, checkpoint, trigger)


def get_current_state_metrics(states: StoredTable) -> DataFrame:
    """Return the metrics maintained by ``track_state_metrics``, excluding the internal running totals."""
    metrics_df = states.read(
        _aggregate_state_metrics(
            create_local_dataframe(states.spark, [], _TOTALS_SCHEMA)
        ).schema
    )
    return metrics_df.select(
        "state", "n_facilities", "n_below", "avg_nurse_hours", "bed_utilization"
    )


def raise_alerts(
    updates_df: DataFrame,
    log_path: str,
    checkpoint: str,
    rules: Mapping[str, str] = ALERT_RULES,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append new or changed alerts to the alert log after each batch; see ``get_current_alerts``.

    Alerts are keyed by facility and rule, and count the releases that violate the rule. Duplicate updates
    neither change an alert nor add a log entry, and corrections do not retract alerts.
    """
    triggered_alerts = array(
        *(when(F.expr(condition), alert) for alert, condition in rules.items())
    )
    violations_df = (
        filter_valid_ccn(updates_df, pad=False)
        .select("ccn", "release_date", explode(triggered_alerts).alias("alert"))
        .filter("alert IS NOT NULL")
    )
    alerts_df = (
        deduplicate_stream(violations_df)
        .groupBy("ccn", "alert")
        # The set size is bounded by the number of distinct dates, however many updates a facility has.
        .agg(collect_set("release_date").alias("releases"))
        .selectExpr(
            "ccn",
            "alert",
            "array_min(releases) AS first_release",
            "array_max(releases) AS last_release",
            "bigint(size(releases)) AS n_releases",
        )
    )
    return start_stream(
        alerts_df, append_batch_once(log_path), checkpoint, trigger, "update"
    )


def get_current_alerts(alert_log: StoredTable) -> DataFrame:
    """Return the latest entry for each facility and alert in the log written by ``raise_alerts``."""
    return get_latest_rows(
        alert_log.read(ALERTS_SCHEMA), ["ccn", "alert"], ["n_releases"]
    )


def _facility_contributions(facilities_df: DataFrame, sign: str) -> DataFrame:
    """Return each facility's contribution to its state totals, negated for retraction when ``sign`` is "-"."""
    exprs = {
        "n_facilities": "1L",
        "n_below": f"if(nurse_hours < {ADEQUATE_HOURS}D, 1L, 0L)",
    }
    for name in _MEASURES:
        cast_expr = f"try_cast({name} AS {_SUM_TYPE})"
        exprs |= {
            f"n_{name}": f"bigint({cast_expr} IS NOT NULL)",
            f"sum_{name}": cast_expr,
        }
    return facilities_df.select(
        state_code(),
        *(F.expr(f"{sign}{expr} AS {name}") for name, expr in exprs.items()),
    )


def _aggregate_state_metrics(contributions_df: DataFrame) -> DataFrame:
    avg_hours, avg_residents, avg_beds = (
        F.expr(f"try_divide(double(sum_{name}), n_{name})") for name in _MEASURES
    )
    return (
        contributions_df.groupBy("state")
        .agg(*(F.sum(name).alias(name) for name in contributions_df.columns[1:]))
        .filter("n_facilities > 0")
        .withColumns(
            {
                "avg_nurse_hours": avg_hours,
                "bed_utilization": try_divide(avg_residents, avg_beds),
            }
        )
    )
