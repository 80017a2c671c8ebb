"""Backfill a stream's tables and state by replaying historical data before it goes live."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, to_date, unix_date, width_bucket
from pyspark.sql.streaming import StreamingQuery

from wardlake.session import run_concurrently
from wardlake.sources.filesystem import FileSystem, join_path
from wardlake.streaming.runner import read_feed, create_stateful_session

_ROWS_PER_STATE_PARTITION = 200_000


def backfill(
    spark: SparkSession,
    history: Mapping[str, DataFrame],
    feeds_path: str,
    start_query: Callable[..., StreamingQuery],
    n_periods: int = 3,
    state_partitions: int | None = None,
) -> None:
    """Replay each dataset's ``history`` into its directory under ``feeds_path``, one ``arrived_at`` period at a time.

    After each period, ``start_query`` is called with one stream per dataset, and its query is awaited. The query
    must resume from its checkpoint and stop once it has processed all available data. Periods are replayed in
    arrival order, so late data is still late. Historical data needs only the columns that the stream reads.

    ``state_partitions`` cannot change after the first run. The default is sized for the historical data only,
    so set it for the expected future volume if the stream will go live.
    """
    fs = FileSystem(spark, feeds_path)
    with closing(fs.temporary_folder(feeds_path, "_periods")) as staging_dir:
        row_counts = run_concurrently(
            spark,
            lambda name: _write_periods(
                history[name], join_path(staging_dir.path, name), n_periods
            ),
            history,
        )
        max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        session = create_stateful_session(
            spark,
            state_partitions
            or min(max_partitions, 2 + sum(row_counts) // _ROWS_PER_STATE_PARTITION),
        )
        for name in history:
            fs.make_folder(join_path(feeds_path, name))
        streams = [
            read_feed(session, join_path(feeds_path, name), name) for name in history
        ]

        for period in range(1, n_periods + 1):
            for name in history:
                if fs.exists(
                    partition_path := join_path(
                        staging_dir.path, name, f"period={period}"
                    )
                ):
                    fs.rename(
                        partition_path, join_path(feeds_path, name, f"period-{period}")
                    )
            start_query(*streams).awaitTermination()


def _write_periods(df: DataFrame, path: str, n_periods: int) -> int:
    """Write ``df`` partitioned into equal-width arrival periods and return its row count."""
    arrival_day = unix_date(to_date("arrived_at"))
    min_day, max_day, n_rows = df.agg(
        F.min(arrival_day), F.max(arrival_day), count("*")
    ).first()
    period = width_bucket(
        arrival_day, lit(min_day or 0), lit((max_day or 0) + 1), n_periods
    )
    df.withColumn("period", period).write.partitionBy("period").parquet(path)
    return n_rows
