"""Test helper for counting the rows read from a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf


class ReadCounter:
    """Counts rows read from watched DataFrames across all Spark jobs, using an accumulator."""

    def __init__(self, spark: SparkSession):
        self._total = spark.sparkContext.accumulator(0)

    @property
    def n_rows(self) -> int:
        return self._total.value

    def watch(self, df: DataFrame) -> DataFrame:
        accumulator = self._total

        def count_row() -> bool:
            accumulator.add(1)
            return True

        return df.filter(
            udf(count_row, "boolean", useArrow=False).asNondeterministic()()
        )
