"""Per-run working directories for jobs that ingest from the file store."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from wardlake.ingest.load import LoadOptions, LoadReport, load_folder
from wardlake.sources.datasets import read_datasets
from wardlake.sources.file_store import fetch_files, filter_csv_files, route_files
from wardlake.sources.filesystem import join_path
from wardlake.sources.landing import Delivery, list_deliveries
from wardlake.sources.scratch import new_run_folder
from wardlake.sources.store import Store


class Workspace:
    """An initially empty landing folder and store for ingesting the given tables (all tables by default)."""

    def __init__(self, spark: SparkSession, data_dir: str, *tables: str):
        files, self._records, registry = read_datasets(
            spark, data_dir, "landing_files", "landing_records", "dataset_registry"
        )
        self._files = filter_csv_files(files)
        if tables:
            self._files = route_files(self._files, registry).filter(
                col("table_name").isin(*tables)
            )
        self.spark = spark
        self.registry = dict(registry.collect())
        self.folder = new_run_folder(spark, "load")
        self.landing = join_path(self.folder, "landing")
        self.store = Store(spark, join_path(self.folder, "store"))

    def run_numbers(self) -> list[int]:
        """Return the sorted numbers of the load runs that have new files."""
        return sorted({file.run_no for file in self._files.select("run_no").collect()})

    def fetch(self, through_run: int | None = None) -> Workspace:
        """Fetch files into the landing folder for runs up to and including ``through_run`` (all by default)."""
        files = (
            self._files
            if through_run is None
            else self._files.filter(col("run_no") <= through_run)
        )
        fetch_files(files, self._records, self.landing)
        return self

    def deliveries(self) -> list[Delivery]:
        """List the deliveries currently in the landing folder."""
        return list_deliveries(self.spark, self.landing, self.registry)

    def load(self, options: LoadOptions = LoadOptions()) -> LoadReport:
        """Run the load job on the files currently in the landing folder."""
        return load_folder(
            self.spark,
            self.landing,
            self.store.root,
            registry=self.registry,
            options=options,
        )
