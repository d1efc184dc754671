"""Watch the delivery folder and ingest each price file as it arrives."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketline.plans.file_ledger import FileLedger
from basketline.sources import storage
from basketline.sources.listing import (
    LOWER_CASE_CSV,
    OPEN_COST_BYTES,
    load_file_source,
    list_source_files,
    has_suffix,
    list_empty_and_hidden_files,
)
from basketline.streaming.job import StreamJob, build_file_stream_reader


class FolderIngest(StreamJob):
    """Ingests the files that arrive in a folder into a `FileLedger`.

    The stream carries only file metadata; the ledger reads the files, records each one's status,
    and skips those already ingested. Files must arrive atomically, by a rename into the folder.

    Spark's file source never reports empty or hidden files. `run` scans the folder for them every
    `sweep_seconds` and again once it has caught up. Callers of `start` must call `sweep` themselves.
    """

    # By default, the file source looks up each file in its own task and plans as if opening them all.
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
        "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
    }

    def __init__(
        self, spark: SparkSession, root: str, folder: str, sweep_seconds: int = 300
    ) -> None:
        super().__init__(spark, root)
        self.ledger = FileLedger(spark, self.root)
        self._folder = storage.qualify_path(spark, folder)
        self._sweep_seconds = sweep_seconds
        self._writing = Lock()

    def arrivals(self, files_per_batch: int = 100_000) -> DataFrame:
        """Return a stream of the folder's CSV files, to use as the job's input."""
        return load_file_source(
            build_file_stream_reader(self.spark, files_per_batch), self._folder
        )

    def read(self) -> DataFrame:
        return self.ledger.prices()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return list_source_files(stream_df, self._folder)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._take(batch_df)

    def sweep(self) -> None:
        """Ingest new empty and hidden files, which the file source skips."""
        self._take(list_empty_and_hidden_files(self.spark, self._folder))

    def wait_for(self, query: StreamingQuery) -> None:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(self._sweep_seconds)
            self.sweep()

    def _take(self, listing_df: DataFrame) -> None:
        with self._writing:
            self.ledger.ingest(listing_df.filter(has_suffix(LOWER_CASE_CSV)))
