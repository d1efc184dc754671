"""Input sources, checkpointing and query lifecycle shared by the streaming jobs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from basketline.schemas import FEED, to_ddl
from basketline.sources import storage
from basketline.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

# Settings for jobs whose state is too large for the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a reader that picks up all new files, even those with an old modification time."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the feed as a stream from a folder of incoming Parquet files or from a single file."""
    path = storage.qualify_path(spark, path)
    if storage.get_file_info(path).is_file:
        # A file stream requires a folder or a glob, so express the single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(to_ddl(FEED))
        .parquet(path)
    )


class StreamJob(ABC):
    """Base class for streaming queries that write each micro-batch with `store_batch`.

    Spark replays a batch if the query stopped before committing it, so `store_batch` must be
    idempotent.
    """

    output_mode: ClassVar[str] = "append"
    # Session settings for this query only. Values already set on the session take precedence.
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = storage.qualify_path(spark, root)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. A replay has the same `batch_id`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger every `interval` (e.g. "1 minute"); if None, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _use_default_settings(self.spark, self.settings):
            return (
                self.transform(stream_df)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self._run_batch)
                .option("checkpointLocation", f"{self.root}/_checkpoint")
                .trigger(**trigger)
                .start()
            )

    def run(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Start the job and block until it has caught up or is stopped."""
        with _use_default_settings(self.spark, self.settings):
            self.wait_for(self.start(stream_df, interval))

    def wait_for(self, query: StreamingQuery) -> None:
        """Block until the query terminates."""
        query.awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store_batch(batch_df, batch_id)
        log.info("batch %d stored at %s", batch_id, self.root)


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
