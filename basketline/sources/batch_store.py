"""Parquet tables updated in atomic batches, each committed only once.

A batch writes its tables to a dedicated folder, then commits by creating an empty marker file.
Readers only load batches with a commit marker, so partial writes are never visible. Existing data
is never overwritten. Commits require no rename, so they are as safe on object stores as on HDFS.

    <root>/batch-<token>/<table>/part-*.parquet
    <root>/_batches/<number>,batch-<token>,<batch id>

Concurrent writers to the same store are not supported.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from basketline.schemas import Schema, to_ddl, empty_table
from basketline.sources import storage


@dataclass(frozen=True)
class Batch:
    """Metadata for one batch. Batches are numbered from 1 in commit order."""

    number: int
    batch_id: str
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}"


class BatchStore:
    """A set of tables under one root path that are committed together atomically."""

    def __init__(
        self, spark: SparkSession, root: str, tables: Mapping[str, Schema]
    ) -> None:
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.tables = tables
        self._markers = f"{self.root}/_batches"
        self._written_here: dict[int, storage.OwnedFolder] = {}

    def batches(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        markers = sorted(
            entry.base_name.split(",") for entry in storage.list_folder(self._markers)
        )
        return [
            Batch(int(number), unquote(batch_id), f"{self.root}/{folder}")
            for number, folder, batch_id in markers
        ]

    def has(self, batch_id: str) -> bool:
        return any(batch.batch_id == batch_id for batch in self.batches())

    @contextmanager
    def new_batch(self, batch_id: str | None = None) -> Iterator[Batch]:
        """Open a batch and commit it only if the block exits without an exception."""
        committed_batches = self.batches()
        number = len(committed_batches) + 1
        batch_id = f"run-{number}" if batch_id is None else batch_id
        if any(batch.batch_id == batch_id for batch in committed_batches):
            raise ValueError(f"batch {batch_id!r} is already in {self.root}")
        folder = storage.OwnedFolder(self.root, "batch")
        try:
            yield Batch(number, batch_id, folder.path)
        except BaseException:
            folder.remove()
            raise
        storage.make_folder(self._markers)
        marker = f"{number:012d},{folder.name},{quote(batch_id, safe='')}"
        storage.open_output(f"{self._markers}/{marker}").close()
        self._written_here[number] = folder

    def write(self, batch: Batch, table_name: str, df: DataFrame) -> DataFrame:
        """Write `df` to a table in an open batch and read back the stored rows."""
        df.select(*self.tables[table_name]).write.parquet(batch.path(table_name))
        return self.read(table_name, [batch])

    def read(
        self, table_name: str, batches: Sequence[Batch] | None = None
    ) -> DataFrame:
        """Read a table from the given batches, defaulting to all committed batches."""
        batches = self.batches() if batches is None else batches
        folders = [batch.path(table_name) for batch in batches]
        return read_parquet_folders(self.spark, self.tables[table_name], folders)

    def read_latest(self, table_name: str) -> DataFrame:
        """Read the latest snapshot of a table that every batch writes in full."""
        return self.read(table_name, self.batches()[-1:])

    def release(self, batch_numbers: Iterable[int]) -> None:
        """Delete the data of superseded batches, skipping any not written by this instance."""
        for number in self._written_here.keys() & batch_numbers:
            self._written_here.pop(number).remove()


def read_parquet_folders(
    spark: SparkSession, schema: Schema, folders: Sequence[str]
) -> DataFrame:
    if not folders:
        return empty_table(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(*folders)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    Each batch stores only its own rows, so its write cost is independent of table size. Reads
    return the latest row per key. Changes are compacted into a full snapshot every `FOLD_EVERY`
    batches.
    """

    FOLD_EVERY = 16

    def __init__(
        self, spark: SparkSession, root: str, schema: Schema, keys: Sequence[str]
    ) -> None:
        self._store = BatchStore(spark, root, {"full": schema, "changes": schema})
        self._keys = list(keys)

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, which must have unique keys. The input is evaluated exactly once."""
        live_batches = self._live_batches()
        with self._store.new_batch() as batch:
            self._store.write(batch, "changes" if live_batches else "full", df)
        if len(live_batches) >= self.FOLD_EVERY:
            with self._store.new_batch() as batch:
                self._store.write(batch, "full", self.read())
            # Retain the previous snapshot and its deltas for in-flight readers.
            self._store.release(range(live_batches[0].number))

    def read(self) -> DataFrame:
        """Return the latest row per key. Only deltas since the last snapshot are deduplicated."""
        live_batches = self._live_batches()
        snapshot = self._store.read("full", live_batches[:1])
        deltas = [
            self._store.read("changes", [batch]).withColumn("batch", lit(batch.number))
            for batch in live_batches[1:]
        ]
        if not deltas:
            return snapshot
        latest_changes = (
            reduce(DataFrame.unionByName, deltas)
            .groupBy(*self._keys)
            .agg(max_by(struct(*snapshot.columns), "batch").alias("row"))
            .select("row.*")
        )
        return latest_changes.unionByName(
            snapshot.join(latest_changes, self._keys, "left_anti")
        )

    def _live_batches(self) -> list[Batch]:
        """Return the latest snapshot batch and all subsequent batches."""
        batches = self._store.batches()
        for position in reversed(range(len(batches))):
            if storage.exists(batches[position].path("full")):
                return batches[position:]
        return []
