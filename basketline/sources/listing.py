"""File listings as DataFrames, and helpers for applying a Python function to each file.

A listing has the columns `location` (the full file path), `path` (the parent folder and file name,
which identify the file in reports and ledgers) and `size_bytes`. Listings come from Spark's file
source, which skips empty files and names that start with a dot or an underscore. Delivery reports
must include those files too, so a separate task scans the folder for them.
"""

import math
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index, unix_millis
from pyspark.sql.streaming import DataStreamReader

from basketline.memory import trimmed
from basketline.schemas import Schema, to_ddl, empty_table
from basketline.session import session_setting
from basketline.sources import storage
from basketline.sources.scratch import materialize

LISTING_SCHEMA: Schema = {
    "location": "string",
    "path": "string",
    "size_bytes": "bigint",
}

LOWER_CASE_CSV = r"\.csv"
ANY_CASE_CSV = r"\.[cC][sS][vV]"

TASK_BYTES = 256 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 16 << 10
_FILE_METADATA_SCHEMA: Schema = {
    "name": "string",
    "size_bytes": "bigint",
    "modified_ms": "bigint",
}
_HIDDEN_FILE_PATTERN = "^[._]"
_BATCH_ROWS = 512
_BATCH_BYTES = 2 << 20
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
}


def list_files(
    spark: SparkSession, path: str, suffix: str = LOWER_CASE_CSV
) -> DataFrame:
    """List the files directly in a folder whose names end with the regex `suffix`.

    A file path lists only that file, and a missing path returns an empty listing. No files are
    opened. The `modified_ms` column holds each file's last modification time.
    """
    path = storage.qualify_path(spark, path)
    file_info = storage.get_file_info(path)
    if file_info.is_file:
        metadata_df = spark.range(1, numPartitions=1).select(
            *map(lit, _to_metadata_row(file_info))
        )
        return to_listing(
            metadata_df.toDF(*_FILE_METADATA_SCHEMA), posixpath.dirname(path)
        )
    if not storage.exists(path):
        return to_listing(empty_table(spark, _FILE_METADATA_SCHEMA), path)
    files_df = list_source_files(load_file_source(spark.read, path), path).unionByName(
        list_empty_and_hidden_files(spark, path)
    )
    with session_setting(
        spark, "spark.sql.files.openCostInBytes", str(OPEN_COST_BYTES)
    ):
        return materialize(files_df.filter(has_suffix(suffix)))


def load_file_source(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Load the CSV files under a folder as a batch or streaming source for `list_source_files`."""
    # Recursive lookup disables partition discovery, which would treat subfolders as partitions.
    return (
        reader.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True)
        .load(re.sub(r"[][{}*?\\]", r"\\\g<0>", folder))
    )


def list_source_files(source_df: DataFrame, folder: str) -> DataFrame:
    """List the source's non-empty, non-hidden files that are directly in `folder`."""
    folder_prefix = lit(f"{storage.get_file_info(folder).path}/")
    top_level_df = source_df.filter(
        col("path").endswith(concat(folder_prefix, file_name()))
    )
    data_files_df = top_level_df.filter(
        (col("length") > 0) & ~file_name().rlike(_HIDDEN_FILE_PATTERN)
    )
    metadata_df = data_files_df.select(
        file_name(), "length", unix_millis("modificationTime")
    )
    return to_listing(metadata_df.toDF(*_FILE_METADATA_SCHEMA), folder)


def list_empty_and_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the folder's empty and hidden files, regardless of suffix."""

    def scan_folder(_: dict) -> Iterator[tuple]:
        for entry in storage.iter_folder(folder):
            if entry.is_file and (
                entry.size == 0 or re.match(_HIDDEN_FILE_PATTERN, entry.base_name)
            ):
                yield _to_metadata_row(entry)

    return to_listing(
        flat_map_files(
            spark.range(1, numPartitions=1), scan_folder, _FILE_METADATA_SCHEMA
        ),
        folder,
    )


def to_listing(metadata_df: DataFrame, folder: str) -> DataFrame:
    """Build a listing from the `name` and `size_bytes` of files in `folder`."""
    return metadata_df.withColumns(
        {
            "location": concat(lit(f"{folder}/"), "name"),
            "path": concat(lit(f"{posixpath.basename(folder)}/"), "name"),
            "size_bytes": col("size_bytes").cast("bigint"),
        }
    ).drop("name")


def file_name() -> Column:
    return substring_index("path", "/", -1)


def has_suffix(suffix: str) -> Column:
    return col("path").rlike(rf"{suffix}\z")


def is_directly_in_folder(folder: str, suffix: str = LOWER_CASE_CSV) -> Column:
    """Return a predicate that matches the archived files `list_files` would find on disk."""
    path, prefix = col("path"), f"{folder}/"
    # Only the prefix check can be pushed down to a Parquet scan.
    is_direct_child = path.startswith(prefix) & (
        path == concat(lit(prefix), file_name())
    )
    return is_direct_child & has_suffix(suffix)


def estimate_task_count(spark: SparkSession, item_count: int, total_bytes: int) -> int:
    """Estimate how many read tasks are needed to use every core and limit the bytes per task.

    A listing is tiny regardless of the size of its files, so Spark cannot size these tasks itself.
    """
    tasks_by_size = math.ceil((total_bytes + item_count * OPEN_COST_BYTES) / TASK_BYTES)
    return max(
        1, min(item_count, max(tasks_by_size, spark.sparkContext.defaultParallelism))
    )


def flat_map_files(
    files_df: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: Schema
) -> DataFrame:
    """Apply `func` to each input row and return all the rows it yields.

    A row may hold an entire file, so rows are converted to Python objects one at a time.
    """
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in map(trimmed, batches):
            yield from (row.as_py() for row in batch.to_struct_array())

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result for file_row in iter_rows(batches) for result in func(file_row)
        )
        while rows := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return files_df.mapInArrow(map_batches, to_ddl(schema))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches that Spark sends to Python to a few megabytes.

    The default batch size suits small values. With a file in each row, batches reach 64 MB and a
    worker holds several copies of each.
    """
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


def _to_metadata_row(file_info: fs.FileInfo) -> tuple:
    return file_info.base_name, file_info.size, file_info.mtime_ns // 1_000_000
