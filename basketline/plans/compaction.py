"""Compaction of the small files that incremental loads leave in month partitions."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from basketline.errors import CheckFailedError
from basketline.sources.monthly import month_partition_key

TARGET_FILE_BYTES = 128 << 20


def get_monthly_file_stats(
    prices: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return the number of source `files`, `small` files and total `bytes` per `month`.

    A file is small if it is under a quarter of the target size. Only the date column is scanned.
    """
    if not prices.inputFiles():
        metadata = struct(lit("").alias("file_path"), lit(0).alias("file_size"))
    else:
        metadata = prices.metadataColumn("_metadata")
    files_df = prices.select(
        month_partition_key().alias("month"),
        metadata["file_path"],
        metadata["file_size"],
    )
    return (
        files_df.toDF("month", "path", "size")
        .distinct()
        .groupBy("month")
        .agg(
            count("*").alias("files"),
            count_if(4 * col("size") < target_bytes).alias("small"),
            F.sum("size").alias("bytes"),
        )
    )


def plan_target_file_counts(prices: DataFrame, target_bytes: int) -> dict[str, int]:
    """Return a reduced target file count for each month with more than one small file."""
    fragmented_df = get_monthly_file_stats(prices, target_bytes).filter(
        col("small") > 1
    )
    return {
        row.month: min(math.ceil(row.bytes / target_bytes), row.files - 1)
        for row in fragmented_df.collect()
    }


def write_compacted(prices: DataFrame, file_counts: dict[str, int], path: str) -> None:
    """Write each month as its target number of evenly sized files and verify the checksum."""
    partition_offsets = list(accumulate(file_counts.values(), initial=0))
    num_files, first_partition = (
        map_from_arrays(lit(list(file_counts)), lit(monthly_values))[
            month_partition_key()
        ]
        for monthly_values in (list(file_counts.values()), partition_offsets[:-1])
    )
    # Hash the file path and row index so duplicates spread evenly and retries are deterministic.
    metadata = prices.metadataColumn("_metadata")
    partition_id = first_partition + pmod(
        xxhash64(metadata["file_path"], metadata["row_index"]), num_files
    )
    assigned_df = prices.withColumns(
        {"month": month_partition_key(), "task": partition_id.cast("int")}
    )
    repartitioned_df = assigned_df.repartitionById(partition_offsets[-1], "task").drop(
        "task"
    )
    repartitioned_df.write.partitionBy("month").option("maxRecordsPerFile", 0).parquet(
        path
    )

    written_df = prices.sparkSession.read.schema(prices.schema).parquet(path)
    if _compute_checksum(written_df.select(*prices.columns)) != _compute_checksum(
        prices
    ):
        raise CheckFailedError(
            "compaction", "the new files do not hold the rows of the old ones"
        )


def _compute_checksum(df: DataFrame) -> Row:
    """Return the row count and sum of row hashes, to detect missing, added or changed rows."""
    null_flags = (col(name).isNull() for name in df.columns)
    row_hash = xxhash64(*df.columns, *null_flags).cast("decimal(38)")
    return df.agg(count("*"), F.sum(row_hash)).first()
