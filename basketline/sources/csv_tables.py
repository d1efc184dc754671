"""Read and write UTF-8 CSV tables with a known schema using Spark's built-in CSV source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketline.functions.parsing import DATE_FORMAT
from basketline.schemas import Schema, to_ddl
from basketline.sources import storage
from basketline.sources.scratch import materialize, release

# Escape quotes by doubling them. Preserve whitespace, backslashes, line breaks and NUL characters.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Each part file is read by a single task. This limit is about 100 MB of price rows.
PART_ROWS = 1_500_000

_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging-",
)


def read_csv_table(
    spark: SparkSession, path: str, schema: Schema, multi_line: bool = True
) -> DataFrame:
    """Read a CSV file or a folder of part files. The scan fails on a header/schema mismatch.

    Fields may contain line breaks, so each file is read by a single task. For a large file with no
    multiline fields, disable `multi_line` so Spark can split it across tasks.
    """
    reader = spark.read.schema(to_ddl(schema)).options(**DIALECT)
    return reader.csv(
        str(path), multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )


def write_csv_table(df: DataFrame, path: str, part_rows: int = PART_ROWS) -> str:
    """Write a DataFrame of any size as CSV part files, overwriting any existing table.

    New rows are materialized before an existing table is overwritten, so a failed computation
    leaves it intact and `df` can safely read from it. The write fails if the path contains anything
    other than Spark output, to protect unrelated data. Each part file has at most `part_rows` rows,
    regardless of partition skew.
    """
    path = storage.qualify_path(df.sparkSession, path)
    target = storage.get_file_info(path)
    entries = [target] if target.is_file else storage.list_folder(path)
    unexpected_files = [
        e.base_name
        for e in entries
        if not e.base_name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"will not overwrite {path}: {unexpected_files[0]} is not a part of a table"
        )
    staged = materialize(df) if entries else df
    staged.write.mode("overwrite").options(**DIALECT, maxRecordsPerFile=part_rows).csv(
        path
    )
    if entries:
        release(staged)
    return path


def write_csv_file(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> str:
    """Write a small DataFrame, such as a report, to a single CSV file and return its path.

    An existing file is replaced only once the new one is complete, so `df` can safely read from it.
    """
    path = storage.qualify_path(df.sparkSession, path)
    coalesced = df.coalesce(1)
    if order_by:
        coalesced = coalesced.sortWithinPartitions(*order_by)
    with storage.staging_beside(path) as staging_path:
        parts_path = f"{staging_path}/parts"
        coalesced.write.options(**DIALECT, maxRecordsPerFile=0, compression="none").csv(
            parts_path
        )
        (part_file,) = (
            entry
            for entry in storage.list_folder(parts_path)
            if entry.extension == "csv"
        )
        storage.publish(f"{parts_path}/{part_file.base_name}", path)
    return path
