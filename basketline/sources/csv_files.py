"""Audit and read CSV files with varying encodings, headers and data quality issues.

A Spark CSV scan assumes a single encoding and column order, and cannot skip a whole malformed file.
Tasks therefore decode each file once, collect audit stats and find its record boundaries. Spark
materializes the result, assigns each file the first matching status below, and parses valid files.

    undecodable     the file contains bytes that are invalid in its encoding
    empty           the file is empty or contains only blank lines
    malformed       a quote is never closed, or a record has more fields than the header
    no_rows         the file contains only a header
    missing_column  the header lacks a required column
    ok              none of the above
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bool_and,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    nullif,
    posexplode_outer,
    size,
    try_element_at,
    when,
)

from basketline.functions.parsing import null_if_missing
from basketline.operators.lookup import LookupTable
from basketline.schemas import RAW_PRICES
from basketline.sources.csv_text import (
    ends_in_quotes,
    find_records,
    max_field_count,
    split_fields,
)
from basketline.sources.encoding import to_utf8
from basketline.sources.listing import flat_map_files
from basketline.sources.pieces import (
    SPLIT_BYTES,
    SPLIT_SCHEMA,
    archive_to_splits,
    read_split,
    split_files,
)
from basketline.sources.scratch import materialize

OK = "ok"
NO_ROWS = "no_rows"
MISSING_COLUMN = "missing_column"

PRICE_COLUMNS = tuple(RAW_PRICES)
AUDIT_COLUMNS = ("path", "size_bytes", "encoding", "status", "header", "data_rows")

# A decoded split has one row per batch of `records`; `offset` is the index of the batch's first record.
# The audit stats for the whole split are repeated on every row.
_AUDIT_STATS_SCHEMA = {
    "decodable": "boolean",
    "closed": "boolean",
    "record_count": "bigint",
    "widest": "bigint",
    "first_record": "string",
}
_DECODED_SCHEMA = {
    **SPLIT_SCHEMA,
    **_AUDIT_STATS_SCHEMA,
    "offset": "bigint",
    "records": "array<string>",
}
_RECORDS_PER_ROW = 128


@dataclass(frozen=True)
class AuditedFiles:
    """Decoded file splits, each tagged with its file-level audit status."""

    pieces: DataFrame

    @property
    def files(self) -> DataFrame:
        """One row per file: its size, encoding, status, header and number of data rows."""
        return self.pieces.filter(_is_file_start()).select(*AUDIT_COLUMNS)

    @property
    def skipped(self) -> DataFrame:
        """The `path` and `status` of every file that is not `ok`."""
        return self.files.filter(col("status") != OK).select("path", "status")

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Return `path` and `columns`, resolved by header name, for each data record in the `ok` files.

        Field values are preserved verbatim. They are null if the file lacks the column, the record
        has too few fields, or the text is a missing-value marker.
        """
        batches_df = self.pieces.select(
            "path", _header_positions(columns), _data_records()
        )
        return _parse_records(
            batches_df.withColumn("record", explode("data")), ["path"], columns
        )

    def statuses_and_records(self, columns: Sequence[str]) -> DataFrame:
        """Return records and file statuses in one pass, with `status` set on exactly one row per file.

        Status-only rows have null data columns and `is_record` set to false.
        """
        status = when(_is_file_start(), col("status")).alias("status")
        df = self.pieces.select(status, _header_positions(columns), _data_records())
        df = df.select(
            "status", "places", posexplode_outer("data").alias("number", "record")
        )
        first_row_status = when(coalesce("number", lit(0)) == 0, col("status"))
        df = df.withColumns(
            {"status": first_row_status, "is_record": col("number").isNotNull()}
        )
        return _parse_records(df, ["status", "is_record"], columns)


def audit_files(
    listing_df: DataFrame,
    required: Sequence[str] = PRICE_COLUMNS,
    encoding: str | None = None,
    piece_bytes: int = SPLIT_BYTES,
) -> AuditedFiles:
    """Audit the listed files. Corrupt files are flagged with a status and never fail the job."""
    splits_df, has_multi_split_files = split_files(listing_df, encoding, piece_bytes)
    decoded_df = materialize(_with_status(_decode_splits(splits_df), required))
    if not has_multi_split_files:
        return AuditedFiles(decoded_df)
    is_whole_file = col("end") - col("start") == col("size_bytes")
    multi_split_df = _with_status(
        _aggregate_file_stats(decoded_df.filter(~is_whole_file)), required
    )
    return AuditedFiles(decoded_df.filter(is_whole_file).unionByName(multi_split_df))


def audit_archive(
    archive_df: DataFrame, required: Sequence[str] = PRICE_COLUMNS
) -> AuditedFiles:
    """Audit files stored in a table's `path` and `content` columns, lazily and without a shuffle."""
    return AuditedFiles(
        _with_status(_decode_splits(archive_to_splits(archive_df)), required)
    )


def _decode_splits(splits_df: DataFrame) -> DataFrame:
    return flat_map_files(splits_df, _decode_split, _DECODED_SCHEMA).withColumn(
        "header_start", col("start")
    )


def _decode_split(piece: dict) -> Iterator[tuple]:
    encoding, is_decodable, text = to_utf8(read_split(piece), piece["encoding"])
    records = find_records(text)
    split_values = itemgetter(*SPLIT_SCHEMA)({**piece, "encoding": encoding})
    first_record = records[0] if records else None
    audit_stats = (
        is_decodable,
        not ends_in_quotes(text),
        len(records),
        max_field_count(text),
        first_record,
    )
    for offset in range(0, max(len(records), 1), _RECORDS_PER_ROW):
        yield (
            *split_values,
            *audit_stats,
            offset,
            records[offset : offset + _RECORDS_PER_ROW],
        )


def _aggregate_file_stats(splits_df: DataFrame) -> DataFrame:
    """Replace split-level audit stats with file-level aggregates."""
    non_empty_start = when(col("record_count") > 0, col("start"))
    stats_df = splits_df.groupBy("location").agg(
        bool_and("decodable").alias("decodable"),
        bool_and("closed").alias("closed"),
        F.sum(when(col("offset") == 0, col("record_count"))).alias("record_count"),
        F.max("widest").alias("widest"),
        min_by("first_record", non_empty_start).alias("first_record"),
        F.min(non_empty_start).alias("header_start"),
        F.count("*").alias("rows"),
    )
    return LookupTable(stats_df, ["location"], "rows").join(
        splits_df.drop(*_AUDIT_STATS_SCHEMA, "header_start")
    )


def _with_status(splits_df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Add `status`, `header` and `data_rows` columns derived from the audit stats."""
    header = col("header")
    count = col("record_count")
    parse_error = (
        when(~col("decodable"), "undecodable")
        .when(count == 0, "empty")
        .when(~col("closed") | (col("widest") > size(header)), "malformed")
    )
    missing_cols = array_except(lit(list(required)).cast("array<string>"), header)
    parsed_status = (
        when(count == 1, NO_ROWS)
        .when(size(missing_cols) > 0, MISSING_COLUMN)
        .otherwise(OK)
    )
    return splits_df.withColumn(
        "header", split_fields(col("first_record"))
    ).withColumns(
        {
            "status": coalesce(parse_error, parsed_status),
            "header": when(parse_error.isNull(), header),
            "data_rows": when(parse_error.isNull(), count - 1),
        }
    )


def _is_file_start() -> Column:
    return (col("start") == 0) & (col("offset") == 0)


def _data_records() -> Column:
    has_header = (col("start") == col("header_start")) & (col("offset") == 0)
    data = F.slice("records", 1 + has_header.cast("int"), _RECORDS_PER_ROW)
    return when(col("status") == OK, data).alias("data")


def _header_positions(columns: Sequence[str]) -> Column:
    """Return each column's 1-based position in the file's header, or null if it is missing."""
    positions = (nullif(array_position("header", name), lit(0)) for name in columns)
    return array(*positions).cast("array<int>").alias("places")


def _parse_records(
    df: DataFrame, passthrough_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    fields_df = df.select(
        *passthrough_cols, "places", split_fields(col("record")).alias("fields")
    )
    values = (try_element_at("fields", col("places")[i]) for i in range(len(columns)))
    return fields_df.select(*passthrough_cols, *map(null_if_missing, values)).toDF(
        *passthrough_cols, *columns
    )
