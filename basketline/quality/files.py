"""Audits of the delivered file archive, a table of `path`, `modified_at` and `content`."""

import hashlib
import io
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, sha2, struct

from basketline.operators.cleaning import is_valid_row, parse_prices
from basketline.operators.lookup import LookupTable
from basketline.sources.csv_files import OK, PRICE_COLUMNS, audit_archive
from basketline.sources.encoding import detect_encoding, iter_normalized_text
from basketline.sources.listing import (
    ANY_CASE_CSV,
    is_directly_in_folder,
    limit_arrow_batch_size,
)
from basketline.sources.scratch import materialize

_TWO_LINES_PATTERN = re.compile(r"\n*+[^\n]++\n++[^\n]")


def ingest_summary(archive: DataFrame, folder: str) -> DataFrame:
    """Return a one-row summary of the file and row counts from a dry-run ingest of the folder."""
    rows = audit_archive(
        archive.filter(is_directly_in_folder(folder))
    ).statuses_and_records(PRICE_COLUMNS)
    is_processed = col("status") == OK
    return parse_prices(rows, keep=["status", "is_record"]).agg(
        count("status").alias("files_found"),
        count_if(is_processed).alias("files_processed"),
        count_if(~is_processed).alias("files_skipped"),
        count_if("is_record").alias("rows_read"),
        count_if(is_valid_row()).alias("rows_kept"),
    )


def find_duplicate_files(archive: DataFrame, folder: str) -> DataFrame:
    """Find files that duplicate an earlier file, ignoring name, encoding and line endings.

    `original_path` is the earliest file with the same text, and `same_bytes` indicates whether the
    two are byte-identical. Files are compared by SHA-256, so only digests are shuffled.
    """
    text_digest_udf = arrow_udf(_text_digests, "binary")
    digests = archive.filter(is_directly_in_folder(folder, ANY_CASE_CSV)).select(
        "modified_at",
        "path",
        sha2("content", 256).alias("byte_digest"),
        text_digest_udf("content").alias("text_digest"),
    )
    with limit_arrow_batch_size(archive.sparkSession):
        digests = materialize(digests).filter(col("text_digest").isNotNull())
    originals = (
        digests.groupBy("text_digest")
        .agg(
            F.min(struct("modified_at", "path", "byte_digest")).alias("original"),
            count("*").alias("deliveries"),
        )
        .filter(col("deliveries") > 1)
    )
    return (
        LookupTable(originals, ["text_digest"], row_count="deliveries")
        .join(digests)
        .filter(col("path") != col("original.path"))
        .select(
            "path",
            col("original.path").alias("original_path"),
            (col("byte_digest") == col("original.byte_digest")).alias("same_bytes"),
        )
    )


def _text_digests(contents: pa.Array) -> pa.Array:
    return pa.array(
        (_text_digest(content.as_py()) for content in contents), pa.binary()
    )


def _text_digest(content: bytes) -> bytes | None:
    """Return the SHA-256 digest of the normalized text.

    Returns None for a file with fewer than two non-empty lines, which has no prices to duplicate.
    """
    stream = io.BytesIO(content)
    encoding, _ = detect_encoding(stream)
    text = "".join(iter_normalized_text(stream, encoding))
    return (
        hashlib.sha256(text.encode()).digest()
        if _TWO_LINES_PATTERN.match(text)
        else None
    )
