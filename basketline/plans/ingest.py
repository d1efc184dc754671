"""Ingestion of a folder of source price files into one cleaned price table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from basketline.errors import CheckFailedError, MissingColumnsError
from basketline.functions.parsing import STANDARD_NOTATION, Notation
from basketline.operators.cleaning import clean_prices, fill_missing
from basketline.sources import storage
from basketline.sources.csv_files import (
    MISSING_COLUMN,
    OK,
    PRICE_COLUMNS,
    AuditedFiles,
    audit_files,
)
from basketline.sources.csv_tables import write_csv_file, write_csv_table
from basketline.sources.dimensions import (
    BASKET_COLUMNS,
    PRODUCT_KEYS,
    check_dimension,
    read_dimension,
)
from basketline.sources.listing import list_files

log = logging.getLogger(__name__)

# Data folder layout.
DELIVERY_FOLDER = "daily_price"
PRODUCT_FILE = "products.csv"
CATEGORY_FILE = "categories.csv"
PRICE_TABLE = "price.csv"
SKIPPED_TABLE = "skipped_files.csv"


@dataclass(frozen=True)
class IngestResult:
    """Output paths, file counts and row count of an ingestion run."""

    price_table: str
    category_file: str
    files_processed: int
    files_skipped: int
    rows_kept: int


def scan_folder(
    spark: SparkSession,
    folder: str,
    skipped_table: str,
    columns: Sequence[str] = (*PRICE_COLUMNS, "shop"),
    encoding: str | None = None,
) -> DataFrame:
    """Return the raw records of every readable file in a folder, with their source file `path`.

    Skipped files and the reasons for skipping them are listed in the CSV table `skipped_table`.
    """
    audited = audit_files(list_files(spark, folder), required=(), encoding=encoding)
    log.info(
        "skipped files are listed in %s",
        write_csv_table(audited.skipped, skipped_table),
    )
    return audited.records(columns)


def ingest_prices(
    spark: SparkSession,
    data_folder: str,
    delivery_folder: str = DELIVERY_FOLDER,
    encoding: str | None = None,
    notation: Notation = STANDARD_NOTATION,
) -> IngestResult:
    """Rebuild a data folder's price table from all its source files; see `ingest_files`."""
    listing = list_files(spark, f"{data_folder}/{delivery_folder}")
    return ingest_files(listing, data_folder, encoding, notation)


def ingest_files(
    listing: DataFrame,
    data_folder: str,
    encoding: str | None = None,
    notation: Notation = STANDARD_NOTATION,
) -> IngestResult:
    """Rebuild the price table from the listed files, then fill missing values in the category file.

    Unreadable price files are skipped entirely and listed in `SKIPPED_TABLE`. Nothing is written if
    a dimension is unreadable, the categories are not a single file, a readable price file is
    missing a column, or no file has a record.
    """
    spark = listing.sparkSession
    category_file = f"{data_folder}/{CATEGORY_FILE}"
    check_dimension(spark, f"{data_folder}/{PRODUCT_FILE}", "products", PRODUCT_KEYS)
    categories = _read_raw_categories(spark, category_file)

    audited = audit_files(listing, encoding=encoding)
    processed_count, skipped_count = _require_usable_files(audited)

    observation = Observation()
    prices = clean_prices(audited.records(PRICE_COLUMNS), notation=notation)
    observed_df = prices.observe(observation, count("*").alias("rows"))
    price_table = write_csv_table(observed_df, f"{data_folder}/{PRICE_TABLE}")
    skipped_table = write_csv_table(audited.skipped, f"{data_folder}/{SKIPPED_TABLE}")
    row_count = observation.get["rows"]
    log.info("processed %d files and kept %d rows", processed_count, row_count)
    if skipped_count:
        log.warning(
            "skipped %d files, which are listed in %s", skipped_count, skipped_table
        )

    category_file = write_csv_file(fill_missing(categories), category_file)
    return IngestResult(
        price_table, category_file, processed_count, skipped_count, row_count
    )


def rewrite_categories(spark: SparkSession, path: str) -> str:
    """Replace the category file with a UTF-8 copy that has -1 for every missing value.

    All columns are kept as strings to preserve leading zeros in ids. The original stays in place
    until the copy is complete.
    """
    return write_csv_file(fill_missing(_read_raw_categories(spark, path)), path)


def _read_raw_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw categories, requiring a single file so that the filled copy can replace it."""
    if not storage.get_file_info(storage.qualify_path(spark, path)).is_file:
        raise CheckFailedError("categories", f"{path} must be a single CSV file")
    return read_dimension(spark, path, "categories", BASKET_COLUMNS)


def _require_usable_files(audited: AuditedFiles) -> tuple[int, int]:
    """Count the files to process and to skip. Raise if a column is missing or no file is usable."""
    status = col("status")
    processed_count, skipped_count, invalid_file = audited.files.agg(
        count_if(status == OK),
        count_if(status != OK),
        F.min(when(status == MISSING_COLUMN, struct("path", "header"))),
    ).first()
    if invalid_file:
        missing_columns = [
            name for name in PRICE_COLUMNS if name not in invalid_file.header
        ]
        raise MissingColumnsError(
            f"{invalid_file.path} lacks {', '.join(missing_columns)}"
        )
    if not processed_count:
        raise CheckFailedError(
            "price_files", "no readable price file has a data record"
        )
    return processed_count, skipped_count
