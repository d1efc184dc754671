"""Read the product and category dimension tables from CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketline import schemas
from basketline.errors import CheckFailedError
from basketline.sources.csv_files import NO_ROWS, OK, AuditedFiles, audit_files
from basketline.sources.listing import list_files

PRODUCT_KEYS = ("product_id", "category_id")
BASKET_COLUMNS = tuple(schemas.INDEX_WEIGHTS)


def check_dimension(
    spark: SparkSession, path: str, check_name: str, required: Sequence[str]
) -> tuple[AuditedFiles, list[str]]:
    """Validate a CSV file or a folder of part files and return the audit result and header.

    Unlike price files, dimension files cannot be skipped. Raises `CheckFailedError` for
    `check_name` if no files are found or any file is unreadable.
    """
    audited = audit_files(list_files(spark, path), required)
    is_readable = col("status").isin(OK, NO_ROWS)
    file_audit = (
        audited.files.withColumn("readable", is_readable)
        .orderBy("readable", "path")
        .first()
    )
    if file_audit is None:
        raise CheckFailedError(check_name, f"there is no CSV file at {path}")
    if not file_audit.readable:
        raise CheckFailedError(
            check_name, f"{file_audit.path} cannot be read: {file_audit.status}"
        )
    return audited, file_audit.header


def read_dimension(
    spark: SparkSession, path: str, check_name: str, required: Sequence[str]
) -> DataFrame:
    """Validate a dimension with `check_dimension` and read all its columns as strings."""
    audited, header = check_dimension(spark, path, check_name, required)
    return audited.records(header).toDF("_file", *header).drop("_file")


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Read the product schema columns present in the file, cast to their declared types."""
    return _cast_present_columns(
        read_dimension(spark, path, "products", PRODUCT_KEYS), schemas.PRODUCTS
    )


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read the category schema columns present in the file, cast to their declared types."""
    return _cast_present_columns(
        read_dimension(spark, path, "categories", BASKET_COLUMNS), schemas.CATEGORIES
    )


def _cast_present_columns(df: DataFrame, schema: schemas.Schema) -> DataFrame:
    present_schema = {
        name: dtype for name, dtype in schema.items() if name in df.columns
    }
    return schemas.conform_to_schema(df, present_schema)
