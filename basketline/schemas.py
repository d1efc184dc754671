"""Schemas for job input and output tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketline.errors import MissingColumnsError

Schema = Mapping[str, str]

PRICE_FILES: Schema = {
    "path": "string",
    "modified_at": "timestamp_ntz",
    "content": "binary",
}

RAW_PRICES: Schema = {
    "product_id": "string",
    "category_id": "string",
    "name": "string",
    "price": "string",
    "change_date": "string",
}

FEED: Schema = {
    "line_id": "bigint",
    **RAW_PRICES,
    "shop": "string",
    "received_at": "timestamp_ntz",
}

QUARANTINE: Schema = {"line_id": "bigint", **RAW_PRICES, "reasons": "array<string>"}

PRICES: Schema = {
    "product_id": "string",
    "category_id": "string",
    "name": "string",
    "price": "double",
    "date": "date",
}

PRODUCTS: Schema = {
    "product_id": "string",
    "category_id": "string",
    "name": "string",
    "brand": "string",
    "pack_size": "double",
    "pack_unit": "string",
}

CATEGORIES: Schema = {
    "category_id": "string",
    "hierarchy": "string",
    "weight": "double",
    "parent_id": "string",
    "category_name": "string",
}

# Minimum price and category columns required to compute the index.
INDEX_PRICES: Schema = {"category_id": "string", "price": "double", "date": "date"}
INDEX_WEIGHTS: Schema = {
    "category_id": "string",
    "hierarchy": "string",
    "weight": "double",
}

YEARLY_WEIGHTS: Schema = {
    "category_id": "string",
    "weight_year": "int",
    "weight": "double",
}

REPORT: Schema = {
    "time_period_day": "date",
    "cpi_x": "double",
    "cpi_index_day": "double",
    "time_period_month": "date",
    "cpi_y": "double",
    "cpi_index_month": "double",
}

TREND: Schema = {"series": "string", "time_period": "date", "cpi_index": "double"}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = (lit(None).cast(dtype).alias(name) for name, dtype in schema.items())
    return spark.range(1).select(*null_columns).limit(0)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"missing {', '.join(missing)} among columns {df.columns}"
        )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast columns to match the schema. Values that cannot be cast become null."""
    require_columns(df, schema)
    actual_types = dict(df.dtypes)
    return df.select(
        *(
            (
                name
                if actual_types[name] == dtype
                else col(name).try_cast(dtype).alias(name)
            )
            for name, dtype in schema.items()
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
