"""Parsing and validation of raw price rows, with rejection reasons for invalid rows.

All transformations are row-wise, so they need no shuffle and also work on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from basketline.functions.parsing import (
    STANDARD_NOTATION,
    Notation,
    null_if_missing,
    parse_date,
    parse_number,
)
from basketline.schemas import PRICES, RAW_PRICES, require_columns

UNKNOWN_SHOP = "unknown"
CATEGORY_FILLER = -1

_TEXT_COLUMNS = ("product_id", "category_id", "name")


def _as_string(name: str) -> Column:
    return col(name).cast("string")


def parse_prices(
    raw: DataFrame, keep: Sequence[str] = (), notation: Notation = STANDARD_NOTATION
) -> DataFrame:
    """Parse the five price columns, passing `keep` through. Unparseable values become null."""
    require_columns(raw, [*RAW_PRICES, *keep])
    parsed = struct(
        *(null_if_missing(_as_string(name)).alias(name) for name in _TEXT_COLUMNS),
        parse_number(_as_string("price"), notation.currency_marks).alias("price"),
        parse_date(_as_string("change_date"), notation.date_layouts).alias("date"),
    )
    # The generator blocks predicate pushdown. With a plain projection, every downstream filter
    # on price or date would parse the text again.
    return raw.select(*keep, inline(array(parsed)))


def has_date() -> Column:
    return col("date").isNotNull()


def has_valid_price() -> Column:
    return col("price").isNotNull() & (col("price") > 0)


def has_required_ids() -> Column:
    return col("product_id").isNotNull() & col("category_id").isNotNull()


def is_valid_row() -> Column:
    """Check whether a row from `parse_prices` is valid. The result is never null."""
    return has_required_ids() & has_valid_price() & has_date()


def clean_prices(
    raw: DataFrame, keep: Sequence[str] = (), notation: Notation = STANDARD_NOTATION
) -> DataFrame:
    """Return parsed rows with both IDs, a positive price and a valid date. Duplicates are kept."""
    return (
        parse_prices(raw, keep, notation).filter(is_valid_row()).select(*keep, *PRICES)
    )


def get_rejected_prices(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the raw rows that `clean_prices` drops, each with all of its rejection `reasons`."""
    require_columns(raw, [*RAW_PRICES, *keep])
    parsed = parse_prices(raw.withColumn("sent", struct(*RAW_PRICES)), [*keep, "sent"])
    missing = {
        name: null_if_missing(_as_string(f"sent.{name}")).isNull()
        for name in RAW_PRICES
    }
    checks = {
        "missing_product_id": missing["product_id"],
        "missing_category_id": missing["category_id"],
        "missing_price": missing["price"],
        "bad_price": ~missing["price"] & col("price").isNull(),
        "non_positive_price": col("price") <= 0,
        "missing_date": missing["change_date"],
        "bad_date": ~missing["change_date"] & ~has_date(),
    }
    reasons = array_compact(
        array(*(when(failed, reason) for reason, failed in checks.items()))
    )
    return parsed.filter(~is_valid_row()).select(
        *keep, "sent.*", reasons.alias("reasons")
    )


def has_shop() -> Column:
    return null_if_missing(col("shop")).isNotNull()


def shop_or_unknown() -> Column:
    return coalesce(null_if_missing(col("shop")), lit(UNKNOWN_SHOP))


def fill_missing(df: DataFrame) -> DataFrame:
    """Replace nulls, NaNs and missing-value markers in string and numeric columns with -1."""
    positional = df.toDF(*(f"column_{position}" for position in range(len(df.columns))))
    string_cols = [name for name, dtype in positional.dtypes if dtype == "string"]
    return (
        positional.withColumns(
            {name: null_if_missing(col(name)) for name in string_cols}
        )
        .fillna(CATEGORY_FILLER)
        .fillna(str(CATEGORY_FILLER))
        .toDF(*df.columns)
    )
