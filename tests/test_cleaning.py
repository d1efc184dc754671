import math

import pytest
from pyspark.sql.functions import col, lit

from basketline.errors import MissingColumnsError
from basketline.functions.parsing import parse_date, parse_number
from basketline.operators.cleaning import (
    clean_prices,
    fill_missing,
    get_rejected_prices,
)
from basketline.schemas import RAW_PRICES
from basketline.session import session_setting
from tests.support import assert_same_rows, day, table

VALID_NUMBERS = {
    " 7 ": 7.0,
    "+.5": 0.5,
    "5.": 5.0,
    "-3": -3.0,
    "25E-1": 2.5,
    "007": 7.0,
    "1e-999": 0.0,
}
INVALID_NUMBERS = [
    *"1e999 12.5f 1d 0x1p3 1,299 1_000 １２ inf NaN .".split(),
    "5\n",
    "\t5",
]
VALID_DATES = [
    *("2026-01-02", " 2026-1-2 ", "2026/1/02", "20260102"),
    *("2026/1/2 7:5:0", "2026-01-02 23:59:59"),
]
INVALID_DATES = [
    *(
        "2026-02-30",
        "20261301",
        "0000-01-01",
        "2026-01",
        "2026-01/02",
        "02/01/2026",
        "46012",
    ),
    *(
        "2026-01-02 late",
        "2026-01-02 24:00:00",
        "2026-01-02T10:00:00",
        "20260102 10:00:00",
    ),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def parse(spark, request):
    def apply_parser(parser, texts):
        df = table(spark, {"text": "string"}, zip(texts))
        return dict(df.select("text", parser(col("text"))).collect())

    with session_setting(spark, "spark.sql.ansi.enabled", request.param):
        yield apply_parser


def test_parse_number_accepts_only_finite_decimal_numbers(parse):
    assert parse(
        parse_number, [*VALID_NUMBERS, *INVALID_NUMBERS]
    ) == VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS)


def test_parse_date_accepts_only_valid_dates_in_supported_formats(parse):
    expected = dict.fromkeys(VALID_DATES, day("2026-01-02")) | dict.fromkeys(
        INVALID_DATES
    )
    assert parse(parse_date, expected) == expected


def test_rows_are_cleaned_or_rejected_with_all_reasons(spark):
    valid_row = ("001", "A", "大米", "8", "2025-05-17")
    reasons_by_row = {
        ("", "NA", "x", None, "null"): [
            "missing_product_id",
            "missing_category_id",
            "missing_price",
            "missing_date",
        ],
        ("004", "A", "x", "0", "2025-02-30"): ["non_positive_price", "bad_date"],
        ("005", "A", "x", " ", " "): ["bad_price", "bad_date"],
    }
    raw_df = table(
        spark,
        RAW_PRICES,
        [valid_row, valid_row, (" ", "Z ", "NaN", "5", "20250518"), *reasons_by_row],
    )
    raw_df = raw_df.withColumn("ignored", lit(1))

    cleaned_row = ("001", "A", "大米", 8.0, day("2025-05-17"))
    blank_id_row = (" ", "Z ", None, 5.0, day("2025-05-18"))
    assert_same_rows(clean_prices(raw_df), [cleaned_row, cleaned_row, blank_id_row])
    assert_same_rows(
        get_rejected_prices(raw_df),
        [(*row, reasons) for row, reasons in reasons_by_row.items()],
    )


def test_missing_column_raises_error(spark):
    with pytest.raises(MissingColumnsError, match="missing price"):
        clean_prices(table(spark, RAW_PRICES, []).drop("price"))


def test_fill_missing_handles_strings_numbers_and_dotted_column_names(spark):
    rows = [("01", 0.0), (None, math.nan), ("N/A", None)]
    filled_df = fill_missing(
        table(spark, {"id.text": "string", "weight": "double"}, rows)
    )
    assert filled_df.columns == ["id.text", "weight"]
    assert_same_rows(filled_df, [("01", 0.0), ("-1", -1.0), ("-1", -1.0)])
