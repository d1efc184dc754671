"""Tests for the price index on small inputs with hand-computed expected values."""

import logging
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, when

from basketline.analytics.variants import compute_indexes_by_granularity
from basketline.config import DateWindow, IndexConfig
from basketline.errors import CheckFailedError
from basketline.operators.index import compute_price_index
from basketline.plans.report import IndexReport, calculate_index
from basketline.schemas import REPORT
from basketline.sources.csv_tables import read_csv_table
from basketline.sources.tables import Tables
from tests.support import assert_same_rows, create_basket_df, day, price_table

# The base prices are 12 for A and 25 for B. C has none, and D has no weight.
PRICES = [
    ("p", "A", "2025-05-16", 999.0),
    ("p", "A", "2025-05-17", 8.0),
    ("p", "A", "2025-05-17", 12.0),
    ("p", "B", "2025-05-17", 20.0),
    ("p", "D", "2025-05-17", 5.0),
    ("p", "A", "2025-06-16", 12.0),
    ("p", "B", "2025-06-17", 30.0),
    ("p", "A", "2026-05-17", 16.0),
    ("p", "B", "2026-05-18", 40.0),
    ("p", "C", "2026-05-18", 7.0),
    ("p", "A", "2028-05-15", 18.0),
    ("p", "A", "2028-05-16", 999.0),
]
WEIGHTS = [("A", 0.3), ("B", 0.1), ("C", 0.6)]
MONTHS = {
    "2025-05-01": 82.5,
    "2025-06-01": 105.0,
    "2026-05-01": 140.0,
    "2028-05-01": 150.0,
}
DAYS_AND_NEAREST_MONTHS = [
    ("2025-05-17", 82.5, "2025-06-01"),
    ("2025-06-16", 100.0, "2025-06-01"),
    ("2025-06-17", 120.0, "2025-06-01"),
    ("2026-05-17", 400 / 3, "2026-05-01"),
    ("2026-05-18", 160.0, "2026-05-01"),
    ("2028-05-15", 150.0, "2028-05-01"),
]


def build_index_row(period, cpi):
    return day(period), cpi, 100 * cpi / 82.5


@pytest.fixture
def inputs(spark):
    return price_table(spark, PRICES), create_basket_df(spark, WEIGHTS)


def test_monthly_index_is_sorted_and_logs_input_counts(inputs, caplog):
    with caplog.at_level(logging.INFO, "basketline"):
        rows = calculate_index(*inputs).collect()
    assert_same_rows(rows, [build_index_row(*month) for month in MONTHS.items()])
    assert rows == sorted(rows)
    assert "3 base prices, 9 period means, 3 weights" in caplog.text


def test_report_is_single_sorted_file_overwritten_on_rerun(spark, inputs, tmp_path):
    report = IndexReport.calculate(*inputs)
    report.write_combined(tmp_path / "new" / "output")
    path = report.write_combined(tmp_path / "new" / "output")

    (file,) = (tmp_path / "new" / "output").iterdir()
    assert file == Path(path.removeprefix("file:"))
    header, *lines = file.read_text().splitlines()
    assert header.split(",") == list(REPORT) and lines == sorted(lines)
    assert_same_rows(
        read_csv_table(spark, path, REPORT),
        [
            build_index_row(date, cpi) + build_index_row(month, MONTHS[month])
            for date, cpi, month in DAYS_AND_NEAREST_MONTHS
        ],
    )


@pytest.mark.parametrize(
    ("second_base", "weights", "cpi"),
    [
        pytest.param(None, (1.0, 1.0), 60.0, id="missing base keeps its weight"),
        pytest.param(10.0, (1.0, None), 120.0, id="null weight counts for nothing"),
        pytest.param(None, (0.0, 1.0), 0.0, id="no relative at all"),
        pytest.param(10.0, (1.0, -1.0), None, id="weights cancel"),
        pytest.param(10.0, (3.0, -1.0), 140.0, id="filler acts as a weight"),
        pytest.param(0.0, (1.0, 1.0), None, id="zero base"),
        pytest.param(0.0, (1.0, 0.0), 120.0, id="zero base without weight"),
    ],
)
def test_missing_values_in_one_period(spark, second_base, weights, cpi):
    base_rows = [("p", "A", "2024-01-01", 10.0), ("p", "B", "2024-01-01", second_base)]
    current_rows = [("p", "A", "2026-01-01", 12.0), ("p", "B", "2026-01-01", 8.0)]
    config = IndexConfig(base=DateWindow(day("2024-01-01"), day("2024-12-31")))
    categories = create_basket_df(spark, zip("AB", weights))
    index_df = compute_price_index(
        price_table(spark, base_rows + current_rows), categories, "month", config
    )
    assert_same_rows(index_df, [(day("2026-01-01"), cpi, 100.0 if cpi else None)])


def test_warns_on_missing_base_prices_and_negative_weights(spark, caplog):
    prices = price_table(
        spark, [("p", "A", "2025-06-01", None), ("p", "A", "2027-01-01", 2.0)]
    )
    calculate_index(prices, create_basket_df(spark, [("A", -1.0)]))
    assert "2 of 2 inputs have no base price" in caplog.text
    assert "1 weights are negative" in caplog.text


def test_raises_when_no_category_matches(spark):
    with pytest.raises(CheckFailedError):
        calculate_index(
            price_table(spark, PRICES), create_basket_df(spark, [("C", 1.0)])
        )


def test_rejects_unknown_granularity_and_reversed_date_window(inputs):
    with pytest.raises(ValueError, match="fortnight"):
        calculate_index(*inputs, "fortnight")
    with pytest.raises(ValueError, match="fortnight"):
        compute_indexes_by_granularity(*inputs, ["week", "fortnight"])
    with pytest.raises(ValueError, match="after its end"):
        DateWindow(day("2026-01-02"), day("2026-01-01"))


def test_database_types_are_accepted(inputs):
    prices, categories = inputs
    noon_timestamp = col("date").cast("timestamp_ntz") + expr("INTERVAL 12 HOURS")
    prices = prices.withColumns(
        {"price": col("price").cast("decimal(9,2)"), "date": noon_timestamp}
    )
    prices = prices.drop("product_id", "name")
    categories = categories.withColumn("hierarchy", lit(3))
    assert_same_rows(
        calculate_index(prices, categories),
        [build_index_row(*m) for m in MONTHS.items()],
    )


def test_index_is_invariant_to_units_and_partitioning(spark, sample_folder):
    tables = Tables(spark, sample_folder)
    scaled_price = col("price") * when(col("category_id") == "010101", 100).otherwise(1)
    assert_same_rows(
        compute_price_index(
            tables.prices.withColumn("price", scaled_price).repartition(7),
            tables.categories.withColumn("weight", col("weight") / 1000),
        ),
        compute_price_index(tables.prices, tables.categories),
    )
