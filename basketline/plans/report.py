"""Index calculation with input validation and report output."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from basketline.config import DEFAULT_CONFIG, IndexConfig
from basketline.errors import CheckFailedError
from basketline.operators import index
from basketline.quality.index_inputs import count_inputs, log_input_counts
from basketline.schemas import INDEX_PRICES, INDEX_WEIGHTS, conform_to_schema
from basketline.sources.csv_tables import write_csv_file
from basketline.sources.scratch import materialize

log = logging.getLogger(__name__)

REPORT_FILE = "combined_cpi_results.csv"
TREND_FILE = "combined_cpi_trend.csv"


def calculate_index(
    prices: DataFrame,
    categories: DataFrame,
    granularity: str = "month",
    config: IndexConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Calculate the published index series, ordered by period.

    Logs input counts, warns about missing base prices and negative weights, and fails if no
    period remains. The prices are scanned only once.
    """
    sums, weights = _prepare_index_inputs(prices, categories, [granularity], config)
    return index.to_published_series(
        index.build_index_series(sums, weights).orderBy("time_period"), granularity
    )


@dataclass(frozen=True)
class IndexReport:
    """The daily and monthly series, each rebased to its own first period."""

    daily: DataFrame
    monthly: DataFrame

    @classmethod
    def calculate(
        cls,
        prices: DataFrame,
        categories: DataFrame,
        config: IndexConfig = DEFAULT_CONFIG,
    ) -> "IndexReport":
        """Compute both series in one scan, with the same validation as `calculate_index`."""
        granularities = ["day", "month"]
        sums, weights = _prepare_index_inputs(prices, categories, granularities, config)
        series = index.build_index_series(
            index.roll_up(sums, granularities), weights, ["granularity"]
        )
        return cls(*index.split_published_series(materialize(series), granularities))

    @property
    def combined(self) -> DataFrame:
        """The daily series with each day joined to its nearest month."""
        return index.join_daily_to_monthly(self.daily, self.monthly)

    @property
    def trend(self) -> DataFrame:
        """Both series in long format, labelled by series and sharing one time column."""
        return index.build_trend_table(self.daily, self.monthly)

    def write_combined(self, output_folder: str) -> str:
        """Write the combined daily and monthly series to one CSV file and return its path."""
        path = write_csv_file(
            self.combined, f"{output_folder}/{REPORT_FILE}", ["time_period_day"]
        )
        log.info("report written to %s", path)
        return path

    def write_trend(self, output_folder: str) -> str:
        """Write the trend chart data to one CSV file and return its path."""
        sort_columns = ["series", "time_period"]
        path = write_csv_file(self.trend, f"{output_folder}/{TREND_FILE}", sort_columns)
        log.info("trend table written to %s", path)
        return path


def _prepare_index_inputs(
    prices: DataFrame,
    categories: DataFrame,
    granularities: Sequence[str],
    config: IndexConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized sums at the first (finest) granularity and the basket weights."""
    sums = materialize(
        index.aggregate_prices(
            conform_to_schema(prices, INDEX_PRICES), granularities[0], config
        )
    )
    weights = index.get_basket_weights(
        conform_to_schema(categories, INDEX_WEIGHTS), config.level
    )
    counts = log_input_counts(count_inputs(sums, weights, granularities))
    if not all(row.joined_rows for row in counts):
        raise CheckFailedError(
            "joined_rows", "no weighted category has prices in both windows"
        )
    return sums, weights
