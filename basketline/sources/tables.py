"""Input tables, stored as Parquet files or folders in a single data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketline import schemas

TABLE_NAMES = (
    "commodity_prices",
    "raw_prices",
    "price_files",
    "products",
    "categories",
    "basket_weights",
)


@dataclass(frozen=True)
class Tables:
    """Reads the tables in a data folder and validates each against its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: schemas.Schema) -> DataFrame:
        return schemas.conform_to_schema(
            self.spark.read.parquet(self.path(name)), schema
        )

    @property
    def prices(self) -> DataFrame:
        """The stored price history."""
        return self.read("commodity_prices", schemas.PRICES)

    @property
    def feed(self) -> DataFrame:
        """The raw price records as received from the shops."""
        return self.read("raw_prices", schemas.FEED)

    @property
    def raw_prices(self) -> DataFrame:
        """The feed's five price columns, without the delivery metadata."""
        return self.read("raw_prices", schemas.RAW_PRICES)

    @property
    def price_files(self) -> DataFrame:
        """The archive of delivered files, one row per file."""
        return self.read("price_files", schemas.PRICE_FILES)

    @property
    def products(self) -> DataFrame:
        return self.read("products", schemas.PRODUCTS)

    @property
    def categories(self) -> DataFrame:
        return self.read("categories", schemas.CATEGORIES)

    @property
    def yearly_weights(self) -> DataFrame:
        return self.read("basket_weights", schemas.YEARLY_WEIGHTS)
