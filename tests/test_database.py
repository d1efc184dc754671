import pytest

from basketline.queries.loading import table_preview
from basketline.sources.database import Database
from tests.support import connect_duckdb

# The JDBC URL and password are dummy values; no connection is opened.
SETTINGS = """
[defaults]
format = "jdbc"
url = "jdbc:example://prices.invalid/shop"
password_env = "PRICE_DATABASE_PASSWORD"

[tables.commodity_prices]
dbtable = "prices"
numPartitions = 36
"""


def test_config_applies_defaults_and_reads_secrets_from_env(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setenv("PRICE_DATABASE_PASSWORD", "made-up")
    (tmp_path / "database.toml").write_text(SETTINGS)
    database = Database.from_file(spark, tmp_path / "database.toml")
    assert database.tables["commodity_prices"] == {
        "format": "jdbc",
        "url": "jdbc:example://prices.invalid/shop",
        "password": "made-up",
        "dbtable": "prices",
        "numPartitions": 36,
    }
    assert "made-up" not in repr(database)
    assert "No suitable driver" in database.preview("commodity_prices").message


def test_query_parameters_prevent_sql_injection(spark, awkward_folder):
    database = Database.of_folder(spark, awkward_folder)
    sql = "SELECT * FROM Categories WHERE category_id = :id"
    assert database.query(sql, {"id": "A"}).count() == 2
    assert database.query(sql, {"id": "A' OR '1' = '1"}).count() == 0


def test_query_reads_catalog_and_preserves_existing_temp_views(spark, awkward_folder):
    spark.range(3).createTempView("categories")
    try:
        assert (
            Database.of_folder(spark, awkward_folder).query("TABLE categories").count()
            > 3
        )
        assert Database(spark).query("TABLE categories").count() == 3
    finally:
        spark.catalog.dropTempView("categories")


def test_preview_returns_three_complete_rows(spark, sample_folder):
    rows = set(map(tuple, table_preview(spark, sample_folder).collect()))
    assert len(rows) == 3 and rows <= set(
        connect_duckdb(sample_folder).sql("FROM products").fetchall()
    )


@pytest.mark.parametrize(
    ("name", "status"), [("products", "empty"), ("absent", "failed")]
)
def test_preview_distinguishes_empty_table_from_failure(
    spark, empty_folder, name, status
):
    assert Database.of_folder(spark, empty_folder).preview(name).status == status
