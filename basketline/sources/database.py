"""Run user-supplied SQL against the configured price database."""

import logging
import os
import tomllib
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from basketline.errors import CheckFailedError
from basketline.sources.tables import TABLE_NAMES, Tables

log = logging.getLogger(__name__)

# Exceptions Spark raises when a table is missing, unreachable or corrupt.
READ_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class Preview:
    """The result of a table preview. `status` is `found`, `empty` or `failed`."""

    table: str
    status: str
    message: str
    rows: DataFrame | None = None

    def require_rows(self) -> DataFrame:
        """Return the preview rows (possibly empty), or raise if the table could not be read."""
        if self.rows is None:
            raise CheckFailedError(self.table, self.message)
        return self.rows


@dataclass(frozen=True)
class Database:
    """A registry of tables and their sources. Unregistered names resolve in the session catalog.

    Each table maps to Spark reader options, including `format`. File sources take a `path`; `jdbc`
    sources take `url`, `dbtable` and partitioning options.
    """

    spark: SparkSession
    tables: Mapping[str, Mapping[str, Any]] = field(default_factory=dict, repr=False)

    @classmethod
    def of_folder(cls, spark: SparkSession, data_folder: str) -> "Database":
        """Create a Database from the Parquet tables in a data folder."""
        tables = Tables(spark, data_folder)
        return cls(spark, {name: {"path": tables.path(name)} for name in TABLE_NAMES})

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Database":
        """Load a TOML config file with one `[tables.<name>]` section per table.

        Options under `[defaults]` apply to every table. A `<name>_env` option reads the value of
        `<name>` from the given environment variable, which keeps passwords out of the file.
        """
        with open(path, "rb") as file:
            config = tomllib.load(file)
        tables = {
            name: _resolve_env_options({**config.get("defaults", {}), **options})
            for name, options in config.get("tables", {}).items()
        }
        return cls(spark, tables)

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            return self.spark.table(name)
        options = dict(self.tables[name])
        return (
            self.spark.read.format(options.pop("format", "parquet"))
            .options(**options)
            .load()
        )

    def query(self, sql: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a Spark SQL query, binding `:name` parameters as values to prevent SQL injection."""
        with ExitStack() as view_stack:
            for name in self.tables:
                if name.lower() in sql.lower():
                    view_stack.enter_context(self._view(name))
            return self.spark.sql(sql, args=dict(parameters or {}))

    def preview(self, name: str, num_rows: int = 3) -> Preview:
        """Fetch a few rows to confirm that a table can be read and has data."""
        try:
            sample = self.table(name).limit(num_rows)
            row_count = len(sample.collect())
        except READ_ERRORS as error:
            log.error("%s cannot be read: %s", name, error)
            return Preview(name, "failed", f"{name} cannot be read: {error}")
        message = (
            f"{name} has data; showing {row_count} rows"
            if row_count
            else f"{name} is empty"
        )
        log.info(message)
        return Preview(name, "found" if row_count else "empty", message, sample)

    @contextmanager
    def _view(self, name: str) -> Iterator[None]:
        """Register a table as a temporary view, restoring any shadowed view on exit."""
        catalog = self.spark.catalog
        has_temp_view = catalog.tableExists(name) and catalog.getTable(name).isTemporary
        shadowed_view = self.spark.table(name) if has_temp_view else None
        self.table(name).createOrReplaceTempView(name)
        try:
            yield
        finally:
            catalog.dropTempView(name)
            if shadowed_view is not None:
                shadowed_view.createTempView(name)


def _resolve_env_options(options: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name.removesuffix("_env"): os.environ[value] if name.endswith("_env") else value
        for name, value in options.items()
    }
