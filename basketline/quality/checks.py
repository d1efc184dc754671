"""Preflight checks that validate a configuration before running the ingest and index jobs."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    to_json,
)

from basketline.config import DEFAULT_CONFIG, IndexConfig
from basketline.errors import CheckFailedError, MissingColumnsError
from basketline.functions.numeric import sum_or_zero
from basketline.operators import index
from basketline.sources.csv_files import OK, audit_archive
from basketline.sources.database import READ_ERRORS
from basketline.sources.listing import is_directly_in_folder
from basketline.sources.scratch import materialize
from basketline.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckConfig:
    """The ingest folder and index configuration to validate."""

    folder: str
    config: IndexConfig = DEFAULT_CONFIG


def run_input_checks(tables: Tables, settings: Mapping[str, CheckConfig]) -> DataFrame:
    """Run five checks per `setting`, returning `check_name`, `found` and `passed` for each.

    Dimension tables pass if every value is readable; the other checks require a non-zero count.
    Read errors are reported as failed checks with a count of zero instead of being raised.
    """

    def run_check(
        check_names: list[str], count_fn: Callable[[], DataFrame], min_count: int
    ) -> DataFrame:
        try:
            counts, passed = (
                materialize(count_fn().toDF(*check_names)),
                col("found") >= min_count,
            )
        except (*READ_ERRORS, MissingColumnsError) as error:
            log.error("the input of check %s cannot be read: %s", check_names[0], error)
            counts = tables.spark.range(1).select(
                *(col("id").alias(name) for name in check_names)
            )
            passed = lit(False)
        return counts.unpivot([], check_names, "check_name", "found").withColumn(
            "passed", passed
        )

    dimension_checks = [
        run_check(
            ["products"], lambda: _count_readable_rows(tables.products), min_count=0
        ),
        run_check(
            ["categories"], lambda: _count_readable_rows(tables.categories), min_count=0
        ),
    ]
    checks = (
        check.select(lit(name).alias("setting"), "*")
        for name, setting in settings.items()
        for check in (
            *dimension_checks,
            run_check(
                ["price_files"],
                partial(_count_valid_files, tables, setting),
                min_count=1,
            ),
            run_check(
                ["joined_rows", "index_rows"],
                partial(_count_index_rows, tables, setting),
                min_count=1,
            ),
        )
    )
    return reduce(DataFrame.unionByName, checks)


def require_passed(checks: DataFrame) -> None:
    """Raise `CheckFailedError` for the first failed check, if any."""
    failure = checks.filter(~col("passed")).orderBy("setting", "check_name").first()
    if failure:
        raise CheckFailedError(
            failure.check_name, f"found {failure.found} under '{failure.setting}'"
        )


def _count_readable_rows(df: DataFrame) -> DataFrame:
    """Count rows while decoding every value; a plain count would only read the Parquet footers."""
    return df.agg(count(to_json(struct("*"))))


def _count_valid_files(tables: Tables, setting: CheckConfig) -> DataFrame:
    files = audit_archive(
        tables.price_files.filter(is_directly_in_folder(setting.folder))
    ).files
    return files.agg(count_if(col("status") == OK))


def _count_index_rows(tables: Tables, setting: CheckConfig) -> DataFrame:
    relatives = index.compute_price_relatives(
        index.aggregate_prices(tables.prices, "month", setting.config)
    )
    joined = index.join_weights(
        relatives, index.get_basket_weights(tables.categories, setting.config.level)
    )
    return joined.agg(sum_or_zero("listings"), count_distinct("time_period"))
