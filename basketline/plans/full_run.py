"""End-to-end pipeline from source files to the index report."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from basketline.config import DEFAULT_CONFIG, IndexConfig
from basketline.functions.parsing import STANDARD_NOTATION, Notation
from basketline.plans.ingest import DELIVERY_FOLDER, IngestResult, ingest_files
from basketline.plans.report import IndexReport
from basketline.plans.transcode import transcode_folder
from basketline.schemas import PRICES
from basketline.sources.csv_tables import read_csv_table
from basketline.sources.dimensions import read_categories
from basketline.sources.listing import LOWER_CASE_CSV, to_listing, has_suffix
from basketline.sources.storage import qualify_path

UTF8_FOLDER = "utf"


@dataclass(frozen=True)
class RunResult:
    """The ingestion result and the paths of the report and trend files."""

    ingest: IngestResult
    report: str
    trend: str


def run_pipeline(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    config: IndexConfig = DEFAULT_CONFIG,
    encoding: str | None = None,
    notation: Notation = STANDARD_NOTATION,
) -> RunResult:
    """Transcode and ingest the source files, then write the report and the trend table.

    Every step overwrites its own output, so an interrupted run can simply be rerun. The index
    reads the filled category file, where a missing weight is -1; this is logged as a warning.

    `encoding` applies to source files without a byte-order mark. Only files transcoded in this run
    are ingested; stale copies of source files that have since been removed are ignored.
    """
    utf8_folder = qualify_path(spark, f"{data_folder}/{UTF8_FOLDER}")
    source_folder = f"{data_folder}/{DELIVERY_FOLDER}"
    transcoded_df = transcode_folder(
        spark, source_folder, utf8_folder, source_encoding=encoding
    )
    files_df = transcoded_df.select("file_name", "out_bytes").toDF("name", "size_bytes")
    listing = to_listing(files_df, utf8_folder).filter(has_suffix(LOWER_CASE_CSV))
    ingest_result = ingest_files(listing, data_folder, "utf-8", notation)
    prices = read_csv_table(spark, ingest_result.price_table, PRICES)
    report = IndexReport.calculate(
        prices, read_categories(spark, ingest_result.category_file), config
    )
    return RunResult(
        ingest_result,
        report.write_combined(output_folder),
        report.write_trend(output_folder),
    )
