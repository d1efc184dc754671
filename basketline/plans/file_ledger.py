"""Incremental ingestion of price files added since the last run."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from basketline.operators.cleaning import clean_prices
from basketline.schemas import PRICES
from basketline.sources.batch_store import BatchStore
from basketline.sources.csv_files import PRICE_COLUMNS, AuditedFiles, audit_files
from basketline.sources.listing import list_files
from basketline.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

_TABLES = {
    "prices": {"path": "string", **PRICES},
    "ledger": {
        "path": "string",
        "run_no": "int",
        "status": "string",
        "rows_loaded": "bigint",
    },
}


class FileLedger:
    """A cleaned price table with a ledger of every file submitted for ingestion.

    A run commits its prices and ledger entries atomically, so each file is loaded exactly once
    even if a run is interrupted. Files are identified by path; a renamed copy is a new file.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._store = BatchStore(spark, root, _TABLES)

    def prices(self) -> DataFrame:
        """Return the cleaned prices with their source file `path`."""
        return self._store.read("prices")

    def entries(self) -> DataFrame:
        """Return one row per file with its run number, audit status and loaded row count."""
        return self._store.read("ledger")

    def ingest_folder(self, folder: str) -> int | None:
        """Ingest the folder's new files; see `ingest`."""
        with scratch_scope(self._store.spark):
            return self.ingest(list_files(self._store.spark, folder))

    def ingest(self, listing: DataFrame) -> int | None:
        """Ingest the listed files that are not in the ledger, without opening the others.

        Return the run number. If there are no new files, write nothing and return None.
        """
        with scratch_scope(self._store.spark):
            new_files_df = materialize(
                listing.join(self.entries(), "path", "left_anti")
            )
            return (
                None
                if new_files_df.isEmpty()
                else self._load(audit_files(new_files_df))
            )

    def _load(self, audited: AuditedFiles) -> int:
        with self._store.new_batch() as batch:
            raw_df = audited.records(PRICE_COLUMNS)
            loaded_df = self._store.write(
                batch, "prices", clean_prices(raw_df, keep=["path"])
            )
            row_counts_df = loaded_df.groupBy("path").count()
            entries_df = audited.files.join(row_counts_df, "path", "left").withColumns(
                {"run_no": lit(batch.number), "rows_loaded": coalesce("count", lit(0))}
            )
            self._store.write(batch, "ledger", entries_df)
        log.info("run %d entered in the ledger at %s", batch.number, self._store.root)
        return batch.number
