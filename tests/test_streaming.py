"""Tests that streaming results do not depend on arrival order, batch size, failures or restarts."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from basketline.queries.expected import load_expected_sql
from basketline.schemas import FEED
from basketline.sources.tables import Tables
from basketline.streaming.aggregates import (
    DailyIndex,
    DeliveryRuns,
    LatestPrices,
    SlidingCategoryPrices,
)
from basketline.streaming.folder import FolderIngest
from basketline.streaming.job import read_feed_stream
from basketline.streaming.lines import CleanFeed, PriceAlerts
from tests.price_files import (
    CLEAN_PRICES,
    FILES,
    deliveries,
    parse_csv_file,
    write_files,
)
from tests.support import (
    Stopped,
    create_arrow_table,
    assert_same_rows,
    create_basket_df,
)

# Map each reference query name to (job class, required static table, result reader).
JOBS = {
    "stream_clean_prices": (CleanFeed, None, CleanFeed.read),
    "price_quarantine": (CleanFeed, None, CleanFeed.quarantine),
    "stream_price_alerts": (PriceAlerts, "prices", PriceAlerts.read),
    "stream_cpi_daily": (DailyIndex, "categories", DailyIndex.read),
    "stream_latest_prices": (LatestPrices, None, LatestPrices.read),
    "stream_sliding_category_prices": (
        SlidingCategoryPrices,
        None,
        SlidingCategoryPrices.read,
    ),
    "stream_shop_delivery_runs": (DeliveryRuns, None, DeliveryRuns.read),
}


def stop_before_batch_commit(job, stream_df):
    """Fail after storing a micro-batch but before committing it, so it is replayed on restart."""
    original_store_batch = job.store_batch

    def store_and_fail(batch_df, batch_id):
        original_store_batch(batch_df, batch_id)
        raise Stopped

    job.store_batch = store_and_fail
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.run(stream_df)


def test_deduplicates_out_of_order_replays_without_reading_stored_batches(
    spark, tmp_path
):
    line_ids = [-(2**63), *range(58), 2**63 - 1]
    incoming_ids = random.Random(1).sample(line_ids * 2, 120)
    fields = "p", "A", None, "1", "20260101", None, datetime(2026, 1, 1)
    job = CleanFeed(spark, tmp_path / "job")
    backups = {}
    (tmp_path / "feed").mkdir()
    for batch in range(6):
        rows = create_arrow_table(
            FEED, [(line_id, *fields) for line_id in incoming_ids[batch::6]]
        )
        pq.write_table(rows, tmp_path / "feed" / f"{batch}.parquet")
        job.run(read_feed_stream(spark, tmp_path / "feed"))
        # Corrupt the stored files so any read fails; they are restored after the last batch.
        for file in set(tmp_path.glob("job/batch-*/*/*.parquet")) - backups.keys():
            backups[file] = file.read_bytes()
            file.write_bytes(b"unreadable")
    for file, content in backups.items():
        file.write_bytes(content)
    assert_same_rows(job.read().select("line_id"), zip(line_ids))


def test_late_row_merges_sessions_at_two_day_gap_boundary(spark, tmp_path):
    start = datetime(2026, 3, 7)
    one_second = timedelta(seconds=1)
    times = [start + timedelta(days=days) for days in (0, 2, 4, 6)]
    times[-1] += one_second
    job = DeliveryRuns(spark, tmp_path / "job")
    original_conf = spark.conf.getAll
    (tmp_path / "feed").mkdir()
    for batch, line_ids in enumerate([(0, 2, 3), (1,)]):
        rows = [(n, None, None, None, None, None, "s", times[n]) for n in line_ids]
        pq.write_table(
            create_arrow_table(FEED, rows), tmp_path / "feed" / f"{batch}.parquet"
        )
        job.run(read_feed_stream(spark, tmp_path / "feed"))
    assert_same_rows(
        job.read(), [("s", start, times[2], 3), ("s", times[3], times[3], 1)]
    )
    assert spark.conf.getAll == original_conf


def test_folder_ingest_loads_each_file_once_and_records_it_in_ledger(spark, tmp_path):
    folder = tmp_path / "daily_price"
    names = list(FILES)
    write_files(folder, {name: FILES[name] for name in names[::2]})
    job = FolderIngest(spark, tmp_path / "job", folder)
    stop_before_batch_commit(job, job.arrivals(files_per_batch=6))

    write_files(folder, {name: FILES[name] for name in names[1::2]})
    write_files(folder, {"year=2020/nested.csv": FILES["utf8.csv"]})
    job = FolderIngest(spark, tmp_path / "job", folder)
    query = job.start(job.arrivals(files_per_batch=8), interval="1 second")
    query.processAllAvailable()
    job.sweep()
    query.stop()

    assert_same_rows(job.ledger.prices().drop("path"), CLEAN_PRICES)
    assert_same_rows(
        job.ledger.entries().select("path", "status"),
        [
            (path, parse_csv_file(content)[0])
            for path, content in deliveries(FILES).items()
        ],
    )


def test_hidden_files_are_loaded_during_catch_up_and_while_idle(spark, tmp_path):
    folder = write_files(tmp_path / "daily_price", {"_b.csv": FILES["utf8.csv"]})
    job = FolderIngest(spark, tmp_path / "job", folder, sweep_seconds=1)
    job.run(job.arrivals())
    assert job.read().count() == 1

    query = job.start(job.arrivals(), interval="1 second")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.wait_for, query)
        write_files(tmp_path, {".c.csv": FILES["utf8.csv"]})
        (tmp_path / ".c.csv").rename(f"{folder}/.c.csv")
        loaded_while_idle = any(job.read().count() == 2 for _ in range(500))
        query.stop()
        future.result()
    assert loaded_while_idle


def test_daily_index_stream_handles_empty_series(spark, awkward_folder, tmp_path):
    job = DailyIndex(spark, tmp_path, create_basket_df(spark, []))
    job.run(read_feed_stream(spark, Tables(spark, awkward_folder).path("raw_prices")))
    assert job.read().count() == 0
