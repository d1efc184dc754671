"""Tests that stored tables commit each batch exactly once, even if a job is interrupted."""

import os
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql.functions import count, count_distinct, expr, input_file_name

from basketline.config import BASE_WINDOW, IndexConfig
from basketline.errors import MissingColumnsError
from basketline.functions.parsing import Notation
from basketline.operators import key_filter
from basketline.operators.index import compute_price_index
from basketline.operators.lookup import LookupTable
from basketline.plans.compaction import get_monthly_file_stats
from basketline.plans.file_ledger import FileLedger
from basketline.plans.price_table import PriceTable
from basketline.plans.quarantine import Quarantine
from basketline.plans.refresh import PublishedIndex
from basketline.plans.restatement import RestatedHistory
from basketline.queries.loading import REPAIR_NOTATION
from basketline.schemas import FEED
from basketline.sources import storage
from basketline.sources.batch_store import KeyedTable
from tests.price_files import (
    CLEAN_PRICES,
    FILES,
    HEADER,
    MISSING_PRICE_COLUMN_CSV,
    write_files,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    create_basket_df,
    day,
    price_table,
    stop,
    table,
)

PRICE_HISTORY = [
    ("p", "A", "2025-06-01", 1.0),
    ("p", "A", "2025-06-01", 2.0),
    (None, "A", "2025-06-01", 3.0),
    ("p", "A", "2025-08-01", 4.0),
]
FEED_ROWS = [
    (1, "p", "B", None, "5", "2025-06-01", "s", datetime(2025, 6, 3)),
    (2, "p", "A", "earlier", "6", "2025-06-01", "s", datetime(2025, 6, 2)),
    (3, "p", "A", "new", "7", "2025-07-01", "s", datetime(2025, 7, 2)),
    (4, "p", "A", "rejected", "0", "2025-08-01", "s", datetime(2025, 8, 2)),
]


@contextmanager
def stopped_before_the_marker():
    """Simulate a failure after a job writes its data but before it writes the commit marker."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(storage, "open_output", stop)
        yield


def test_load_commits_once_after_failure_and_retry(spark, tmp_path):
    feed_df = table(spark, FEED, FEED_ROWS)
    with stopped_before_the_marker():
        PriceTable(spark, tmp_path).load("2025/a,b", feed_df)
    prices = PriceTable(spark, tmp_path)
    assert prices.read().count() == 0
    assert [prices.load("2025/a,b", feed_df) for _ in range(2)] == [True, False]
    with pytest.raises(MissingColumnsError):
        prices.load("incomplete", feed_df.drop("change_date"))
    assert (prices.batch_ids(), prices.read().count()) == (["2025/a,b"], 3)
    assert prices.read(["2025-07", "1999-01"]).count() == 1


def test_merge_is_atomic_and_rewrites_only_affected_months(spark, tmp_path):
    prices = PriceTable(spark, tmp_path)
    feed_df = table(spark, FEED, FEED_ROWS + FEED_ROWS)
    prices.append("history", price_table(spark, PRICE_HISTORY))
    august_files = prices.read(["2025-08"]).inputFiles()
    with stopped_before_the_marker():
        prices.merge("feed", feed_df)
    assert_same_rows(prices.read(), price_table(spark, PRICE_HISTORY))

    prices.merge("feed", feed_df)
    expected = [
        ("p", "B", None, 5.0, day("2025-06-01"), "updated"),
        (None, "A", None, 3.0, day("2025-06-01"), "kept"),
        ("p", "A", "new", 7.0, day("2025-07-01"), "inserted"),
        ("p", "A", None, 4.0, day("2025-08-01"), "kept"),
    ]
    assert_same_rows(prices.read_with_actions(), expected)
    assert prices.read(["2025-08"]).inputFiles() == august_files
    prices.merge("feed again", feed_df)
    assert_same_rows(prices.read(), [row[:-1] for row in expected])


def create_multi_partition_history(spark):
    """Create a price history with four partitions, each covering the same two months."""
    return spark.range(4_000, numPartitions=4).selectExpr(
        "string(id) AS product_id",
        "'A' AS category_id",
        "'old' AS name",
        "1d AS price",
        "make_date(2025, int(6 + id % 2), 1) AS date",
    )


def create_feed_df(spark, products):
    received = datetime(2025, 8, 1)
    rows = [
        (n, str(n), "A", "new", "2", f"2025-0{6 + n % 2}-01", "s", received)
        for n in products
    ]
    return table(spark, FEED, rows)


def test_bulk_load_preserves_input_partitioning(spark, tmp_path):
    prices = PriceTable(spark, tmp_path)
    prices.append("history", create_multi_partition_history(spark), gather=False)
    partition_count = count_distinct(expr("int(product_id) div 1000"))
    by_file = prices.read().withColumn("file", input_file_name()).groupBy("file")
    assert_same_rows(
        by_file.agg(partition_count, count("*")).drop("file"), [(1, 500)] * 8
    )


def test_merge_filters_out_most_unmatched_rows_before_join(
    spark, tmp_path, monkeypatch
):
    prices = PriceTable(spark, tmp_path)
    original_join = LookupTable.join
    row_counts = []

    def count_and_join(lookup_table, df, how):
        row_counts.append(df.count())
        return original_join(lookup_table, df, how)

    monkeypatch.setattr(LookupTable, "join", count_and_join)
    prices.append("history", create_multi_partition_history(spark))
    prices.merge("feed", create_feed_df(spark, range(3_800, 4_100)))
    assert 200 <= sum(row_counts) < 400


@pytest.mark.parametrize("filter_bytes", [1, key_filter.FILTER_BYTES])
def test_merge_is_exact_regardless_of_filter_saturation(
    spark, tmp_path, monkeypatch, filter_bytes
):
    monkeypatch.setattr(key_filter, "FILTER_BYTES", filter_bytes)
    prices = PriceTable(spark, tmp_path)
    prices.append("history", create_multi_partition_history(spark), gather=False)
    prices.merge("feed", create_feed_df(spark, range(3_000, 4_100)))
    expected = [
        ("kept", "old", 3_000),
        ("updated", "new", 1_000),
        ("inserted", "new", 100),
    ]
    assert_same_rows(
        prices.read_with_actions().groupBy("action", "name").count(), expected
    )


def test_compaction_rewrites_only_fragmented_months_and_preserves_batch_ids(
    spark, tmp_path
):
    PriceTable(spark, tmp_path).append("history", price_table(spark, PRICE_HISTORY[:1]))
    (previous_run_folder,) = tmp_path.glob("batch-*")
    prices = PriceTable(spark, tmp_path)
    prices.append("june", price_table(spark, PRICE_HISTORY[:3]))
    prices.append("all", price_table(spark, PRICE_HISTORY))
    expected = prices.read().collect()
    august_files = prices.read(["2025-08"]).inputFiles()
    with stopped_before_the_marker():
        prices.compact()
    assert_same_rows(prices.read(), expected)

    assert [prices.compact(), prices.compact()] == [{"2025-06"}, set()]
    assert not prices.append("june", price_table(spark, PRICE_HISTORY))
    assert_same_rows(prices.read(), expected)
    assert len(prices.read(["2025-06"]).inputFiles()) == 1
    assert prices.read(["2025-08"]).inputFiles() == august_files
    assert prices.superseded_folders() == [f"file:{previous_run_folder}"]


def test_compaction_splits_large_month_into_files_near_target_size(spark, tmp_path):
    prices = PriceTable(spark, tmp_path)
    for batch in range(8):
        rows = [
            (f"{batch} {n}", "A", "2025-06-01", (batch + n) ** 0.5)
            for n in range(1_000)
        ]
        prices.append(str(batch), price_table(spark, rows))
    prices.compact(target_bytes=70_000)
    (stats,) = get_monthly_file_stats(prices.read(), 70_000).collect()
    assert (stats.files, stats.small, prices.read().distinct().count()) == (2, 0, 8_000)


def test_repair_recovers_each_parseable_row_once_after_failure(spark, tmp_path):
    raw = [("¥5", "1/6/2025"), (" 5元", "2025年6月1日 "), ("5", "2025-6-1T23:59:59")]
    raw += [("¥5元", "31/6/2025"), ("¥ 5", "2025-6-1T24:00:00"), ("¥0", "1/6/25")]
    rows = [
        (n, "p", "A", "NA", *fields, "s", FEED_ROWS[0][-1])
        for n, fields in enumerate(raw)
    ]
    quarantine = Quarantine(spark, tmp_path / "aside")
    prices = PriceTable(spark, tmp_path / "kept")
    for _ in range(2):
        quarantine.add("feed", table(spark, FEED, rows + rows[:1]))
    assert quarantine.repair(Notation(), prices).filter("recovered").isEmpty()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(prices, "append", stop)
        quarantine.repair(REPAIR_NOTATION, prices)
    unrecovered_df = quarantine.repair(REPAIR_NOTATION, prices)
    assert_same_rows(
        unrecovered_df, [(n, "p", "A", None, None, None, False) for n in (3, 4, 5)]
    )
    assert_same_rows(prices.read(), [("p", "A", None, 5.0, day("2025-06-01"))] * 4)
    assert_same_rows(quarantine.read().select("price", "change_date"), raw[3:])


def test_restatement_matches_full_recompute_of_changed_folder(spark, tmp_path):
    def build_csv(*prices):
        return "\n".join(
            [HEADER, *(f"1,A,米,{price},{date}" for date, price in prices)]
        ).encode("big5")

    folder = tmp_path / "daily_price"
    categories_df = create_basket_df(spark, [("A", 1.0)])
    files = {"kept.csv": build_csv(("20250601", 10)), "empty.csv": b""}
    files |= {
        "wrong.csv": build_csv(("20250701", 90)),
        "withdrawn.csv": build_csv(("20250801", 20)),
    }
    history = RestatedHistory(spark, tmp_path / "history")
    history.run(write_files(folder, files), categories_df, "big5")

    (folder / "withdrawn.csv").unlink()
    write_files(folder, {"wrong.csv": build_csv(("20250701", 30))})
    write_files(folder, {"new.csv": build_csv(("20250501", 1))})
    # Corrupt this file without changing its size or mtime to detect whether it is reread.
    original_stat = (folder / "kept.csv").stat()
    (folder / "kept.csv").write_bytes(bytes(original_stat.st_size))
    os.utime(
        folder / "kept.csv", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    with stopped_before_the_marker():
        history.run(folder, categories_df, "big5")
    history.run(folder, categories_df, "big5")

    expected = [
        (day("2025-06-01"), 1, 1, 25.0, 100.0, 50.0, 100.0),
        (day("2025-07-01"), 1, 1, 225.0, 900.0, 150.0, 300.0),
        (day("2025-08-01"), 1, 0, 50.0, 200.0, None, None),
    ]
    assert_same_rows(history.revisions(), expected)
    assert_same_rows(
        history.prices().select("name", "price"), zip("米米米", [1.0, 10.0, 30.0])
    )
    assert sorted(row.status for row in history.files().collect()) == [
        "empty",
        "ok",
        "ok",
        "ok",
    ]


def test_incremental_refreshes_match_full_recompute(spark, tmp_path):
    categories_df = create_basket_df(spark, [("A", 1.0)])
    index = PublishedIndex(spark, tmp_path)
    late_rows = [("q", "A", "2025-05-20", 9.0)]
    new_rows = [("q", "A", "2027-01-01", 8.0)]
    index.publish(price_table(spark, PRICE_HISTORY), categories_df)
    with stopped_before_the_marker():
        index.refresh("late", price_table(spark, late_rows), categories_df)
    for batch_id, rows in (("late", late_rows), ("new", new_rows), ("late", late_rows)):
        index.refresh(batch_id, price_table(spark, rows), categories_df)
    all_prices_df = price_table(spark, PRICE_HISTORY + late_rows + new_rows)
    assert_same_rows(index.series(), compute_price_index(all_prices_df, categories_df))

    rebased_index = PublishedIndex(
        spark, tmp_path, IndexConfig(base=BASE_WINDOW.shifted(years=1))
    )
    with pytest.raises(ValueError, match="these windows"):
        rebased_index.refresh("more", price_table(spark, new_rows), categories_df)


def test_ledger_loads_each_file_once_and_never_rereads_it(spark, tmp_path):
    folder = tmp_path / "daily_price"
    ledger = FileLedger(spark, tmp_path / "loaded")
    write_files(
        folder,
        {"late.csv": FILES["late.csv"], "no price.csv": MISSING_PRICE_COLUMN_CSV},
    )
    assert ledger.ingest_folder(folder) == 1
    write_files(folder, FILES | {"late.csv": b"changed after loading"})
    with stopped_before_the_marker():
        ledger.ingest_folder(folder)
    assert [ledger.ingest_folder(folder) for _ in range(2)] == [2, None]

    assert_same_rows(ledger.prices().drop("path"), CLEAN_PRICES)
    entries = {path: rest for path, *rest in ledger.entries().collect()}
    assert entries.pop("daily_price/late.csv") == [1, "ok", 501]
    assert entries.pop("daily_price/no price.csv") == [1, "missing_column", 0]
    assert entries["daily_price/empty.csv"] == [2, "empty", 0]
    assert {run_no for run_no, _, _ in entries.values()} == {2}
    assert (
        sum(row_count for _, _, row_count in entries.values())
        == len(CLEAN_PRICES) - 501
    )


def test_keyed_table_compacts_upserts_and_deletes_only_own_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FOLD_EVERY", 2)
    schema = {"key": "int", "value": "int"}
    expected = {0: 0}
    KeyedTable(spark, tmp_path, schema, ["key"]).upsert(
        table(spark, schema, expected.items())
    )
    (previous_run_folder,) = tmp_path.glob("batch-*")

    keyed_table = KeyedTable(spark, tmp_path, schema, ["key"])
    for step in range(1, 8):
        updates = {step % 3: step, step + 10: None}
        keyed_table.upsert(table(spark, schema, updates.items()))
        expected |= updates
        assert_same_rows(keyed_table.read(), expected.items())
    assert previous_run_folder.exists() and len(list(tmp_path.glob("batch-*"))) <= 6
