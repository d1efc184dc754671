"""Tests for the jobs that read and write folders of CSV files."""

import hashlib

import pytest

from basketline.errors import CheckFailedError, MissingColumnsError
from basketline.functions.parsing import Notation
from basketline.plans import transcode
from basketline.plans.full_run import run_pipeline
from basketline.plans.ingest import ingest_prices, rewrite_categories, scan_folder
from basketline.plans.transcode import transcode_folder
from basketline.schemas import PRICES, REPORT, TREND
from basketline.sources import storage
from basketline.sources.csv_tables import read_csv_table, write_csv_table
from basketline.sources.encoding import BLOCK_BYTES
from tests.price_files import (
    CLEAN_PRICES,
    FILES,
    HEADER,
    MISSING_PRICE_COLUMN_CSV,
    normalize_to_utf8,
    detect_encoding,
    has_decode_errors,
    write_files,
)
from tests.support import Stopped, assert_same_rows, day, stop, table

CATEGORY_CSV = (
    'category_id,hierarchy,weight,note.1\nA,3,2," 米, ""面"" "\nB,3,,NA\n007,,NaN\n'
)
FILLED_CATEGORY_CSV = 'category_id,hierarchy,weight,note.1\nA,3,2," 米, ""面"" "\nB,3,-1,-1\n007,-1,-1,-1\n'


@pytest.fixture
def data(tmp_path):
    write_files(tmp_path / "daily_price", FILES)
    (tmp_path / "products.csv").write_text("product_id,category_id\n001,A\n")
    (tmp_path / "categories.csv").write_bytes(CATEGORY_CSV.encode("gbk"))
    return tmp_path


def read_folder_files(folder):
    return {path.name: path.read_bytes() for path in folder.iterdir() if path.is_file()}


def test_transcode_writes_only_csv_files(spark, tmp_path):
    # Both a CRLF and a multibyte character in this file span a block boundary.
    long_content = b"x" * (BLOCK_BYTES - 1) + b"\r\n" + "米".encode("gbk") * BLOCK_BYTES
    source, target = tmp_path / "in", tmp_path / "out"
    write_files(source, FILES | {"long.csv": long_content})
    write_files(target, {"utf8.csv": b"from an earlier run"})
    before = read_folder_files(source)

    status = transcode_folder(spark, source, target)

    expected = {
        name: normalize_to_utf8(before[name])
        for name in before
        if name.lower().endswith(".csv")
    }
    assert read_folder_files(target) == expected
    assert read_folder_files(source) == before
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "out"]
    encodings = {name: detect_encoding(before[name]) for name in expected}
    assert_same_rows(
        status,
        [
            (name, encodings[name], has_decode_errors(before[name], encodings[name]))
            + (len(text), hashlib.sha256(text).hexdigest())
            for name, text in expected.items()
        ],
    )


def test_transcode_uses_target_encoding_and_rejects_in_place_output(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": FILES["utf8.csv"]})
    transcode_folder(spark, source, tmp_path / "out", "utf-16")
    assert read_folder_files(tmp_path / "out") == {
        "a.csv": FILES["utf8.csv"].decode().encode("utf-16")
    }
    with pytest.raises(ValueError, match="must differ"):
        transcode_folder(spark, source, f"{source}/")


def test_unencodable_character_flags_only_its_file_as_lossy(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"gift.csv": "米🎁".encode(), "rice.csv": "米".encode()}
    )
    status = transcode_folder(spark, source, tmp_path / "out", "gbk")
    assert_same_rows(
        status.select("file_name", "lossy"), [("gift.csv", True), ("rice.csv", False)]
    )
    assert read_folder_files(tmp_path / "out")["gift.csv"] == "米?".encode("gbk")


def test_transcode_rerun_leaves_no_temp_files_from_failed_run(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": b"a\n"})
    target = tmp_path / "out"
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(transcode, "publish", lambda *paths: 1 / 0)
        transcode_folder(spark, source, target)
    assert [name[0] for name in read_folder_files(target)] == ["."]
    transcode_folder(spark, source, target)
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "a.csv",
        "a.csv",
        "in",
        "out",
    ]


def test_scan_allows_missing_columns_and_reports_skipped_files(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {"a.csv": MISSING_PRICE_COLUMN_CSV, "b.csv": FILES["ragged.csv"]},
    )
    expected = [("in/a.csv", "001", "A", "rice", None, "2025-05-17", None)]
    assert_same_rows(scan_folder(spark, folder, tmp_path / "skipped"), expected)
    skipped = spark.read.csv(str(tmp_path / "skipped"), header=True)
    assert_same_rows(skipped, [("in/b.csv", "malformed")])


def test_ingest_overwrites_price_table_and_fills_category_nulls(spark, data):
    ingest_prices(spark, data)
    result = ingest_prices(spark, data)
    assert_same_rows(read_csv_table(spark, result.price_table, PRICES), CLEAN_PRICES)
    counts = result.files_processed, result.files_skipped, result.rows_kept
    assert counts == (11, 8, len(CLEAN_PRICES))
    assert spark.read.csv(str(data / "skipped_files.csv"), header=True).count() == 8
    assert (data / "categories.csv").read_text(encoding="utf-8") == FILLED_CATEGORY_CSV


@pytest.mark.parametrize(
    ("name", "content", "error", "message"),
    [
        ("products.csv", b"", CheckFailedError, "products"),
        (
            "categories.csv",
            b'category_id,hierarchy,weight\n"A',
            CheckFailedError,
            "categories",
        ),
        (
            "daily_price/bad.csv",
            MISSING_PRICE_COLUMN_CSV,
            MissingColumnsError,
            "bad.csv lacks price",
        ),
    ],
)
def test_ingest_writes_nothing_if_validation_fails(
    spark, data, name, content, error, message
):
    write_files(data, {name: content})
    with pytest.raises(error, match=message):
        ingest_prices(spark, data)
    assert not (data / "price.csv").exists()


def test_ingest_requires_at_least_one_file_with_records(spark, data):
    write_files(data / "trial", {"header.csv": FILES["header.csv"]})
    for folder in ("trial", "absent"):
        with pytest.raises(CheckFailedError, match="price_files"):
            ingest_prices(spark, data, folder)


def test_interrupted_rewrite_leaves_category_file_unchanged(spark, data, monkeypatch):
    before = sorted(data.iterdir()), read_folder_files(data)
    monkeypatch.setattr(storage, "publish", stop)
    with pytest.raises(Stopped):
        rewrite_categories(spark, data / "categories.csv")
    assert (sorted(data.iterdir()), read_folder_files(data)) == before


def test_pipeline_recovers_corrupt_files_and_is_idempotent(spark, data, caplog):
    report_path = run_pipeline(spark, data, data / "out").report
    first_run_rows = read_csv_table(spark, report_path, REPORT).collect()
    result = run_pipeline(spark, data, data / "out")
    assert result.ingest.rows_kept == len(CLEAN_PRICES) + 2
    assert_same_rows(read_csv_table(spark, result.report, REPORT), first_run_rows)
    assert read_csv_table(spark, result.trend, TREND).count() == len(first_run_rows) + 3
    assert "1 weights are negative" in caplog.text


def test_pipeline_ignores_stale_transcoded_files_and_accepts_custom_formats(
    spark, data
):
    folder = data / "second"
    text = f"{HEADER}\n1,A,臺灣米,$8,2026-01-02T10:00:00\n"
    write_files(
        folder, read_folder_files(data) | {"utf/withdrawn.csv": FILES["utf8.csv"]}
    )
    write_files(folder, {"daily_price/a.csv": text.encode("big5")})
    notation = Notation(["yyyy-MM-ddTHH:mm:ss"], ["$"])
    result = run_pipeline(
        spark, folder, folder / "out", encoding="big5", notation=notation
    )
    actual = read_csv_table(spark, result.ingest.price_table, PRICES)
    assert_same_rows(actual, [("1", "A", "臺灣米", 8.0, day("2026-01-02"))])


def test_ingest_rejects_multipart_categories_before_writing(spark, data):
    files = {
        "categories.csv/a.csv": CATEGORY_CSV.encode(),
        "daily_price/a.csv": FILES["utf8.csv"],
    }
    folder = write_files(
        data / "second",
        files | {"products.csv": read_folder_files(data)["products.csv"]},
    )
    with pytest.raises(CheckFailedError, match="single"):
        ingest_prices(spark, folder)
    assert not (data / "second" / "price.csv").exists()


def test_failed_overwrite_preserves_existing_csv_table(spark, tmp_path):
    path = write_csv_table(spark.range(3), tmp_path / "table")
    with pytest.raises(Exception, match="no rows today"):
        write_csv_table(
            spark.range(1).filter("raise_error('no rows today') IS NULL"), path
        )
    assert_same_rows(read_csv_table(spark, path, {"id": "bigint"}), spark.range(3))


def test_csv_table_round_trips_special_characters_and_nulls(spark, tmp_path):
    alphabet = [" ", '"', ",", "\\", "\n", "\r", "\t", "#", "'", "\0", "﻿", "a", "🎁"]
    texts = [
        a + b + c for a in alphabet for b in ["", *alphabet] for c in ["", *alphabet]
    ]
    schema = {"first": "string", "last": "string"}
    rows = [(text, text) for text in texts]
    path = write_csv_table(
        table(spark, schema, [*rows, (None, None)]), tmp_path / "texts"
    )
    assert_same_rows(read_csv_table(spark, path, schema), [*rows, (None, None)])


def test_write_csv_table_does_not_overwrite_unrelated_data(spark, data):
    for target in (data, data / "products.csv"):
        with pytest.raises(FileExistsError):
            write_csv_table(table(spark, PRICES, []), target)
    assert (data / "products.csv").is_file()
