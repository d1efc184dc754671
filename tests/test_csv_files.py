"""Tests for auditing and reading delivered CSV files. The corrupt and random content is synthetic."""

import codecs
import itertools
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from basketline.errors import CheckFailedError
from basketline.operators.cleaning import clean_prices
from basketline.quality.checks import CheckConfig, run_input_checks, require_passed
from basketline.queries import audits
from basketline.queries.expected import load_expected_sql
from basketline.schemas import RAW_PRICES
from basketline.sources import csv_text, pieces
from basketline.sources.csv_files import PRICE_COLUMNS, audit_files
from basketline.sources.dimensions import read_products
from basketline.sources.listing import list_files
from basketline.sources.tables import Tables
from tests.price_files import (
    FILES,
    HEADER,
    build_audit_row,
    normalize_to_utf8,
    deliveries,
    parse_csv_file,
    extract_records,
    split_csv_records,
    write_files,
)
from tests.support import assert_same_rows, connect_duckdb, table

COLUMNS = [*PRICE_COLUMNS, "shop"]


def generate_random_files(count):
    rng = random.Random(3)
    # In UTF-16, the third field's bytes look like line breaks.
    fields = ["a", "大米", "ਊ഍", '5" pot', "", "\ufeff", "\0", " NA"]
    fields += ['"x\ny"', '"\r\n\r\n"', '"a,""b""\n"', '"\n"z', '"""\n"']
    encoders = [
        lambda text: text.encode(),
        lambda text: text.encode("utf-8-sig"),
        lambda text: text.encode("gb18030"),
        lambda text: codecs.BOM_UTF16_LE + text.encode("utf-16-le"),
        lambda text: codecs.BOM_UTF16_BE + text.encode("utf-16-be"),
    ]
    files = {}
    for i in range(count):
        lines = [",".join(rng.choices(fields, k=rng.randrange(6))) for _ in range(25)]
        lines = [""] * rng.choice([0, 60]) + [HEADER, *lines]
        content = rng.choice(encoders)(rng.choice(["\n", "\r\n", "\r"]).join(lines))
        files[f"{i}.csv"] = content[: rng.choice([None, None, rng.randrange(400)])]
    return files


@pytest.fixture
def archive(data_folder):
    return pq.read_table(f"{data_folder}/price_files.parquet").to_pylist()


def read_archive_files(archive, folder="daily_price"):
    folder_files = (file for file in archive if file["path"].startswith(f"{folder}/"))
    return deliveries(
        {file["path"].partition("/")[2]: file["content"] for file in folder_files}
    )


def test_audit_assigns_status_for_each_failure_type(spark, tmp_path):
    audited = audit_files(list_files(spark, write_files(tmp_path / "in", FILES)))
    assert dict(audited.skipped.collect()) == {
        "in/broken.csv": "undecodable",
        "in/cut.csv": "undecodable",
        "in/empty.csv": "empty",
        "in/blank.csv": "empty",
        "in/ragged.csv": "malformed",
        "in/unclosed.csv": "malformed",
        "in/header.csv": "no_rows",
        "in/header again.csv": "no_rows",
    }


def test_csv_splitting_matches_reference_parser_on_all_short_inputs(spark):
    expected_fields = {}
    for length in range(7):
        for text in map("".join, itertools.product('a,"\r\n', repeat=length)):
            expected = split_csv_records(text)
            records = csv_text.find_records(text.encode())
            assert csv_text.ends_in_quotes(text.encode()) == (expected is None)
            if expected:
                assert csv_text.max_field_count(text.encode()) == max(
                    map(len, expected)
                )
                for record, fields in zip(records, expected, strict=True):
                    assert expected_fields.setdefault(record.decode(), fields) == fields
    records = table(spark, {"record": "string"}, zip(expected_fields))
    split_df = records.withColumn("fields", csv_text.split_fields(records["record"]))
    assert_same_rows(split_df, expected_fields.items())


@pytest.mark.parametrize("piece_bytes", [1 << 20, 101, 7])
def test_read_results_are_independent_of_split_size(spark, tmp_path, piece_bytes):
    files = FILES | generate_random_files(120)
    listing = list_files(spark, write_files(tmp_path / "daily_price", files))
    audited = audit_files(listing, piece_bytes=piece_bytes)
    delivered = deliveries(files).items()
    assert_same_rows(audited.files, [build_audit_row(*file) for file in delivered])
    assert_same_rows(
        audited.records(COLUMNS),
        [
            (path, *record)
            for path, content in delivered
            for record in extract_records(content, COLUMNS)
        ],
    )


def test_split_size_stays_bounded_with_stray_quotes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pieces, "LONGEST_RECORD_BYTES", 10_000)
    lines = "1,A,x,1,20260101\n" * 2000
    bodies = {
        "sound.csv": lines,
        "open.csv": f'"{lines}',
        "closed late.csv": f'"{lines}"\n',
    }
    files = {name: f"{HEADER}\n{body}".encode() for name, body in bodies.items()}
    audited = audit_files(
        list_files(spark, write_files(tmp_path, files)), piece_bytes=1000
    )
    assert max(split.end - split.start for split in audited.pieces.collect()) < 1100
    assert sorted(row.status for row in audited.files.collect()) == [
        "malformed",
        "malformed",
        "ok",
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_short_multiline_records_do_not_trigger_record_size_limit(
    spark, tmp_path, monkeypatch, line_end
):
    monkeypatch.setattr(pieces, "LONGEST_RECORD_BYTES", 300)
    names = [f"{'大米' * 20}{line_end * 3}{i}" for i in range(300)]
    text = line_end.join([HEADER, *(f'1,A,"{name}",1,20260101' for name in names)])
    files = {
        f"{codec}.csv": text.encode(codec)
        for codec in ("utf-8", "utf-8-sig", "gb18030")
    }
    files |= {
        f"{codec}.csv": f"\ufeff{text}".encode(codec)
        for codec in ("utf-16-le", "utf-16-be")
    }
    audited = audit_files(
        list_files(spark, write_files(tmp_path, files)), piece_bytes=1000
    )
    assert [row.status for row in audited.files.collect()] == ["ok"] * len(files)
    expected = [(f"{tmp_path.name}/{file}", name) for file in files for name in names]
    assert_same_rows(audited.records(["name"]), expected)
    assert max(split.end - split.start for split in audited.pieces.collect()) < 1300


def test_explicit_encoding_overrides_detection_for_ambiguous_bytes(spark, tmp_path):
    content = f"{HEADER}\n1,A,茅台,1,20260101".encode("gbk")
    listing = list_files(spark, write_files(tmp_path, {"both.csv": content}))
    assert audit_files(listing).files.first().encoding == "utf-8"
    assert audit_files(listing, encoding="gbk").records(["name"]).first().name == "茅台"


def test_encoding_audit_covers_all_archived_csv_files(spark, data_folder, archive):
    files = [file for file in archive if file["path"].lower().endswith(".csv")]
    expected = [build_audit_row(file["path"], file["content"]) for file in files]
    assert_same_rows(audits.encoding_audit(spark, data_folder), expected)


def test_ingest_summary(spark, data_folder, archive):
    all_files = read_archive_files(archive).values()
    valid_files = [
        content for content in all_files if parse_csv_file(content)[0] == "ok"
    ]
    records = [
        record
        for content in valid_files
        for record in extract_records(content, PRICE_COLUMNS)
    ]
    clean_count = clean_prices(table(spark, RAW_PRICES, records)).count()
    expected = (
        len(all_files),
        len(valid_files),
        len(all_files) - len(valid_files),
        len(records),
        clean_count,
    )
    assert_same_rows(audits.ingest_summary(spark, data_folder), [expected])


def test_duplicate_files_reference_earliest_file_with_same_text(
    spark, data_folder, archive
):
    originals, expected = {}, []
    for file in sorted(archive, key=lambda file: (file["modified_at"], file["path"])):
        folder, _, name = file["path"].rpartition("/")
        text = normalize_to_utf8(file["content"])
        line_count = sum(map(bool, text.split(b"\n")))
        if (
            folder == "daily_price"
            and name.lower().endswith(".csv")
            and line_count >= 2
        ):
            original = originals.setdefault(text, file)
            if original is not file:
                expected.append(
                    (
                        file["path"],
                        original["path"],
                        file["content"] == original["content"],
                    )
                )
    assert expected
    assert_same_rows(audits.redelivered_files(spark, data_folder), expected)


def test_input_checks_distinguish_valid_and_invalid_configs(
    spark, data_folder, archive
):
    def fetch_rows(sql):
        return connect_duckdb(data_folder).sql(sql).fetchall()

    dimension_counts = {
        name: len(fetch_rows(f"FROM {name}")) for name in ("products", "categories")
    }
    price_counts = {
        "price_files": sum(
            parse_csv_file(content)[0] == "ok"
            for content in read_archive_files(archive).values()
        ),
        "joined_rows": max(fetch_rows(load_expected_sql("invalid_base_count")))[1],
        "index_rows": len(fetch_rows(load_expected_sql("cpi_monthly"))),
    }
    checks = audits.empty_input_checks(spark, data_folder)
    assert_same_rows(
        checks,
        [
            ("default", *check, True)
            for check in (dimension_counts | price_counts).items()
        ]
        + [("mistaken", *check, True) for check in dimension_counts.items()]
        + [("mistaken", name, 0, False) for name in price_counts],
    )
    require_passed(checks.filter("setting = 'default'"))
    with pytest.raises(CheckFailedError, match="index_rows"):
        require_passed(checks)


def test_unreadable_tables_fail_their_checks_without_raising(spark, tmp_path):
    (tmp_path / "products.parquet").write_text("not Parquet")
    checks = run_input_checks(
        Tables(spark, str(tmp_path)), {"only": CheckConfig("daily_price")}
    )
    assert [(row.found, row.passed) for row in checks.collect()] == [(0, False)] * 5


def test_table_with_corrupt_part_file_fails_only_its_own_check(
    spark, awkward_folder, tmp_path
):
    shutil.copytree(
        awkward_folder, tmp_path / "data", ignore=shutil.ignore_patterns("products*")
    )
    valid_bytes = Path(awkward_folder, "products.parquet").read_bytes()
    # The footer stays intact, so a plain count would still succeed.
    corrupt_bytes = valid_bytes[:4] + bytes(200) + valid_bytes[204:]
    write_files(
        tmp_path / "data" / "products.parquet",
        {"a.parquet": valid_bytes, "b.parquet": corrupt_bytes},
    )
    checks = run_input_checks(
        Tables(spark, f"{tmp_path}/data"), {"only": CheckConfig("daily_price")}
    )
    assert_same_rows(checks.filter("NOT passed"), [("only", "products", 0, False)])


def test_folder_name_is_not_treated_as_glob_pattern(spark, tmp_path):
    folder = write_files(tmp_path / "in [1]{a}*", {"a.csv": b"x", "b=1/c.csv": b"x"})
    assert_same_rows(list_files(spark, folder).select("path"), [("in [1]{a}*/a.csv",)])


def test_read_products_keeps_string_ids_and_casts_pack_size(spark, tmp_path):
    text = 'pack_size,product_id,note,category_id,name\n0.5,007,x,0101,"米, 5"" pot"\nbig,08 ,,NA\n'
    write_files(tmp_path, {"products.csv": text.encode("gbk")})
    products = read_products(spark, tmp_path / "products.csv")
    assert products.columns == ["product_id", "category_id", "name", "pack_size"]
    assert_same_rows(
        products, [("007", "0101", '米, 5" pot', 0.5), ("08 ", None, None, None)]
    )
