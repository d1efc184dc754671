"""Test price files and a simple sequential reference parser to compare results against.

All content is synthetic, and some of it is intentionally malformed.
"""

import codecs
import re
from pathlib import Path

from basketline.functions.parsing import MISSING_MARKERS
from tests.support import day

HEADER = "product_id,category_id,name,price,change_date"
RICE_CSV = f"{HEADER}\n001,A,大米,8,2025-05-17\n"
LATE_NON_ASCII_CSV = (
    HEADER + "\n003,B,plain,1,20250601" * 500 + "\n003,B,面粉,2,20250701\n"
)
QUOTED_FIELDS_CSV = (
    f'{HEADER}\n004,B," a, ""b""\r\n\\c\r ",3,2025-05-18\n005,B,5" pot,4,2025-05-18\n'
)
REORDERED_COLUMNS_CSV = (
    "shop,change_date,price,name,category_id,product_id\ns1,2025-05-19,7,NA,B,006\n"
)
SHORT_ROWS_CSV = (
    f'\n\n{HEADER},shop\n\n007,A,tea,5,2025-05-20\n008,A\n""\n009,"NA",x,1,2025-05-20\n'
)

FILES = {
    "utf8.csv": RICE_CSV.encode(),
    "bom.csv": RICE_CSV.encode("utf-8-sig"),
    "gbk (1).csv": RICE_CSV.replace("\n", "\r\n").encode("gbk"),
    "little.csv": codecs.BOM_UTF16_LE + RICE_CSV.encode("utf-16-le"),
    "big 100%.csv": codecs.BOM_UTF16_BE
    + RICE_CSV.replace("\n", "\r").encode("utf-16-be"),
    "_hidden.csv": RICE_CSV.encode(),
    "wide.csv": f"{HEADER}\n002,A,镕𠀀,9,2025/6/1".encode("gb18030"),
    "late.csv": LATE_NON_ASCII_CSV.encode("gbk"),
    "quoted.csv": QUOTED_FIELDS_CSV.encode(),
    "reordered.csv": REORDERED_COLUMNS_CSV.encode(),
    "short.csv": SHORT_ROWS_CSV.encode(),
    "broken.csv": f"{HEADER}\n010,A,".encode()
    + b"\xb4\xf3\xff\xc3\xd7"
    + b",8,2025-05-21\n",
    "cut.csv": RICE_CSV.encode("utf-16") + b"0",
    "ragged.csv": f"{RICE_CSV}011,A,x,1,2025-05-17,extra\n".encode(),
    "unclosed.csv": f'{RICE_CSV}012,A,"open,1,2025-05-17\n'.encode(),
    "empty.csv": b"",
    "blank.csv": codecs.BOM_UTF8 + b"\r\n\n",
    "header.csv": f"{HEADER}\n\n".encode(),
    "header again.csv": f"{HEADER}\n\n".encode(),
    "UPPER.CSV": RICE_CSV.encode(),
    "notes.txt": RICE_CSV.encode(),
    "partial.csv.tmp": RICE_CSV.encode(),
    "old/earlier.csv": RICE_CSV.encode(),
}
# Expected valid rows after ingesting FILES.
CLEAN_PRICES = [
    *[("001", "A", "大米", 8.0, day("2025-05-17"))] * 6,
    ("002", "A", "镕𠀀", 9.0, day("2025-06-01")),
    *[("003", "B", "plain", 1.0, day("2025-06-01"))] * 500,
    ("003", "B", "面粉", 2.0, day("2025-07-01")),
    ("004", "B", ' a, "b"\r\n\\c\r ', 3.0, day("2025-05-18")),
    ("005", "B", '5" pot', 4.0, day("2025-05-18")),
    ("006", "B", None, 7.0, day("2025-05-19")),
    ("007", "A", "tea", 5.0, day("2025-05-20")),
]
MISSING_PRICE_COLUMN_CSV = (
    b"product_id,category_id,name,change_date\n001,A,rice,2025-05-17\n"
)

_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*+)("?))?([^,\r\n]*)(,|\r\n|\r|\n|\Z)')


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def detect_encoding(content: bytes) -> str:
    if content.startswith(codecs.BOM_UTF8):
        return "utf-8-sig"
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16"
    return "gb18030" if has_decode_errors(content, "utf-8") else "utf-8"


def has_decode_errors(content: bytes, encoding: str) -> bool:
    return content.decode(encoding, "ignore") != content.decode(encoding, "replace")


def normalize_to_utf8(content: bytes) -> bytes:
    return re.sub(
        "\r\n?", "\n", content.decode(detect_encoding(content), "ignore")
    ).encode()


def split_csv_records(text: str) -> list[list[str]] | None:
    """Split CSV text into records, or return None if a quoted field is unterminated."""
    records, fields = [], []
    for match in _FIELD_PATTERN.finditer(text):
        quoted, closing_quote, unquoted, separator = match.groups()
        if quoted is not None and not closing_quote:
            return None
        if fields or quoted is not None or unquoted or separator == ",":
            fields.append((quoted or "").replace('""', '"') + unquoted)
        if fields and separator != ",":
            records.append(fields)
            fields = []
    return records


def parse_csv_file(content: bytes) -> tuple[str, list[list[str]]]:
    """Return the file's status and its records, header first (empty if parsing fails)."""
    if has_decode_errors(content, detect_encoding(content)):
        return "undecodable", []
    records = split_csv_records(content.decode(detect_encoding(content)))
    if records is None:
        return "malformed", []
    if not records:
        return "empty", []
    if max(map(len, records)) > len(records[0]):
        return "malformed", []
    if len(records) == 1:
        return "no_rows", records
    return (
        "ok" if set(HEADER.split(",")) <= set(records[0]) else "missing_column"
    ), records


def build_audit_row(path: str, content: bytes) -> tuple:
    status, records = parse_csv_file(content)
    header, row_count = (records[0], len(records) - 1) if records else (None, None)
    return path, len(content), detect_encoding(content), status, header, row_count


def extract_records(content: bytes, columns: list[str]) -> list[tuple]:
    _, records = parse_csv_file(content)
    row_dicts = (dict(zip(records[0], record)) for record in records[1:])
    return [
        tuple(
            None if row.get(name) in MISSING_MARKERS else row.get(name)
            for name in columns
        )
        for row in row_dicts
    ]


def deliveries(files: dict[str, bytes]) -> dict[str, bytes]:
    """Return the top-level .csv files eligible for ingestion, keyed by path."""
    names = (name for name in files if re.fullmatch(r"[^/]*\.csv", name))
    return {f"daily_price/{name}": files[name] for name in names}
