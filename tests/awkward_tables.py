"""Small synthetic versions of the six tables, covering the edge cases their contracts allow."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from basketline import schemas
from tests.price_files import FILES, MISSING_PRICE_COLUMN_CSV
from tests.support import create_arrow_table, day

SCHEMAS = {
    "commodity_prices": schemas.PRICES,
    "raw_prices": schemas.FEED,
    "price_files": schemas.PRICE_FILES,
    "products": schemas.PRODUCTS,
    "categories": schemas.CATEGORIES,
    "basket_weights": schemas.YEARLY_WEIGHTS,
}

CATEGORIES = [
    ("top", "1", 10.0, None, "everything"),
    ("other top", "1", 1.0, "-1", "NA"),
    ("bare top", "1", None, None, ""),
    (None, "1", 1.0, "top", "no id"),
    ("mid", "2", 3.5, "top", ' padded, "quoted" '),
    ("loop a", "2", None, "loop b", None),
    ("loop b", "2", math.nan, "loop a", None),
    ("self", "2", 1.0, "self", None),
    ("A", "3", 2.0, "mid", "甲"),
    ("A", "3", 0.5, "other top", "甲"),
    ("B", "3", 1.5, "mid", "乙"),
    ("C", "3", 4.0, "loop a", None),
    ("", "3", 0.25, "top", "empty id"),
    ("negative", "3", -1.0, "unlisted", None),
    ("weightless", "3", None, "top", None),
    ("infinite", "3", math.inf, "top", None),
    ("zero base", "3", 1.0, "other top", None),
    ("cancelled", "3", 1.0, "self", None),
    ("cancelled", "3", -1.0, "self", None),
    ("null base", "3", 1.0, "top", None),
    ("no base", "3", 1.0, "top", None),
    ("wrong level", "3.0", 1.0, "mid", None),
    (None, "3", 1.0, "mid", None),
]

# Categories with a zero, null or missing base price, and months in which only they have prices.
EDGE_CASE_PRICES = [
    ("e1", "zero base", "x", 0.0, day("2025-06-01")),
    ("e1", "zero base", "x", 0.0, day("2026-08-01")),
    ("e1", "zero base", "x", 5.0, day("2028-03-02")),
    ("e2", "cancelled", "x", 0.0, day("2025-06-01")),
    ("e2", "cancelled", "x", 5.0, day("2028-04-02")),
    ("e3", "null base", "x", None, day("2025-07-01")),
    ("e3", "null base", "x", math.nan, day("2026-05-17")),
    ("e3", "null base", "x", 3.0, day("2026-05-18")),
    ("e4", "no base", "x", 3.0, day("2028-01-05")),
    ("e5", "weightless", "x", 3.0, day("2027-12-05")),
]

PRODUCT_IDS = ["hot"] * 6 + [
    "001",
    "1",
    "001 ",
    "",
    "é",
    "￮",
    "𠀀",
    "p",
    "q",
    "r",
    "s",
    None,
]
CATEGORY_IDS = [*"AAAAABBBCC", "", "negative", "weightless", "infinite", "mid", None]
BOUNDARY_DATES = "1970-01-01 2025-05-16 2025-05-17 2026-05-17 2026-05-18 2028-05-15 2028-05-16".split()
EDGE_CASE_PRICE_STRINGS = [
    *(
        " 7 ",
        "+.5",
        "5.",
        "1e2",
        "25E-1",
        "0",
        "-3",
        "1e999",
        "1e-999",
        "12.5f",
        "1,299.00",
        "１２",
    ),
    *("0x10", "inf", "Infinity", "NaN", " NaN", "5\n", "\t5", " ", "", ".", "1e", None),
]
EDGE_CASE_DATE_STRINGS = [
    *(
        " 2026-1-2 ",
        "2026/01/02 7:5:0",
        " 20260102 ",
        "2028-02-29",
        "2027-02-29",
        "20261301",
    ),
    *(
        "2026-01/02",
        "2026-01-02 24:00:00",
        "2026-01-02 1:60:0",
        "2026-01-02T10:00:00",
        "2026-01",
    ),
    *(
        "20260102 10:00:00",
        "0000-01-01",
        "2026-01-02\n",
        "2026-01-02 late",
        "N/A",
        " ",
        "",
        None,
    ),
]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    return _write_tables(
        folder,
        commodity_prices=_prices(rng),
        raw_prices=_generate_feed(rng),
        price_files=_generate_archive(),
        products=_generate_products(rng),
        categories=CATEGORIES,
        basket_weights=[
            (category_id, year, rng.choice([1.0, 2.5, 4.0, 0.0, -1.0, None, math.inf]))
            for category_id in CATEGORY_IDS
            for year in range(2025, 2029)
        ],
    )


def write_empty_tables(folder: Path) -> str:
    return _write_tables(folder)


def _write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _random_date(rng: random.Random) -> date:
    """Return a random date, excluding a two-month gap and oversampling window boundaries."""
    candidate = day("2025-05-01") + timedelta(days=rng.randrange(1130))
    if rng.random() < 0.05 or day("2027-12-01") <= candidate <= day("2028-01-31"):
        return day(rng.choice(BOUNDARY_DATES))
    return candidate


def _prices(rng: random.Random) -> list[tuple]:
    typical_prices = [8.0, 9.0, 10.0, 10.0, 10.0, 12.5] * 8
    anomalous_prices = [
        2.5,
        40.0,
        1000.0,
        0.125,
        0.0,
        -1.0,
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    rows = []
    for _ in range(2500):
        product_id = rng.choice(PRODUCT_IDS)
        name = rng.choice([None, " ", f"Name {product_id}", f" name  {product_id}"])
        price_date = _random_date(rng) if rng.random() < 0.98 else None
        rows.append(
            (
                product_id,
                rng.choice(CATEGORY_IDS),
                name,
                rng.choice(typical_prices + anomalous_prices),
                price_date,
            )
        )
    return rows + rows[:200] + EDGE_CASE_PRICES


def _generate_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for line_id in range(-5, 1200):
        price_date = _random_date(rng)
        raw_price = rng.choice(
            EDGE_CASE_PRICE_STRINGS if rng.random() < 0.2 else ["5", "10", "20", "21"]
        )
        raw_date = (
            rng.choice(EDGE_CASE_DATE_STRINGS)
            if rng.random() < 0.2
            else str(price_date)
        )
        lag = timedelta(days=rng.choice([-2, 0, 7, 8, 90]))
        received_at = datetime(price_date.year, price_date.month, price_date.day) + lag
        ids = rng.choice([*PRODUCT_IDS, "NULL", "new"]), rng.choice(CATEGORY_IDS)
        name = rng.choice(["a", ' "b",\r\n\\ ', "nan", None])
        shop = rng.choice(["s1", "s1", "s1", "s1 ", "s2", "unknown", "NA", "", None])
        rows.append((line_id, *ids, name, raw_price, raw_date, shop, received_at))
    return rows + rng.choices(rows, k=100)


def _generate_products(rng: random.Random) -> list[tuple]:
    rows = [
        (
            product_id,
            rng.choice(CATEGORY_IDS),
            rng.choice(["green tea", "大米 500g", "", "123", None]),
            rng.choice(["green", "", None]),
            rng.choice([500.0, 1.0, 0.0, -1.0, math.nan, math.inf, None]),
            rng.choice(["g", "pc", None]),
        )
        for product_id in [*PRODUCT_IDS[3:], "unpriced"]
    ]
    return rows + rows[4:8]


def _generate_archive() -> list[tuple]:
    files = {f"daily_price/{name}": content for name, content in FILES.items()}
    files["trial/no price.csv"] = MISSING_PRICE_COLUMN_CSV
    return [
        (path, datetime(2026 + index % 2, 1, 1), content)
        for index, (path, content) in enumerate(files.items())
    ]
