"""Parse raw strings from shop feeds into ids, numbers and dates."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    lit,
    regexp_replace,
    replace,
    when,
)

from basketline.functions.numeric import finite_or_null

# Strings that spreadsheets and data tools use to represent missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

DATE_FORMAT = "yyyy-MM-dd"

# Spark's casts also accept "12.5f", "2026-01" and "2026-01-02 late", so validate the format first.
_NUMERIC_LITERAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_NUMBER_PATTERN = rf"\A *{_NUMERIC_LITERAL_PATTERN} *\z"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_SEPARATED_DATE_PATTERN = (
    rf"\A *(?!0000)\d{{4}}([-/])\d\d?\1\d\d?(?: {_TIME_PATTERN})? *\z"
)
_COMPACT_DATE_PATTERN = r"\A *(?!0000)(\d{4})(\d\d)(\d\d) *\z"
# Regex for each date layout token. Single-letter tokens match one or two digits.
_LAYOUT_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)(?<y>\d{4})",
    "MM": r"(?<M>\d\d)",
    "M": r"(?<M>\d\d?)",
    "dd": r"(?<d>\d\d)",
    "d": r"(?<d>\d\d?)",
    "HH": r"(?:[01]\d|2[0-3])",
    "H": r"(?:[01]?\d|2[0-3])",
    "mm": r"[0-5]\d",
    "m": r"[0-5]?\d",
    "ss": r"[0-5]\d",
    "s": r"[0-5]?\d",
}


@dataclass(frozen=True)
class Notation:
    """Additional date and price formats used by a feed; see `parse_date` and `parse_number`."""

    date_layouts: Sequence[str] = ()
    currency_marks: Sequence[str] = ()


STANDARD_NOTATION = Notation()


def null_if_missing(text: Column) -> Column:
    """Replace exact matches of `MISSING_MARKERS` with null, leaving other text unchanged."""
    return when(~text.isin(*MISSING_MARKERS), text)


def parse_number(text: Column, currency_symbols: Sequence[str] = ()) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent, or return null.

    One of `currency_symbols` may appear directly before or after the number.
    """
    if currency_symbols:
        symbol_pattern = "|".join(map(_escape_regex, currency_symbols))
        price_pattern = rf"\A *(?:(?:{symbol_pattern})({_NUMERIC_LITERAL_PATTERN})|({_NUMERIC_LITERAL_PATTERN})(?:{symbol_pattern})) *\z"
        text = regexp_replace(text, price_pattern, "$1$2")
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_date(text: Column, layouts: Sequence[str] = ()) -> Column:
    """Parse a date formatted as yyyyMMdd, yyyy-M-d, yyyy/M/d or one of `layouts`, or return null.

    The second and third formats may be followed by a valid time of day, which is dropped. In a
    layout such as `d.M.yyyy` or `yyyy-MM-ddTHH:mm:ss`, anything other than a date or time token is
    matched literally. The first format that yields a valid date is used.
    """
    iso_text = when(
        text.rlike(_SEPARATED_DATE_PATTERN), replace(text, lit("/"), lit("-"))
    ).when(
        text.rlike(_COMPACT_DATE_PATTERN),
        regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
    )
    fallbacks = (
        when(text.rlike(pattern), regexp_replace(text, pattern, "${y}-${M}-${d}"))
        for pattern in map(_layout_to_regex, layouts)
    )
    return coalesce(
        *(candidate.try_cast("date") for candidate in (iso_text, *fallbacks))
    )


def format_date(date_col: Column) -> Column:
    return date_format(date_col, DATE_FORMAT)


def _layout_to_regex(layout: str) -> str:
    tokens = re.findall("|".join([*_LAYOUT_FIELD_PATTERNS, "."]), layout, re.DOTALL)
    if (
        sorted(token[0] for token in tokens if token[0] in "yMd") != sorted("yMd")
        or "y" in tokens
    ):
        raise ValueError(
            f"the date layout {layout!r} needs yyyy, a month and a day, once each"
        )
    return rf"\A *{''.join(_LAYOUT_FIELD_PATTERNS.get(token) or _escape_regex(token) for token in tokens)} *\z"


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
