"""Tokenization, normalization and pack size extraction for product names in any script."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_union,
    coalesce,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    trim,
    try_element_at,
    when,
)

from basketline.functions.numeric import is_positive

# Maps each unit found in product names to (conversion factor, catalog unit).
PACK_UNITS = {
    "g": (1, "g"),
    "kg": (1000, "g"),
    "ml": (1, "ml"),
    "l": (1000, "ml"),
    "pc": (1, "pc"),
}

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
_WORD_PATTERN = rf"([{_UNSPACED_SCRIPTS}]|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]++)"
_UNSPACED_BIGRAM_PATTERN = rf"(?=([{_UNSPACED_SCRIPTS}]{{2}}))"
_PACK_SIZE_PATTERN = rf"(?<![\d.])(\d++(?:\.\d++)?) ?({'|'.join(PACK_UNITS)})(?![a-z])"


def tokenize_name(name: Column) -> Column:
    """Return the distinct lowercase tokens in the full name, or an empty array if it is null.

    Scripts written without spaces are tokenized into character unigrams and bigrams.
    """
    text = lower(coalesce(name, lit("")))
    words, bigrams = (
        regexp_extract_all(text, lit(pattern))
        for pattern in (_WORD_PATTERN, _UNSPACED_BIGRAM_PATTERN)
    )
    return array_union(words, bigrams)


def normalize_name(name: Column) -> Column:
    """Lowercase ASCII letters, collapse repeated spaces and trim the name."""
    lowercased = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return trim(regexp_replace(lowercased, " {2,}", " "))


def extract_pack_text(name: Column) -> Column:
    """Extract the first pack size, such as `1.5 kg`, for `parse_pack_size`; empty if not found."""
    return regexp_extract(lower(name), _PACK_SIZE_PATTERN, 0)


def parse_pack_size(pack_text: Column) -> Column:
    """Parse a (`pack_size`, `pack_unit`) struct in catalog units; null unless the size is positive."""
    quantity, unit = (
        regexp_extract(pack_text, _PACK_SIZE_PATTERN, group) for group in (1, 2)
    )
    factor, base_unit = (
        try_element_at(map_from_arrays(lit(list(PACK_UNITS)), lit(list(values))), unit)
        for values in zip(*PACK_UNITS.values())
    )
    size = nullif(quantity, lit("")).try_cast("double") * factor
    pack = struct(size.alias("pack_size"), base_unit.alias("pack_unit"))
    return when(is_positive(size), pack)
