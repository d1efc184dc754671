"""CSV parsing for input files: tasks find record boundaries and Spark splits records into fields.

A quote opens a quoted field only at the start of a field; elsewhere it is a literal character.
CRLF, LF and CR line endings are supported, and blank lines are skipped.
"""

import re
from itertools import repeat

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = rf'"(?<![^,\r\n]"){_INSIDE_QUOTES}"'.encode()
_LITERAL_QUOTE = rb'(?<=[^,\r\n])"'
_ALL_QUOTES_CLOSED = re.compile(
    rb'[^"]*+(?:(?:%s|%s)[^"]*+)*+' % (_QUOTED_FIELD, _LITERAL_QUOTE)
)
_RECORD = re.compile(rb'(?:[^"\r\n]++|%s|")++' % _QUOTED_FIELD)


def ends_in_quotes(text: bytes) -> bool:
    """Return whether `text` ends inside a quoted field, assuming it starts at a record boundary."""
    return not _ALL_QUOTES_CLOSED.fullmatch(text)


def find_open_record_end(text: bytes) -> int | None:
    """Return the current record's end offset, assuming `text` starts inside a quoted field.

    Return None if the record still has an unclosed quote at the end of `text`.
    """
    record = _RECORD.match(b'"' + text)[0]
    return None if ends_in_quotes(record) else len(record) - 1


def find_records(text: bytes) -> list[bytes]:
    """Return the raw bytes of each record."""
    return _RECORD.findall(text)


def max_field_count(text: bytes) -> int:
    """Return the maximum number of fields in any record."""
    lines = re.sub(_QUOTED_FIELD, b"", text).splitlines()
    return 1 + max(map(bytes.count, lines, repeat(b",")), default=0)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted, unescaped fields.

    `from_csv` is unsuitable because it needs the field count up front, and that varies by file.
    """

    def unquote_field(field: Column) -> Column:
        pattern = f'(?s)"({_INSIDE_QUOTES})"(.*)'
        quoted_text, suffix = (
            regexp_extract(field, pattern, group) for group in (1, 2)
        )
        unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    field_pattern = lit(f'((?:"{_INSIDE_QUOTES}")?+[^,]*+),')
    fields = transform(
        regexp_extract_all(concat(record, lit(",")), field_pattern), unquote_field
    )
    return when(record.contains('"'), fields).otherwise(split(record, ","))
