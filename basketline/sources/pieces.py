"""Divide CSV files into input splits that tasks can read independently.

A split is a byte range from `start` to `end` that is aligned to record boundaries. Most files are
a single split. A large file is divided into many to avoid reading it in a single task, as Spark's
CSV reader does when quoted fields may contain line breaks.

Whether a line break ends a record depends on all the quotes before it. Each block of a large file
is therefore scanned for both initial states, inside and outside quotes, and a window over the
file's blocks then resolves the actual state. A boundary that falls inside quotes is moved to the
end of that record.
"""

import re
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    length,
    lit,
    sequence,
    struct,
    when,
)

from basketline.sources.csv_text import ends_in_quotes, find_open_record_end
from basketline.sources.encoding import (
    FALLBACK_ENCODING,
    BOM_ENCODINGS,
    read_bom,
    to_utf8,
)
from basketline.sources.listing import (
    LISTING_SCHEMA,
    flat_map_files,
    estimate_task_count,
)
from basketline.sources.storage import open_input

SPLIT_BYTES = 32 << 20
# A record must fit in one value in one task. A quote open beyond this limit counts as unterminated.
LONGEST_RECORD_BYTES = 256 << 20

SPLIT_SCHEMA = {
    **LISTING_SCHEMA,
    "start": "bigint",
    "end": "bigint",
    "encoding": "string",
}
_BLOCK_SCHEMA = {
    **SPLIT_SCHEMA,
    "open_if_outside": "boolean",
    "open_if_inside": "boolean",
    "cut_if_inside": "bigint",
}
_LOOKAHEAD_BYTES = 64 << 10


def split_files(
    listing_df: DataFrame, encoding: str | None = None, piece_bytes: int = SPLIT_BYTES
) -> tuple[DataFrame, bool]:
    """Return the listed files' splits, repartitioned for reading, and whether any file was split.

    `encoding` overrides encoding detection for files without a byte-order mark (BOM).
    """
    file_count, total_bytes, large_file_bytes = listing_df.agg(
        count("*"),
        F.sum("size_bytes"),
        F.sum(when(col("size_bytes") > piece_bytes, col("size_bytes"))),
    ).first()
    spark = listing_df.sparkSession
    whole_files_df = _to_whole_file_splits(listing_df.select(*LISTING_SCHEMA), encoding)
    if not large_file_bytes:
        return (
            whole_files_df.repartition(
                estimate_task_count(spark, file_count, total_bytes or 0)
            ),
            False,
        )

    block_count = large_file_bytes // piece_bytes
    is_large = col("size_bytes") > piece_bytes
    large_file_splits_df = _split_at_record_boundaries(
        whole_files_df.filter(is_large),
        piece_bytes,
        estimate_task_count(spark, block_count, large_file_bytes),
    )
    splits_df = whole_files_df.filter(~is_large).unionByName(large_file_splits_df)
    return (
        splits_df.repartition(
            estimate_task_count(spark, file_count + block_count, total_bytes)
        ),
        True,
    )


def archive_to_splits(archive_df: DataFrame) -> DataFrame:
    """Return one split per row of a table that stores files as `path` and `content`."""
    listing_df = archive_df.select(
        col("path").alias("location"),
        "path",
        length("content").cast("bigint").alias("size_bytes"),
        "content",
    )
    return _to_whole_file_splits(listing_df, encoding=None)


def read_split(split: dict) -> bytes:
    """Read a split's bytes, prefixed with its file's BOM so it decodes like a standalone file."""
    if "content" in split:
        return split["content"]
    with open_input(split["location"]) as file:
        # If there is no BOM, prepend a blank line so the first bytes cannot be mistaken for one.
        prefix = (read_bom(file) or b"\n") if split["start"] else b""
        return prefix + file.read_at(split["end"] - split["start"], split["start"])


def _to_whole_file_splits(listing_df: DataFrame, encoding: str | None) -> DataFrame:
    return listing_df.withColumns(
        {
            "start": lit(0).cast("bigint"),
            "end": col("size_bytes"),
            "encoding": lit(encoding).cast("string"),
        }
    )


def _split_at_record_boundaries(
    files: DataFrame, piece_bytes: int, task_count: int
) -> DataFrame:
    start_offsets = sequence("start", col("size_bytes") - 1, lit(piece_bytes))
    ranges_df = files.withColumn("start", explode(start_offsets)).withColumn(
        "end", col("start") + piece_bytes
    )
    blocks_df = _resolve_quote_state(
        flat_map_files(ranges_df.repartition(task_count), _probe_block, _BLOCK_SCHEMA)
    )
    blocks_df = _split_after_open_records(blocks_df)

    file_window = Window.partitionBy("location")
    ordered_window = file_window.orderBy("start")
    starts_in_quotes = lag("ends_open", default=False).over(ordered_window)
    # An unterminated quote would merge the rest of the file into one split. Keep those blocks
    # separate; the first of them ends inside the quote, which marks the file as malformed.
    is_terminated = col("start") <= F.max(when(~col("ends_open"), col("start"))).over(
        file_window
    )
    is_continuation = starts_in_quotes & coalesce(is_terminated, lit(False))
    # Only continuation blocks count toward the size limit: they all lie in the split's last record.
    continuation_bytes = when(col("continues"), col("end") - col("start"))
    total_continuation_bytes = F.sum(continuation_bytes).over(
        Window.partitionBy("location", "piece")
    )
    uses_fallback = bool_or(col("encoding") == FALLBACK_ENCODING).over(file_window)
    return (
        blocks_df.withColumn("continues", is_continuation)
        .withColumn(
            "encoding",
            when(uses_fallback, FALLBACK_ENCODING).otherwise(col("encoding")),
        )
        .withColumn("piece", count_if(~col("continues")).over(ordered_window))
        .withColumn(
            "apart", when(total_continuation_bytes > LONGEST_RECORD_BYTES, col("start"))
        )
        .groupBy(*LISTING_SCHEMA, "encoding", "piece", "apart")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(*SPLIT_SCHEMA)
    )


def _resolve_quote_state(blocks_df: DataFrame) -> DataFrame:
    """Add `ends_open`, which is true if the block actually ends inside a quoted field.

    A block whose end state is the same for both initial states is a synchronization point. Each
    later block preserves or flips the state, so the state is the parity of `open_if_outside` since
    the last synchronization point.
    """
    ordered_window = Window.partitionBy("location").orderBy("start")
    sync_window = Window.partitionBy("location", "settled").orderBy("start")
    is_sync_point = col("open_if_outside") == col("open_if_inside")
    return blocks_df.withColumn(
        "settled", count_if(is_sync_point).over(ordered_window)
    ).withColumn("ends_open", count_if("open_if_outside").over(sync_window) % 2 == 1)


def _split_after_open_records(blocks_df: DataFrame) -> DataFrame:
    """Split each block that starts inside quotes at the end of that record, if data follows it."""

    def build_range(start_col: str, end_col: str, ends_open: Column) -> Column:
        bounds = col(start_col).alias("start"), col(end_col).alias("end")
        return struct(*bounds, ends_open.alias("ends_open"))

    ordered_window = Window.partitionBy("location").orderBy("start")
    starts_in_quotes = lag("ends_open", default=False).over(ordered_window)
    blocks_df = blocks_df.withColumn(
        "splits", starts_in_quotes & (col("cut_if_inside") < col("end"))
    )
    head = build_range("start", "cut_if_inside", lit(False))
    tail, full_range = (
        build_range(start_col, "end", col("ends_open"))
        for start_col in ("cut_if_inside", "start")
    )
    ranges = when(col("splits"), array(head, tail)).otherwise(array(full_range))
    return blocks_df.select(*LISTING_SCHEMA, "encoding", inline(ranges))


def _probe_block(block: dict) -> Iterator[tuple]:
    with open_input(block["location"]) as file:
        bom = read_bom(file)
        start, end = (
            _find_next_line_start(file, block[bound]) for bound in ("start", "end")
        )
    if start == end:
        return
    content = read_split({**block, "start": start, "end": end})
    encoding, _, text = to_utf8(content, block["encoding"])
    end_states = ends_in_quotes(text), ends_in_quotes(b'"' + text)
    split_offset = end
    if (record_end := find_open_record_end(text)) is not None:
        # Decoding shifts byte offsets, but `text` has the same line breaks as `content`.
        quoted_line_breaks = sum(text.count(code, 0, record_end) for code in b"\r\n")
        line_ends = islice(_iter_line_ends(content, bom), quoted_line_breaks, None)
        split_offset -= len(content) - next(line_ends, len(content))
    yield (
        *(block[name] for name in LISTING_SCHEMA),
        start,
        end,
        encoding,
        *end_states,
        split_offset,
    )


def _find_next_line_start(file: BinaryIO, offset: int) -> int:
    """Return the position just past the first CR or LF at or after `offset`, or the file size.

    Offset 0 is returned as is. Splitting between CR and LF only adds a blank line, which is ignored.
    """
    if offset == 0:
        return 0
    bom = read_bom(file)
    for position in range(
        offset - offset % _code_unit_bytes(bom), file.size(), _LOOKAHEAD_BYTES
    ):
        for line_end in _iter_line_ends(file.read_at(_LOOKAHEAD_BYTES, position), bom):
            return position + line_end
    return file.size()


def _iter_line_ends(content: bytes, bom: bytes) -> Iterator[int]:
    """Yield the position just past each CR or LF in `content`, using the encoding of `bom`."""
    unit_bytes = _code_unit_bytes(bom)
    byte_order = "big" if bom == b"\xfe\xff" else "little"
    newline_pattern = re.compile(
        b"|".join(re.escape(code.to_bytes(unit_bytes, byte_order)) for code in b"\r\n")
    )
    return (
        match.end()
        for match in newline_pattern.finditer(content)
        if match.start() % unit_bytes == 0
    )


def _code_unit_bytes(bom: bytes) -> int:
    return 2 if BOM_ENCODINGS.get(bom) == "utf-16" else 1
