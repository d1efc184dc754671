"""Tests for Python worker memory usage during and after a processing step."""

import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from basketline.memory import trimmed
from basketline.quality import files
from basketline.sources.storage import iter_folder


def get_resident_memory_mb() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def test_freed_memory_is_released_to_os():
    def fragment_heap():
        # The few retained arrays fragment the heap so it cannot shrink automatically.
        return [np.ones(8_000) for _ in range(2_000)][99::100]

    trimmed(None)
    baseline_mb = get_resident_memory_mb()
    result = trimmed(fragment_heap())
    assert len(result) == 20 and get_resident_memory_mb() - baseline_mb < 30


def test_large_folder_listing_uses_bounded_memory(tmp_path):
    for i in range(20_000):
        (tmp_path / f"{i}.csv").touch()
    tracemalloc.start()
    file_count = sum(entry.is_file for entry in iter_folder(f"file:{tmp_path}"))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert file_count == 20_000 and peak_bytes < 800_000
    assert not list(iter_folder(f"file:{tmp_path}/missing"))


def test_find_duplicate_files_limits_arrow_batch_size(spark, monkeypatch):
    def fake_text_digests(contents: pa.Array) -> pa.Array:
        if contents.nbytes > 4 << 20:
            raise MemoryError(f"a batch of {contents.nbytes} bytes")
        return pa.array([b"same"] * len(contents))

    monkeypatch.setattr(files, "_text_digests", fake_text_digests)
    archive = spark.range(200, numPartitions=1).selectExpr(
        "concat('in/', id, '.csv') AS path",
        "timestamp_seconds(id) AS modified_at",
        "binary(concat(id, repeat('x', 100000))) AS content",
    )
    assert files.find_duplicate_files(archive, "in").count() == 199
