"""Reduce the memory footprint of Python workers between tasks."""

import ctypes
import os
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")


def trimmed(result: T) -> T:
    """Release unused allocator memory to the OS and return `result` unchanged.

    Spark keeps idle workers alive, and their allocators retain freed memory. An executor would
    otherwise hold the peak memory of all its workers at the same time.
    """
    pa.default_memory_pool().release_unused()
    # NumPy allocates arrays through libc, and only glibc provides `malloc_trim`.
    if os.name == "posix" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
    return result
