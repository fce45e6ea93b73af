"""Release freed memory to the OS to minimise a Python worker's memory footprint."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Release unused memory from Arrow's memory pool and, on glibc, from malloc."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
