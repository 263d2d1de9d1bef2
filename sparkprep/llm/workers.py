"""Memory of Python workers.

A worker outlives its tasks and shares a container's memory with the executor's JVM, so what one task
has freed must not stay with the worker's allocators while another stage needs the room.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa


def return_memory() -> None:
    """Give freed memory back to the system, as far as the allocators can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library only
    if trim:
        trim(0)


def returns_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Make a function over a task's batches return its memory when the task ends."""
    @functools.wraps(run)
    def tidy(batches: Iterator) -> Iterator:
        try:
            yield from run(batches)
        finally:
            return_memory()

    return tidy
