"""What runs inside Spark's Python workers: batches of bounded size, and memory between tasks.

Spark keeps its Python workers for later tasks, also those of other steps.  What one step
remembers there, or has freed but not returned, would otherwise stay beside all that follows.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

ROWS_AT_ONCE = 500
_remembered: dict[Hashable, object] = {}


def let_go() -> None:
    """Forget what earlier steps left in this worker and return free memory to the system."""
    _remembered.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # Only some systems have it.
    if trim:
        trim(0)


def remembered[T](key: Hashable, build: Callable[[], T]) -> T:
    """What ``build`` makes, kept for later tasks with the same ``key``; a worker remembers one thing at a time."""
    if key not in _remembered:
        let_go()
        _remembered[key] = build()
    return _remembered[key]


def in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer rows at a time, for results that take more room than their texts."""
    for batch in batches:
        yield from (batch.slice(n, ROWS_AT_ONCE) for n in range(0, batch.num_rows, ROWS_AT_ONCE))


def list_column(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """One list per row, from arrays of one type."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))
