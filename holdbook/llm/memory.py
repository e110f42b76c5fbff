"""Limit the memory footprint of Python workers, which Spark reuses across stages."""

from __future__ import annotations

import pyarrow as pa


def reclaim_memory() -> None:
    """Release this worker's unused memory to the OS. Call before a memory-intensive step.

    Arrow's default allocator retains its peak allocation, which NumPy and the tokenizers cannot
    reuse, so the peaks of different stages would add up. This also switches Arrow to the system
    allocator that they use.
    """
    pool = pa.system_memory_pool()
    pa.set_memory_pool(pool)
    pool.release_unused()
