"""Allocator tuning for workloads that allocate and free many large arrays."""

from functools import cache

import numpy as np

# Just below the upper limit of glibc's dynamic mmap threshold.
_LARGEST_REUSED_BYTES = 31 * 2**20


@cache
def reuse_freed_memory() -> None:
    """Let this process retain up to 62 MB of freed memory to avoid repeated page faults.

    glibc retains twice the size of the largest block freed so far and returns the rest to the
    operating system. The block freed here is never accessed, so it uses no physical memory.
    """
    np.empty(_LARGEST_REUSED_BYTES, np.uint8)
