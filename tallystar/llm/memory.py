"""Helpers to limit memory usage and reuse allocations in long-running Python stages."""

from __future__ import annotations

import ctypes
import platform
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import SparkSession

from tallystar.session import overriding

# The glibc `mallopt` parameters M_TRIM_THRESHOLD and M_MMAP_THRESHOLD, in bytes.
_ALLOCATOR_THRESHOLDS = {-1: 2**28, -3: 2**25}


def configure_allocator() -> None:
    """Let this worker retain up to 256 MB of memory freed by NumPy and Arrow for reuse.

    By default each large array is released to the operating system, and the page faults on the next
    allocation are expensive relative to the computation, especially in a virtual machine.
    """
    if platform.libc_ver()[0] == "glibc":
        for parameter, value in _ALLOCATOR_THRESHOLDS.items():
            ctypes.CDLL(None).mallopt(parameter, value)
        pa.set_memory_pool(pa.system_memory_pool())


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that caps Arrow batches at the size tasks process at a time."""
    return overriding(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"})
