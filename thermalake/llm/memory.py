"""Memory of Python workers, which stay alive between tasks, and of the batches they get."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000):
    """Let jobs that run inside pass ``rows`` rows at once to Python; long texts in large batches take much memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, rows)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def give_back_memory() -> None:
    """Return freed memory to the system; allocators keep it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def tidy(work: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``work`` on a task's batches, after which the worker holds no memory that it doesn't use."""

    def run(batches: Batches) -> Batches:
        try:
            yield from work(batches)
        finally:
            give_back_memory()

    return run
