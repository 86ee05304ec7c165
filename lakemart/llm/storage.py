"""Intermediate tables in the session's shared work folder, and memory between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame

from lakemart.session import scratch_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    Cuts the lineage, so a loop's plan does not grow, and a lost executor
    costs a read of files that every other executor can see.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def memory_returned(run: Callable) -> Callable:
    """For functions over Arrow batches: give freed memory back to the system at the end of each task.

    Spark keeps Python workers for later tasks, where what they hold on to
    would add up with the memory of the next stage.
    """

    @wraps(run)
    def returning(batches: Iterator) -> Iterator:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # Linux only
            if trim is not None:
                trim(0)

    return returning
