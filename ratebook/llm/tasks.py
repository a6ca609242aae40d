"""Partitioning, broadcast, Arrow batching and worker caching helpers for the operators."""

import ctypes
import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratebook.session import parallelism

MEGABYTE = 1024 * 1024

# Session config: tables larger than this many bytes use a shuffle join instead of a broadcast.
MAX_BROADCAST_BYTES = "spark.ratebook.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 32 * MEGABYTE

_SMALL_INPUT_PER_CORE = 4 * MEGABYTE
_ROW_OVERHEAD = 64


class WorkerCache:
    """A value built lazily once per Python worker and reused across the tasks of a job."""

    def __init__(self, spark: SparkSession, build: Callable[[], Any]):
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Any:
        cache = self._slot.value
        if "value" not in cache:
            # A previous job's value may contain reference cycles that would keep it in memory.
            gc.collect()
            _release_unused_memory()
            cache["value"] = pickle.loads(cache["build"])()
            del cache["build"]
        return cache["value"]


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    doc_id = col(id_col).cast("long").alias("doc_id")
    return docs.select(doc_id, text_or_empty(text_col).alias("text"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition the input only if it is so small that its scan would leave cores idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    return df.repartition(n_cores) if n_bytes < n_cores * _SMALL_INPUT_PER_CORE else df


def total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def estimate_num_partitions(
    spark: SparkSession, total_size: float, partition_size: float
) -> int:
    """Return the partition count for a target ``partition_size``, at least the parallelism."""
    return max(parallelism(spark), math.ceil(total_size / partition_size))


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    return n_bytes <= int(
        spark.conf.get(MAX_BROADCAST_BYTES, str(_DEFAULT_MAX_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if it fits, based on its row count."""
    n_bytes = 8 * (1 + len(df.columns)) * df.count()
    return broadcast(df) if fits_broadcast(df.sparkSession, n_bytes) else df


def add_columns(
    df: DataFrame,
    compute: Callable[..., dict[str, Any]],
    inputs: list[Column],
    schema: str,
    max_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``compute`` receives ``inputs`` as Arrow arrays, batched to about ``max_bytes`` of the first
    input, and returns arrays keyed by column name. The other columns never leave the JVM.
    """
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    @arrow_udf(return_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            _release_unused_memory()
            for start, stop in chunk_ranges(_row_bytes(batch.field(0)), max_bytes):
                result = compute(*batch[start:stop].flatten())
                yield pa.StructArray.from_arrays(
                    [result[name] for name in names], names
                )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its output.
    compute_udf = compute_columns.asNondeterministic()
    struct_col = names[0]
    df = df.withColumn(struct_col, compute_udf(struct(*inputs)))
    return df.withColumns({name: col(struct_col)[name] for name in names})


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``max_bytes`` of ``column``. An oversized value gets its own batch."""
    for batch in batches:
        _release_unused_memory()
        for start, stop in chunk_ranges(_row_bytes(batch[column]), max_bytes):
            yield batch.slice(start, stop - start)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def rows_to_batches(
    sized_rows: Iterable[tuple[dict, int]],
    schema: pa.Schema,
    max_bytes: int = 4 * MEGABYTE,
) -> Iterator[pa.RecordBatch]:
    """Group (row, size in bytes) pairs into record batches of about ``max_bytes``."""
    rows, batch_bytes = [], 0
    for row, n_bytes in sized_rows:
        rows.append(row)
        batch_bytes += n_bytes + _ROW_OVERHEAD
        if batch_bytes >= max_bytes:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def chunk_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges totalling at most ``max_size``, or with one oversized item."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        limit = cumulative_sizes[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(cumulative_sizes, limit, "right")))
        yield start, stop
        start = stop


def _release_unused_memory() -> None:
    """Return freed memory to the OS to limit the footprint of a long-lived worker.

    Arrow, NumPy and Python use separate allocators that cannot reuse each other's freed memory,
    so the worker would otherwise grow to the sum of their peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        sizes = (
            pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64) * 4
        )
    else:
        sizes = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return sizes + _ROW_OVERHEAD
