"""Helpers for running vectorised code over a DataFrame in size-bounded Arrow batches."""

import math
import pickle
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Row-wise computations gain nothing from slices larger than this.
_SLICE_BYTES = 1 << 20

T = TypeVar("T")


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with "" and malformed UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already configures it.

    A task's intermediate arrays are tens of times larger than its input batch of texts.
    """
    if spark.conf.get(_BATCH_OPTION, None) is None:
        spark.conf.set(_BATCH_OPTION, str(BATCH_BYTES))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Mapping[str, Any]], ddl: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in ``ddl`` by applying ``func`` to ``input_cols`` as Arrow arrays."""
    limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(ddl)
    result_col = temp_column_name()

    def compute_struct(*arrays: pa.Array) -> pa.Array:
        batches = (
            _as_batch(func(*chunk), schema)
            for chunk in _slice_arrays(arrays, _SLICE_BYTES)
        )
        return pa.concat_arrays(batch.to_struct_array() for batch in batches)

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    struct_udf = F.arrow_udf(compute_struct, ddl).asNondeterministic()
    fields = {name: F.col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, struct_udf(*input_cols))
        .withColumns(fields)
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    ddl: str,
    slice_bytes: float = math.inf,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch or batch slice. It may return any number of rows."""
    limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for (chunk,) in _slice_arrays([batch], slice_bytes)
        )
        return (_as_batch(func(chunk), schema) for chunk in chunks)

    return df.mapInArrow(map_partition, ddl)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Mapping[str, Any]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size."""
    schema = arrow_schema(ddl)

    def map_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), schema)

    return df.groupBy(*keys).applyInArrow(map_group, ddl)


def stream_groups(
    df: DataFrame,
    keys: list[str],
    order_by: str,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to an iterator over each group's records, sorted by ``order_by``."""

    def map_partition(records: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(records, itemgetter(*keys)):
            yield from func(group)

    return stream_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, order_by), map_partition, ddl
    )


def stream_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's record iterator, for data too irregular to vectorise."""
    limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(record for batch in batches for record in batch.to_pylist())
        for chunk in chunk_by_size(iter(results), _estimate_size, BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    return df.mapInArrow(map_partition, ddl)


def chunk_by_size(
    items: Iterator[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[Iterator[T]]:
    """Split items into consecutive lazy chunks, each ending once its size reaches ``limit``."""

    def take_chunk(first: T) -> Iterator[T]:
        yield first
        total_size = size_fn(first)
        while total_size < limit and (item := next(items, None)) is not None:
            yield item
            total_size += size_fn(item)

    return map(take_chunk, items)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object together with its class, which executors may be unable to import."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def iter_hash_blocks(
    df: DataFrame, row_size: Column, block_size: int
) -> Iterator[pa.Table]:
    """Yield the distinct rows in the fewest blocks of about ``block_size`` (always at least one).

    The total size is computed first and rows are assigned to blocks by hash, so the driver
    collects data for a broadcast only one bounded block at a time.
    """
    df = df.distinct()
    num_blocks = max(
        1, math.ceil((df.agg(F.sum(row_size)).first()[0] or 0) / block_size)
    )
    for block_id in range(num_blocks):
        yield df.filter(
            F.pmod(F.xxhash64(*df.columns), num_blocks) == block_id
        ).toArrow()


def _slice_arrays(arrays: Sequence[T], slice_bytes: float) -> Iterator[list[T]]:
    num_rows = len(arrays[0])
    total_bytes = sum(array.nbytes for array in arrays)
    step = math.ceil(num_rows / max(1, round(total_bytes / slice_bytes)))
    return (
        [array.slice(start, step) for array in arrays]
        for start in range(0, num_rows, step)
    )


def _as_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    # Spark reuses Python workers, where Arrow's pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
    return pa.RecordBatch.from_pydict(columns, schema)


def _estimate_size(record: dict) -> int:
    return sum(map(sys.getsizeof, record.values()))


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
