"""Helpers for processing Arrow batches on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")


def batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], max_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items up to a total of `max_size`. An oversized item gets its own batch."""
    batch, total_size = [], 0
    for item in items:
        item_size = size_fn(item)
        if batch and total_size + item_size > max_size:
            yield batch
            batch, total_size = [], 0
        batch.append(item)
        total_size += item_size
    if batch:
        yield batch


def map_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    large_rows: bool = False,
) -> DataFrame:
    """Stream each partition's rows through `partition_fn` as tuples, using Arrow for transfer.

    Output is buffered until a batch is full, so `large_rows` selects a much smaller batch size.
    """
    batch_size = 32 if large_rows else 8192
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(partition_fn(iter_rows(batches)))
        while chunk := list(islice(results, batch_size)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def common_prefix(first: bytes, second: bytes, offset: int = 0) -> int:
    """Return the common prefix length, assuming the first `offset` bytes already match."""
    end = min(len(first), len(second))
    first = first[offset:end]
    second = second[offset:end]
    if first == second:
        return end
    diff_bits = int.from_bytes(first, "big") ^ int.from_bytes(second, "big")
    return end - (diff_bits.bit_length() + 7) // 8
