"""Helpers for running Python functions over Arrow batches in Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Python objects use several times the memory of Arrow data, so only about this much is converted at a time.
MAX_BATCH_ROWS = 256
MAX_BATCH_BYTES = 2_000_000


def make_row_udf(
    func: Callable, return_type: str, unpack: Callable = pa.Array.to_pylist
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each row, using ``unpack`` to convert columns to Python values.

    It is marked nondeterministic only so that the optimizer does not inline it into filters and evaluate it twice.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns):
        results = [pa.array([], arrow_type)]
        for batch in slice_batches(
            [pa.record_batch(list(columns), names=["argument"] * len(columns))]
        ):
            results.append(
                pa.array(list(map(func, *map(unpack, batch.columns))), arrow_type)
            )
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, spark_type).asNondeterministic()


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = min(
            MAX_BATCH_ROWS, 1 + batch.num_rows * MAX_BATCH_BYTES // (1 + batch.nbytes)
        )
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, batch.num_rows, rows_per_slice)
        )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batch_of(schema: pa.Schema, **columns: Iterable) -> pa.RecordBatch:
    """Build an Arrow batch from the given columns, filling the remaining schema fields with nulls."""
    arrays = {
        name: pa.array(values, schema.field(name).type)
        for name, values in columns.items()
    }
    num_rows = len(next(iter(arrays.values())))
    return pa.record_batch(
        [arrays.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema,
    )


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class, which may not be importable on executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles as its value. Broadcasts use plain pickle, which would serialize the class by name."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
