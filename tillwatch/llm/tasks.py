"""Helpers for running NumPy and Arrow code in Spark tasks on bounded-size chunks of text."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_CHUNK_BYTES = 2**20


def chunk_slices(values: pa.Array, budget: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Slice a string or list array into chunks of about `budget` bytes or list elements.

    A value is never split across chunks.
    """
    is_list = pa.types.is_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return weighted_chunk_slices(sizes.fill_null(0).to_numpy(), budget)


def weighted_chunk_slices(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices, each weighing at most `budget` excluding its last element."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(offsets // budget, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(weights)]))


def make_chunked_udf(
    kernel: Callable[..., pa.Array | list],
    return_type: pa.DataType,
    budget: int = _CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from `kernel`, which maps arrays to one `return_type` value per row.

    Rows are chunked by `chunk_slices` on the first argument, regardless of Spark's batch size.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = chunk_slices(columns[0], budget)
        results = [
            kernel(*(column[row_slice] for column in columns)) for row_slice in slices
        ]
        return pa.concat_arrays(
            [pa.array(result, return_type) for result in results or [[]]]
        )

    return F.arrow_udf(apply_in_chunks, from_arrow_type(return_type))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its code. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
