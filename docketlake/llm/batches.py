"""Utilities for processing text batches in Python on executors with bounded memory."""

import io
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import docketlake
from docketlake.sources import storage
from docketlake.workspace import make_unique_location

# Target bytes of text per chunk. Intermediate arrays are a few dozen times larger.
CHUNK_BYTES = 2 * 1024**2

_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors via shared storage, once per SparkContext."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(docketlake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    location = f"{make_unique_location(spark, 'package')}.zip"
    storage.write_bytes(spark, location, buffer.getvalue())
    sc.addPyFile(storage.qualify_location(spark, location))
    _contexts_with_package.add(sc)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split into contiguous slices, each weighing under ``limit`` excluding its last element."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(weights)]
    return map(slice, bounds, bounds[1:])


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def map_chunks(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
) -> Column:
    """Apply ``function`` to a string or binary column chunk by chunk, using an Arrow UDF."""
    ship_package(spark)

    @arrow_udf(result_type)
    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch):
                yield function(batch[chunk_slice])

    # The UDF is pure, but marked nondeterministic so the optimizer won't evaluate it per reference.
    return apply_to_chunks.asNondeterministic()(column)


class BoundedCache(dict):
    """Memoization cache for ``function`` that stores only short keys and is cleared when full."""

    CAPACITY = 680_000
    LONGEST_KEY = 64

    def __init__(self, function: Callable[[Any], Any]):
        super().__init__()
        self.function = function

    def __missing__(self, key: Hashable) -> Any:
        value = self.function(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.CAPACITY:
                self.clear()
            self[key] = value
        return value

    def map(self, keys: pa.Array, result_type: pa.DataType) -> pa.Array:
        """Look up each of ``keys``, converting only the distinct ones to Python objects."""
        encoded = keys.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(list(map(self.__getitem__, distinct)), result_type).take(
            encoded.indices
        )
