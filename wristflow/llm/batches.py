"""Utilities for processing a task's Arrow batches with NumPy in bounded memory."""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

Source = TypeVar("Source")
Built = TypeVar("Built")

CHUNK_BYTES = 4 * 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_KEYS_PER_CALL = 2**14


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning zero for empty segments."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of Arrow lists, treating null lists as empty."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = combined.value_lengths().fill_null(0).to_numpy()
    return combined.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to a matrix with one row per list."""
    return from_list_array(lists)[0].reshape(len(lists), -1)


def to_struct(**fields) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of an Arrow string or binary array with no nulls."""
    binary_array = values.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array with one value per segment, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``chunk_bytes`` bytes, not counting each slice's last text."""
    starts = np.flatnonzero(
        run_start_mask(get_bytes_and_offsets(texts)[1][:-1] // chunk_bytes)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size unless it is already configured.

    By default a text batch can reach 64 MB, with several copies held off-heap by the JVM and more
    held by Python. The batch size does not affect results.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES)


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into batches with about ``target_bytes`` bytes of ``text`` each."""
    buffer, n_bytes = [], 0
    for batch in batches:
        for chunk in chunks(batch["text"]):
            buffer.append(batch[chunk])
            n_bytes += buffer[-1].nbytes
            if n_bytes >= target_bytes:
                combined = pa.concat_batches(buffer)
                buffer = []
                n_bytes = 0
                yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``func`` to chunks of ``text`` as an Arrow UDF with return type ``ddl``.

    Only the text column is sent to Python. The UDF is marked non-deterministic solely to stop Spark
    from re-evaluating it in filters on its result.
    """

    @arrow_udf(ddl)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts, chunk_bytes):
                yield func(texts[chunk])

    return process_batches.asNondeterministic()(sanitized_text())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a column, replacing any existing column of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def broadcast_with_worker_cache(
    spark: SparkSession, source: Source, build: Callable[[Source], Built]
) -> Callable[[], Built]:
    """Return a getter that lazily computes and caches ``build(source)`` once per Python worker.

    ``source`` is broadcast, so it must be plain data of bounded size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


class BoundedCache:
    """Memoize an expensive function of byte strings for a bounded number of short keys.

    Frequent words appear early, so a full cache stops adding entries. It resets only after many
    misses, which suggest that the input language has changed. Entries are stored in Arrow arrays,
    which use a quarter of the memory of a dict, and are scanned once per call.
    """

    LONGEST_KEY = 48

    def __init__(
        self, compute: Callable[[list[bytes]], list[bytes]], capacity: int = 1_000_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._keys = self._values = pa.chunked_array([], pa.binary())
        self._misses = 0

    def __call__(self, keys: pa.Array) -> pa.LargeBinaryArray:
        if self._misses > 16 * self._capacity:
            self._keys = self._values = pa.chunked_array([], pa.binary())
            self._misses = 0
        encoded = keys.cast(pa.binary()).dictionary_encode()
        indices = pc.index_in(self._keys, encoded.dictionary)
        hit_indices = indices.drop_null().to_numpy()
        cached_values = self._values.filter(indices.is_valid())
        miss_indices = np.delete(np.arange(len(encoded.dictionary)), hit_indices)
        values = pa.concat_arrays(
            [*cached_values.chunks, self._learn(encoded.dictionary.take(miss_indices))]
        )
        order = np.empty(len(values), np.int32)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(values))
        return values.cast(pa.large_binary()).take(order[encoded.indices.to_numpy()])

    def _learn(self, keys: pa.Array) -> pa.Array:
        key_batches = (
            keys.slice(i, _KEYS_PER_CALL)
            for i in range(0, len(keys) + 1, _KEYS_PER_CALL)
        )
        value_batches = (
            self._compute(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in key_batches
        )
        values = pa.concat_arrays(
            [pa.array(batch, pa.binary()) for batch in value_batches]
        )
        self._misses += len(keys)
        cacheable_indices = np.flatnonzero(
            pc.binary_length(keys).to_numpy() <= self.LONGEST_KEY
        )
        if len(insert_indices := cacheable_indices[: self._capacity - len(self._keys)]):
            self._keys = pa.chunked_array(
                [*self._keys.chunks, keys.take(insert_indices)]
            )
            self._values = pa.chunked_array(
                [*self._values.chunks, values.take(insert_indices)]
            )
        return values
