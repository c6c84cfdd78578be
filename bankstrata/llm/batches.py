"""Utilities for running NumPy and Arrow code on size-bounded slices inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bankstrata.filesystem import write_bytes
from bankstrata.scratch import create_scratch_dir

SLICE_BYTES = 2 << 20

_PACKAGE_DIR = Path(__file__).parents[1]


@lru_cache(maxsize=1)
def ship_code(spark: SparkSession) -> None:
    """Distribute the package to the executors, unless it was already loaded from an archive."""
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for path in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
            )
    zip_path = f"{create_scratch_dir(spark)}/bankstrata-{uuid4().hex}.zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def map_slices(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of about `slice_bytes`. It must return one result per value."""
    ship_code(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_bounded_slices(batch, slice_bytes))
        pa.default_memory_pool().release_unused()

    # Marked nondeterministic so the optimizer does not inline it into every expression using it.
    return F.arrow_udf(apply, return_type).asNondeterministic()(values)


def iter_bounded_slices(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`. An oversized value gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        mid = len(values) // 2
        yield from iter_bounded_slices(values[:mid], max_bytes)
        yield from iter_bounded_slices(values[mid:], max_bytes)
    else:
        yield values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Segments may be empty."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array with one value per segment, without copying the bytes."""
    offsets_buf = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buf, pa.py_buffer(data)]
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the per-text offsets."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    texts = texts.cast(pa.binary())
    _, offsets_buf, data_buf = texts.buffers()
    start = np.frombuffer(offsets_buf, np.int32, texts.offset + 1)[-1]
    return np.frombuffer(data_buf, np.uint8, offsets[-1], start), offsets


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements of all lists and the per-list offsets."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the non-empty words and per-text offsets."""
    words, offsets = flatten_lists(pc.ascii_split_whitespace(texts.cast(pa.string())))
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if non_empty.all()
        else (words.filter(non_empty), sizes_to_offsets(non_empty)[offsets])
    )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lines of all texts and the per-text offsets. An empty text has one line."""
    return flatten_lists(pc.split_pattern(texts.cast(pa.string()), "\n"))
