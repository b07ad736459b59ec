"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from bankmart.sources import files
from bankmart.sources.scratch import ScratchFolder, get_checkpoint_dir

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 2 << 20

_shipped_to: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors without installing it there."""
    if spark.sparkContext in _shipped_to:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    # If the library was imported from an archive, --py-files has already distributed it.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for source in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{ScratchFolder(spark, get_checkpoint_dir(spark)).path}/{package_dir.name}-tasks.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _shipped_to.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_values(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``column``, whose type must be supported by ``get_value_sizes``."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield from (
                func(array[row_slice])
                for row_slice in iter_slices(get_value_sizes(array), slice_size)
            )

    ship_library(spark)
    # Mark the UDF nondeterministic, or the optimizer inlines it into every filter and function that uses its result.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def get_value_sizes(values: pa.Array) -> np.ndarray:
    """Return each string's byte length or each list's length, or 0 for null. Structs are sized by their first field."""
    if pa.types.is_struct(values.type):
        return get_value_sizes(values.field(0))
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def iter_slices(sizes: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous row slices whose ``sizes`` sum to at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches with ``iter_slices``, based on the value sizes in ``column``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_slices(get_value_sizes(batch[column]), max_size)
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the last item's end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


class Words(NamedTuple):
    """Dictionary-encoded words in order: ``codes`` indexes into ``distinct``, and ``rows`` holds source row indices."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty_mask = get_value_sizes(words) > 0
    encoded = words.filter(non_empty_mask).dictionary_encode()
    row_indices = np.repeat(np.arange(len(texts)), get_value_sizes(word_lists))[
        non_empty_mask
    ]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), row_indices)
