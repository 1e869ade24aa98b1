"""Helpers for running NumPy and Arrow code inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike
from tallyloom.sources.files import Folder
from tallyloom.sources.scratch import get_checkpoint_dir

CHUNK_SIZE = 2 << 20

# Every row, even an empty one, adds this overhead to the chunk size, which bounds the rows per chunk.
_ROW_OVERHEAD = 512
_ROWS_PER_BATCH = 256

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on current and future executors, once per application.

    This is a no-op if the package was loaded from an archive, since it was already shipped at submit time.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = BytesIO()
        with ZipFile(zip_buffer, "w") as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        folder = create_temp_folder(spark, "library")
        zip_name = f"{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
        folder.publish_bytes(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{zip_name}")
        _shipped_contexts.add(spark.sparkContext)


def create_temp_folder(spark: SparkSession, label: str) -> Folder:
    """Create a temporary folder that all executors can access for the lifetime of the application."""
    return Folder(spark, Folder(spark, get_checkpoint_dir(spark)).make_temporary(label))


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *inputs: ColumnLike,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply ``func`` to ``inputs`` as an Arrow UDF and return the resulting column.

    The first input must be a string or array column. ``func`` receives whole rows in chunks of about
    ``chunk_size`` bytes or elements, so its memory usage does not depend on the session's batch size.

    Each batch is copied several times off-heap when transferred to Python. If the session has no
    byte limit for Arrow batches, this function therefore sets one equal to a few chunks.
    """
    spark = SparkSession.active()
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * CHUNK_SIZE)
    has_multiple_inputs = len(inputs) > 1

    def apply_in_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for arrays in batches if has_multiple_inputs else zip(batches):
            for chunk_slice in _iter_chunk_slices(arrays[0], chunk_size):
                yield func(*[array[chunk_slice] for array in arrays])

    # Mark the UDF nondeterministic, or the optimizer evaluates it once for a filter and again for the projection.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(*inputs)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from zip(
                *[
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                ]
            )


def create_file(uri: str) -> pa.NativeFile:
    """Open a file in shared storage for writing from a task."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file in shared storage for range reads from a task."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _iter_chunk_slices(values: pa.Array, chunk_size: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_func(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD
    )
    boundaries = np.flatnonzero(np.diff(cumulative_sizes // chunk_size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    )
