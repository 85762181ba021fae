"""Utilities for steps that run in Python workers on the executors."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import carelake
from carelake.session import new_scratch_path
from carelake.sources.files import AtomicFileStore

LIBRARY_ARCHIVE = "carelake-library.zip"

# Limit the text processed per batch, since intermediate arrays are about ten times its size.
TEXT_BATCH_BYTES = 4 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHIP_LIBRARY_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, so that it need not be installed there.

    Also caps the Arrow batch size unless the session already sets it, since both the JVM and the
    Python worker hold several off-heap copies of each batch.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(TEXT_BATCH_BYTES))
    sc = spark.sparkContext
    package_dir = Path(carelake.__file__).parent
    with _SHIP_LIBRARY_LOCK:
        # If the library was imported from an archive, it was already submitted with the job.
        if package_dir.is_dir() and not any(
            f.endswith(LIBRARY_ARCHIVE) for f in sc.listFiles
        ):
            folder = new_scratch_path(spark, "library")
            AtomicFileStore(spark, folder).create(
                LIBRARY_ARCHIVE, _zip_package(package_dir)
            )
            sc.addPyFile(f"{folder}/{LIBRARY_ARCHIVE}")


def iter_text_slices(*columns: pa.Array) -> Iterator[slice]:
    """Return row slices that split non-null text columns into about ``TEXT_BATCH_BYTES`` each."""
    row_offsets = lengths_to_offsets(
        sum(pc.binary_length(texts).to_numpy() for texts in columns)
    )[:-1]
    _, slice_starts = np.unique(row_offsets // TEXT_BATCH_BYTES, return_index=True)
    bounds = [*slice_starts.tolist(), len(row_offsets)]
    return map(slice, bounds, bounds[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], *text_cols: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their text columns, using ``iter_text_slices``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(*batch.select(text_cols).columns)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array view of ``data`` split at ``offsets``; inverts ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    return buffer.getvalue()
