"""Helpers for running this package's vectorized code on executors in bounded-size chunks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelmart.scratch import new_scratch_dir
from reelmart.sources.paths import SharedPath

PACKAGE_NAME = "reelmart"
CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 256

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, once per application.

    A package loaded from an archive was submitted with ``--py-files``, so the executors already have it.
    """
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                f"{PACKAGE_NAME}/{module.relative_to(package_dir)}", module.read_bytes()
            )
    zip_path = SharedPath(spark, f"{new_scratch_dir(spark, 'library')}.zip")
    zip_path.write_bytes(zip_buffer.getvalue())
    zip_path.remove_at_exit()
    spark.sparkContext.addPyFile(zip_path.absolute())
    _contexts_with_package.add(spark.sparkContext)


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices within the size limits. Texts are never split; an oversized text gets its own slice."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(cumulative_bytes):
        max_stop = int(
            np.searchsorted(
                cumulative_bytes,
                (cumulative_bytes[start - 1] if start else 0) + max_bytes,
                side="right",
            )
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[list[str]], list],
    return_type: str,
    text_col: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a list of texts and returns one value per text.

    Nulls are passed as empty strings.
    """
    distribute_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.array(
            [
                value
                for chunk in iter_chunk_slices(texts)
                for value in func(texts[chunk].to_pylist())
            ],
            arrow_type,
        )

    # Mark the UDF as non-deterministic so the optimizer does not evaluate it again inside a filter.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()(
        F.make_valid_utf8(text_col)
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array. This is the inverse of ``list_array``."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
