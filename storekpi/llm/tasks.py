"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storekpi.sources.folders import create_scratch_folder, write_file

# Process texts in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]
TextFeatureFn = Callable[[pa.Array], Columns]

_contexts_with_library = weakref.WeakSet()
_distribution_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `partition_fn` to each partition's batches. It must yield `schema` columns by name."""
    _distribute_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in partition_fn(batches):
            yield pa.record_batch(
                [columns[name] for name in schema.names], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    feature_fn: TextFeatureFn,
    feature_schema: str,
    keep_text: bool = False,
) -> DataFrame:
    """Append the `feature_schema` columns that `feature_fn` computes from each row's `text`.

    The `text` column is dropped unless `keep_text` is set.
    """
    passthrough_schema = df.schema if keep_text else df.drop("text").schema

    def add_features(batches: Batches) -> Iterator[Columns]:
        for batch in text_slices(batches):
            yield {
                **{name: batch[name] for name in passthrough_schema.names},
                **feature_fn(batch["text"]),
            }

    return map_batches(
        df,
        add_features,
        StructType([*passthrough_schema, *StructType.fromDDL(feature_schema)]),
    )


def text_slices(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches on row boundaries into slices with about `target_bytes` of `text` each."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        boundaries = find_run_boundaries(
            np.cumsum(lengths, dtype=np.int64) // target_bytes
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Yield a table for each group of consecutive rows with the same integer `key`.

    Each group is buffered in memory, so the caller must bound the group size.
    """
    buffer, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        boundaries = find_run_boundaries(keys)
        for start, end in zip(boundaries, boundaries[1:]):
            if buffer and keys[start] != current_key:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = keys[start]
    if buffer:
        yield pa.Table.from_batches(buffer)


def find_run_boundaries(values: np.ndarray) -> list[int]:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    if not len(values):
        return [0]
    return [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]


def _distribute_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per SparkContext, so they don't need it installed."""
    sc = spark.sparkContext
    with _distribution_lock:
        if sc not in _contexts_with_library:
            zip_path = f"{create_scratch_folder(spark, 'library')}/storekpi-modules.zip"
            write_file(spark, zip_path, _zip_library())
            sc.addPyFile(zip_path)
            _contexts_with_library.add(sc)


def _zip_library() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    return buffer.getvalue()
