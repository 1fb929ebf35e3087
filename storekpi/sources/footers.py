"""Validation of every Parquet file in a table against the declared schema.

Spark reads columns missing from some files as nulls, which the reports would show as zeros. To
catch this, the executors read every footer, and Spark then runs schema inference on one file per
distinct Parquet schema.
"""

import re
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storekpi.session import get_shuffle_partitions
from storekpi.sources.folders import get_file_version, create_scratch_folder
from storekpi.sources.keyed_table import KeyedTable
from storekpi.sources.schemas import validate_schema


def validate_file_schemas(spark: SparkSession, path: str, table: str) -> None:
    """Validate all files at `path` against the schema of `table`.

    Raises `SchemaError` with the file and column name on a mismatch.
    """
    if version := get_file_version(spark, path):
        _validate_file_schema(spark, path, path, table, version)
    else:
        _validate_listed_files(_list_files(spark, path), path, table)


class IncrementalSchemaValidator:
    """Validates the schemas of new files at a path, skipping files that have already passed."""

    def __init__(self, spark: SparkSession, path: str, table: str):
        self._spark = spark
        self._path = path
        self._table = table
        self._passed = KeyedTable(
            spark, create_scratch_folder(spark, "arrivals"), "uri string", ["uri"]
        )

    def run(self) -> None:
        """Validate the files that have not passed yet, raising `SchemaError` on a mismatch."""
        all_files = _list_files(self._spark, self._path)
        new_files = all_files.join(self._passed.read(), "uri", "left_anti")
        if _validate_listed_files(new_files, self._path, self._table):
            self._passed.upsert(new_files)


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files a scan of `path` would read, across all partitions, without opening them."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path", "_metadata.file_path uri")
    )


def _validate_listed_files(files: DataFrame, base: str, table: str) -> int:
    """Validate one file per distinct Parquet schema, and return the number of distinct schemas."""

    # Nested so that it is pickled by value and executors don't need this library installed.
    def read_schema_signatures(batches):
        from functools import cache
        from urllib.parse import unquote, urlsplit

        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem

        get_filesystem = cache(FileSystem.from_uri)

        def get_schema_signature(uri: str) -> str:
            scheme, host, file_path, *_ = urlsplit(uri)
            try:
                fs, root = get_filesystem(f"{scheme.replace('s3a', 's3')}://{host}/")
                footer = pq.read_metadata(
                    root.rstrip("/") + unquote(file_path), filesystem=fs
                )
            except (OSError, pa.ArrowException):
                # Treat a file that PyArrow cannot open as a distinct schema, so Spark validates it.
                return uri
            return str(
                [(c.path, c.physical_type, str(c.logical_type)) for c in footer.schema]
            )

        for batch in batches:
            signatures = pa.array(
                map(get_schema_signature, batch["uri"].to_pylist()), pa.string()
            )
            yield pa.record_batch({"path": batch["path"], "layout": signatures})

    spark = files.sparkSession
    sample_files = (
        files.coalesce(get_shuffle_partitions(spark))
        .mapInArrow(read_schema_signatures, "path string, layout string")
        .groupBy("layout")
        .agg(F.min("path").alias("path"))
        .select("path")
        .collect()
    )
    for (file,) in sorted(sample_files):
        _validate_file_schema(spark, base, file, table, get_file_version(spark, file))
    return len(sample_files)


@lru_cache
def _validate_file_schema(
    spark: SparkSession, base: str, file: str, table: str, _version: tuple
) -> None:
    """Validate one file. Cached per file version because schema inference runs a Spark job."""
    reader = (
        spark.read
        if get_file_version(spark, base)
        else spark.read.option("basePath", base)
    )
    validate_schema(
        table, reader.parquet(re.sub(r"[][{}*?\\]", r"\\\g<0>", file)).schema, file
    )
