"""Scratch folders on shared cluster storage, and Hadoop file system helpers."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from storekpi.session import set_if_unset

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A task only falls back to sorting at this many open files, so writing two partitions needs no sort.
_SPLIT_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data. Only local mode may fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storekpi-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(frame: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet on shared storage and read it back.

    This truncates lineage in a way that survives executor loss, and lets downstream joins be
    planned from the actual size instead of an estimate. `split_by` partitions the output by a
    two-valued column to enable partition pruning. That column comes last in the result.
    """
    spark = frame.sparkSession
    folder = f"{create_scratch_folder(spark, 'step')}/rows"
    temp_conf_keys = set_if_unset(spark, _SPLIT_SETTINGS) if split_by else []
    try:
        frame.write.parquet(folder, partitionBy=split_by)
    finally:
        for key in temp_conf_keys:
            spark.conf.unset(key)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces `folder` if the block succeeds.

    On failure, `folder` is left unchanged. The previous contents are never deleted: they are moved
    to a sibling `.replaced` folder, which readers ignore and a retention policy may clean up.
    """
    parent, _, name = folder.rstrip("/").rpartition("/")
    write_id = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_folder = f"{parent}/.draft-{write_id}"
    fs, target_path = _resolve_hadoop_path(spark, folder)
    staging_path, backup_path = [
        _resolve_hadoop_path(spark, path)[1]
        for path in (staging_folder, f"{parent}/.replaced/{write_id}")
    ]
    try:
        yield staging_folder
        if fs.exists(target_path):
            fs.mkdirs(backup_path.getParent())
            _move(fs, target_path, backup_path)
        _move(fs, staging_path, target_path)
    except BaseException:
        if fs.exists(backup_path) and not fs.exists(target_path):
            _move(fs, backup_path, target_path)
        fs.delete(staging_path, True)
        raise


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted and relative to `folder`."""
    fs, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = [status.getPath().toString() for status in fs.globStatus(path) or ()]
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def get_file_version(spark: SparkSession, location: str) -> tuple[int, int] | None:
    """Return a file's modification time and size, or None for a folder or a missing path."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.isFile(path):
        return None
    status = fs.getFileStatus(path)
    return status.getModificationTime(), status.getLen()


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty marker file. This is atomic, including on object stores."""
    fs, path = _resolve_hadoop_path(spark, file)
    fs.createNewFile(path)


def write_file(spark: SparkSession, file: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, file)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder, or reuse an existing empty one, and return its fully qualified URI."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if fs.exists(path) and len(fs.listStatus(path)):
        raise FileExistsError(f"{folder} is not empty")
    fs.mkdirs(path)
    return to_qualified_uri(spark, folder)


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, so that it resolves identically on every node."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def _move(system, source, target) -> None:
    if not system.rename(source, target):
        raise OSError(f"Could not move {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return a location's Hadoop `FileSystem` and `Path`, using the session's configuration."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
