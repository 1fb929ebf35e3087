"""Binary files that tasks write and read on shared storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


@contextmanager
def publish(uri: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name, and give the file its own only once it is complete.

    An attempt that dies leaves nothing that readers see, and a repeated one replaces the file.
    """
    system, path = _resolve_filesystem(uri)
    draft = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(draft, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    system, path = _resolve_filesystem(uri)
    return system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop and PyArrow have different schemes for S3.
    return FileSystem.from_uri(uri.replace("s3a://", "s3://"))
