"""Direct file I/O from Spark tasks, for formats that have no Spark writer.

Files are addressed by URI on any file system that pyarrow supports: a mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

from weighbridge.storage import generate_unique_name


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `uri` on success.

    A failed task leaves no partial file visible to Spark, and a retry overwrites its own output.
    """
    file_system, path = _resolve_uri(uri)
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/{generate_unique_name('_attempt')}"
    file_system.create_dir(parent)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**16
    ) as file:
        yield file
    file_system.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
