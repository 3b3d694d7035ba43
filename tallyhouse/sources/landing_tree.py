"""List and open the files in a directory tree on executors.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and only return a
file's contents in full. This module lists every file and streams it in the task that needs it.
"""

import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "is_file": pa.bool_(),
    }
)


def list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each ``folder`` under the `root` URI non-recursively, treating missing ones as empty."""
    filesystem, root_path = _resolve(root)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            selector = fs.FileSelector(
                f"{root_path}/{folder}".rstrip("/"), allow_not_found=True
            )
            entries = [
                {
                    "file_path": f"{folder}/{entry.base_name}".lstrip("/"),
                    "modified_at": entry.mtime_ns and entry.mtime_ns // 1000,
                    "size_bytes": entry.size,
                    "is_file": entry.is_file,
                }
                for entry in filesystem.get_file_info(selector)
            ]
            yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)


def open_file(uri: str) -> BinaryIO:
    """Open the file as a seekable binary stream."""
    filesystem, path = _resolve(uri)
    return io.BufferedReader(filesystem.open_input_file(path), 2**20)


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path.

    Hadoop leaves URI paths unescaped and uses its own ``s3a`` scheme for S3.
    """
    scheme, _, path = uri.partition(":")
    authority = path.split("/")[2] if path.startswith("//") else ""
    filesystem, root_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root_path.rstrip("/") + path.removeprefix(f"//{authority}")
