"""Path helpers built on the Hadoop FileSystem API, for local, HDFS and object-store paths."""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def uri(self) -> str:
        """Return the normalized, fully qualified URI of this path."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the names of this folder's direct children, or an empty list if it is missing."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def names_holding(self, marker: str) -> list[str]:
        """Return the names of the subfolders that contain a file named `marker`."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._path.toString())
        statuses = (
            self._files.globStatus(self._new_path(f"{escaped_path}/*/{marker}")) or ()
        )
        return [status.getPath().getParent().getName() for status in statuses]

    def has_visible_entries(self) -> bool:
        return any(not name.startswith(("_", ".")) for name in self.names())

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create this folder, which must not exist yet, and delete it when the application exits.

        Returns a cleanup callback that deletes it earlier.
        """
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._files.deleteOnExit(self._path)

        def delete_folder() -> None:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)

        return delete_folder
