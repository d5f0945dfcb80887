"""File system operations that the DataFrame API lacks, for any storage that Spark can access."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(self._conf)

    def qualified(self, path: str) -> str:
        """Return `path` with its scheme and authority, so that it resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )

    def modified_at(self, path: str) -> float:
        """Return a file's modification time in seconds since the Unix epoch."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000

    def read_file(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def create_folder(self, directory: str) -> None:
        """Create a directory. Fails if it already exists."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._fs.mkdirs(self._path(directory))

    def create_file(self, path: str, content: bytes) -> None:
        """Write a small file without a checksum sidecar. Fails if it already exists."""
        fs = self._fs.getRawFileSystem() if self._fs.getScheme() == "file" else self._fs
        with closing(fs.create(self._path(path), False)) as stream:
            stream.write(content)

    def copy_in(self, source: str, destination: str) -> None:
        """Copy a file from any file system to a new file in this one."""
        source_path = self._path(source)
        source_fs = source_path.getFileSystem(self._conf)
        copy = self._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            source_fs,
            source_path,
            self._fs,
            self._path(destination),
            False,
            False,
            self._conf,
        )

    def remove_tree(self, directory: str) -> None:
        """Delete a directory recursively. Only `ScratchDirectory` calls this, on the directory it created."""
        self._fs.delete(self._path(directory), True)
