"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Spark's readers ignore files and directories whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A directory accessed through the Hadoop FileSystem API.

    `path` is the fully qualified path as Spark formats it, and `uri` is its percent-encoded form.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        qualified = self._files.makeQualified(self._new_path(path))
        self.path = qualified.toString()
        self.uri = qualified.toUri().toASCIIString()

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names of a subdirectory's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.has(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def empty_files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the path and modification time (in milliseconds) of each non-hidden zero-byte file."""
        stack = list(self._files.globStatus(self._at("")) or ())
        while stack:
            status = stack.pop()
            if status.isDirectory():
                entries = self._files.listStatus(status.getPath())
                stack += (
                    entry
                    for entry in entries
                    if not entry.getPath().getName().startswith(HIDDEN_PREFIXES)
                )
            elif status.getLen() == 0:
                yield status.getPath().toString(), status.getModificationTime()

    def read(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        self._files.delete(self._at(name), True)

    def move(self, name: str, target_folder: "Folder", new_name: str) -> None:
        """Move an entry to `new_name` in `target_folder`, on the same file system. Fails if the target exists."""
        target = target_folder._at(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise FileExistsError(
                f"{target_folder.path}/{new_name} was written by another job in the meantime"
            )

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it. Fails if the file exists."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, self, name)
