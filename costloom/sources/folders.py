"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def matched_size(self) -> int:
        """Return the total :meth:`size` of all matches, treating the path as a glob as Spark's readers do."""
        matches = self._files.globStatus(self._path) or ()
        return sum(
            self._files.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._files.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or ``None`` if it does not exist."""
        if not self.has(name):
            return None
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._new_path(self._path, f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._new_path(self._path, name)):
            raise OSError(f"could not put {name} in place in {self._path.toString()}")

    def move_to(self, target: "Folder") -> None:
        """Rename the folder. ``target`` must not exist."""
        self._files.mkdirs(target._path.getParent())
        if self._files.exists(target._path) or not self._files.rename(
            self._path, target._path
        ):
            raise OSError(
                f"could not move {self._path.toString()} to {target._path.toString()}"
            )

    def create_temporary(self) -> None:
        """Create the folder, which must not already exist, and mark it for deletion on application exit."""
        if self._files.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder recursively. Callers must only delete folders they created."""
        self._files.delete(self._path, True)
