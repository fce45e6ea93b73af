"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = path

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f".draft-{uuid.uuid4().hex}")
        target = self._new_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within the folder. The target must not already exist."""
        source, target = (
            self._new_path(self._path, entry) for entry in (name, new_name)
        )
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"couldn't rename {name} to {new_name} in {self.path}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._files.setTimes(self._new_path(self._path, name), epoch_millis, -1)


class ManagedFolder(Folder):
    """A temporary folder with a random name. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the folder if needed and register it for deletion on application exit."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
