"""Helpers for directories and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._as_path(self._root, name)

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, valid from any working directory."""
        return self._fs.makeQualified(self._child(name)).toString()

    def exists(self) -> bool:
        return self._fs.isDirectory(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str) -> list[str]:
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(subfolder))
        )

    def read_json(self, name: str) -> Any:
        if not self.has(name):
            raise FileNotFoundError(f"{self.path}/{name}")
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file. Raise ``FileExistsError`` rather than overwrite an existing one."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        target_path = self._child(name)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        return OwnFolder(self, f"{prefix}-{uuid.uuid4().hex}")


class OwnFolder:
    """A uniquely named directory owned by the current run. A run may only delete directories that it owns."""

    def __init__(self, parent: Folder, name: str):
        self._parent = parent
        self.name = name
        self.path = f"{parent.path}/{name}"

    def publish_as(self, name: str) -> None:
        """Rename the completed directory to its final name, which must not already exist."""
        parent = self._parent
        if parent.has(name) or not parent._fs.rename(
            parent._child(self.name), parent._child(name)
        ):
            raise FileExistsError(f"{parent.path}/{name}")

    def discard(self) -> None:
        self._parent._fs.delete(self._parent._child(self.name), True)
