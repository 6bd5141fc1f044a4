"""Helpers for small files and directories on the cluster's shared file system."""

import json
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop FileSystem wrapper for file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def absolute(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._take(temp_path)

    def take_over(self, source: "SharedPath") -> None:
        """Move a file written by the current run to this path."""
        self._files.mkdirs(self._path.getParent())
        self._take(source._path)

    def concatenate(self, parts: Sequence["SharedPath"]) -> None:
        """Create this file by concatenating parts the current run wrote to the same directory.

        Uses the file system's native concat if supported, which may delete the parts. Otherwise the
        bytes are streamed through the driver JVM.
        """
        supports_concat = self._files.hasPathCapability(
            self._path, "fs.capability.paths.concat"
        )
        with closing(self._files.create(self._path, False)) as target:
            if not supports_concat:
                for part in parts:
                    with closing(self._files.open(part._path)) as source:
                        source.transferTo(target)
        if supports_concat:
            paths = self._gateway.new_array(
                self._jvm.org.apache.hadoop.fs.Path, len(parts)
            )
            for index, part in enumerate(parts):
                paths[index] = part._path
            self._files.concat(self._path, paths)

    def _take(self, source_path: Any) -> None:
        if self.exists() or not self._files.rename(source_path, self._path):
            raise OSError(f"could not create {self._path.toString()}")

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value, indent=2).encode())

    def create_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)


class TemporaryFolder(SharedPath):
    """A new, uniquely named directory that is deleted on application exit if not removed sooner."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/clickodds-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)
        self.create_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
