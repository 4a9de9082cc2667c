"""Paths on any file system that Spark can read."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A minimal `pathlib`-style wrapper around the session's Hadoop FileSystem API."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.location

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    @cached_property
    def hadoop_path(self) -> JavaObject:
        return self._new("Path", self.location)

    @cached_property
    def file_system(self) -> JavaObject:
        return self.hadoop_path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self) -> "SharedPath":
        return SharedPath(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def children(self, prefix: str = "") -> list["SharedPath"]:
        """Return entries starting with `prefix`, sorted by name, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        # Filter in the JVM because the directory may also contain many data files.
        statuses = self.file_system.listStatus(
            self.hadoop_path, self._new("GlobFilter", f"{prefix}*")
        )
        return [
            self / name
            for name in sorted(status.getPath().getName() for status in statuses)
        ]

    def matching(self, level_globs: Sequence[str]) -> list[str]:
        """Return relative paths matching one glob per directory level, or `['']` if no globs are given."""
        if not level_globs:
            return [""]
        pattern = "/".join(
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.location), *level_globs]
        )
        paths = (
            status.getPath().toString()
            for status in self.file_system.globStatus(self._new("Path", pattern))
        )
        return ["/".join(path.split("/")[-len(level_globs) :]) for path in paths]

    def next_numbered(self, prefix: str) -> "SharedPath":
        """Return the next `<prefix><number>` path, zero-padded to sort after the existing ones."""
        sequence_numbers = (
            int(child.name.removeprefix(prefix)) for child in self.children(prefix)
        )
        return self / f"{prefix}{max(sequence_numbers, default=0) + 1:09d}"

    def mkdir(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def remove(self) -> None:
        self.file_system.delete(self.hadoop_path, True)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a new file by writing to a temporary path and renaming it."""
        temp_path = self._new(
            "Path", f"{self.location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        )
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self.file_system.rename(temp_path, self.hadoop_path):
            raise FileExistsError(self.location)

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _new(self, hadoop_class: str, constructor_arg: str) -> JavaObject:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{hadoop_class}")(
            constructor_arg
        )
