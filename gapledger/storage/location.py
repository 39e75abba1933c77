"""File and directory operations on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileMetadata(NamedTuple):
    """A file's location, size in bytes and modification time in epoch milliseconds."""

    file: Location
    size: int
    changed_at: int


@dataclass(frozen=True)
class Location:
    """A local or remote file or directory. `location / "name"` returns a child location."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0])

    @property
    def as_pattern(self) -> str:
        """The path with special characters escaped, for readers that treat every path as a glob pattern."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None on a remote file system such as HDFS or S3."""
        file_system, path = self._resolve()
        uri = file_system.makeQualified(path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isDirectory(path)

    def size(self) -> int:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getLen()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.is_folder():
            return []
        file_system, path = self._resolve()
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self) -> list[FileMetadata]:
        """List this directory's files non-recursively, including empty files and those Spark treats as hidden."""
        file_system, path = self._resolve()
        return [
            FileMetadata(
                Location(self.spark, status.getPath().toString()),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in file_system.listStatus(path)
            if status.isFile()
        ]

    def last_number(self) -> int:
        """Count entries named consecutively from 1, using exponential search to avoid listing the directory."""

        def is_missing(number: int) -> bool:
            return not (self / str(number)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def matching(self, pattern: str) -> list[Location]:
        """Return glob matches under this directory. Filtering runs in the JVM, so only matches reach Python."""
        file_system, path = (self / pattern)._resolve()
        return [
            Location(self.spark, status.getPath().toString())
            for status in file_system.globStatus(path) or []
        ]

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def lines(self) -> Iterator[str]:
        """Lazily yield the lines of a text file, decompressing it if needed."""
        file_system, path = self._resolve()
        jvm = self.spark._jvm
        codec_factory = getattr(
            jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(file_system.getConf())
        codec = codec_factory.getCodec(path)
        stream = (
            codec.createInputStream(file_system.open(path))
            if codec
            else file_system.open(path)
        )
        reader = getattr(jvm, "java.io.BufferedReader")(
            getattr(jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        )
        with closing(reader):
            yield from iter(reader.readLine, None)

    def copy_to(self, target: Location) -> None:
        """Copy this file. The target must not exist yet."""
        file_system, path = self._resolve()
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            file_system, path, *target._resolve(), False, False, file_system.getConf()
        )

    def write_text(self, text: str) -> None:
        """Create a small text file. It must not exist yet."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. The target must not exist yet."""
        file_system, path = self._resolve()
        if target.exists():
            raise FileExistsError(target.path)
        if not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def publish(self, name: str, write_fn: Callable[[Location], object]) -> None:
        """Create an entry atomically: `write_fn` writes to a hidden staging path, which is then renamed."""
        staging = self / f"_draft-{uuid.uuid4().hex}"
        write_fn(staging)
        staging.move_to(self / name)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
