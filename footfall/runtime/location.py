"""File system operations on whichever Hadoop file system Spark is configured for."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# On a local file system Hadoop writes a checksum file per file, which slows small writes by half.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_MAX_CONCURRENT_REQUESTS = 16


class _HadoopHandles:
    """JVM handles, resolved once and shared by all paths under one root."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in _NO_CHECKSUM_FILES.items():
            conf.set(key, value)
        self.fs = self.path(uri).getFileSystem(conf)

    def uris(self, statuses: JavaObject | None) -> list[str]:
        """Return the sorted URIs of a listing, fetched as one string to limit Py4J round trips."""
        if not statuses:
            return []
        return sorted(
            self._as_sequence(self._paths_of(statuses)).mkString("\0").split("\0")
        )


@dataclass(frozen=True)
class Location:
    """A file or folder on HDFS, an object store or the local disk."""

    uri: str
    spark: SparkSession = field(compare=False, repr=False)
    _hadoop: _HadoopHandles = field(compare=False, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: object) -> Location:
        """Create a location from a URI or a path-like object."""
        uri = str(path).removesuffix("/") or "/"
        return cls(uri, spark, _HadoopHandles(spark, uri))

    def __truediv__(self, child: str) -> Location:
        return replace(self, uri=f"{self.uri}/{child}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def literal(self) -> str:
        """The URI with glob characters escaped, for readers that accept glob patterns."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.uri)

    @cached_property
    def _path(self) -> JavaObject:
        return self._hadoop.path(self.uri)

    def at(self, uri: str) -> Location:
        """Return the location for another URI on the same file system."""
        return replace(self, uri=uri)

    def qualified(self) -> Location:
        """Return this location fully qualified with its scheme and host."""
        return self.at(self._hadoop.fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._hadoop.fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._hadoop.fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.fs.getContentSummary(self._path).getLength()

    def children(self) -> list[Location]:
        """List this folder's entries, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        uris = self._hadoop.uris(self._hadoop.fs.listStatus(self._path))
        names = [uri.rpartition("/")[2] for uri in uris]
        return [self / name for name in names if not is_hidden(name)]

    def matches(self) -> list[Location]:
        """Expand this location as a glob pattern and return all matches."""
        return list(
            map(self.at, self._hadoop.uris(self._hadoop.fs.globStatus(self._path)))
        )

    def entries_like(self, pattern: str) -> list[Location]:
        """List this folder's entries whose names match a glob pattern, including hidden ones."""
        statuses = self._hadoop.fs.listStatus(
            self._path, self._hadoop.name_filter(pattern)
        )
        return list(map(self.at, self._hadoop.uris(statuses)))

    def name_pattern(self, glob_pattern: str) -> str:
        """Convert a glob pattern to an anchored regular expression that matches whole names."""
        compiled = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobPattern").compile(
            glob_pattern
        )
        return rf"(?s)\A(?:{compiled.pattern()})\z"

    def make_folder(self) -> None:
        self._hadoop.fs.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this location to ``target``, which must not exist yet."""
        self._hadoop.fs.mkdirs(target._path.getParent())
        if target.exists() or not self._hadoop.fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def save(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Write a DataFrame to this folder, which must not exist yet."""
        options |= (
            _NO_CHECKSUM_FILES if self._hadoop.fs.getUri().getScheme() == "file" else {}
        )
        df.write.format(file_format).options(**options).partitionBy(*partition_by).save(
            self.uri
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        with closing(self._hadoop.fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_file = replace(self, uri=f"{self.uri.rpartition('/')[0]}/_{uuid4().hex}")
        with closing(self._hadoop.fs.create(temp_file._path)) as stream:
            stream.write(bytearray(text.encode()))
        temp_file.move_to(self)


def is_hidden(name: str) -> bool:
    """Return whether Spark's file readers skip this name."""
    return name.startswith(("_", "."))


def map_concurrently[T, R](func: Callable[[T], R], items: Collection[T]) -> list[R]:
    """Run a file system request for each item, using a thread pool if there are many items."""
    if len(items) <= _MAX_CONCURRENT_REQUESTS:
        return list(map(func, items))
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, items))


class ManagedFolder:
    """A new, uniquely named folder. The library never deletes anything other than these."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.location = parent / f"{prefix}-{uuid4().hex}"
        self.location.make_folder()

    def remove(self) -> None:
        self.location._hadoop.fs.delete(self.location._path, True)


@contextmanager
def temporary_folder(parent: Location, prefix: str) -> Iterator[Location]:
    """Create a temporary folder and delete it when the context exits."""
    folder = ManagedFolder(parent, prefix)
    try:
        yield folder.location
    finally:
        folder.remove()
