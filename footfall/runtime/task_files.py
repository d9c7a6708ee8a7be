"""File access from Python tasks, which use PyArrow file systems rather than Hadoop's."""

from __future__ import annotations

import sys

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if not rest or scheme == "file":
        return LocalFileSystem(), rest or uri
    host, _, path = rest.removeprefix("//").partition("/")
    fs, root = FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}")
    return fs, f"{root.rstrip('/')}/{path}"
