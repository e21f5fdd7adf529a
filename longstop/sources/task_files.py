"""File access from Python tasks, for operations that Spark's readers and writers don't support."""

from __future__ import annotations

import os
import sys
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a local path or a Hadoop-style (not percent-encoded) URL."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), os.path.abspath(location.removeprefix("file:"))
    scheme, rest = location.split("://", 1)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{quote(rest, safe=':/@')}"
    )
