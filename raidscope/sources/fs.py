"""File-system metadata through the Hadoop FileSystem API of the Spark session.

Only metadata (existence, one-level listings) passes through the driver; file
contents are always read by Spark tasks.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Status:
    path: str
    name: str
    is_dir: bool
    modified_ms: int
    size: int


def _jpath(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, jpath):
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _is_local(spark: SparkSession, path: str) -> bool:
    """Paths on the local file system: ``file:``, or no scheme when the default file system is local."""
    if path.startswith("file:"):
        return True
    if "://" in path.split("/", 1)[0] or not path.startswith("/"):
        return False
    default = spark._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    return default.startswith("file:")


def plain_path(uri: str) -> str:
    """``file:/x/y`` or ``file:///x/y`` as ``/x/y``; other schemes unchanged."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def exists(spark: SparkSession, path: str) -> bool:
    if _is_local(spark, path):
        return os.path.exists(plain_path(path))
    jp = _jpath(spark, path)
    return bool(_fs(spark, jp).exists(jp))


def list_dir(spark: SparkSession, path: str) -> list[Status]:
    """One level of ``path``; empty when it does not exist."""
    if _is_local(spark, path):
        folder = plain_path(path)
        if not os.path.isdir(folder):
            return []
        out = []
        with os.scandir(folder) as entries:
            for e in entries:
                st = e.stat()
                out.append(Status(os.path.join(folder, e.name), e.name, e.is_dir(), int(st.st_mtime * 1000), int(st.st_size)))
        return out
    jp = _jpath(spark, path)
    fs = _fs(spark, jp)
    if not fs.exists(jp):
        return []
    out = []
    for st in fs.listStatus(jp):
        p = st.getPath()
        out.append(Status(plain_path(p.toString()), p.getName(), bool(st.isDirectory()), int(st.getModificationTime()), int(st.getLen())))
    return out


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let Spark list many paths in a few tasks for each core, unless the session has a setting of its own.

    By default it starts a task for every path, up to 10,000, and what each task reports to the
    driver besides the file is several times larger than the file's own entry.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))


def existing_files(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """The given file paths that exist, checked with one listing per parent folder."""
    paths = list(paths)
    local = {p for p in paths if _is_local(spark, p)}
    found = [p for p in local if os.path.isfile(plain_path(p))]
    paths = [p for p in paths if p not in local]
    by_parent: dict[str, list[str]] = defaultdict(list)
    for p in paths:
        parent, _, _ = p.rpartition("/")
        by_parent[parent or "/"].append(p)
    for parent, members in by_parent.items():
        names = {s.name for s in list_dir(spark, parent) if not s.is_dir}
        found.extend(p for p in members if p.rpartition("/")[2] in names)
    return found


_GLOB_CHARS = set("{}[]*?\\")


def glob_escape(path: str) -> str:
    """Escape Hadoop glob characters so a path is read literally."""
    return "".join("\\" + ch if ch in _GLOB_CHARS else ch for ch in path)


def is_dir(spark: SparkSession, path: str) -> bool:
    if _is_local(spark, path):
        return os.path.isdir(plain_path(path))
    jp = _jpath(spark, path)
    fs = _fs(spark, jp)
    return bool(fs.exists(jp) and fs.getFileStatus(jp).isDirectory())


def version(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of all files at or below ``path``."""
    found = []
    if _is_local(spark, path):
        target = plain_path(path)
        below = [os.path.join(d, name) for d, _, names in os.walk(target) for name in names]
        for file in below if os.path.isdir(target) else [target]:
            st = os.stat(file)
            found.append((file, st.st_size, st.st_mtime_ns))
    else:
        jp = _jpath(spark, path)
        files = _fs(spark, jp).listFiles(jp, True)
        while files.hasNext():
            st = files.next()
            found.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return hashlib.md5(repr(sorted(found)).encode()).hexdigest()
