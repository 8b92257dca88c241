"""File listing and small text file I/O for any file system that Spark can access.

Spark's readers silently skip empty and hidden files, so listings use the Hadoop FileSystem API.
"""

import re
import uuid
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import SparkSession

UPLOAD_SUFFIX = "._COPYING_"
STATUS_GETTERS = ("getPath", "isDirectory", "getLen", "getModificationTime")


class StoredFile(NamedTuple):
    """File metadata. ``name`` is the path relative to the listed folder, and ``modified`` is in epoch milliseconds."""

    name: str
    path: str
    size: int
    modified: int


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    return resolve_hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_files(
    spark: SparkSession, folder: str, except_in: str | None = None
) -> list[StoredFile]:
    """List files recursively, sorted by name, including hidden and empty ones. A missing folder yields no files."""
    fs, root = resolve_hadoop_path(spark, folder)
    prefix_len = len(root.toString().rstrip("/")) + 1
    excluded_dir = except_in and qualify_path(spark, except_in)
    files = []
    pending_dirs = [root] if fs.exists(root) else []
    read_statuses = _make_status_reader(spark._jvm)
    while pending_dirs:
        statuses = fs.listStatus(pending_dirs.pop())
        for index, (path, is_dir, size, modified) in enumerate(read_statuses(statuses)):
            if is_dir == "false":
                files.append(
                    StoredFile(
                        path[prefix_len:] or root.getName(),
                        path,
                        int(size),
                        int(modified),
                    )
                )
            elif path != excluded_dir:
                pending_dirs.append(statuses[index].getPath())
    return sorted(files)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        path
        for path, *_ in _make_status_reader(spark._jvm)(
            fs.globStatus(hadoop_path) or []
        )
    )


def get_path_summary(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Return a path's file count, size and mtime to detect changes without fetching a listing, or None if missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    return (
        summary.getFileCount(),
        summary.getLength(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith(("_", ".")) or name.endswith(UPLOAD_SUFFIX)


def has_invalid_checksum_path(path: str) -> bool:
    """Return whether Hadoop cannot open this qualified path, as it parses a colon in a local file name as a scheme."""
    return path.startswith("file:") and ":" in path.rpartition("/")[2]


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def copy_file(spark: SparkSession, source: str, target: str) -> str:
    """Copy a file to a new path and return the fully qualified target path."""
    (src_fs, src_path), (dst_fs, dst_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if has_invalid_checksum_path(src_path.toString()):
        src_fs = src_fs.getRawFileSystem()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        src_fs, src_path, dst_fs, dst_path, False, False, src_fs.getConf()
    )
    return dst_path.toString()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so that readers never see a partial write."""
    (fs, tmp_path), (_, dst_path) = resolve_hadoop_path(
        spark, f"{path}.{uuid.uuid4().hex}"
    ), resolve_hadoop_path(spark, path)
    stream = fs.create(tmp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(tmp_path, dst_path):
        raise OSError(f"{path} cannot be written.")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def format_root_cause(error: Exception) -> str:
    """Return the root cause of a read error as a single line, without Spark's wrapper exceptions."""
    causes = re.findall(r"^Caused by: (.+)", str(error), re.MULTILINE)
    return causes[-1] if causes else f"{type(error).__name__}: {error}".splitlines()[0]


@lru_cache(1)
def _make_status_reader(jvm: JVMView) -> Callable[[JavaObject], list[tuple[str, ...]]]:
    """Build a function that reads the ``STATUS_GETTERS`` values of a ``FileStatus`` array as strings.

    Every Py4J call is a round trip, so each getter is applied to the whole array inside the JVM.
    """
    invoke = jvm.java.lang.invoke
    load_class = jvm.java.lang.Class.forName
    status_cls = load_class("org.apache.hadoop.fs.FileStatus")
    operator_cls = load_class("java.util.function.UnaryOperator")
    handles = [
        invoke.MethodHandles.publicLookup().unreflect(status_cls.getMethod(name, None))
        for name in STATUS_GETTERS
    ]
    getters = [
        invoke.MethodHandleProxies.asInterfaceInstance(operator_cls, handle)
        for handle in handles
    ]
    object_cls = load_class("java.lang.Object")
    new_array = jvm.java.lang.reflect.Array.newInstance
    array_copy = jvm.java.lang.System.arraycopy
    as_list = jvm.java.util.Arrays.asList
    new_list = jvm.java.util.ArrayList
    join = jvm.org.apache.hadoop.util.StringUtils.join

    def apply_getter(statuses: JavaObject, getter: JavaObject) -> list[str]:
        values = new_list(statuses)
        values.replaceAll(getter)
        return join("\0", values).split("\0")

    def read_statuses(statuses: JavaObject) -> list[tuple[str, ...]]:
        if not (size := len(statuses)):
            return []
        # Copy to Object[] because Py4J only passes an array whose type exactly matches the parameter type.
        object_array = new_array(object_cls, size)
        array_copy(statuses, 0, object_array, 0, size)
        status_list = as_list(object_array)
        return list(
            zip(*(apply_getter(status_list, getter) for getter in getters), strict=True)
        )

    return read_statuses
