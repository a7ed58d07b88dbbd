"""Folder and small-file operations on any Hadoop-compatible file system."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import monotonically_increasing_id

_OWN_FOLDERS: set[str] = set()


def _path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _locate(spark: SparkSession, path: str):
    hadoop_path = _path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def new_owned_folder(prefix: str) -> str:
    """Generate a unique folder path and register it as owned, so that this run can delete it."""
    folder = f"{prefix}{uuid.uuid4()}"
    _OWN_FOLDERS.add(folder)
    return folder


def list_owned_partitions(spark: SparkSession, folder: str) -> list[str]:
    """List an owned folder's partitions and register them so each can be deleted individually."""
    _require_owned_folder(folder)
    names = [name for name in list_names(spark, folder) if "=" in name]
    _OWN_FOLDERS.update(f"{folder}/{name}" for name in names)
    return names


def is_own_folder(folder: str) -> bool:
    """Check if this run registered the path via `new_owned_folder` or `list_owned_partitions`."""
    return folder in _OWN_FOLDERS


def _require_owned_folder(folder: str) -> None:
    if not is_own_folder(folder):
        raise ValueError(f"{folder} was not made by this run")


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder owned by this run. Raise `ValueError` for any other path."""
    _require_owned_folder(folder)
    subfolders = [path for path in _OWN_FOLDERS.copy() if path.startswith(f"{folder}/")]
    _OWN_FOLDERS.difference_update([folder, *subfolders])
    fs, hadoop_path = _locate(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder and mark it for deletion when the application exits."""
    folder = new_owned_folder(posixpath.join(parent, f"{prefix}-"))
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    with new_output(spark, path) as staging:
        fs, hadoop_path = _locate(spark, staging)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


@contextmanager
def new_output(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` on success.

    Raises `FileExistsError` up front if ``path`` exists. If the ``with`` block fails, nothing is
    written to ``path``.
    """
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    with _staging_path(spark, path) as staging:
        yield staging
        rename(spark, staging, path)


@contextmanager
def joined_output(
    spark: SparkSession, path: str, line_end: str | None = None
) -> Iterator[str]:
    """Like `new_output`, but yield a folder whose files are concatenated in name order.

    File systems with native concat, such as HDFS, link the blocks without copying data. Otherwise,
    if ``line_end`` is given, an executor writes the file; every line must end with ``line_end``
    and no part file may start with a byte order mark. Without ``line_end``, the bytes are copied
    through the driver, which is only suitable for files of bounded size.
    """
    with new_output(spark, path) as staging, _staging_path(spark, path) as folder:
        yield folder
        fs, hadoop_path = _locate(spark, folder)
        non_empty = (
            status.getPath() for status in fs.listStatus(hadoop_path) if status.getLen()
        )
        parts = sorted(
            (part for part in non_empty if part.getName()[0] not in "_."), key=str
        )
        if parts and fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat"):
            _concat_files(spark, parts, f"{folder}/_joined")
            rename(spark, f"{folder}/_joined", staging)
        elif parts and line_end:
            rename(
                spark,
                _write_single_file(spark, parts, f"{folder}/_joined", line_end),
                staging,
            )
        else:
            _copy(spark, parts, staging)


def _concat_files(spark: SparkSession, pieces: list, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    source_paths = spark.sparkContext._gateway.new_array(
        _path_class(spark), len(pieces)
    )
    source_paths[:] = pieces
    fs.create(hadoop_path, False).close()
    fs.concat(hadoop_path, source_paths)


def _write_single_file(
    spark: SparkSession, pieces: list, folder: str, line_end: str
) -> str:
    """Concatenate part files in order in a single task, and return the output file's path."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(part)) for part in pieces]
    position = monotonically_increasing_id().alias("position")
    lines = spark.read.text(escaped_paths, lineSep=line_end).select(
        "_metadata.file_name", "_metadata.file_block_start", position, "value"
    )
    # Spark orders input splits by size, so sort to restore the original line order.
    sorted_df = lines.coalesce(1).sortWithinPartitions(
        "file_name", "file_block_start", "position"
    )
    sorted_df.select("value").write.option("maxRecordsPerFile", 0).text(
        folder, lineSep=line_end
    )
    (name,) = (name for name in list_names(spark, folder) if name.startswith("part-"))
    return f"{folder}/{name}"


def _copy(spark: SparkSession, pieces: list, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for part in pieces:
            with closing(fs.open(part)) as input_stream:
                input_stream.transferTo(output_stream)


@contextmanager
def _staging_path(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique path that is deleted on exit. Its underscore prefix hides it from readers."""
    staging = posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )
    try:
        yield staging
    finally:
        fs, hadoop_path = _locate(spark, staging)
        fs.delete(hadoop_path, True)
