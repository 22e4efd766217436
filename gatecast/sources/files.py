"""Helpers for managing small control files through the Hadoop FileSystem API."""

from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_MAX_SAMPLED_FILES = 32

_owned_folder_names: set[str] = set()


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def estimate_size(spark: SparkSession, uris: Sequence[str]) -> int:
    """Estimate the total file size in bytes, using an evenly spaced sample for long lists."""
    sampled_uris = sorted(uris)[:: len(uris) // _MAX_SAMPLED_FILES + 1]
    resolved = (_resolve_path(spark, unquote(uri)) for uri in sampled_uris)
    sampled_bytes = sum(
        file_system.getFileStatus(path).getLen() for file_system, path in resolved
    )
    return sampled_bytes * len(uris) // max(len(sampled_uris), 1)


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_path(spark, file_path)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Create a UTF-8 text file using `create_bytes`."""
    create_bytes(spark, file_path, text.encode())


def create_bytes(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Create a file atomically via a temporary file; raise FileExistsError if it exists."""
    temp_path = f"{file_path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    file_system, path = _resolve_path(spark, temp_path)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, file_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; raise FileExistsError if the target exists."""
    file_system, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def new_owned_folder_name() -> str:
    """Generate a unique folder name, registered as owned by this run for `remove_owned_folder`."""
    name = uuid4().hex
    _owned_folder_names.add(name)
    return name


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder owned by this run.

    Raise ValueError unless its immediate parent was named by `new_owned_folder_name`.
    """
    file_system, path = _resolve_path(spark, folder)
    if path.getParent().getName() not in _owned_folder_names:
        raise ValueError(f"this run did not make {folder}")
    file_system.delete(path, True)


def _resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
