"""Metadata operations on any Hadoop-compatible file system. This module never deletes files."""

import re
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, without '.', '..' or repeated slashes."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the local path of a ``file:`` location (assumed to be a shared mount), else None."""
    file_system, path = _get_filesystem_and_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def locations_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two locations are equal or one is nested under the other."""
    first_uri, second_uri = (
        qualify_location(spark, location).rstrip("/") + "/"
        for location in (first, second)
    )
    return first_uri.startswith(second_uri) or second_uri.startswith(first_uri)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def list_hidden_files(spark: SparkSession, location: str) -> set[tuple[str, int, int]]:
    """Return (path, modification time in ms, size) for each hidden file under a directory.

    Spark's readers skip a file if its name or a parent directory's name starts with '_' or '.'.
    """
    pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location.rstrip("/"))
    hidden_files = set()
    file_system, _ = _get_filesystem_and_path(spark, location)
    while file_system.globStatus(_get_filesystem_and_path(spark, pattern)[1]):
        for hidden_entry in file_system.globStatus(
            _get_filesystem_and_path(spark, f"{pattern}/[_.]*")[1]
        ):
            files = file_system.listFiles(hidden_entry.getPath(), True)
            while files.hasNext():
                file = files.next()
                hidden_files.add(
                    (
                        file.getPath().toString(),
                        file.getModificationTime(),
                        file.getLen(),
                    )
                )
        pattern += "/*"
    return hidden_files


def partition_keys(spark: SparkSession, location: str) -> tuple[str, ...]:
    """Infer partition keys from Hive-style KEY=VALUE directories, outermost first."""
    partition_dir = next(
        (name for name in list_child_names(spark, location) if "=" in name), None
    )
    if partition_dir is None:
        return ()
    return partition_dir.partition("=")[0], *partition_keys(
        spark, f"{location}/{partition_dir}"
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, location).decode()


def read_bytes(spark: SparkSession, location: str, limit: int = 2**31 - 1) -> bytes:
    """Read up to ``limit`` bytes of a file into driver memory, decompressing if needed."""
    file_system, path = _get_filesystem_and_path(spark, location)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    )
    stream = file_system.open(path)
    codec = codec_factory.getCodec(path)
    if codec is not None:
        stream = codec.createInputStream(stream)
    try:
        return bytes(stream.readNBytes(limit))
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
