"""File operations built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def parquet_row_counts(spark: SparkSession, paths: Iterable[str]) -> Iterator[int]:
    """Yield the row count for each Parquet file URI in ``paths``, reading only the footer."""
    uri_cls, path_cls, input_file_cls, reader_cls, options_cls = (
        getattr(spark._jvm, class_name)
        for class_name in (
            "java.net.URI",
            "org.apache.hadoop.fs.Path",
            "org.apache.parquet.hadoop.util.HadoopInputFile",
            "org.apache.parquet.hadoop.ParquetFileReader",
            "org.apache.parquet.HadoopReadOptions",
        )
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    read_options = options_cls.builder(hadoop_conf).build()
    from_path = input_file_cls.fromPath
    for file_uri in paths:
        if file_uri.endswith(".parquet"):
            reader = reader_cls(
                from_path(path_cls(uri_cls(file_uri)), hadoop_conf), read_options
            )
            row_count = reader.getRecordCount()
            reader.close()
            yield row_count


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file such as a stored schema, returning "" if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create or replace a small file, so readers never see a partial write."""
    temp_path = f"{path.rsplit('/', 1)[0]}/_{uuid.uuid4().hex}"
    filesystem, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = _without_checksums(filesystem).create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, temp_path, path)


def publish(spark: SparkSession, staged_path: str, target_path: str) -> None:
    """Atomically rename a staged file or directory to its final path, so readers never see partial output."""
    filesystem, source = resolve_hadoop_path(spark, staged_path)
    _, destination = resolve_hadoop_path(spark, target_path)
    # Unlike the local file system, distributed file systems need an explicit OVERWRITE to replace a file.
    is_plain_rename = filesystem.getScheme() == "file" or not filesystem.exists(
        destination
    )
    if is_plain_rename and _without_checksums(filesystem).rename(source, destination):
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(filesystem.getUri(), filesystem.getConf()).rename(
        source, destination, options
    )


def _without_checksums(filesystem):
    """Use the raw file system locally, since Hadoop's checksum sidecars make manually edited files unreadable."""
    return (
        filesystem.getRawFileSystem()
        if filesystem.getScheme() == "file"
        else filesystem
    )
