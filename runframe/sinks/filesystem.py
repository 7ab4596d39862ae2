"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a metadata folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    entries = filesystem.listStatus(hadoop_path)
    return sorted(entries[index].getPath().getName() for index in range(len(entries)))


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, hadoop_path = _resolve(spark, source)
    if not filesystem.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def remove_tree(spark: SparkSession, folder: str) -> None:
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.delete(hadoop_path, True)


def write_text_atomic(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, f"{folder}/{name}")


def read_text_file(spark: SparkSession, folder: str, name: str) -> str:
    filesystem, hadoop_path = _resolve(spark, f"{folder}/{name}")
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
