"""File operations using the Hadoop FileSystem API, to support every path that Spark can read."""

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PARALLEL_READS = 16


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def list_data_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """List the full paths of top-level files ending in `suffix`. `path` may be a folder or file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    paths = (
        entry.getPath().toString()
        for entry in fs.listStatus(hadoop_path)
        if entry.isFile()
    )
    return sorted(file_path for file_path in paths if file_path.endswith(suffix))


def name_of(path: str) -> str:
    return path.rpartition("/")[2]


def copy(spark: SparkSession, source: str, target: str) -> None:
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *resolve_hadoop_path(spark, source),
        *resolve_hadoop_path(spark, target),
        False,
        conf,
    )


def read_in_parallel(spark: SparkSession, read: Callable, paths: list[str]) -> list:
    """Call `read(spark, path)` for each path concurrently. Use for small reads such as headers."""
    if len(paths) == 1:
        return [read(spark, paths[0])]
    with ThreadPoolExecutor(_PARALLEL_READS) as pool:
        return list(pool.map(lambda path: read(spark, path), paths))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the metadata of top-level files at `path` to detect additions, removals and rewrites."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = sorted(
        (entry.getPath().toString(), entry.getLen(), entry.getModificationTime())
        for entry in fs.listStatus(hadoop_path)
        if entry.isFile()
    )
    return sha256(repr(entries).encode()).hexdigest()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Move the staging path `draft` to `path` with a single rename, failing if `path` exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    if not fs.rename(resolve_hadoop_path(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {path}")


def new_staging_path(path: str, label: str = "draft") -> str:
    """Return a unique hidden sibling of `path` for staging output before it is published."""
    folder, _, name = str(path).rpartition("/")
    return f"{folder}/_{label}-{uuid4().hex}-{name}"


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return a UTF-8 file's first line without any byte order mark, or None for an empty file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    )
    try:
        line = reader.readLine()
        return line and line.removeprefix("\ufeff")
    finally:
        reader.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically."""
    staging_path = new_staging_path(path)
    fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, staging_path, path)


def read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read files or folders without glob expansion. The explicit schema avoids an inference job."""
    return spark.read.schema(schema).parquet(*map(literal, paths))
