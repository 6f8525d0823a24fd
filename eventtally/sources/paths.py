"""Small file-system queries on the storage Spark writes to (local, HDFS or object stores), through the
Hadoop FileSystem API Spark already carries."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when ``path`` does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of all files at any depth under ``path`` (none when it does not exist). Files and folders whose names
    start with ``_`` or ``.`` are left out, as Spark's readers do."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    root, found = fs.makeQualified(p).toString().rstrip("/"), []
    listed = fs.listFiles(p, True)
    while listed.hasNext():
        name = listed.next().getPath().toString()
        if not any(part.startswith(("_", ".")) for part in name.removeprefix(root).split("/")):
            found.append(name)
    return sorted(found)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished: its job commit leaves a ``_SUCCESS`` marker."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")
