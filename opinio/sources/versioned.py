"""Versioned folders: update a stored table by writing a new version.

Spark cannot overwrite a folder it is reading, and a plain overwrite is
not atomic for readers.  A versioned table is a folder of ``v=<n>``
subfolders; a version counts once its ``_SUCCESS`` marker exists, and
readers take the highest committed version.  Writing version ``n`` again
replaces it, so a replayed step is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            found.append(int(name[2:]))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The highest committed version (optionally below ``below``), or None."""
    vs = [v for v in committed_versions(spark, root) if below is None or v < below]
    return vs[-1] if vs else None


def read_latest(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    v = latest_version(spark, root, below)
    return None if v is None else spark.read.parquet(version_path(root, v))


def write_version(df: DataFrame, root: str, version: int) -> str:
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path
