"""Versioned Parquet tables: write a whole new version, then switch readers to it.

A job must not overwrite the table it is reading.  Each write goes to a new
folder ``<root>/version=<n>``; Spark's commit protocol drops a ``_SUCCESS``
marker only once all files are in place, and readers take the highest
version that has one.  :func:`write_version` assumes one writer per table;
:func:`update_latest` lets several take turns.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, jpath, jvm = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    done = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("version=")):
            continue
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(marker):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The newest complete version number, or None for an empty table."""
    versions = _versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:06d}"


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version, or None when none exists yet."""
    version = latest_version(spark, root)
    if version is None:
        return None
    return spark.read.parquet(version_path(root, version))


def write_version(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as the next version (or the given one) and return its number.

    An unfinished folder of the same number, left by a failed attempt, is
    replaced; a finished version is never rewritten, so replaying a write of
    a given version number changes nothing.
    """
    spark = df.sparkSession
    done = _versions(spark, root)
    if version is None:
        version = done[-1] + 1 if done else 1
    elif version in done:
        return version
    df.write.mode("overwrite").parquet(version_path(root, version))
    return version


def _claim(spark: SparkSession, root: str, version: int) -> bool:
    """Take a version number by creating a file, which only one writer can."""
    fs, claim, _ = _fs(spark, f"{root.rstrip('/')}/_claims/{version:06d}")
    try:
        return bool(fs.createNewFile(claim))
    except Py4JJavaError as error:
        if "AlreadyExists" in str(error.java_exception.getClass().getName()):
            return False
        raise


def update_latest(spark: SparkSession, root: str, change: Callable[[DataFrame | None], DataFrame], patience: float = 60) -> int:
    """Write ``change(latest version)`` as the next version and return its number, however many writers there are.

    The rows are written aside first; then the writer claims the next number and renames
    them to it.  A writer that finds the number taken starts again from what the other one
    wrote, so no change is lost.  One that dies between claim and rename blocks the table:
    after ``patience`` seconds the others end with an error that names the claim.
    """
    while True:
        latest = latest_version(spark, root) or 0
        aside = f"{root.rstrip('/')}/_aside-{uuid.uuid4().hex}"
        change(read_latest(spark, root)).write.parquet(aside)
        fs, staged, jvm = _fs(spark, aside)
        if _claim(spark, root, latest + 1):
            if not fs.rename(staged, jvm.org.apache.hadoop.fs.Path(version_path(root, latest + 1))):
                raise RuntimeError(f"could not move {aside} to version {latest + 1}")
            return latest + 1
        fs.delete(staged, True)
        end = time.monotonic() + patience
        while (latest_version(spark, root) or 0) <= latest:
            if time.monotonic() > end:
                raise TimeoutError(f"version {latest + 1} of {root} was claimed but never written; remove its file in _claims")
            time.sleep(0.1)
