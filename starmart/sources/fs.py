"""Small file-system helpers over Hadoop's FileSystem, so they work on HDFS, object stores and local disks."""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _hadoop(context: SparkContext):
    """Hadoop's Path class and configuration; looking them up takes longer than most calls on a file."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _fs(spark: SparkSession, path: str):
    path_class, conf = _hadoop(spark.sparkContext)
    p = path_class(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, *paths: str) -> None:
    """Create empty marker files (parents included) on one file system, replacing any earlier ones."""
    if paths:
        fs, _ = _fs(spark, paths[0])
        path_class, _ = _hadoop(spark.sparkContext)
        for path in paths:
            fs.create(path_class(path), True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(p))
    return sorted(str(each.getName()) for each in found)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size on storage of the given files (no Spark job)."""
    total = 0
    for path in paths:
        f, p = _fs(spark, path)
        total += int(f.getFileStatus(p).getLen())
    return total


_made: set[str] = set()  # folders that this process created, as full addresses


@lru_cache(maxsize=256)
def _full(context: SparkContext, path: str) -> str:
    path_class, conf = _hadoop(context)
    p = path_class(path)
    return str(p.getFileSystem(conf).makeQualified(p).toString())


def _address(spark: SparkSession, path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{_full(spark.sparkContext, parent).rstrip('/')}/{name}" if parent and not parent.endswith((":", "/")) else _full(spark.sparkContext, path)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder that must not exist yet, and remember that it is ours."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    fs.mkdirs(p)
    _made.add(_address(spark, path))


def claim(spark: SparkSession, path: str, absent: bool = False) -> None:
    """Remember a folder that is about to be written as ours, unless something stands there already.

    ``absent`` says that the caller has just looked and found nothing there.
    """
    if absent or not exists(spark, path):
        _made.add(_address(spark, path))


def made_here(spark: SparkSession, path: str) -> bool:
    return _address(spark, path) in _made


def _lies_in(address: str, folders: set[str]) -> bool:
    while address and address not in folders:
        address = address.rpartition("/")[0]
    return bool(address)


def remove_made(spark: SparkSession, *paths: str) -> None:
    """Remove folders that this process created (see ``make_dir`` and ``claim``); no other is ever removed."""
    for path in paths:
        if not made_here(spark, path):
            raise PermissionError(f"{path} was not made by this run")
    for path in paths:
        fs, p = _fs(spark, path)
        fs.delete(p, True)
    gone = {_address(spark, path) for path in paths}
    if gone:
        _made.difference_update([m for m in _made if _lies_in(m, gone)])
