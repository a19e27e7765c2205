"""What the driver knows of files: whether they are there and whether they have changed."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as one of its objects."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def listing(spark: SparkSession, *paths: str) -> dict[str, str]:
    """Size and modification time of every file that readers of ``paths`` see, by its full name.

    Below a path, names that start with an underscore or a dot are hidden.
    """
    found = {}
    for path in paths:
        fs, p = file_system(spark, path)
        if fs.exists(p):
            root = len(fs.makeQualified(p).toString())
            files = fs.listFiles(p, True)
            while files.hasNext():
                f = files.next()
                name = f.getPath().toString()
                if not any(part[:1] in ("_", ".") for part in name[root:].split("/") if part):
                    found[name] = f"{f.getLen()} {f.getModificationTime()}"
    return found


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a file that readers see."""
    return bool(listing(spark, path))


def export_version(spark: SparkSession, *paths: str) -> str:
    """Digest of the names, sizes and times of the files under ``paths``: changes when one is replaced."""
    found = listing(spark, *paths)
    return hashlib.sha1("\n".join(f"{k} {found[k]}" for k in sorted(found)).encode()).hexdigest()[:12]
