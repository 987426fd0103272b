"""Small stored tables that are replaced as a whole, one complete version after another.

Every version has a folder of its own, ``v00000000`` and up, and counts once its write
has succeeded.  A run that fails leaves an incomplete folder behind, which readers pass
over, and the version before it stays current.  Two runs at once can't both write the
same version.  Earlier versions stay for readers that still use them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, root: str) -> tuple[list[int], list[int]]:
    """Numbers of all version folders, and of the complete ones."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "v*")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def numbers(pattern, name) -> list[int]:
        return sorted(int(name(s.getPath()).getName()[1:]) for s in store.globStatus(pattern) or [])

    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "v*/_SUCCESS")
    return numbers(path, lambda p: p), numbers(done, lambda p: p.getParent())


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version below ``root``, or None."""
    complete = _versions(spark, root)[1]
    return os.path.join(root, f"v{complete[-1]:08d}") if complete else None


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version below ``root`` and return its folder."""
    every = _versions(df.sparkSession, root)[0]
    target = os.path.join(root, f"v{every[-1] + 1 if every else 0:08d}")
    df.write.mode("errorifexists").parquet(target)
    return target
