"""Partition tables: changes show as a whole, failed runs not at all, and compaction settles."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from kwhlake.sources.partitions import compact_partitions, partition_files, read_partitions, write_partitions

SCHEMA = StructType([StructField("v", IntegerType()), StructField("day", IntegerType()), StructField("kind", StringType())])
KEYS = ["day", "kind"]


def table(spark, root):
    return sorted(map(tuple, read_partitions(spark, root, SCHEMA).collect()), key=repr)


def test_replaced_partitions_and_readers(spark, workdir):
    def frame(*rows):
        return spark.createDataFrame(list(rows), SCHEMA)

    assert table(spark, workdir) == [] and compact_partitions(spark, workdir, KEYS, SCHEMA) == 0
    write_partitions(frame((1, 1, "a"), (2, 2, "a"), (3, None, None)), workdir, KEYS)
    earlier = read_partitions(spark, workdir, SCHEMA)
    write_partitions(frame((4, 1, "a"), (5, 2, "b")), workdir, KEYS)
    assert table(spark, workdir) == [(2, 2, "a"), (3, None, None), (4, 1, "a"), (5, 2, "b")]
    assert sorted(r["v"] for r in earlier.collect()) == [1, 2, 3]  # a reader goes on with what it began with
    write_partitions(frame((6, 1, "a")), workdir, KEYS, replace=False)
    write_partitions(frame(), workdir, KEYS, covered=frame((0, None, None), (0, 2, "b"), (0, 9, "z")))
    assert table(spark, workdir) == [(2, 2, "a"), (4, 1, "a"), (6, 1, "a")]


def test_a_failed_write_changes_nothing(spark, workdir):
    write_partitions(spark.createDataFrame([(1, 1, "a")], SCHEMA), workdir, KEYS)
    broken = spark.range(20).select(F.when(F.col("id") < 19, 5).otherwise(F.raise_error(F.lit("broken row"))).cast("int").alias("v"),
                                    F.lit(1).alias("day"), F.lit("a").alias("kind"))
    with pytest.raises(Exception, match="broken row"):
        write_partitions(broken, workdir, KEYS)
    assert table(spark, workdir) == [(1, 1, "a")]


def test_compaction_rewrites_small_files_once(spark, workdir):
    rows = spark.range(4000).select(F.col("id").cast("int").alias("v"), (F.col("id") % 3).cast("int").alias("day"),
                                    F.when(F.col("id") % 2 == 0, "a").alias("kind")).repartition(7)
    write_partitions(rows, workdir, KEYS, spread=False)
    write_partitions(spark.createDataFrame([(-1, 8, "a")], SCHEMA), workdir, KEYS)
    whole = table(spark, workdir)

    def counts():
        return {(r["day"], r["kind"]): r["files"] for r in partition_files(spark, workdir, KEYS, SCHEMA).collect()}

    assert counts()[(0, None)] == 7 and len(counts()) == 7
    assert compact_partitions(spark, workdir, KEYS, SCHEMA) == 6
    assert set(counts().values()) == {1} and table(spark, workdir) == whole
    lists = len(os.listdir(os.path.join(workdir, "folders")))
    assert compact_partitions(spark, workdir, KEYS, SCHEMA) == 0
    assert len(os.listdir(os.path.join(workdir, "folders"))) == lists
    # A partition larger than the target keeps several files.
    compact_partitions(spark, workdir, KEYS, SCHEMA, target_bytes=2000)
    assert table(spark, workdir) == whole
