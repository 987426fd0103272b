"""A partitioned table whose partitions can be replaced while others read it.

Rows lie in ``<root>/data/<key>=…/written=<run>/``, and ``<root>/folders`` lists the
folders that count, one complete list per change.  A run writes new folders first and
then the next list, so readers see a change as a whole or not at all, and a failed run
leaves the table as it was.  Files that no list names any more are never read; their
owner may delete them once no reader uses an older list.

The list grows with partitions, not with rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .versions import latest_version, write_version

RUN = "written"
TARGET_BYTES = 512 << 20


def _folders(spark: SparkSession, root: str) -> list[str]:
    current = latest_version(spark, os.path.join(root, "folders"))
    return sorted(r[0] for r in spark.read.parquet(current).collect()) if current else []


def _read(spark: SparkSession, root: str, folders: list[str], schema: StructType, file_format: str = "parquet") -> DataFrame:
    reader = spark.read.format(file_format).option("basePath", os.path.join(root, "data"))
    if file_format == "parquet":
        reader = reader.schema(schema)
    return reader.load([os.path.join(root, "data", f) for f in folders])


def partition_names(spark: SparkSession, root: str, run: str = "") -> set[str]:
    """Names such as ``year=2024/month=7`` of the table's partitions, or of those that a named run wrote to."""
    return {os.path.dirname(f) for f in _folders(spark, root) if f"/{RUN}={run}" in f}


def read_partitions(spark: SparkSession, root: str, schema: StructType, run: str = "", within: set[str] | None = None) -> DataFrame:
    """The table's current rows; without any, an empty table of ``schema``.

    ``run`` limits them to what a named run wrote, ``within`` to the named partitions.
    """
    folders = [f for f in _folders(spark, root) if f"/{RUN}={run}" in f and (within is None or os.path.dirname(f) in within)]
    return _read(spark, root, folders, schema).select(schema.names) if folders else spark.createDataFrame([], schema)


def write_partitions(df: DataFrame, root: str, keys: list[str], replace: bool = True, covered: DataFrame | None = None,
                     part: Column | None = None, spread: bool = True, run: str | None = None) -> None:
    """Write ``df`` into the table, partitioned by ``keys``.

    With ``replace`` the rows take the place of all earlier ones in the partitions they fall
    into, and in those that ``covered`` (rows of ``keys``) names, even if no new row does;
    otherwise they are added.  What a ``run`` of the same name wrote before is replaced in any
    case, so a run that broke off can be repeated.  Rows of different ``part`` go to folders of
    their own.  ``spread`` first collects each partition's rows into few files.
    """
    spark, owner = df.sparkSession, run and f"{run}-"
    run = f"{owner or 'r'}{uuid.uuid4().hex[:12]}"
    before, data = _folders(spark, root), os.path.join(root, "data")
    rows = df.withColumn(RUN, F.concat_ws("-", F.lit(run), F.lit(0) if part is None else part))
    (rows.hint("rebalance", *keys) if spread else rows).write.mode("append").partitionBy(*keys, RUN).parquet(data)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data, "/".join([*(f"{k}=*" for k in keys), f"{RUN}={run}-*"]))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = ["/".join(s.getPath().toString().split("/")[-len(keys) - 1:]) for s in store.globStatus(path) or []]
    gone = {os.path.dirname(f) for f in written} if replace else set()
    if covered is not None:
        # Written the way partition folders are; a null has a name of its own.
        name = F.concat_ws("/", *[F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))) for k in keys])
        gone |= {r[0] for r in covered.select(name).distinct().collect()}
    kept = [f for f in before if os.path.dirname(f) not in gone and not (owner and f"/{RUN}={owner}" in f)]
    write_version(spark.createDataFrame([(f,) for f in kept + written], "folder string").coalesce(1), os.path.join(root, "folders"))


def partition_files(spark: SparkSession, root: str, keys: list[str], schema: StructType) -> DataFrame:
    """Data files and their bytes per partition, from file listings alone."""
    folders = _folders(spark, root)
    kinds = ", ".join(f"{k} {schema[k].dataType.simpleString()}" for k in keys)
    if not folders:
        return spark.createDataFrame([], f"{kinds}, files long, bytes long")
    files = _read(spark, root, folders, schema, "binaryFile").select(*[F.col(k).cast(schema[k].dataType).alias(k) for k in keys], "length")
    return files.groupBy(*keys).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def compact_partitions(spark: SparkSession, root: str, keys: list[str], schema: StructType, target_bytes: int = TARGET_BYTES) -> int:
    """Rewrite every partition that has more files than its size needs; returns how many were rewritten.

    A partition below ``target_bytes`` gets a single file, a larger one a file for each
    ``target_bytes``.  Partitions that are compact already are neither read nor written.
    """
    files = partition_files(spark, root, keys, schema).withColumn("wanted", F.ceil(F.col("bytes") / target_bytes).cast("int"))
    small = files.filter(F.col("files") > F.greatest("wanted", F.lit(1))).select(*[F.col(k).alias(f"_{k}") for k in keys], "wanted").collect()
    if not small:
        return 0
    # As many rows as there are partitions to rewrite.
    sizes = F.broadcast(spark.createDataFrame(small, files.select(*[F.col(k).alias(f"_{k}") for k in keys], "wanted").schema))
    match = F.lit(True)
    for k in keys:
        match &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    names = {"/".join(f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in zip(keys, r)) for r in small}
    rows = _read(spark, root, [f for f in _folders(spark, root) if os.path.dirname(f) in names], schema).select(schema.names)
    dealt = rows.join(sizes, match).withColumn("_file", F.pmod(F.xxhash64(*schema.names), F.col("wanted")))
    tasks = min(sum(r["wanted"] for r in small), 10_000)
    write_partitions(dealt.repartition(tasks, *keys, "_file").select(schema.names), root, keys, spread=False)
    return len(small)
