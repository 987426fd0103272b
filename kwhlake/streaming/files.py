"""A stream of landed trade export files.

The file source lists the landing folder and hands new files to micro-batches
in modification-time (arrival) order, ``max_files`` at a time; its checkpoint
records which files were taken, so a restarted query neither skips nor
re-reads a file.  Each file is read whole inside one micro-batch.

``source_file`` is the logical path of the export.  A landing folder laid out
as ``source_file=<path>/`` folders (what a partitioned Spark export writes)
yields that path; otherwise it is the file's path below the landing root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.columns import qualified_prefix
from ..schemas import SOURCE_FILE, TRADES


def _partitioned_by_source(spark: SparkSession, landing_root: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_root, f"{SOURCE_FILE}=*")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return len(store.globStatus(path) or []) > 0


def landed_paths(spark: SparkSession, landing_root: str) -> DataFrame:
    """``source_file`` of every file now below ``landing_root``, with or without rows; no file is opened."""
    files = spark.read.format("binaryFile")
    if _partitioned_by_source(spark, landing_root):
        return files.load(landing_root).select(F.col(SOURCE_FILE).cast("string").alias(SOURCE_FILE)).distinct()
    path = F.col("_metadata.file_path")
    below = F.substring(path, len(qualified_prefix(landing_root)) + 1, 1 << 30)
    return files.option("recursiveFileLookup", True).load(landing_root).select(below.alias(SOURCE_FILE))


def trade_file_stream(spark: SparkSession, landing_root: str, max_files: int = 64,
                      partitioned_by_source: bool | None = None) -> DataFrame:
    """Raw trade rows (all text) plus ``source_file`` from newly landed CSV files."""
    by_source = _partitioned_by_source(spark, landing_root) if partitioned_by_source is None else partitioned_by_source
    fields = list(TRADES.raw_schema.fields)
    if by_source:
        fields.append(StructField(SOURCE_FILE, StringType(), True))
    reader = (spark.readStream.schema(StructType(fields))
              .options(header=True, escape='"', maxFilesPerTrigger=max_files))
    if not by_source:
        # Exports sit in nested dated folders that are not partition columns.
        reader = reader.option("recursiveFileLookup", True)
    df = reader.csv(landing_root)
    if not by_source:
        prefix = qualified_prefix(landing_root)
        path = F.col("_metadata.file_path")
        df = df.withColumn(SOURCE_FILE, F.when(path.startswith(prefix),
                                               F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path))
    return df.select(*TRADES.data_columns, SOURCE_FILE)
