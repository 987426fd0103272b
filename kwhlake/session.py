"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings every job of the lake relies on.  Adaptive execution re-plans joins
# and shuffles at runtime from measured sizes, splits skewed join partitions
# and coalesces small ones; the session zone pins calendar arithmetic to UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Let Spark remove the checkpoint files of data it no longer references.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(master: str | None = None, app_name: str = "kwhlake",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the lake's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, int | str]) -> Iterator[None]:
    """Change settings of the session for the ``with`` block and put the earlier ones back after it."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def grouped_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Let a task list many folders at once.

    Spark starts a task for each folder otherwise, which costs far more than listing the
    one or two files in it.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    return settings(spark, {LISTING_TASKS: min(tasks, int(spark.conf.get(LISTING_TASKS)))})


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage files write below it, because every
    executor can reach it.  When the setting is absent (a bare local session)
    it is set to a fresh folder under the system temp directory; on a cluster
    that would not be shared, so there it raises instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="kwhlake-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the shared folder for one run."""
    base = shared_dir(spark)
    return os.path.join(base, "kwhlake", f"{purpose}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable target."""
    shared_dir(spark)
