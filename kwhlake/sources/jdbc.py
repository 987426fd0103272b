"""Warehouse sink over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batchsize: int = 10_000,
               num_partitions: int | None = None) -> None:
    """Write a frame to a warehouse table through JDBC.

    Rows are inserted in batches of ``batchsize`` from at most
    ``num_partitions`` parallel connections (the frame is coalesced down to
    that many partitions first), so a large load does not open one connection
    per task against the warehouse.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    opts = {"batchsize": str(batchsize), **(properties or {})}
    if num_partitions:
        opts["numPartitions"] = str(num_partitions)
    out.write.mode(mode).options(**opts).jdbc(url, table)
