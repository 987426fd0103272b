"""Daily merges into a bucketed current table equal a rebuild from all rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kwhlake.plans import current
from kwhlake.sources import exports


def test_merge_by_load_day_equals_rebuild(spark, sf_small, workdir):
    raw = exports.trade_exports(spark, sf_small)
    from kwhlake.functions.parsing import path_load_date

    dated = raw.withColumn("_d", path_load_date("source_file"))
    cut = "2024-01-01"
    first = dated.filter(F.col("_d").isNull() | (F.col("_d") < cut)).drop("_d")
    second = dated.filter(F.col("_d") >= cut).drop("_d")
    db = "cur_" + os.path.basename(workdir).replace("-", "_")
    table = f"{db}.current_trades"
    current.merge_current(spark, table, first, buckets=8)
    target = current.merge_current(spark, table, second, buckets=8)
    assert target.endswith("__v1")
    got = sorted(map(tuple, spark.table(table).collect()), key=repr)
    want = sorted(map(tuple, current.current_trades(raw).collect()), key=repr)
    assert got == want


def test_merge_reads_stored_buckets_in_place(spark, sf_small, workdir):
    raw = exports.trade_exports(spark, sf_small)
    db = "curb_" + os.path.basename(workdir).replace("-", "_")
    table = f"{db}.current_trades"
    current.merge_current(spark, table, raw, buckets=8)
    stored = spark.table(f"{table}__v0")
    from kwhlake.operators.latest import latest_by_load
    from kwhlake.plans.ingest import valid_exports
    from kwhlake.schemas import TRADES

    incoming = latest_by_load(valid_exports(raw, TRADES).select(*TRADES.data_columns, "source_file", "load_date")
                              .repartition(8, "transaction_id"), "transaction_id")
    plan = stored.join(incoming, "transaction_id", "full")._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "current_trades__v0" in line][0]
    assert "Bucketed: true" in scan
    assert plan.count("Exchange hashpartitioning(transaction_id") == 1
