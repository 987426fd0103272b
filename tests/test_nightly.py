"""The nightly run: broken off after any stage and taken up again, it ends as one run without faults."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from kwhlake import jobs
from kwhlake.plans import nightly, warehouse
from kwhlake.schemas import CLIENTS, PROVIDERS, TRADES
from kwhlake.streaming.ingest import LOG_SCHEMA, read_log


def landed_rows(spark):
    """Made-up exports: two trade files, of which the second corrects a trade and has a bad row, and a third without rows."""
    def frame(spec, rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*spec.data_columns, "source_file"]))

    trades = [("T1", "2024-01-05 10:00:00", "venta", "C1", "1", "1", "wind", "1", "raw/20240105.csv"),
              ("T1", "2024-01-05 10:00:00", "venta", "C1", "1", "1", "wind", "1", "raw/20240105.csv"),
              ("T1", "2024-01-05 10:00:00", "venta", "C1", "2", "1", "wind", "2", "raw/20240106.csv"),
              ("T2", "2024-01-06 10:00:00", "compra", "P1", "3", "1", "hydro", "3", "raw/20240106.csv"),
              ("T3", "2024-01-06 10:00:00", "compra", "P1", "n/a", "1", "hydro", "3", "raw/20240106.csv")]
    clients = [("C1", "DNI", "1", "Ana", "Lima", "home", "2023-01-01", "raw/20240101.csv"), ("C1", "DNI", "1", "Ana", "Puno", "home", "2023-01-01", "raw/20240201.csv")]
    providers = [("P1", "Alfa", "wind", "5", "North", "2023-01-01", "raw/20240101.csv")]
    landed = spark.createDataFrame([(i, f"raw/2024010{i}.csv", "transactions") for i in (5, 6, 7)], "file_id long, file_path string, dataset string")
    return ({TRADES: frame(TRADES, trades), CLIENTS: frame(CLIENTS, clients), PROVIDERS: frame(PROVIDERS, providers)},
            landed.withColumn("arrived_at", F.lit(dt.datetime(2024, 1, 8)).cast("timestamp_ntz")))


class Broken(Exception):
    pass


def state(spark, root, database, table):
    names = ["processed_transactions", "curated_transactions", "current_trades", "current_clients", "customer_analysis", "provider_analysis"]
    tables = {n: sorted(map(repr, spark.table(f"{database}.{n}").collect())) for n in names}
    keep = ["transaction_id", "quantity_kwh", "total_amount"]
    return {**tables, "warehouse": sorted(map(tuple, spark.table(table).select(keep).collect())), "log": sorted({r["file_id"] for r in read_log(spark, f"{root}/log").collect()})}


def test_a_run_survives_a_stop_after_every_stage(spark, workdir, monkeypatch, capsys):
    exports, landed = landed_rows(spark)
    earlier = spark.createDataFrame([], LOG_SCHEMA)
    stamp = os.path.basename(workdir).replace("-", "_")
    results = []
    for kind in ("smooth", "broken"):
        root, database = os.path.join(workdir, kind), f"{kind}_{stamp}"
        (table,) = warehouse.create_warehouse_tables(spark, f"wh_{database}", os.path.join(root, "wh"), ("transactions",))

        def run():
            return {(r["dataset"], r["stage"]): r["rows"] for r in nightly.nightly_run(spark, root, exports, landed, earlier, database, table).collect()}

        if kind == "smooth":
            report = run()
        else:
            # The stage's work is stored, but the run breaks off before it is recorded.
            write, broken = nightly.write_version, set()

            def write_once(df, folder):
                if f"{root}/runs/night0/" in folder and not folder.endswith("/files") and folder not in broken:
                    broken.add(folder)
                    raise Broken(folder)
                return write(df, folder)

            monkeypatch.setattr(nightly, "write_version", write_once)
            for _ in range(14):
                with pytest.raises(Broken):
                    run()
            report = run()
        results.append((report, state(spark, root, database, table)))
    assert results[0] == results[1]
    assert report == {("transactions", "ingested"): 3, ("transactions", "quarantined"): 1, ("transactions", "curated"): 3, ("transactions", "current"): 2,
                      ("transactions", "inserted"): 2, ("transactions", "updated"): 0, ("transactions", "unchanged"): 0, ("transactions", "kept"): 0,
                      ("clients", "ingested"): 2, ("clients", "quarantined"): 0, ("clients", "curated"): 2, ("clients", "current"): 1,
                      ("providers", "ingested"): 1, ("providers", "quarantined"): 0, ("providers", "curated"): 1, ("providers", "current"): 1}
    assert results[0][1]["log"] == [5, 6, 7] and results[0][1]["warehouse"] == [("T1", 2.0, 2.0), ("T2", 3.0, 3.0)]
    again = run()
    assert [again["transactions", s] for s in ("ingested", "quarantined", "inserted", "updated", "unchanged", "current")] == [0, 0, 0, 0, 2, 2]
    assert state(spark, root, database, table) == results[1][1]
    # Compaction leaves what readers see as it is, and has nothing left to do afterwards.
    assert jobs.main(["compact", "--lake", root]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["processed transactions"] >= 0
    assert jobs.main(["compact", "--lake", root]) == 0
    assert set(json.loads(capsys.readouterr().out.strip().splitlines()[-1]).values()) == {0}
    assert state(spark, root, database, table) == results[1][1]
