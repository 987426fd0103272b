"""The job command line runs jobs end to end on a tables folder."""

from __future__ import annotations

import json
import os

from kwhlake import jobs


def test_reports_and_current_tables(spark, sf_small, workdir, capsys):
    out = os.path.join(workdir, "reports")
    assert jobs.main(["reports", "--tables", sf_small, "--out-dir", out, "--only", "top_clients",
                      "revenue_by_type"]) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary == {"top_clients": "ok", "revenue_by_type": "ok"}
    assert len(os.listdir(out)) == 2
    curated = os.path.join(workdir, "curated")
    assert jobs.main(["current-tables", "--tables", sf_small, "--curated-root", curated]) == 0
    assert spark.read.parquet(os.path.join(curated, "current_trades")).count() > 0


def test_load_warehouse_job(spark, sf_small, workdir, capsys):
    db = "cli_" + os.path.basename(workdir).replace("-", "_")
    assert jobs.main(["load-warehouse", "--tables", sf_small, "--database", db, "--table", "providers",
                      "--staging", os.path.join(workdir, "staging"),
                      "--location", os.path.join(workdir, "tables")]) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary["rows"] == spark.table(f"{db}.providers").count() > 0


def test_reports_from_curated_current_tables(spark, sf_small, workdir):
    from kwhlake.plans import current, queries, reports

    curated = os.path.join(workdir, "curated")
    current.run_current_tables(spark, sf_small, curated)
    tx = current.read_current(spark, curated, "trades")
    clients = current.read_current(spark, curated, "clients")
    got = [tuple(r) for r in reports.top_clients(tx, clients).collect()]
    assert got == [tuple(r) for r in queries.top_clients(spark, sf_small).collect()]


def test_enriched_job_writes_by_trade_month(spark, sf_small, workdir, capsys):
    curated = os.path.join(workdir, "curated")
    assert jobs.main(["enriched", "--tables", sf_small, "--curated-root", curated]) == 0
    out = os.path.join(curated, "enriched_trades")
    assert any(name.startswith("year=") for name in os.listdir(out))
    assert spark.read.parquet(out).count() > 0


def test_merge_current_job(spark, workdir, capsys):
    # made-up export files of two days
    header = ("transaction_id,transaction_date,transaction_type,entity_id,quantity_kwh,price_per_kwh,"
              "energy_type,total_amount")
    raw_root = os.path.join(workdir, "raw")
    days = {"20240701": "TRX1,2024-07-01 10:00:00,venta,CLI1,1.00,0.1000,wind,0.100000",
            "20240702": "TRX1,2024-07-01 10:00:00,venta,CLI1,2.00,0.1000,wind,0.200000"}
    db = "mc_" + os.path.basename(workdir).replace("-", "_")
    for day, line in days.items():
        folder = os.path.join(raw_root, "transactions", f"transactions_{day}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-00000.csv"), "w") as f:
            f.write(header + "\n" + line + "\n")
        assert jobs.main(["merge-current", "--dataset", "transactions", "--raw", folder, "--raw-root", raw_root,
                          "--table", f"{db}.current_trades", "--buckets", "4"]) == 0
    rows = spark.table(f"{db}.current_trades").collect()
    assert [(r["transaction_id"], r["quantity_kwh"]) for r in rows] == [("TRX1", 2.0)]
