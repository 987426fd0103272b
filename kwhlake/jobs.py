"""Command-line entry points of the lake's batch and streaming jobs.

Run with ``spark-submit`` (or ``python -m kwhlake.jobs``)::

    python -m kwhlake.jobs raw-to-processed --raw-root s3://lake/raw --processed-root s3://lake/processed
    python -m kwhlake.jobs processed-to-curated --processed-root ... --curated-root ...
    python -m kwhlake.jobs current-tables --tables ... --curated-root ...
    python -m kwhlake.jobs enriched --tables ... --curated-root ...
    python -m kwhlake.jobs merge-current --dataset transactions --raw .../transactions/year=2024/month=07/day=01 \
        --raw-root s3://lake/raw --table curated.current_trades
    python -m kwhlake.jobs transform --dataset transactions --database raw --table transactions --output ...
    python -m kwhlake.jobs load-warehouse --tables ... --database warehouse --table transactions --staging ...
    python -m kwhlake.jobs ingest-stream --tables ... --landing ... --processed ... --checkpoint ... --log ...
    python -m kwhlake.jobs refresh-catalog --raw-root ... --processed-root ... --database lake --state ...
    python -m kwhlake.jobs nightly --tables ... --lake s3://lake --database lake --warehouse-table warehouse.transactions
    python -m kwhlake.jobs compact --lake s3://lake
    python -m kwhlake.jobs reports --tables ... --out-dir ... [--only top_clients revenue_by_type]
    python -m kwhlake.jobs kpis --tables ... --curated-root ...

Every job takes its paths as arguments and uses the session it finds (or the
lake's recommended one).  A job prints a one-line JSON summary when it ends.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from .plans import catalog, current, ingest, kpis, nightly, quality, queries, reports, transforms, warehouse
from .schemas import SPECS
from .session import build_session, ensure_checkpoint_dir
from .sources import exports
from .sources.files import scan_csv
from .sources.partitions import compact_partitions
from .streaming import ingest as stream_ingest

# Reports the command line runs, over the current trade (t), client (c) and provider (p) tables.
REPORTS = {
    "total_energy_by_type": lambda t, c, p: reports.total_energy_by_type(t),
    "top_clients": lambda t, c, p: reports.top_clients(t, c),
    "provider_performance": lambda t, c, p: reports.provider_performance(t, p),
    "clients_by_type_city": lambda t, c, p: reports.clients_by_type_city(c),
    "revenue_by_type": lambda t, c, p: reports.revenue_by_type(t),
    "providers_by_energy_type": lambda t, c, p: reports.providers_by_energy_type(p),
    "monthly_price_trend": lambda t, c, p: reports.monthly_price_trend(t),
    "transaction_summary": lambda t, c, p: reports.transaction_summary(t),
    "customer_transactions": lambda t, c, p: reports.customer_transactions(t, c),
    "customer_consumption": lambda t, c, p: reports.customer_consumption(t, c),
    "provider_supply_by_type": lambda t, c, p: reports.provider_supply_by_type(t, p),
    "provider_analysis": lambda t, c, p: reports.provider_analysis(p, t),
    "customer_analysis": lambda t, c, p: reports.customer_analysis(c, t),
    "energy_type_analysis": lambda t, c, p: reports.energy_type_analysis(t),
}


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    spark = active if active is not None else build_session()
    ensure_checkpoint_dir(spark)
    return spark


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="kwhlake.jobs", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("raw-to-processed", help="type and clean landed CSV into the processed zone")
    s.add_argument("--raw-root", required=True)
    s.add_argument("--processed-root", required=True)
    s.add_argument("--datasets", nargs="+", default=list(SPECS), choices=list(SPECS))
    s.add_argument("--quarantine-root", help="also write the dropped rows with their failure reason here")

    s = sub.add_parser("processed-to-curated", help="deduplicate each processed dataset into the curated zone")
    s.add_argument("--processed-root", required=True)
    s.add_argument("--curated-root", required=True)
    s.add_argument("--datasets", nargs="+", default=list(SPECS), choices=list(SPECS))

    s = sub.add_parser("current-tables", help="write the current trade, client and provider tables")
    s.add_argument("--tables", required=True, help="folder of the landed export tables")
    s.add_argument("--curated-root", required=True)

    s = sub.add_parser("merge-current", help="fold one day's landed export files into a bucketed current table")
    s.add_argument("--dataset", required=True, choices=list(SPECS))
    s.add_argument("--raw", required=True, help="folder of the day's landed CSV files")
    s.add_argument("--raw-root", required=True, help="raw zone root the file paths are taken relative to")
    s.add_argument("--table", required=True, help="catalog name of the current table, e.g. curated.current_trades")
    s.add_argument("--buckets", type=int, default=64)

    s = sub.add_parser("enriched", help="write the enriched trade fact table by trade year and month")
    s.add_argument("--tables", required=True)
    s.add_argument("--curated-root", required=True)

    s = sub.add_parser("transform", help="stamp a raw catalog table and write it partitioned")
    s.add_argument("--dataset", required=True, choices=list(SPECS))
    s.add_argument("--database")
    s.add_argument("--table", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--energy-types", nargs="+", default=list(transforms.DEFAULT_ENERGY_TYPES))
    s.add_argument("--partial", action="store_true", help="append instead of replacing trade-date partitions")

    s = sub.add_parser("load-warehouse", help="refresh a warehouse table from the current tables")
    s.add_argument("--tables", required=True)
    s.add_argument("--database", required=True)
    s.add_argument("--table", required=True, choices=["customers", "providers", "transactions"])
    s.add_argument("--staging", required=True)
    s.add_argument("--location")

    s = sub.add_parser("ingest-stream", help="ingest newly landed trade files, resuming from a checkpoint")
    s.add_argument("--tables", required=True, help="folder holding landed_files and ingest_log")
    s.add_argument("--landing", required=True)
    s.add_argument("--processed", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--log", required=True)
    s.add_argument("--max-files", type=int, default=64)

    s = sub.add_parser("refresh-catalog", help="register the tables of both zones and pick up what appeared since the last refresh")
    s.add_argument("--raw-root", required=True)
    s.add_argument("--processed-root", required=True)
    s.add_argument("--database", required=True)
    s.add_argument("--state", required=True, help="folder that keeps what earlier refreshes saw")

    s = sub.add_parser("nightly", help="load everything that landed since the last run, or take up the run that broke off")
    s.add_argument("--tables", required=True, help="folder of the landed export tables")
    s.add_argument("--lake", required=True, help="root folder of the lake's zones")
    s.add_argument("--database", required=True)
    s.add_argument("--warehouse-table", required=True)

    s = sub.add_parser("compact", help="rewrite the small files of a dataset's processed and curated tables")
    s.add_argument("--lake", required=True)
    s.add_argument("--datasets", nargs="+", default=list(SPECS), choices=list(SPECS))

    s = sub.add_parser("reports", help="run reports and export each as CSV")
    s.add_argument("--tables", required=True)
    s.add_argument("--out-dir", required=True)
    s.add_argument("--only", nargs="+", choices=list(REPORTS))

    s = sub.add_parser("kpis", help="write the KPI tables of the curated zone")
    s.add_argument("--tables", required=True)
    s.add_argument("--curated-root", required=True)
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> dict:
    """Run one parsed job and return its summary."""
    if args.job == "raw-to-processed":
        return ingest.run_raw_to_processed(spark, args.raw_root, args.processed_root, tuple(args.datasets),
                                           quarantine_root=args.quarantine_root)
    if args.job == "processed-to-curated":
        return ingest.run_processed_to_curated(spark, args.processed_root, args.curated_root, tuple(args.datasets))
    if args.job == "current-tables":
        return current.run_current_tables(spark, args.tables, args.curated_root)
    if args.job == "merge-current":
        spec = SPECS[args.dataset]
        raw = scan_csv(spark, args.raw, schema=spec.raw_schema, root=args.raw_root)
        return {"version": current.merge_current(spark, args.table, raw, spec, args.buckets)}
    if args.job == "enriched":
        return {"enriched": quality.write_enriched(queries.enriched_trades(spark, args.tables), args.curated_root)}
    if args.job == "transform":
        if args.dataset == "clients":
            transforms.run_transform_clients(spark, args.database, args.table, args.output)
        elif args.dataset == "providers":
            transforms.run_transform_providers(spark, args.database, args.table, args.output,
                                               tuple(args.energy_types))
        else:
            transforms.run_transform_transactions(spark, args.database, args.table, args.output,
                                                  partial=args.partial)
        return {"output": args.output}
    if args.job == "load-warehouse":
        conform = {"customers": (warehouse.conform_customers, queries.current_clients),
                   "providers": (warehouse.conform_providers, queries.current_providers),
                   "transactions": (warehouse.conform_trades, queries.current_trades)}[args.table]
        df = conform[0](conform[1](spark, args.tables))
        table = warehouse.load_warehouse(spark, df, args.database, args.table, args.staging, args.location)
        return {"table": f"{args.database}.{args.table}", "rows": table.count()}
    if args.job == "ingest-stream":
        stream_ingest.ingest_new_trade_files(spark, args.landing, args.processed, args.checkpoint,
                                             exports.landed_files(spark, args.tables),
                                             exports.ingest_log(spark, args.tables), args.log, args.max_files)
        return {"processed": args.processed}
    if args.job == "refresh-catalog":
        done = catalog.refresh_catalog(spark, args.raw_root, args.processed_root, args.database, args.state)
        return {r.table: {"new_files": r.new_files, "gone_files": r.gone_files, "added": r.added, "vanished": r.vanished} for r in done}
    if args.job == "nightly":
        report = nightly.nightly_run(spark, args.lake, {spec: exports.read_exports(spark, args.tables, spec) for spec in SPECS.values()},
                                     exports.landed_files(spark, args.tables), exports.ingest_log(spark, args.tables), args.database, args.warehouse_table)
        return {f"{r['dataset']} {r['stage']}": r["rows"] for r in report.collect()}
    if args.job == "compact":
        schemas = {"processed": nightly.stored_schema, "curated": lambda spec: spec.processed_schema}
        return {f"{zone} {name}": compact_partitions(spark, f"{args.lake}/{zone}/{name}", nightly.KEYS, schema(SPECS[name]))
                for zone, schema in schemas.items() for name in args.datasets}
    if args.job == "reports":
        names = args.only or list(REPORTS)
        # Derive the current tables once for the whole run (checkpointed to the
        # shared folder) rather than once per report.
        t = queries.current_trades(spark, args.tables).checkpoint()
        c = queries.current_clients(spark, args.tables).checkpoint()
        p = queries.current_providers(spark, args.tables).checkpoint()
        built = {n: (lambda n=n: REPORTS[n](t, c, p)) for n in names}
        statuses = catalog.run_reports(spark, built, out_dir=args.out_dir,
                                       run_ts=dt.datetime.now(dt.timezone.utc))
        return {s.report: ("ok" if s.succeeded else f"failed: {s.error}") for s in statuses}
    if args.job == "kpis":
        return kpis.build_curated_kpis(spark, queries.current_trades(spark, args.tables),
                                       queries.current_clients(spark, args.tables),
                                       queries.current_providers(spark, args.tables), args.curated_root)
    raise ValueError(f"unknown job {args.job}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    summary = run(args, _session())
    print(json.dumps(summary, default=str))
    if args.job == "reports" and any(v != "ok" for v in summary.values()):
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
