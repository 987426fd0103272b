"""Properties: cleaning is idempotent, results do not depend on partitioning,
and the load-date rule agrees with a plain reading of it on random paths."""

from __future__ import annotations

import datetime as dt
import random
import re

from kwhlake.functions.parsing import path_load_date
from kwhlake.plans import current, ingest, reports
from kwhlake.schemas import TRADES
from kwhlake.sources import exports


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cleaning_is_idempotent_and_partition_independent(spark, odd):
    raw = exports.trade_exports(spark, odd)
    once = ingest.processed_rows(raw, TRADES)
    assert _bag(once) == _bag(ingest.processed_rows(raw.repartition(7), TRADES))
    curated = ingest.curated_rows(once)
    assert _bag(ingest.curated_rows(curated)) == _bag(curated)


def test_reports_identical_under_repartitioning(spark, odd):
    raw = exports.trade_exports(spark, odd)
    a = reports.revenue_by_type(current.current_trades(raw)).collect()
    b = reports.revenue_by_type(current.current_trades(raw.repartition(5))).collect()
    # exact decimal sums: the doubles are bit-identical, not just close
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def _load_date_by_hand(path: str):
    segments = path.split("/")
    if segments and segments[-1].startswith("part-"):
        segments = segments[:-1]
    rest = "/".join(segments)
    runs = [m.group(0) for m in re.finditer(r"[0-9]+", rest) if len(m.group(0)) == 8]
    if not runs:
        return None
    d = runs[-1]
    try:
        return dt.date(int(d[:4]), int(d[4:6]), int(d[6:]))
    except ValueError:
        return None


def test_load_date_rule_matches_plain_reading(spark):
    rng = random.Random(11)
    pieces = ["raw", "transactions", "run-", "year=", "month=", "day=", "_", "-", ".csv", "part-", "x", "/"]
    paths = []
    for _ in range(3000):
        parts = []
        for _ in range(rng.randint(1, 8)):
            if rng.random() < 0.4:
                n = rng.choice([4, 6, 7, 8, 8, 8, 9, 12])
                parts.append("".join(rng.choice("0123456789") for _ in range(n)))
            elif rng.random() < 0.3:
                parts.append(f"{rng.randint(1990, 2030)}{rng.randint(0, 13):02d}{rng.randint(0, 32):02d}")
            else:
                parts.append(rng.choice(pieces))
        paths.append("".join(parts))
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = dict(df.select("p", path_load_date("p")).collect())
    for p in paths:
        assert got[p] == _load_date_by_hand(p), p
