"""Approximate reports against exact answers, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kwhlake.plans import catalog
from kwhlake.plans import queries as Q


def test_approx_distinct_buyers_within_bound(spark, sf_mid):
    got = {r["month"]: (r["sales"], r["approx_buyers"])
           for r in Q.approx_distinct_buyers_by_month(spark, sf_mid).collect()}
    exact = {r["month"]: (r["sales"], r["buyers"]) for r in
             Q.client_monthly_consumption(spark, sf_mid).groupBy("month")
             .agg(F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("buyers")).collect()}
    assert got.keys() == exact.keys()
    for month, (sales, buyers) in exact.items():
        assert got[month][0] == sales
        assert abs(got[month][1] - buyers) <= max(2, 0.03 * buyers)


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    tx = Q.current_trades(spark, sf_mid)
    prices = {}
    for r in tx.select("energy_type", "price_per_kwh").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in Q.approx_price_quantiles(spark, sf_mid).collect():
        values = sorted(prices[r["energy_type"]])
        n = len(values)
        assert r["trades"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["energy_type"], q)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["total_energy_by_type", "top_clients", "provider_analysis", "enriched_trades",
                                  "trade_duplicate_summary", "raw_to_processed_trades", "current_trades"])
def test_no_python_in_plans(spark, sf_small, name):
    plan = _plan(getattr(Q, name)(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, sf_small):
    plan = _plan(Q.pending_ingest_files(spark, sf_small))
    assert "PushedFilters: [IsNotNull(dataset), EqualTo(dataset,transactions)]" in plan
    report = _plan(Q.clients_by_type_city(spark, sf_small))
    assert "ReadSchema: struct<client_id:string,id_type:string" in report


def test_top_clients_is_a_bounded_top_k(spark, sf_small):
    assert "TakeOrderedAndProject" in _plan(Q.top_clients(spark, sf_small))


def test_reports_preaggregate_before_joining(spark, sf_small):
    plan = Q.provider_analysis(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join LeftOuter")
    assert join_at >= 0 and "Aggregate [entity_id" in plan[join_at:]


def test_whole_rows_are_counted_after_the_shuffle(spark, sf_small):
    # Counted before it, the distinct rows of a whole split would lie in one task's memory.
    plan = _plan(Q.trade_validation_counts(spark, sf_small))
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.rindex("Exchange"):]


def test_landed_rows_get_their_load_date_by_file(spark):
    # Made-up paths: two rows of one dated file, one of another that day, one undated.
    rows = spark.createDataFrame([("x/20230105_a.csv",)] * 2 + [("x/20230105_b.csv",), ("x/c.csv",)], "source_file string")
    counts = catalog.rows_by_load_date(rows, F.col("source_file"))
    assert {(r["load_date"], r["rows"]) for r in counts.collect()} == {(dt.date(2023, 1, 5), 3), (None, 1)}
    assert "hashpartitioning(source_file" in _plan(counts)
