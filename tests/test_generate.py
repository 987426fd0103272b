"""Generated sample exports: schemas, domains and independence from partitioning."""

from __future__ import annotations

from kwhlake.sources.generate import (CITIES, ENERGY_TYPES, generate_clients, generate_providers,
                                      generate_transactions)


def test_generation_is_partition_independent(spark):
    a = generate_transactions(spark, 500)
    b = generate_transactions(spark, 500).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_domains(spark):
    p = generate_providers(spark).collect()
    c = generate_clients(spark).collect()
    t = generate_transactions(spark).collect()
    assert len(p) == 50 and len(c) == 200 and len(t) == 1000
    assert {r["energy_type"] for r in p} <= set(ENERGY_TYPES)
    assert {r["city"] for r in c} <= set(CITIES)
    assert all(100 <= r["quantity_kwh"] <= 10000 and 0.05 <= r["price_per_kwh"] <= 0.15 for r in t)
    ids = {r["provider_id"] for r in p} | {r["client_id"] for r in c}
    assert {r["entity_id"] for r in t} <= ids
    assert all(len(r["identification"]) == 8 for r in c)
