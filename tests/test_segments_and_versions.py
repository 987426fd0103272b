"""Segments of clients by hour of demand, and trades beside the counterparty versions of their day."""

from __future__ import annotations

import datetime as dt
import math

from kwhlake.plans import point_in_time, queries, segments

TRADE = ("transaction_id string, transaction_date timestamp_ntz, transaction_type string, entity_id string, quantity_kwh double, "
         "price_per_kwh double, energy_type string, total_amount double")


def trade(number, day, who, q=1.0, kind="venta"):
    return (f"TRX{number}", day, kind, who, q, 1.0, "wind", q)


def test_clients_are_grouped_by_hour_not_by_amount(spark):
    rows = []
    for n in range(40):  # clients buy mostly at 1, 7, 13 or 19 o'clock, in very different amounts
        hour = 1 + 6 * (n % 4)
        rows += [trade(2 * n, dt.datetime(2024, 1, 1, hour), f"CLI{n}", 9.0 * 10 ** (n % 3)),
                 trade(2 * n + 1, dt.datetime(2024, 1, 2, hour + n % 2), f"CLI{n}", 10.0 ** (n % 3))]
    rows += [trade(900, dt.datetime(2024, 1, 1), "CLI0", 1e6, "compra"), trade(901, dt.datetime(2024, 1, 1), "nobody"),
             trade(902, dt.datetime(2024, 1, 1), "CLI99", 0.0)]
    c = spark.createDataFrame([(f"CLI{n}",) for n in [*range(40), 99]], "client_id string")
    got = {int(r["client_id"][3:]): r for r in segments.client_load_segments(spark.createDataFrame(rows, TRADE), c).collect()}
    assert sorted(got) == list(range(40)) and {r["segment"] for r in got.values()} == {1, 2, 3, 4}
    assert all(len({got[n]["segment"] for n in range(k, 40, 4)}) == 1 for k in range(4))
    assert got[1]["energy_kwh"] == 100.0 and all(r["distance"] < 1e-9 for r in got.values())


def test_few_or_no_profiles(spark):
    c = spark.createDataFrame([("A",), ("B",), ("C",)], "client_id string")
    one, two = dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 2)
    for rows, expected in (([], 0), ([trade(1, one, "A")], 1), ([trade(1, one, "A"), trade(2, one, "B"), trade(3, two, "C")], 2)):
        got = segments.client_load_segments(spark.createDataFrame(rows, TRADE), c).collect()
        assert len(got) == len(rows) and len({r["segment"] for r in got}) == expected


def test_segments_of_the_landed_clients_are_nearest(spark, sf_small):
    tx, c = queries._tx(spark, sf_small), queries._clients(spark, sf_small)
    profiles = {r["client_id"]: r["profile"] for r in segments.hourly_shares(tx, c).collect()}
    got = {r["client_id"]: r for r in queries.client_load_segments(spark, sf_small).collect()}
    assert set(got) == set(profiles)
    members = {s: [profiles[i] for i, r in got.items() if r["segment"] == s] for s in (1, 2, 3, 4)}
    centres = {s: [sum(x) / len(m) for x in zip(*m)] for s, m in members.items()}
    away = {i: {s: math.dist(profiles[i], centre) for s, centre in centres.items()} for i in got}
    assert all(math.isclose(r["distance"], away[i][r["segment"]], abs_tol=1e-9) for i, r in got.items())
    assert sum(min(away[i].values()) < away[i][r["segment"]] - 1e-9 for i, r in got.items()) <= len(got) / 100


def test_trades_keep_the_version_of_their_day(spark):
    day = dt.date
    clients = spark.createDataFrame([("X", "DNI", "1", "n", city, "home", day(2020, 1, 1), start) for city, start in
                                     (("b", day(2024, 1, 1)), ("a", day(2024, 1, 1)), ("c", day(2024, 2, 1)))] + [("P", "DNI", "1", "n", "z", "home", day(2020, 1, 1), day(2024, 1, 1))],
                                    "client_id string, id_type string, identification string, client_name string, city string, client_type string, "
                                    "contract_start_date date, valid_from date")
    providers = spark.createDataFrame([("P", "p", "wind", 5.0, "North", day(2020, 1, 1), day(2024, 1, 1))],
                                      "provider_id string, provider_name string, energy_type string, capacity_mw double, region string, "
                                      "contract_start_date date, valid_from date")
    tx = spark.createDataFrame([trade(1, dt.datetime(2023, 5, 1), "X"), trade(2, dt.datetime(2024, 1, 31, 23, 59), "X"), trade(3, dt.datetime(2024, 2, 1), "X"),
                                trade(4, dt.datetime(2024, 2, 1), "P"), trade(5, dt.datetime(2024, 2, 1), "x")], TRADE)
    for hot in ([], ["X"]):
        got = point_in_time.point_in_time_trades(tx, clients, providers, hot).orderBy("transaction_id").collect()
        assert [(r["counterparty_kind"], r["city"], r["region"]) for r in got] == [
            ("client", "a", None), ("client", "b", None), ("client", "c", None), ("provider", None, "North"), ("unknown", None, None)]
