"""Operators checked against brute-force versions on small built inputs."""

from __future__ import annotations

import datetime as dt
import random


from kwhlake.operators.components import component_sizes, connected_components
from kwhlake.operators.history import SNAPSHOT_DATES, build_history, merge_history, version_changes
from kwhlake.operators.latest import latest_by_load
from kwhlake.operators.skew import hot_key_lookup, hot_keys


def brute_components(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for node, value in edges:
        parent.setdefault(node, node)
        if value is not None:
            by_value.setdefault(value, []).append(node)
    for nodes in by_value.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"C{rng.randrange(60):03d}", rng.choice([None] + [f"V{v}" for v in range(45)])) for _ in range(120)]
    # a long chain: C100-C101 share X0, C101-C102 share X1, ...
    edges += [(f"C{100 + i}", f"X{i}") for i in range(20)] + [(f"C{101 + i}", f"X{i}") for i in range(20)]
    df = spark.createDataFrame(edges, "node string, value string")
    got = {r["node"]: (r["group_id"], r["group_size"])
           for r in component_sizes(connected_components(df, "node", "value"), "node").collect()}
    assert got == brute_components(edges)


def test_connected_components_take_few_shuffles(spark):
    """The driver keeps track of every task, so a round must not deal its rows out again and again."""
    df = spark.createDataFrame([(k, v) for k in range(20) for v in (k, k + 1)] + [(30, None)], "node long, value long")
    context = spark.sparkContext
    context.setJobGroup("components", "link a chain")
    try:
        got = {r["node"]: r["group_id"] for r in connected_components(df, "node", "value").collect()}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert got == {k: 0 for k in range(20)} | {30: 30}
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("components")]
    run = {s for j in jobs for s in j.stageIds if (i := tracker.getStageInfo(s)) and i.numCompletedTasks}
    assert len(run) <= 60



def test_latest_by_load_prefers_dated_then_greatest_file(spark):
    rows = [("A", None, "z.csv", 1), ("A", dt.date(2024, 1, 1), "a.csv", 2), ("A", dt.date(2024, 1, 1), "b.csv", 3),
            ("B", None, "a.csv", 4), ("B", None, "b.csv", 5)]
    df = spark.createDataFrame(rows, "k string, load_date date, source_file string, v int")
    got = {r["k"]: r["v"] for r in latest_by_load(df, "k").collect()}
    assert got == {"A": 3, "B": 5}


def _snapshots(spark, rows):
    return spark.createDataFrame(rows, "id string, name string, city string, load_date date")


D = dt.date


def test_history_versions_and_merge(spark):
    rows = [("A", "x", "L", D(2023, 1, 1)), ("A", "x", "L", D(2023, 4, 1)), ("A", "y", "L", D(2023, 7, 1)),
            ("A", "x", "L", D(2023, 10, 1)), ("B", "b", "C", D(2023, 4, 1)), ("B", "b", "C", D(2023, 10, 1)),
            ("C", "c1", "L", D(2023, 7, 1)), ("C", "c2", "L", D(2023, 7, 1)), ("D", "d", "L", None)]
    full = build_history(_snapshots(spark, rows), "id", ["name", "city"], ["name", "city"])
    got = sorted(tuple(r) for r in full.collect())
    assert got == [
        ("A", "x", "L", D(2023, 1, 1), D(2023, 7, 1), False),
        ("A", "x", "L", D(2023, 10, 1), None, True),
        ("A", "y", "L", D(2023, 7, 1), D(2023, 10, 1), False),
        ("B", "b", "C", D(2023, 4, 1), None, True),
        ("C", "c1", "L", D(2023, 7, 1), D(2023, 7, 1), False),
        ("C", "c2", "L", D(2023, 7, 1), None, True),
    ]
    early = [r for r in rows if r[3] is not None and r[3] <= D(2023, 4, 1)]
    late = [r for r in rows if r[3] is not None and r[3] > D(2023, 4, 1)]
    stored = build_history(_snapshots(spark, early), "id", ["name", "city"], ["name", "city"], with_dates=True)
    merged = merge_history(stored, _snapshots(spark, late), "id", ["name", "city"], ["name", "city"])
    assert sorted(tuple(r) for r in merged.drop(SNAPSHOT_DATES).collect()) == got


def test_hot_key_lookup_equals_plain_join(spark):
    rng = random.Random(3)
    # one key holds a third of the rows, as a wholesale counterparty would
    keys = ["HOT"] * 300 + [f"K{rng.randrange(50)}" for _ in range(600)] + [None] * 5
    fact = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id int, k string")
    dim = spark.createDataFrame([("HOT", "h")] + [(f"K{i}", f"v{i}") for i in range(40)], "dk string, attr string")
    assert hot_keys(fact, "k", 0.05) == ["HOT"]
    for how in ("left", "inner"):
        want = sorted(tuple(r) for r in fact.join(dim, fact["k"] == dim["dk"], how).collect())
        got = sorted(tuple(r) for r in hot_key_lookup(fact, dim, "k", "dk", how, hot_share=0.05).collect())
        assert got == want


def test_hot_key_split_broadcasts_only_hot_rows(spark):
    fact = spark.createDataFrame([(i, "HOT" if i % 2 else f"K{i}") for i in range(200)], "id int, k string")
    dim = spark.createDataFrame([("HOT", "h")] + [(f"K{i}", "v") for i in range(200)], "dk string, attr string")
    plan = hot_key_lookup(fact, dim, "k", "dk", "left", hot_share=0.1)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan.lower()


def test_update_history_job(spark, workdir):
    import os

    from kwhlake.plans.quality import client_history, read_history, update_history

    def snap(rows):
        return spark.createDataFrame(rows, "client_id string, id_type string, identification string, "
                                           "client_name string, city string, client_type string, "
                                           "contract_start_date date, year int, month int, day int")

    base = ("DNI", "1", "Ana", "Lima", "residential", D(2022, 1, 1))
    first = [("C1",) + base + (2023, 1, 1), ("C2",) + base + (2023, 1, 1)]
    second = [("C1",) + base + (2023, 4, 1), ("C2", "DNI", "1", "Ana", "Cusco", "residential", D(2022, 1, 1), 2023, 4, 1)]
    path = os.path.join(workdir, "history")
    update_history(spark, path, snap(first))
    latest = update_history(spark, path, snap(second))
    got = sorted(map(tuple, read_history(spark, latest).collect()), key=repr)
    want = sorted(map(tuple, client_history(snap(first + second)).collect()), key=repr)
    assert got == want
    # The same snapshots again, and a write that broke off, change nothing.
    assert update_history(spark, path, snap(first + second)) == latest
    os.makedirs(os.path.join(path, "v00000009"))
    assert update_history(spark, path, snap(second)) == latest
    late = [("C1", "DNI", "1", "Ana", "Puno", "residential", D(2022, 1, 1), 2023, 2, 1)]
    after = update_history(spark, path, snap(late))
    assert after.endswith("v00000010")
    assert sorted(map(tuple, read_history(spark, after).collect()), key=repr) == \
        sorted(map(tuple, client_history(snap(first + second + late)).collect()), key=repr)


def test_late_snapshots_merge_to_the_history_of_all(spark):
    rng = random.Random(11)
    rows = sorted({(f"K{rng.randrange(25)}", rng.choice("ab"), rng.choice("xy"), D(2023, rng.randrange(1, 13), 1)) for _ in range(260)})
    attributes = (["name", "city"], ["name", "city"])
    whole = sorted(map(tuple, build_history(_snapshots(spark, rows), "id", *attributes).collect()), key=repr)
    for _ in range(3):
        early = [r for r in rows if rng.random() < 0.6]
        late = [r for r in rows if r not in early] + early[:5]
        stored = build_history(_snapshots(spark, early), "id", *attributes, with_dates=True)
        merged = merge_history(stored, _snapshots(spark, late), "id", *attributes)
        assert sorted(map(tuple, merged.drop(SNAPSHOT_DATES).collect()), key=repr) == whole
        before = {(r["id"], r["name"], r["city"], r["valid_from"]): r["valid_to"] for r in stored.collect()}
        for r in version_changes(merged, stored, "id", attributes[0]).collect():
            known = (r["id"], r["name"], r["city"], r["valid_from"])
            assert r["change"] == ("new" if known not in before else "unchanged" if before[known] == r["valid_to"] else "revised")
        again = merge_history(merged, _snapshots(spark, late), "id", *attributes)
        assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)
