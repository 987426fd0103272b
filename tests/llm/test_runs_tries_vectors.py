"""Periodic runs, prefix tries and the vector index against plain Python, on data made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from kwhlake.llm import periodic_runs, prefix_trie, queries, vector_index


def plain_runs(words, shortest=24, cycles=3):
    found = {}
    for p in range(1, len(words) // cycles + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(shortest, cycles * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def test_runs_equal_a_scan_of_every_lag():
    rng = np.random.default_rng(1)
    texts = []
    for _ in range(300):
        words = rng.integers(0, rng.choice([1, 2, 3, 50]), rng.integers(0, 500))
        for _ in range(rng.integers(0, 3)):
            if len(words) > 30:
                start, period = rng.integers(0, len(words)), rng.integers(1, len(words) // 3 + 1)
                for i in range(start, min(len(words), start + int(period * rng.uniform(2, 6)))):
                    words[i] = words[start + (i - start) % period]
        texts.append(words)
    owner, found = periodic_runs.runs_of_texts(np.array([len(t) for t in texts]), np.concatenate(texts), 24, 3)
    for i, text in enumerate(texts):
        assert [tuple(r) for r in found[owner == i].tolist()] == plain_runs(text.tolist())


def test_runs_collapse_to_one_period(spark):
    loop = "all work and no play " * 9
    rows = [(1, f"once\n{loop} then"), (2, None), (3, ""), (4, " \t"), (5, "x " * 100_000), (5, "x " * 100_000), (None, "short")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int")
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert got[1]["collapsed"] == "once all work and no play then" and [tuple(r) for r in got[1]["runs"]] == [(1, 45, 5)]
    assert [got[i]["collapsed"] for i in (2, 3, 4, 5, None)] == ["", "", "", "x", "short"]
    report = {r["doc_id"]: tuple(r)[1:6] for r in queries.periodic_documents(docs).collect()}
    assert report[1] == (1, 1, 45, 5, 9000) and report[2] == (0, None, None, None, None)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def plain_trie(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(all(m[:len(n)] != n or m == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), leaves, saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("deepest", [0, 1, 2, 3, 9, 20])
def test_trie_equals_plain_prefixes(spark, deepest):
    rng = np.random.default_rng(deepest)
    conversations = {int(c) * 5000: [(str(rng.choice(["user", "bot"])), "ab"[:rng.integers(0, 3)]) for _ in range(rng.integers(0, deepest + 1))]
                     for c in range(-3, 60)}
    rows = spark.createDataFrame(list(conversations.items()), "conv_id long, turns array<struct<role:string,text:string>>")
    assert sorted(map(tuple, prefix_trie.prefix_trie(rows).collect()), key=str) == plain_trie(conversations)


def test_trie_of_odd_conversations(spark):
    kind = "conv_id long, turns array<struct<role:string,text:string>>, depth string"
    rows = spark.createDataFrame([(1, None, "x"), (2, [(None, None)], "x"), (3, [("", "")], "x"), (3, [("", ""), ("a", "b")], "x"), (None, [("a", "b")], "x")], kind)
    got = prefix_trie.prefix_trie(rows).orderBy("depth").collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"]) for r in got] == [(1, 0, 3), (2, 1, 2), (3, 2, 1)]
    assert prefix_trie.prefix_trie(rows.limit(0)).count() == 0


def plain_groups(rows, least):
    """(links, smallest id of the group) per vector id."""
    def unit(v):
        ok = v and not any(x is None or not np.isfinite(x) for x in v) and any(v)
        return np.array(v, float) / np.linalg.norm(v) if ok else None
    units = {i: (label, unit(v)) for i, v, label in rows}
    near = {i: [j for j, (m, w) in units.items() if j != i and u is not None and w is not None and label is not None and m == label and u @ w >= least]
            for i, (label, u) in units.items()}
    low = {i: i for i in units}
    for _ in units:
        low = {i: min([low[i], *(low[j] for j in near[i])]) for i in units}
    return {i: (len(near[i]), low[i]) for i in units}


@pytest.mark.parametrize("block", [8, 4096])
def test_vector_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_index, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_index, "PROBE_ROWS", 3 * block)
    monkeypatch.setattr(vector_index, "LIST_ROWS", 40)
    rng = np.random.default_rng(3)
    heads = rng.normal(size=(40, 16))
    vectors = [(heads[k] + rng.normal(size=16) * rng.choice([0.1, 0.25, 0.35])).astype(np.float32).tolist() for k in rng.integers(0, 40, 300)]
    vectors += vectors[:30] + [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] * 16, [3e38] * 16, [1.0] * 16]
    rows = [(i, v, None if i % 50 == 7 else int(i % 3 == 0)) for i, v in enumerate(vectors)]
    got = vector_index.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    want = plain_groups(rows, 0.93)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got.collect()}
    assert found.keys() == want.keys()
    links = sum(n for n, _ in want.values())
    assert links > 300 and sum(n for n, _ in found.values()) >= 0.99 * links and all(found[i][0] <= want[i][0] for i in want)
    assert sum(found[i] == want[i] for i in want) >= 0.97 * len(want)


def test_searched_lists_join_groups_across_slices(monkeypatch):
    monkeypatch.setattr(vector_index, "QUERIES_AT_ONCE", 7)
    angles = np.random.default_rng(4).permutation(np.concatenate([np.arange(60) * 0.05, 4 + np.arange(20) * 0.05]))
    rows = np.stack([np.cos(angles), np.sin(angles)], 1)
    quantisers = vector_index.Quantisers(rows, 1)
    codes, errors = quantisers.encode(rows, np.zeros(80, int))
    found, root = vector_index.search_list(rows, np.ones(80, int), np.arange(80) % 4 > 0, np.ones(80, bool), codes, errors, 0, quantisers, np.cos(0.12))
    near = (rows @ rows.T >= np.cos(0.12)) & ~np.eye(80, dtype=bool) & ((np.arange(80) % 4 > 0)[:, None] | (np.arange(80) % 4 > 0))
    assert (found == near.sum(axis=1)).all() and len(set(root)) == 2


def test_no_usable_vectors(spark):
    rows = spark.createDataFrame([(1, None, 2), (2, [0.0], 2)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, vector_index.similar_vectors(rows).collect())) == [(1, 0, 1), (2, 0, 2)]
    assert vector_index.similar_vectors(rows.limit(0)).count() == 0
