"""The corpus operators against plain Python on small texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kwhlake.llm import fingerprint, jaccard_join, language, mixing, packing, pii, quality, secrets, toxicity, warc

# Null, empty and blank texts, a repeated one, symbols only, characters beyond 16 bits, one very long word.
ODD = [None, "", " \t\n", "one two", "one two", "#$%", "😀 a 😀", "x" * 100_000, "a b c " * 300]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None, None if i % 2 else "s", i) for i, t in enumerate(ODD)] + [(None, "no id", "en", "s", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long")


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    scores, stay = rng.normal(size=5), rng.normal(size=(2, 2))

    def brute(s):
        weights = {y: np.exp(np.dot(y, s) + sum(stay[a, b] for a, b in zip(y, y[1:]))) for y in itertools.product((0, 1), repeat=len(s))}
        return sum(w * np.array(y) for y, w in weights.items()) / sum(weights.values())

    got = toxicity.marginals(scores, np.array([1, 0, 0, 1, 0], bool), stay)
    assert np.allclose(got, np.concatenate([brute(scores[:3]), brute(scores[3:])]))


def test_toxic_words_are_found_with_offsets(spark, odd_docs):
    filler = ["the sun is warm", "rain falls on hills", "we read long books", "cats sleep at noon"]
    rows = [(f"{filler[i % 4]} number {i} " + ("vilest thing" if i % 2 else "kind thing"), i % 2) for i in range(80)]
    tagger = toxicity.train_tagger(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([(1, "a vilest day"), (2, "a warm day")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in toxicity.tag_toxic(docs, tagger).collect()}
    assert got[1]["score"] > 0.7 > 0.3 > got[2]["score"]
    assert got[1]["toxic_spans"] == "2:8"
    scores = [r["score"] for r in toxicity.tag_toxic(odd_docs, tagger).collect()]  # replaces the column of that name
    assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)
    nothing = toxicity.train_tagger(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.tag_toxic(docs, nothing).agg(F.max("score")).first()[0] < 0.01


def test_copies_of_a_toxic_text_do_not_displace_others(spark):
    # Made-up texts; the repeated one has a smaller hash than all others.
    rows = [(f"the sun is warm number {i} " + ("vilest thing" if i % 2 else "kind thing"), i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "text string, toxic int")
    other = spark.range(5000).selectExpr("concat('rain falls on hills ', id) as text", "1 as toxic").orderBy(F.xxhash64("text")).limit(1)
    copies = other.crossJoin(spark.range(3000)).select("text", "toxic")
    tagger = toxicity.train_tagger(docs.unionByName(copies))
    assert toxicity.tag_toxic(spark.createDataFrame([("a vilest day",)], "text string"), tagger).first()["toxic_spans"] == "2:8"


def test_personal_data_plain_and_disguised():
    text = "mail a_b@c-d.example.org, host 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, call +1 (017) 555-7713."
    spans = {k: [text[a:b] for a, b in v] for k, v in pii.plain_spans(text).items()}
    assert spans["email"] == ["a_b@c-d.example.org"] and spans["ip"] == ["10.0.0.255"]
    assert spans["card"] == ["4111 1111 1111 1111"] and spans["phone"] == ["+1 (017) 555-7713"]
    for disguised, kind, found in [("to jane (at) mail (dot) org now", "email", "jane (at) mail (dot) org"),
                                   ("jаne@mail.org", "email", "jаne@mail.org"),
                                   ("call +one two three four five six seven eight nine", "phone", "+one two three four five six seven eight nine")]:
        assert [(k, disguised[a:b]) for k, a, b in set(pii.disguised_spans(disguised))] == [(kind, found)]


def test_each_disguise_alone_is_found_in_an_ascii_text(spark):
    # Made-up addresses and numbers.
    disguises = ["john at example.com", "john @ example.com", "john@example dot com", "john [at] example.com", "john at\x0bexample.com",
                 "+1 five 5 five 0 one 2 three 4 five 6", "+one two three four five six seven eight nine", "4111.1111.1111.1111"]
    docs = spark.createDataFrame([(i, f"then: {x} (or later)") for i, x in enumerate(disguises)], "doc_id long, text string")
    for r in pii.find_pii(docs).collect():
        assert [r["text"][s["start"]:s["end"]] for s in r["pii_extra"]] == [disguises[r["doc_id"]]]


def test_every_operator_takes_odd_rows_and_empty_tables(odd_docs):
    model = language.train_language_model(odd_docs.filter("lang is not null"))
    runs = [pii.find_pii, quality.judge_quality, secrets.find_secrets, lambda d: language.predict_language(d, model),
            lambda d: mixing.plan_mix(mixing.with_size(d)), jaccard_join.similar_groups]
    for run in runs:
        assert run(odd_docs).count() == 10
        assert run(odd_docs.limit(0)).count() == 0


def test_archive_round_trip(spark, workdir):
    pages = {1: "same", 2: "same", 3: "other é\r\n\r\nWARC/1.1\r\n", 4: None, 5: ""}
    rows = spark.createDataFrame([(k, f"http://x/{k}\r\nbad", v) for k, v in pages.items()], "page_id long, url string, html string")
    path = os.path.join(workdir, "archive")
    warc.write_warc(warc.archive_records(rows), path)
    got = {int(re.findall("[0-9]+", r["record_id"])[0]): r for r in warc.read_warc(spark, path).collect()}
    assert {k: r["record_type"] for k, r in got.items()} == {1: "revisit", 2: "response", 3: "response", 4: "revisit", 5: "response"}
    assert got[1]["refers_to"] == got[2]["record_id"]
    for k, html in pages.items():
        payload = (html or "").encode()
        assert got[k]["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[k]["payload"] == (payload if got[k]["record_type"] == "response" else None)
    wanted = warc.read_warc(spark, path, ["record_id", "record_type"]).filter("record_type = 'revisit'")
    assert wanted.count() == 2


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "case when id < 40 then 'b' when id % 3 = 0 then null else 'a' end as source",
                                        "1 + id % 50 as size")
    plan = mixing.plan_mix(docs).cache()
    for r in plan.groupBy("source").agg(F.first("target").alias("t"), F.first("source_size").alias("s"), F.sum("taken").alias("n")).collect():
        assert abs(r["n"] - r["t"]) <= 50 and r["t"] <= 3 * r["s"]
    assert plan.agg(F.max("copies")).first()[0] <= 3
    assert plan.exceptAll(mixing.plan_mix(docs.repartition(7))).count() == 0


def test_packing_is_exact_and_tight(spark):
    assert sum(k * n for k, n in packing.fullest({5: 3, 7: 1, 3: 2}, 16).items()) == 16
    rng = np.random.default_rng(1)
    counts = {int(k): int(n) for k, n in zip(*np.unique(rng.integers(1, 65, 500), return_counts=True))}
    plan = packing.plan_sequences(counts, 64)
    used = {}
    for chosen, times in plan:
        assert sum(k * n for k, n in chosen.items()) <= 64
        for k, n in chosen.items():
            used[k] = used.get(k, 0) + n * times
    assert used == counts
    assert sum(t for _, t in plan) <= 1.03 * sum(k * n for k, n in counts.items()) / 64 + 1


def test_tokens_by_word_equal_tokens_of_whole_texts(spark, odd_docs):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    whole = tokenizers.Tokenizer.from_str(content)
    docs = odd_docs.filter("doc_id is not null")
    layout = packing.pack(packing.token_pieces(docs, content, 128), 128).collect()
    got = {(r["doc_id"], r["start"]): (r["length"], r["ids_crc32"]) for r in layout}
    for i, text in enumerate(ODD):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids), 128):
            assert got.pop((i, at)) == (len(ids[at:at + 128]), zlib.crc32(ids[at:at + 128].tobytes()))
    assert not got


def test_entropy_and_allow_list(spark):
    # Made-up strings, no real credentials.
    rows = [(1, "key Zk9fQ2xT7vB1mN4pR8sW0yA3 end"), (2, "gggggggggggggggggggg1111"), (3, "EXAMPLEk9fQ2xT7vB1mN4pR8sW0"), (4, 'token = "abcdef123"')]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (len(r["secrets"]), len(r["random_strings"])) for r in secrets.find_secrets(docs).collect()}
    assert got == {1: (0, 1), 2: (0, 0), 3: (0, 0), 4: (1, 0)}
    assert secrets.redact(docs).filter("doc_id = 1").first()["text"] == "key [secret] end"


def test_fingerprints_follow_edits(spark, odd_docs):
    words = [f"w{i * 7919 % 1000}" for i in range(400)]
    texts = [" ".join(words), " ".join(words[:300] + words[:100]), " ".join(words[200:] + words[:200]), " ".join(f"v{i}" for i in range(400))]
    docs = spark.createDataFrame([(texts[0], t) for t in texts], "a string, b string")
    for name in "ab":
        docs = fingerprint.with_fingerprint(docs, name, f"f{name}")
    same, edited, moved, other = [r[0] for r in docs.select(fingerprint.likeness("fa", "fb")).collect()]
    assert same == 1 and other == 0 and 0.3 < edited < 1 and 0.3 < moved < 1
    rows, order = fingerprint.beside_next(odd_docs, rows_per_range=2)
    pairs = rows.withColumn("next", F.lead("text").over(order)).filter("not __ghost").orderBy(F.col("doc_id").asc_nulls_first()).collect()
    assert [r["next"] for r in pairs] == [r["text"] for r in pairs[1:] + pairs[:1]]


def test_fingerprints_of_near_copies_of_different_lengths(spark):
    text = " ".join(f"w{i * 7919 % 1000}" for i in range(60))
    docs = spark.createDataFrame([(text[:n], text[:n + 2]) for n in (20, 62, 199, 250)], "a string, b string")
    for name in "ab":
        docs = fingerprint.with_fingerprint(docs, name, f"f{name}")
    assert all(r[0] > 0.7 for r in docs.select(fingerprint.likeness("fa", "fb")).collect())


@pytest.mark.parametrize("load", [6000, 3])
def test_similar_groups_equal_brute_force(spark, monkeypatch, load):
    monkeypatch.setattr(jaccard_join, "REGION_LOAD", load)  # 3: regions are split by pivots and blocks
    rng = np.random.default_rng(2)
    texts = []
    for family in range(4):
        base = [f"f{family}w{i}" for i in range(120)]
        for _ in range(12):
            own = list(base)
            for at in rng.integers(0, 120, rng.integers(0, 4)):
                own[at] = f"e{rng.integers(1e9)}"
            texts.append(" ".join(own))
    texts += ["a b", "A  b", "", texts[0].upper()]
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := t.lower().split()) else set() for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    label[i] = min(label[i], label[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [80, 90])
def test_parts_of_similar_sets_meet(percent):
    rng = np.random.default_rng(3)
    for size in (12, 40, 300):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        for gone in range(1, size * (100 - percent) // 100 + 1):
            both, spare = jaccard_join.part_keys([a, a[gone:]], percent)
            # Any order of the parts will do, as long as both sets leave out parts from its end.
            rank = dict(zip(np.unique(np.concatenate(both)), rng.permutation(len(np.unique(np.concatenate(both))))))
            kept = []
            for keys, most in zip(both, spare):
                for odd in (0, 1):
                    own = sorted((k for k in keys if k % 2 == odd), key=rank.get)
                    kept.append(set(own[:max(0, len(own) - most[odd])]))
            assert kept[0] & kept[2] or kept[1] & kept[3]


def test_maps_never_part_similar_sets():
    rng = np.random.default_rng(5)
    base = np.unique(rng.integers(0, 2**63, 400).astype(np.uint64))
    # Similar sets of different sizes, unrelated ones, and ones that share a passage of 100 shingles.
    sets = [base[k:] for k in range(0, 80, 7)] + [np.unique(rng.integers(0, 2**63, 300).astype(np.uint64)) for _ in range(5)]
    sets += [np.unique(np.concatenate([base[:100], x])) for x in sets[-5:]]
    label = jaccard_join.may_be_linked(np.array([len(s) for s in sets]), [jaccard_join.parity_map(s) for s in sets], 80)
    assert (label[:12] == 0).all()
    assert len(set(label[12:])) == 10 and 0 not in label[12:]
    chain = [base[k:k + 300] for k in (60, 0, 30, 90)]  # only neighbours are alike
    label = jaccard_join.may_be_linked(np.full(4, 300), [jaccard_join.parity_map(s) for s in chain], 80)
    assert (label == 0).all()


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(4)
    syllables = {"aa": ["lo", "mi", "ra", "ne"], "bb": ["sch", "unk", "eit", "ber"]}
    rows = [(k, " ".join("".join(rng.choice(s, 3)) for _ in range(30))) for k, s in syllables.items() for _ in range(40)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.monotonically_increasing_id())
    model = language.train_language_model(docs.filter("n % 2 = 0"))
    assert language.predict_language(docs.filter("n % 2 = 1"), model).filter("lang <> lang_pred").count() == 0
    blank = spark.createDataFrame([(None,), ("12 !",)], "text string")
    assert {r["lang_pred"] for r in language.predict_language(blank, model).collect()} == {"und"}


def test_language_of_a_text_does_not_depend_on_its_length(spark):
    # Made-up languages with many distinct n-grams: each prefers one half of the alphabet, and neither avoids the other.
    rng = np.random.default_rng(5)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    chance = {"aa": np.repeat([1.4, 0.6], 13) / 26, "bb": np.repeat([0.6, 1.4], 13) / 26}

    def write(lang, words):
        return " ".join("".join(w) for w in rng.choice(letters, (words, 5), p=chance[lang]))

    model = language.train_language_model(spark.createDataFrame([(k, write(k, 200)) for k in chance for _ in range(60)], "lang string, text string"))
    texts = [(k, write(k, n)) for k in chance for n in (300, 3000, 100_000)]
    got = language.predict_language(spark.createDataFrame(texts, "lang string, text string"), model).collect()
    assert all(r["lang"] == r["lang_pred"] and r["score"] > 0.7 for r in got)


def test_copies_of_a_text_do_not_change_the_language_model(spark):
    docs = spark.range(60).selectExpr("if(id % 2 = 0, 'aa', 'bb') as lang", "concat(if(id % 2 = 0, 'lomi rane ', 'schunk eit '), id) as text")
    copies = docs.limit(1).crossJoin(spark.range(500)).select("lang", "text")
    first, second = [language.train_language_model(d, per_language=20) for d in (docs, docs.unionByName(copies))]
    assert np.allclose(first.weights, second.weights)


def test_sliding_entropy_equals_counting_each_window(spark):
    values = ["ab" * 12, "a" * 25, "abcdefghijklmnopqrstuvwxyz", "0123456789" * 3 + "aaaaaaaaaaaaaaaaaaaaa"]

    def highest(v):
        windows = [v[i:i + 20] for i in range(len(v) - 19)]
        return max(-sum(w.count(c) / 20 * np.log2(w.count(c) / 20) for c in set(w)) for w in windows)

    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", F.expr(secrets.highest_entropy("v")).alias("bits")).collect()
    assert np.allclose([r["bits"] for r in rows], [highest(r["v"]) for r in rows])


def test_plain_identifiers_equal_the_written_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = np.random.default_rng(5)
    for alphabet in ("a@@.b_ ", "129.. a@", "+1 2(3)-45."):
        for _ in range(3000):
            text = "".join(rng.choice(list(alphabet), rng.integers(0, 30)))
            found = pii.plain_spans(text)
            assert found["email"] == [m.span() for m in email.finditer(text)]
            assert found["ip"] == [m.span() for m in ip.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]


def test_long_runs_are_read_in_one_pass(spark):
    texts = ["1" * 5000 + ".1.1.1", "7" * 1_000_000, "x" * 1_000_000 + "@", "x." * 300_000 + "@y", "one " * 100_000, "a at b" + " dot c" * 50_000]
    got = pii.find_pii(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), keep=["doc_id"])
    started = time.monotonic()
    assert {r["doc_id"]: len(r["pii_plain"]) for r in got.collect()} == {i: 0 for i in range(len(texts))}
    assert time.monotonic() - started < 60
