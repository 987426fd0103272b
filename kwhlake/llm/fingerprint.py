"""Text fingerprints that follow edit distance: order MinHash.

A text is read in units of two letters, which begin anew at each word, and every few
neighbouring units are a k-mer, numbered by how often it occurred before.  The k-mers
with the smallest hashes are selected, put back into text order, and neighbours are
hashed together.  Moving text around breaks such
pairs although the set of k-mers stays the same, so the share of common pairs
falls with edits, not only with changed words.  All of it is built-in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K, SELECTED = 3, 64
# Scripts without spaces are read letter by letter: an edit would shift all pairs behind it.
# These are the blocks of Thai and Lao, Burmese, Khmer, and Chinese and Japanese.
UNSPACED = r"\\u0E00-\\u0EFF\\u1000-\\u109F\\u1780-\\u17FF\\u2E80-\\u9FFF\\uF900-\\uFAFF\\x{20000}-\\x{3FFFF}"
UNIT = rf"(?:[{UNSPACED}]|[^\\s{UNSPACED}]{{1,2}})\\s*|\\s+"
EMPTY = "-"  # the fingerprint of an empty text
PLACE = f"{2**28 - 1}L"  # the bits for a k-mer's place in its text; more units than that don't fit in a row


def with_fingerprint(docs: DataFrame, text: str, name: str, k: int = K, selected: int = SELECTED) -> DataFrame:
    """Add the fingerprint of a text column: eight hexadecimal digits per hashed pair.

    Texts of every length are read alike, so near copies of different lengths compare.
    Texts of fewer than ``k`` units count as one k-mer; null and empty ones get ``-``.
    """
    grams = ", ".join(["x", *(f"get(__w, i + {j})" for j in range(1, k))])
    units = docs.withColumn("__w", F.expr(f"case when length({text}) > 0 then regexp_extract_all({text}, '{UNIT}', 0) else array() end"))
    # One number per k-mer, its hash above its place: plain numbers sort quickly, equal k-mers stand together in text order.
    rows = units.withColumn("__p", F.expr(f"""sort_array(slice(
        transform(__w, (x, i) -> (xxhash64({grams}) & ~{PLACE}) | i), 1, greatest(size(__w) - {k - 1}, least(size(__w), 1))))"""))
    # The first of equal k-mers keeps its hash; the n-th gets one of its own from its number.
    same = f"(x ^ get({{0}}, i - 1)) & ~{PLACE} = 0"
    rows = rows.withColumn("__again", F.expr(f"filter(__p, (x, i) -> {same.format('__p')})"))
    rows = rows.withColumn("__runs", F.expr(f"filter(transform(__again, (x, i) -> if({same.format('__again')}, -1, i)), i -> i >= 0)"))
    rows = rows.withColumn("__n", F.expr(f"""flatten(transform(__runs, (a, r) ->
        transform(slice(__again, a + 1, coalesce(get(__runs, r + 1), size(__again)) - a),
                  (x, n) -> (xxhash64(x & ~{PLACE}, n) & ~{PLACE}) | (x & {PLACE}))))"""))
    # Without the repeated ones, this many of the smallest hold enough others.
    firsts = f"slice(array_except(slice(__p, 1, {selected} + size(__again)), __again), 1, {selected})"
    rows = rows.withColumn("__least", F.expr(f"slice(sort_array(concat({firsts}, __n)), 1, {selected})"))
    rows = rows.withColumn("__m", F.expr(f"""transform(sort_array(transform(__least,
        x -> named_struct('i', x & {PLACE}, 'h', x & ~{PLACE}))), x -> x.h)"""))
    pairs = f"""case when size(__m) = 0 then '{EMPTY}' else array_join(transform(
        if(size(__m) = 1, __m, slice(__m, 1, size(__m) - 1)),
        (x, i) -> lpad(lower(hex(xxhash64(x, get(__m, i + 1)) & 4294967295)), 8, '0')), '') end"""
    return rows.withColumn(name, F.expr(pairs)).drop("__w", "__p", "__again", "__runs", "__n", "__least", "__m")


def likeness(a: str, b: str) -> Column:
    """Share of common pairs of two fingerprints: 1 for equal ones, 0 for unrelated ones."""
    cut = "regexp_extract_all({0}, '([0-9a-f]{{8}}|-)')"
    return F.expr(f"""if({a} = {b}, 1D, transform(array(named_struct('a', {cut.format(a)}, 'b', {cut.format(b)})),
        x -> size(array_intersect(x.a, x.b)) / size(array_union(x.a, x.b)))[0])""")


def beside_next(docs: DataFrame, key: str = "doc_id", text: str = "text", rows_per_range: int = 1000,
                most_ranges: int = 2000) -> tuple[DataFrame, Window]:
    """Put every text into an order that lets windows look at the next text by ``key``.

    Returns the rows with ``__ghost`` and the window to use with ``lead``.  Texts are
    dealt to ranges of ``key`` with about equal row counts; each range also gets a
    copy of the first row after it (the last range: of the very first row), marked as
    ghost, to be dropped when the windows are done.  Rows with equal keys stand in
    the order of their texts; null keys come first.
    """
    rows = docs.select(F.coalesce(F.col(key), F.lit(-2**63)).alias("__key"), F.col(key), F.coalesce(text, F.lit("")).alias(text))
    n = rows.count()
    ranges = max(1, min(most_ranges, n // rows_per_range))
    cuts = rows.select("__key").approxQuantile("__key", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    cuts = sorted({int(c) for c in cuts})
    # Binary search in the list of cuts: how many of them are at or below the key.
    steps = [1 << i for i in reversed(range(max(1, len(cuts).bit_length())))]
    search = "aggregate(array({0}), 0, (at, s) -> if(get(array({1}), at + s - 1) <= __key, at + s, at))"
    rows = rows.withColumn("__range", F.expr(search.format(", ".join(map(str, steps)), ", ".join(f"{c}L" for c in cuts)))
                           if cuts else F.lit(0))
    firsts = [(r["__range"], r["key"]) for r in rows.groupBy("__range").agg(F.min("__key").alias("key")).orderBy("__range").collect()]
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    rows = rows.withColumn("__ghost", F.lit(False))
    if before:
        to = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
        ghosts = (rows.filter(F.col("__key").isin(list(before))).groupBy("__key", key).agg(F.min(text).alias(text))
                  .withColumn("__range", to[F.col("__key")]).withColumn("__ghost", F.lit(True)))
        rows = rows.unionByName(ghosts)
    return rows, Window.partitionBy("__range").orderBy("__ghost", "__key", text)
