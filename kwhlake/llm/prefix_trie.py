"""The trie of conversation prefixes: which openings are shared, and what sharing saves.

A node is a distinct sequence of first turns; the conversations that begin with it are
its members.  A cache that keeps the state of a prefix computes its last turn once
instead of once per member, so the trie shows where caching pays.

The trie is built by halving depths, as a van Emde Boas layout does:

- Sequences are cut at half depth.  The part above a cut belongs to an upper trie, and the
  parts below that follow the same cut prefix form a lower trie under its name.  Both are
  cut again until they are one turn deep.  All pieces of a size are named at once, so a
  prefix of d turns gets its name in log2(d) steps.
- Totals return the same way.  The tries below a cut are summed first, and the sum of each
  is grafted onto the nodes between its root and the next cut above.  log2(depth) steps
  suffice, and a step moves at most half as many rows as there are nodes.

Only turn hashes are shuffled, never texts, and members are counted before each shuffle,
so an opening that a third of all conversations share is a few rows per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.latest import dedup_by_key
from ..session import ensure_checkpoint_dir

NAME = ["a", "b"]  # a node's 128-bit name
ID_RANGE = 8192


def name_prefixes(rows: DataFrame, deepest: int) -> DataFrame:
    """Turn the array ``names`` of turn hashes, led by the root's, into names of the prefixes that end there."""
    for level in range(deepest.bit_length()):
        # Places with this bit set lie below a cut; the place before the cut names their trie.
        cut = f"names[cast(shiftleft(shiftright(i, {level}), {level}) - 1 as int)]"
        below = f"shiftright(i, {level}) % 2 = 1"
        rows = rows.withColumn("names", F.expr(f"""transform(names, (x, i) -> if({below}, named_struct(
            'a', xxhash64({cut}.a, x.a, x.b), 'b', xxhash64(x.b, {cut}.b, x.a, 1)), x))"""))
    return rows


def _digest_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of each name, joined by commas.

    Ids are joined by ranges first; then each node's ranges pass through one hash in order,
    so a task never holds more than a range.
    """
    ranges = (ends.groupBy(*NAME, F.floor(F.col("id") / ID_RANGE).alias("range"))
              .agg(F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            out = []
            for a, b, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if (a, b) == name:
                    digest.update(b",")
                else:
                    if name:
                        out.append((*name, digest.hexdigest()))
                    name, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=[*NAME, "ends_sha256"])
        if name:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*name, digest.hexdigest())], names=[*NAME, "ends_sha256"])

    return (ranges.repartition(*NAME).sortWithinPartitions(*NAME, "range").select(*NAME, "ids")
            .mapInArrow(run, "a long, b long, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one (depth 0) included.

    ``conversations`` has one row per conversation: a whole number ``key`` and ``turns``, an
    array of (role, text).  Null roles and texts count as empty, null arrays as no turns.  Rows
    with a null key are left out; of rows with the same key the one with most turns counts.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (the parent's;
    null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes
    in the subtree), ``saved_tokens`` (code points that members repeat: summed over the
    subtree, the last turn's length once per member after the first) and ``ends_sha256``
    (SHA-256 of the ids of the conversations that end here, ascending and joined by commas).
    No conversations give no rows.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    role, text = "coalesce(t.role, '')", "coalesce(t.text, '')"
    rows = conversations.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.expr(f"transform(coalesce({turns}, array()), t -> length({text}))").alias("sizes"),
        F.expr(f"""concat(array(named_struct('a', 0L, 'b', 0L)), transform(coalesce({turns}, array()), t -> named_struct(
            'a', xxhash64({role}, {text}), 'b', xxhash64({text}, 1, {role}))))""").alias("names")).checkpoint()
    deepest = rows.agg(F.max(F.size("sizes"))).first()[0] or 0
    last = F.element_at("names", -1)
    rows = dedup_by_key(name_prefixes(rows, deepest), ["id"], [F.size("names").desc(), last["a"], last["b"]]).checkpoint()

    # Members are counted per name, then every node takes its path from its smallest member.
    places = rows.select("id", F.size("sizes").alias("turns"), "sizes", F.posexplode("names").alias("depth", "name"))
    nodes = (places.select("id", "turns", "depth", "name.a", "name.b", F.get("sizes", F.col("depth") - 1).alias("size"))
             .groupBy(*NAME).agg(F.min("id").alias("id"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"),
                                 F.max("turns").alias("turns"), F.coalesce(F.max("size"), F.lit(0)).alias("size")))
    step = "cast(depth & -depth as int)"  # how far the cut above this node's own is away
    nodes = nodes.join(rows.select("id", "names"), "id").select(
        *NAME, "id", "depth", "n_convs", F.expr("get(names, depth - 1)").alias("parent"),
        F.expr(f"if(depth = 0, null, slice(names, depth - {step} + 1, {step}))").alias("above"), F.expr(step).alias("step"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), (F.col("turns") == F.col("depth")).cast("long").alias("leaves")).checkpoint()

    sums = [F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")]
    grafts = nodes.select(*NAME, "depth", "saved", "leaves").limit(0)
    for level in range(deepest.bit_length()):
        # Roots of the tries below a cut of this level, with all that was grafted onto them so far.
        roots = nodes.filter(F.col("step") == 1 << level)
        onto = grafts.filter(F.expr("depth & -depth") == 1 << level).groupBy(*NAME).agg(*sums)
        whole = roots.select(*NAME, "depth", "above", "step", "saved", "leaves").join(
            onto.withColumnsRenamed({"saved": "more", "leaves": "more_leaves"}), NAME, "left")
        new = whole.select("depth", "step", F.posexplode("above").alias("at", "name"),
                           (F.col("saved") + F.coalesce("more", F.lit(0))).alias("saved"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"))
        new = new.select("name.a", "name.b", (F.col("depth") - F.col("step") + F.col("at")).alias("depth"), "saved", "leaves")
        grafts = grafts.unionByName(new.groupBy(*NAME, "depth").agg(*sums).checkpoint())

    children = nodes.filter("depth > 0").groupBy("parent.a", "parent.b").agg(F.count("*").alias("n_children"))
    ends = _digest_members(rows.select("id", F.expr("element_at(names, -1)").alias("name")).select("id", "name.a", "name.b"))
    totals = grafts.groupBy(*NAME).agg(F.sum("saved").alias("more"), F.sum("leaves").alias("more_leaves"))
    full = nodes.join(totals, NAME, "left").join(children, NAME, "left").join(ends, NAME, "left")
    parents = nodes.select(F.struct(*NAME).alias("parent"), F.col("id").alias("parent_conv_id"))
    return full.join(parents, "parent", "left").select(
        F.col("id").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more", F.lit(0))).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
