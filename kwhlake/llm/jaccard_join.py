"""Exact Jaccard similarity join of texts and the groups it links.

A text is the set of its word shingles; 1 minus the Jaccard similarity is a metric.
Regions of that metric space are joined on their own:

1. Unrelated texts all lie at distance 1 from each other, so no pivot text can tell
   them apart.  The first regions therefore come from parts of the sets.  Two sets
   that are alike differ in few shingles; dealt to more parts than that, they agree on
   a whole part.  Texts that only share a passage agree on some part too.  So there are a few
   parts more than needed, which lets each text leave out its most frequent ones, and texts
   that still meet are compared by small maps of their sets, which show most of the others
   to be too different.  What may still be alike, directly or through others, forms a region, and
   no link leaves it.
2. A region with too many texts for one task gets pivots.  Every text goes to the
   Voronoi cell of its nearest pivot, and by the triangle inequality to each cell whose
   pivot is at most twice the join radius further away.  Cells are split again while that
   makes them smaller.  Where it doesn't, blocks of the region are joined in pairs.
3. Small regions are joined exactly, with intersections counted by matrix products.

Equal sets take part once.  No pair of texts ever becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import connected_components
from ..session import ensure_checkpoint_dir
from .arrow_text import add_columns, hash_words, split_words

SPARE_PARTS = 2
SPARE_SHARE = 4  # one more spare part for so many shingles that similar sets may differ in
CLASS_RATIO = 1.5
REGION_LOAD = 3000  # texts, or thousands of shingles, that one task joins: about 25 MB of sets
ROWS_AT_ONCE = 1000
BROADCAST_IDS = 500_000
MAP_BITS = 1 << 16  # longer maps would tell apart texts of over 32,000 shingles better, but take more room
MEETING_TEXTS = 10_000  # texts that meet in one place and are still compared with each other there
MEETING_BYTES = 16 << 20
U = np.uint64


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = x + U(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ x >> U(30)) * U(0xBF58476D1CE4E5B9)
    x = (x ^ x >> U(27)) * U(0x94D049BB133111EB)
    return x ^ x >> U(31)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Hashes of the distinct runs of ``width`` words of each text, A-Z in lower case.

    A shorter text counts as one run of all its words; one without words has an empty set.
    """
    counts, words, index = split_words(pc.ascii_lower(texts))
    hashes = mix(hash_words(words))[index] if len(index) else np.zeros(0, U)
    ends = np.cumsum(counts)
    runs = np.zeros(len(hashes), U)
    for k in range(width):
        runs[:len(hashes) - k] = mix(runs[:len(hashes) - k] + hashes[k:], k + 1)
    out = []
    for end, n in zip(ends, counts):
        if n >= width:
            out.append(np.unique(runs[end - n:end - width + 1]))
        else:
            whole = np.zeros(min(n, 1), U)
            for h in hashes[end - n:end]:
                whole = mix(whole + h, int(n) + width)
            out.append(whole)
    return out


def size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower bounds of set sizes per class, parts per class, and how many of them are spare.

    A class holds the pairs whose larger set has such a size.  Sets that reach the
    threshold differ in at most size * (100 - percent) / percent shingles; dealt to that
    many parts and some spare ones, they agree on more parts than are spare.
    """
    bounds = [1]
    while bounds[-1] <= largest * 2:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * CLASS_RATIO)))
    bounds = np.array(bounds)
    differ = (bounds[1:] - 1) * (100 - percent) // percent
    spare = SPARE_PARTS + differ // SPARE_SHARE
    return bounds[:-1], differ + 1 + spare, spare


def part_keys(sets: list[np.ndarray], percent: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the parts of each set, and how many more parts each set can spare in even and in odd classes.

    The last bit of a hash tells whether the class is odd.  Sets that reach the threshold share a
    part, unless they are equal, and still do when each leaves out its most frequent parts, as many
    as it can spare.  Empty parts count as the most frequent ones and are left out here.
    """
    sizes = np.array([len(s) for s in sets])
    left = np.zeros((len(sets), 2), np.int32)
    if not sizes.sum():
        return [np.zeros(0, np.int64)] * len(sets), left
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    spread, value = mix(flat, 11), mix(flat, 12)
    bounds, parts, spare = size_classes(percent, sizes.max())
    own = np.searchsorted(bounds, sizes, side="right") - 1
    partner = sizes * 100 // percent  # the largest set that can be like this one
    keys, owners = [], []
    for step in (0, 1):
        table = own + step
        # Sets too small to differ in a single shingle are only like equal ones.
        takes = (partner > sizes) & (partner >= bounds[table] if step else sizes > 0)
        n = np.where(takes, parts[table], 0)
        start = np.cumsum(n) - n
        used = takes[owner]
        at = start[owner[used]] + (spread[used] % n[owner[used]].astype(U)).astype(np.int64)
        sums = np.zeros(n.sum(), U)
        np.add.at(sums, at, value[used])
        empty = np.bincount(at, minlength=len(sums)) == 0
        part_owner = np.repeat(np.arange(len(sets)), n)
        number = np.arange(len(sums)) - start[part_owner]
        before = np.cumsum(empty)
        before = before - np.concatenate([[0], before])[start[part_owner]]  # empty parts of the set so far
        keep = ~empty | (before > spare[table][part_owner])
        left[np.arange(len(sets)), table % 2] = np.maximum(spare[table] - np.bincount(part_owner[empty], minlength=len(sets)), 0)
        hashes = mix(sums + mix((table[part_owner] * 2**32 + number).astype(U), 13))
        keys.append((hashes & ~U(1) | (table[part_owner] % 2).astype(U))[keep])
        owners.append(part_owner[keep])
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.split(keys[order].view(np.int64), np.searchsorted(owners[order], np.arange(1, len(sets)))), left


def parity_map(found: np.ndarray) -> bytes:
    """A bit for each of two to four places per shingle: whether an odd number of shingles falls there.

    Two such maps differ in at most as many bits as there are shingles in only one of the sets.
    """
    places = min(max(64, 1 << (2 * len(found) - 1).bit_length()), MAP_BITS)
    counts = np.bincount((mix(found, 31) & U(places - 1)).astype(np.int64), minlength=places)
    return np.packbits(counts % 2 == 1).tobytes()


def may_be_linked(sizes: np.ndarray, maps: list[bytes], percent: int) -> np.ndarray:
    """Index of a set that each one may be linked to, directly or through others, as far as their maps tell."""
    words = min(len(m) for m in maps) // 8
    # Longer maps are folded to the length of the shortest one.
    maps = np.stack([np.bitwise_xor.reduce(np.frombuffer(m, U).reshape(-1, words), axis=0) for m in maps])
    label = np.arange(len(sizes))
    left = np.arange(len(sizes))
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            one = reached.pop()
            apart = np.bitwise_count(maps[left] ^ maps[one]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (sizes[left] + sizes[one])
            label[left[near]] = first
            reached.extend(left[near])
            left = left[~near]
    return label


def intersections(sets: list[np.ndarray], others: list[np.ndarray] | None = None) -> np.ndarray:
    """How many shingles each set shares with each other one, by products of 0-1 matrices."""
    every = sets + (others or [])
    flat, owner = np.concatenate(every), np.repeat(np.arange(len(every)), [len(s) for s in every])
    _, column, seen = np.unique(flat, return_inverse=True, return_counts=True)
    shared = seen > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    out = np.zeros((len(sets), len(others or sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096
    cuts = np.searchsorted(column, np.arange(0, shared.sum() + width, width))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        block = np.zeros((len(every), min(width, int(shared.sum()) - k * width)), np.float32)
        block[owner[a:b], column[a:b] - k * width] = 1
        out += block[:len(sets)] @ (block[len(sets):] if others else block).T
    return out


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Index of the first set that each one is linked to, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    links = np.eye(len(sets), dtype=bool)
    for at in range(0, len(sets), ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        common = intersections(sets[rows], sets if len(sets) > ROWS_AT_ONCE else None)
        links[rows] |= 100 * common >= percent * (sizes[rows, None] + sizes[None, :] - common)
    label = np.arange(len(sets))
    while True:
        new = np.array([label[row].min() for row in links])
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _possible_links(meeting: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """Of rows (a, least), texts that meet at the text ``least``, those that may be linked, as rows (a, least) again.

    Where more texts meet than one task should compare, all of them stay together.
    """
    met = (meeting.join(maps, "a").withColumn("bytes", F.length("map") + 50)
           .unionByName(meeting.select("least").distinct().join(maps.withColumnRenamed("a", "least"), "least")
                        .select(F.col("least").alias("a"), "least", "n_shingles", "map", (F.length("map") + 50).alias("bytes"))))
    met = met.checkpoint()
    crowds = (met.groupBy("least").agg(F.count(F.lit(1)).alias("texts"), F.sum("bytes").alias("bytes"))
              .filter((F.col("texts") > MEETING_TEXTS) | (F.col("bytes") > 4 * MEETING_BYTES)).select("least"))
    tasks = int((met.agg(F.sum("bytes")).first()[0] or 0) // MEETING_BYTES) + 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["least", "a"])
        a, least, sizes, found = (rows[c].to_numpy() for c in ("a", "least", "n_shingles", "map"))
        first = a.copy()
        cuts = np.flatnonzero(np.diff(least)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(a)]):
            first[start:end] = a[start:end][may_be_linked(sizes[start:end], list(found[start:end]), percent)]
        return pd.DataFrame({"a": a, "least": first})[a != first]

    compared = (met.join(crowds, "least", "left_anti").withColumn("task", F.pmod(F.xxhash64("least"), F.lit(tasks)))
                .groupBy("task").applyInPandas(compare, "a long, least long"))
    return compared.unionByName(meeting.join(crowds, "least", "left_semi").select("a", "least"))


def _join_regions(members: DataFrame, percent: int) -> DataFrame:
    """Rows (node, root) for the links inside small regions; many of them share a task."""
    load = members.agg(F.sum(F.lit(1) + F.size("set") / 1000)).first()[0] or 0
    groups = int(load // 1000) + 1

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, own in rows.groupby("region", sort=False):
            if len(own) > 1:
                own = own.sort_values("node")
                nodes = own["node"].to_numpy()
                root = linked([np.asarray(s, np.int64) for s in own["set"]], percent)
                away = root != np.arange(len(root))
                out.append(pd.DataFrame({"node": nodes[away], "root": nodes[root[away]]}))
        return pd.concat(out) if out else pd.DataFrame({"node": pd.Series(dtype="int64"), "root": pd.Series(dtype="int64")})

    return (members.withColumn("group", F.pmod(F.xxhash64("region"), F.lit(groups)))
            .groupBy("group").applyInPandas(join, "node long, root long"))


def _voronoi(members: DataFrame, loads: DataFrame, percent: int, level: int) -> DataFrame:
    """Rows (region, node): the cells of the nearest pivots, and those within reach, for large regions."""
    loads = loads.withColumn("chunks", F.ceil(F.col("load") / REGION_LOAD).cast("int"))
    sized = members.join(loads.select("region", "chunks"), "region")
    draw = F.pmod(F.xxhash64("node", F.lit(level)), F.lit(1_000_000))
    # About four pivots for each task's worth of texts, 64 at most; the smaller cells are split again.
    wanted = F.least(F.lit(64), 4 * F.col("chunks")) / (F.col("chunks") * REGION_LOAD)
    pivots = (sized.filter(draw < wanted * 1_000_000)
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select(*[F.col(c).alias(c) for c in ("region", "chunk", "node", "set")]))  # columns of their own for the cogroup
    dealt = sized.withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    reach = 2 * (100 - percent) / 100

    def deal(rows: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"region": np.zeros(0, np.int64), "node": np.zeros(0, np.int64)})
        if not len(near):  # no pivot was drawn: the region stays whole and is joined in blocks
            return rows[["region", "node"]]
        sets, centres = [[np.asarray(s, np.int64) for s in x["set"]] for x in (rows, near)]
        common = intersections(sets, centres)
        union = np.array([len(s) for s in sets])[:, None] + np.array([len(s) for s in centres])[None, :] - common
        far = 1 - common / union
        row, cell = np.nonzero(far <= far.min(axis=1, keepdims=True) + reach + 1e-6)
        names = mix(rows["region"].to_numpy(np.int64)[row].view(U) + near["node"].to_numpy(np.int64)[cell].view(U), level + 1).view(np.int64)
        return pd.DataFrame({"region": names, "node": rows["node"].to_numpy()[row]})

    return (dealt.groupBy("region", "chunk").cogroup(pivots.groupBy("region", "chunk"))
            .applyInPandas(lambda a, b: deal(a, b), "region long, node long"))


def _blocks(members: DataFrame, loads: DataFrame) -> DataFrame:
    """Regions that pivots can't divide: cut into blocks, each pair of blocks being a region."""
    loads = loads.withColumn("n", F.ceil(F.col("load") * 2 / REGION_LOAD).cast("int"))
    rows = members.join(loads.select("region", "n"), "region").withColumn("b", F.pmod(F.xxhash64("node"), F.col("n")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    pair = F.xxhash64("region", F.least("b", "other"), F.greatest("b", "other"))
    return rows.select(pair.alias("region"), "node", "set")


def _loads(members: DataFrame) -> DataFrame:
    return members.groupBy("region").agg(F.sum(F.lit(1) + F.size("set") / 1000).alias("load"))


def join_members(members: DataFrame, percent: int, levels: int = 4) -> DataFrame:
    """Rows (node, root) for all links among (region, node, set), whatever the size of the regions."""
    found = None
    for level in range(levels + 1):
        loads = _loads(members).filter(F.col("load") > REGION_LOAD).checkpoint()
        large = loads.agg(F.count(F.lit(1)).alias("n"), F.sum("load").alias("load")).first()
        if large["n"] <= BROADCAST_IDS:
            loads = F.broadcast(loads)  # else every join below would shuffle the sets of all regions
        small = members.join(loads, "region", "left_anti") if large["n"] else members
        edges = _join_regions(small, percent)
        found = edges if found is None else found.unionByName(edges)
        if not large["n"]:
            return found
        cells = None
        if level < levels:
            # Only ids until it is known how far the windows reach; then the sets follow.
            members = members.join(loads.select("region"), "region", "left_semi")
            cells = _voronoi(members, loads, percent, level).checkpoint()
            sets = members.select("node", "set", (F.lit(1) + F.size("set") / 1000).alias("load")).dropDuplicates(["node"])
            weighed = (cells.join(sets.drop("set"), "node").groupBy("region").agg(F.sum("load").alias("load"))
                       .agg(F.sum("load").alias("all"), F.max("load").alias("most")).first())
            most = loads.agg(F.max("load")).first()[0]
            if weighed["all"] > 3 * large["load"] or weighed["most"] > 0.7 * most:
                cells = None  # they reach nearly every cell
        if cells is None:
            return found.unionByName(_join_regions(_blocks(members, loads), percent))
        members = cells.join(sets.drop("load"), "node").select("region", "node", "set").checkpoint()
    return found


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 90,
                   width: int = 3) -> DataFrame:
    """One row per text: ``key``, ``n_shingles`` and ``component_id``.

    Texts are linked when 100 * common shingles >= ``percent`` * all shingles of both;
    ``component_id`` is the smallest key that links reach.  Null texts and texts without words have
    no shingles and only reach themselves.  Keys are whole numbers; rows with a null
    key stay, are linked to nothing and have a null component.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def sketch(texts: pa.Array) -> list:
        sets = shingle_sets(texts, width)
        sums = [np.array([mix(s, salt).sum(dtype=U) for s in sets], U).view(np.int64) for salt in (21, 22)]
        parts, spare = part_keys(sets, percent)
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
        return [np.array([len(s) for s in sets]), *sums, pa.ListArray.from_arrays(offsets, np.concatenate(parts)),
                *spare.T, pa.array([parity_map(s) for s in sets], pa.binary())]

    long = T.LongType()
    fields = [T.StructField("n_shingles", long), T.StructField("a", long), T.StructField("b", long), T.StructField("parts", T.ArrayType(long)),
              T.StructField("even", T.IntegerType()), T.StructField("odd", T.IntegerType()), T.StructField("map", T.BinaryType())]
    sketches = add_columns(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")), "text", sketch, fields, keep=["doc"]).checkpoint()
    sets = (sketches.filter("doc is not null and n_shingles > 0").groupBy("a", "b", "n_shingles").agg(F.min("doc").alias("node"))).checkpoint()

    # Regions: texts that agree on a part and may be alike, directly or through others.  One text stands
    # for its copies, and each part is dealt out once: its texts meet at the first of them.
    single = sets.select(F.col("node").alias("doc"))
    single = F.broadcast(single) if sets.count() <= BROADCAST_IDS else single
    distinct = sketches.join(single, "doc", "left_semi")
    parts = distinct.select("a", "even", "odd", F.explode("parts").alias("part"))
    odd = F.col("part").bitwiseAND(1)
    parts = parts.select("a", "part", F.when(odd == 1, F.col("odd")).otherwise(F.col("even")).alias("spare"))
    shared = parts.withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("part"))).filter("texts > 1")
    # Passages that many texts share make their parts frequent; each text leaves out as many as it can spare.
    rank = F.row_number().over(Window.partitionBy("a", odd).orderBy(F.desc("texts"), "part"))
    shared = shared.withColumn("rank", rank).filter("rank > spare").select("a", "part")
    first = F.first("a").over(Window.partitionBy("part").orderBy("a"))
    meeting = shared.withColumn("least", first).filter("a <> least").select("a", "least").distinct().checkpoint()
    touching = _possible_links(meeting, distinct.select("a", "n_shingles", "map"), percent).distinct()
    touching = touching.unionByName(touching.select(F.col("least").alias("a"), "least").distinct())
    regions = connected_components(touching, "a", "least").withColumnRenamed("group_id", "region")

    nodes = sets.join(regions, "a").select("node", "region").checkpoint()
    texts = docs.select(F.col(key).alias("node"), F.col(text).alias("text"))
    few = nodes.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    members = add_columns(texts.join(F.broadcast(nodes) if few else nodes, "node"), "text",
                          lambda t: [[s.view(np.int64) for s in shingle_sets(t, width)]],
                          [T.StructField("set", T.ArrayType(long))], keep=["region", "node"])
    members = members.checkpoint()
    if members.count() > nodes.count():  # a repeated row would be a second member of its region
        members = members.dropDuplicates(["node"]).checkpoint()
    links = join_members(members, percent).checkpoint()
    ends = links.unionByName(links.select(F.col("root").alias("node"), "root"))
    groups = connected_components(ends, "node", "root").withColumnRenamed("group_id", "component")
    known = sets.join(groups, "node", "left").select("a", "b", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return (sketches.select("doc", "a", "b", "n_shingles").join(known, ["a", "b", "n_shingles"], "left")
            .select(F.col("doc").alias(key), "n_shingles",
                    F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id")))
