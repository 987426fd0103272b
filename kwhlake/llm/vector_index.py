"""Near-duplicate embeddings through an inverted index with product quantisation.

Vectors are compared on the unit sphere, where a cosine is a distance:

1. A coarse quantiser, trained on a bounded sample, deals all vectors to inverted lists.
   Each list holds one label's vectors nearest to one centre.
2. A vector's residual to its centre is cut into subspaces, and each part is replaced by the
   nearest of 256 codewords.  The code and its error are the index entry.
3. Every vector probes its own list and those whose border is near enough for a partner to
   lie beyond it.  Distances to a list's codes are sums of looked-up table entries.  An entry
   may be off by its error at most, so no partner in a probed list is passed over.
4. What remains is compared exactly, in double precision.

Equal vectors take part once, with their number as weight.  Links are counted and joined
to groups inside the tasks; no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import ensure_checkpoint_dir

SAMPLE_ROWS = 40_000   # vectors that the quantisers learn from
LIST_ROWS = 500        # wanted vectors per centre
MOST_CENTRES = 2048
SUBSPACES = 8
BLOCK_ROWS = 4096      # vectors of a list that are searched at once; longer lists get several blocks
PROBE_ROWS = 16_384    # vectors that probe them at once
TASK_ROWS = 50_000
QUERIES_AT_ONCE = 256
# How far beyond a list's border partners are looked for, in standard deviations of a random direction.
BORDER = 4.0
SEARCH = ["label", "list", "block", "chunk"]


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of huge or tiny numbers would leave the range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _squares(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * rows @ centres.T


def k_means(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of at most ``k`` clusters; the first ones are drawn evenly from the rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(rounds):
        own = np.concatenate([_squares(rows[i:i + 4096], centres).argmin(axis=1) for i in range(0, len(rows), 4096)])
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        centres = centres.copy()
        centres[used] = np.add.reduceat(rows[order], first) / np.diff([*first, len(rows)])[:, None]
    return centres


class Quantisers:
    """Centres of the inverted lists and the codewords of each subspace of the residuals."""

    def __init__(self, sample: np.ndarray, centres: int):
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.centres = k_means(sample, centres)
        rest = sample - self.centres[self.home(sample)[0]]
        self.words = [k_means(rest[:16_384, part], 256, 4) for part in self.parts]

    def home(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        squares = _squares(rows, self.centres)
        return squares.argmin(axis=1), squares

    def encode(self, rows: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and how far each decoded vector is from the true one."""
        rest = rows - self.centres[home]
        codes = np.stack([_squares(rest[:, p], w).argmin(axis=1) for p, w in zip(self.parts, self.words)], 1)
        error = sum(((rest[:, p] - w[codes[:, k]])**2).sum(axis=1) for k, (p, w) in enumerate(zip(self.parts, self.words)))
        return codes.astype(np.uint8), np.sqrt(error)

    def distances(self, rows: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each row to each decoded vector of a list, from one table per subspace."""
        rest = rows - self.centres[centre]
        out = np.zeros((len(rows), len(codes)))
        for k, (part, words) in enumerate(zip(self.parts, self.words)):
            out += _squares(rest[:, part], words)[:, codes[:, k]]
        return np.sqrt(np.maximum(out, 0))


def _merge(root: np.ndarray, rows: np.ndarray, columns: np.ndarray, links: np.ndarray) -> None:
    """Give all that ``links`` join the smallest root among them; ``root`` maps each vector to its group's first."""
    label = root.copy()
    while True:
        low = np.minimum(label[rows], np.where(links, label[columns], len(root)).min(axis=1, initial=len(root)))
        np.minimum.at(label, rows, low)
        high = np.minimum(label[columns], np.where(links, label[rows][:, None], len(root)).min(axis=0, initial=len(root)))
        before = label.copy()
        np.minimum.at(label, columns, high)
        # A group's earlier members follow its first one.
        np.minimum.at(label, root, label.copy())
        label = label[root]
        label = np.minimum(label, label[label])
        if (label == before).all():
            root[:] = label
            return


def search_list(rows: np.ndarray, weights: np.ndarray, member: np.ndarray, asks: np.ndarray, codes: np.ndarray, errors: np.ndarray,
                centre: int, quantisers: Quantisers, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector within one list, and the first vector of the group it belongs to.

    ``member`` marks the list's own vectors and ``asks`` those that look for partners among
    them.  Members count their links to each other and to the probing vectors, which aren't
    compared among themselves.
    """
    radius = np.sqrt(2 - 2 * least)
    own, asking = np.flatnonzero(member), np.flatnonzero(asks)
    found, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for at in range(0, len(asking), QUERIES_AT_ONCE):
        asked = asking[at:at + QUERIES_AT_ONCE]
        near = quantisers.distances(rows[asked], centre, codes[own]) <= radius + errors[own] + 1e-6
        near &= asked[:, None] != own[None, :]
        hit, some = near.any(axis=1), near.any(axis=0)
        asked, column = asked[hit], own[some]
        links = near[np.ix_(hit, some)] & (rows[asked] @ rows[column].T >= least)
        found[asked] += links @ weights[column]
        probing = ~member[asked]
        found[column] += weights[asked[probing]] @ links[probing]
        if links.any():
            _merge(root, asked, column, links)
    return found, root


def _deal(entries: DataFrame) -> tuple[DataFrame, int]:
    """A row per search and vector that takes part in it, and the number of tasks they need.

    A search holds a block of a list's members and a chunk of the vectors that probe them, so
    its size is bounded.  Members also probe the later blocks of their own list.
    """
    rows = entries.withColumn("list", F.explode(F.concat(F.array("home"), "probes"))).withColumn("member", F.col("list") == F.col("home"))
    lists = rows.groupBy("label", "list").agg(F.count_if("member").alias("members"), F.count("*").alias("all")).withColumns(
        {"blocks": F.ceil(F.col("members") / BLOCK_ROWS).cast("int"), "chunks": F.ceil(F.col("all") / PROBE_ROWS).cast("int")}).checkpoint()
    tasks = (lists.agg(F.sum(F.col("blocks") * F.col("all"))).first()[0] or 0) // TASK_ROWS + 1
    long = lists.filter("blocks > 1 or chunks > 1").select("label", "list", "blocks", "chunks")
    if long.isEmpty():
        return rows.withColumns({"block": F.lit(0), "chunk": F.lit(0), "asks": F.lit(True)}), tasks
    blocks, chunks = F.coalesce("blocks", F.lit(1)), F.coalesce("chunks", F.lit(1))
    rows = (rows.join(long, ["label", "list"], "left").withColumns({"blocks": blocks, "chunks": chunks})
            .withColumn("own", F.when(F.col("member"), F.pmod(F.xxhash64("node"), "blocks").cast("int")))
            .withColumn("block", F.explode(F.expr("sequence(coalesce(own, 0), greatest(blocks, 1) - 1)")))
            .withColumn("member", F.coalesce(F.col("block") == F.col("own"), F.lit(False))))
    chunk = F.pmod(F.xxhash64("node", F.lit(1)), "chunks").cast("int")
    # Members meet every chunk of probing vectors, but each other only once.
    return (rows.withColumn("chunk", F.explode(F.when(F.col("member"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array(chunk))))
            .withColumn("asks", ~F.col("member") | (F.col("chunk") == 0)).drop("own", "blocks", "chunks")), tasks


def similar_vectors(vectors: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """One row per vector: ``key``, ``n_links`` and ``component_id``.

    Vectors of equal label are linked when their cosine is at least ``least`` (above 0);
    ``component_id`` is the smallest key that links reach.  Keys are unique whole numbers.  Null and
    zero vectors, those with null, infinite or NaN components and those without a label are
    linked to nothing.  Shorter vectors count as filled up with zeros.  A partner is missed only
    if it lies in a list that wasn't probed, which the search margin makes rare.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    fit = f"{label} is not null and size({vector}) > 0 and forall({vector}, x -> coalesce(abs(x) < double('inf'), false)) and exists({vector}, x -> x <> 0)"
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.when(F.expr(fit), F.col(vector)).alias("v"))
    usable = rows.filter("v is not null")
    count, width = usable.agg(F.count("*"), F.max(F.size("v"))).first()
    alone = rows.filter("v is null").select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if not count:
        return alone
    padded = F.expr(f"if(size(v) < {width}, concat(v, array_repeat(cast(0 as float), {width} - size(v))), v)")
    share = min(1.0, SAMPLE_ROWS / count)
    sample = usable.filter(F.pmod(F.xxhash64("v"), F.lit(1 << 30)) < share * (1 << 30)).orderBy(F.xxhash64("v", F.lit(1))).select(padded.alias("v")).limit(2 * SAMPLE_ROWS).toArrow()
    quantisers = Quantisers(_unit(sample.column("v").combine_chunks()), min(MOST_CENTRES, count // LIST_ROWS + 1))
    margin = np.sqrt(2 - 2 * least) * min(1.0, BORDER / np.sqrt(width))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between = np.sqrt(np.maximum(_squares(quantisers.centres, quantisers.centres), 0))
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(batch.column("v"))
            home, squares = quantisers.home(unit)
            codes, error = quantisers.encode(unit, home)
            # The border between two lists is a plane; of two lists the later one is probed by the other's vectors.
            beyond = squares - squares[np.arange(len(home)), home][:, None] <= 2 * margin * between[home]
            beyond &= np.arange(len(between)) > home[:, None]
            ends = np.concatenate([[0], np.cumsum(beyond.sum(axis=1))])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "label", "copies", "v")), pa.array(home.astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(beyond)[1].astype(np.int32))),
                 pa.array([c.tobytes() for c in codes]), pa.array(error)],
                names=["node", "label", "copies", "v", "home", "probes", "code", "error"])

    distinct = usable.groupBy("label", padded.alias("v")).agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    entries = distinct.select("node", "label", "copies", "v").mapInArrow(
        index, f"node {kinds['node']}, label {kinds['label']}, copies long, v {kinds['v']}, home int, probes array<int>, code binary, error double").checkpoint()
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        groups = table.select(SEARCH).to_pandas().groupby(SEARCH, sort=False).indices
        nodes, out = table.column("node").to_numpy(), []
        for (_, centre, _, _), at in groups.items():
            part = table.take(pa.array(at)).combine_chunks()
            codes = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(len(at), -1)
            found, root = search_list(_unit(part.column("v").chunk(0)), part.column("copies").to_numpy(),
                                      part.column("member").to_numpy(), part.column("asks").to_numpy(), codes,
                                      part.column("error").to_numpy(), centre, quantisers, least)
            hit = found > 0
            out.append(pa.table({"node": nodes[at][hit], "links": found[hit], "root": nodes[at][root[hit]]}))
        return pa.concat_tables(out)

    dealt, tasks = _deal(entries)
    links = (dealt.select(F.pmod(F.xxhash64(*SEARCH), F.lit(tasks)).alias("task"), *SEARCH, "member", "asks", "node", "copies", "v", "code", "error")
             .groupBy("task").applyInArrow(search, f"node {kinds['node']}, links long, root {kinds['node']}")).checkpoint()
    groups = connected_components(links, "node", "root").withColumnRenamed("group_id", "component")
    name = {"a": F.xxhash64("v"), "b": F.xxhash64("v", F.lit(1))}
    known = (entries.withColumns(name).select("node", "label", "copies", *name)
             .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left"))
    linked = usable.withColumn("v", padded).withColumns(name).select("id", "label", *name).join(known, ["label", *name]).select(
        F.col("id").alias(key), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return linked.unionByName(alone)
