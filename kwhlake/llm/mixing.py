"""Mix sources to target weights along a time-varying curriculum.

A source's schedule says how much it weighs in each phase of training.  Its
integral is the source's share of all words; a source that would have to be
repeated too often is capped and the rest is shared out again.  Within a source,
texts stand in a fixed random order and are read round and round until the target
is met.  The point where a text starts in that stream, as a part of the target, is
looked up in the inverse of the schedule's integral: that is its position in
training, from 0 to 1.  All of it runs on built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_SOURCES = 100_000  # one short row each: a few MB
ADDED = ["size", "source_size", "target", "taken", "copies", "positions"]


def source_targets(sizes: DataFrame, source: str, size: str, schedule: Column | None = None,
                   max_repeats: int = 3) -> DataFrame:
    """One row per source: ``source``, its rank ``n``, ``source_size``, ``phases`` and ``target``.

    ``schedule`` gives the weights per phase from the source's rank ``n`` (0 for the
    first by code point, null last); by default sources weigh 1, 2, 3, 1, ... on
    average, every second one fading out and the others in.  Targets share the size
    of all sources by weight, but stop at ``max_repeats`` times a source's own size.
    """
    if schedule is None:
        mean = F.col("n") % 3 + 1.0
        early = F.array(mean * 1.5, mean, mean * 0.5)
        schedule = F.when(F.col("n") % 2 == 0, early).otherwise(F.reverse(early))
    order = Window.orderBy(F.col(source).asc_nulls_last())
    per_source = sizes.groupBy(source).agg(F.sum(size).alias("source_size"))
    rows = (per_source.withColumn("n", F.row_number().over(order) - 1).withColumn("phases", schedule)
            .withColumn("weight", F.expr("aggregate(phases, 0D, (t, x) -> t + x) / size(phases)")))
    # Sources fill up in the order of limit over weight.  With the first k capped, a unit of
    # weight is worth (all - their limits) / (weight of the others); a source is capped
    # when that is more than its limit allows.
    rows = rows.withColumn("limit", max_repeats * F.col("source_size").cast("double"))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col(source).asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("unit", left / weight_left)
    rows = rows.withColumn("capped", F.col("unit") * F.col("weight") >= F.col("limit"))
    unit = F.coalesce(F.min(F.when(~F.col("capped"), F.struct(F.col("limit") / F.col("weight"), "unit"))).over(everything)["unit"], F.lit(0.0))
    return rows.select(source, "n", "source_size", "phases",
                       F.when(F.col("capped"), F.col("limit")).otherwise(F.col("weight") * unit).alias("target"))


def position(share: str = "share", phases: str = "phases") -> str:
    """SQL: the time from 0 to 1 by which a source has used ``share`` of its target."""
    return f"""transform(array({share} * aggregate({phases}, 0D, (t, x) -> t + x)), due -> aggregate({phases},
        named_struct('left', due, 'time', 0D),
        (s, w) -> if(s.left <= 0, s, named_struct('left', s.left - w, 'time', s.time + if(w > 0, least(s.left / w, 1D), 1D))),
        s -> least(s.time / size({phases}), 1D)))[0]"""


def with_size(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size``, the number of words; 0 for a null text."""
    count = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.withColumn("size", F.coalesce(count, F.lit(0)).cast("long"))


def plan_mix(sized: DataFrame, source: str = "source", key: str = "doc_id", schedule: Column | None = None,
             max_repeats: int = 3, buckets: int = 1024) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken``, ``copies`` and ``positions`` to rows with a ``size``.

    ``copies`` is how often the mix takes the text, ``taken`` the words that makes and
    ``positions`` the training position of each copy.  Texts of size 0 are taken along
    where their place in the stream comes up.  The order within a source depends on
    ``key`` and sizes alone, so reruns agree: texts of over half a percent of their
    source come first, the longest first, so that none of them lies across the end of
    the target; the others follow in random order.

    Running sums of a source are formed in two steps, per bucket of that order and
    within each bucket, so no source has to pass through one task.
    """
    kept = [c for c in sized.columns if c.lower() not in ADDED or c == "size"]
    targets = source_targets(sized, source, "size", schedule, max_repeats)
    rows = _with_few(sized.select(*kept), targets.withColumnsRenamed({source: "__t", "n": "__n", "phases": "__phases"}), F.col(source).eqNullSafe(F.col("__t")))
    large = F.col("size") * 200 > F.col("source_size")
    rows = rows.withColumn("__order", F.when(large, -F.col("size")).otherwise(F.xxhash64(key)))
    rows = rows.withColumn("__bucket", F.when(large, -1).otherwise(F.pmod("__order", F.lit(buckets))))
    per_bucket = rows.groupBy("__n", "__bucket").agg(F.sum("size").alias("__sum"))
    earlier = Window.partitionBy("__n").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.select("__n", "__bucket", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__from"))
    within = Window.partitionBy("__n", "__bucket").orderBy("__order", key, "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(starts, ["__n", "__bucket"])
    # A copy is taken when its middle lies before the target; the next one is a whole source further on.
    rows = rows.withColumn("__middle", F.col("__from") + F.col("__before") + F.col("size") / 2)
    copies = F.when(F.col("source_size") == 0, 0).otherwise(
        F.greatest(F.lit(0), F.least(F.lit(max_repeats), F.ceil((F.col("target") - F.col("__middle")) / F.col("source_size")))))
    rows = rows.withColumn("copies", copies.cast("int")).withColumn("taken", F.col("size") * F.col("copies"))
    share = "(__middle + k * source_size) / target"
    return rows.select(*kept, "source_size", "target", "taken", "copies", F.expr(
        f"if(copies = 0, cast(array() as array<double>), transform(sequence(0, copies - 1), k -> {position(share, "__phases")}))").alias("positions"))


def _with_few(rows: DataFrame, sources: DataFrame, on: Column) -> DataFrame:
    """Join the row of each source, by broadcast only while sources are known to be few."""
    few = sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    return rows.join(F.broadcast(sources) if few else sources, on)


def training_order(plan: DataFrame) -> DataFrame:
    """One row per copy taken, range-sorted by training position; texts not taken are left out."""
    return plan.withColumn("position", F.explode("positions")).drop(*ADDED).orderBy("position")
