"""Samples of labelled texts to train on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_texts(rows: DataFrame, label: str, wanted: int, text: str = "text") -> DataFrame:
    """Distinct rows (label, text, hash): ``wanted`` texts of each label or a few more, or all if there are fewer.

    Texts with small hashes are drawn, so copies of a text count once and take no place
    of another one.  Take those with the smallest hashes for an exact number.
    """
    hashed = rows.select(label, text, F.xxhash64(text).alias("hash"))
    counts = hashed.groupBy(label).agg(F.approx_count_distinct("hash", 0.02).alias("n")).collect()
    if not counts:
        return hashed
    # The counts are estimates and the draw varies: a fifth and 50 more than wanted leave room for both.
    shares = {r[label]: min(1.0, (1.2 * wanted + 50) / max(1, r["n"])) for r in counts}
    most = F.create_map(*[F.lit(x) for k, s in shares.items() for x in (k, min(2**63 - 1, int(s * 2**64) - 2**63))])
    return hashed.filter(F.col("hash") <= most[F.col(label)]).dropDuplicates([label, text])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, wanted: int = 2000, most_chars: int = 8_000_000,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to ``wanted`` distinct texts of each label, with at most ``most_chars`` characters per label, as (text, label).

    The draw looks at keys, hashes and lengths alone; only the drawn texts are then fetched, so
    no other text is shuffled.  Texts of any length take part.
    """
    known = docs.select(key, F.xxhash64(text).alias("hash"), F.length(text).alias("n")).dropna().join(labels.select(key, label).dropna(), key)
    single = known.groupBy(label, "hash").agg(F.min(key).alias(key), F.min("n").alias("n"))
    order = Window.partitionBy(label).orderBy("hash")
    drawn = single.withColumn("at", F.row_number().over(order)).filter(F.col("at") <= wanted)
    drawn = drawn.withColumn("chars", F.sum("n").over(order)).filter((F.col("chars") <= most_chars) | (F.col("at") == 1))
    return docs.select(key, text).join(F.broadcast(drawn.select(key, label)), key).select(text, label)
