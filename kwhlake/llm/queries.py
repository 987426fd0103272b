"""The corpus operators applied to whole tables; each takes (spark, tables folder).

Columns named ``held_out`` mark rows that a model has not learned from.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, scratch_path
from . import fingerprint, jaccard_join, language, mixing, packing, periodic_runs, pii, quality, secrets, toxicity, vector_index, warc

from .sampling import labelled_sample


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _left_out(folds: int, fold: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _digest(spans: str) -> Column:
    """SHA-256 of kind:start:end of an array of spans, joined by commas."""
    return F.sha2(_listed(spans), 256)


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')")


def _count(spans: str, kind: str) -> Column:
    return F.expr(f"size(filter({spans}, x -> x.kind = '{kind}'))").cast("long").alias(f"n_{kind}")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity: a tagger learned from two thirds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _left_out(3, 1))
    ensure_checkpoint_dir(spark)
    tagger = toxicity.train_tagger(labelled_sample(docs.filter(~F.col("held_out")), table(spark, folder, "labels"), "toxic").checkpoint())
    scored = toxicity.tag_toxic(docs, tagger, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_spans")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document; ``base_sha256`` and the counts cover the plain matches."""
    found = pii.find_pii(table(spark, folder, "documents"), keep=["doc_id"])
    rank = "case x.kind " + " ".join(f"when '{k}' then {i}" for i, k in enumerate(pii.KINDS)) + " end"
    everything = f"""sort_array(transform(concat(pii_plain, pii_extra), x ->
        named_struct('rank', {rank}, 'start', x.start, 'end', x.end, 'kind', x.kind)))"""
    return found.select("doc_id", *[_count("pii_plain", k) for k in pii.KINDS],
                        _digest("pii_plain").alias("base_sha256"), _listed(everything).alias("spans"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a curriculum over the sources takes, in training order."""
    sized = mixing.with_size(table(spark, folder, "documents")).select("doc_id", "source", "size")
    # The counts are read by several steps: keep them instead of reading the texts again.
    ensure_checkpoint_dir(spark)
    plan = mixing.plan_mix(sized.checkpoint())
    first = F.get("positions", F.lit(0)).alias("position")
    # Texts that are not taken have no position; their ids keep them from ending up in one range.
    return plan.select("doc_id", "size", "source_size", "target", "taken", first).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether weak supervision keeps it."""
    judged = quality.judge_quality(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality_probability")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; ``base_sha256`` and the counts cover the named patterns."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[_count("secrets", k) for k in secrets.KINDS], _digest("secrets").alias("base_sha256"),
                        _listed("sort_array(concat(secrets, random_strings))").alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and show how it moves with an edit of the last quarter.

    The edited text ends in the beginning of the next document instead of its own last quarter.
    """
    rows, order = fingerprint.beside_next(table(spark, folder, "documents").select("doc_id", "text"))
    rows = rows.withColumn("next", F.lead("text").over(order)).withColumn("n_chars", F.length("text").cast("long"))
    cut = "cast(n_chars div 4 as int)"
    rows = rows.withColumn("edited", F.expr(
        f"concat(substring(text, 1, cast(n_chars as int) - {cut}), substring(coalesce(next, ''), 1, {cut}))")).drop("next")
    rows = fingerprint.with_fingerprint(rows, "text", "fingerprint")
    rows = rows.withColumn("next_fingerprint", F.lead("fingerprint").over(order)).filter(~F.col("__ghost"))
    rows = fingerprint.with_fingerprint(rows, "edited", "edited_fingerprint")
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                       fingerprint.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                       fingerprint.likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from four fifths of the known ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _left_out(5, 0))
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    return language.predict_language(docs, model, keep=["doc_id", "held_out"])


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in a new shared folder and report the records read back from it."""
    path = scratch_path(spark, "warc")
    warc.write_warc(warc.archive_records(table(spark, folder, "pages")), path)
    records = warc.read_warc(spark, path, ["record_id", "record_type", "refers_to", "payload_digest", "payload_bytes"])

    def page(column: str) -> Column:
        return F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
                          "record_type", page("refers_to").alias("refers_to"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None, capacity: int = 4096) -> DataFrame:
    """Place of every document's tokens in training sequences of at most ``capacity``.

    ``tokenizer`` is the path of a tokenizer file, by default word_bpe_49k.json in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        pieces = packing.token_pieces(table(spark, folder, "documents"), f.read(), capacity)
    return packing.pack(pieces, capacity)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_groups(table(spark, folder, "documents"))


def periodic_documents(docs: DataFrame) -> DataFrame:
    """The runs of every text: their number, the one with most periods, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"), keep=["doc_id"])
    # Most periods first, then the earliest start and the shortest period.
    most = F.expr("""array_max(transform(runs, r -> named_struct(
        'cycles', r.length / r.period, 'start', -r.start, 'back', -r.period, 'length', r.length)))""")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.back")).alias("period"), F.expr("1000 * most.length div -most.back").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked to others of their label by a cosine of 0.93 or more; one of each group is kept."""
    groups = vector_index.similar_vectors(table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
