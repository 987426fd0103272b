"""Segments of clients that buy energy at like hours of the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import SALE
from ..session import ensure_checkpoint_dir

SEGMENTS = 4
STARTS = 10  # starting points to try until no segment is empty


def hourly_shares(tx: DataFrame, c: DataFrame) -> DataFrame:
    """Per client with sales: ``energy_kwh`` and ``profile``, the share of it in each of the 24 clock hours."""
    hours = [F.sum(F.when(F.hour("transaction_date") == h, F.col("quantity_kwh")).otherwise(0.0)).alias(f"h{h}") for h in range(24)]
    bought = (tx.filter(F.col("transaction_type") == SALE).groupBy("entity_id").agg(F.sum("quantity_kwh").alias("energy_kwh"), *hours)
              .filter("energy_kwh > 0"))
    shares = F.array(*[F.col(f"h{h}") / F.col("energy_kwh") for h in range(24)])
    return (bought.join(c.select("client_id"), F.col("entity_id") == F.col("client_id"))
            .select("client_id", "energy_kwh", shares.alias("profile")))


def client_load_segments(tx: DataFrame, c: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """The segment of each client by the shape of its daily demand, and its distance from the segment's mean profile.

    How much a client buys plays no part.  Segments are numbered from 1.  With no more different
    profiles than segments, each profile is a segment of its own.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    clients = hourly_shares(tx, c).withColumn("features", array_to_vector("profile")).checkpoint()
    different = clients.select("profile").distinct()
    if different.limit(segments + 1).count() <= segments:
        number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("profile"))  # a handful of rows
        dealt = clients.join(F.broadcast(different.withColumn("segment", number)), "profile")
    else:
        for seed in range(STARTS):
            model = KMeans(k=segments, seed=seed, maxIter=200, tol=1e-9, predictionCol="segment").fit(clients)
            dealt = model.transform(clients).withColumn("segment", F.col("segment") + 1)
            if dealt.select("segment").distinct().count() == segments:
                break
    centre = F.array(*[F.avg(F.col("profile")[h]) for h in range(24)])
    centres = dealt.groupBy("segment").agg(centre.alias("centre"))  # a row per segment
    distance = F.expr("sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (s, x) -> s + x))")
    return dealt.join(F.broadcast(centres), "segment").select("client_id", F.col("segment").cast("int").alias("segment"), "energy_kwh", distance.alias("distance"))
