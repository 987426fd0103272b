"""KPI tables of the curated zone: the provider, customer and monthly energy-type analyses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_checkpoint_dir
from . import reports

KPI_NAMES = ("provider_analysis", "customer_analysis", "energy_type_analysis")


def kpi_frames(tx: DataFrame, c: DataFrame, p: DataFrame) -> dict[str, DataFrame]:
    return {
        "provider_analysis": reports.provider_analysis(p, tx),
        "customer_analysis": reports.customer_analysis(c, tx),
        "energy_type_analysis": reports.energy_type_analysis(tx),
    }


def build_curated_kpis(spark: SparkSession, tx: DataFrame, c: DataFrame, p: DataFrame,
                       curated_root: str) -> dict[str, str]:
    """Write each KPI to ``<curated_root>/kpis/<name>``, replacing the previous run's table.

    The current trade table is shared by all three KPIs, so it is
    materialised once (a reliable checkpoint in the shared folder) instead of
    being recomputed per KPI.
    """
    ensure_checkpoint_dir(spark)
    tx = tx.checkpoint()
    out = {}
    for name, df in kpi_frames(tx, c, p).items():
        target = os.path.join(curated_root, "kpis", name)
        df.write.mode("overwrite").parquet(target)
        out[name] = target
    return out
