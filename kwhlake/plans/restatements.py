"""How reported revenue moved after the fact, through late and corrected trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.latest import OLDEST
from ..schemas import SALE, TRADES
from .ingest import valid_exports

AMOUNTS = ["quantity_kwh", "price_per_kwh", "total_amount"]


def revenue_restatements(raw_trades: DataFrame) -> DataFrame:
    """Sales revenue of each month as first reported, on the first day of the next month, and as it is now.

    Every delivered version of a trade is looked at once.  A version was the current one on
    a report date if it had landed by then and the next version had not, so one window over
    the versions of each trade gives the state on every month's report date.
    """
    versions = valid_exports(raw_trades, TRADES).select(
        "transaction_id", "transaction_type", *AMOUNTS, "source_file", F.coalesce("load_date", F.lit(OLDEST).cast("date")).alias("landed"),
        F.trunc(F.to_date("transaction_date"), "month").alias("month"))
    following = F.lead("landed").over(Window.partitionBy("transaction_id").orderBy("landed", "source_file"))
    report_date = F.add_months("month", 1)
    seen = versions.withColumn("following", following).select(
        "*", F.col("following").isNull().alias("is_current"),
        ((F.col("landed") <= report_date) & (F.col("following").isNull() | (F.col("following") > report_date))).alias("was_reported"))
    sales = seen.filter((F.col("transaction_type") == SALE) & (F.col("is_current") | F.col("was_reported")))

    # At most one version of a sale counts in each report of its month.
    sides = {side: F.col(flag) for side, flag in (("first", "was_reported"), ("now", "is_current"))}
    both = sales.groupBy("transaction_id", "month").agg(*[F.max(F.when(flag, F.col(a))).alias(f"{side}_{a}") for side, flag in sides.items() for a in AMOUNTS])
    first, now = F.col("first_total_amount").isNotNull(), F.col("now_total_amount").isNotNull()
    moved = F.lit(False)
    for a in AMOUNTS:
        moved |= F.col(f"first_{a}") != F.col(f"now_{a}")
    return both.groupBy("month").agg(
        F.coalesce(F.sum("first_total_amount"), F.lit(0.0)).alias("first_revenue"), F.coalesce(F.sum("now_total_amount"), F.lit(0.0)).alias("current_revenue"),
        F.count_if(~first).alias("late_sales"), F.count_if(~now).alias("withdrawn_sales"), F.count_if(first & now & moved).alias("corrected_sales"))
