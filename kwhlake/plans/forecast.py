"""Next-month forecast of sold energy per energy type from the monthly trend.

Monthly sold energy (current sales) is fitted per energy type with an
ordinary least-squares line over a month index, using Spark's built-in
regression aggregates, and extended one month past the last observed month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_first_day
from ..schemas import SALE


def monthly_sales(tx: DataFrame) -> DataFrame:
    """Sold energy per energy type and month, from its first sale to the last month with any sale.

    Months without a sale of the type count as 0.
    """
    sold = (tx.filter(F.col("transaction_type") == SALE)
              .groupBy("energy_type", month_first_day("transaction_date").alias("month"))
              .agg(F.sum("quantity_kwh").alias("sold_kwh"))
              .withColumn("last", F.max("month").over(Window.partitionBy(F.lit(0)))))  # a row per type and month
    months = (sold.groupBy("energy_type").agg(F.min("month").alias("first"), F.max("last").alias("last"))
                  .select("energy_type", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")))
    both = months.alias("m").join(sold.alias("s"), F.col("m.energy_type").eqNullSafe(F.col("s.energy_type"))
                                  & (F.col("m.month") == F.col("s.month")), "left")
    return (both.select("m.energy_type", "m.month", F.coalesce("s.sold_kwh", F.lit(0.0)).alias("sold_kwh"))
                .withColumn("month_index", (F.year("month") * 12 + F.month("month")).cast("double")))


def forecast_monthly_energy(tx: DataFrame) -> DataFrame:
    """Per energy type: the fitted trend and the forecast for the month after the last one.

    All types are forecast for the same month.  With a single observed month the
    slope is 0 and the forecast repeats it.
    """
    m = monthly_sales(tx)
    fit = m.groupBy("energy_type").agg(
        F.count(F.lit(1)).alias("months"),
        F.max("month").alias("last_month"),
        F.max("month_index").alias("last_index"),
        F.regr_slope("sold_kwh", "month_index").alias("slope"),
        F.avg("month_index").alias("mean_index"),
        F.avg("sold_kwh").alias("mean_kwh"))
    slope = F.coalesce(F.col("slope"), F.lit(0.0))
    # The fitted line passes through the means, so extending it from there
    # avoids subtracting two large numbers (the intercept is far from the data).
    level = F.col("mean_kwh") + slope * (F.col("last_index") + 1 - F.col("mean_index"))
    return fit.select(
        "energy_type", "months", "last_month",
        F.add_months("last_month", 1).alias("forecast_month"),
        slope.alias("slope_kwh_per_month"),
        F.greatest(level, F.lit(0.0)).alias("forecast_kwh"))
