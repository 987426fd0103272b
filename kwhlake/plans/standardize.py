"""One spelling for the trades: direction, energy type and counterparty id.

The exports spell the same thing in several ways.  Reports that group by the stored text
split such trades, and joins on the counterparty lose them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.skew import hot_key_lookup
from ..schemas import PURCHASE, SALE, TRADES

DIRECTIONS = {SALE: SALE, "sale": SALE, PURCHASE: PURCHASE, "purchase": PURCHASE}
# The accented letter of eólica is one character or a letter and a combining accent.
ENERGY_TYPES = {"wind": "wind", "e\u00f3lica": "wind", "eo\u0301lica": "wind", "hydro": "hydro", "nuclear": "nuclear"}
UNKNOWN = "unknown"


def comparable(column: Column | str) -> Column:
    """Text in lower case without the spaces, tabs and line breaks around it."""
    return F.lower(F.btrim(column, F.lit(" \t\r\n")))


def _one_of(column: str, spellings: dict[str, str]) -> Column:
    out = F.lit(UNKNOWN)
    for standard in dict.fromkeys(spellings.values()):
        out = F.when(comparable(column).isin([k for k, v in spellings.items() if v == standard]), standard).otherwise(out)
    return out


def standard_categories(tx: DataFrame) -> DataFrame:
    """Trades with one spelling of ``transaction_type`` and ``energy_type``, ``unknown`` where there is none."""
    return tx.withColumns({"transaction_type": _one_of("transaction_type", DIRECTIONS), "energy_type": _one_of("energy_type", ENERGY_TYPES)})


def standardized_trades(tx: DataFrame, c: DataFrame, p: DataFrame, hot: list | None = None) -> DataFrame:
    """Every trade with standard categories, a repaired counterparty id, and whether any of them ``changed``.

    An id is repaired if exactly one known client or provider id equals it but for letter
    case and outer white space; otherwise it stays.  ``hot`` may name very frequent
    counterparties in their comparable form, which are then looked up apart.
    """
    known = c.select(F.col("client_id").alias("known_id")).unionByName(p.select(F.col("provider_id").alias("known_id"))).distinct()
    # Where several ids look alike, the stored one stays: it is one of them, or nobody knows which is meant.
    single = (known.groupBy(comparable("known_id").alias("known_key"))
              .agg(F.count("*").alias("n"), F.min("known_id").alias("known_id")).filter("n = 1").drop("n"))
    found = hot_key_lookup(tx.withColumn("_key", comparable("entity_id")), single, "_key", "known_key", keys=hot)
    stored = [F.col(n).alias(f"_{n}") for n in ("transaction_type", "energy_type", "entity_id")]
    out = standard_categories(found.select("*", *stored)).withColumn("entity_id", F.coalesce("known_id", "entity_id"))
    changed = F.lit(False)
    for name in ("transaction_type", "energy_type", "entity_id"):
        changed |= ~F.col(name).eqNullSafe(F.col(f"_{name}"))
    return out.select(*TRADES.data_columns, changed.alias("changed"))


def monthly_gross_margin(tx: DataFrame) -> DataFrame:
    """Per trade month and energy type: what sold energy earned above that month's average purchase cost.

    Money is quantity times price.  Months without purchases have no cost and no margin.
    """
    rows = standard_categories(tx).select(F.trunc(F.to_date("transaction_date"), "month").alias("month"), "energy_type", "transaction_type",
                                          "quantity_kwh", (F.col("quantity_kwh") * F.col("price_per_kwh")).alias("money"))

    def total(column: str, direction: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("transaction_type") == direction, F.col(column))), F.lit(0.0))

    sums = rows.filter(F.col("transaction_type") != UNKNOWN).groupBy("month", "energy_type").agg(
        total("quantity_kwh", SALE).alias("sold_kwh"), total("money", SALE).alias("revenue"),
        total("quantity_kwh", PURCHASE).alias("bought_kwh"), total("money", PURCHASE).alias("purchase_cost"))
    return (sums.withColumn("unit_cost", F.when(F.col("bought_kwh") != 0, F.try_divide("purchase_cost", "bought_kwh")))
            .withColumn("gross_margin", F.col("revenue") - F.col("sold_kwh") * F.col("unit_cost")))
