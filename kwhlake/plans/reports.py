"""Reports over the current trade, client and provider tables.

Inputs are the current tables (``tx`` trades, ``c`` clients, ``p``
providers).  Joins match ``entity_id`` to a dimension key exactly; the id
prefix never decides the side.  Wherever the dimension key is unique (it is in
every current table), trades are first aggregated per counterparty and only
then joined: partial aggregation collapses a counterparty that holds a large
share of all trades on the map side, so no hot key reaches a join.

Sums and means are DOUBLE, so any quantity that reads as a number counts in full;
the last digits can vary with the partitioning.  Orderings put NULLs last and
break ties by the group keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_first_day, month_start
from ..operators.relational import sort_desc, top_k
from ..schemas import PURCHASE, SALE


def _to_double(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def _sales(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("transaction_type") == F.lit(SALE))


def _purchases(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("transaction_type") == F.lit(PURCHASE))


def per_counterparty(tx: DataFrame, extra_keys: list[Column] | None = None) -> DataFrame:
    """Partial totals of trades per ``entity_id`` (and optional extra keys).

    ``n`` rows, ``qty``/``price``/``amount`` sums and ``n_price`` the
    non-null price count, so means can be finished after a join.
    """
    keys = [F.col("entity_id")] + (extra_keys or [])
    return tx.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("quantity_kwh").alias("qty"),
        F.sum("price_per_kwh").alias("price"),
        F.count("price_per_kwh").alias("n_price"),
        F.sum("total_amount").alias("amount"),
    )


# ----------------------------------------------------------------------------
# Trade-only reports
# ----------------------------------------------------------------------------

def total_energy_by_type(tx: DataFrame) -> DataFrame:
    """Energy sold and plain mean sale price per energy type."""
    out = _sales(tx).groupBy("energy_type").agg(
        F.sum("quantity_kwh").alias("total_energy"),
        F.avg("price_per_kwh").alias("avg_price"))
    return sort_desc(out, "total_energy", tie_keys=["energy_type"])


def revenue_by_type(tx: DataFrame) -> DataFrame:
    """Count, energy, mean price and money by direction and energy type."""
    out = tx.groupBy("transaction_type", "energy_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity_kwh").alias("total_energy"),
        F.avg("price_per_kwh").alias("avg_price"),
        F.sum("total_amount").alias("total_revenue"))
    return sort_desc(out, "total_revenue", tie_keys=["transaction_type", "energy_type"])


def transaction_summary(tx: DataFrame) -> DataFrame:
    """Count, energy and mean price by direction and energy type, unordered."""
    return tx.groupBy("transaction_type", "energy_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity_kwh").alias("total_kwh"),
        F.avg("price_per_kwh").alias("avg_price"))


def monthly_price_trend(tx: DataFrame) -> DataFrame:
    """Mean price and energy per calendar month of trade and energy type."""
    out = (tx.withColumns({"year": F.year("transaction_date").cast("int"),
                           "month": F.month("transaction_date").cast("int")})
             .groupBy("year", "month", "energy_type")
             .agg(F.avg("price_per_kwh").alias("avg_price"),
                  F.sum("quantity_kwh").alias("total_energy")))
    return out.orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("month"),
                       F.asc_nulls_last("energy_type"))


def energy_type_analysis(tx: DataFrame) -> DataFrame:
    """Monthly price statistics and volume per energy type and direction."""
    return (tx.withColumn("month", month_start("transaction_date"))
              .groupBy("energy_type", "transaction_type", "month")
              .agg(F.count(F.lit(1)).alias("transaction_count"),
                   F.sum("quantity_kwh").alias("total_energy"),
                   F.avg("price_per_kwh").alias("avg_price"),
                   F.min("price_per_kwh").alias("min_price"),
                   F.max("price_per_kwh").alias("max_price")))


def daily_energy_balance(tx: DataFrame) -> DataFrame:
    """Energy sold, bought and the net position per trade day and energy type."""
    ttype = F.col("transaction_type")
    out = (tx.withColumn("trade_day", F.to_date("transaction_date"))
             .groupBy("trade_day", "energy_type")
             .agg(F.coalesce(F.sum(F.when(ttype == SALE, F.col("quantity_kwh"))), F.lit(0.0))
                   .alias("sold_kwh"),
                  F.coalesce(F.sum(F.when(ttype == PURCHASE, F.col("quantity_kwh"))), F.lit(0.0))
                   .alias("bought_kwh"),
                  F.count(F.when(ttype.isNull() | ~ttype.isin(SALE, PURCHASE), 1)).alias("other_rows")))
    return out.select("trade_day", "energy_type", "sold_kwh", "bought_kwh",
                      (F.col("bought_kwh") - F.col("sold_kwh")).alias("net_kwh"), "other_rows")


def daily_price_stats(tx: DataFrame) -> DataFrame:
    """Daily price statistics per energy type, with the volume-weighted price."""
    qty = F.sum("quantity_kwh")
    return (tx.withColumn("trade_day", F.to_date("transaction_date"))
              .groupBy("trade_day", "energy_type")
              .agg(F.count(F.lit(1)).alias("trades"),
                   F.avg("price_per_kwh").alias("avg_price"),
                   F.min("price_per_kwh").alias("min_price"),
                   F.max("price_per_kwh").alias("max_price"),
                   F.when(qty != 0, F.sum("total_amount") / qty).alias("volume_weighted_price")))


def approx_price_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per energy type.

    ``percentile_approx`` keeps a bounded-size summary per group, so memory
    does not grow with the group; the rank error is at most n / accuracy.
    """
    q = F.percentile_approx("price_per_kwh", [0.5, 0.9, 0.99], accuracy)
    return (tx.groupBy("energy_type")
              .agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
              .select("energy_type", "trades",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99")))


def top_counterparties_by_volume(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` counterparties with the most traded energy, with their share."""
    per = tx.groupBy("entity_id").agg(F.count(F.lit(1)).alias("trades"), F.sum("quantity_kwh").alias("_qty"))
    # The grand total is summed from the per-counterparty totals (exact, so
    # equal to the sum over all trades); the subquery shares their shuffle.
    # Both aggregates are kept so the subquery's plan matches the main one and
    # its shuffle is reused rather than recomputed.
    total = per.agg(F.sum("_qty").alias("_t"), F.sum("trades").alias("_n")).select("_t").scalar()
    top = top_k(per.withColumn("total_kwh", _to_double("_qty")), "total_kwh", k, tie_keys=["entity_id"])
    return top.select("entity_id", "trades", "total_kwh",
                      (_to_double("_qty") / total.cast("double")).alias("share"))


def amount_mismatch_trades(tx: DataFrame, absolute: float = 1e-6,
                           relative: float = 1e-9) -> DataFrame:
    """Trades whose stored amount disagrees with quantity times price."""
    expected = F.col("quantity_kwh") * F.col("price_per_kwh")
    return (tx.select("transaction_id", "quantity_kwh", "price_per_kwh", "total_amount",
                      expected.alias("expected_amount"))
              .withColumn("difference", F.col("total_amount") - F.col("expected_amount"))
              .filter(F.abs("difference") > F.lit(absolute) + F.lit(relative) * F.abs("expected_amount")))


# ----------------------------------------------------------------------------
# Client reports
# ----------------------------------------------------------------------------

def clients_by_type_city(c: DataFrame) -> DataFrame:
    """Distinct clients per client type and city."""
    out = c.groupBy("client_type", "city").agg(F.count_distinct("client_id").alias("client_count"))
    return sort_desc(out, "client_count", tie_keys=["client_type", "city"])


def _client_sales(tx: DataFrame, c: DataFrame, extra_keys: list[Column] | None = None) -> DataFrame:
    """Sales aggregated per client (and extra keys), joined to the client's attributes."""
    per = per_counterparty(_sales(tx), extra_keys)
    return per.join(c, per["entity_id"] == c["client_id"], "inner")


def top_clients(tx: DataFrame, c: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` client name and type groups that spent most; namesakes merge."""
    out = (_client_sales(tx, c)
           .groupBy("client_name", "client_type")
           .agg(F.sum("n").alias("transaction_count"),
                _to_double(F.sum("qty")).alias("total_energy_consumed"),
                _to_double(F.sum("amount")).alias("total_spent")))
    return top_k(out, "total_spent", k, tie_keys=["client_name", "client_type"])


def customer_transactions(tx: DataFrame, c: DataFrame) -> DataFrame:
    """Sales count and money spent per client type and city."""
    return (_client_sales(tx, c)
            .groupBy("client_type", "city")
            .agg(F.sum("n").alias("transaction_count"),
                 _to_double(F.sum("amount")).alias("total_spent")))


def customer_consumption(tx: DataFrame, c: DataFrame) -> DataFrame:
    """Distinct buying clients and money spent per client type and city."""
    out = (_client_sales(tx, c)
           .groupBy("client_type", "city")
           .agg(F.count_distinct("client_id").alias("clients"),
                _to_double(F.sum("amount")).alias("total_spent")))
    return sort_desc(out, "total_spent", tie_keys=["client_type", "city"])


def customer_analysis(c: DataFrame, tx: DataFrame) -> DataFrame:
    """Every client with its sales count, energy, mean price and money spent.

    Clients with only purchases or no trades appear with 0 sales and NULL sums.
    """
    per = per_counterparty(_sales(tx))
    j = c.join(per, c["client_id"] == per["entity_id"], "left")
    return j.select(
        "client_id", "client_name", "client_type", "city",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_transactions"),
        _to_double("qty").alias("total_energy_purchased"),
        (_to_double("price") / F.col("n_price")).alias("avg_price_per_kwh"),
        _to_double("amount").alias("total_spent"))


def client_monthly_consumption(tx: DataFrame, c: DataFrame) -> DataFrame:
    """Per client and trade month: sales, energy bought and money spent."""
    j = _client_sales(tx, c, [month_first_day("transaction_date").alias("month")])
    return j.select("client_id", "month", "client_type", "city",
                    F.col("n").alias("sales"), _to_double("qty").alias("energy_kwh"),
                    _to_double("amount").alias("spent"))


def revenue_by_city_month(tx: DataFrame, c: DataFrame) -> DataFrame:
    """Sales revenue, energy and distinct buyers per client city and trade month."""
    j = _client_sales(tx, c, [month_first_day("transaction_date").alias("month")])
    # After the per-(client, month) aggregation each row is one buyer of the month.
    return (j.groupBy("city", "month")
             .agg(F.count_distinct("client_id").alias("buyers"),
                  _to_double(F.sum("qty")).alias("energy_kwh"),
                  _to_double(F.sum("amount")).alias("revenue")))


def approx_distinct_buyers_by_month(tx: DataFrame, c: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact sales and an approximate count of distinct buying clients per month.

    Sales are first counted per (client, month), then kept only for known
    clients, so the month aggregation sees one small row per buyer and month;
    the distinct count is a HyperLogLog++ sketch merged across partitions.
    """
    per = (_sales(tx).groupBy("entity_id", month_first_day("transaction_date").alias("month"))
                     .agg(F.count(F.lit(1)).alias("n")))
    known = per.join(c.select("client_id"), per["entity_id"] == c["client_id"], "left_semi")
    return known.groupBy("month").agg(F.sum("n").alias("sales"),
                                      F.approx_count_distinct("entity_id", rsd).alias("approx_buyers"))


# ----------------------------------------------------------------------------
# Provider reports
# ----------------------------------------------------------------------------

def providers_by_energy_type(p: DataFrame) -> DataFrame:
    """Distinct providers and their mean capacity per energy type."""
    out = p.groupBy("energy_type").agg(F.count_distinct("provider_id").alias("provider_count"),
                                       F.avg("capacity_mw").alias("avg_capacity"))
    return sort_desc(out, "provider_count", tie_keys=["energy_type"])


def provider_summary(curated_providers: DataFrame) -> DataFrame:
    """Provider rows and mean capacity per energy type over all curated snapshots."""
    return curated_providers.groupBy("energy_type").agg(
        F.count(F.lit(1)).alias("provider_count"),
        F.avg("capacity_mw").alias("avg_capacity"))


def provider_capacity_by_region(p: DataFrame) -> DataFrame:
    """Installed capacity by region (as ``location``) and energy type."""
    return (p.groupBy(F.col("region").alias("location"), "energy_type")
             .agg(F.count(F.lit(1)).alias("provider_count"),
                  F.sum("capacity_mw").alias("total_capacity_mw"),
                  F.avg("capacity_mw").alias("avg_capacity_mw")))


def _provider_purchases(tx: DataFrame, p: DataFrame, extra_keys: list[Column] | None = None) -> DataFrame:
    per = per_counterparty(_purchases(tx), extra_keys)
    prov = p.select("provider_id", "provider_name", F.col("energy_type").alias("provider_energy_type"),
                    "capacity_mw", "region")
    return per.join(prov, per["entity_id"] == prov["provider_id"], "inner")


def provider_performance(tx: DataFrame, p: DataFrame) -> DataFrame:
    """Purchases per provider name and the provider's energy type."""
    out = (_provider_purchases(tx, p)
           .groupBy("provider_name", F.col("provider_energy_type").alias("energy_type"))
           .agg(F.sum("n").alias("sales_count"),
                _to_double(F.sum("qty")).alias("total_energy_sold"),
                (_to_double(F.sum("price")) / F.sum("n_price")).alias("avg_price")))
    return sort_desc(out, "total_energy_sold", tie_keys=["provider_name", "energy_type"])


def provider_supply_by_type(tx: DataFrame, p: DataFrame, by: str = "provider") -> DataFrame:
    """Supplying providers, energy bought and mean purchase price per energy type.

    ``by="provider"`` groups by the provider's energy type, ``by="transaction"``
    by the trade's.
    """
    if by == "provider":
        j = _provider_purchases(tx, p)
        key = F.col("provider_energy_type").alias("energy_type")
    elif by == "transaction":
        j = _provider_purchases(tx, p, [F.col("energy_type")])
        key = F.col("energy_type")
    else:
        raise ValueError("by must be 'provider' or 'transaction'")
    return (j.groupBy(key)
             .agg(F.count_distinct("provider_id").alias("providers"),
                  _to_double(F.sum("qty")).alias("total_energy"),
                  (_to_double(F.sum("price")) / F.sum("n_price")).alias("avg_price")))


def provider_monthly_supply(tx: DataFrame, p: DataFrame) -> DataFrame:
    """Per provider and trade month: purchases, energy, mean price and amount."""
    j = _provider_purchases(tx, p, [month_first_day("transaction_date").alias("month")])
    return j.select("provider_id", "month", F.col("provider_energy_type").alias("energy_type"),
                    F.col("n").alias("purchases"), _to_double("qty").alias("energy_kwh"),
                    (_to_double("price") / F.col("n_price")).alias("avg_price"),
                    _to_double("amount").alias("amount"))


def provider_analysis(p: DataFrame, tx: DataFrame) -> DataFrame:
    """Every provider with its trade count, energy sold to it and bought from it.

    Idle providers appear with 0 trades, 0 energy and a NULL mean price.
    """
    ttype = F.col("transaction_type")
    per = tx.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(ttype == SALE, F.col("quantity_kwh"))).alias("sold"),
        F.sum(F.when(ttype == PURCHASE, F.col("quantity_kwh"))).alias("bought"),
        F.sum("price_per_kwh").alias("price"),
        F.count("price_per_kwh").alias("n_price"))
    j = p.join(per, p["provider_id"] == per["entity_id"], "left")
    return j.select(
        "provider_id", "provider_name", "energy_type", "capacity_mw",
        F.col("region").alias("location"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.coalesce(_to_double("sold"), F.lit(0.0)).alias("total_energy_sold"),
        F.coalesce(_to_double("bought"), F.lit(0.0)).alias("total_energy_bought"),
        (_to_double("price") / F.col("n_price")).alias("avg_price_per_kwh"))


def counterparty_exposure_by_month(tx: DataFrame) -> DataFrame:
    """Per counterparty and trade month: energy and money in both directions and the net position.

    Sales (``venta``) are energy delivered to the counterparty and money owed to
    the retailer; purchases (``compra``) are energy received and money owed to
    the counterparty.  Other spellings of the direction count only in
    ``trades``.  One grouped aggregation, partial-aggregated per map task, so a
    counterparty with a large share of the trades is collapsed before the shuffle.
    """
    ttype = F.col("transaction_type")
    out = (tx.groupBy("entity_id", month_first_day("transaction_date").alias("month"))
             .agg(F.count(F.lit(1)).alias("trades"),
                  F.sum(F.when(ttype == SALE, F.col("quantity_kwh"))).alias("_sold"),
                  F.sum(F.when(ttype == PURCHASE, F.col("quantity_kwh"))).alias("_bought"),
                  F.sum(F.when(ttype == SALE, F.col("total_amount"))).alias("_receivable"),
                  F.sum(F.when(ttype == PURCHASE, F.col("total_amount"))).alias("_payable")))
    zero = F.lit(0.0)
    sold, bought = F.coalesce("_sold", zero), F.coalesce("_bought", zero)
    receivable, payable = F.coalesce("_receivable", zero), F.coalesce("_payable", zero)
    return out.select("entity_id", "month", "trades",
                      _to_double(sold).alias("sold_kwh"), _to_double(bought).alias("bought_kwh"),
                      _to_double(bought - sold).alias("net_kwh"),
                      _to_double(receivable).alias("receivable"), _to_double(payable).alias("payable"),
                      _to_double(receivable - payable).alias("net_amount"))


def hourly_load_profile(tx: DataFrame, c: DataFrame) -> DataFrame:
    """Energy sold per client type, weekday (1 is Monday) and hour, and the mean per calendar day of that weekday.

    Days without any sale count as well: they are taken from the calendar between the first
    and the last matched sale.  Sales are summed per client before they meet the clients.
    """
    day = F.to_date("transaction_date")
    sales = tx.filter(F.col("transaction_type") == SALE).groupBy("entity_id", (F.weekday(day) + 1).alias("weekday"), F.hour("transaction_date").alias("hour")).agg(
        F.count("*").alias("sales"), F.sum("quantity_kwh").alias("energy_kwh"), F.min(day).alias("first"), F.max(day).alias("last"))
    slots = sales.join(c.select("client_id", "client_type"), F.col("entity_id") == F.col("client_id")).groupBy("client_type", "weekday", "hour").agg(
        F.sum("sales").alias("sales"), F.sum("energy_kwh").alias("energy_kwh"), F.min("first").alias("first"), F.max("last").alias("last"))
    every = Window.partitionBy(F.lit(0))  # at most 168 rows per client type are left
    first, last = F.min("first").over(every), F.max("last").over(every)
    ahead = F.pmod(F.col("weekday") - 1 - F.weekday(first), F.lit(7))
    days = (F.floor((F.date_diff(last, first) - ahead) / 7) + 1).cast("long")
    return slots.withColumn("days", days).select("client_type", "weekday", "hour", "sales", "energy_kwh", "days", (F.col("energy_kwh") / F.col("days")).alias("avg_kwh"))
