"""Datasets of the lake: their raw text columns, typed forms and warehouse DDL.

Each landed export is a headed CSV whose every field is text.  An
``ExportSpec`` names the dataset, its business key and how each data column is
typed on the way to the processed zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (DateType, DoubleType, IntegerType, StringType, StructField, StructType,
                               TimestampNTZType)

# Kinds of typing applied to a raw text column.
TEXT = "text"          # kept exactly as given
DECIMAL = "decimal"    # plain decimal text -> DOUBLE
TIMESTAMP = "timestamp"  # 'yyyy-MM-dd HH:mm:ss' -> TIMESTAMP_NTZ
DATE = "date"          # 'yyyy-MM-dd' -> DATE

SOURCE_FILE = "source_file"
LOAD_DATE_PARTS = ("year", "month", "day")


@dataclass(frozen=True)
class ExportSpec:
    """One dataset of the raw zone."""

    dataset: str                      # folder name in the zones: transactions, clients, providers
    table: str                        # name of the landed export table
    key: str                          # business key
    columns: tuple[tuple[str, str], ...]  # (column, kind) in file order

    @property
    def data_columns(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def raw_schema(self) -> StructType:
        """All-text schema of a landed CSV file, in header order."""
        return StructType([StructField(n, StringType(), True) for n in self.data_columns])

    def kind(self, column: str) -> str:
        return dict(self.columns)[column]

    @property
    def processed_schema(self) -> StructType:
        """Schema of the processed and curated zones: typed columns plus load-date parts.

        Reading a zone with it keeps the partition columns INT even when every
        row of a read is undated (inference would call such a column void).
        """
        types = {TEXT: StringType(), DECIMAL: DoubleType(), TIMESTAMP: TimestampNTZType(), DATE: DateType()}
        fields = [StructField(n, types[k], True) for n, k in self.columns]
        fields += [StructField(p, IntegerType(), True) for p in LOAD_DATE_PARTS]
        return StructType(fields)


TRADES = ExportSpec(
    dataset="transactions",
    table="trade_exports",
    key="transaction_id",
    columns=(
        ("transaction_id", TEXT),
        ("transaction_date", TIMESTAMP),
        ("transaction_type", TEXT),
        ("entity_id", TEXT),
        ("quantity_kwh", DECIMAL),
        ("price_per_kwh", DECIMAL),
        ("energy_type", TEXT),
        ("total_amount", DECIMAL),
    ),
)

CLIENTS = ExportSpec(
    dataset="clients",
    table="client_exports",
    key="client_id",
    columns=(
        ("client_id", TEXT),
        ("id_type", TEXT),
        ("identification", TEXT),
        ("client_name", TEXT),
        ("city", TEXT),
        ("client_type", TEXT),
        ("contract_start_date", DATE),
    ),
)

PROVIDERS = ExportSpec(
    dataset="providers",
    table="provider_exports",
    key="provider_id",
    columns=(
        ("provider_id", TEXT),
        ("provider_name", TEXT),
        ("energy_type", TEXT),
        ("capacity_mw", DECIMAL),
        ("region", TEXT),
        ("contract_start_date", DATE),
    ),
)

SPECS = {spec.dataset: spec for spec in (TRADES, CLIENTS, PROVIDERS)}

# Trade directions as written in the exports: venta = sale, compra = purchase.
SALE = "venta"
PURCHASE = "compra"

# Warehouse tables.  Ids stay text, so provider and client ids never collide;
# FLOAT columns of the original design are DOUBLE here.
WAREHOUSE_DDL = {
    "customers": (
        "customer_id STRING, id_type STRING, id_number STRING, "
        "customer_name STRING, city STRING, customer_type STRING, "
        "registration_date DATE, processing_timestamp TIMESTAMP, processing_date DATE"
    ),
    "providers": (
        "provider_id STRING, provider_name STRING, energy_type STRING, "
        "capacity_mw DOUBLE, region STRING, processing_timestamp TIMESTAMP, "
        "processing_date DATE"
    ),
    "transactions": (
        "transaction_id STRING, transaction_date TIMESTAMP_NTZ, transaction_type STRING, "
        "entity_id STRING, quantity_kwh DOUBLE, price_per_kwh DOUBLE, energy_type STRING, "
        "status STRING, total_amount DOUBLE, processing_timestamp TIMESTAMP, "
        "processing_date DATE, year INT, month INT, day INT"
    ),
}

WAREHOUSE_TRADE_COLUMNS = [
    "transaction_id", "transaction_date", "transaction_type", "entity_id", "quantity_kwh",
    "price_per_kwh", "energy_type", "status", "total_amount", "processing_timestamp",
    "processing_date", "year", "month", "day",
]
