"""Declared schemas of the ten ERP extracts and the bundle the reports read.

Money and quantities are decimal(18,2), timestamps are zone-free and ids are
64-bit. Column names follow the ERP, lower-cased; the credit link of a line is
``credited_detail_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
TS = TimestampNTZType()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


TABLE_SCHEMAS: dict[str, StructType] = {
    "invoices": _struct(
        ("invoice_id", LongType()), ("invoice_code", StringType()), ("invoice_date", TS),
        ("vendor_id", LongType()), ("currency_id", LongType()), ("transaction_type_id", LongType()),
        ("total_amount", MONEY), ("tax_amount", MONEY), ("net_amount", MONEY),
        ("paid_amount", MONEY), ("active", BooleanType()), ("last_modification_datetime", TS),
    ),
    "invoice_lines": _struct(
        ("invoice_detail_id", LongType()), ("invoice_id", LongType()), ("product_id", LongType()),
        ("segment_id", LongType()), ("qty", MONEY), ("rate", MONEY), ("amount", MONEY),
        ("net_amount", MONEY), ("credited_detail_id", LongType()),
    ),
    "parties": _struct(
        ("vendor_id", LongType()), ("description", StringType()), ("vendor_type", StringType()),
        ("active", BooleanType()),
    ),
    "products": _struct(
        ("product_id", LongType()), ("product_code", StringType()), ("product_name", StringType()),
        ("description", StringType()), ("sold_qty", MONEY), ("active", BooleanType()),
        ("is_working", BooleanType()), ("last_modification_datetime", TS),
    ),
    "segments": _struct(("segment_id", LongType()), ("description", StringType())),
    "currencies": _struct(("currency_id", LongType()), ("description", StringType())),
    "transaction_types": _struct(("transaction_type_id", LongType()), ("description", StringType())),
    "warehouses": _struct(
        ("warehouse_id", LongType()), ("warehouse_code", StringType()), ("description", StringType()),
    ),
    "stock": _struct(
        ("product_id", LongType()), ("warehouse_id", LongType()), ("in_qty", MONEY),
        ("out_qty", MONEY), ("bal_qty", MONEY),
    ),
    "stock_ledger": _struct(
        ("vendor_id", LongType()), ("product_id", LongType()), ("warehouse_id", LongType()),
        ("movement_type", StringType()), ("qty", MONEY), ("amount", MONEY),
    ),
}

# Month-end balances; read only by reports on past stock, so not part of the bundle below.
STOCK_SNAPSHOTS = _struct(("snapshot_date", DateType()), ("product_id", LongType()), ("warehouse_id", LongType()),
                          ("bal_qty", MONEY))

# Tables whose size does not grow with the business: a few dozen rows each.
SMALL_TABLES = ("segments", "currencies", "transaction_types", "warehouses")

# Stored lines are small (some 20 bytes) but take many times that while they are sorted and compared.
# Spark sizes tasks by the stored form; about 400,000 lines a task keep its memory low at any table size.
LINE_BYTES_PER_TASK = 8 << 20


@dataclass(frozen=True)
class TradeTables:
    """The ten extracts as DataFrames. Reports take this bundle first."""

    invoices: DataFrame
    invoice_lines: DataFrame
    parties: DataFrame
    products: DataFrame
    segments: DataFrame
    currencies: DataFrame
    transaction_types: DataFrame
    warehouses: DataFrame
    stock: DataFrame
    stock_ledger: DataFrame
    # Over how many tasks joins of whole invoices deal the lines; 0 leaves it to Spark.
    line_tasks: int = 0

    @classmethod
    def load(cls, spark: SparkSession, path: str, fmt: str = "parquet") -> "TradeTables":
        """Read ``<path>/<table>.<fmt>`` for every table, checking the schema."""
        from tradewise.sources.files import read_table, stored_bytes, table_path

        tables = {name: read_table(spark, path, name, fmt) for name in TABLE_SCHEMAS}
        size = stored_bytes(spark, table_path(path, "invoice_lines", fmt))
        return cls(**tables, line_tasks=size // LINE_BYTES_PER_TASK)

    @property
    def spark(self) -> SparkSession:
        return self.invoices.sparkSession

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose the tables as temporary views (``<prefix><table>``) for SQL users."""
        names = []
        for name, df in self.as_dict().items():
            df.createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_SCHEMAS}
