"""Document headers, their lines, and the dimension tables under report names.

Reading invoices and lines
--------------------------
About 0.4% of line rows are exact copies (same ``invoice_detail_id``). Copies
share their ``invoice_id``, so reports drop them *after* joining headers, keyed
on ``(invoice_id, invoice_detail_id)``: when the header join is a sort-merge
join its output is already hash-partitioned on ``invoice_id`` and the
de-duplication needs no second shuffle; when the headers are filtered small
enough to broadcast, only the surviving lines are shuffled.

Large line tables are dealt by invoice over a number of tasks that grows with
them (``TradeTables.line_tasks``), so a task's memory doesn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewise.functions.text import is_doc
from tradewise.schema import TradeTables

HEADER_COLS = ("invoice_id", "invoice_code", "invoice_date", "vendor_id", "currency_id",
               "transaction_type_id", "total_amount", "tax_amount", "net_amount",
               "paid_amount", "active", "last_modification_datetime")

# Tables that need no more tasks than this are left to Spark, which merges small tasks.
FEW_TASKS = 16


def headers(t: TradeTables, kind: str | None = None, active: bool | None = None,
            where: Column | None = None, cols: tuple | list | None = None) -> DataFrame:
    """Invoice headers of one document kind ('SI', 'PI', 'CN' or None for any)."""
    df = t.invoices
    if active is not None:
        df = df.filter(F.col("active") == F.lit(active))
    if where is not None:
        df = df.filter(where)
    if kind is not None:
        df = df.filter(is_doc("invoice_code", kind))
    return df.select(*(cols or HEADER_COLS))


def lines(t: TradeTables) -> DataFrame:
    """Line rows with the line's net amount renamed to ``line_net_amount``."""
    return t.invoice_lines.withColumnRenamed("net_amount", "line_net_amount")


def dedupe_lines(df: DataFrame) -> DataFrame:
    """Drop repeated line rows (copies share invoice id and line id)."""
    return df.dropDuplicates(["invoice_id", "invoice_detail_id"])


def by_invoice(df: DataFrame, t: TradeTables, *keys: str) -> DataFrame:
    """Rows dealt by invoice (and further keys) over as many tasks as a large line table needs."""
    return df.repartition(t.line_tasks, "invoice_id", *keys) if t.line_tasks > FEW_TASKS else df


def header_lines(hdr: DataFrame, t: TradeTables, how: str = "inner",
                 line_cols: tuple | list | None = None) -> DataFrame:
    """Headers joined to their distinct lines on ``invoice_id``."""
    ln = lines(t)
    if line_cols is not None:
        ln = ln.select("invoice_id", *[c for c in line_cols if c != "invoice_id"])
    return dedupe_lines(by_invoice(hdr, t).join(by_invoice(ln, t), "invoice_id", how))


def parties(t: TradeTables) -> DataFrame:
    return t.parties.select("vendor_id", F.col("description").alias("vendor_name"),
                            "vendor_type", F.col("active").alias("party_active"))


def products(t: TradeTables) -> DataFrame:
    return t.products.select(
        "product_id", "product_code", "product_name",
        F.col("description").alias("product_description"), "sold_qty",
        F.col("active").alias("product_active"), "is_working",
        F.col("last_modification_datetime").alias("product_modified"))


# The four reference tables below have a fixed handful of rows whatever the
# data volume, so broadcasting them is always safe.

def segments(t: TradeTables) -> DataFrame:
    return F.broadcast(t.segments.select("segment_id", F.col("description").alias("segment")))


def currencies(t: TradeTables) -> DataFrame:
    return F.broadcast(t.currencies.select("currency_id", F.col("description").alias("currency")))


def transaction_types(t: TradeTables) -> DataFrame:
    return F.broadcast(t.transaction_types.select(
        "transaction_type_id", F.col("description").alias("type_description")))


def warehouses(t: TradeTables) -> DataFrame:
    return F.broadcast(t.warehouses.select(
        "warehouse_id", "warehouse_code", F.col("description").alias("warehouse_description")))
