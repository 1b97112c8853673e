"""Product rankings by quantity sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewise.functions.dates import report_window, required_window
from tradewise.functions.text import contains, same_text
from tradewise.operators import documents as docs
from tradewise.operators.paging import conform
from tradewise.schema import TradeTables

QTY_ROWS = "product_name string, total_quantity decimal(28,2)"


def _sales_qty_by_name(t: TradeTables, window, product="") -> DataFrame:
    hdr = docs.headers(t, "SI", where=window, cols=("invoice_id",))
    df = docs.header_lines(hdr, t, line_cols=("invoice_detail_id", "product_id", "qty"))
    df = df.groupBy("product_id").agg(F.sum("qty").alias("qty"))
    df = df.join(t.products.select("product_id", "product_name"), "product_id")
    df = df.filter(contains("product_name", product))
    return df.groupBy("product_name").agg(F.sum("qty").alias("total_quantity"))


def top_products(t: TradeTables, start="2024-01-01", end="2024-01-31", k: int = 10) -> DataFrame:
    """The ``k`` best-selling product names by sales invoice quantity in a window.

    Names are grouped exactly as stored. Ties go to the name first in order,
    NULL last.
    """
    out = _sales_qty_by_name(t, report_window("invoice_date", start, end))
    out = out.orderBy(F.col("total_quantity").desc(), F.col("product_name").asc_nulls_last()).limit(int(k))
    return conform(out, QTY_ROWS)


def top_products_search(t: TradeTables, start="2024-01-01", end="2024-06-30", product="filter") -> DataFrame:
    """Sales quantity per product name in a window, for names containing ``product``."""
    return conform(_sales_qty_by_name(t, report_window("invoice_date", start, end), product), QTY_ROWS)


def top_products_lifetime(t: TradeTables, product="") -> DataFrame:
    """Lifetime sold quantity per product name from the product master's own counter."""
    out = (t.products.filter(contains("product_name", product))
           .groupBy("product_name").agg(F.sum("sold_qty").alias("total_sold_quantity")))
    return conform(out, "product_name string, total_sold_quantity decimal(28,2)")


def top_products_by_party_type(t: TradeTables, start="2024-01-01", end="2024-03-31",
                               vendor_type="Purchase", product="") -> DataFrame:
    """Quantity and latest date per product traded with one party type in a window."""
    hdr = docs.headers(t, None, where=required_window("invoice_date", start, end),
                       cols=("invoice_id", "vendor_id", "invoice_date"))
    party = t.parties.filter(same_text("vendor_type", vendor_type)).select("vendor_id", "vendor_type")
    df = docs.header_lines(hdr.join(party, "vendor_id"), t, line_cols=("invoice_detail_id", "product_id", "qty"))
    sums = df.groupBy("product_id", F.col("vendor_type").alias("transaction_type")).agg(
        F.sum("qty").alias("total_sold_quantity"), F.max("invoice_date").alias("last_sale_date"))
    out = (sums.join(t.products.select("product_id", "product_name"), "product_id")
               .filter(contains("product_name", product)))
    return conform(out, "product_id bigint, product_name string, transaction_type string, "
                        "total_sold_quantity decimal(28,2), last_sale_date timestamp_ntz")


def top_products_by_month(t: TradeTables, k: int = 10) -> DataFrame:
    """For every month, the ``k`` best-selling product names by sales invoice quantity.

    Quantities are summed per (month, name) first; the ranking window then
    sees one row per name and month, and Spark limits each month's group
    before sorting it.
    """
    hdr = docs.headers(t, "SI", cols=("invoice_id", "invoice_date"))
    df = docs.header_lines(hdr, t, line_cols=("invoice_detail_id", "product_id", "qty"))
    months = ["sales_year", "sales_month"]
    df = df.groupBy(F.year("invoice_date").alias("sales_year"), F.month("invoice_date").alias("sales_month"),
                    "product_id").agg(F.sum("qty").alias("qty"))
    df = df.join(t.products.select("product_id", "product_name"), "product_id")
    per_month = df.groupBy(*months, "product_name").agg(F.sum("qty").alias("total_quantity"))
    rank = Window.partitionBy("sales_year", "sales_month").orderBy(
        F.col("total_quantity").desc(), F.col("product_name").asc_nulls_last())
    out = per_month.withColumn("product_rank", F.row_number().over(rank)).filter(
        F.col("product_rank") <= int(k))
    return conform(out, "sales_year int, sales_month int, product_rank int, product_name string, "
                        "total_quantity decimal(28,2)")
