"""Dashboard histories: daily figures for every day, and approximate monthly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.functions.dates import date_lit, midnight_window, on_or_before, parse_day
from tradewise.operators import documents as docs
from tradewise.operators.credits import first_pair_per_invoice, with_credits, zero_if_null
from tradewise.operators.paging import conform
from tradewise.schema import TradeTables
from tradewise.sources.publish import latest, new_folder, publish

DAILY_ROWS = ("sales_day date, total_invoices bigint, total_products bigint, "
              "total_net_amount decimal(29,2), total_receivables_amount decimal(30,2)")
RECOMPUTED = "first_day string, last_day string"


def daily_kpi_history(t: TradeTables, start=None, end=None) -> DataFrame:
    """The daily dashboard figures for every day with a sales invoice.

    Per day: sales invoices (any state), distinct known products on their
    lines, and the net and receivable totals of active invoices with lines,
    netting each invoice's first line-and-credit pair. ``start``/``end``
    restrict the days computed (``end`` inclusive).
    """
    window = None
    if start is not None or end is not None:
        window = midnight_window("invoice_date", start, None)
        if end is not None:
            window = window & on_or_before("invoice_date", end)
    hdr = docs.headers(t, "SI", where=window, cols=("invoice_id", "invoice_date", "active", "net_amount",
                                                    "paid_amount"))
    hdr = hdr.withColumn("sales_day", F.to_date("invoice_date"))
    invoices = hdr.groupBy("sales_day").agg(F.count_distinct("invoice_id").alias("total_invoices"))

    known = (hdr.select("invoice_id", "sales_day")
             .join(t.invoice_lines.select("invoice_id", "product_id", "segment_id"), "invoice_id")
             .join(docs.segments(t).select("segment_id"), "segment_id", "left_semi")
             .join(t.products.select("product_id"), "product_id", "left_semi"))
    products = known.groupBy("sales_day").agg(F.count_distinct("product_id").alias("total_products"))

    active = docs.header_lines(hdr.filter(F.col("active")).drop("active"), t,
                               line_cols=("invoice_detail_id",))
    paired = with_credits(active, t, cols=["credit_line_id", "note_net", "note_paid"])
    firsts = first_pair_per_invoice(paired, ["invoice_detail_id", "credit_line_id", "sales_day",
                                             "net_amount", "paid_amount", "note_net", "note_paid"])
    money = firsts.groupBy("sales_day").agg(
        F.sum(F.col("net_amount") - zero_if_null("note_net")).alias("total_net_amount"),
        F.sum(F.col("paid_amount") - zero_if_null("note_paid")).alias("_paid"))
    money = money.withColumn("total_receivables_amount", F.col("total_net_amount") - F.col("_paid"))

    out = (invoices.join(products, "sales_day", "left").join(money, "sales_day", "left")
                   .withColumn("total_products", F.coalesce(F.col("total_products"), F.lit(0))))
    return conform(out, DAILY_ROWS)


def write_daily_kpi_history(t: TradeTables, target: str, start=None, end=None) -> None:
    """Store the history under ``target``, one partition per month, and put it in force.

    With ``start``/``end`` only those days are recomputed and the stored days
    outside the range are kept. The table has one row per day, so each run writes
    a whole new version: days and months that no longer have sales disappear, and
    a run that stops half-way leaves the previous version in force.
    """
    fresh = daily_kpi_history(t, start, end).withColumn("month", F.date_format("sales_day", "yyyy-MM"))
    first, last = parse_day(start), parse_day(end)
    before = stored_daily_kpi_history(t.spark, target)
    if before is not None and (first or last):
        outside = F.lit(False)
        if first:
            outside = outside | (F.col("sales_day") < date_lit(first))
        if last:
            outside = outside | (F.col("sales_day") > date_lit(last))
        fresh = fresh.unionByName(before.filter(outside))
    folder = new_folder()
    fresh.repartition("month").write.partitionBy("month").parquet(f"{target}/{folder}")
    publish(t.spark, target, folder, [(first and str(first), last and str(last))], RECOMPUTED)


def stored_daily_kpi_history(spark: SparkSession, target: str) -> DataFrame | None:
    """The history in force, with its ``month``; None before the first run."""
    version = latest(spark, target, RECOMPUTED).first()
    return version and spark.read.schema(f"{DAILY_ROWS}, month string").parquet(f"{target}/{version.folder}")


def _sales_lines(t: TradeTables) -> DataFrame:
    """Lines of sales invoices, copies included: distinct counts ignore copies, so the
    copy removal (a shuffle) is skipped."""
    hdr = docs.headers(t, "SI", cols=("invoice_id", "vendor_id", "invoice_date"))
    return hdr.join(t.invoice_lines.select("invoice_id", "product_id"), "invoice_id")


# Sketches of 2^14 registers: a standard error under 1%, and nearly exact for small groups.
SKETCH_BITS = 14


def _estimate(column: str) -> F.Column:
    """Distinct values of a column, by one sketch per group that merges map-side."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).cast("double")


def approx_monthly_kpis(t: TradeTables) -> DataFrame:
    """Distinct sales invoices, customers and products per month, estimated.

    Estimates stay within 5% of the exact counts (see :func:`_estimate`).
    """
    df = _sales_lines(t).select(F.year("invoice_date").alias("sales_year"),
                                F.month("invoice_date").alias("sales_month"),
                                "invoice_id", "vendor_id", "product_id")
    out = df.groupBy("sales_year", "sales_month").agg(
        _estimate("invoice_id").alias("invoices_est"), _estimate("vendor_id").alias("customers_est"),
        _estimate("product_id").alias("products_est"))
    return conform(out, "sales_year int, sales_month int, invoices_est double, customers_est double, "
                        "products_est double")


def approx_daily_products_sold(t: TradeTables) -> DataFrame:
    """Distinct products on each day's sales invoices, estimated within 5%."""
    df = (_sales_lines(t).filter(F.col("product_id").isNotNull())
          .select(F.to_date("invoice_date").alias("sales_day"), "product_id"))
    out = df.groupBy("sales_day").agg(_estimate("product_id").alias("products_est"))
    return conform(out, "sales_day date, products_est double")
