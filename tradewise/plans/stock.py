"""Stock reports: warehouse stock beside sales, FIFO aging, idle stock, ledger totals."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewise.functions.dates import age_bucket, days_until, report_window, started_window
from tradewise.functions.text import contains
from tradewise.operators import documents as docs
from tradewise.operators.fifo import retained_layers, unit_cost
from tradewise.operators.paging import conform, paginate
from tradewise.schema import TradeTables

WAREHOUSE_SALES_ROWS = ("product_id bigint, product_code string, product_name string, warehouse_id bigint, "
                        "warehouse_description string, in_quantity decimal(18,2), "
                        "out_quantity decimal(18,2), balance_quantity decimal(18,2), "
                        "last_change_date timestamp_ntz, total_sold_quantity decimal(28,2)")


def _window_lines(t: TradeTables, start, end, hdr_cols=("invoice_id",),
                  line_cols=("invoice_detail_id", "product_id", "qty"), window=started_window) -> DataFrame:
    hdr = docs.headers(t, None, where=window("invoice_date", start, end), cols=hdr_cols)
    return docs.header_lines(hdr, t, line_cols=line_cols)


def _warehouse_sales(t: TradeTables, start, end) -> DataFrame:
    df = _window_lines(t, start, end, hdr_cols=("invoice_id", "currency_id"))
    df = df.join(docs.currencies(t).select("currency_id"), "currency_id", "left_semi")
    sold = df.groupBy("product_id").agg(F.sum("qty").alias("total_sold_quantity"))
    prod = docs.products(t).filter(F.col("product_active"))
    stock = t.stock.join(docs.warehouses(t), "warehouse_id")
    out = (sold.join(prod, "product_id").join(stock, "product_id")
               .select("product_id", "product_code", "product_name", "warehouse_id",
                       "warehouse_description", F.col("in_qty").alias("in_quantity"),
                       F.col("out_qty").alias("out_quantity"), F.col("bal_qty").alias("balance_quantity"),
                       F.col("product_modified").alias("last_change_date"), "total_sold_quantity"))
    return conform(out, WAREHOUSE_SALES_ROWS)


def warehouse_product_sales(t: TradeTables, start="2024-01-01", end="2024-12-31",
                            page: int | None = None, page_size: int = 10) -> DataFrame:
    """Each active product's stock per warehouse beside its total line quantity in a window.

    The quantity covers every document kind (purchases and credit notes too)
    and repeats on each warehouse row. It is summed per product before the
    join to stock, so the many-to-many join never multiplies lines.
    """
    return paginate(_warehouse_sales(t, start, end), [("product_id", True)], page, page_size)


def warehouse_product_sales_search(t: TradeTables, start="2024-01-01", end="2024-12-31", product="relay",
                                   warehouse="") -> DataFrame:
    """:func:`warehouse_product_sales` narrowed by product and warehouse searches."""
    return _warehouse_sales(t, start, end).filter(
        contains("product_name", product) & contains("warehouse_description", warehouse))


def warehouse_product_revenue(t: TradeTables, start="2024-01-01", end="2024-12-31", product="",
                              warehouse="") -> DataFrame:
    """Per product, currency and warehouse: stock, quantity and sum, max, min of line net amounts."""
    hdr = (docs.headers(t, None, where=report_window("invoice_date", start, end),
                        cols=("invoice_id", "vendor_id", "currency_id", "last_modification_datetime"))
           .join(t.parties.select("vendor_id"), "vendor_id", "left_semi")
           .join(docs.currencies(t), "currency_id"))
    df = docs.header_lines(hdr, t, line_cols=("invoice_detail_id", "product_id", "qty", "line_net_amount"))
    prod = docs.products(t).filter(contains("product_name", product))
    per = df.groupBy("product_id", "currency").agg(
        F.sum("qty").alias("overtime_sold_quantities"),
        F.sum("line_net_amount").alias("total_sales_amount"),
        F.max("line_net_amount").alias("max_sales_amount"),
        F.min("line_net_amount").alias("min_sales_amount"),
        F.max("last_modification_datetime").alias("last_change"))
    stock = (t.stock.join(docs.warehouses(t), "warehouse_id")
             .filter(contains("warehouse_description", warehouse)))
    out = (per.join(prod, "product_id").join(stock, "product_id")
              .select("product_id", "product_code", "product_name", "product_description",
                      "warehouse_code", "warehouse_description", F.col("in_qty").alias("in_quantity"),
                      F.col("out_qty").alias("out_quantity"), F.col("bal_qty").alias("balance_quantity"),
                      "last_change", "overtime_sold_quantities", "currency", "total_sales_amount",
                      "max_sales_amount", "min_sales_amount"))
    return conform(out, "product_id bigint, product_code string, product_name string, "
                        "product_description string, warehouse_code string, warehouse_description string, "
                        "in_quantity decimal(18,2), out_quantity decimal(18,2), "
                        "balance_quantity decimal(18,2), last_change timestamp_ntz, "
                        "overtime_sold_quantities decimal(28,2), currency string, "
                        "total_sales_amount decimal(28,2), max_sales_amount decimal(18,2), "
                        "min_sales_amount decimal(18,2)")


AGING_ROWS = ("product_id bigint, product_name string, bal_qty decimal(28,2), currency string, "
              "running_amount decimal(28,2), average_running_amount_by_bal_qty double, "
              "last_invoice_date timestamp_ntz, days_since_last_transaction int, days_category string")


def _stock_aging(t: TradeTables, as_of, start, end) -> DataFrame:
    kept = retained_layers(t)
    oldest = kept.groupBy("product_id").agg(F.max_by(
        F.struct("product_name", "bal_qty", "currency", "running_amount", "last_invoice_date"),
        F.col("row_num")).alias("_l")).select("product_id", "_l.*")
    days = days_until("last_invoice_date", as_of)
    out = oldest.select(
        "product_id", "product_name", "bal_qty", "currency", "running_amount",
        unit_cost().alias("average_running_amount_by_bal_qty"), "last_invoice_date",
        days.alias("days_since_last_transaction"), age_bucket(days).alias("days_category"))
    out = out.filter(report_window("last_invoice_date", start, end))
    return conform(out, AGING_ROWS)


def stock_aging(t: TradeTables, as_of="2024-12-31", start=None, end=None,
                page: int | None = None, page_size: int = 10) -> DataFrame:
    """Per product in stock: its oldest retained FIFO layer, cumulative cost and age.

    Age runs from the latest purchase. The window applies to that latest
    purchase date, after the layers are built. Pages are newest first.
    """
    return paginate(_stock_aging(t, as_of, start, end), [("last_invoice_date", False)], page, page_size)


def stock_aging_search(t: TradeTables, as_of="2024-12-31", start=None, end=None, product="breaker") -> DataFrame:
    """:func:`stock_aging` for product names containing ``product``.

    The products are picked first, so only their lines are joined and layered.
    """
    named = t.products.filter(contains("product_name", product))
    of_these = {name: getattr(t, name).join(named.select("product_id"), "product_id", "left_semi")
                for name in ("invoice_lines", "stock")}
    return _stock_aging(replace(t, products=named, **of_these), as_of, start, end)


def stock_layers(t: TradeTables, product_id=7000000, as_of="2024-12-31",
                 page: int | None = None, page_size: int = 10) -> DataFrame:
    """Every retained FIFO layer of one product, with running totals and age.

    The cost per unit is the mean over all retained layers of running amount
    over stock on hand, the same on every row.
    """
    one = F.col("product_id") == F.lit(int(product_id))
    kept = retained_layers(replace(t, invoice_lines=t.invoice_lines.filter(one), stock=t.stock.filter(one)))
    # bal_qty is the same on every layer of a product, so the mean of
    # running_amount / bal_qty is the exact decimal mean of running_amount over
    # bal_qty: one division, and no dependence on the order rows are summed in.
    mean = unit_cost(F.avg("running_amount").over(Window.partitionBy("product_id")), "bal_qty")
    days = days_until("last_invoice_date", as_of)
    out = kept.select(
        "invoice_detail_id", "product_id", "product_name", "bal_qty", "currency", "running_amount",
        mean.alias("average_running_amount_by_bal_qty"), "last_invoice_date",
        days.alias("days_since_last_transaction"), age_bucket(days).alias("days_category"),
        "qty", "invoice_date", "running_qty", "amount")
    out = conform(out, "invoice_detail_id bigint, product_id bigint, product_name string, "
                       "bal_qty decimal(28,2), currency string, running_amount decimal(28,2), "
                       "average_running_amount_by_bal_qty double, last_invoice_date timestamp_ntz, "
                       "days_since_last_transaction int, days_category string, qty decimal(18,2), "
                       "invoice_date timestamp_ntz, running_qty decimal(28,2), amount decimal(18,2)")
    return paginate(out, [("invoice_date", False)], page, page_size)


def fifo_layers_all_products(t: TradeTables, as_of="2024-12-31") -> DataFrame:
    """Retained FIFO layers of every product in stock, as one valuation table."""
    out = retained_layers(t).select(
        "invoice_detail_id", "product_id", "invoice_date", "qty", "amount", "running_qty",
        "running_amount", "bal_qty", "row_num", "currency", unit_cost().alias("unit_cost"),
        days_until("last_invoice_date", as_of).alias("days_since_last_transaction"))
    return conform(out, "invoice_detail_id bigint, product_id bigint, invoice_date timestamp_ntz, "
                        "qty decimal(18,2), amount decimal(18,2), running_qty decimal(28,2), "
                        "running_amount decimal(28,2), bal_qty decimal(28,2), row_num int, "
                        "currency string, unit_cost double, days_since_last_transaction int")


def _idle_lines(t: TradeTables, start, end, product_cols=("product_id", "product_name", "product_modified")) -> DataFrame:
    """Latest document date per active, working product and known segment in the window."""
    df = _window_lines(t, start, end, window=report_window, hdr_cols=("invoice_id", "invoice_date"),
                       line_cols=("invoice_detail_id", "product_id", "segment_id"))
    prod = docs.products(t).filter(F.col("product_active") & F.col("is_working")).select(*product_cols)
    latest = df.groupBy("product_id", "segment_id").agg(F.max("invoice_date").alias("last_invoice_date"))
    return latest.join(prod, "product_id").join(docs.segments(t), "segment_id")


def stock_idle_by_segment(t: TradeTables, as_of="2024-12-31", start=None, end=None, product="",
                          warehouse="") -> DataFrame:
    """Days since the last document per active, working product and segment, beside its
    positive stock figures; stock rows with equal figures merge.

    They merge before the join: stock is far smaller than the products' segments with their names.
    """
    latest = _idle_lines(t, start, end, ("product_id", "product_name")).filter(
        contains("product_name", product) & contains("segment", warehouse))
    stock = t.stock.filter(F.col("bal_qty") > 0).select("product_id", "in_qty", "out_qty", "bal_qty").distinct()
    out = (latest.join(stock, "product_id")
                 .select("product_id", "product_name", "segment_id", F.col("segment").alias("description"),
                         "last_invoice_date",
                         days_until("last_invoice_date", as_of).alias("days_since_last_transaction"),
                         F.col("in_qty").alias("total_in_qty"), F.col("out_qty").alias("total_out_qty"),
                         F.col("bal_qty").alias("total_bal_qty")))
    return conform(out, "product_id bigint, product_name string, segment_id bigint, description string, "
                        "last_invoice_date timestamp_ntz, days_since_last_transaction int, "
                        "total_in_qty decimal(18,2), total_out_qty decimal(18,2), total_bal_qty decimal(18,2)")


def stock_idle_by_warehouse(t: TradeTables, as_of="2024-12-31", start=None, end=None,
                            page: int | None = None, page_size: int = 10) -> DataFrame:
    """Days since the last document and age bucket per active, working product, segment
    and warehouse stock row. The segment is not shown, so rows can look alike."""
    latest = _idle_lines(t, start, end)
    stock = t.stock.join(docs.warehouses(t), "warehouse_id").dropDuplicates(["product_id", "warehouse_id"])
    days = days_until("last_invoice_date", as_of)
    out = latest.join(stock, "product_id").select(
        "product_id", "product_name", "warehouse_id", "warehouse_description", "last_invoice_date",
        days.alias("days_since_last_transaction"), F.col("in_qty").alias("total_in_qty"),
        F.col("out_qty").alias("total_out_qty"), F.col("bal_qty").alias("total_bal_qty"),
        F.col("product_modified").alias("last_change_date"), age_bucket(days).alias("days_category"))
    out = conform(out, "product_id bigint, product_name string, warehouse_id bigint, "
                       "warehouse_description string, last_invoice_date timestamp_ntz, "
                       "days_since_last_transaction int, total_in_qty decimal(18,2), "
                       "total_out_qty decimal(18,2), total_bal_qty decimal(18,2), "
                       "last_change_date timestamp_ntz, days_category string")
    return paginate(out, [("last_invoice_date", False)], page, page_size)


# A party's invoices are paired with its ledger totals in shares of about this many.
INVOICES_PER_SHARE = 10_000


def stock_movements(t: TradeTables, product_id=7000000, customer="", warehouse="") -> DataFrame:
    """One product's ledger totals per party, warehouse and movement type, repeated on
    each of that party's document lines (of any product).

    The ledger is filtered to the product and summed first; only then is it
    paired with the party's lines, so the pairing multiplies summaries, not
    ledger rows. A party with many invoices is dealt over several tasks, each of
    which pairs its share of the invoices with all of the party's totals.
    """
    pid = int(product_id)
    ledger = t.stock_ledger.filter(F.col("product_id") == F.lit(pid))
    party = docs.parties(t).filter(F.col("party_active") & contains("vendor_name", customer))
    prod = t.products.filter(F.col("product_id") == F.lit(pid)).select("product_id", "product_name")
    totals = (ledger.join(docs.warehouses(t), "warehouse_id")
                    .groupBy("vendor_id", "product_id", "warehouse_description", "movement_type")
                    .agg(F.sum("qty").alias("total_in_qty"), F.sum("amount").alias("total_amount"))
                    .join(prod, "product_id")
                    .join(party.select("vendor_id", "vendor_name", "vendor_type"), "vendor_id"))
    shares = t.invoices.groupBy("vendor_id").agg(F.expr(f"count(*) DIV {INVOICES_PER_SHARE} + 1").alias("shares"))
    totals = totals.join(shares, "vendor_id")
    hdr = docs.headers(t, None, cols=("invoice_id", "vendor_id", "invoice_date", "transaction_type_id"))
    hdr = (hdr.join(totals.select("vendor_id", "shares").distinct(), "vendor_id")
              .withColumn("share", F.pmod(F.xxhash64("invoice_id"), "shares")).drop("shares"))
    totals = totals.withColumn("share", F.explode(F.expr("sequence(0L, shares - 1)")))
    lines = docs.header_lines(hdr, t, line_cols=("invoice_detail_id", "segment_id"))
    lines = (lines.join(docs.transaction_types(t), "transaction_type_id")
                  .join(docs.segments(t), "segment_id")
                  .filter(contains("segment", warehouse))
                  .select("vendor_id", "share", "invoice_detail_id", "invoice_date",
                          F.col("type_description").alias("description")))
    out = lines.join(totals, ["vendor_id", "share"]).select(
        "invoice_detail_id", "vendor_id", "vendor_name", "vendor_type", "product_id", "product_name",
        "warehouse_description", F.col("movement_type").alias("stockmovementtype"), "total_in_qty",
        "invoice_date", "description", "total_amount")
    return conform(out, "invoice_detail_id bigint, vendor_id bigint, vendor_name string, vendor_type string, "
                        "product_id bigint, product_name string, warehouse_description string, "
                        "stockmovementtype string, total_in_qty decimal(28,2), invoice_date timestamp_ntz, "
                        "description string, total_amount decimal(28,2)")


def stock_balance_check(t: TradeTables) -> DataFrame:
    """Stock rows whose balance is missing or is not in minus out, or that name an
    unknown product or warehouse. Negative balances alone are fine."""
    known_products = t.products.select("product_id", F.lit(True).alias("_known_product"))
    known_wh = docs.warehouses(t).select("warehouse_id", F.lit(True).alias("_known_wh"))
    df = (t.stock.join(known_products, "product_id", "left").join(known_wh, "warehouse_id", "left")
          .withColumn("expected_bal", F.col("in_qty") - F.col("out_qty")))
    out = df.select(
        "product_id", "warehouse_id", "in_qty", "out_qty", "bal_qty", "expected_bal",
        F.col("bal_qty").isNull().alias("bal_missing"),
        F.coalesce(F.col("bal_qty") != F.col("expected_bal"), F.lit(False)).alias("bal_mismatch"),
        F.col("_known_product").isNull().alias("unknown_product"),
        F.col("_known_wh").isNull().alias("unknown_warehouse"))
    out = out.filter(F.col("bal_missing") | F.col("bal_mismatch") | F.col("unknown_product")
                     | F.col("unknown_warehouse"))
    return conform(out, "product_id bigint, warehouse_id bigint, in_qty decimal(18,2), out_qty decimal(18,2), "
                        "bal_qty decimal(18,2), expected_bal decimal(19,2), bal_missing boolean, "
                        "bal_mismatch boolean, unknown_product boolean, unknown_warehouse boolean")
