"""Sales reports: KPI tiles, monthly charts and net sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewise.functions.dates import (
    growth_pct,
    half_open,
    in_year,
    midnight_window,
    on_day,
    report_window,
)
from tradewise.functions.taxonomy import chart_filter, segment_filter
from tradewise.functions.text import contains, is_sale_party, same_text
from tradewise.operators import documents as docs
from tradewise.operators.credits import credit_lines, with_credits
from tradewise.operators.kpi import kpi_counters
from tradewise.operators.paging import conform, paginate
from tradewise.schema import TradeTables

# --- KPI tiles ------------------------------------------------------------------


def sales_growth(t: TradeTables, current_year=2024, previous_year=2023) -> DataFrame:
    """Year-over-year growth in the number of distinct document lines (not money).

    Any document kind, active or not; growth is 100 when the previous year is 0.
    """
    hdr = docs.headers(t, None, where=in_year("invoice_date", current_year)
                       | in_year("invoice_date", previous_year), cols=("invoice_id", "invoice_date"))
    df = hdr.join(t.invoice_lines.select("invoice_id", "invoice_detail_id"), "invoice_id")
    # Distinct (year, line) pairs, then a count per year: two plain aggregates
    # instead of two distinct aggregates, which would copy every line row.
    per_year = (df.select(F.year("invoice_date").alias("y"), "invoice_detail_id").distinct()
                  .groupBy("y").agg(F.count(F.lit(1)).alias("n")))
    zero = F.lit(0).cast("bigint")
    out = per_year.agg(
        F.coalesce(F.sum(F.when(F.col("y") == int(current_year), F.col("n"))), zero).alias("cur"),
        F.coalesce(F.sum(F.when(F.col("y") == int(previous_year), F.col("n"))), zero).alias("prev"))
    return out.select(F.lit(int(current_year)).alias("sales_year"),
                      F.col("cur").alias("current_year_sales"),
                      F.col("prev").alias("previous_year_sales"),
                      growth_pct(F.col("cur"), F.col("prev")).alias("sales_growth_percentage"))


def invoices_on_day(t: TradeTables, as_of="2024-12-30", active_only: bool = False) -> DataFrame:
    """Number of sales invoices dated ``as_of`` (all states unless ``active_only``)."""
    hdr = docs.headers(t, "SI", active=True if active_only else None,
                       where=on_day("invoice_date", as_of), cols=("invoice_id",))
    return hdr.agg(F.count_distinct("invoice_id").alias("total_invoices"))


def products_sold_on_day(t: TradeTables, as_of="2024-12-30") -> DataFrame:
    """Distinct known products on the sales invoices of one day."""
    hdr = docs.headers(t, "SI", where=on_day("invoice_date", as_of), cols=("invoice_id",))
    df = (hdr.join(t.invoice_lines.select("invoice_id", "product_id", "segment_id"), "invoice_id")
             .join(docs.segments(t).select("segment_id"), "segment_id", "left_semi"))
    sold = df.select("product_id").distinct().join(t.products.select("product_id"), "product_id", "left_semi")
    return sold.agg(F.count(F.lit(1)).alias("total_products"))


def _segment_lines(t: TradeTables, hdr: DataFrame, line_cols=("invoice_detail_id", "segment_id")) -> DataFrame:
    df = hdr.join(t.invoice_lines.select("invoice_id", *line_cols), "invoice_id")
    return df.join(docs.segments(t), "segment_id")


def _traded_in(df: DataFrame, entity: str, known: DataFrame) -> DataFrame:
    """Each known entity once per segment text it traded in.

    There are few segments, so this is small before the entity's own table is
    joined, however many lines one customer or product has.
    """
    return df.select(entity, "segment").distinct().join(known.select(entity), entity, "left_semi")


def invoice_counts_by_month(t: TradeTables, year=2023, category="Electrical", city="KHI") -> DataFrame:
    """Per month of ``year``: distinct active sales invoices by category, city and in total."""
    hdr = docs.headers(t, "SI", active=True, where=in_year("invoice_date", year),
                       cols=("invoice_id", "invoice_date"))
    df = _segment_lines(t, hdr).withColumn("transaction_month", F.month("invoice_date"))
    return kpi_counters(df, "invoice_id", "segment", category, city, by=["transaction_month"],
                        noun="invoices")


def invoice_kpis(t: TradeTables, category="Compressor", city="", start="2024-01-01",
                 end="2024-06-30") -> DataFrame:
    """Distinct sales invoices (any state) by category, city and in total over a window.

    Both bounds are taken at midnight, so the rest of the end day is left out.
    """
    hdr = docs.headers(t, "SI", where=midnight_window("invoice_date", start, end), cols=("invoice_id",))
    return kpi_counters(_segment_lines(t, hdr), "invoice_id", "segment", category, city,
                        noun="invoices", total_name="total_number_of_invoices")


def customer_kpis(t: TradeTables, category="Rice", city="LHR", start="2024-01-01",
                  end="2024-06-30") -> DataFrame:
    """Distinct customers (parties of type Sale) trading in a window, by category and city."""
    hdr = docs.headers(t, None, where=midnight_window("invoice_date", start, end),
                       cols=("invoice_id", "vendor_id"))
    df = _traded_in(_segment_lines(t, hdr), "vendor_id", t.parties.filter(is_sale_party("vendor_type")))
    return kpi_counters(df, "vendor_id", "segment", category, city, noun="customers",
                        total_name="total_number_of_customers")


def product_kpis(t: TradeTables, category="Electrical", city="", start="2024-01-01",
                 end="2024-06-30") -> DataFrame:
    """Distinct known products traded in a window, by category, city and in total."""
    hdr = docs.headers(t, None, where=midnight_window("invoice_date", start, end), cols=("invoice_id",))
    df = _traded_in(_segment_lines(t, hdr, ("segment_id", "product_id")), "product_id", t.products)
    return kpi_counters(df, "product_id", "segment", category, city, noun="products",
                        total_name="total_number_of_products")


# --- charts -----------------------------------------------------------------------


def sales_by_month(t: TradeTables, year=2024, category="", city="") -> DataFrame:
    """Monthly sales chart: header net amount summed once per matching distinct line.

    A three-line invoice counts three times, as the chart has always shown it.
    ``year=0`` pools all years.
    """
    window = in_year("invoice_date", year) if int(year) != 0 else None
    hdr = docs.headers(t, "SI", where=window, cols=("invoice_id", "invoice_date", "net_amount"))
    df = docs.header_lines(hdr, t, line_cols=("invoice_detail_id", "segment_id"))
    df = df.join(docs.segments(t), "segment_id").filter(chart_filter("segment", category, city))
    out = df.groupBy(F.month("invoice_date").alias("sales_month")).agg(
        F.sum("net_amount").alias("total_sales"))
    return conform(out, "sales_month int, total_sales decimal(28,2)")


# --- sales lines net of credit-note lines -------------------------------------------

LINE_ROWS = ("vendor_id bigint, vendor_name string, segment string, invoice_code string, "
             "transaction_type string, product_id bigint, product_group string, qty decimal(18,2), "
             "unit_rate decimal(18,2), currency string, total_amount decimal(19,2), "
             "invoice_date timestamp_ntz")
INVOICE_LINE_ROWS = LINE_ROWS.replace("vendor_id bigint, vendor_name string",
                                      "invoice_id bigint, invoice_detail_id bigint")


def _sales_star(t: TradeTables, category, city, segment, start, end) -> DataFrame:
    """Distinct lines of active sales invoices in the window with party, product, segment, currency."""
    hdr = docs.headers(t, "SI", active=True, where=report_window("invoice_date", start, end))
    hdr = (hdr.join(docs.parties(t).select("vendor_id", "vendor_name", "vendor_type"), "vendor_id")
              .join(docs.currencies(t), "currency_id"))
    df = docs.header_lines(hdr, t, line_cols=("invoice_detail_id", "product_id", "segment_id", "qty",
                                              "rate", "amount", "line_net_amount"))
    seg = docs.segments(t).filter(segment_filter("segment", category, city, segment))
    return (df.join(seg, "segment_id")
              .join(docs.products(t).select("product_id", "product_name"), "product_id"))


def net_line_rows(t: TradeTables, category="", city="", segment="", start="2024-01-01",
                  end="2024-03-31") -> DataFrame:
    """One row per active sales line and crediting credit-note line (or none), with the
    line amount less the credit line's amount and the crediting note's header values."""
    df = _sales_star(t, category, city, segment, start, end)
    df = with_credits(df, t, cols=["credit_line_id", "credit_amount", "note_tax", "note_net"])
    return df.withColumn("line_total",
                         F.col("amount") - F.coalesce(F.col("credit_amount"), F.lit(0)))


def _line_columns(df: DataFrame, by_invoice: bool) -> DataFrame:
    ident = ["invoice_id", "invoice_detail_id"] if by_invoice else ["vendor_id", "vendor_name"]
    out = df.select(*ident, "segment", "invoice_code", F.col("vendor_type").alias("transaction_type"),
                    "product_id", F.col("product_name").alias("product_group"), "qty",
                    F.col("rate").alias("unit_rate"), "currency",
                    F.col("line_total").alias("total_amount"), "invoice_date")
    return conform(out, INVOICE_LINE_ROWS if by_invoice else LINE_ROWS)


def sales_lines_by_customer(t: TradeTables, category="", city="", segment="", start="2024-01-01",
                            end="2024-03-31", page: int | None = None, page_size: int = 10) -> DataFrame:
    """Active sales invoice lines net of each crediting credit-note line.

    Filters on the segment text: category prefix, city suffix and exact
    segment; a segment with a city, or an unknown category or city, gives no
    rows. A line credited twice appears twice. Pages are ordered by vendor_id.
    """
    out = _line_columns(net_line_rows(t, category, city, segment, start, end), by_invoice=False)
    return paginate(out, [("vendor_id", True)], page, page_size)


def sales_lines_by_customer_search(t: TradeTables, category="", city="", segment="", start="2024-01-01",
                                   end="2024-03-31", invoice_code="", customer="traders",
                                   product="valve", warehouse="") -> DataFrame:
    """:func:`sales_lines_by_customer` narrowed by invoice code, customer, product and
    segment-text searches."""
    df = net_line_rows(t, category, city, segment, start, end).filter(
        contains("invoice_code", invoice_code) & contains("vendor_name", customer)
        & contains("product_name", product) & contains("segment", warehouse))
    return _line_columns(df, by_invoice=False)


def sales_lines_by_invoice(t: TradeTables, category="", city="", segment="", start="2024-01-01",
                           end="2024-03-31", page: int | None = None, page_size: int = 10) -> DataFrame:
    """The net sales lines keyed by invoice and line id; pages are newest first."""
    out = _line_columns(net_line_rows(t, category, city, segment, start, end), by_invoice=True)
    return paginate(out, [("invoice_date", False), ("invoice_detail_id", True)], page, page_size)


def sales_lines_by_invoice_search(t: TradeTables, category="", city="", segment="", start="2024-01-01",
                                  end="2024-03-31", invoice_id="", invoice_code="si-", product="",
                                  warehouse="khi") -> DataFrame:
    """:func:`sales_lines_by_invoice` narrowed by invoice id, code, product and segment searches."""
    df = net_line_rows(t, category, city, segment, start, end).filter(
        contains(F.col("invoice_id").cast("string"), invoice_id) & contains("invoice_code", invoice_code)
        & contains("product_name", product) & contains("segment", warehouse))
    return _line_columns(df, by_invoice=True)


SUMMARY_ROWS = ("vendor_id bigint, customer_name string, total_invoice bigint, currency string, "
                "total_amount decimal(29,2), total_tax decimal(29,2), total_net_amount decimal(29,2), "
                "total_quantity decimal(28,2)")


def _summary(df: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(18,2)")
    out = df.groupBy("vendor_id", "vendor_name", "currency").agg(
        F.count_distinct("invoice_id").alias("total_invoice"),
        (F.sum("total_amount") - F.coalesce(F.sum("credit_amount"), zero)).alias("total_amount"),
        (F.sum("tax_amount") - F.coalesce(F.sum_distinct("note_tax"), zero)).alias("total_tax"),
        (F.sum("net_amount") - F.coalesce(F.sum_distinct("note_net"), zero)).alias("total_net_amount"),
        F.sum("qty").alias("total_quantity"))
    return conform(out.withColumnRenamed("vendor_name", "customer_name"), SUMMARY_ROWS)


def customer_sales_summary(t: TradeTables, category="", city="", segment="", start="2024-01-01",
                           end="2024-03-31", page: int | None = None, page_size: int = 10) -> DataFrame:
    """Per customer and currency over the net sales lines: invoices, amounts, quantity.

    Header amounts are summed once per line row; credit-line amounts come off
    the total, and the distinct tax and net values of the crediting notes come
    off tax and net (two notes of equal value count once).
    """
    out = _summary(net_line_rows(t, category, city, segment, start, end))
    return paginate(out, [("vendor_id", True)], page, page_size)


def customer_sales_summary_search(t: TradeTables, category="", city="", segment="", start="2024-01-01",
                                  end="2024-03-31", customer="enterprises") -> DataFrame:
    """:func:`customer_sales_summary` for customers whose name contains ``customer``."""
    df = net_line_rows(t, category, city, segment, start, end).filter(contains("vendor_name", customer))
    return _summary(df)


def trade_lines(t: TradeTables, category="", city="", segment="", vendor_type="", customer="",
                product="", warehouse="", start="2024-01-01", end="2024-01-31") -> DataFrame:
    """Gross lines of any document kind, merged where every shown column agrees.

    Lines are merged by party and product id; names are joined to the result,
    so no later step needs all rows of one product together.
    """
    hdr = docs.headers(t, None, where=report_window("invoice_date", start, end),
                       cols=("invoice_id", "invoice_date", "vendor_id", "currency_id"))
    df = docs.header_lines(hdr, t, line_cols=("invoice_detail_id", "product_id", "segment_id", "qty", "rate",
                                              "amount"))
    seg = docs.segments(t).filter(segment_filter("segment", category, city, segment)
                                  & contains("segment", warehouse))
    df = df.join(seg, "segment_id").join(docs.currencies(t), "currency_id")
    merged = df.groupBy("vendor_id", "segment", "product_id", "qty", F.col("rate").alias("unit_rate"), "currency",
                        "invoice_date").agg(
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).alias("total_amount"))
    party = docs.parties(t).filter(contains("vendor_name", customer))
    if vendor_type:
        party = party.filter(same_text("vendor_type", vendor_type))
    out = (merged.join(party.select("vendor_id", "vendor_name", F.col("vendor_type").alias("transaction_type")),
                       "vendor_id")
                 .join(docs.products(t).filter(contains("product_name", product))
                       .select("product_id", F.col("product_name").alias("product_group")), "product_id"))
    return conform(out, "vendor_id bigint, vendor_name string, segment string, transaction_type string, "
                        "product_id bigint, product_group string, qty decimal(18,2), "
                        "unit_rate decimal(18,2), currency string, total_amount decimal(28,2), "
                        "invoice_date timestamp_ntz")


def customer_product_sales(t: TradeTables, vendor_id=3000000, start="2023-01-01",
                           end="2023-12-31") -> DataFrame:
    """One customer's active sales by product, segment and invoice code in a window."""
    hdr = docs.headers(t, "SI", active=True,
                       where=(F.col("vendor_id") == F.lit(int(vendor_id)))
                       & report_window("invoice_date", start, end),
                       cols=("invoice_id", "vendor_id", "invoice_code"))
    hdr = hdr.join(t.parties.select("vendor_id"), "vendor_id", "left_semi")
    df = docs.header_lines(hdr, t, line_cols=("invoice_detail_id", "product_id", "segment_id",
                                              "qty", "amount"))
    sums = df.join(docs.segments(t), "segment_id").groupBy(
        "product_id", F.col("segment").alias("warehouse"), "invoice_code").agg(
        F.sum("qty").alias("total_quantity_sold"), F.sum("amount").alias("total_sales_amount"))
    out = sums.join(docs.products(t).select("product_id", "product_name"), "product_id")
    return conform(out, "product_id bigint, product_name string, warehouse string, invoice_code string, "
                        "total_quantity_sold decimal(28,2), total_sales_amount decimal(28,2)")


def sales_calendar(t: TradeTables, start="2024-03-01", end="2024-04-01") -> DataFrame:
    """Lines of any document in ``[start, end)`` with the weekday name of their date."""
    hdr = docs.headers(t, None, where=half_open("invoice_date", start, end),
                       cols=("invoice_id", "invoice_date"))
    df = docs.header_lines(hdr, t, line_cols=("invoice_detail_id", "product_id", "segment_id", "qty",
                                              "line_net_amount"))
    df = df.join(docs.segments(t), "segment_id")
    out = df.select("invoice_id", "invoice_detail_id",
                    F.date_format("invoice_date", "EEEE").alias("day_of_week"), "invoice_date",
                    F.col("segment").alias("segment_name"), "product_id",
                    F.col("qty").alias("quantity"), F.col("line_net_amount").alias("total_amount"),
                    F.col("line_net_amount").alias("total_sales_amount"))
    return out


def net_sales_lines(t: TradeTables) -> DataFrame:
    """Every sales invoice line beside its credits and its amount after all credits.

    Credits are aggregated per credited line before the join, so each sales
    line meets one summary row.
    """
    hdr = docs.headers(t, "SI", cols=("invoice_id",))
    sales = docs.header_lines(hdr, t, line_cols=("invoice_detail_id", "amount"))
    credits = (credit_lines(t).groupBy(F.col("credited_detail_id").alias("invoice_detail_id"))
               .agg(F.count_distinct("credit_line_id").alias("credit_lines"),
                    F.sum("credit_amount").alias("credited_amount")))
    df = sales.join(credits, "invoice_detail_id", "left")
    zero = F.lit(0).cast("decimal(28,2)")
    out = df.select("invoice_detail_id", "invoice_id", "amount",
                    F.coalesce(F.col("credit_lines"), F.lit(0)).alias("credit_lines"),
                    F.coalesce(F.col("credited_amount"), zero).alias("credited_amount"))
    out = out.withColumn("net_amount_after_credit", F.col("amount") - F.col("credited_amount"))
    return conform(out, "invoice_detail_id bigint, invoice_id bigint, amount decimal(18,2), "
                        "credit_lines bigint, credited_amount decimal(28,2), "
                        "net_amount_after_credit decimal(29,2)")
