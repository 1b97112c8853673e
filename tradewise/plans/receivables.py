"""Receivables: what customers still owe on sales invoices, net of credit notes.

Every report here covers active sales invoices and subtracts credit notes
through the credit link of their lines. They differ in how a credit is netted
(see :mod:`tradewise.operators.credits`) and are kept apart on purpose:

* ``receivables_on_day`` / ``receivables_by_invoice``: one row per distinct
  (invoice, crediting note values); an invoice with credited and uncredited
  lines appears more than once.
* the totals and ``receivables_by_customer``: only each invoice's first
  line-and-credit pair is netted.
* ``receivables_by_customer_all_lines``: sums over every line and credit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewise.functions.dates import (
    age_bucket,
    days_until,
    on_day,
    on_or_before,
    started_window,
)
from tradewise.functions.taxonomy import type_filter
from tradewise.functions.text import contains
from tradewise.operators import documents as docs
from tradewise.operators.credits import (
    credit_lines,
    first_pair_per_invoice,
    with_credits,
    zero_if_null,
)
from tradewise.operators.paging import conform, paginate
from tradewise.schema import TradeTables

INVOICE_ROWS = ("invoice_id bigint, vendor_id bigint, description string, invoice_code string, "
                "currency string, total_amount decimal(19,2), tax_amount decimal(19,2), "
                "total_net_amount decimal(19,2), total_paid_amount decimal(19,2), "
                "total_receivables_amount decimal(20,2), invoice_date date")

CUSTOMER_ROWS = ("vendor_id bigint, vendor_description string, total_invoices bigint, currency string, "
                 "total_amount decimal(29,2), tax_amount decimal(29,2), "
                 "total_net_amount decimal(29,2), total_paid_amount decimal(29,2), "
                 "total_receivables_amount decimal(30,2)")

TOTAL_ROWS = "total_net_amount decimal(29,2), total_receivables_amount decimal(30,2)"

FILTERED_TOTAL_ROWS = ("total_invoices bigint, total_net_amount decimal(29,2), "
                       "total_paid_amount decimal(29,2), total_receivables_amount decimal(30,2)")


def _star_lines(t: TradeTables, window, extra_dims: bool = True, prepare=None) -> DataFrame:
    """Active sales invoices in ``window`` with their distinct lines, party,
    product, segment and currency (inner joins drop orphans).

    Party and currency are joined to the headers before the lines, so the
    party join shuffles headers rather than line rows; ``prepare`` may narrow
    the headers further before their lines are joined.
    """
    hdr = docs.headers(t, "SI", active=True, where=window)
    if prepare is not None:
        hdr = prepare(hdr)
    hdr = (hdr.join(docs.parties(t).select("vendor_id", "vendor_name"), "vendor_id")
              .join(docs.currencies(t), "currency_id"))
    df = docs.header_lines(hdr, t, line_cols=("invoice_detail_id", "product_id", "segment_id"))
    if extra_dims:
        df = (df.join(t.products.select("product_id"), "product_id")
                .join(docs.segments(t).select("segment_id"), "segment_id"))
    return df


def _netted_invoice_rows(df: DataFrame, paid_null_as_zero: bool) -> DataFrame:
    """Header values minus the paired note's values, as distinct rows."""
    paid = F.col("paid_amount") - zero_if_null("note_paid")
    if paid_null_as_zero:
        paid = F.coalesce(paid, F.lit(0))
    out = df.select(
        "invoice_id", "vendor_id", F.col("vendor_name").alias("description"), "invoice_code",
        "currency",
        (F.col("total_amount") - zero_if_null("note_total")).alias("total_amount"),
        (F.col("tax_amount") - zero_if_null("note_tax")).alias("tax_amount"),
        (F.col("net_amount") - zero_if_null("note_net")).alias("total_net_amount"),
        paid.alias("total_paid_amount"),
        F.to_date("invoice_date").alias("invoice_date"))
    out = out.withColumn("total_receivables_amount",
                         F.col("total_net_amount") - F.col("total_paid_amount"))
    return conform(out, INVOICE_ROWS).distinct()


def _invoice_searches(df: DataFrame, customer, invoice_id, invoice_code) -> DataFrame:
    return df.filter(contains("vendor_name", customer)
                     & contains(F.col("invoice_id").cast("string"), invoice_id)
                     & contains("invoice_code", invoice_code))


def receivables_on_day(t: TradeTables, as_of="2024-12-30", customer="", invoice_id="",
                       invoice_code="") -> DataFrame:
    """Sales invoices dated ``as_of`` net of each crediting note, with the receivable.

    One row per distinct (invoice, note values); paid stays NULL when the
    invoice's paid amount is NULL.
    """
    df = _star_lines(t, on_day("invoice_date", as_of))
    df = _invoice_searches(df, customer, invoice_id, invoice_code)
    return _netted_invoice_rows(with_credits(df, t), paid_null_as_zero=False)


def receivables_by_invoice(t: TradeTables, start="2024-01-01", end="2024-06-30",
                           page: int | None = None, page_size: int = 10) -> DataFrame:
    """Sales invoices in a window net of each crediting note; NULL paid reads as 0.

    An invoice with credited and uncredited lines gives several rows; equal
    rows collapse. Pages are ordered by vendor_id.
    """
    df = _star_lines(t, started_window("invoice_date", start, end))
    out = _netted_invoice_rows(with_credits(df, t), paid_null_as_zero=True)
    return paginate(out, [("vendor_id", True)], page, page_size)


def receivables_by_invoice_search(t: TradeTables, start="2014-01-01", end="2024-06-01", customer="",
                                  invoice_id="128", invoice_code="") -> DataFrame:
    """:func:`receivables_by_invoice` narrowed by customer, invoice id and code searches."""
    df = _star_lines(t, started_window("invoice_date", start, end))
    df = _invoice_searches(df, customer, invoice_id, invoice_code)
    return _netted_invoice_rows(with_credits(df, t), paid_null_as_zero=True)


# --- first pair per invoice -------------------------------------------------

_PAIR_KEEP = ["invoice_detail_id", "credit_line_id", "vendor_id", "vendor_name", "currency",
              "total_amount", "tax_amount", "net_amount", "paid_amount",
              "note_total", "note_tax", "note_net", "note_paid"]


def _first_pairs(df: DataFrame, t: TradeTables, keep: list[str]) -> DataFrame:
    paired = with_credits(df, t, cols=["credit_line_id", "note_total", "note_tax", "note_net", "note_paid"])
    per_invoice = [c for c in ("vendor_id", "vendor_name", "currency") if c in keep]
    return first_pair_per_invoice(paired, [c for c in keep if c in paired.columns], per_invoice)


def _plain_lines(t: TradeTables, window) -> DataFrame:
    """Active sales invoices in the window that have lines, one row per distinct line."""
    hdr = docs.headers(t, "SI", active=True, where=window,
                       cols=("invoice_id", "net_amount", "paid_amount"))
    return docs.header_lines(hdr, t, line_cols=("invoice_detail_id",))


def _totals(firsts: DataFrame) -> DataFrame:
    net = F.col("net_amount") - zero_if_null("note_net")
    paid = F.col("paid_amount") - zero_if_null("note_paid")
    out = firsts.agg(F.sum(net).alias("total_net_amount"), F.sum(paid).alias("_paid"))
    out = out.withColumn("total_receivables_amount", F.col("total_net_amount") - F.col("_paid"))
    return conform(out, TOTAL_ROWS)


def receivables_total_on_day(t: TradeTables, as_of="2024-12-30") -> DataFrame:
    """Total net and receivable of one day's sales invoices, one credit note per invoice."""
    firsts = _first_pairs(_plain_lines(t, on_day("invoice_date", as_of)), t,
                          ["invoice_detail_id", "credit_line_id", "net_amount", "paid_amount",
                           "note_net", "note_paid"])
    return _totals(firsts)


def receivables_total(t: TradeTables) -> DataFrame:
    """All-time total net and receivable, netting one credit note per invoice."""
    firsts = _first_pairs(_plain_lines(t, None), t,
                          ["invoice_detail_id", "credit_line_id", "net_amount", "paid_amount",
                           "note_net", "note_paid"])
    return _totals(firsts)


def receivables_total_in_range(t: TradeTables, start="2023-01-01", end="2023-12-31") -> DataFrame:
    """Total net and receivable of sales invoices in a window (none: all time)."""
    firsts = _first_pairs(_plain_lines(t, started_window("invoice_date", start, end)), t,
                          ["invoice_detail_id", "credit_line_id", "net_amount", "paid_amount",
                           "note_net", "note_paid"])
    return _totals(firsts)


def _filtered_customer_lines(t: TradeTables, category, segment, city, start, end, customer) -> DataFrame:
    window = started_window("invoice_date", start, end)

    def by_type(hdr: DataFrame) -> DataFrame:
        return (hdr.join(docs.transaction_types(t), "transaction_type_id")
                   .filter(type_filter("type_description", category, segment, city)))

    return _star_lines(t, window, prepare=by_type).filter(contains("vendor_name", customer))


def _per_customer(firsts: DataFrame) -> DataFrame:
    paid = F.col("paid_amount") - zero_if_null("note_paid")
    out = firsts.groupBy("vendor_id", "vendor_name", "currency").agg(
        F.count_distinct("invoice_id").alias("total_invoices"),
        (F.sum("total_amount") - F.sum(zero_if_null("note_total"))).alias("total_amount"),
        (F.sum("tax_amount") - F.sum(zero_if_null("note_tax"))).alias("tax_amount"),
        F.sum(F.col("net_amount") - zero_if_null("note_net")).alias("total_net_amount"),
        F.sum(paid).alias("total_paid_amount"))
    out = (out.withColumn("total_receivables_amount",
                          F.col("total_net_amount") - F.col("total_paid_amount"))
              .withColumnRenamed("vendor_name", "vendor_description"))
    return conform(out, CUSTOMER_ROWS)


def receivables_by_customer(t: TradeTables, category="", segment="", city="", start="2024-01-01",
                            end="2024-12-31", page: int | None = None, page_size: int = 10) -> DataFrame:
    """Receivables per customer and currency under transaction-type filters.

    Category codes, segment and city are matched anywhere in the invoice's
    transaction-type text. Only each invoice's first line-and-credit pair is
    netted. Pages are ordered by vendor_id.
    """
    df = _filtered_customer_lines(t, category, segment, city, start, end, "")
    out = _per_customer(_first_pairs(df, t, _PAIR_KEEP))
    return paginate(out, [("vendor_id", True)], page, page_size)


def receivables_by_customer_search(t: TradeTables, category="", segment="", city="",
                                   start="2024-01-01", end="2024-12-31", customer="sons") -> DataFrame:
    """:func:`receivables_by_customer` for customers whose name contains ``customer``."""
    df = _filtered_customer_lines(t, category, segment, city, start, end, customer)
    return _per_customer(_first_pairs(df, t, _PAIR_KEEP))


def _filtered_totals(t: TradeTables, window, category, segment, city, city_as_suffix) -> DataFrame:
    hdr = docs.headers(t, "SI", active=True, where=window,
                       cols=("invoice_id", "transaction_type_id", "net_amount", "paid_amount"))
    hdr = hdr.join(docs.transaction_types(t), "transaction_type_id").filter(
        type_filter("type_description", category, segment, city, city_as_suffix=city_as_suffix))
    df = docs.header_lines(hdr, t, line_cols=("invoice_detail_id",))
    firsts = _first_pairs(df, t, ["invoice_detail_id", "credit_line_id", "net_amount",
                                  "paid_amount", "note_net", "note_paid"])
    paid = F.col("paid_amount") - zero_if_null("note_paid")
    out = firsts.agg(F.count_distinct("invoice_id").alias("total_invoices"),
                     F.sum(F.col("net_amount") - zero_if_null("note_net")).alias("total_net_amount"),
                     F.sum(paid).alias("total_paid_amount"))
    out = out.withColumn("total_receivables_amount",
                         F.col("total_net_amount") - F.col("total_paid_amount"))
    return conform(out, FILTERED_TOTAL_ROWS)


def receivables_total_filtered(t: TradeTables, category="Rice", segment="", city="", start=None,
                               end=None) -> DataFrame:
    """Grand total of sales invoice receivables under transaction-type and date filters."""
    return _filtered_totals(t, started_window("invoice_date", start, end), category, segment, city,
                            city_as_suffix=False)


def receivables_total_by(t: TradeTables, city="", segment="ABB", category="") -> DataFrame:
    """Grand total for one city (a suffix), segment or category filter, all dates."""
    return _filtered_totals(t, None, category, segment, city, city_as_suffix=True)


def receivables_by_customer_all_lines(t: TradeTables, city="KHI", segment="", category="",
                                      customer="") -> DataFrame:
    """Per customer and currency, summed over every line and every crediting line.

    Header values count once per row; credit-line amounts are subtracted from
    the total, and the distinct values of the crediting notes' tax and net from
    tax and net.
    """
    hdr = (docs.headers(t, "SI", active=True)
           .join(docs.transaction_types(t), "transaction_type_id")
           .filter(type_filter("type_description", category, segment, city, city_as_suffix=True))
           .join(docs.parties(t).select("vendor_id", "vendor_name"), "vendor_id")
           .filter(contains("vendor_name", customer))
           .join(docs.currencies(t), "currency_id"))
    df = with_credits(docs.header_lines(hdr, t, line_cols=("invoice_detail_id",)), t)
    paid = F.col("paid_amount") - zero_if_null("note_paid")
    zero = F.lit(0).cast("decimal(18,2)")
    out = df.groupBy("vendor_id", "vendor_name", "currency").agg(
        F.count_distinct("invoice_id").alias("total_invoices"),
        (F.sum("total_amount") - F.coalesce(F.sum("credit_amount"), zero)).alias("total_amount"),
        (F.sum("tax_amount") - F.coalesce(F.sum_distinct("note_tax"), zero)).alias("tax_amount"),
        (F.sum("net_amount") - F.coalesce(F.sum_distinct("note_net"), zero)).alias("total_net_amount"),
        F.sum(paid).alias("total_paid_amount"),
        F.sum(F.col("net_amount") - zero_if_null("note_net")).alias("_netted"))
    out = out.withColumn("total_receivables_amount", F.col("_netted") - F.col("total_paid_amount"))
    return conform(out.withColumnRenamed("vendor_name", "description"),
                   CUSTOMER_ROWS.replace("vendor_description", "description"))


def document_balances(t: TradeTables, start="2024-01-01", end="2024-03-31", customer="") -> DataFrame:
    """Net, paid and outstanding per active document of any kind; no credit netting."""
    from tradewise.functions.dates import required_window

    hdr = docs.headers(t, None, active=True, where=required_window("invoice_date", start, end))
    df = (hdr.join(docs.parties(t).select("vendor_id", "vendor_name"), "vendor_id")
             .join(docs.currencies(t), "currency_id")
             .filter(contains("vendor_name", customer)))
    paid = F.coalesce(F.col("paid_amount"), F.lit(0).cast("decimal(18,2)"))
    out = df.select("invoice_id", "vendor_id", F.col("vendor_name").alias("description"), "currency",
                    F.col("net_amount").alias("total_amount"), paid.alias("total_paid_amount"),
                    (F.col("net_amount") - paid).alias("total_receivables"), "invoice_date")
    return conform(out, "invoice_id bigint, vendor_id bigint, description string, currency string, "
                        "total_amount decimal(18,2), total_paid_amount decimal(18,2), "
                        "total_receivables decimal(19,2), invoice_date timestamp_ntz")


AGING_ROWS = ("vendor_id bigint, currency string, days_category string, invoices bigint, "
              "outstanding_amount decimal(30,2)")


def invoice_credit_totals(t: TradeTables) -> DataFrame:
    """Per sales line's invoice, the net of the distinct credit notes crediting it."""
    # Copies of a sales line give the same (invoice, note) pair, which the
    # de-duplication below removes, so the lines need no copy removal of their own.
    sales = t.invoice_lines.select(F.col("invoice_detail_id").alias("credited_detail_id"), "invoice_id")
    notes = credit_lines(t).select("credited_detail_id", "credit_invoice_id", "note_net")
    per_note = (notes.join(sales, "credited_detail_id")
                     .select("invoice_id", "credit_invoice_id", "note_net")
                     .dropDuplicates(["invoice_id", "credit_invoice_id"]))
    return per_note.groupBy("invoice_id").agg(F.sum("note_net").alias("credit"))


def receivables_aging_by_customer(t: TradeTables, as_of="2024-12-31") -> DataFrame:
    """Outstanding sales invoice amounts net of credit notes per customer, currency and age.

    Each crediting note counts once per invoice, however many of its lines it
    credits.
    """
    hdr = docs.headers(t, "SI", active=True, where=on_or_before("invoice_date", as_of),
                       cols=("invoice_id", "vendor_id", "currency_id", "invoice_date", "net_amount",
                             "paid_amount"))
    df = hdr.join(docs.currencies(t), "currency_id").join(invoice_credit_totals(t), "invoice_id", "left")
    outstanding = (F.col("net_amount") - F.coalesce(F.col("credit"), F.lit(0))
                   - F.coalesce(F.col("paid_amount"), F.lit(0)))
    out = (df.withColumn("days_category", age_bucket(days_until("invoice_date", as_of)))
             .groupBy("vendor_id", "currency", "days_category")
             .agg(F.count(F.lit(1)).alias("invoices"), F.sum(outstanding).alias("outstanding_amount")))
    return conform(out, AGING_ROWS)


def payables_aging_by_supplier(t: TradeTables, as_of="2024-12-31") -> DataFrame:
    """Outstanding purchase invoice amounts per supplier, currency and age bucket.

    Overpayments stay as negative amounts.
    """
    hdr = docs.headers(t, "PI", active=True, where=on_or_before("invoice_date", as_of),
                       cols=("invoice_id", "vendor_id", "currency_id", "invoice_date", "net_amount",
                             "paid_amount"))
    outstanding = F.col("net_amount") - F.coalesce(F.col("paid_amount"), F.lit(0))
    out = (hdr.join(docs.currencies(t), "currency_id")
              .withColumn("days_category", age_bucket(days_until("invoice_date", as_of)))
              .groupBy("vendor_id", "currency", "days_category")
              .agg(F.count(F.lit(1)).alias("invoices"), F.sum(outstanding).alias("outstanding_amount")))
    return conform(out, AGING_ROWS.replace("decimal(30,2)", "decimal(29,2)"))


def credit_note_ratio_by_customer(t: TradeTables) -> DataFrame:
    """Share of each customer's monthly sales reversed by credit notes.

    Per customer and month of the sales invoice (active sales invoices, distinct
    lines): sales_amount sums line amounts, credited_amount sums the amounts of
    the credit-note lines (any state or date) crediting those lines, and
    credit_ratio is credited over sales (NULL when there are no sales).
    Credits are summed per credited line before the join, so each sales line
    meets one summary row.
    """
    hdr = docs.headers(t, "SI", active=True, cols=("invoice_id", "vendor_id", "invoice_date"))
    sales = docs.header_lines(hdr, t, line_cols=("invoice_detail_id", "amount"))
    credited = (credit_lines(t).groupBy(F.col("credited_detail_id").alias("invoice_detail_id"))
                .agg(F.sum("credit_amount").alias("credited")))
    df = sales.join(credited, "invoice_detail_id", "left")
    out = df.groupBy("vendor_id", F.year("invoice_date").alias("sales_year"),
                     F.month("invoice_date").alias("sales_month")).agg(
        F.count_distinct("invoice_id").alias("invoices"),
        F.sum("amount").alias("sales_amount"),
        F.coalesce(F.sum("credited"), F.lit(0)).cast("decimal(28,2)").alias("credited_amount"))
    ratio = F.when(F.col("sales_amount") != 0,
                   F.col("credited_amount").cast("double") / F.col("sales_amount").cast("double"))
    return conform(out.withColumn("credit_ratio", ratio),
                   "vendor_id bigint, sales_year int, sales_month int, invoices bigint, "
                   "sales_amount decimal(28,2), credited_amount decimal(28,2), credit_ratio double")
