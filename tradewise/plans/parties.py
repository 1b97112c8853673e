"""Supplier and customer balances and statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewise.functions.text import contains, is_sale_party
from tradewise.operators import documents as docs
from tradewise.operators.paging import conform, paginate
from tradewise.schema import TradeTables

BALANCE_ROWS = ("vendor_id bigint, vendor_name string, currency string, total_net_amount decimal(28,2), "
                "total_invoices bigint, total_paid_amount decimal(28,2), {last} decimal(29,2)")


def _balances(hdr: DataFrame, t: TradeTables, party: DataFrame, last: str) -> DataFrame:
    # Sum by id first, so that a party with very many documents is combined before any shuffle.
    sums = hdr.groupBy("vendor_id", "currency_id").agg(
        F.sum("net_amount").alias("total_net_amount"),
        F.count(F.lit(1)).alias("total_invoices"),
        F.sum("paid_amount").alias("total_paid_amount"),
        F.sum(F.col("net_amount") - F.col("paid_amount")).alias(last))
    df = sums.join(party, "vendor_id").join(docs.currencies(t), "currency_id")
    out = df.groupBy("vendor_id", "vendor_name", "currency").agg(
        *(F.sum(c).alias(c) for c in ("total_net_amount", "total_invoices", "total_paid_amount", last)))
    return conform(out, BALANCE_ROWS.format(last=last))


def _supplier_headers(t: TradeTables) -> DataFrame:
    hdr = docs.headers(t, "PI", active=True,
                       cols=("invoice_id", "vendor_id", "currency_id", "transaction_type_id",
                             "net_amount", "paid_amount"))
    return hdr.join(docs.transaction_types(t).select("transaction_type_id"), "transaction_type_id")


def supplier_balances(t: TradeTables, page: int | None = None, page_size: int = 10) -> DataFrame:
    """Payables per supplier and currency from active purchase invoices.

    The balance sums net minus paid, so an invoice with no paid amount adds
    nothing to it. Pages are ordered by vendor_id.
    """
    party = docs.parties(t).select("vendor_id", "vendor_name")
    out = _balances(_supplier_headers(t), t, party, "balance_amount")
    return paginate(out, [("vendor_id", True)], page, page_size)


def supplier_balances_search(t: TradeTables, supplier="traders") -> DataFrame:
    """:func:`supplier_balances` for suppliers whose name contains ``supplier``."""
    party = docs.parties(t).select("vendor_id", "vendor_name").filter(contains("vendor_name", supplier))
    return _balances(_supplier_headers(t), t, party, "balance_amount")


def customer_balances(t: TradeTables, customer="") -> DataFrame:
    """Balance per customer (party type Sale) and currency over all active documents."""
    hdr = docs.headers(t, None, active=True,
                       cols=("invoice_id", "vendor_id", "currency_id", "net_amount", "paid_amount"))
    party = (docs.parties(t).filter(is_sale_party("vendor_type") & contains("vendor_name", customer))
             .select("vendor_id", "vendor_name"))
    return _balances(hdr, t, party, "remaining_amount")


STATEMENT_ROWS = ("vendor_id bigint, invoice_id bigint, invoice_detail_id bigint, invoice_code string, "
                  "vendor_name string, product_name string, t_year int, t_month int, currency string, "
                  "total_detailed_amount decimal(18,2), total_tax_amount decimal(18,2), "
                  "total_paid_amount decimal(18,2)")
PARTY_STATEMENT_ROWS = ("vendor_id bigint, invoice_id bigint, invoice_detail_id bigint, vendor_name string, "
                        "product_name string, t_year int, t_month int, currency string, "
                        "total_detailed_amount decimal(18,2), total_paid_amount decimal(18,2)")


def _statement_lines(t: TradeTables, kind: str | None, vendor_id: int | None) -> DataFrame:
    """Active headers of existing parties, each with its distinct lines (or one empty row)."""
    where = F.col("vendor_id") == F.lit(int(vendor_id)) if vendor_id is not None else None
    hdr = docs.headers(t, kind, active=True, where=where)
    party = docs.parties(t).select("vendor_id", "vendor_name")
    if vendor_id is not None:
        party = party.filter(F.col("vendor_id") == F.lit(int(vendor_id)))
    hdr = hdr.join(party, "vendor_id")
    df = docs.header_lines(hdr, t, how="left",
                           line_cols=("invoice_detail_id", "product_id", "line_net_amount"))
    return df.join(docs.products(t).select("product_id", "product_name"), "product_id", "left")


def _supplier_statement(t: TradeTables, vendor_id: int | None) -> DataFrame:
    df = _statement_lines(t, "PI", vendor_id)
    last = F.max("invoice_detail_id").over(Window.partitionBy("invoice_id"))
    on_last = F.col("invoice_detail_id").isNotNull() & (F.col("invoice_detail_id") == last)
    out = df.select(
        "vendor_id", "invoice_id", "invoice_detail_id", "invoice_code", "vendor_name", "product_name",
        F.year("invoice_date").alias("t_year"), F.month("invoice_date").alias("t_month"),
        F.lit("-").alias("currency"),
        F.coalesce(F.col("line_net_amount"), F.lit(0).cast("decimal(18,2)")).alias("total_detailed_amount"),
        F.when(on_last, F.col("tax_amount")).alias("total_tax_amount"),
        F.when(on_last, F.col("net_amount")).alias("total_paid_amount"))
    return conform(out, STATEMENT_ROWS)


def supplier_statement(t: TradeTables, vendor_id=3000001, page: int | None = None,
                       page_size: int = 10) -> DataFrame:
    """One supplier's active purchase lines; header tax and net sit on each invoice's last line.

    The net amount is shown under total_paid_amount, as the statement has
    always labelled it, and currency is the literal '-'.
    """
    out = _supplier_statement(t, vendor_id)
    return paginate(out, [("invoice_id", True), ("invoice_detail_id", True)], page, page_size)


def supplier_statement_search(t: TradeTables, vendor_id=3000001, product="bearing", invoice_id="",
                              invoice_code="") -> DataFrame:
    """:func:`supplier_statement` narrowed by product, invoice id and code searches.

    The last line of each invoice is found before searching, so a kept
    non-last line still shows no tax or net.
    """
    out = _supplier_statement(t, vendor_id)
    return out.filter(contains("product_name", product)
                      & contains(F.col("invoice_id").cast("string"), invoice_id)
                      & contains("invoice_code", invoice_code))


def supplier_statements_all(t: TradeTables) -> DataFrame:
    """Purchase statements of every supplier (see :func:`supplier_statement`)."""
    return _supplier_statement(t, None)


def _party_statement(t: TradeTables, vendor_id: int | None, product="") -> DataFrame:
    df = _statement_lines(t, None, vendor_id).join(docs.currencies(t), "currency_id", "left")
    df = df.filter(contains("product_name", product))
    zero = F.lit(0).cast("decimal(18,2)")
    out = df.select(
        "vendor_id", "invoice_id", "invoice_detail_id", "vendor_name", "product_name",
        F.year("invoice_date").alias("t_year"), F.month("invoice_date").alias("t_month"), "currency",
        F.coalesce(F.col("line_net_amount"), zero).alias("total_detailed_amount"),
        F.coalesce(F.col("paid_amount"), zero).alias("total_paid_amount"))
    return conform(out, PARTY_STATEMENT_ROWS)


def party_statement(t: TradeTables, vendor_id=3000000, product="") -> DataFrame:
    """One party's active document lines of any kind, the header's paid amount on each."""
    return _party_statement(t, vendor_id, product)


def party_statements_all(t: TradeTables) -> DataFrame:
    """Statements of every party (see :func:`party_statement`)."""
    return _party_statement(t, None)
