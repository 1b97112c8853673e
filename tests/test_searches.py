"""Searches keep the matching rows of their report and drop the others; figures of reports on credited lines.

Both use the worked example of made-up documents, here with an invoice of an unknown party.
"""

from dataclasses import replace

import pytest

from tests.conftest import D, T, frame
from tradewise.plans import parties, products, receivables, sales, stock

YEAR = {"start": "2024-01-01", "end": "2024-12-31"}


@pytest.fixture(scope="module")
def tables(hand):
    orphan = frame(hand.spark, "invoices", [(104, "SI-104", T("2024-01-10 00:00"), 99, 1, 1, D(70), D(7), D(77), D(0),
                                             True, T("2024-01-10 00:00"))])
    line = frame(hand.spark, "invoice_lines", [(20, 104, 10, 1, D(1), D(70), D(70), D(70), None)])
    return replace(hand, invoices=hand.invoices.unionByName(orphan), invoice_lines=hand.invoice_lines.unionByName(line))


@pytest.mark.parametrize("module, report, fixed, search", [
    (sales, "customer_sales_summary", YEAR, {"customer": "ALP"}),
    (sales, "sales_lines_by_customer", YEAR, {"customer": "", "product": "breaker"}),
    (sales, "sales_lines_by_invoice", YEAR, {"product": "filter", "invoice_code": "", "warehouse": ""}),
    (receivables, "receivables_by_customer", YEAR, {"customer": "eta"}),
    (receivables, "receivables_by_invoice", YEAR, {"customer": "", "invoice_id": "", "invoice_code": "si-101"}),
    (stock, "warehouse_product_sales", YEAR, {"product": "valve"}),
    (parties, "supplier_statement", {"vendor_id": 3}, {"product": "valve"}),
    (products, "top_products", YEAR, {"product": "Break"}),
])
def test_search_keeps_matching_rows_only(tables, module, report, fixed, search):
    every = [tuple(r) for r in getattr(module, report)(tables, **fixed).collect()]
    found = [tuple(r) for r in getattr(module, f"{report}_search")(tables, **fixed, **search).collect()]
    term = next(filter(None, search.values())).lower()
    assert sorted(map(str, found)) == sorted(str(r) for r in every if any(term in str(v).lower() for v in r))
    assert 0 < len(found) < len(every)


def test_searches_in_reports_with_one_row(tables):
    assert stock.stock_aging_search(tables, product="AIR").count() == stock.stock_aging(tables).count() == 1
    assert stock.stock_aging_search(tables, product="breaker").count() == 0
    assert parties.supplier_balances_search(tables, "gam").count() == 1
    assert parties.supplier_balances_search(tables, "alp").count() == 0


def figures(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_receivables_on_a_day(tables):
    """Invoice 101 has an uncredited line and one credited by 44; invoice 102 has no paid amount."""
    cols = ("invoice_id", "total_net_amount", "total_paid_amount", "total_receivables_amount")
    assert figures(receivables.receivables_on_day(tables, "2024-01-10"), *cols) == [
        (101, D("286.00"), D("100.00"), D("186.00")), (101, D("330.00"), D("100.00"), D("230.00"))]
    assert figures(receivables.receivables_on_day(tables, "2024-02-01"), *cols) == [(102, D("440.00"), None, None)]


def test_receivables_over_all_lines_and_totals(tables):
    """Each line brings its invoice's amounts: 2 * 330 less the note's 44, and 2 * 100 paid."""
    cols = ("description", "total_invoices", "total_net_amount", "total_paid_amount", "total_receivables_amount")
    assert figures(receivables.receivables_by_customer_all_lines(tables, city="KHI"), *cols) == [
        ("Alpha", 1, D("616.00"), D("200.00"), D("416.00"))]
    assert figures(receivables.receivables_total_by(tables, segment="ABB"), *cols[1:]) == [(1, D("440.00"), None, None)]


def test_party_statement(tables):
    """Active documents of any type; the inactive invoice 103 is left out."""
    assert figures(parties.party_statement(tables, 1), "invoice_id", "product_name", "total_detailed_amount",
                   "total_paid_amount") == [
        (101, "Air Filter", D("200.00"), D("100.00")), (101, "Breaker", D("100.00"), D("100.00")),
        (201, "Breaker", D("40.00"), D("0.00"))]


def test_idle_stock_by_warehouse(tables):
    got = figures(stock.stock_idle_by_warehouse(tables, as_of="2024-12-31"), "product_id", "warehouse_id",
                  "days_since_last_transaction", "days_category", "total_bal_qty")
    assert got == [(10, 1, 275, "181-365 days", D("5.00")), (10, 2, 275, "181-365 days", D("3.00")),
                   (20, 1, 329, "181-365 days", D("-6.00")), (30, 1, 335, "181-365 days", D("5.00"))]
