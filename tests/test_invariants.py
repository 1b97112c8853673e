"""Relations that must hold between reports on the shared sample."""

import pytest
from pyspark.sql import functions as F

from tradewise import TradeTables
from tradewise.plans import parties, products, receivables, registry, sales, stock


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return TradeTables.load(spark, f"{data_dir}/sf0.01")


def same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


TWINS = [
    (receivables.receivables_by_customer, receivables.receivables_by_customer_search, {"customer": ""}),
    (receivables.receivables_by_invoice, receivables.receivables_by_invoice_search,
     {"start": "2024-01-01", "end": "2024-06-30", "invoice_id": None}),
    (sales.sales_lines_by_customer, sales.sales_lines_by_customer_search,
     {"customer": "", "product": None}),
    (sales.sales_lines_by_invoice, sales.sales_lines_by_invoice_search,
     {"invoice_code": "", "warehouse": ""}),
    (sales.customer_sales_summary, sales.customer_sales_summary_search, {"customer": ""}),
    (parties.supplier_balances, parties.supplier_balances_search, {"supplier": ""}),
    (parties.supplier_statement, parties.supplier_statement_search, {"product": ""}),
    (stock.warehouse_product_sales, stock.warehouse_product_sales_search, {"product": ""}),
    (stock.stock_aging, stock.stock_aging_search, {"product": ""}),
]


@pytest.mark.parametrize("report,search,blank", TWINS, ids=[s.__name__ for _, s, _ in TWINS])
def test_search_without_terms_equals_twin(t, report, search, blank):
    assert same(report(t), search(t, **blank))


def test_top_products_search_without_term_covers_top_k(t):
    top = {r.product_name: r.total_quantity for r in products.top_products(t, "2024-01-01", "2024-06-30").collect()}
    every = {r.product_name: r.total_quantity
             for r in products.top_products_search(t, "2024-01-01", "2024-06-30", "").collect()}
    assert top and all(every[name] == qty for name, qty in top.items())


def test_customer_receivables_sum_to_grand_total(t):
    per = receivables.receivables_by_customer(t, category="Rice", start=None, end=None).agg(
        F.sum("total_invoices").alias("n"), F.sum("total_net_amount").alias("net")).first()
    total = receivables.receivables_total_filtered(t, category="Rice").first()
    # the per-customer report also requires a known party, product and segment, so it can only be smaller
    assert per.n <= total.total_invoices and per.n > 0.9 * total.total_invoices


def test_unbounded_range_total_equals_all_time(t):
    assert same(receivables.receivables_total_in_range(t, None, None), receivables.receivables_total(t))


def test_registry_view_for_sql_users(spark, t):
    registry.register_report_view(t, "receivables_total", view="rt")
    assert spark.sql("SELECT total_net_amount FROM rt").count() == 1
    assert "invoices" in t.register_views()


PAGED = {
    "receivables_by_customer": ("vendor_id", True),
    "receivables_by_invoice": ("vendor_id", True),
    "sales_lines_by_customer": ("vendor_id", True),
    "sales_lines_by_invoice": ("invoice_date", False),
    "customer_sales_summary": ("vendor_id", True),
    "supplier_balances": ("vendor_id", True),
    "supplier_statement": ("invoice_id", True),
    "warehouse_product_sales": ("product_id", True),
    "stock_aging": ("last_invoice_date", False),
    "stock_layers": ("invoice_date", False),
    "stock_idle_by_warehouse": ("last_invoice_date", False),
}


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return TradeTables.load(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize("name", sorted(PAGED))
def test_pages_together_are_the_whole_report(small, name):
    report = registry.REPORTS[name]
    whole = sorted(map(tuple, report(small).collect()), key=repr)
    size = max(1, len(whole) // 3 + 1)
    pages, page = [], 1
    while True:
        rows = [tuple(r) for r in report(small, page=page, page_size=size).collect()]
        if not rows:
            break
        pages.extend(rows)
        page += 1
    assert sorted(pages, key=repr) == whole
    key, ascending = PAGED[name]
    first = report(small, page=1, page_size=1).collect()
    if whole:
        col = report(small).columns.index(key)
        values = [r[col] for r in whole if r[col] is not None]
        if values:
            best = min(values) if ascending else max(values)
            assert first[0][col] == best or first[0][col] is None
