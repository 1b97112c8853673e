"""Reports on a small hand-worked example, checked against figures worked out by hand."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import D, T, frame
from tradewise.plans import audits, parties, products, receivables, sales, stock


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_sales_growth_counts_lines(hand):
    r = sales.sales_growth(hand, 2024, 2023).first()
    assert (r.current_year_sales, r.previous_year_sales) == (10, 1)
    assert r.sales_growth_percentage == 900.0


def test_growth_is_100_when_previous_year_empty(hand):
    r = sales.sales_growth(hand, 2030, 2029).first()
    assert r.sales_growth_percentage == 100.0


def test_invoices_on_day_ignores_state_unless_asked(hand):
    assert sales.invoices_on_day(hand, "2024-03-31").first().total_invoices == 1
    assert sales.invoices_on_day(hand, "2024-03-31", active_only=True).first().total_invoices == 0


def test_invoice_kpis_category_and_window(hand):
    r = sales.invoice_kpis(hand, "Compressor", "", None, None).first()
    assert r.compressor_invoices == 2 and r.total_number_of_invoices == 3
    assert r.electrical_invoices == r.rice_invoices == r.khi_invoices == 0
    # both bounds at midnight: the invoice at 2024-02-01 00:00 is outside January
    assert sales.invoice_kpis(hand, "", "", "2024-01-01", "2024-01-31").first().total_number_of_invoices == 1


def test_sales_by_month_counts_header_once_per_line(hand):
    got = rows(sales.sales_by_month(hand, 2024), "sales_month", "total_sales")
    assert got == [(1, Decimal("660.00")), (2, Decimal("550.00")), (3, Decimal("110.00"))]


def test_sales_lines_net_of_each_credit_line(hand):
    df = sales.sales_lines_by_customer(hand, start=None, end=None)
    assert sorted(r.total_amount for r in df.collect()) == [Decimal(x) for x in ("60.00", "200.00", "400.00", "400.00")]
    assert sales.sales_lines_by_customer(hand, segment="AT-KHI", city="KHI", start=None, end=None).count() == 0
    assert sales.sales_lines_by_customer(hand, category="Unknown", start=None, end=None).count() == 0


def test_customer_sales_summary_distinct_credit_values(hand):
    got = rows(sales.customer_sales_summary(hand, start=None, end=None), "customer_name", "total_amount",
               "total_tax", "total_net_amount", "total_quantity")
    assert got == [("Alpha", Decimal("560.00"), Decimal("56.00"), Decimal("616.00"), Decimal("3.00")),
                   ("Beta", Decimal("800.00"), Decimal("90.00"), Decimal("990.00"), Decimal("10.00"))]


def test_top_products_includes_midnight_after_end(hand):
    got = [(r.product_name, r.total_quantity) for r in products.top_products(hand, "2024-01-01", "2024-01-31").collect()]
    assert got == [("Breaker", Decimal("6.00")), ("Air Filter", Decimal("2.00"))]


def test_supplier_balance_skips_unpaid_invoice(hand):
    r = parties.supplier_balances(hand).first()
    assert (r.vendor_name, r.total_net_amount, r.total_invoices, r.total_paid_amount, r.balance_amount) == (
        "Gamma", Decimal("430.00"), 2, Decimal("100.00"), Decimal("0.00"))


def test_supplier_statement_shows_header_on_last_line(hand):
    got = rows(parties.supplier_statement(hand, 3), "invoice_detail_id", "total_paid_amount")
    assert got == [(8, Decimal("100.00")), (9, None), (10, None), (11, Decimal("330.00"))]


def test_paging_covers_the_whole_report(hand):
    whole = rows(parties.supplier_statement(hand, 3), "invoice_detail_id")
    pages = []
    for page in (1, 2, 3):
        pages += rows(parties.supplier_statement(hand, 3, page=page, page_size=2), "invoice_detail_id")
    assert pages == whole


def test_warehouse_sales_repeat_product_total(hand):
    got = rows(stock.warehouse_product_sales(hand, None, None), "product_id", "warehouse_id", "total_sold_quantity")
    assert got == [(10, 1, Decimal("18.00")), (10, 2, Decimal("18.00")), (20, 1, Decimal("9.00")),
                   (30, 1, Decimal("20.00"))]


def test_stock_aging_oldest_retained_layer(hand):
    got = stock.stock_aging(hand, "2024-03-31").collect()
    assert len(got) == 1
    r = got[0]
    assert (r.product_id, r.bal_qty, r.running_amount) == (10, Decimal("8.00"), Decimal("160.00"))
    assert r.average_running_amount_by_bal_qty == 20.0
    assert (r.days_since_last_transaction, r.days_category) == (60, "0-60 days")


def test_stock_layers_mean_cost(hand):
    got = stock.stock_layers(hand, 10, "2024-03-31").collect()
    assert sorted(r.running_qty for r in got) == [Decimal("5.00"), Decimal("15.00")]
    assert {r.average_running_amount_by_bal_qty for r in got} == {13.75}


def test_stock_movements_repeat_ledger_totals_per_line(hand):
    got = rows(stock.stock_movements(hand, 10), "invoice_detail_id", "total_in_qty", "total_amount")
    assert got == [(i, Decimal("15.00"), Decimal("160.00")) for i in (8, 9, 10, 11)]


def test_receivables_by_invoice_rows_per_credit(hand):
    got = rows(receivables.receivables_by_invoice(hand, None, None), "invoice_id", "total_net_amount",
               "total_paid_amount", "total_receivables_amount")
    assert got == [(101, Decimal("286.00"), Decimal("100.00"), Decimal("186.00")),
                   (101, Decimal("330.00"), Decimal("100.00"), Decimal("230.00")),
                   (102, Decimal("440.00"), Decimal("0.00"), Decimal("440.00"))]


def test_receivables_totals(hand):
    day = receivables.receivables_total_on_day(hand, "2024-03-31").first()
    assert day.total_net_amount is None and day.total_receivables_amount is None
    total = receivables.receivables_total(hand).first()
    assert (total.total_net_amount, total.total_receivables_amount) == (Decimal("770.00"), Decimal("670.00"))
    unbounded = receivables.receivables_total_in_range(hand, None, None).first()
    assert tuple(unbounded) == tuple(total)


def test_receivables_by_customer_first_pair(hand):
    got = rows(receivables.receivables_by_customer(hand, start=None, end=None), "vendor_description",
               "total_net_amount", "total_paid_amount", "total_receivables_amount")
    assert got == [("Alpha", Decimal("330.00"), Decimal("100.00"), Decimal("230.00")),
                   ("Beta", Decimal("440.00"), None, None)]


def test_rice_matches_electrical_type_text(hand):
    r = receivables.receivables_total_filtered(hand, "Rice").first()
    assert (r.total_invoices, r.total_net_amount, r.total_paid_amount, r.total_receivables_amount) == (
        1, Decimal("440.00"), None, None)


def test_search_report_without_terms_equals_twin(hand):
    a = receivables.receivables_by_customer(hand, start=None, end=None)
    b = receivables.receivables_by_customer_search(hand, start=None, end=None, customer="")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_results_do_not_depend_on_partitioning(hand, spark):
    before = sorted(map(tuple, receivables.receivables_by_invoice(hand, None, None).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = sorted(map(tuple, receivables.receivables_by_invoice(hand, None, None).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_net_sales_lines_after_all_credits(hand):
    got = rows(sales.net_sales_lines(hand), "invoice_detail_id", "credit_lines", "net_amount_after_credit")
    assert got == [(1, 0, Decimal("200.00")), (2, 1, Decimal("60.00")), (3, 2, Decimal("300.00")),
                   (4, 0, Decimal("100.00"))]


def test_repeated_line_rows_count_once(hand):
    assert hand.invoice_lines.count() == 12
    r = sales.sales_calendar(hand, "2024-01-01", "2025-01-01")
    assert r.count() == r.select("invoice_detail_id").distinct().count() == 10
    assert r.filter(F.col("invoice_detail_id") == 3).first().day_of_week == "Thursday"


def test_credit_note_ratio(hand):
    got = rows(receivables.credit_note_ratio_by_customer(hand), "vendor_id", "sales_month", "sales_amount",
               "credited_amount")
    assert got == [(1, 1, Decimal("300.00"), Decimal("40.00")), (2, 2, Decimal("500.00"), Decimal("200.00"))]
    ratios = {r.vendor_id: r.credit_ratio for r in receivables.credit_note_ratio_by_customer(hand).collect()}
    assert abs(ratios[1] - 40 / 300) < 1e-12 and ratios[2] == 0.4


YEAR = ("2024-01-01", "2024-12-31")


def test_products_sold_on_day(hand):
    assert sales.products_sold_on_day(hand, "2024-01-10").first().total_products == 2
    assert sales.products_sold_on_day(hand, "2024-01-11").first().total_products == 0


def test_invoice_counts_by_month_leave_out_inactive(hand):
    got = rows(sales.invoice_counts_by_month(hand, 2024, "Compressor", ""), "transaction_month",
               "compressor_invoices", "total_invoices")
    assert got == [(1, 1, 1), (2, 0, 1)]


def test_customer_and_product_kpis(hand):
    r = sales.customer_kpis(hand, "Compressor", "", *YEAR).first()
    assert (r.compressor_customers, r.total_number_of_customers) == (1, 2)
    r = sales.product_kpis(hand, "Compressor", "", *YEAR).first()
    assert (r.compressor_products, r.total_number_of_products) == (2, 3)


def test_customer_product_sales(hand):
    got = rows(sales.customer_product_sales(hand, 1, *YEAR), "product_id", "product_name", "warehouse",
               "invoice_code", "total_quantity_sold", "total_sales_amount")
    assert got == [(10, "Air Filter", "AT-KHI", "SI-101", Decimal("2.00"), Decimal("200.00")),
                   (20, "Breaker", "ABB-LHR", "SI-101", Decimal("1.00"), Decimal("100.00"))]


def test_trade_lines_by_party_type_and_product(hand):
    bought = sales.trade_lines(hand, vendor_type=" purchase")
    assert rows(bought, "product_id", "total_amount") == [
        (10, Decimal("60.00")), (30, Decimal("130.00")), (30, Decimal("140.00"))]
    sold = sales.trade_lines(hand, vendor_type="Sale", product="breaker")
    assert rows(sold, "vendor_name", "total_amount") == [
        ("Alpha", Decimal("40.00")), ("Alpha", Decimal("100.00")), ("Beta", Decimal("500.00"))]


def test_trade_lines_merge_equal_lines(hand):
    again = frame(hand.spark, "invoice_lines", [(12, 302, 10, 1, D(5), D(12), D(60), D(60), None)])
    more = replace(hand, invoice_lines=hand.invoice_lines.unionByName(again))
    assert rows(sales.trade_lines(more, vendor_type="Purchase", product="air"), "total_amount") == [
        (Decimal("120.00"),)]


def test_top_products_by_party_type(hand):
    got = rows(products.top_products_by_party_type(hand), "product_name", "total_sold_quantity", "last_sale_date")
    assert got == [("Air Filter", Decimal("5.00"), T("2024-01-31")), ("Valve", Decimal("20.00"), T("2024-01-31"))]


def test_top_products_lifetime(hand):
    got = {r.product_name: r.total_sold_quantity for r in products.top_products_lifetime(hand).collect()}
    assert got == {"Air Filter": Decimal("5.00"), "Breaker": Decimal("7.00"), "Valve": None}


def test_warehouse_product_revenue(hand):
    got = rows(stock.warehouse_product_revenue(hand, product="filter"), "warehouse_code",
               "overtime_sold_quantities", "total_sales_amount", "max_sales_amount", "min_sales_amount")
    figures = (Decimal("8.00"), Decimal("360.00"), Decimal("200.00"), Decimal("60.00"))
    assert got == [("KHI", *figures), ("LHR", *figures)]


def test_customer_balances_cover_all_active_documents(hand):
    got = rows(parties.customer_balances(hand), "vendor_name", "total_invoices", "total_net_amount",
               "total_paid_amount", "remaining_amount")
    assert got == [("Alpha", 2, Decimal("374.00"), Decimal("100.00"), Decimal("274.00")),
                   ("Beta", 3, Decimal("770.00"), Decimal("0.00"), Decimal("220.00"))]


def test_document_balances_count_no_payment_as_nothing_paid(hand):
    got = rows(receivables.document_balances(hand, customer="gamma"), "invoice_id", "total_amount",
               "total_paid_amount", "total_receivables")
    assert got == [(302, Decimal("330.00"), Decimal("0.00"), Decimal("330.00"))]


def test_aging_by_supplier(hand):
    got = rows(receivables.payables_aging_by_supplier(hand, "2024-02-10"), "outstanding_amount", "invoices")
    assert got == [(Decimal("0.00"), 1), (Decimal("330.00"), 1)]


def test_idle_stock_by_segment_needs_stock(hand):
    got = rows(stock.stock_idle_by_segment(hand, "2024-03-31"), "product_id", "days_since_last_transaction",
               "total_bal_qty")
    assert got == [(10, 0, Decimal("3.00")), (10, 0, Decimal("5.00")), (30, 60, Decimal("5.00"))]


def test_orphan_keys(hand):
    odd = frame(hand.spark, "stock", [(99, 1, D(1), D(0), D(1)), (99, 2, D(1), D(0), D(1)),
                                      (None, 1, D(1), D(0), D(1))])
    t = replace(hand, stock=hand.stock.unionByName(odd), stock_ledger=hand.stock_ledger.limit(0))
    got = {r[0]: tuple(r)[1:] for r in audits.orphan_key_audit(t).collect()}
    assert len(got) == 12
    assert got["stock.product_id->products"] == (7, 1, 2, 1)
    assert got["invoice_lines.credited_detail_id->invoice_lines"] == (11, 8, 0, 0)
    assert got["stock_ledger.vendor_id->parties"] == (0, 0, 0, 0)


def test_stock_balance_check(hand):
    assert stock.stock_balance_check(hand).count() == 0
    odd = frame(hand.spark, "stock", [(99, 1, D(10), D(5), D(4)), (10, 9, D(1), D(0), None)])
    got = rows(stock.stock_balance_check(replace(hand, stock=hand.stock.unionByName(odd))), "product_id",
               "bal_missing", "bal_mismatch", "unknown_product", "unknown_warehouse")
    assert got == [(10, True, False, False, True), (99, False, True, True, False)]


def test_header_line_reconciliation(hand):
    assert audits.header_line_reconciliation(hand).count() == 0
    bare = frame(hand.spark, "invoices", [(999, "SI-999", T("2024-01-01"), 1, 1, 1, D(5), D(0), D(5), None, True,
                                           None)])
    got = audits.header_line_reconciliation(replace(hand, invoices=hand.invoices.unionByName(bare)))
    assert rows(got, "invoice_id", "line_count", "lines_amount") == [(999, 0, None)]


def test_credit_note_audit(hand):
    assert audits.credit_note_audit(hand).count() == 0
    odd = frame(hand.spark, "invoice_lines", [(i, 201, 20, 2, D(1), D(70), D(70), D(70), credited)
                                              for i, credited in ((12, 2), (13, None), (14, 77), (15, 8))])
    got = audits.credit_note_audit(replace(hand, invoice_lines=hand.invoice_lines.unionByName(odd)))
    assert rows(got, "invoice_detail_id", "problem") == [
        (5, "over_credit"), (12, "over_credit"), (13, "no_reference"), (14, "unknown_line"),
        (15, "not_a_sales_line")]
