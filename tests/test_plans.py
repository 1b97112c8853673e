"""Plan checks: no Python UDFs or Cartesian products, filters reach the Parquet scan."""

import contextlib
import io
import re
from dataclasses import replace

import pytest

from tradewise import TradeTables, schema
from tradewise.plans import curation, planning, stock
from tradewise.plans.registry import REPORTS
from tradewise.sources.files import stored_bytes


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return TradeTables.load(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_or_cartesian(tables, name):
    text = plan_text(REPORTS[name](tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_date_window_is_pushed_to_scan(tables):
    text = plan_text(REPORTS["receivables_by_invoice"](tables))
    assert "GreaterThanOrEqual(invoice_date,2024-01-01T00:00)" in text
    assert "LessThanOrEqual(invoice_date,2024-07-01T00:00)" in text


def test_scan_reads_only_needed_columns(tables):
    text = plan_text(REPORTS["invoices_on_day"](tables))
    assert "ReadSchema: struct<invoice_id:bigint,invoice_code:string,invoice_date:timestamp_ntz>" in text


def test_fifo_windows_spread_a_product_over_days(tables):
    text = plan_text(REPORTS["stock_aging"](tables))
    assert "hashpartitioning(product_id" in text and "_day" in text
    assert "REPARTITION_BY_COL" in text


def test_large_line_tables_are_dealt_over_more_tasks(spark, tables, data_dir, monkeypatch):
    monkeypatch.setattr(schema, "LINE_BYTES_PER_TASK", 1000)
    large = TradeTables.load(spark, f"{data_dir}/sf0.001")
    assert large.line_tasks == stored_bytes(spark, f"{data_dir}/sf0.001/invoice_lines.parquet") // 1000 > 16
    report = REPORTS["stock_idle_by_warehouse"]
    text = plan_text(report(large))
    assert len(re.findall(rf"hashpartitioning\(invoice_id#\d+L, {large.line_tasks}\), REPARTITION_BY_NUM", text)) == 2
    assert sorted(map(str, report(large).collect())) == sorted(map(str, report(tables).collect()))


def test_equal_stock_rows_merge_before_they_meet_product_names(tables):
    keys = re.findall(r"Keys \[\d+\]: \[.*", plan_text(REPORTS["stock_idle_by_segment"](tables)))
    assert any("bal_qty" in k for k in keys) and not any("product_name" in k for k in keys)


def test_a_partys_invoices_are_paired_in_shares(hand, monkeypatch):
    whole = stock.stock_movements(hand, 10).collect()
    monkeypatch.setattr(stock, "INVOICES_PER_SHARE", 1)
    shares = stock.stock_movements(hand, 10)
    assert whole and sorted(map(str, shares.collect())) == sorted(map(str, whole))
    assert re.search(r"keys \[\d+\]: \[vendor_id#\d+L, share#\d+L\]", plan_text(shares))


def test_orphan_audit_deals_large_line_tables_over_more_tasks(tables):
    text = plan_text(REPORTS["orphan_key_audit"](replace(tables, line_tasks=40)))
    assert re.search(r"hashpartitioning\(invoice_id#\d+L, 40\), REPARTITION_BY_NUM", text)


def test_curated_lines_are_made_once(hand):
    curated = curation.curate(hand)
    for name in ("invoice_lines", "quarantine_lines"):
        text = plan_text(curated[name])
        assert "Scan parquet" in text and "Join" not in text and "Exchange" not in text


def test_pairs_of_large_line_tables_are_counted_in_more_tasks(hand):
    text = plan_text(planning.products_bought_together(replace(hand, line_tasks=40), 1))
    assert re.search(r"hashpartitioning\(invoice_id#\d+L, task#\d+L, 40\), REPARTITION_BY_NUM", text)


def test_first_pair_is_an_aggregate_not_a_sorted_window(tables):
    text = plan_text(REPORTS["receivables_total"](tables))
    assert "min_by" in text and "row_number" not in text
