"""Jobs that write: curation, incremental merges, JSON export, snapshots, histories, streams."""

import dataclasses
import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import hand_tables
from tradewise.plans import curation, dashboards, receivables
from tradewise.schema import TABLE_SCHEMAS
from tradewise.sources import exports
from tradewise.streaming import jobs as streams


def sorted_rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_load_trade_tables_counts_and_quarantine(spark, hand, scratch):
    src = f"{scratch}/src"
    extra = hand.invoice_lines.limit(1).withColumn("invoice_id", F.lit(999)).withColumn(
        "invoice_detail_id", F.lit(99))  # made up for the test: a line whose header is missing
    for name, df in hand.as_dict().items():
        (df.unionByName(extra) if name == "invoice_lines" else df).write.parquet(f"{src}/{name}.parquet")
    counts = {r.table_name: r for r in curation.load_trade_tables(spark, src, f"{scratch}/out").collect()}
    assert (counts["invoice_lines"].rows_read, counts["invoice_lines"].rows_repeated,
            counts["invoice_lines"].rows_quarantined, counts["invoice_lines"].rows_written) == (13, 1, 1, 11)
    assert counts["invoices"].rows_written == 8 and counts["stock_ledger"].rows_repeated == 0
    assert spark.read.parquet(f"{scratch}/out/quarantine_lines").first().reason
    kinds = {r.invoice_id: r.doc_type for r in spark.read.parquet(f"{scratch}/out/invoices").collect()}
    assert kinds[101] == "SI" and kinds[201] == "CN" and kinds[301] == "PI"


def test_load_fails_on_mistyped_column(spark, scratch):
    import pytest

    from tradewise.sources.files import SchemaMismatch, read_table

    spark.createDataFrame([("x", "y")], "segment_id string, description string").write.parquet(
        f"{scratch}/segments.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "segments")


def test_upsert_batches_resume_and_rerun(spark, hand, scratch):
    target = f"{scratch}/curated"
    merge = lambda rows: curation.merge_changes(rows, target, "invoice_id")
    first = hand.invoices.filter(F.col("last_modification_datetime") <= F.lit("2024-01-31").cast("timestamp_ntz"))
    assert merge(first) == 4
    assert merge(first) == 0  # nothing new since the watermark
    # a later change to 101 and the remaining rows arrive together
    changed = hand.invoices.withColumn(
        "last_modification_datetime",
        F.when(F.col("invoice_id") == 101, F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
         .otherwise(F.col("last_modification_datetime")))
    changed = changed.withColumn("paid_amount", F.when(F.col("invoice_id") == 101, F.lit(Decimal("330")))
                                 .otherwise(F.col("paid_amount")))
    assert merge(changed) == 5
    result = curation.curated(spark, target)
    assert result.count() == 8 and result.select("invoice_id").distinct().count() == 8
    assert result.filter("invoice_id = 101").first().paid_amount == Decimal("330.00")
    before, files = sorted_rows(result), sorted(os.listdir(target))
    assert merge(changed) == 0  # a rerun changes nothing
    assert sorted_rows(curation.curated(spark, target)) == before and sorted(os.listdir(target)) == files


def test_upsert_takes_rows_written_in_the_watermarks_instant(spark, hand, scratch):
    """Two rows share the latest time; the second is written after the first was merged."""
    at = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    rows = hand.invoices.filter("invoice_id IN (101, 102)").withColumn("last_modification_datetime", at)
    assert curation.merge_changes(rows.filter("invoice_id = 101"), f"{scratch}/c", "invoice_id") == 1
    assert curation.merge_changes(rows, f"{scratch}/c", "invoice_id") == 1
    assert curation.curated(spark, f"{scratch}/c").count() == 2


def test_upsert_stopped_before_publishing_is_redone(spark, hand, scratch, monkeypatch):
    target = f"{scratch}/curated"
    products = hand.products.withColumn(
        "last_modification_datetime",
        F.expr("timestampadd(DAY, CAST(product_id AS INT), last_modification_datetime)"))
    curation.merge_changes(products.filter("product_id = 10"), target, "product_id")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(curation, "publish", stop)
        curation.merge_changes(products, target, "product_id")
    assert curation.curated(spark, target).count() == 1
    assert curation.merge_changes(products, target, "product_id") == 2
    assert sorted(r.product_id for r in curation.curated(spark, target).collect()) == [10, 20, 30]


def test_invoice_upsert_adds_doc_type(spark, hand, scratch):
    out = curation.invoice_incremental_upsert(hand, f"{scratch}/inv")
    assert out.columns == list(TABLE_SCHEMAS["invoices"].fieldNames()) + ["doc_type"]


def test_export_json_writes_nulls_and_text_decimals(spark, hand, scratch):
    df = receivables.receivables_by_customer(hand, start=None, end=None)
    exports.export_json(df, f"{scratch}/json")
    text = "".join(open(os.path.join(f"{scratch}/json", f)).read()
                   for f in os.listdir(f"{scratch}/json") if f.endswith(".json"))
    rows = [json.loads(line) for line in text.splitlines()]
    beta = next(r for r in rows if r["vendor_description"] == "Beta")
    assert beta["total_paid_amount"] is None and "total_paid_amount" in beta
    assert beta["total_net_amount"] == "440.00"
    back = exports.read_exported_json(spark, f"{scratch}/json", df)
    assert back.count() == df.count()


def test_snapshot_reuses_fresh_rows_and_keys_on_every_parameter(spark, hand, scratch):
    calls = []

    def compute(customer):
        def run():
            calls.append(customer)
            return receivables.receivables_by_customer_search(hand, start=None, end=None, customer=customer)
        return run

    now = dt.datetime(2024, 5, 1, 12, 0)
    a = exports.snapshot(spark, scratch, "r", {"customer": "alp"}, compute("alp"), now=now)
    b = exports.snapshot(spark, scratch, "r", {"customer": "bet"}, compute("bet"), now=now)
    assert [r.vendor_description for r in a.collect()] == ["Alpha"]
    assert [r.vendor_description for r in b.collect()] == ["Beta"]
    exports.snapshot(spark, scratch, "r", {"customer": "alp"}, compute("alp"), now=now + dt.timedelta(minutes=10))
    assert calls == ["alp", "bet"]
    exports.snapshot(spark, scratch, "r", {"customer": "alp"}, compute("alp"), now=now + dt.timedelta(minutes=31))
    assert calls == ["alp", "bet", "alp"]


def test_history_rerun_recomputes_only_the_range(spark, hand, scratch):
    read = lambda: sorted_rows(dashboards.stored_daily_kpi_history(spark, scratch).drop("month"))
    assert dashboards.stored_daily_kpi_history(spark, scratch) is None
    dashboards.write_daily_kpi_history(hand, scratch)
    full = read()
    dashboards.write_daily_kpi_history(hand, scratch, "2024-01-10", "2024-01-10")
    assert read() == full
    fewer = dataclasses.replace(hand, invoices=hand.invoices.where("invoice_id = 102"))
    dashboards.write_daily_kpi_history(fewer, scratch, "2024-01-01", "2024-01-31")
    assert read() == [day for day in full if day[0] > dt.date(2024, 1, 31)]


def test_a_stopped_history_run_leaves_the_previous_one(spark, hand, scratch, monkeypatch):
    dashboards.write_daily_kpi_history(hand, scratch)
    full = sorted_rows(dashboards.stored_daily_kpi_history(spark, scratch))

    def stop(*_):
        raise RuntimeError("stopped before the new version is in force")

    monkeypatch.setattr(dashboards, "publish", stop)
    with pytest.raises(RuntimeError):
        dashboards.write_daily_kpi_history(dataclasses.replace(hand, invoices=hand.invoices.limit(0)), scratch)
    assert sorted_rows(dashboards.stored_daily_kpi_history(spark, scratch)) == full


def _drop(spark, df, folder, name, part):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp-{name}-{part}")
    src = next(f for f in os.listdir(f"{folder}/tmp-{name}-{part}") if f.endswith(".parquet"))
    os.replace(f"{folder}/tmp-{name}-{part}/{src}", f"{folder}/{name}-{part:03d}.parquet")


def test_streaming_counters_handle_late_and_early_rows(spark, scratch):
    t = hand_tables(spark)
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    run = f"{scratch}/run"
    # lines of invoice 102 arrive before its header; invoice 101's header first
    _drop(spark, t.invoices.filter("invoice_id = 101"), feed, "invoices", 0)
    _drop(spark, t.invoice_lines.filter("invoice_id = 102"), feed, "invoice_lines", 0)
    streams.run_daily_sales_counters(spark, feed, f"{run}/ck", f"{run}/store", f"{run}/out")
    assert streams.read_result(spark, f"{run}/out").count() == 0
    _drop(spark, t.invoices.filter("invoice_id <> 101"), feed, "invoices", 1)
    _drop(spark, t.invoice_lines.filter("invoice_id <> 102"), feed, "invoice_lines", 1)
    streams.run_daily_sales_counters(spark, feed, f"{run}/ck", f"{run}/store", f"{run}/out")
    # a restart with nothing new changes nothing
    streams.run_daily_sales_counters(spark, feed, f"{run}/ck", f"{run}/store", f"{run}/out")
    got = sorted_rows(streams.read_result(spark, f"{run}/out"))
    assert got == [(dt.date(2024, 1, 10), 1, 2, 2), (dt.date(2024, 2, 1), 1, 1, 1), (dt.date(2024, 3, 31), 1, 1, 1)]


def test_streaming_ledger_totals_resume(spark, scratch):
    t = hand_tables(spark)
    feed, run = f"{scratch}/feed", f"{scratch}/run"
    os.makedirs(feed)
    _drop(spark, t.stock_ledger.limit(1), feed, "stock_ledger", 0)
    streams.run_stock_movement_totals(spark, feed, f"{run}/ck", f"{run}/out")
    _drop(spark, t.stock_ledger, feed, "stock_ledger", 1)
    streams.run_stock_movement_totals(spark, feed, f"{run}/ck", f"{run}/out")
    streams.run_stock_movement_totals(spark, feed, f"{run}/ck", f"{run}/out")
    r = streams.read_result(spark, f"{run}/out").first()
    assert (r.movements, r.total_qty) == (3, Decimal("25.00"))


def test_streaming_balances_equal_batch(spark, scratch):
    from tradewise.plans import parties

    t = hand_tables(spark)
    feed, run, static = f"{scratch}/feed", f"{scratch}/run", f"{scratch}/static"
    os.makedirs(feed)
    for name in ("parties", "currencies"):
        getattr(t, name).write.parquet(f"{static}/{name}.parquet")
    _drop(spark, t.invoices.filter("invoice_id < 200"), feed, "invoices", 0)
    streams.run_customer_balances(spark, feed, static, f"{run}/ck", f"{run}/out")
    _drop(spark, t.invoices.filter("invoice_id >= 200"), feed, "invoices", 1)
    streams.run_customer_balances(spark, feed, static, f"{run}/ck", f"{run}/out")
    assert sorted_rows(streams.read_result(spark, f"{run}/out")) == sorted_rows(parties.customer_balances(t))


def test_streaming_monthly_sales(spark, scratch):
    from tradewise.plans import sales

    t = hand_tables(spark)
    feed, run, static = f"{scratch}/feed", f"{scratch}/run", f"{scratch}/static"
    os.makedirs(feed)
    t.segments.write.parquet(f"{static}/segments.parquet")
    _drop(spark, t.invoice_lines, feed, "invoice_lines", 0)
    streams.run_monthly_sales(spark, feed, static, f"{run}/ck", f"{run}/store", f"{run}/out")
    _drop(spark, t.invoices, feed, "invoices", 0)
    streams.run_monthly_sales(spark, feed, static, f"{run}/ck", f"{run}/store", f"{run}/out")
    got = sorted_rows(streams.read_result(spark, f"{run}/out"), ["sales_month", "total_sales"])
    assert got == sorted_rows(sales.sales_by_month(t, 2024))


def test_named_report_validates(spark, hand):
    import pytest

    from tradewise.plans import registry

    assert registry.run_named_report(hand, "receivables_total").count() == 1
    with pytest.raises(registry.ReportError):
        registry.run_named_report(hand, "no_such_report")
    with pytest.raises(registry.ReportError):
        registry.run_named_report(hand, "top_products", colour="red")
    with pytest.raises(registry.ReportError):
        registry.run_named_report(hand, "top_products", start="not a date")


def test_command_line_writes_a_report(spark, hand, scratch):
    from tradewise.__main__ import main

    src = f"{scratch}/src"
    for name, df in hand.as_dict().items():
        df.write.parquet(f"{src}/{name}.parquet")
    assert main(["receivables_total", "--data", src, "--output", f"{scratch}/out"]) == 0
    r = spark.read.parquet(f"{scratch}/out").first()
    assert r.total_net_amount == Decimal("770.00")


def test_upsert_keeps_the_newest_rows_over_many_batches(spark, hand, scratch):
    for step in range(1, 5):
        batch = hand.products.withColumn("last_modification_datetime",
                                         F.expr(f"timestampadd(DAY, {step}, last_modification_datetime)")).withColumn(
            "sold_qty", F.lit(Decimal(step)).cast("decimal(18,2)"))
        assert curation.merge_changes(batch, f"{scratch}/c", "product_id") == 3
    got = {r.product_id: r.sold_qty for r in curation.curated(spark, f"{scratch}/c").collect()}
    assert got == {10: Decimal("4.00"), 20: Decimal("4.00"), 30: Decimal("4.00")}


def test_statements_written_by_party_bucket(spark, hand, scratch):
    from tradewise import jobs
    from tradewise.plans import parties

    every = parties.party_statements_all(hand)
    jobs.write_statements(every, f"{scratch}/st", buckets=4)
    assert any(name.startswith("party_bucket=") for name in os.listdir(f"{scratch}/st"))
    one = jobs.read_statements(spark, f"{scratch}/st", vendor_id=1, buckets=4)
    assert sorted_rows(one) == sorted_rows(every.filter("vendor_id = 1"))
