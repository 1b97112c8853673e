"""Every report and job as a function of ``(spark, path, **params)``.

``path`` is a folder holding one ``<table>.parquet`` per extract. Jobs that
write (exports, snapshots, curated tables, histories, streams) put their
output in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.plans import (
    audits,
    costs,
    curation,
    dashboards,
    duplicates,
    nightly,
    parties,
    planning,
    products,
    receivables,
    registry,
    sales,
    stock,
)
from tradewise.schema import TradeTables
from tradewise.session import new_output_dir, shared_dir
from tradewise.sources import exports
from tradewise.sources.files import read_table
from tradewise.streaming import jobs as streams


def _on_path(report):
    @functools.wraps(report)
    def run(spark: SparkSession, path: str, **params) -> DataFrame:
        return report(TradeTables.load(spark, path), **params)
    return run


# receivables
receivables_on_day = _on_path(receivables.receivables_on_day)
receivables_by_invoice = _on_path(receivables.receivables_by_invoice)
receivables_by_invoice_search = _on_path(receivables.receivables_by_invoice_search)
receivables_total_on_day = _on_path(receivables.receivables_total_on_day)
receivables_total = _on_path(receivables.receivables_total)
receivables_total_in_range = _on_path(receivables.receivables_total_in_range)
receivables_by_customer = _on_path(receivables.receivables_by_customer)
receivables_by_customer_search = _on_path(receivables.receivables_by_customer_search)
receivables_total_filtered = _on_path(receivables.receivables_total_filtered)
receivables_total_by = _on_path(receivables.receivables_total_by)
receivables_by_customer_all_lines = _on_path(receivables.receivables_by_customer_all_lines)
document_balances = _on_path(receivables.document_balances)
receivables_aging_by_customer = _on_path(receivables.receivables_aging_by_customer)
payables_aging_by_supplier = _on_path(receivables.payables_aging_by_supplier)
credit_note_ratio_by_customer = _on_path(receivables.credit_note_ratio_by_customer)
# sales
sales_growth = _on_path(sales.sales_growth)
invoices_on_day = _on_path(sales.invoices_on_day)
products_sold_on_day = _on_path(sales.products_sold_on_day)
invoice_counts_by_month = _on_path(sales.invoice_counts_by_month)
invoice_kpis = _on_path(sales.invoice_kpis)
customer_kpis = _on_path(sales.customer_kpis)
product_kpis = _on_path(sales.product_kpis)
sales_by_month = _on_path(sales.sales_by_month)
sales_lines_by_customer = _on_path(sales.sales_lines_by_customer)
sales_lines_by_customer_search = _on_path(sales.sales_lines_by_customer_search)
sales_lines_by_invoice = _on_path(sales.sales_lines_by_invoice)
sales_lines_by_invoice_search = _on_path(sales.sales_lines_by_invoice_search)
customer_sales_summary = _on_path(sales.customer_sales_summary)
customer_sales_summary_search = _on_path(sales.customer_sales_summary_search)
trade_lines = _on_path(sales.trade_lines)
customer_product_sales = _on_path(sales.customer_product_sales)
sales_calendar = _on_path(sales.sales_calendar)
net_sales_lines = _on_path(sales.net_sales_lines)
# products
top_products = _on_path(products.top_products)
top_products_search = _on_path(products.top_products_search)
top_products_lifetime = _on_path(products.top_products_lifetime)
top_products_by_party_type = _on_path(products.top_products_by_party_type)
top_products_by_month = _on_path(products.top_products_by_month)
# parties
supplier_balances = _on_path(parties.supplier_balances)
supplier_balances_search = _on_path(parties.supplier_balances_search)
customer_balances = _on_path(parties.customer_balances)
supplier_statement = _on_path(parties.supplier_statement)
supplier_statement_search = _on_path(parties.supplier_statement_search)
party_statement = _on_path(parties.party_statement)
# stock
warehouse_product_sales = _on_path(stock.warehouse_product_sales)
warehouse_product_sales_search = _on_path(stock.warehouse_product_sales_search)
warehouse_product_revenue = _on_path(stock.warehouse_product_revenue)
stock_aging = _on_path(stock.stock_aging)
stock_aging_search = _on_path(stock.stock_aging_search)
stock_layers = _on_path(stock.stock_layers)
fifo_layers_all_products = _on_path(stock.fifo_layers_all_products)
stock_idle_by_segment = _on_path(stock.stock_idle_by_segment)
stock_idle_by_warehouse = _on_path(stock.stock_idle_by_warehouse)
stock_movements = _on_path(stock.stock_movements)
stock_balance_check = _on_path(stock.stock_balance_check)
# costs and planning
gross_margin_by_product = _on_path(costs.gross_margin_by_product)
purchase_cost_at_sale = _on_path(costs.purchase_cost_at_sale)
products_bought_together = _on_path(planning.products_bought_together)
customer_retention = _on_path(planning.customer_retention)
demand_forecast = _on_path(planning.demand_forecast)


def stock_valuation_by_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """Cost of the stock on hand at every snapshot date."""
    return costs.stock_valuation_by_warehouse(TradeTables.load(spark, path), read_table(spark, path, "stock_snapshots"))


# audits and dashboards
credit_note_audit = _on_path(audits.credit_note_audit)
orphan_key_audit = _on_path(audits.orphan_key_audit)
header_line_reconciliation = _on_path(audits.header_line_reconciliation)
approx_monthly_kpis = _on_path(dashboards.approx_monthly_kpis)
approx_daily_products_sold = _on_path(dashboards.approx_daily_products_sold)


# --- jobs that write -------------------------------------------------------------------

def _party_bucket(buckets: int):
    return F.pmod(F.xxhash64("vendor_id"), F.lit(buckets)).alias("party_bucket")


def write_statements(df: DataFrame, path: str, buckets: int = 64) -> None:
    """Write statements partitioned by party.

    Folders are hash buckets of the party (``party_bucket=<n>``), so a reader
    asking for one party prunes to one folder and the folder count stays fixed
    however many parties there are. The rebalance hint keeps a bucket's rows
    together (few files per folder) while adaptive execution splits a bucket
    that a very large party makes too big for one task.
    """
    (df.withColumn("party_bucket", _party_bucket(buckets))
       .hint("rebalance", "party_bucket")
       .sortWithinPartitions("party_bucket", "vendor_id", "invoice_id", "invoice_detail_id")
       .write.mode("overwrite").partitionBy("party_bucket").parquet(path))


def read_statements(spark: SparkSession, path: str, vendor_id: int | None = None,
                    buckets: int = 64) -> DataFrame:
    df = spark.read.parquet(path)
    if vendor_id is not None:
        bucket = spark.range(1).select(F.pmod(F.xxhash64(F.lit(int(vendor_id)).cast("bigint")),
                                              F.lit(buckets))).first()[0]
        df = df.filter((F.col("party_bucket") == bucket) & (F.col("vendor_id") == int(vendor_id)))
    return df.drop("party_bucket")


def supplier_statements_all(spark: SparkSession, path: str) -> DataFrame:
    """Purchase statements of every supplier, written partitioned by supplier."""
    out = new_output_dir(spark, "supplier_statements")
    write_statements(parties.supplier_statements_all(TradeTables.load(spark, path)), out)
    return read_statements(spark, out)


def party_statements_all(spark: SparkSession, path: str) -> DataFrame:
    """Statements of every party, written partitioned by party."""
    out = new_output_dir(spark, "party_statements")
    write_statements(parties.party_statements_all(TradeTables.load(spark, path)), out)
    return read_statements(spark, out)


def daily_kpi_history(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Backfill the daily dashboard history (one partition per month) and return it."""
    out = new_output_dir(spark, "daily_kpi_history")
    dashboards.write_daily_kpi_history(TradeTables.load(spark, path), out, start, end)
    return dashboards.stored_daily_kpi_history(spark, out).drop("month")


def load_trade_tables(spark: SparkSession, path: str) -> DataFrame:
    """Validate the extracts, write curated tables and report the counts per table."""
    return curation.load_trade_tables(spark, path, new_output_dir(spark, "curated"))


def nightly_report_refresh(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Compute the most-read reports and publish them together under ``target`` (a new folder if unset)."""
    return nightly.refresh(TradeTables.load(spark, path), target or new_output_dir(spark, "nightly"))


def duplicate_parties(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Store every party's name key under ``target`` (a new folder if unset) and pair equal and misspelt ones."""
    target = target or new_output_dir(spark, "party_names")
    duplicates.party_names(TradeTables.load(spark, path)).write.mode("overwrite").parquet(target)
    return duplicates.similar_names(spark.read.parquet(target))


def invoice_incremental_upsert(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Merge changed invoice headers into the curated table at ``target`` (a new one if unset)."""
    return curation.invoice_incremental_upsert(TradeTables.load(spark, path),
                                               target or new_output_dir(spark, "invoices_curated"))


def product_master_upsert(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Merge changed product rows into the curated table at ``target`` (a new one if unset)."""
    return curation.product_master_upsert(TradeTables.load(spark, path),
                                          target or new_output_dir(spark, "products_curated"))


EXPORT_ROWS = ("invoice_id bigint, vendor_id bigint, description string, invoice_code string, "
               "currency string, total_amount string, tax_amount string, total_net_amount string, "
               "total_paid_amount string, total_receivables_amount string, invoice_date string")


def export_receivables_json(spark: SparkSession, path: str, start="2024-01-01", end="2024-06-30") -> DataFrame:
    """Export receivables by invoice as JSON lines and return the rows read back."""
    out = new_output_dir(spark, "receivables_json")
    exports.export_json(receivables.receivables_by_invoice(TradeTables.load(spark, path), start, end), out)
    return spark.read.schema(EXPORT_ROWS).json(out)


def report_snapshot(spark: SparkSession, path: str, category="", segment="", city="", start="2024-01-01",
                    end="2024-12-31", max_age_minutes: float = 30) -> DataFrame:
    """Receivables by customer served from a snapshot keyed by the data folder and every parameter."""
    params = {"source": path, "category": category, "segment": segment, "city": city,
              "start": start, "end": end}
    store = f"{shared_dir(spark)}/snapshots"
    return exports.snapshot(
        spark, store, "receivables_by_customer", params,
        lambda: receivables.receivables_by_customer(TradeTables.load(spark, path), category, segment, city,
                                                    start, end),
        max_age=dt.timedelta(minutes=max_age_minutes))


def run_named_report(spark: SparkSession, path: str, name: str = "receivables_by_customer",
                     output: str | None = None, **params) -> DataFrame:
    """Run any report by name with keyword parameters."""
    return registry.run_named_report(TradeTables.load(spark, path), name, output, **params)


def streaming_customer_balances(spark: SparkSession, path: str) -> DataFrame:
    run = new_output_dir(spark, "stream_customer_balances")
    streams.run_customer_balances(spark, path, path, f"{run}/checkpoint", f"{run}/result")
    return streams.read_result(spark, f"{run}/result")


def streaming_stock_movement_totals(spark: SparkSession, path: str) -> DataFrame:
    run = new_output_dir(spark, "stream_stock_movements")
    streams.run_stock_movement_totals(spark, path, f"{run}/checkpoint", f"{run}/result")
    return streams.read_result(spark, f"{run}/result")


def streaming_daily_sales_counters(spark: SparkSession, path: str) -> DataFrame:
    run = new_output_dir(spark, "stream_daily_counters")
    streams.run_daily_sales_counters(spark, path, f"{run}/checkpoint", f"{run}/store", f"{run}/result")
    return streams.read_result(spark, f"{run}/result")


def streaming_monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    run = new_output_dir(spark, "stream_monthly_sales")
    streams.run_monthly_sales(spark, path, path, f"{run}/checkpoint", f"{run}/store", f"{run}/result")
    return streams.read_result(spark, f"{run}/result")
