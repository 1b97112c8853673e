"""Nightly refresh: compute the reports that dashboards read most, and publish them all at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.plans import products, receivables, sales, stock
from tradewise.schema import TradeTables
from tradewise.sources.publish import latest, new_folder, publish

REPORTS = {
    "document_balances": receivables.document_balances,
    "trade_lines": sales.trade_lines,
    "warehouse_product_revenue": stock.warehouse_product_revenue,
    "stock_idle_by_segment": stock.stock_idle_by_segment,
    "top_products_by_party_type": products.top_products_by_party_type,
}
ABOUT = "report string, rows_written bigint"


def published(spark: SparkSession, target: str) -> DataFrame:
    """``report, rows_written`` of the results in force; no rows before the first run."""
    return latest(spark, target, ABOUT).select("report", "rows_written")


def read_report(spark: SparkSession, target: str, report: str) -> DataFrame:
    """The published rows of one report."""
    run = latest(spark, target, ABOUT).where(F.col("report") == report).first()
    if run is None:
        raise ValueError(f"no published rows of {report!r} in {target}")
    return spark.read.parquet(f"{target}/{run.folder}/{report}")


def refresh(t: TradeTables, target: str, reports: dict = REPORTS) -> DataFrame:
    """Compute every report in full and publish them together; returns ``report, rows_written``.

    Until all are stored, and if the run stops before, readers find the previous results of all reports.
    """
    folder, rows = new_folder(), []
    for name, report in reports.items():
        path = f"{target}/{folder}/{name}"
        report(t).write.parquet(path)
        rows.append((name, t.spark.read.parquet(path).count()))
    publish(t.spark, target, folder, rows, ABOUT)
    return published(t.spark, target)
