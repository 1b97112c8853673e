"""Curation: load and validate the raw extracts, and merge changed rows incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.functions.text import doc_type
from tradewise.operators.documents import by_invoice, dedupe_lines
from tradewise.operators.paging import conform
from tradewise.schema import TABLE_SCHEMAS, TradeTables
from tradewise.session import stored
from tradewise.sources.publish import latest, new_folder, publish

LOAD_ROWS = ("table_name string, rows_read bigint, rows_repeated bigint, rows_quarantined bigint, "
             "rows_written bigint")
WATERMARK = "watermark string"


def curate(t: TradeTables) -> dict[str, DataFrame]:
    """The curated tables and the quarantine of headless lines.

    * invoices gain ``doc_type``;
    * repeated invoice_lines rows (same ``invoice_detail_id``) are dropped;
    * lines whose invoice is missing go to ``quarantine_lines`` with a reason;
    * everything else is kept as it is, orphan keys included.

    The distinct lines are stored once, marked by whether their invoice is known; both tables of lines read them.
    """
    out = t.as_dict()
    out["invoices"] = t.invoices.withColumn("doc_type", doc_type("invoice_code"))
    known = t.invoices.select("invoice_id", F.lit(True).alias("_known"))
    marked = by_invoice(t.invoice_lines, t).join(by_invoice(known, t), "invoice_id", "left")
    distinct = stored(dedupe_lines(marked), "distinct-lines")
    out["invoice_lines"] = distinct.where("_known").select(*t.invoice_lines.columns)
    out["quarantine_lines"] = (distinct.where("_known IS NULL").drop("_known")
                               .withColumn("reason", F.lit("invoice_id not in invoices")))
    return out


def load_trade_tables(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Read the ten extracts with their schemas, write curated tables and report counts.

    Writes ``<target>/<table>`` for every table plus ``<target>/quarantine_lines``.
    Each curated table is written once, then counted from what was written, so
    the counts describe the stored data and the sources are read once per table.
    """
    t = TradeTables.load(spark, source, fmt)
    curated = curate(t)
    for name, df in curated.items():
        df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}")
    rows = []
    for name in TABLE_SCHEMAS:
        read = t.as_dict()[name].count()
        written = spark.read.parquet(f"{target.rstrip('/')}/{name}").count()
        quarantined = (spark.read.parquet(f"{target.rstrip('/')}/quarantine_lines").count()
                       if name == "invoice_lines" else 0)
        repeated = read - written - quarantined if name == "invoice_lines" else 0
        rows.append((name, read, repeated, quarantined, written))
    return conform(spark.createDataFrame(rows, LOAD_ROWS), LOAD_ROWS)


# --- incremental merge ----------------------------------------------------------------


def curated(spark: SparkSession, target: str) -> DataFrame | None:
    """The curated table as last published; None before the first merge."""
    version = latest(spark, target, WATERMARK).first()
    return version and spark.read.parquet(f"{target}/{version.folder}")


def merge_changes(source: DataFrame, target: str, key: str, modified: str = "last_modification_datetime") -> int:
    """Merge the rows changed since the last run into the curated table; returns how many were new to it.

    Rows are taken from the stored watermark on, that instant included, so rows written in the same
    instant after a run are not lost. A row replaces another of its key if modified at the same time
    or later. The merged table is stored first and then published together with its watermark: a
    run that stops in between is redone in full by the next. Without new rows nothing is written.
    """
    spark, batch = source.sparkSession, source
    version = latest(spark, target, WATERMARK).first()
    if version:
        since = F.col(modified) >= F.lit(version.watermark).cast(source.schema[modified].dataType)
        merged = spark.read.parquet(f"{target}/{version.folder}").select(source.columns)
        batch = source.where(since).exceptAll(merged.where(since))
    new = batch.count()
    if not new:
        return 0
    rows = batch.withColumn("_new", F.lit(True))
    if version:
        rows = rows.unionByName(merged.withColumn("_new", F.lit(False)))
    newest = F.max_by(F.struct(*source.columns), F.struct(modified, "_new")).alias("_row")
    folder = new_folder()
    rows.groupBy(key).agg(newest).select("_row.*").write.parquet(f"{target}/{folder}")
    watermark = spark.read.parquet(f"{target}/{folder}").agg(F.max(modified).cast("string")).first()[0]
    publish(spark, target, folder, [(watermark,)], WATERMARK)
    return new


def invoice_incremental_upsert(t: TradeTables, target: str) -> DataFrame:
    """Merge invoice headers changed since the last run into ``target`` by invoice_id.

    Back-dated invoices merge like any other. Returns the curated table, with ``doc_type``.
    """
    merge_changes(t.invoices.withColumn("doc_type", doc_type("invoice_code")), target, "invoice_id")
    return curated(t.spark, target)


def product_master_upsert(t: TradeTables, target: str) -> DataFrame:
    """Merge product master rows changed since the last run into ``target`` by product_id."""
    merge_changes(t.products, target, "product_id")
    return curated(t.spark, target)


def read_curated(spark: SparkSession, path: str) -> TradeTables:
    """Curated tables written by :func:`load_trade_tables`, as a bundle."""
    return TradeTables(**{name: spark.read.parquet(f"{path.rstrip('/')}/{name}").select(
        *TABLE_SCHEMAS[name].fieldNames()) for name in TABLE_SCHEMAS})
