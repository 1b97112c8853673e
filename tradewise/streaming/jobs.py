"""Streaming jobs over the ERP extracts.

Two kinds of job live here:

* **Plain running aggregates** (customer balances, stock-ledger totals) are
  Structured Streaming aggregations in complete mode. Spark's state store
  holds one row per group and the checkpoint makes a restart resume exactly
  where it stopped.
* **Counts over a header-line join with distinct lines** (daily counters,
  monthly sales): a stream-stream join followed by an aggregate runs only in
  append mode with watermarks, and watermarks would drop late rows. So the
  join streams on its own (no watermark, nothing dropped) and its output is
  handled in ``foreachBatch``: the paired lines are stored by month, keyed by
  batch id so a replayed batch overwrites its own files, and only the days or
  months the batch touches are recomputed from the stored pairs.

Every job writes its result table as versioned folders ``<target>/v=<batch>``;
:func:`read_result` returns the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.functions.text import is_doc, is_sale_party
from tradewise.operators.paging import conform
from tradewise.schema import TABLE_SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of one table from ``folder`` (``<name>.parquet`` or ``<name>/``).

    Files and folders named ``<name>*.parquet`` are picked up as they appear, so an extract job can drop new slices next to the old ones.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_result(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a result table, of batches under ``before`` if given."""
    jvm, hpath, fs = _hadoop(spark, target)
    if not fs.exists(hpath):
        return None
    versions = sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                      if s.getPath().getName().startswith("v=")
                      and (before is None or int(s.getPath().getName()[2:]) < before))
    complete = [v for v in versions if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{target}/{v}/_SUCCESS"))]
    return spark.read.parquet(f"{target}/{complete[-1]}") if complete else None


def _write_version(df: DataFrame, target: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/v={batch_id:012d}")


def _run(query_df: DataFrame, checkpoint: str, handler, mode: str, once: bool):
    writer = (query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# --- running aggregates ----------------------------------------------------------------

BALANCE_ROWS = ("vendor_id bigint, vendor_name string, currency string, total_net_amount decimal(28,2), "
                "total_invoices bigint, total_paid_amount decimal(28,2), remaining_amount decimal(29,2)")
LEDGER_ROWS = ("product_id bigint, warehouse_id bigint, movement_type string, movements bigint, "
               "total_qty decimal(28,2), total_amount decimal(28,2)")


def customer_balances_stream(invoices: DataFrame, parties: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per customer and currency: net, count, paid and remaining of active documents."""
    party = parties.filter(is_sale_party("vendor_type")).select(
        "vendor_id", F.col("description").alias("vendor_name"))
    cur = F.broadcast(currencies.select("currency_id", F.col("description").alias("currency")))
    df = invoices.filter(F.col("active")).join(party, "vendor_id").join(cur, "currency_id")
    out = df.groupBy("vendor_id", "vendor_name", "currency").agg(
        F.sum("net_amount").alias("total_net_amount"), F.count(F.lit(1)).alias("total_invoices"),
        F.sum("paid_amount").alias("total_paid_amount"),
        F.sum(F.col("net_amount") - F.col("paid_amount")).alias("remaining_amount"))
    return conform(out, BALANCE_ROWS)


def stock_movement_totals_stream(ledger: DataFrame) -> DataFrame:
    """Movements, quantity and amount per product, warehouse and movement type (as stored)."""
    out = ledger.groupBy("product_id", "warehouse_id", "movement_type").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("qty").alias("total_qty"),
        F.sum("amount").alias("total_amount"))
    return conform(out, LEDGER_ROWS)


def run_customer_balances(spark: SparkSession, source: str, static: str, checkpoint: str, target: str,
                          once: bool = True):
    """Stream invoices from ``source``; parties and currencies are read from ``static``."""
    from tradewise.sources.files import read_table

    df = customer_balances_stream(table_stream(spark, source, "invoices"),
                                  read_table(spark, static, "parties"), read_table(spark, static, "currencies"))
    return _run(df, checkpoint, lambda batch, bid: _write_version(batch, target, bid), "complete", once)


def run_stock_movement_totals(spark: SparkSession, source: str, checkpoint: str, target: str,
                              once: bool = True):
    df = stock_movement_totals_stream(table_stream(spark, source, "stock_ledger"))
    return _run(df, checkpoint, lambda batch, bid: _write_version(batch, target, bid), "complete", once)


# --- header-line counts, recomputed per touched day or month ----------------------------

def sales_line_facts(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Stream of sales invoice lines paired with their header's date and net amount.

    A stream-stream inner join: each side waits in Spark's state store for
    the other, so a line may arrive before or after its header and nothing is
    dropped for lateness (there is no watermark; the state holds the headers
    and lines, bounded by the data, and the checkpoint keeps it across
    restarts). Only the few columns the counters need are kept in state.
    Repeated line rows pair again; readers drop the copies.
    """
    heads = invoices.filter(is_doc("invoice_code", "SI")).select("invoice_id", "invoice_date", "net_amount")
    body = lines.select("invoice_id", "invoice_detail_id", "product_id", "segment_id")
    return heads.join(body, "invoice_id")


class FactRecompute:
    """``foreachBatch`` handler: store the batch's paired lines by day, then recompute
    only the touched days or months.

    Paired lines are written to ``<store>/stored_month=<m>/batch=<id>``, one
    file per month and batch; a replayed batch overwrites exactly its own
    partitions. The touched periods (a calendar's worth at most) select the
    month partitions to read back, so each batch reads only the months it
    changed.
    """

    def __init__(self, spark: SparkSession, store: str, target: str, period_cols, aggregate):
        self.spark, self.store, self.target = spark, store.rstrip("/"), target.rstrip("/")
        self.period_cols, self.aggregate = period_cols, aggregate

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        facts = batch.select("invoice_id", "invoice_detail_id", "product_id", "segment_id", "invoice_date",
                             "net_amount")
        facts = facts.withColumn("sales_day", F.to_date("invoice_date")).persist()
        try:
            self._apply(facts, batch_id)
        finally:
            facts.unpersist()

    def _apply(self, facts: DataFrame, batch_id: int) -> None:
        periods_df = facts.select(*self.period_cols()).distinct()
        periods = [tuple(r) for r in periods_df.collect()]
        previous = read_result(self.spark, self.target, before=batch_id)
        if not periods:
            if previous is None:
                _write_version(self.aggregate(facts.select("*", *self.period_cols()).limit(0)),
                               self.target, batch_id)
            return
        (facts.withColumn("stored_month", F.trunc("sales_day", "month")).withColumn("batch", F.lit(batch_id))
              .repartition("stored_month", F.pmod(F.hash("invoice_id"), F.lit(16)))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("stored_month", "batch").parquet(self.store))
        stored = self.spark.read.parquet(self.store)
        names = periods_df.columns
        if names == ["sales_day"]:
            days = sorted({p[0] for p in periods})
            months = sorted({d.replace(day=1) for d in days})
            stored = stored.filter(F.col("stored_month").isin(months) & F.col("sales_day").isin(days))
        else:
            import datetime as dt

            months = sorted({dt.date(p[0], p[1], 1) for p in periods})
            stored = stored.filter(F.col("stored_month").isin(months))
        lines = stored.drop("stored_month", "batch")
        if names != ["sales_day"]:
            lines = lines.select("*", *self.period_cols())
        fresh = self.aggregate(lines.dropDuplicates(["invoice_id", "invoice_detail_id"]))
        touched = self.spark.createDataFrame(periods, periods_df.schema)
        result = fresh if previous is None else (
            previous.join(F.broadcast(touched), names, "left_anti").unionByName(fresh))
        _write_version(result, self.target, batch_id)


DAILY_ROWS = "sales_day date, sales_invoices bigint, sales_lines bigint, products bigint"
MONTHLY_ROWS = "sales_year int, sales_month int, total_sales decimal(28,2)"


def daily_counters(lines: DataFrame) -> DataFrame:
    out = lines.groupBy("sales_day").agg(
        F.count_distinct("invoice_id").alias("sales_invoices"),
        F.count_distinct("invoice_detail_id").alias("sales_lines"),
        F.count_distinct("product_id").alias("products"))
    return conform(out, DAILY_ROWS)


def monthly_sales(segments: DataFrame):
    seg = F.broadcast(segments.select("segment_id"))

    def aggregate(lines: DataFrame) -> DataFrame:
        out = (lines.join(seg, "segment_id")
                    .groupBy("sales_year", "sales_month").agg(F.sum("net_amount").alias("total_sales")))
        return conform(out, MONTHLY_ROWS)
    return aggregate


def run_daily_sales_counters(spark: SparkSession, source: str, checkpoint: str, store: str, target: str,
                             once: bool = True):
    """Per-day counts of sales invoices, lines and products, late rows included."""
    facts = sales_line_facts(table_stream(spark, source, "invoices"), table_stream(spark, source, "invoice_lines"))
    handler = FactRecompute(spark, store, target, lambda: [F.col("sales_day")], daily_counters)
    return _run(facts, checkpoint, handler, "append", once)


def run_monthly_sales(spark: SparkSession, source: str, static: str, checkpoint: str, store: str,
                      target: str, once: bool = True):
    """The monthly sales chart (header net once per distinct line) by year and month."""
    from tradewise.sources.files import read_table

    facts = sales_line_facts(table_stream(spark, source, "invoices"), table_stream(spark, source, "invoice_lines"))
    handler = FactRecompute(
        spark, store, target,
        lambda: [F.year("sales_day").alias("sales_year"), F.month("sales_day").alias("sales_month")],
        monthly_sales(read_table(spark, static, "segments")))
    return _run(facts, checkpoint, handler, "append", once)
