"""Data-quality audits of the raw extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewise.functions.text import is_doc
from tradewise.operators import documents as docs
from tradewise.operators.paging import conform
from tradewise.schema import TradeTables


def distinct_lines_per_invoice(t: TradeTables, cols=("amount",)) -> DataFrame:
    """Distinct line rows hash-partitioned by invoice, ready to aggregate per invoice.

    Copies share their invoice, so partitioning by invoice first lets the
    copy removal and the per-invoice aggregate share one shuffle.
    """
    return (t.invoice_lines.select("invoice_id", "invoice_detail_id", *cols)
            .repartition("invoice_id")
            .dropDuplicates(["invoice_id", "invoice_detail_id"]))


def header_line_reconciliation(t: TradeTables) -> DataFrame:
    """Headers whose total differs from the sum of their line amounts, or that have no lines."""
    per_invoice = distinct_lines_per_invoice(t).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("amount").alias("lines_amount"))
    df = t.invoices.select("invoice_id", "invoice_code", "total_amount").join(per_invoice, "invoice_id", "left")
    df = df.withColumn("line_count", F.coalesce(F.col("line_count"), F.lit(0)))
    bad = (F.col("line_count") == 0) | F.col("lines_amount").isNull() | (
        F.col("lines_amount") != F.col("total_amount"))
    out = df.filter(bad).withColumn("difference", F.col("total_amount") - F.col("lines_amount"))
    return conform(out, "invoice_id bigint, invoice_code string, total_amount decimal(18,2), "
                        "lines_amount decimal(28,2), line_count bigint, difference decimal(29,2)")


def credit_note_audit(t: TradeTables) -> DataFrame:
    """Credit-note lines with a missing or unknown reference, a reference to a line that
    is not a sales line, or credits that exceed the credited line's amount."""
    all_lines = docs.dedupe_lines(t.invoice_lines.select("invoice_id", "invoice_detail_id", "amount",
                                                         "credited_detail_id"))
    kinds = t.invoices.select("invoice_id", is_doc("invoice_code", "SI").alias("_is_si"),
                              is_doc("invoice_code", "CN").alias("_is_cn"))
    typed = all_lines.join(kinds, "invoice_id", "left")
    notes = typed.filter(F.coalesce(F.col("_is_cn"), F.lit(False))).select(
        "invoice_detail_id", "invoice_id", "credited_detail_id", "amount")
    referenced = typed.select(F.col("invoice_detail_id").alias("credited_detail_id"),
                              F.coalesce(F.col("_is_si"), F.lit(False)).alias("_ref_is_si"),
                              F.col("amount").alias("_ref_amount"))
    credited = notes.groupBy("credited_detail_id").agg(F.sum("amount").alias("_credited"))
    df = notes.join(referenced, "credited_detail_id", "left").join(credited, "credited_detail_id", "left")
    problem = (F.when(F.col("credited_detail_id").isNull(), "no_reference")
                .when(F.col("_ref_is_si").isNull(), "unknown_line")
                .when(~F.col("_ref_is_si"), "not_a_sales_line")
                .when(F.col("_credited") > F.col("_ref_amount"), "over_credit"))
    out = df.withColumn("problem", problem).filter(F.col("problem").isNotNull())
    return conform(out, "invoice_detail_id bigint, invoice_id bigint, credited_detail_id bigint, "
                        "problem string")


# Every reference between tables: source table and column, target table and its key.
REFERENCES = (
    ("invoices", "vendor_id", "parties", "vendor_id"),
    ("invoices", "currency_id", "currencies", "currency_id"),
    ("invoices", "transaction_type_id", "transaction_types", "transaction_type_id"),
    ("invoice_lines", "invoice_id", "invoices", "invoice_id"),
    ("invoice_lines", "product_id", "products", "product_id"),
    ("invoice_lines", "segment_id", "segments", "segment_id"),
    ("invoice_lines", "credited_detail_id", "invoice_lines", "invoice_detail_id"),
    ("stock", "product_id", "products", "product_id"),
    ("stock", "warehouse_id", "warehouses", "warehouse_id"),
    ("stock_ledger", "vendor_id", "parties", "vendor_id"),
    ("stock_ledger", "product_id", "products", "product_id"),
    ("stock_ledger", "warehouse_id", "warehouses", "warehouse_id"),
)


def _reference_keys(df: DataFrame, table: str) -> DataFrame:
    """A row per key that a table's row holds, as the source or as the target of a reference."""
    def key(reference, column, rows):
        return F.struct(F.lit("{}.{}->{}".format(*reference[:3])).alias("reference"),
                        F.col(column).cast("bigint").alias("key"), F.lit(rows).cast("bigint").alias("rows"),
                        F.lit(rows == 0).alias("known"))

    keys = ([key(r, r[1], 1) for r in REFERENCES if r[0] == table]
            + [key(r, r[3], 0) for r in REFERENCES if r[2] == table])
    return df.select(F.inline(F.array(*keys)))


def orphan_key_audit(t: TradeTables) -> DataFrame:
    """Rows whose reference to another table finds no match, per reference.

    Each table is read once. Its rows give the keys they refer to and the keys
    that others may refer to; one aggregate per (reference, key) then tells how
    many rows use a key and whether it exists, so nothing is joined and a key
    held by a large share of rows is combined before the shuffle.
    """
    tables = t.as_dict() | {"invoice_lines": docs.dedupe_lines(docs.by_invoice(t.invoice_lines, t))}
    keys = reduce(DataFrame.unionByName, [_reference_keys(df, name) for name, df in tables.items()])
    per_key = keys.groupBy("reference", "key").agg(F.sum("rows").alias("rows"), F.max("known").alias("known"))
    no_key = F.col("key").isNull()
    orphan = ~no_key & ~F.col("known")
    found = per_key.groupBy("reference").agg(
        F.sum("rows").alias("rows_checked"),
        F.sum(F.when(no_key, F.col("rows"))).alias("null_keys"),
        F.sum(F.when(orphan, F.col("rows"))).alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("distinct_orphan_keys"))
    names = t.spark.createDataFrame([("{}.{}->{}".format(*r[:3]),) for r in REFERENCES], "reference string")
    out = names.join(found, "reference", "left").na.fill(0)
    return conform(out, "reference string, rows_checked bigint, null_keys bigint, orphan_rows bigint, "
                        "distinct_orphan_keys bigint")
