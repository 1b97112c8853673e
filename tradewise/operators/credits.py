"""Credit notes: which credit-note lines credit which sales lines.

A credit-note line names the sales line it credits in ``credited_detail_id``
(one level only; a sales line may be credited by several notes). Reports net
credits in four different ways, and each is kept as the reports define it:

* per line and crediting line (one output row per pair),
* distinct credit-note header values summed,
* distinct output rows of header values minus the pair's note values,
* the first pair of each invoice only.

Credit notes count whatever their state or date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewise.functions.text import is_doc
from tradewise.operators.documents import dedupe_lines
from tradewise.schema import TradeTables

NOTE_VALUES = ("note_total", "note_tax", "note_net", "note_paid")


def credit_lines(t: TradeTables) -> DataFrame:
    """Distinct credit-note lines that point at a line, with their note's header values.

    Columns: credit_invoice_id, credit_line_id, credited_detail_id, credit_amount,
    note_total, note_tax, note_net, note_paid.
    """
    notes = t.invoices.filter(is_doc("invoice_code", "CN")).select(
        F.col("invoice_id").alias("credit_invoice_id"),
        F.col("total_amount").alias("note_total"),
        F.col("tax_amount").alias("note_tax"),
        F.col("net_amount").alias("note_net"),
        F.col("paid_amount").alias("note_paid"))
    note_lines = t.invoice_lines.filter(F.col("credited_detail_id").isNotNull()).select(
        "invoice_id", "invoice_detail_id", "credited_detail_id", F.col("amount").alias("credit_amount"))
    joined = dedupe_lines(note_lines.join(notes, note_lines.invoice_id == notes.credit_invoice_id))
    return joined.select(
        "credit_invoice_id", F.col("invoice_detail_id").alias("credit_line_id"),
        "credited_detail_id", "credit_amount", *NOTE_VALUES)


def with_credits(df: DataFrame, t: TradeTables, cols: tuple | list | None = None) -> DataFrame:
    """Pair every row's line with each credit-note line crediting it (or none).

    A line credited by two notes gives two rows; an uncredited line one row
    whose credit columns are NULL.
    """
    credits = credit_lines(t).withColumnRenamed("credited_detail_id", "invoice_detail_id")
    if cols is not None:
        credits = credits.select("invoice_detail_id", *cols)
    return df.join(credits, "invoice_detail_id", "left")


def zero_if_null(col: str):
    return F.coalesce(F.col(col), F.lit(0).cast("decimal(18,2)"))


def first_pair_per_invoice(df: DataFrame, keep: list[str], per_invoice: list[str] | None = None) -> DataFrame:
    """Keep each invoice's first line-and-credit pair.

    The first pair has the lowest line id, then the lowest crediting line id,
    an uncredited line first. Done as a ``min_by`` aggregate, so it combines
    map-side and no invoice's rows need to meet in one sorted partition.
    ``per_invoice`` names columns that are the same on every row of an invoice
    (party, currency); they are grouped on rather than carried, which keeps the
    carried struct small.
    """
    per_invoice = [c for c in (per_invoice or []) if c != "invoice_id"]
    order = F.struct(F.col("invoice_detail_id"), F.col("credit_line_id").isNotNull(),
                     F.col("credit_line_id"))
    payload = F.struct(*[F.col(c) for c in keep if c != "invoice_id" and c not in per_invoice])
    return (df.groupBy("invoice_id", *per_invoice)
              .agg(F.min_by(payload, order).alias("_first"))
              .select("invoice_id", *per_invoice, "_first.*"))
