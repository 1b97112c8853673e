"""FIFO stock layers: which purchases the stock on hand still comes from.

Each purchase-invoice line of a product is a layer. Walking back from the
newest purchase, a layer is retained while the quantity bought at or after its
date has not yet covered the stock on hand. Purchases with the same timestamp
share one running total (a RANGE frame), so tied layers pass or fail together.

Skew: a single product can carry a large share of all purchase lines. Running
totals are therefore built in two levels, never as one window over a whole
product: a window per (product, day) for totals inside a day, plus the totals
of all later days taken from a small per-(product, day) summary whose window
per product holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewise.operators.documents import currencies, header_lines, headers, products
from tradewise.schema import TradeTables


def on_hand(t: TradeTables) -> DataFrame:
    """Stock on hand per product: the sum of its positive warehouse balances."""
    return (t.stock.filter(F.col("bal_qty") > 0)
                   .groupBy("product_id")
                   .agg(F.sum("bal_qty").alias("bal_qty")))


def purchase_layers(t: TradeTables) -> DataFrame:
    """Distinct purchase-invoice lines (any state) with a known product and currency."""
    hdr = headers(t, "PI", cols=("invoice_id", "invoice_date", "currency_id"))
    layers = header_lines(hdr, t, line_cols=("invoice_detail_id", "product_id", "qty", "amount"))
    return (layers.join(products(t).select("product_id", "product_name"), "product_id")
                  .join(currencies(t), "currency_id")
                  .select("invoice_detail_id", "invoice_id", "product_id", "product_name",
                          "invoice_date", "qty", "amount", "currency"))


def _null_aware_add(a: Column, b: Column) -> Column:
    """a + b where a NULL side adds nothing, and NULL only when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def running_layers(layers: DataFrame) -> DataFrame:
    """Add running_qty, running_amount (newest first, equal times shared), row_num
    (ties by higher line id first) and last_invoice_date per product.

    The layers are hash-partitioned on (product, day) explicitly: left to
    itself Spark would reuse an earlier partitioning on the product alone and
    put a hot product's layers in one task. The per-day summary is aggregated
    from the same partitions (no second pass over the layers), windowed per
    product (at most one row per calendar day) and joined back; only the
    small summary moves.
    """
    lay = layers.withColumn("_day", F.to_date("invoice_date")).repartition("product_id", "_day")
    base = lay
    in_day = Window.partitionBy("product_id", "_day").orderBy(F.col("invoice_date").desc())
    in_day_range = in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_day_rows = Window.partitionBy("product_id", "_day").orderBy(
        F.col("invoice_date").desc(), F.col("invoice_detail_id").desc())
    lay = (base.withColumn("_qty_in_day", F.sum("qty").over(in_day_range))
              .withColumn("_amt_in_day", F.sum("amount").over(in_day_range))
              .withColumn("_row_in_day", F.row_number().over(in_day_rows)))

    # The summary reads every layer column, so its input plan matches the
    # windows' input and Spark reuses the shuffles that join purchase headers to
    # their lines instead of scanning and shuffling them a second time.
    others = [c for c in layers.columns if c not in ("product_id", "qty", "amount", "invoice_date")]
    days = base.groupBy("product_id", "_day").agg(
        F.sum("qty").alias("_dq"), F.sum("amount").alias("_da"), F.count(F.lit(1)).alias("_dn"),
        F.max("invoice_date").alias("_dmax"), *[F.max(c).alias(f"_unused_{c}") for c in others])
    later = Window.partitionBy("product_id").orderBy(F.col("_day").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("product_id")
    days = (days.withColumn("_qty_later", F.sum("_dq").over(later))
                .withColumn("_amt_later", F.sum("_da").over(later))
                .withColumn("_n_later", F.coalesce(F.sum("_dn").over(later), F.lit(0)))
                .withColumn("last_invoice_date", F.max("_dmax").over(whole))
                .select("product_id", "_day", "_qty_later", "_amt_later", "_n_later",
                        "last_invoice_date"))

    out = lay.join(days, ["product_id", "_day"])
    return (out.withColumn("running_qty",
                           _null_aware_add(F.col("_qty_later"), F.col("_qty_in_day")).cast("decimal(28,2)"))
               .withColumn("running_amount",
                           _null_aware_add(F.col("_amt_later"), F.col("_amt_in_day")).cast("decimal(28,2)"))
               .withColumn("row_num", (F.col("_n_later") + F.col("_row_in_day")).cast("int"))
               .drop("_day", "_qty_in_day", "_amt_in_day", "_row_in_day", "_qty_later",
                     "_amt_later", "_n_later"))


def retained_layers(t: TradeTables) -> DataFrame:
    """Layers still on hand, with bal_qty, running totals, row_num and last_invoice_date.

    A layer is kept when ``(running_qty - qty < bal_qty or running_qty <= bal_qty)
    and (bal_qty > 1 or row_num = 1)``. Products without positive stock have no
    layers; the join to stock on hand comes first so they are never windowed.
    """
    stock = on_hand(t)
    layers = purchase_layers(t).join(stock, "product_id")
    ran = running_layers(layers)
    keep = (((F.col("running_qty") - F.col("qty")) < F.col("bal_qty"))
            | (F.col("running_qty") <= F.col("bal_qty"))) & (
            (F.col("bal_qty") > 1) | (F.col("row_num") == 1))
    return ran.filter(keep)


def unit_cost(running_amount: Column | str = "running_amount", bal_qty: Column | str = "bal_qty") -> Column:
    """Cost per unit on hand, as one double division of the exact sums."""
    ra = F.col(running_amount) if isinstance(running_amount, str) else running_amount
    bq = F.col(bal_qty) if isinstance(bal_qty, str) else bal_qty
    return ra.cast("double") / bq.cast("double")
