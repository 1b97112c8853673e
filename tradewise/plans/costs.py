"""What sold and stored goods have cost: margins, stock values and purchase prices at the time of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewise.operators.documents import currencies, header_lines, headers
from tradewise.operators.paging import conform
from tradewise.operators.ranges import hundredths, overlaps, running_ranges
from tradewise.schema import TradeTables
from tradewise.session import stored

ORDER = ("invoice_date", "invoice_detail_id")
MARGINS = ("product_id bigint, sales_month date, currency string, sold_qty decimal(28,2), "
           "sales_amount decimal(29,2), cost_amount double, uncosted_qty decimal(28,2)")
VALUES = "snapshot_date date, warehouse_id bigint, currency string, quantity double, stock_value double"
PRICES = ("invoice_detail_id bigint, product_id bigint, sale_date timestamp_ntz, sale_rate decimal(18,2), "
          "purchase_detail_id bigint, purchase_date timestamp_ntz, purchase_rate decimal(18,2), below_cost boolean")


def product_lines(t: TradeTables, kind: str, active: bool | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct lines of one kind of document that name a product."""
    header = headers(t, kind, active, cols=("invoice_id", "invoice_date", "currency_id"))
    return header_lines(header, t, line_cols=("invoice_detail_id", "product_id", "qty", *extra)).where(
        "product_id IS NOT NULL").drop("invoice_id")


def purchased_units(t: TradeTables) -> DataFrame:
    """Purchase lines in any state with a known currency: ``units`` in hundredths and the cost of one."""
    bought = product_lines(t, "PI", extra=("amount",)).where("qty > 0").join(currencies(t), "currency_id")
    units = hundredths("qty")
    return bought.select("product_id", *ORDER, "currency", units.alias("units"),
                         (F.coalesce("amount", F.lit(0)).cast("double") / units).alias("unit_cost"))


def gross_margin_by_product(t: TradeTables) -> DataFrame:
    """Monthly sales of each product less returns, beside the cost of the units sold.

    The n-th unit sold costs what the n-th unit bought did, whatever their dates. Sales stand in the
    row of their own currency, costs in the row of the purchase's: nothing is converted. Units sold
    beyond all purchases are counted in ``uncosted_qty``. Credit notes reduce the sales line that
    they credit, in whatever state or month; more returned than sold counts as none sold.
    """
    notes = header_lines(headers(t, "CN", cols=("invoice_id",)), t,
                         line_cols=("invoice_detail_id", "credited_detail_id", "qty", "amount"))
    returned = notes.where("credited_detail_id IS NOT NULL").groupBy(
        F.col("credited_detail_id").alias("invoice_detail_id")).agg(
        F.sum("qty").alias("back_qty"), F.sum("amount").alias("back_amount"))
    nothing = F.lit(0)
    sold = (product_lines(t, "SI", active=True, extra=("amount",)).join(currencies(t), "currency_id")
            .join(returned, "invoice_detail_id", "left")
            .select("product_id", *ORDER, "currency", F.trunc("invoice_date", "month").alias("sales_month"),
                    F.greatest(hundredths(F.col("qty") - F.coalesce("back_qty", nothing)), nothing).alias("units"),
                    (F.coalesce("amount", nothing) - F.coalesce("back_amount", nothing)).alias("amount")))

    sold = stored(running_ranges(sold, "product_id", ORDER), "sold-units")
    bought = stored(running_ranges(purchased_units(t), "product_id", ORDER), "bought-units")
    months = ["product_id", "sales_month", "currency"]
    sales = sold.groupBy(*months).agg(F.sum("units").alias("sold"), F.sum("amount").alias("amount"))
    matched = overlaps(
        sold.select("product_id", "start", "end", "sales_month", "currency"),
        bought.select("product_id", "start", "end", "currency", "unit_cost"), "product_id")
    # Each match counts twice: as cost in the purchase's currency, as covered units in the sale's.
    costs = matched.select("product_id", "left.sales_month", F.explode(F.array(
        F.struct(F.col("right.currency").alias("currency"), (F.col("units") * F.col("right.unit_cost")).alias("cost"),
                 F.lit(0).cast("bigint").alias("covered")),
        F.struct(F.col("left.currency").alias("currency"), F.lit(0.0).alias("cost"),
                 F.col("units").alias("covered")))).alias("part")).select("product_id", "sales_month", "part.*")
    costs = costs.groupBy(*months).agg(F.sum("cost").alias("cost"), F.sum("covered").alias("covered"))
    parts = sales.unionByName(costs, allowMissingColumns=True).groupBy(*months).agg(
        *(F.coalesce(F.sum(c), nothing).alias(c) for c in ("sold", "amount", "cost", "covered")))
    return conform(parts.select(
        *months, (F.col("sold") / 100).alias("sold_qty"), F.col("amount").alias("sales_amount"),
        F.col("cost").alias("cost_amount"), ((F.col("sold") - F.col("covered")) / 100).alias("uncosted_qty")), MARGINS)


def stock_valuation_by_warehouse(t: TradeTables, snapshots: DataFrame) -> DataFrame:
    """Cost of the stock on hand at every snapshot date, split by warehouse and currency.

    A product's units on hand are those bought last before the end of that day. Warehouses share them
    in proportion to their balances. Units beyond all purchases have no currency and no value.

    On the line of all units bought, the stock of a date ends where that day's purchases end. Days
    that lie wholly in it count by their sums. Only for the day in which it starts are single
    purchases looked at, so a much-bought product costs one row per day, not one per purchase.
    """
    held = snapshots.where("bal_qty > 0 AND product_id IS NOT NULL").select(
        "snapshot_date", "product_id", "warehouse_id", hundredths("bal_qty").alias("held"))
    wanted = held.groupBy("product_id", "snapshot_date").agg(F.sum("held").alias("wanted"))

    lots = stored(running_ranges(purchased_units(t), "product_id", ORDER), "bought-units").withColumn(
        "day", F.to_date("invoice_date"))
    days = lots.groupBy("product_id", "day", "currency").agg(
        F.sum("units").alias("units"), F.sum(F.col("units") * F.col("unit_cost")).alias("cost"),
        F.min("start").alias("start"), F.max("end").alias("end"))
    whole_day = Window.partitionBy("product_id", "day")
    days = days.withColumn("start", F.min("start").over(whole_day)).withColumn("end", F.max("end").over(whole_day))

    # The last purchase up to a date ends the stock of that date.
    upto = Window.partitionBy("product_id").orderBy("day", F.col("snapshot_date").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    stock = days.select("product_id", "day", "end").distinct().unionByName(
        wanted.withColumn("day", F.col("snapshot_date")), allowMissingColumns=True)
    stock = stock.withColumn("stop", F.coalesce(F.max("end").over(upto), F.lit(0))).where("snapshot_date IS NOT NULL")
    stock = stock.select("product_id", "snapshot_date", "wanted", "stop",
                         F.greatest(F.col("stop") - F.col("wanted"), F.lit(0)).alias("first"))

    covered = stock.join(days, "product_id").where("end > first AND end <= stop")
    full = covered.where("start >= first").select("snapshot_date", "product_id", "wanted", "currency", "units", "cost")
    cut = covered.where("start < first").select("snapshot_date", "product_id", "wanted", "day", "first").distinct()
    part = F.col("end") - F.greatest("start", "first")
    cut = cut.join(lots, ["product_id", "day"]).where("end > first").select(
        "snapshot_date", "product_id", "wanted", "currency", part.alias("units"), (part * F.col("unit_cost")).alias("cost"))
    missing = stock.where("wanted > stop").select(
        "snapshot_date", "product_id", "wanted", F.lit(None).cast("string").alias("currency"),
        (F.col("wanted") - F.col("stop")).alias("units"), F.lit(0.0).alias("cost"))
    owned = full.union(cut).union(missing).groupBy("snapshot_date", "product_id", "wanted", "currency").agg(
        F.sum("units").alias("units"), F.sum("cost").alias("cost"))

    share = F.col("held") / F.col("wanted").cast("double")
    return conform(owned.join(held, ["snapshot_date", "product_id"]).groupBy("snapshot_date", "warehouse_id", "currency").agg(
        (F.sum(F.col("units") * share) / 100).alias("quantity"), F.sum(F.col("cost") * share).alias("stock_value")), VALUES)


def purchase_cost_at_sale(t: TradeTables) -> DataFrame:
    """Each sales line with the latest purchase of its product and currency up to the moment of sale.

    Of purchases at the same time the one with the highest line id counts. Without an earlier purchase
    its columns are NULL. ``below_cost`` tells whether the line sold for less than that price.

    Sales and purchases are sorted together within each day; a day starts with the last purchase of
    the days before, so a product with very many lines is spread over its days.
    """
    key = ["product_id", "currency_id"]
    sales = product_lines(t, "SI", active=True, extra=("rate",)).withColumn("sale", F.lit(True))
    bought = product_lines(t, "PI", extra=("rate",)).where("qty > 0").withColumn("sale", F.lit(False))
    bought = bought.withColumn("purchase", F.struct(*ORDER, "rate"))
    both = stored(sales.unionByName(bought, allowMissingColumns=True).withColumn("day", F.to_date("invoice_date")),
                  "dated-lines")

    # A product's days in order, those with sales included, each with the last purchase before it.
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    calendar = both.groupBy(*key, "day").agg(F.max("purchase").alias("last")).select(
        *key, "day", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    in_day = Window.partitionBy(*key, "day").orderBy("invoice_date", "sale", "invoice_detail_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = both.withColumn("latest", F.last("purchase", ignorenulls=True).over(in_day)).where("sale")
    rows = rows.join(calendar, [*key, "day"]).withColumn("latest", F.coalesce("latest", "before"))
    return conform(rows.select(
        "invoice_detail_id", "product_id", F.col("invoice_date").alias("sale_date"), F.col("rate").alias("sale_rate"),
        F.col("latest.invoice_detail_id").alias("purchase_detail_id"), F.col("latest.invoice_date").alias("purchase_date"),
        F.col("latest.rate").alias("purchase_rate"), (F.col("rate") < F.col("latest.rate")).alias("below_cost")), PRICES)
