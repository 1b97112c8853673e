"""Sales planning: what to expect next, what sells together, and which customers come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewise.functions.dates import date_lit, parse_day, ts_lit
from tradewise.operators.documents import by_invoice, header_lines, headers
from tradewise.operators.paging import conform
from tradewise.schema import TradeTables
from tradewise.session import stored

PAIRS = ("product_a bigint, product_b bigint, invoices_together bigint, invoices_a bigint, invoices_b bigint, "
         "lift double")
COHORTS = "cohort_month date, months_later int, customers bigint, cohort_size bigint, retention double"
FORECASTS = "product_id bigint, sales_month date, sold_qty decimal(28,2), forecast_qty double"

PRODUCTS_PER_TASK = 200
FORECAST_MONTHS = 3
MONTHLY_DECAY = 0.85
SEASON_PRIOR = 2.0


def products_bought_together(t: TradeTables, min_invoices: int = 2) -> DataFrame:
    """Pairs of products on at least ``min_invoices`` common active sales invoices.

    ``lift`` compares their common invoices with what chance would give: above 1 means more often.

    Products on too few invoices can't reach the limit in any pair and are left out before pairing.
    The products of a long invoice are dealt over several tasks, each of which pairs its share
    with all others; pairs are counted where they arise, before anything is shuffled.
    """
    sales = header_lines(headers(t, "SI", active=True, cols=("invoice_id",)), t,
                         line_cols=("invoice_detail_id", "product_id"))
    sold = stored(sales.where("product_id IS NOT NULL").select("invoice_id", "product_id").distinct(), "sold-products")
    counts = sold.groupBy("product_id").agg(F.count("*").alias("invoices")).where(F.col("invoices") >= min_invoices)
    items = sold.join(counts.select("product_id"), "product_id")
    size = items.groupBy("invoice_id").agg(F.count("*").alias("n")).where("n > 1")
    items = items.join(size, "invoice_id").withColumn("tasks", F.expr(f"(n - 1) DIV {PRODUCTS_PER_TASK} + 1"))
    first = items.select("invoice_id", F.col("product_id").alias("product_a"),
                         F.pmod(F.xxhash64("product_id"), "tasks").alias("task"))
    second = items.select("invoice_id", F.col("product_id").alias("product_b"),
                          F.explode(F.expr("sequence(0L, tasks - 1)")).alias("task"))
    first, second = (by_invoice(side, t, "task") for side in (first, second))
    pairs = (first.join(second, ["invoice_id", "task"]).where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count("*").alias("invoices_together")).where(F.col("invoices_together") >= min_invoices))
    for side in ("a", "b"):
        pairs = pairs.join(counts.toDF(f"product_{side}", f"invoices_{side}"), f"product_{side}")
    total = sold.agg(F.countDistinct("invoice_id").alias("total"))
    lift = F.col("invoices_together") * total.scalar() / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return conform(pairs.withColumn("lift", lift), PAIRS)


def customer_retention(t: TradeTables) -> DataFrame:
    """Of the customers won in each month, how many buy again how many months later.

    A customer is won in the month of its first active sales invoice. Its months are
    collected first, at most one entry for each calendar month, however often it buys.
    """
    sales = headers(t, "SI", active=True, cols=("vendor_id", "invoice_date"))
    months = sales.groupBy("vendor_id").agg(F.collect_set(F.trunc("invoice_date", "month")).alias("months"))
    won = months.withColumn("cohort_month", F.array_min("months")).select(
        "cohort_month", F.explode("months").alias("month"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = won.groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("customers"))
    sizes = counts.where("months_later = 0").select("cohort_month", F.col("customers").alias("cohort_size"))
    return conform(counts.join(sizes, "cohort_month").withColumn(
        "retention", F.col("customers") / F.col("cohort_size")), COHORTS)


def months_between(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def demand_forecast(t: TradeTables, as_of="2024-09-30") -> DataFrame:
    """Expected sales quantity of each product for the three months after ``as_of``, a month's last day.

    A product's level is its mean monthly quantity since its first sale, where each month back counts
    15% less than the next. It is multiplied by the season: how a calendar month's sales of all products
    compare with those of an average month, drawn towards 1 where few years are known. ``sold_qty`` is
    what was then sold; the forecast rests only on documents up to ``as_of``.
    """
    day = parse_day(as_of)
    now = date_lit(day.replace(day=1))
    end = day + dt.timedelta(days=1)
    last = (end.replace(day=28) + dt.timedelta(days=4 + 31 * (FORECAST_MONTHS - 1))).replace(day=1)
    header = headers(t, "SI", active=True, where=F.col("invoice_date") < ts_lit(last), cols=("invoice_id", "invoice_date"))
    lines = header_lines(header, t, line_cols=("invoice_detail_id", "product_id", "qty"))
    monthly = lines.where("product_id IS NOT NULL").groupBy(
        "product_id", F.trunc("invoice_date", "month").alias("sales_month")).agg(F.sum("qty").alias("qty"))

    known = monthly.where(F.col("sales_month") <= now)
    age = months_between(now, F.col("sales_month"))
    levels = known.groupBy("product_id").agg(
        F.sum(F.col("qty").cast("double") * F.pow(F.lit(MONTHLY_DECAY), age)).alias("weighted"), F.max(age).alias("age"))
    weights = (1 - F.pow(F.lit(MONTHLY_DECAY), F.col("age") + 1)) / (1 - MONTHLY_DECAY)
    levels = levels.select("product_id", (F.col("weighted") / weights).alias("level"))

    # At most one row for each month of the history, then twelve.
    totals = known.groupBy("sales_month").agg(F.sum("qty").cast("double").alias("total"))
    mean = totals.agg(F.avg("total")).scalar()
    seasons = totals.withColumn("mean", mean).groupBy(F.month("sales_month").alias("month")).agg(
        ((F.sum(F.col("total") / F.col("mean")) + SEASON_PRIOR) / (F.count("*") + SEASON_PRIOR)).alias("season"))

    ahead = F.explode(F.array(*(F.add_months(now, k) for k in range(1, FORECAST_MONTHS + 1))))
    rows = levels.withColumn("sales_month", ahead).withColumn("month", F.month("sales_month"))
    rows = rows.join(F.broadcast(seasons), "month", "left").join(monthly, ["product_id", "sales_month"], "left")
    expected = F.greatest(F.col("level") * F.coalesce("season", F.lit(1.0)), F.lit(0.0))
    return conform(rows.select("product_id", "sales_month", F.coalesce("qty", F.lit(0)).alias("sold_qty"),
                               expected.alias("forecast_qty")), FORECASTS)
