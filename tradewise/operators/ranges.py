"""Running quantities as ranges, and where the ranges of two series overlap.

If each purchase and each sale of a product is a stretch on the line of all units, in order of
time, then the n-th unit sold is matched with the n-th unit bought by overlapping the two series.

Skew: one product can carry a large share of all lines, so neither step sorts a whole product in
one task. Running totals are built inside each day, on top of the totals of earlier days (at most
one row per product and day). Overlaps are found inside equal sections of a product's line.
Quantities are whole hundredths, so ranges meet exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SECTION = 100_000


def hundredths(qty: Column | str) -> Column:
    """A quantity with two decimals as a whole number."""
    return ((F.col(qty) if isinstance(qty, str) else qty) * 100).cast("bigint")


def running_ranges(rows: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """Add ``start`` and ``end`` of each row on its key's line; the first order column is a time.

    A row takes up its ``units``; the first row of a key starts at 0.
    """
    rows = rows.withColumn("_day", F.to_date(order[0])).repartition(key, "_day")
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    # The sums read all columns, as the rows' window does: so Spark makes and shuffles the rows once for both.
    days = rows.groupBy(key, "_day").agg(F.sum("units").alias("_sum"), F.max(F.xxhash64(*rows.columns)).alias("_all"))
    days = days.where("_all IS NOT NULL").select(
        key, "_day", F.coalesce(F.sum("_sum").over(earlier_days), F.lit(0)).alias("_before"))
    in_day = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_upto", F.sum("units").over(in_day)).join(days, [key, "_day"])
            .withColumn("end", F.col("_before") + F.col("_upto"))
            .withColumn("start", F.col("end") - F.col("units")).drop("_day", "_before", "_upto"))


def overlaps(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``key, left, right, units``: every overlap of a left with a right range of the same key.

    Ranges of one side don't overlap each other. ``left`` and ``right`` hold the rows' other columns.
    Each range is cut at the edges of the sections it lies in, so a section holds all that covers
    it. Sorted by start, each row then meets only the latest range of the other side.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        others = F.struct(*[c for c in rows.columns if c not in (key, "start", "end")])
        return rows.where("end > start").select(key, "start", "end", others.alias(name))

    both = side(left, "left").unionByName(side(right, "right"), allowMissingColumns=True)
    long_lines = both.groupBy(key).agg(F.count("*").alias("n"), F.max("end").alias("length")).where(
        f"n > {ROWS_PER_SECTION}").select(key, F.expr(f"length DIV (n DIV {ROWS_PER_SECTION}) + 1").alias("_width"))
    both = both.join(long_lines, key, "left").withColumn("_width", F.coalesce("_width", F.lit((1 << 63) - 1)))
    both = both.withColumn("_section", F.explode(F.expr("sequence(start DIV _width, (end - 1) DIV _width)")))
    edge = F.col("_section") * F.col("_width")
    both = both.withColumns({"start": F.greatest("start", edge), "end": F.least("end", edge + F.col("_width"))})
    line = Window.partitionBy(key, "_section").orderBy("start")
    upto = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name in ("left", "right"):
        latest = F.last(F.when(F.col(name).isNotNull(), F.struct("end", name)), ignorenulls=True).over(upto)
        both = both.withColumn(f"_{name}", latest)
    both = both.withColumn("_next", F.lead("start").over(line))
    stop = F.least("_left.end", "_right.end", "_next")
    return both.where("_left IS NOT NULL AND _right IS NOT NULL").select(
        key, F.col("_left.left").alias("left"), F.col("_right.right").alias("right"),
        (stop - F.col("start")).alias("units")).where("units > 0")
