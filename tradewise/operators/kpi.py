"""Dashboard counters: distinct entities by product category, by city and in total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewise.functions.taxonomy import DEFAULT_TAXONOMY, Taxonomy, category_prefix, city_suffix

COUNTER_NAMES = ("compressor", "electrical", "rice", "khi", "lhr", "isl")


def kpi_counters(df: DataFrame, entity: str, desc: str, category: str = "", city: str = "",
                 by: list[str] | None = None, noun: str = "invoices",
                 total_name: str | None = None, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Seven distinct counts of ``entity`` over rows carrying a segment text ``desc``.

    Only when both a category and a city are given are rows restricted to
    them. The selected category's counter counts entities with a row in that
    category (and city, when given); the selected city's counter counts
    entities with a row ending in that city; unselected counters are 0.

    Counted in two steps, first one row per entity with its flags, then the
    flags summed, instead of several distinct aggregates over the same rows.
    """
    by = list(by or [])
    category, city = category or "", city or ""
    if category and city:
        df = df.filter(category_prefix(desc, category, tax) & city_suffix(desc, city))
    cat_flag = F.lit(False)
    if category:
        cat_flag = category_prefix(desc, category, tax)
        if city:
            cat_flag = cat_flag & city_suffix(desc, city)
    city_flag = city_suffix(desc, city) if city else F.lit(False)
    per_entity = (df.filter(F.col(entity).isNotNull())
                    .groupBy(*by, entity)
                    .agg(F.max(cat_flag.cast("int")).alias("_cat"),
                         F.max(city_flag.cast("int")).alias("_city")))
    totals = per_entity.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_total"),
        F.coalesce(F.sum("_cat"), F.lit(0)).cast("bigint").alias("_cat"),
        F.coalesce(F.sum("_city"), F.lit(0)).cast("bigint").alias("_city"))
    zero = F.lit(0).cast("bigint")
    cols = []
    for name in ("Compressor", "Electrical", "Rice"):
        cols.append((F.col("_cat") if category == name else zero).alias(f"{name.lower()}_{noun}"))
    for name in tax.cities:
        cols.append((F.col("_city") if city == name else zero).alias(f"{name.lower()}_{noun}"))
    cols.append(F.col("_total").cast("bigint").alias(total_name or f"total_{noun}"))
    return totals.select(*cols, *by)
