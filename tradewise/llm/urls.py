"""Judge web captures by dated URL lists, as the lists stood when a page was fetched.

A list changes over time: an entry (a domain or a path below one) is added and
dropped on certain dates. Changes become validity intervals, and each capture is
joined to those intervals that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity(changes: DataFrame) -> DataFrame:
    """Intervals ``entry, category, valid_from, valid_to`` from ``entry, category, changed_at, listed``.

    An entry is valid from a change that lists it (included) to the next change
    (excluded; NULL while there is none). Of changes at one instant, dropping
    wins. Changes without entry, time or state are ignored.
    """
    changes = (changes.where("entry IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL")
               .groupBy(F.lower(F.rtrim("entry", F.lit("/"))).alias("entry"), "category", "changed_at")
               .agg(F.min("listed").alias("listed")))
    following = Window.partitionBy("entry", "category").orderBy("changed_at")
    return (changes.select("entry", "category", F.col("changed_at").alias("valid_from"),
                           F.lead("changed_at").over(following).alias("valid_to"), "listed")
            .where("listed").drop("listed"))


def entry_keys(url: F.Column) -> F.Column:
    """All entries that would cover a URL: its host, the domains above it, and the paths leading to it."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#\s]+)", 1))
    path = F.rtrim(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#\s]*)", 1)), F.lit("/"))
    labels, steps = F.split(host, r"\."), F.split(path, "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)),
                        lambda i: F.concat(host, F.array_join(F.slice(steps, F.lit(1), i), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """The listing that covers each row of ``page_id, url, fetched_at`` at its fetch time.

    Of several entries the longest counts, then the first category by name;
    ``categories`` has all of them. Captures that nothing covers, or without
    URL or fetch time, are kept with ``listed`` false and NULL details. Repeated
    rows are each judged; other columns are ignored.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    visits = captures.where("url IS NOT NULL AND fetched_at IS NOT NULL").select("url", "fetched_at").distinct()
    visits = visits.select("url", "fetched_at", F.explode(entry_keys(F.col("url"))).alias("entry"))
    active = visits.join(validity(changes), "entry").where(
        "fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
    rank = F.struct(-F.length("entry"), F.col("category"))
    judged = active.groupBy("url", "fetched_at").agg(
        F.min_by(F.struct("entry", "category", "valid_from"), rank).alias("first"),
        F.array_sort(F.collect_set("category")).alias("categories"))
    return captures.join(judged, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("first").isNotNull().alias("listed"), "first.entry", "first.category",
        F.col("first.valid_from").alias("listed_since"), "categories")
