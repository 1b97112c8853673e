"""Extract the ten source tables from an ERP's relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tradewise.schema import TABLE_SCHEMAS
from tradewise.sources.files import check_schema


@dataclass(frozen=True)
class SourceNames:
    """What an ERP calls our tables and columns; names left out are the same there.

    ``split_by`` names, per large table, the numeric source column whose ranges
    are read in parallel. Choose one spread evenly over the rows, such as the
    row's own id: a party or product may hold a large share of them.
    """

    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    split_by: Mapping[str, str] = field(default_factory=dict)


def source_query(name: str, source: SourceNames) -> str:
    """A SELECT giving our column names for one source table, and ``split_key`` if it is split."""
    renames = source.columns.get(name, {})
    cols = [f"{renames[c]} AS {c}" if c in renames else c for c in TABLE_SCHEMAS[name].fieldNames()]
    if name in source.split_by:
        cols.append(f"{source.split_by[name]} AS split_key")
    return f"(SELECT {', '.join(cols)} FROM {source.tables.get(name, name)}) src"


def read_source_table(spark: SparkSession, url: str, name: str, properties: dict, source: SourceNames,
                      partitions: int = 64) -> DataFrame:
    """Read one table; one with a ``split_by`` column in ``partitions`` parallel ranges.

    The bounds come from one MIN/MAX query, so each range read is an index
    range scan on the database side.
    """
    query = source_query(name, source)
    ranges = {}
    if name in source.split_by and partitions > 1:
        bounds = spark.read.jdbc(url, f"(SELECT MIN(split_key) lo, MAX(split_key) hi FROM {query}) b",
                                 properties=properties).first()
        if bounds[0] is not None:
            ranges = dict(column="split_key", lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                          numPartitions=partitions)
    df = spark.read.jdbc(url, query, properties=properties, **ranges)
    return check_schema(df.select([df[f.name].cast(f.dataType).alias(f.name)
                                   for f in TABLE_SCHEMAS[name].fields]), name)


def extract_from_erp(spark: SparkSession, url: str, target: str, properties: dict, source: SourceNames,
                     partitions: int = 64, tables: list[str] | None = None) -> dict[str, int]:
    """Copy the source tables into ``<target>/<table>.parquet``; return rows per table."""
    counts = {}
    for name in tables or list(TABLE_SCHEMAS):
        df = read_source_table(spark, url, name, properties, source, partitions)
        path = f"{target.rstrip('/')}/{name}.parquet"
        df.write.mode("overwrite").parquet(path)
        counts[name] = spark.read.parquet(path).count()
    return counts
