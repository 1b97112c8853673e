"""File sources: one dataset per table, checked against the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.schema import STOCK_SNAPSHOTS, TABLE_SCHEMAS

SCHEMAS = {**TABLE_SCHEMAS, "stock_snapshots": STOCK_SNAPSHOTS}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail on a missing or mistyped column; return the declared columns in order.

    Only file metadata is read, so the check costs no scan.
    """
    declared = SCHEMAS[name]
    found = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        have = found.get(field.name)
        if have is None:
            problems.append(f"{name}.{field.name} is missing")
        elif have.dataType != field.dataType:
            problems.append(f"{name}.{field.name} is {have.dataType.simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select([F.col(found[f.name].name).alias(f.name) for f in declared.fields])


def table_path(path: str, name: str, fmt: str = "parquet") -> str:
    return f"{path.rstrip('/')}/{name}.{fmt}"


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(folder).getLength()


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table of the extract folder ``path`` and check its schema."""
    return check_schema(spark.read.format(fmt).load(table_path(path, name, fmt)), name)
