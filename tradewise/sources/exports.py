"""Sinks: JSON lines export and stored report snapshots."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType, TimestampNTZType


def json_ready(df: DataFrame) -> DataFrame:
    """Decimals as plain text with their scale, dates and timestamps in ISO 8601."""
    cols = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, DecimalType):
            col = col.cast("string")
        elif isinstance(field.dataType, DateType):
            col = F.date_format(col, "yyyy-MM-dd")
        elif isinstance(field.dataType, TimestampNTZType):
            col = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
        cols.append(col.alias(field.name))
    return df.select(*cols)


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines; NULL fields are written as null, not left out."""
    json_ready(df).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_exported_json(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read an export back with the text schema :func:`json_ready` gives ``like``."""
    schema = json_ready(like).schema
    typed = StructType([StructField(f.name, f.dataType if not isinstance(f.dataType, StringType)
                                    else StringType(), True) for f in schema.fields])
    return spark.read.schema(typed).json(path)


def params_text(params: dict) -> str:
    """Every parameter name and value, sorted, as JSON text: the snapshot key."""
    def plain(v):
        return v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else v
    return json.dumps({k: plain(v) for k, v in sorted(params.items())}, sort_keys=True, default=str)


def snapshot(spark: SparkSession, store: str, report_name: str, params: dict, compute,
             max_age: dt.timedelta = dt.timedelta(minutes=30), now: dt.datetime | None = None) -> DataFrame:
    """Serve a report from a stored snapshot keyed by its name and all its parameters.

    A snapshot younger than ``max_age`` is read back; otherwise ``compute()``
    runs, its rows are stored under a new folder with the time they were
    computed, and that folder becomes the snapshot. Rows carry report_name,
    params and computed_at.
    """
    import hashlib
    import uuid

    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    key = params_text(params)
    digest = hashlib.sha256(f"{report_name}\n{key}".encode()).hexdigest()[:24]
    folder = f"{store.rstrip('/')}/{report_name}/{digest}"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        versions = sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                          if s.getPath().getName().startswith("at="))
        complete = [v for v in versions
                    if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{v}/_SUCCESS"))]
        if complete:
            latest = complete[-1]
            taken = dt.datetime.strptime(latest[3:].split("-")[0], "%Y%m%dT%H%M%S%f")
            if now - taken < max_age:
                return spark.read.parquet(f"{folder}/{latest}")
    rows = compute()
    stamped = rows.select(F.lit(report_name).alias("report_name"), F.lit(key).alias("params"),
                          F.lit(now.isoformat(sep=" ")).cast(TimestampNTZType()).alias("computed_at"),
                          *rows.columns)
    path = f"{folder}/at={now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:6]}"
    stamped.write.parquet(path)
    return spark.read.parquet(path)
