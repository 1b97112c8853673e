"""Compare a Spark result with DuckDB rows as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("invoices", "invoice_lines", "parties", "products", "segments", "currencies",
          "transaction_types", "warehouses", "stock", "stock_ledger", "stock_snapshots")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, approx: bool = False):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if not approx else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows, columns):
    return Counter(tuple(_norm(r[i]) for i in range(len(columns))) for r in rows)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want_rows = res.fetchall()
    if list(spark_df.columns) != cols:
        return f"columns differ: {spark_df.columns} vs {cols}"
    got, want = normalise(got_rows, cols), normalise(want_rows, cols)
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows\n"
            f"  only in spark: {extra}\n  only in sql: {missing}")
