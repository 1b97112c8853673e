"""Paged report output and result typing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PAGE_SIZE = 10


def paginate(df: DataFrame, order: list[tuple[str, bool]], page: int | None = None,
             page_size: int | None = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of a report ordered by ``order``, ties broken by every other column.

    ``order`` lists ``(column, ascending)``; NULL sorts lowest. ``page``
    counts from 1. With ``page=None`` or ``page_size=None`` the whole report is
    returned, unordered, which is how exports should read it: a deep page sorts
    the whole result for a few rows.
    """
    if page is None or page_size is None:
        return df
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size count from 1")
    named = [name for name, _ in order]
    keys = [F.col(n).asc_nulls_first() if asc else F.col(n).desc_nulls_last() for n, asc in order]
    keys += [F.col(c).asc_nulls_first() for c in df.columns if c not in named]
    return df.orderBy(*keys).offset((page - 1) * page_size).limit(page_size)


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast to ``"name type, name type, ..."`` in that order."""
    cols = []
    for part in _split_ddl(schema):
        name, dtype = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(dtype.strip()).alias(name))
    return df.select(*cols)


def _split_ddl(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur)
    return parts
