"""Run any report by name with keyword parameters (the reports' stored-procedure face)."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame

from tradewise.functions.dates import parse_day
from tradewise.plans import audits, costs, dashboards, parties, planning, products, receivables, sales, stock
from tradewise.schema import TradeTables

_MODULES = (receivables, sales, products, parties, stock, costs, planning, audits, dashboards)

REPORTS = {
    name: fn
    for module in _MODULES
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:1] == ["t"]
    and name not in ("net_line_rows", "distinct_lines_per_invoice", "invoice_credit_totals",
                     "write_daily_kpi_history", "product_lines", "purchased_units", "stock_valuation_by_warehouse")
}

_DATE_PARAMS = {"start", "end", "as_of"}
_INT_PARAMS = {"year", "current_year", "previous_year", "vendor_id", "product_id", "k", "page", "page_size"}


class ReportError(ValueError):
    """An unknown report, an unknown parameter or a value of the wrong kind."""


def describe(name: str) -> dict:
    """Parameter names and defaults of one report."""
    fn = _lookup(name)
    return {p.name: p.default for p in list(inspect.signature(fn).parameters.values())[1:]}


def _lookup(name: str):
    if name not in REPORTS:
        raise ReportError(f"unknown report {name!r}; known: {', '.join(sorted(REPORTS))}")
    return REPORTS[name]


def validate(name: str, params: dict) -> dict:
    """Check names and values against the report's signature; return cleaned values."""
    allowed = describe(name)
    clean = {}
    for key, value in params.items():
        if key not in allowed:
            raise ReportError(f"{name} has no parameter {key!r}; it takes {', '.join(allowed)}")
        if key in _DATE_PARAMS and value not in (None, ""):
            try:
                parse_day(value)
            except ValueError as exc:
                raise ReportError(f"{key}={value!r} is not a date") from exc
        if key in _INT_PARAMS and value is not None:
            try:
                value = int(value)
            except (TypeError, ValueError) as exc:
                raise ReportError(f"{key}={value!r} is not a whole number") from exc
        if isinstance(allowed[key], bool) and not isinstance(value, bool):
            if str(value).lower() not in ("true", "false"):
                raise ReportError(f"{key}={value!r} is neither true nor false")
            value = str(value).lower() == "true"
        clean[key] = value
    return clean


def register_report_view(tables: TradeTables, name: str, view: str | None = None, **params) -> str:
    """Register a report's rows as a temporary view, so SQL users can query it by name."""
    view = view or name
    run_named_report(tables, name, **params).createOrReplaceTempView(view)
    return view


def run_named_report(tables: TradeTables, name: str, output: str | None = None,
                     fmt: str = "parquet", **params) -> DataFrame:
    """Run ``name`` with ``params``; with ``output``, write the rows there and return them read back."""
    fn = _lookup(name)
    df = fn(tables, **validate(name, params))
    if output is None:
        return df
    df.write.mode("overwrite").format(fmt).save(output)
    return tables.spark.read.format(fmt).load(output)
