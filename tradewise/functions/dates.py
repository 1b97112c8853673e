"""Date parameters, date windows and age buckets.

Invoice timestamps are zone-free, so every bound is a timestamp_ntz literal;
plain comparisons on the raw column let the Parquet reader skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType



def parse_day(value) -> dt.date | None:
    """A date parameter: None or '' means not given; text must be a date and nothing else."""
    if value is None or (isinstance(value, str) and value.strip() == ""):
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def parse_ts(value) -> dt.datetime | None:
    if value is None or (isinstance(value, str) and value.strip() == ""):
        return None
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal (folded to a constant at planning time)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast(TimestampNTZType())


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def report_window(ts: Column | str, start, end) -> Column:
    """``start <= ts <= end + 1 day``: the midnight after ``end`` is included.

    A missing bound leaves that side open.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    lo, hi = parse_day(start), parse_day(end)
    cond = F.lit(True) if lo is None else ts >= ts_lit(lo)
    if hi is not None:
        cond = cond & (ts <= ts_lit(hi + dt.timedelta(days=1)))
    return cond


def started_window(ts: Column | str, start, end) -> Column:
    """As :func:`report_window`, but without a start there is no window at all."""
    return F.lit(True) if parse_day(start) is None else report_window(ts, start, end)


def required_window(ts: Column | str, start, end) -> Column:
    """As :func:`report_window`, but both bounds must be given."""
    if parse_day(start) is None or parse_day(end) is None:
        raise ValueError("start and end are required")
    return report_window(ts, start, end)


def midnight_window(ts: Column | str, start, end) -> Column:
    """``start <= ts <= end`` with both bounds at midnight; a missing bound is open."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    lo, hi = parse_day(start), parse_day(end)
    if lo is not None:
        cond = cond & (ts >= ts_lit(lo))
    if hi is not None:
        cond = cond & (ts <= ts_lit(hi))
    return cond


def half_open(ts: Column | str, start, end) -> Column:
    """``start <= ts < end`` for timestamp bounds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ts_lit(parse_ts(start))) & (ts < ts_lit(parse_ts(end)))


def on_day(ts: Column | str, day) -> Column:
    """The same calendar day as ``day`` (a half-open one-day range)."""
    d = parse_day(day)
    if d is None:
        raise ValueError("a day is required")
    return half_open(ts, d, d + dt.timedelta(days=1))


def on_or_before(ts: Column | str, day) -> Column:
    """Dated on ``day`` or earlier."""
    d = parse_day(day)
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts < ts_lit(d + dt.timedelta(days=1))


def in_year(ts: Column | str, year: int) -> Column:
    return half_open(ts, dt.date(int(year), 1, 1), dt.date(int(year) + 1, 1, 1))


def days_until(ts: Column | str, as_of) -> Column:
    """Whole days from the timestamp's date to ``as_of`` (midnights crossed)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.datediff(date_lit(parse_day(as_of)), F.to_date(ts)).cast("int")


# Age buckets of stock and open invoices: inclusive upper bound in days, label.
AGE_BUCKETS = (
    (60, "0-60 days"),
    (120, "61-120 days"),
    (180, "121-180 days"),
    (365, "181-365 days"),
    (730, "1-2 years"),
    (1095, "2-3 years"),
)
OLDEST_BUCKET = "3+ years"


def age_bucket(days: Column | str) -> Column:
    """Label for an age in days; negative ages fall in the first bucket, NULL in the last."""
    days = F.col(days) if isinstance(days, str) else days
    label = F.lit(OLDEST_BUCKET)
    for bound, name in reversed(AGE_BUCKETS):
        label = F.when(days <= F.lit(bound), F.lit(name)).otherwise(label)
    return label


def growth_pct(current: Column, previous: Column) -> Column:
    """Percent change, and exactly 100 when the previous value is 0."""
    return F.when(previous == 0, F.lit(100.0)).otherwise(
        (current - previous).cast("double") * 100.0 / previous.cast("double"))
