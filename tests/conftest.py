import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from tradewise.schema import TABLE_SCHEMAS, TradeTables
from tradewise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tradewise-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tradewise-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def D(x):
    return None if x is None else Decimal(str(x))


def T(s):
    return dt.datetime.fromisoformat(s)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def hand_tables(spark) -> TradeTables:
    """A small worked example, made up for the tests: three parties, three products,
    sales invoices with credit notes (one line credited twice), purchases with tied
    timestamps."""
    inv = [
        (101, "SI-101", T("2024-01-10 09:00"), 1, 1, 1, 300, 30, 330, 100, True),
        (102, "SI-102", T("2024-02-01 00:00"), 2, 1, 2, 500, 50, 550, None, True),
        (103, "SI-103", T("2024-03-31 10:00"), 1, 1, 1, 100, 10, 110, 0, False),
        (201, "CN-201", T("2024-01-15 00:00"), 1, 1, 1, 40, 4, 44, 0, True),
        (202, "CN-202", T("2024-02-05 00:00"), 2, 1, 2, 100, 10, 110, 0, True),
        (203, "CN-203", T("2024-02-06 00:00"), 2, 1, 2, 100, 10, 110, 0, True),
        (301, "PI-301", T("2023-12-01 00:00"), 3, 1, 3, 100, 0, 100, 100, True),
        (302, "PI-302", T("2024-01-31 00:00"), 3, 1, 3, 330, 0, 330, None, True),
    ]
    invoices = [(i, c, d, v, cur, tt, D(a), D(b), D(n), D(p), act, d)
                for i, c, d, v, cur, tt, a, b, n, p, act in inv]
    ln = [(1, 101, 10, 1, 2, 200, None), (2, 101, 20, 2, 1, 100, None), (3, 102, 20, 2, 5, 500, None),
          (4, 103, 10, 1, 1, 100, None), (5, 201, 20, 2, 1, 40, 2), (6, 202, 20, 2, 1, 100, 3),
          (7, 203, 20, 2, 1, 100, 3), (8, 301, 10, 1, 10, 100, None), (9, 302, 10, 1, 5, 60, None),
          (10, 302, 30, 1, 10, 130, None), (11, 302, 30, 1, 10, 140, None)]
    lines = [(i, inv_id, p, s, D(q), D(round(a / q, 2)), D(a), D(a), cr) for i, inv_id, p, s, q, a, cr in ln]
    lines.append(lines[2])  # an exact repeat of a line row, as extracts contain
    tables = dict(
        invoices=invoices,
        invoice_lines=lines,
        parties=[(1, "Alpha", "Sale", True), (2, "Beta", "Sale", True), (3, "Gamma", "Purchase", True)],
        products=[(10, "P-10", "Air Filter", "Compressor", D(5), True, True, T("2024-01-01 00:00")),
                  (20, "P-20", "Breaker", "Electrical", D(7), True, True, T("2024-01-01 00:00")),
                  (30, "P-30", "Valve", "Compressor", None, True, True, T("2024-01-01 00:00"))],
        segments=[(1, "AT-KHI"), (2, "ABB-LHR")],
        currencies=[(1, "PKR")],
        transaction_types=[(1, "Sales AT-KHI"), (2, "Sales ELECTRICAL ABB-LHR"), (3, "Purchase")],
        warehouses=[(1, "KHI", "KHI store"), (2, "LHR", "LHR store")],
        stock=[(10, 1, D(10), D(5), D(5)), (10, 2, D(5), D(2), D(3)), (20, 1, D(0), D(6), D(-6)),
               (30, 1, D(20), D(15), D(5))],
        stock_ledger=[(3, 10, 1, "IN", D(10), D(100)), (3, 10, 1, "IN", D(5), D(60))],
    )
    return TradeTables(**{k: frame(spark, k, v) for k, v in tables.items()})


@pytest.fixture(scope="session")
def hand(spark):
    return hand_tables(spark)
