"""FIFO layers against a brute-force walk over small, tie-heavy random purchases."""

import datetime as dt
import random
from decimal import Decimal

from tests.conftest import frame
from tradewise.operators.fifo import retained_layers
from tradewise.schema import TradeTables


def brute_force(purchases, balance):
    """Per product, the layers kept by walking purchases newest first, ties sharing totals."""
    kept = {}
    for pid, layers in purchases.items():
        bal = balance.get(pid)
        if bal is None:
            continue
        ordered = sorted(layers, key=lambda x: (-x[1].timestamp(), -x[0]))
        for rank, (lid, ts, qty, amt) in enumerate(ordered, start=1):
            rq = sum(q for _, t, q, _ in layers if t >= ts)
            amts = [a for _, t, _, a in layers if t >= ts and a is not None]
            ra = sum(amts) if amts else None
            if (rq - qty < bal or rq <= bal) and (bal > 1 or rank == 1):
                kept[lid] = (rq, ra, rank)
    return kept


def test_fifo_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    invoices, lines, purchases = [], [], {}
    line_id = 1
    for inv in range(1, 120):
        ts = base + dt.timedelta(days=rnd.randint(0, 20), hours=rnd.choice([0, 0, 9]))
        invoices.append((inv, f"PI-{inv}", ts, 1, 1, 1, Decimal(1), Decimal(0), Decimal(1), None, True, ts))
        for _ in range(rnd.randint(1, 3)):
            pid = rnd.randint(1, 4)
            qty = Decimal(rnd.randint(1, 9))
            amt = None if rnd.random() < 0.1 else Decimal(rnd.randint(1, 500))
            lines.append((line_id, inv, pid, 1, qty, Decimal(1), amt, amt, None))
            purchases.setdefault(pid, []).append((line_id, ts, qty, amt))
            line_id += 1
    stock = [(1, 1, Decimal(30), Decimal(0), Decimal(30)), (2, 1, Decimal(1), Decimal(0), Decimal(1)),
             (3, 1, Decimal(9), Decimal(0), Decimal(9)), (3, 2, Decimal(4), Decimal(0), Decimal(4)),
             (4, 1, Decimal(0), Decimal(5), Decimal(-5))]
    balance = {1: Decimal(30), 2: Decimal(1), 3: Decimal(13)}
    t = TradeTables(
        invoices=frame(spark, "invoices", invoices), invoice_lines=frame(spark, "invoice_lines", lines),
        parties=frame(spark, "parties", []), products=frame(spark, "products", [
            (p, f"P{p}", f"Product {p}", "x", None, True, True, base) for p in range(1, 5)]),
        segments=frame(spark, "segments", [(1, "AT-KHI")]), currencies=frame(spark, "currencies", [(1, "PKR")]),
        transaction_types=frame(spark, "transaction_types", []), warehouses=frame(spark, "warehouses", []),
        stock=frame(spark, "stock", stock), stock_ledger=frame(spark, "stock_ledger", []))
    got = {r.invoice_detail_id: (r.running_qty, r.running_amount, r.row_num)
           for r in retained_layers(t).collect()}
    assert got == brute_force(purchases, balance)
