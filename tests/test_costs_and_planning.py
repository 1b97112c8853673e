"""Cost, planning and duplicate-name reports on small tables made up for these tests."""

import datetime as dt
import random
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal
from itertools import combinations

import pytest

from tests.conftest import D, T, frame
from tradewise.operators import ranges
from tradewise.plans import costs, duplicates, nightly, planning
from tradewise.schema import STOCK_SNAPSHOTS

DAY = dt.timedelta(days=1)


def documents(spark, hand, docs):
    """Tables with these documents alone: (code, date, currency, active, [(product, qty, amount, credited line)])."""
    headers, lines = [], []
    for number, (code, date, currency, active, items) in enumerate(docs, 1):
        headers.append((number, code, T(date) if isinstance(date, str) else date, number % 3, currency, 1, D(0), D(0),
                        D(0), None, active, T("2024-12-31 00:00")))
        for product, qty, amount, credited in items:
            rate = D(round(Decimal(str(amount or 0)) / Decimal(str(qty)), 2)) if qty else D(0)
            lines.append((len(lines) + 1, number, product, 1, D(qty), rate, D(amount), D(amount), credited))
    # The last line is repeated, as extracts do.
    return replace(hand, invoices=frame(spark, "invoices", headers),
                   invoice_lines=frame(spark, "invoice_lines", lines + lines[-1:]),
                   currencies=frame(spark, "currencies", [(1, "PKR"), (2, "USD")]))


def test_margins_cost_units_in_order(spark, hand):
    t = documents(spark, hand, [
        ("SI-1", "2024-01-05 10:00", 1, True, [(7, 4, 80, None), (7, "0.5", 10, None)]),
        ("pi-2", "2024-01-01 00:00", 1, False, [(7, 3, 30, None)]),
        ("PI-3", "2024-06-01 00:00", 2, True, [(7, 2, 40, None), (8, 5, 50, None)]),
        ("CN-4", "2024-03-01 00:00", 1, False, [(7, 1, 20, 1)]),
        ("SI-5", "2024-02-01 00:00", 2, True, [(7, 3, 90, None), (9, 1, None, None)]),
        ("SI-6", "2024-02-01 00:00", 3, True, [(7, 3, 90, None)]),
        ("SI-7", "2024-02-01 00:00", 1, False, [(7, 3, 90, None)])])
    got = {(r.product_id, str(r.sales_month), r.currency): tuple(r)[3:] for r in costs.gross_margin_by_product(t).collect()}
    # January sells 3.5 units: three bought for 10 PKR each, half a unit for 20 USD. February sells 3, of which 1.5 were bought.
    assert got == {
        (7, "2024-01-01", "PKR"): (D("3.50"), D("70.00"), 30.0, D("0.00")),
        (7, "2024-01-01", "USD"): (D("0.00"), D("0.00"), 10.0, D("0.00")),
        (7, "2024-02-01", "USD"): (D("3.00"), D("90.00"), 30.0, D("1.50")),
        (9, "2024-02-01", "USD"): (D("1.00"), D("0.00"), 0.0, D("1.00"))}


@pytest.mark.parametrize("rows_per_section", [3, 1000])
def test_matched_units_equal_a_loop_over_units(spark, monkeypatch, rows_per_section):
    monkeypatch.setattr(ranges, "ROWS_PER_SECTION", rows_per_section)
    pick = random.Random(rows_per_section)
    series = []
    for side in range(2):
        series.append([(pick.randint(1, 2), T("2024-01-01 00:00") + DAY * pick.randint(0, 9), 100 * side + i,
                        pick.choice([0, 1, 2, 5, 30])) for i in range(40)])
    units = []
    for rows in series:
        line = defaultdict(list)
        for key, when, name, count in sorted(rows, key=lambda r: r[:3]):
            line[key] += [name] * count
        units.append(line)
    want = defaultdict(int)
    for key in (1, 2):
        for a, b in zip(units[0][key], units[1][key]):
            want[key, a, b] += 1
    sides = [ranges.running_ranges(spark.createDataFrame(rows, "key long, at timestamp_ntz, name long, units long"),
                                   "key", ("at", "name")) for rows in series]
    got = defaultdict(int)
    for r in ranges.overlaps(*sides, "key").collect():
        got[r.key, r.left.name, r.right.name] += r.units
    assert got == want


def test_stock_is_valued_at_its_latest_purchases(spark, hand):
    t = documents(spark, hand, [
        ("PI-1", "2024-01-10 00:00", 1, True, [(7, 10, 100, None)]),
        ("PI-2", "2024-01-31 18:00", 2, False, [(7, 4, 80, None), (7, 2, None, None)]),
        ("PI-3", "2024-02-01 00:00", 1, True, [(7, 5, 500, None)])])
    day = dt.date(2024, 1, 31)
    snapshots = spark.createDataFrame(
        [(day, 7, 1, D(6)), (day, 7, 2, D(3)), (day, 7, 3, D(-1)), (day, 7, 4, None), (day, 8, 2, D(2)),
         (dt.date(2023, 12, 31), 7, 1, D(1)), (dt.date(2024, 2, 29), 7, 1, D(5))], STOCK_SNAPSHOTS)
    got = {(str(r.snapshot_date), r.warehouse_id, r.currency): (round(r.quantity, 9), round(r.stock_value, 9))
           for r in costs.stock_valuation_by_warehouse(t, snapshots).collect()}
    # Nine units on 31 January: two free ones, four at 20 USD, three at 10 PKR; a third of them in warehouse 2.
    assert got == {("2024-01-31", 1, "USD"): (4, round(160 / 3, 9)), ("2024-01-31", 1, "PKR"): (2, 20),
                   ("2024-01-31", 2, "USD"): (2, round(80 / 3, 9)), ("2024-01-31", 2, "PKR"): (1, 10),
                   ("2024-01-31", 2, None): (2, 0), ("2023-12-31", 1, None): (1, 0), ("2024-02-29", 1, "PKR"): (5, 500)}


def test_latest_purchase_before_each_sale(spark, hand):
    pick = random.Random(6)
    docs = [(f"{pick.choice(['SI', 'PI'])}-{i}", T("2024-01-01 00:00") + dt.timedelta(hours=12 * pick.randint(0, 20)),
             pick.randint(1, 2), True, [(pick.randint(1, 3), 1, pick.randint(1, 90), None) for _ in range(2)])
            for i in range(60)]
    t = documents(spark, hand, docs)
    lines = [(2 * i + k + 1, doc, item) for i, doc in enumerate(docs) for k, item in enumerate(doc[4])]
    want = {}
    for number, doc, item in lines:
        if doc[0].startswith("SI"):
            earlier = [(d[1], n, D(x[2])) for n, d, x in lines
                       if d[0].startswith("PI") and d[2] == doc[2] and x[0] == item[0] and d[1] <= doc[1]]
            when, purchase, rate = max(earlier, default=(None, None, None))
            want[number] = (purchase, when, rate, None if rate is None else D(item[2]) < rate)
    assert {r.invoice_detail_id: tuple(r)[4:] for r in costs.purchase_cost_at_sale(t).collect()} == want


def test_pairs_of_products_match_a_double_loop(spark, hand, monkeypatch):
    monkeypatch.setattr(planning, "PRODUCTS_PER_TASK", 5)
    pick = random.Random(8)
    baskets = [pick.choices(range(1, 12), k=pick.choice([1, 2, 3, 40])) for _ in range(25)] + [[50, 51]]
    t = documents(spark, hand, [(f"SI-{i}", "2024-01-01 00:00", 1, True, [(p, 1, 1, None) for p in basket])
                                for i, basket in enumerate(baskets)])
    single, double = defaultdict(int), defaultdict(int)
    for basket in baskets:
        for product in set(basket):
            single[product] += 1
        for pair in combinations(sorted(set(basket)), 2):
            double[pair] += 1
    want = {(a, b, n, single[a], single[b], round(n * len(baskets) / single[a] / single[b], 9))
            for (a, b), n in double.items() if n > 1}
    assert {(*tuple(r)[:5], round(r.lift, 9)) for r in planning.products_bought_together(t).collect()} == want


def test_retention_follows_each_cohort(spark, hand):
    t = documents(spark, hand, [  # customers are the document's number modulo 3
        ("SI-1", "2023-12-31 23:00", 1, True, []), ("SI-2", "2023-12-01 00:00", 1, True, []),
        ("SI-3", "2024-02-01 00:00", 1, True, []), ("SI-4", "2024-02-10 00:00", 1, True, []),
        ("SI-5", "2024-02-10 00:00", 1, False, []), ("SI-6", "2024-02-11 00:00", 1, True, [(1, 1, 1, None)])])
    got = {(str(r.cohort_month), r.months_later): tuple(r)[2:] for r in planning.customer_retention(t).collect()}
    assert got == {("2023-12-01", 0): (2, 2, 1.0), ("2023-12-01", 2): (1, 2, 0.5), ("2024-02-01", 0): (1, 1, 1.0)}


def test_later_documents_leave_the_forecast_as_it_is(spark, hand):
    past = [(f"SI-{m}", f"2024-{m:02}-15 00:00", 1, True, [(7, 10 * m, 1, None), (8, 3, 1, None)]) for m in range(1, 10)]
    later = [("SI-20", "2024-10-01 00:00", 1, True, [(7, 500, 1, None), (9, 1, 1, None)])]
    first, second = ({(r.product_id, str(r.sales_month)): (r.sold_qty, r.forecast_qty)
                      for r in planning.demand_forecast(documents(spark, hand, docs)).collect()}
                     for docs in (past, past + later))
    assert {k: v[1] for k, v in first.items()} == {k: v[1] for k, v in second.items()}
    assert sorted(first) == [(p, f"2024-{m}-01") for p in (7, 8) for m in (10, 11, 12)]
    assert second[7, "2024-10-01"][0] == 500 and first[7, "2024-10-01"][0] == 0


def test_forecasts_beat_repeating_the_last_month(spark, data_dir):
    from tradewise.jobs import demand_forecast
    from tradewise.schema import TradeTables

    rows = demand_forecast(spark, f"{data_dir}/sf0.01").collect()
    last = {r.product_id: float(r.sold_qty) for r in planning.demand_forecast(
        TradeTables.load(spark, f"{data_dir}/sf0.01"), "2024-08-31").collect() if str(r.sales_month) == "2024-09-01"}
    plain = sum(abs(last.get(r.product_id, 0) - float(r.sold_qty)) for r in rows)
    assert sum(abs(r.forecast_qty - float(r.sold_qty)) for r in rows) < plain
    assert 0.5 < sum(r.forecast_qty for r in rows) / sum(float(r.sold_qty) for r in rows) < 1.5


def test_misspelt_names_are_found(spark, hand):
    names = ["Karachi Traders", " karachi-traders ", "Karachi Trader", "Karachi Tradres", "Karachi Traderz",
             "Karachi Tredars", "Lahore", "Lahor3", "ahoreL", "", "...", None, "Élan Ltd", "Elan Ltd", "x", "y", "xy"]
    t = replace(hand, parties=frame(spark, "parties", [(i, n, "Sale", True) for i, n in enumerate(names)]))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in duplicates.similar_names(duplicates.party_names(t)).collect()}
    right = "karachitraders"
    want = {(right, right): (2, 2), ("karachitrader", right): (1, 2), (right, "karachitradres"): (2, 1),
            (right, "karachitraderz"): (2, 1), ("karachitrader", "karachitraderz"): (1, 1), ("lahor3", "lahore"): (1, 1),
            ("elanltd", "élanltd"): (1, 1), ("x", "y"): (1, 1), ("x", "xy"): (1, 1), ("xy", "y"): (1, 1)}
    assert got == want


def test_a_stopped_refresh_leaves_the_previous_results(spark, hand, scratch):
    assert nightly.published(spark, scratch).count() == 0
    first = {r.report: r.rows_written for r in nightly.refresh(hand, scratch).collect()}
    assert sorted(first) == sorted(nightly.REPORTS)
    before = {name: sorted(map(str, nightly.read_report(spark, scratch, name).collect())) for name in first}
    assert {name: len(rows) for name, rows in before.items()} == first

    def breaks(t):
        raise RuntimeError("stopped half-way")

    empty = replace(hand, invoices=hand.invoices.where("false"))
    with pytest.raises(RuntimeError):
        nightly.refresh(empty, scratch, {**nightly.REPORTS, "top_products_by_party_type": breaks})
    assert {name: sorted(map(str, nightly.read_report(spark, scratch, name).collect())) for name in first} == before

    again = {r.report: r.rows_written for r in nightly.refresh(empty, scratch).collect()}
    assert sorted(again) == sorted(first) and again["document_balances"] == 0
    assert nightly.read_report(spark, scratch, "trade_lines").count() == again["trade_lines"]
