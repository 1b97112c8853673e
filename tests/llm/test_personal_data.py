"""Personal data in small texts; all names, numbers and addresses are made up for these tests."""

import hashlib
import random
import re
import time

from tradewise.llm import personal_data

SCHEMA = "doc_id long, text string, spans string"


def plain_spans(text):
    """The known forms by their patterns as written, without regard to speed."""
    spans = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        spans.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            spans.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def test_known_forms_match_their_patterns():
    pick = random.Random(2)
    parts = ["a", "b@", "@c.d", ".", "-", " ", "+1", "+", "(", ")", "0", "00", "255", "256", "4111 1111 1111 1111",
             "1.2.3.4", "x_y", "ä", "%", "79927398713", "\n"]
    for _ in range(20000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        assert personal_data.known_forms(text) == plain_spans(text), text


def test_contexts_reveal_other_identifiers(spark):
    texts = [f"hello, please call me on +1 555 010 {1000 + 7 * i} before noon, {i} people asked" for i in range(8)]
    texts += ["Please CALL ME on 0555-0109988 today", "the population was 48213377 in total", None, "", "no numbers"]
    # Found only through the number above, which also stands here.
    texts += [f"reach us under {n} any day" for n in ("0555-0109988", "+1 555 010 7777", "+1 555 010 8888", "0555 0107766")]
    texts.append(texts[8])
    rows = {i: t for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows.items()], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in personal_data.personal_spans(docs).collect()}
    assert sorted(got) == sorted(rows)
    for i, text in rows.items():
        base = ",".join(f"{personal_data.KINDS[k]}:{s}:{e}" for s, k, e in plain_spans(text or ""))
        assert got[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert got[i].n_phone == len([s for s in plain_spans(text or "") if s[1] == 3])
        if i not in (8, 13, 16, 17):
            assert got[i].spans == base
    for i, number in ((8, "0555-0109988"), (13, "0555-0109988"), (16, "0555 0107766"), (17, "0555-0109988")):
        start = rows[i].index(number)
        assert got[i].spans == f"phone:{start}:{start + len(number)}"


def test_an_empty_table_has_no_rows(spark):
    assert personal_data.personal_spans(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_runs_take_linear_time():
    start = time.monotonic()
    for run in ("a", "1", "1.", "1-", "+1", "a@", "+", "(at)", "a1", "1 ", "@"):
        text = run * 200_000
        personal_data.identifiers(text, personal_data.known_forms(text))
    assert time.monotonic() - start < 60
