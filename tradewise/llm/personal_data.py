"""Personal data: fixed patterns first, then identifiers that stand in the same contexts.

Addresses and numbers of a known form are the seeds. The words around them give lexical
patterns, such as "call me on" before a phone number. Patterns and the distinct identifiers that
they surround form a graph. A pattern is trusted if most of its identifiers are known; an unknown
identifier becomes known through trusted patterns, and may then support further patterns. This
goes on until nothing new is found. Then every identifier in a trusted context is reported,
whatever its form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.llm.components import stored
from tradewise.llm.texts import pieces

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats and starts at the first digit keep these linear on long runs of digits.
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may be an identifier: a word with digits, digit groups with separators, or an address spelt with "(at)".
CANDIDATE = re.compile(r"(?<![^\W_])[^\W\d_]*+[0-9](?:[ ./()-]{0,2}[0-9]|[^\W_])*+"
                       r"|(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-][\w.-]*+")
WORD = re.compile(r"\w+")

LEAST_DIGITS = 5
CONTEXT_CHARS = 48
LEAST_MEMBERS = 3
LEAST_SHARE = 0.5
LEAST_SCORE = 0.6

SPAN = "struct<start:long,kind:int,end:long>"
SCANNED = (f"doc_id {{kind}}, row long, base array<{SPAN}>, "
           "found array<struct<start:long,end:long,value:long,kind:int,patterns:array<long>>>")


def code(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def count_digits(text: str) -> int:
    return sum(c in "0123456789" for c in text)


def luhn(digits: str) -> bool:
    """The check digit of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each ``@`` outwards."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of a known form, in order."""
    spans = [(start, EMAIL, end) for start, end in emails(text)]
    spans += [(m.start(), IP, m.end()) for m in ADDRESS.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups())]
    for m in DIGITS.finditer(text):
        if 12 <= m.end() - m.start() <= 37:
            digits = re.sub("[ -]", "", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), CARD, m.end()))
    spans += [(m.start(), PHONE, m.end()) for m in INTERNATIONAL.finditer(text) if 9 <= count_digits(m[0]) <= 15]
    return sorted(spans)


def contexts(text: str, start: int, end: int) -> list[int]:
    """Lexical patterns around a span: the two words before it, and one word on each side."""
    before = WORD.findall(text[max(0, start - CONTEXT_CHARS):start].lower())[-2:]
    after = WORD.search(text[end:end + CONTEXT_CHARS].lower())
    found = [code("before", *before)] if len(before) == 2 else []
    return found + [code("around", before[-1], after[0])] if before and after else found


def identifiers(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int | None, list[int]]]:
    """(start, end, value, kind, patterns) of all known spans and of candidates that don't touch them."""
    spans = [(start, end, kind) for start, kind, end in known]
    place, reach = 0, 0
    for m in CANDIDATE.finditer(text):
        while place < len(known) and known[place][0] < m.end():
            reach, place = max(reach, known[place][2]), place + 1
        if reach <= m.start() and (count_digits(m[0]) >= LEAST_DIGITS or "at" in m[0]):
            spans.append((m.start(), m.end(), None))
    return [(start, end, code(text[start:end].lower()), kind, contexts(text, start, end)) for start, end, kind in spans]


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Known spans and candidates of each text, under a number of its own for each row."""
    row = TaskContext.get().partitionId() << 40
    base_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    found_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64()),
                                     ("kind", pa.int32()), ("patterns", pa.list_(pa.int64()))]))
    for batch in pieces(batches, "text"):
        base, found = [], []
        for text in batch.column("text").to_pylist():
            known = known_forms(text) if text else []
            base.append([dict(zip(("start", "kind", "end"), span)) for span in known])
            found.append([dict(zip(("start", "end", "value", "kind", "patterns"), item))
                          for item in identifiers(text, known)] if text else [])
        rows = pa.array(range(row, row + batch.num_rows), pa.int64())
        row += batch.num_rows
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows, pa.array(base, base_type),
                                          pa.array(found, found_type)], ["doc_id", "row", "base", "found"])


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """``pattern, kind, share`` of the patterns to trust, from the distinct edges ``pattern, value, kind``.

    ``kind`` is NULL for values of no known form.
    """
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size")).where(f"size >= {LEAST_MEMBERS}")
    edges = stored(edges.join(sizes, "pattern"), "contexts")
    seeds = edges.where("kind IS NOT NULL").groupBy("value").agg(F.min("kind").alias("kind"))
    links, known, count = edges.select("pattern", "size", "value"), seeds, -1
    while True:
        patterns = (links.join(known, "value").groupBy("pattern", "size", "kind").agg(F.count("*").alias("members"))
                    .where(f"members >= {LEAST_MEMBERS} AND members >= {LEAST_SHARE} * size")
                    .groupBy("pattern").agg(F.max_by("kind", F.struct("members", -F.col("kind"))).alias("kind"),
                                            (F.max("members") / F.first("size")).alias("share")))
        patterns = stored(patterns, "patterns")
        new = score(links.join(patterns, "pattern"), "value").join(seeds, "value", "left_anti")
        before, count = count, new.count()
        if count == before or not count:
            return patterns
        known = stored(seeds.union(new.select("value", "kind")), "identifiers")


def score(links: DataFrame, *of: str) -> DataFrame:
    """The likeliest kind of each item that trusted patterns surround closely enough.

    Patterns count as independent witnesses: an item fails only if all of them are wrong.
    """
    doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("share"), F.lit(1e-9)))))
    return (links.groupBy(*of, "kind").agg((1 - doubt).alias("score")).where(f"score >= {LEAST_SCORE}")
            .groupBy(*of).agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind")))


def listed(spans: str) -> F.Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = ", ".join(f"'{kind}'" for kind in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat(element_at(array({names}), s.kind + 1), ':', "
                  "s.start, ':', s.end)), ',')")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data in each row of ``doc_id, text``, as code point offsets.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count spans of a known form, and ``base_sha256``
    digests them. ``spans`` also lists what was found by context, under the kind of its trusted patterns.

    A NULL or empty text has none. Repeated rows are each reported; a context that only copies repeat
    is one context with one identifier. Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    scanned = stored(docs.mapInArrow(scan, SCANNED.format(kind=docs.schema["doc_id"].dataType.simpleString())), "scanned")
    found = scanned.select("row", F.explode("found").alias("at")).select("row", "at.*")
    found = found.select("row", "start", "end", "value", "kind", F.explode("patterns").alias("pattern"))
    patterns = trusted_patterns(found.select("pattern", "value", "kind").distinct())
    fresh = score(found.where("kind IS NULL").drop("kind").join(patterns, "pattern"), "row", "start", "end")
    fresh = fresh.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("fresh"))
    rows = scanned.select("doc_id", "row", "base").join(fresh, "row", "left").withColumn(
        "spans", F.expr(f"array_sort(concat(base, coalesce(fresh, CAST(array() AS ARRAY<{SPAN}>))))"))
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = {kind})) AS BIGINT)").alias(f"n_{name}")
              for kind, name in enumerate(KINDS)]
    return rows.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                       listed("spans").alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document in ``folder``."""
    return personal_spans(spark.read.parquet(f"{folder}/documents.parquet"))
