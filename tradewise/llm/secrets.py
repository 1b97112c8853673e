"""Secret scan: credentials by their pattern, random strings by their token efficiency.

A byte-pair vocabulary spends few tokens on words and many on random characters.
A long string with few characters per token is therefore taken as random. Words,
numbers, dates, digests and common identifiers inside it part it first, so that
only the random stretch of a path or an address counts.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tradewise.llm.texts import pieces

CHARS_PER_TOKEN = 2.0
WORD_CHARS_PER_TOKEN = 2.5
SHORTEST_RANDOM = 20
MASK = "<secret>"
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIXED = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# UUIDs, hexadecimal digests (MD5, SHA-1, SHA-2), dates with or without a time, and plain numbers: no secrets.
KNOWN = (r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
         r"[0-9a-fA-F]{128}|[0-9a-fA-F]{96}|[0-9a-fA-F]{64}|[0-9a-fA-F]{56}|[0-9a-fA-F]{40}|[0-9a-fA-F]{32}",
         r"[0-9]{4}([/-]?)[0-9]{2}\2[0-9]{2}(?:T[0-9]{2,6}Z?)?", r"[0-9]{4,}")
# What may part a long string: a known form, or letters and digits that may be a word.
PART = re.compile(rf"(?<![A-Za-z0-9])(?:({'|'.join(KNOWN)})|[A-Za-z0-9]{{4,}})(?![A-Za-z0-9])")
# Short words and separators around a random stretch, read from outside inwards.
EDGE = re.compile(r"(?:[a-z]{0,3}[/_-])*")


@lru_cache(2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content."""
    lines = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("secret-scan", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines})


def covered(at: int, to: int, spans: list[tuple[int, int, int]]) -> bool:
    """Whether the spans, sorted by start, leave nothing between two positions open."""
    for start, _, end in spans:
        if start > at:
            break
        at = max(at, end)
    return at >= to


def random_stretches(text: str, tokens: tiktoken.Encoding, chars_per_token: float) -> Iterator[tuple[int, int]]:
    """Start and end of each long stretch with few characters per token, without known forms and words at its sides."""
    def size(part: str) -> int:
        return len(tokens.encode_ordinary(part))

    for m in MIXED.finditer(text):
        if size(m[0]) * chars_per_token <= SHORTEST_RANDOM:
            continue
        at = m.start()
        ordinary = [p.span() for p in PART.finditer(text, *m.span())
                    if p[1] or len(p[0]) >= WORD_CHARS_PER_TOKEN * size(p[0])]
        for start, end in [*ordinary, (m.end(), m.end())]:
            if start - at >= SHORTEST_RANDOM:
                low, high = EDGE.match(text, at, start).end(), start - EDGE.match(text[at:start][::-1]).end()
                if high - low >= SHORTEST_RANDOM and high - low < chars_per_token * size(text[low:high]):
                    yield low, high
            at = end


def find(text: str, tokens: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) in code points, in order.

    A ``random`` span may overlap other kinds, but these never cover all of it.
    """
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans.sort()
    fresh = [(start, 3, end) for start, end in random_stretches(text, tokens, chars_per_token)
             if not covered(start, end, spans)]
    return sorted(spans + fresh)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every run of overlapping spans replaced by one mask."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def vocabulary(spark: SparkSession, path: str | None = None):
    """Broadcast a rank file; its size is fixed by the vocabulary (under 1 MB for 50,000 tokens)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def secret_spans(docs: DataFrame, ranks_path: str | None = None,
                 chars_per_token: float = CHARS_PER_TOKEN) -> DataFrame:
    """Secrets in each row of ``doc_id, text``.

    ``base_sha256`` digests the pattern matches alone, ``spans`` lists all spans.
    A NULL or empty text has none; repeated rows are each reported; other columns
    are ignored; an empty table gives no rows.
    """
    ranks = vocabulary(docs.sparkSession, ranks_path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks.value)
        for batch in pieces(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                spans = find(text or "", tokens, chars_per_token)
                kinds = [kind for _, kind, _ in spans]
                base = joined([x for x in spans if x[1] < 3])
                rows.append((*(kinds.count(k) for k in range(3)), hashlib.sha256(base.encode()).hexdigest(),
                             joined(spans)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign long, "
                                 "n_access long, n_hex long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, ranks_path: str | None = None,
                 chars_per_token: float = CHARS_PER_TOKEN) -> DataFrame:
    """All rows and columns, with each secret in ``text`` replaced by a mask.

    A NULL text stays NULL. A column ``n_chars``, if present, keeps to the new length.
    """
    ranks = vocabulary(docs.sparkSession, ranks_path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks.value)
        for batch in pieces(batches, "text"):
            texts = [t and masked(t, find(t, tokens, chars_per_token)) for t in batch.column("text").to_pylist()]
            new = {"text": texts, "n_chars": [None if t is None else len(t) for t in texts]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(i)
                 for i, f in enumerate(batch.schema)], schema=batch.schema)

    return docs.mapInArrow(scan, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document in ``folder``."""
    return secret_spans(spark.read.parquet(f"{folder}/documents.parquet"))
