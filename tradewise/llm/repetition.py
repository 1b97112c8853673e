"""Quality rules that reject texts which repeat themselves.

Base figures (words, symbols, repeated lines, repeated three-word windows) come
first. Then a suffix array over each text's words finds its maximal repeated
word strings; the union of their spans and the longest of them are limited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tradewise.llm.suffixes import common_prefixes, covered, longest_repeats, maximal_repeats, suffix_order
from tradewise.llm.texts import BYTE_CODES, Rolling, Texts, groups, mix, pieces

MIN_WORDS = 50
MAX_WINDOW_PERCENT = 50
REPEAT_WORDS = 8
MAX_COVERED = 0.4
MAX_REPEAT = 100
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

FIGURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, covered_words long, longest_repeat long")


def figures(column: pa.Array, repeat_words: int = REPEAT_WORDS, max_covered: float = MAX_COVERED,
            max_repeat: int = MAX_REPEAT) -> dict[str, np.ndarray]:
    """The quality figures of each text."""
    texts = Texts(column)
    start, end = texts.words()
    owner, rolling = texts.owner(start), Rolling(BYTE_CODES[texts.data])
    points = texts.points()
    out = {"n_words": texts.per_text(owner), "word_chars": texts.per_text(owner, points[end] - points[start]),
           "n_symbols": texts.per_text(texts.owner(np.flatnonzero(SYMBOLS[texts.data])))}

    cuts = np.flatnonzero(texts.data == 10)
    line = np.unique(np.concatenate([texts.starts[:-1], cuts + 1]))
    line = line[line < len(texts.data)]
    stop = np.concatenate([line[1:], [len(texts.data)]]) if len(line) else line
    stop = stop - (texts.data[stop - 1] == 10)
    worded = np.searchsorted(start, stop) > np.searchsorted(start, line)
    line, stop = line[worded], stop[worded]
    of = texts.owner(line)
    order, runs = groups(mix(rolling.span(line, stop) + of.astype(np.uint64)))
    again = np.ones(len(order), bool)
    again[runs[:-1]] = False
    out["n_dup_lines"] = texts.per_text(of[order[again]])

    # Words of different texts get different codes, so no repeat crosses texts.
    codes = mix(rolling.span(start, end) + mix(owner.astype(np.uint64) + np.uint64(1)))
    words = Rolling(codes)
    n = len(codes)
    window = np.arange(max(n - 2, 0))
    window = window[owner[window] == owner[window + 2]] if n > 2 else window
    order, runs = groups(words.span(window, window + 3))
    often = np.repeat(np.diff(runs) > 1, np.diff(runs))
    at = window[order[often]]
    out["n_repeat_words"] = texts.per_text(owner[covered(at, np.full(len(at), 3), n)])

    order = suffix_order(codes)
    left = np.concatenate([np.zeros(1, np.uint64), codes[:-1]]) if n else codes
    repeats = maximal_repeats(order, common_prefixes(order, words, repeat_words), left)
    length = longest_repeats(repeats, n)
    out["covered_words"] = texts.per_text(owner[covered(order, length, n)])
    longest = np.zeros(texts.n, np.int64)
    np.maximum.at(longest, owner[order], length)
    out["longest_repeat"] = longest

    out["base_failed"] = (out["n_words"] < MIN_WORDS) \
        | (100 * out["n_repeat_words"] > MAX_WINDOW_PERCENT * out["n_words"])
    out["kept"] = ~out["base_failed"] & (out["covered_words"] <= max_covered * out["n_words"]) \
        & (longest <= max_repeat)
    return out


def repetition_report(docs: DataFrame) -> DataFrame:
    """Quality figures and verdict for each row of ``doc_id, text``.

    A NULL or empty text has no words and is rejected; repeated rows are each
    reported; other columns are ignored; an empty table gives no rows. Memory and time
    grow in proportion to a text's length, also where it repeats one word throughout.
    """
    names = [part.split()[0] for part in FIGURES.split(", ")]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            got = figures(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(got[x]) for x in names)],
                                             ["doc_id", *names])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(report, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FIGURES}")


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """Only the rows whose text passes every quality rule, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield batch.filter(pa.array(figures(batch.column("text"))["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document in ``folder``."""
    return repetition_report(spark.read.parquet(f"{folder}/documents.parquet"))
