"""Exact removal of long byte strings that occur more than once in a corpus.

Every string of LEAST bytes holds a content-defined anchor: the place whose next
ANCHOR bytes have the smallest fingerprint. Equal strings have equal anchors, so
only surroundings of anchors that occur twice need a look:

* equal surroundings are repeated as a whole, and counting finds them;
* different surroundings of one anchor meet in one task. There an enhanced
  suffix array is scanned with a stack for the common-prefix intervals that are
  maximal repeats, with all their occurrences;
* an anchor with very many different surroundings would be too large for a task.
  Its strings are counted one by one, spread over all tasks by fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.llm.components import stored
from tradewise.llm.suffixes import (
    common_prefixes, covered, longest_repeats, maximal_repeats, occurrences, suffix_order,
)
from tradewise.llm.texts import BYTE_CODES, Rolling, Texts, mix, pieces

LEAST = 400
ANCHOR = 200
GROUP = 1000
BATCH_BYTES = 1 << 19
TASK_ROWS = 10_000
FIRST_BYTES = np.array([(1 << 64) - (1 << 8 * (8 - k)) for k in range(9)], np.uint64)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each window, by doubling."""
    step, out = 1, values
    while 2 * step <= width:
        out = np.minimum(out[:-step], out[step:])
        step *= 2
    return np.minimum(out[:len(values) - width + 1], out[width - step:]) if width > step else out


def anchors(texts: Texts, rolling: Rolling) -> tuple[np.ndarray, ...]:
    """Owner, fingerprint, and surroundings (start, end) of each anchor.

    Surroundings are the union of those strings of LEAST bytes that have the anchor.
    """
    found = []
    for text in np.flatnonzero(np.diff(texts.starts) >= LEAST):
        low, high = texts.starts[text], texts.starts[text + 1]
        at = np.arange(low, high - ANCHOR + 1)
        # The leftmost of equal fingerprints counts. It changes where a smaller one comes or it falls out itself.
        codes = rolling.span(at, at + ANCHOR)
        least = sliding_least(codes, LEAST - ANCHOR + 1)
        places = np.flatnonzero(np.concatenate(
            [[True], (least[1:] != least[:-1]) | (codes[:len(least) - 1] == least[:-1])]))
        ends = np.concatenate([places[1:], [len(least)]])
        found.append(np.stack([np.full(len(places), text), least[places].view(np.int64), low + places,
                               low + ends - 1 + LEAST]))
    return tuple(np.concatenate(found, 1)) if found else (np.zeros(0, np.int64),) * 4


def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        texts = Texts(batch.column("text"))
        rolling = Rolling(BYTE_CODES[texts.data])
        of, anchor, start, end = anchors(texts, rolling)
        around = rolling.span(start, end).view(np.int64)
        base = texts.starts[of]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(of)), *map(pa.array, (
                anchor, around, (start - base).astype(np.int32), (end - base).astype(np.int32)))],
            ["doc_id", "anchor", "around", "start", "end"])


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed span of a text."""
    for batch in pieces(batches, "text"):
        for doc, text, spans in zip(batch.column("doc_id"), batch.column("text"), batch.column("spans").to_pylist()):
            data = text.as_buffer()
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc.as_py()] * len(spans), doc.type), pa.array([s["anchor"] for s in spans], pa.int64()),
                 pa.array([s["start"] for s in spans], pa.int32()),
                 pa.array([data.slice(s["start"], s["end"] - s["start"]).to_pybytes() for s in spans], pa.binary())],
                ["doc_id", "anchor", "start", "bytes"])


def repeats_within(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeats of at least LEAST bytes in the parts, each followed by one byte to end it.

    Gives the repeats, the order of the suffixes that they refer to, and where parts begin.
    """
    data = np.frombuffer(b"\0".join([*parts, b""]), np.uint8)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    codes = BYTE_CODES[data]
    codes[ends] = mix(np.arange(len(ends), dtype=np.uint64) + np.uint64(1))  # no repeat goes over a part's end
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.zeros(len(data), np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k:k + len(data)]
    room = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(data))
    keys &= FIRST_BYTES[np.minimum(room, 8)]
    order = suffix_order(keys, 8, room)
    left = np.concatenate([codes[-1:], codes[:-1]])
    repeats = maximal_repeats(order, common_prefixes(order, Rolling(codes), LEAST), left)
    return repeats, order, np.concatenate([[0], ends + 1])


def scan(rows: pa.Table, merge: bool) -> pa.RecordBatch:
    """Occurrences of the repeats among some surroundings; merged, the runs that they cover."""
    repeats, order, begin = repeats_within(rows["bytes"].to_pylist())
    if merge:
        inside = covered(order, longest_repeats(repeats, len(order)), begin[-1])
        edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
        start, length, number = edges[::2], edges[1::2] - edges[::2], np.zeros(len(edges) // 2, np.int64)
    else:
        start, length = occurrences(repeats, order)
        number = np.repeat(np.arange(len(repeats)), repeats[:, 2] - repeats[:, 1])
    part = np.searchsorted(begin, start, "right") - 1
    taken = rows.select(["doc_id", "anchor", "start"]).take(pa.array(part)).combine_chunks()
    first = taken["start"].to_numpy() + start - begin[part]
    repeat = mix(taken["anchor"].to_numpy().view(np.uint64) + number.astype(np.uint64)).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays(taken["doc_id"].chunks) if len(part) else pa.array([], taken["doc_id"].type),
         pa.array(first.astype(np.int32)), pa.array((first + length).astype(np.int32)), pa.array(repeat)],
        ["doc_id", "start", "end", "repeat"])


def scan_groups(merge: bool):
    """A scan of rows sorted by anchor, in batches of whole anchors."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            sizes = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column("bytes")).to_numpy(), dtype=np.int64)])
            turns, at = np.flatnonzero(np.concatenate([[anchor[0] != last], anchor[1:] != anchor[:-1]])), 0
            for turn in turns.tolist():
                if size + sizes[turn] - sizes[at] >= BATCH_BYTES:
                    yield scan(pa.Table.from_batches([*held, batch.slice(at, turn - at)]), merge)
                    held, size, at = [], 0, turn
            held.append(batch.slice(at))
            size, last = size + sizes[-1] - sizes[at], anchor[-1]
        if held:
            yield scan(pa.Table.from_batches(held), merge)

    return scanned


def list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint of each string of LEAST bytes within given bytes."""
    for batch in pieces(batches, "bytes"):
        texts = Texts(batch.column("bytes"))
        rolling = Rolling(BYTE_CODES[texts.data])
        counts = np.diff(texts.starts) - LEAST + 1
        of = np.repeat(np.arange(texts.n), counts)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = texts.starts[of] + place
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(of)),
             pa.array((batch.column("start").to_numpy()[of] + place).astype(np.int32)),
             pa.array(rolling.span(at, at + LEAST).view(np.int64))], ["doc_id", "start", "string"])


def repeated_spans(docs: DataFrame, merge: bool = True) -> DataFrame:
    """``doc_id, start, end, repeat``: occurrences (in bytes) of strings that occur more than once.

    Together the spans cover every byte of every repeated string of LEAST bytes.
    With ``merge``, overlapping occurrences near one anchor are one row and
    ``repeat`` means nothing; without it, rows with one ``repeat`` are all
    occurrences of one maximal repeat (nested ones give many rows).
    """
    docs = docs.select("doc_id", "text").where("text IS NOT NULL")
    kind = docs.schema["doc_id"].dataType.simpleString()
    listed = docs.mapInArrow(list_anchors, f"doc_id {kind}, anchor long, around long, start int, end int")
    kinds = listed.groupBy("anchor", "around").agg(F.count("*").alias("copies"))
    often = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("total")).where("total > 1")
    found = stored(listed.join(often, "anchor").join(kinds, ["anchor", "around"])
                   .select("doc_id", "anchor", "around", "start", "end", "copies", "kinds"), "anchors")
    same = found.where("copies > 1").select("doc_id", "start", "end", F.col("around").alias("repeat"))

    # One of several equal surroundings stands for them where others differ: it may be longer than what they share.
    others = found.where("kinds > 1").groupBy("anchor", "around").agg(
        F.min(F.struct("doc_id", "start", "end")).alias("s"))
    spans = others.select("s.doc_id", F.struct("anchor", "s.start", "s.end").alias("span"))
    cut = stored(docs.join(spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans")), "doc_id")
                 .mapInArrow(cut_out, f"doc_id {kind}, anchor long, start int, bytes binary")
                 .join(often.where("kinds > 1"), "anchor"), "surroundings").drop("total")
    few = cut.where(F.col("kinds") <= GROUP)
    # A row takes long for its size, so tasks are counted by rows; by bytes there would be too few.
    scanned = (few.repartition(few.count() // TASK_ROWS + 1, "anchor").sortWithinPartitions("anchor")
               .select("doc_id", "anchor", "start", "bytes")
               .mapInArrow(scan_groups(merge), f"doc_id {kind}, start int, end int, repeat long"))
    strings = (cut.where(F.col("kinds") > GROUP).select("doc_id", "start", "bytes")
               .mapInArrow(list_strings, f"doc_id {kind}, start int, string long"))
    twice = strings.groupBy("string").count().where("count > 1").select("string")
    single = strings.join(twice, "string").select("doc_id", "start", (F.col("start") + LEAST).alias("end"),
                                                  F.col("string").alias("repeat"))
    return same.union(scanned).union(single)


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stays of each text, and figures on what goes."""
    for batch in pieces(batches, "text"):
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            gone = np.zeros(len(data), bool)
            if spans.is_valid:
                start, end = (spans.values.field(k).to_numpy() for k in (0, 1))
                gone = covered(start, end - start, len(data))
            rows.append((len(data), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()),
                         data[~gone].tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()]))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text without its repeated strings.

    Every copy goes, the first included, as judged on the texts before any
    removal. ``kept`` has the remaining bytes, ``n_spans`` counts the runs
    removed. A NULL text counts as empty; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.join(spans, "doc_id", "left").mapInArrow(
        cut_spans, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, "
                   "n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Figures on repeated strings in all documents in ``folder``, and a digest of what stays of each."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
