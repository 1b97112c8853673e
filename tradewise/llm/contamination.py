"""Find benchmark passages in training texts, reworded ones included.

1. Words get TF-IDF weights, with document frequencies counted over all texts.
2. A distributed randomised SVD of the benchmark's passages gives a latent space.
3. Overlapping windows of every text are projected into it; those near a
   benchmark passage by cosine are candidates, and so are those that hold
   WORDS_IN_ROW words of it in a row, however common its words are.
4. A candidate counts if its longest common word subsequence with the passage is
   long enough, and most words of the answer occur.

The benchmark is a stated query set. Passages with the same text count once. One
scan of the texts compares up to BLOCK of them, so what a task holds does not
depend on the benchmark's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.llm.licenses import SEPARATORS
from tradewise.llm.texts import BYTE_CODES, Rolling, Texts, mix, pieces

BUCKETS = 1 << 17
RANK = 128
POWER_STEPS = 2
BLOCK = 2000
WORDS_IN_ROW = 6
STEP = 32
STEPS_AT_ONCE = 512
WINDOWS_AT_ONCE = 4096
LEAST_COSINE = 0.45
LEAST_COMMON = 0.6
LEAST_ANSWER = 0.5
ANSWER_SHARE = 0.2


class Item(NamedTuple):
    """A benchmark passage: its number, the codes of its words in order, and those that make its answer."""

    passage: int
    words: tuple[int, ...]
    answer: frozenset[int]


class Space(NamedTuple):
    """Row of ``basis`` for each word bucket (-1: none), and the passages' unit vectors."""

    rows: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    items: list[Item]


def word_codes(column: pa.Array) -> tuple[Texts, np.ndarray, np.ndarray]:
    texts = Texts(pc.utf8_lower(column))
    start, end = texts.words(SEPARATORS)
    return texts, texts.owner(start), mix(Rolling(BYTE_CODES[texts.data]).span(start, end))


def bucket_of(codes: np.ndarray) -> np.ndarray:
    return (codes % np.uint64(BUCKETS)).astype(np.int64)


def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts with each word bucket; bucket -1 has the number of all texts."""
    sums, n = np.zeros(BUCKETS, np.int64), 0
    for batch in pieces(batches, "text"):
        _, owner, codes = word_codes(batch.column("text"))
        seen = np.sort(owner * BUCKETS + bucket_of(codes))
        sums += np.bincount(seen[np.diff(seen, prepend=-1) > 0] % BUCKETS, minlength=BUCKETS)
        n += batch.num_rows
    at = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(sums[at], n))],
                                     ["bucket", "texts"])


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by bucket over all texts; above 0 even for a word that all texts have."""
    counts = docs.select("text").mapInArrow(count_texts, "bucket long, texts long").groupBy("bucket").sum("texts")
    known = dict(map(tuple, counts.collect()))
    total = max(known.pop(-1, 0), 1)
    texts = np.zeros(BUCKETS)
    texts[list(known)] = list(known.values())
    return np.log((total + 2) / (texts + 1))


def weighted(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A passage's TF-IDF vector as buckets and values."""
    at, times = np.unique(bucket_of(codes), return_counts=True)
    return at, times * weights[at]


def latent_basis(passages: DataFrame, weights: np.ndarray, active: np.ndarray, rank: int) -> np.ndarray:
    """Orthonormal basis of the passages' main directions: randomised SVD by power steps.

    Tasks add up A'A Q over their passages; only these sums reach the driver.
    """
    basis = np.linalg.qr(np.random.default_rng(5).standard_normal((len(active), rank)))[0]
    for _ in range(POWER_STEPS):
        def add_up(batches: Iterator[pa.RecordBatch], basis=basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros(basis.shape)
            for batch in batches:
                _, owner, codes = word_codes(batch.column("text"))
                for text in np.unique(owner):
                    at, values = weighted(codes[owner == text], weights)
                    rows = np.searchsorted(active, at)
                    total[rows] += np.outer(values, values @ basis[rows])
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()])], ["total"])

        parts = passages.mapInArrow(add_up, "total binary").toLocalIterator()
        total = sum(np.frombuffer(row.total, np.float32).reshape(basis.shape).astype(float) for row in parts)
        basis = np.linalg.qr(total)[0]
    return basis


def latent_space(passages: DataFrame, weights: np.ndarray) -> Space | None:
    """The space of one block of passages; None if none has a word."""
    rows = passages.collect()
    _, owner, codes = word_codes(pa.array([r.text for r in rows], pa.string()))
    answers, of_answer, answer_codes = word_codes(pa.array([r.answer for r in rows], pa.string()))
    active = np.unique(bucket_of(codes))
    if not len(active):
        return None
    basis = latent_basis(passages, weights, active, min(RANK, len(active)))
    items, vectors = [], []
    for i, row in enumerate(rows):
        own = codes[owner == i]
        if len(own):
            at, values = weighted(own, weights)
            vector = values @ basis[np.searchsorted(active, at)]
            answer = answer_codes[of_answer == i]
            if not len(answer):
                rare = np.unique(own)
                rare = rare[np.argsort(-weights[bucket_of(rare)], kind="stable")]
                answer = rare[:math.ceil(ANSWER_SHARE * len(rare))]
            items.append(Item(row.passage, tuple(own.tolist()), frozenset(answer.tolist())))
            vectors.append(vector / max(np.linalg.norm(vector), 1e-30))
    places = np.full(BUCKETS, -1, np.int32)
    places[active] = np.arange(len(active))
    return Space(places, (basis * weights[active][:, None]).astype(np.float32),
                 np.array(vectors, np.float32).reshape(-1, basis.shape[1]), items)


def word_rows(items: list[Item]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length, the sorted fingerprints of all runs of WORDS_IN_ROW words and the passage of each.

    A shorter passage is one run.
    """
    runs: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for i, item in enumerate(items):
        length = min(WORDS_IN_ROW, len(item.words))
        at = np.arange(len(item.words) - length + 1)
        keys = np.unique(Rolling(np.array(item.words, np.uint64)).span(at, at + length))
        runs.setdefault(length, []).append((keys, np.full(len(keys), i)))
    out = {}
    for length, parts in runs.items():
        keys, of = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys, kind="stable")
        out[length] = keys[order], of[order]
    return out


def same_rows(codes: np.ndarray, owner: np.ndarray, rows: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of the texts where a run of a passage's words starts, and that passage."""
    rolling = Rolling(codes)
    for length, (keys, of) in rows.items():
        at = np.arange(max(len(codes) - length + 1, 0))
        at = at[owner[at] == owner[at + length - 1]]
        spans = rolling.span(at, at + length)
        low = np.searchsorted(keys, spans)
        hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == spans)
        low = low[hit]
        times = np.searchsorted(keys, spans[hit], "right") - low
        yield np.repeat(at[hit], times), of[np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)]


def common_words(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence, one bit for each word of the passage."""
    full = (1 << length) - 1
    state = full
    for word in words:
        hit = state & masks.get(word, 0)
        state = ((state + hit) | (state - hit)) & full
    return length - state.bit_count()


def step_sums(basis: np.ndarray, rows: np.ndarray, step: np.ndarray, steps: int) -> np.ndarray:
    """Sum of the basis rows of each step's words; ``step`` is sorted. Works on few steps at a time, to stay in cache."""
    counts = np.bincount(step, minlength=steps)
    first = np.cumsum(counts) - counts
    sums = np.zeros((steps, basis.shape[1]), np.float32)
    for low in range(0, steps, STEPS_AT_ONCE):
        order = low + np.argsort(-counts[low:low + STEPS_AT_ONCE], kind="stable")
        part = np.zeros((len(order), basis.shape[1]), np.float32)
        for k in range(counts[order[0]]):
            longer = order[:np.count_nonzero(counts[order] > k)]
            part[:len(longer)] += basis[rows[first[longer] + k]]
        sums[order] = part
    return sums


class Answers:
    """The answer words of all passages, as one array with ``counts`` words for each passage."""

    def __init__(self, items: list[Item]):
        self.counts = np.array([len(item.answer) for item in items], np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        codes = np.array([code for item in items for code in item.answer], np.uint64)
        self.known, self.words = np.unique(codes, return_inverse=True)

    def enough(self, codes: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether LEAST_ANSWER of an item's answer words occur in ``codes[low:high]``, for arrays of such cases."""
        word = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        at = np.flatnonzero(self.known[word] == codes)
        places = np.sort(word[at] * (len(codes) + 1) + at)
        times = self.counts[item]
        case = np.repeat(np.arange(len(item)), times)
        wanted = self.words[np.arange(len(case)) + np.repeat(self.first[item] - np.cumsum(times) + times, times)]
        wanted = wanted * (len(codes) + 1)
        found = np.searchsorted(places, wanted + low[case]) < np.searchsorted(places, wanted + high[case])
        return np.bincount(case[found], minlength=len(item)) >= LEAST_ANSWER * times


def search(space: Space):
    """A scan of texts for the passages of one space."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = space.value
        masks: list[dict[int, int]] = []
        for item in s.items:
            masks.append({})
            for i, word in enumerate(item.words):
                masks[-1][word] = masks[-1].get(word, 0) | 1 << i
        answers, rows = Answers(s.items), word_rows(s.items)
        sizes = np.array([len(item.words) for item in s.items], np.int64)
        for batch in pieces(batches, "text"):
            texts, owner, codes = word_codes(batch.column("text"))
            counts = texts.per_text(owner)
            first = np.cumsum(counts) - counts
            steps = -(-counts // STEP)
            begin = np.cumsum(steps) - steps
            row = s.rows[bucket_of(codes)]
            at = np.flatnonzero(row >= 0)
            found: dict[tuple[int, int], tuple[float, float, int]] = {}
            if len(at):
                step = begin[owner[at]] + (at - first[owner[at]]) // STEP
                windows = step_sums(s.basis, row[at], step, int(steps.sum()))
                inner = np.ones(len(windows), bool)
                inner[(begin + steps - 1)[steps > 0]] = False
                inner = np.flatnonzero(inner)
                windows[inner] += windows[inner + 1]
                windows /= np.maximum(np.linalg.norm(windows, axis=1), 1e-30)[:, None]
                word, item = map(np.concatenate, zip(*same_rows(codes, owner, rows)))
                close = [(begin[owner[word]] + (word - first[owner[word]]) // STEP) * len(s.items) + item]
                for low in range(0, len(windows), WINDOWS_AT_ONCE):
                    near = windows[low:low + WINDOWS_AT_ONCE] @ s.vectors.T
                    close.append(np.flatnonzero(near >= LEAST_COSINE) + low * len(s.items))
                window, item = np.divmod(np.unique(np.concatenate(close)), len(s.items))
                text = np.searchsorted(begin + steps, window, "right")
                start = (window - begin[text]) * STEP
                low = first[text] + np.maximum(start - sizes[item], 0)
                high = first[text] + np.minimum(start + 2 * STEP + sizes[item], counts[text])
                for case in np.flatnonzero(answers.enough(codes, item, low, high)).tolist():
                    i, key = int(item[case]), (int(text[case]), int(item[case]))
                    common = common_words(masks[i], int(sizes[i]), codes[low[case]:high[case]].tolist()) / int(sizes[i])
                    if common >= LEAST_COMMON:
                        found[key] = max(found.get(key, (0.0, 0.0, 0)),
                                         (common, float(windows[window[case]] @ s.vectors[i]), -int(start[case])))
            keys = list(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([t for t, _ in keys], pa.int64())),
                 pa.array([s.items[i].passage for _, i in keys], pa.int64()),
                 pa.array([found[k][0] for k in keys], pa.float64()), pa.array([found[k][1] for k in keys], pa.float64()),
                 pa.array([-found[k][2] for k in keys], pa.int64())],
                ["doc_id", "passage", "common", "cosine", "near_word"])

    return scan


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, common, cosine, near_word`` for each text that holds a benchmark passage.

    ``common`` is the share of the passage's words found in order, ``near_word``
    the word where the best window starts. ``benchmark`` has ``item_id, text`` and
    may have ``answer``; without one, the rarest words of a passage stand for it.
    NULL and empty texts or passages match nothing; repeated rows each match.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, passage long, common double, cosine double, near_word long"
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where("trim(text) <> ''").select(F.col("item_id").cast("long"), "text", answer.alias("answer"))
    items = items.withColumn("passage", F.xxhash64("text", "answer"))
    passages = items.dropDuplicates(["passage"]).drop("item_id")
    blocks = -(-passages.count() // BLOCK)
    weights = word_weights(docs) if blocks else None
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        space = latent_space(passages.where(F.pmod("passage", F.lit(blocks)) == block), weights)
        if space is not None and space.items:
            found = found.union(docs.mapInArrow(search(docs.sparkSession.sparkContext.broadcast(space)), schema))
    return found.join(items.select("passage", "item_id"), "passage").select(
        "doc_id", "item_id", "common", "cosine", "near_word")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Only the rows whose text holds no benchmark passage, with all their columns.

    Rows are dropped by ``doc_id``; one without an id is always kept.
    """
    return docs.join(leaked_passages(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(
        docs.columns)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents in ``folder``."""
    return leaked_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))
