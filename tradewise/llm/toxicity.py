"""Toxicity scores from passages whose words are typical of toxic texts.

Each word gets log-odds between toxic and clean labelled texts, with Dirichlet
priors from the words' overall frequency. A linear-time scan finds every maximal
passage by summed log-odds. How far a text's passages exceed what clean texts of
that length show by chance follows an extreme-value law, which calibrates scores.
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
from tradewise.llm.texts import BYTE_CODES, Rolling, Texts, pieces

BUCKETS = 1 << 18
STEMS = (5, 7)
TRAINING_ROWS = 20_000
PRIOR_WORDS = 500_000
CONFIDENCE = 3.0
DRIFT = 0.1
BINS = 400
BIN_WIDTH = 0.25


class Model(NamedTuple):
    """Log-odds by word bucket; Gumbel scale, place and slope of clean texts; logistic weights."""

    odds: np.ndarray
    rate: float
    place: float
    scale: float
    bias: float
    weight: float


def buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Owner of each word, and a row of buckets for each: those of its stems and of the whole word.

    Stems are a word's first letters; they tie together its inflections and compounds.
    """
    start, end = texts.words(SEPARATORS)
    points, rolling = texts.points(), Rolling(BYTE_CODES[texts.data])
    letters = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    ends = [letters[np.minimum(points[start] + n, points[end])] for n in STEMS] + [end]
    codes = [rolling.span(start, to) + np.uint64(i) for i, to in enumerate(ends)]
    return texts.owner(start), (np.stack(codes, 1) % np.uint64(BUCKETS)).astype(np.int64)


def strongest(odds: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """The largest log-odds among a word's stems and the word itself."""
    return odds[bucket].max(1)


def passages(before: list[float], after: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring passages (first item, last item, score), in linear time.

    Items are a text's words with positive log-odds; ``before`` and ``after``
    are the running sums over all its words at either side of each item. Each
    passage found is linked to the last one before it that starts at a lower sum,
    so no search looks at a passage twice.
    """
    found: list[tuple[int, int, float, float, int]] = []
    for i, (low, high) in enumerate(zip(before, after)):
        first, j = i, len(found) - 1
        while j >= 0:
            start, _, lower, top, link = found[j]
            if lower < low:
                if top >= high:
                    break
                first, low = start, lower
                del found[j:]
            j = link
        found.append((first, i, low, high, j))
    return [(first, last, high - low) for first, last, low, high, _ in found]


def evidence(column: pa.Array, odds: np.ndarray, rate: float) -> np.ndarray:
    """For each text, its passages' summed chance-adjusted scores on a log scale."""
    texts = Texts(pc.utf8_lower(column))
    owner, bucket = buckets(texts)
    scores = strongest(odds, bucket)
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    counts = np.maximum(texts.per_text(owner), 1)
    strong = np.flatnonzero(scores > 0)
    of = owner[strong]
    out = -np.log(counts)
    for text in np.unique(of):
        at = strong[np.searchsorted(of, text):np.searchsorted(of, text, "right")]
        tops = rate * np.array([s for _, _, s in passages(sums[at].tolist(), sums[at + 1].tolist())])
        out[text] += np.logaddexp.reduce(tops)
    return out


def labelled(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts outside the held-out fifth, picked by a hash of their id."""
    picked = (labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds that are sure at CONFIDENCE standard deviations, less a small drift."""
    total = toxic.sum() + clean.sum()
    prior = PRIOR_WORDS * (toxic + clean + 0.5) / (total + 0.5 * BUCKETS)
    difference = np.log((toxic + prior) / (toxic.sum() + PRIOR_WORDS - toxic - prior)) \
        - np.log((clean + prior) / (clean.sum() + PRIOR_WORDS - clean - prior))
    deviation = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    return np.sign(difference) * np.maximum(np.abs(difference) - CONFIDENCE * deviation, 0) - DRIFT


def chance_rate(odds: np.ndarray, clean: np.ndarray) -> float:
    """The positive root of sum(share * exp(rate * odds)) = 1 over clean words."""
    share, low, high = clean / max(clean.sum(), 1), 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if share @ np.exp(middle * odds) > 1 else (middle, high)
    return low


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on a bounded sample; BUCKETS and BINS bound what reaches the driver.

    Without labelled texts of both kinds every score is 0.
    """
    sample = labelled(docs, labels, rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS), np.int64)
        for batch in pieces(batches, "text"):
            owner, bucket = buckets(Texts(pc.utf8_lower(batch.column("text"))))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[owner] > 0
            for kind in (0, 1):
                sums[kind] += np.bincount(bucket[toxic == kind].ravel(), minlength=BUCKETS)
        at = np.flatnonzero(sums.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, *sums[:, at])], ["bucket", "clean", "toxic"])

    clean, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    counts = sample.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").sum("clean", "toxic")
    for bucket, n_clean, n_toxic in counts.collect():
        clean[bucket], toxic[bucket] = n_clean, n_toxic
    if not clean.any() or not toxic.any():
        return Model(np.full(BUCKETS, -DRIFT), 1.0, 0.0, 1.0, -20.0, 0.0)
    odds = log_odds(toxic, clean)
    rate = chance_rate(odds, clean)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            place = np.clip(np.round(evidence(batch.column("text"), odds, rate) / BIN_WIDTH), -BINS // 2, BINS // 2)
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64)), batch.column("toxic").cast("int64")],
                                             ["bin", "toxic"])

    bins = np.array(sample.mapInArrow(measure, "bin long, toxic long").groupBy("bin", "toxic").count().collect(),
                    dtype=float).reshape(-1, 3)
    value, label, n = bins[:, 0] * BIN_WIDTH, bins[:, 1] > 0, bins[:, 2]
    usual = n * ~label
    mean = usual @ value / usual.sum()
    scale = max(math.sqrt(6 * (usual @ (value - mean) ** 2) / usual.sum()) / math.pi, 1e-6)
    place = mean - 0.5772 * scale
    bias, weight = logistic(surprise(value, place, scale), label, n)
    return Model(odds, rate, place, scale, bias, weight)


def surprise(value: np.ndarray, place: float, scale: float) -> np.ndarray:
    """-log of the chance that a clean text reaches the value, under the Gumbel law, damped by log1p.

    Far out the chance is exp(-x), so the result keeps rising.
    """
    x = np.maximum((value - place) / scale, -5)
    return np.log1p(np.where(x > 20, x, -np.log(-np.expm1(-np.exp(-np.minimum(x, 20))))))


def logistic(x: np.ndarray, label: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one feature by Newton steps, with a slight ridge."""
    design, weights = np.stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(weights @ design, -30, 30)))
        slope = design @ (n * (label - p)) - 1e-3 * weights
        weights = weights + np.clip(np.linalg.solve((design * n * p * (1 - p)) @ design.T + 1e-3 * np.eye(2), slope),
                                    -2, 2)
    return float(weights[0]), float(weights[1])


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Score (0 to 1) and verdict for each row of ``doc_id, text``, and whether the row was held out.

    A NULL or empty text scores as one without toxic passages; repeated rows are
    each scored; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in pieces(batches, "text"):
            found = surprise(evidence(batch.column("text"), m.odds, m.rate), m.place, m.scale)
            scores = 1 / (1 + np.exp(-np.clip(m.bias + m.weight * found, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores),
                 pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    docs = docs.select("doc_id", "text", held_out().alias("held_out"))
    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, "
                                  "score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document in ``folder``, learnt from the labels beside it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return toxicity_scores(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
