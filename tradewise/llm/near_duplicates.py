"""Near-duplicate texts by MinHash.

Texts with equal sets of five-word shingles form a class, of which one member
goes on. Many universal hash functions give each set a signature; bands of it
put similar sets into common buckets. Within a bucket, members are first compared
with one leader, not with each other: by signature, then on the full sets.
Links join into components. First leaders are the members that meet most others,
as the original of many edited copies does; a second round takes others.

Members of buckets that still hold several components are then compared with all
similar sets of other components. Two sets can only be similar if they share one of
their rarest shingles, so these find the pairs.

At the least similarity of 0.75, two sets share no bucket once in 50,000 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewise.llm.components import components, stored
from tradewise.llm.texts import BYTE_CODES, Rolling, Texts, groups, mix, pieces

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, ROWS = 40, 5
SIGNATURE_SHARE = 0.6
LEADER_ROUNDS = 2
SALTS = 8

_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sets of all texts as (owner, code), by owner. A text of fewer words is one shingle."""
    texts = Texts(column, lower=True)
    start, end = texts.words()
    owner = texts.owner(start)
    words = Rolling(mix(Rolling(BYTE_CODES[texts.data]).span(start, end)))
    counts = texts.per_text(owner)
    first = np.cumsum(counts) - counts
    place = np.arange(len(owner)) - first[owner]
    at = np.flatnonzero((place + SHINGLE_WORDS <= counts[owner]) | (place == 0))
    of = owner[at]
    codes = words.span(at, at + np.minimum(SHINGLE_WORDS, counts[of]))
    order, runs = groups(mix(codes + mix(of.astype(np.uint64))))
    once = np.sort(order[runs[:-1]])
    return of[once], codes[once]


def signatures(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Least value of each hash function over each set; ``starts`` tells where sets begin."""
    short = (codes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * factor + shift, starts) for factor, shift in zip(FACTORS, SHIFTS)], 1)


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set codes, buckets and a signature of one byte per hash for each text."""
    for batch in pieces(batches, "text"):
        n = batch.num_rows
        of, codes = shingles(batch.column("text"))
        sizes = np.bincount(of, minlength=n)
        full = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[full]
        sums = np.zeros((2, n), np.uint64)
        buckets, marks = [None] * n, [None] * n
        if len(full):
            for k in (0, 1):
                sums[k, full] = np.add.reduceat(mix(codes + np.uint64(k)), starts)
            least = signatures(codes, starts)
            bands = Rolling(np.append(least.astype(np.uint64).ravel(), np.uint64(0)))
            edges = np.arange(0, least.size, ROWS)
            keys = mix(bands.span(edges, edges + ROWS) + np.tile(np.arange(BANDS, dtype=np.uint64), len(full)))
            keys = keys.reshape(len(full), BANDS).view(np.int64)
            for i, text in enumerate(full):
                buckets[text], marks[text] = keys[i], (least[i] & 255).astype(np.uint8).tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes.astype(np.int64)), *(pa.array(s.view(np.int64)) for s in sums),
             pa.array(buckets, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
            ["doc_id", "n_shingles", "set_a", "set_b", "buckets", "signature"])


def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full set of each text."""
    for batch in pieces(batches, "text"):
        of, codes = shingles(batch.column("text"))
        edges = np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32)
        sets = pa.ListArray.from_arrays(pa.array(edges), pa.array(codes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("node"), sets], ["node", "codes"])


def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose marks agree often enough for the least similarity."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
                for x in ("leader_mark", "node_mark"))
        yield batch.select(["leader", "node"]).filter(pa.array((a == b).mean(1) >= SIGNATURE_SHARE))


def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets reach the least similarity."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("leader_codes"), batch.column("node_codes")):
            a, b = a.values.to_numpy(), b.values.to_numpy()
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common))
        yield batch.select(["leader", "node"]).filter(pa.array(keep, pa.bool_()))


def joined(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Pairs with a value of both members, as ``node_<column>`` and ``leader_<column>``."""
    for side in ("node", "leader"):
        pairs = pairs.join(values.select(F.col("node").alias(side), F.col(column).alias(f"{side}_{column}")), side)
    return pairs


def leader_pairs(state: DataFrame, turn: int) -> DataFrame:
    """One leader of each bucket with the bucket's members from other components."""
    order = F.xxhash64("node", "bucket", F.lit(turn)) if turn else F.struct(-F.col("weight"), "node")
    leaders = state.groupBy("bucket").agg(
        F.min_by(F.struct("node", "component"), order).alias("first"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return (state.join(leaders, "bucket").where("component <> first.component")
            .select(F.col("first.node").alias("leader"), "node").distinct())


def remaining_pairs(state: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs from different components that can be similar, among members of buckets with several components.

    A set that reaches the least similarity with another shares at least ``least`` of its n
    shingles. In any common order of shingles, the first shared one is then among the first
    n - least + 1 of both sets. The order starts with shingles of a single component, which
    make no pair, and goes on from rare to common. For each shingle, the largest component's
    members are not paired among themselves.
    """
    several = F.min("component").alias("low"), F.max("component").alias("high")
    mixed = state.groupBy("bucket").agg(*several).where("low <> high")
    nodes = state.join(mixed, "bucket", "left_semi").select("node", "component").distinct()
    held = stored(sets.join(nodes, "node").select("node", "component", F.size("codes").alias("n"),
                                                  F.explode("codes").alias("code")), "shingles")
    shared = held.groupBy("code").agg(F.count("*").alias("times"), *several).where("low <> high")
    least = F.expr(f"CAST((n * {SIMILAR_PERCENT}L + 99) DIV 100 AS INT)")
    first = (held.join(shared.select("code", "times"), "code").groupBy("node", "component", "n")
             .agg(F.sort_array(F.collect_list(F.struct("times", "code"))).alias("rare"))
             .where(F.size("rare") >= least)
             .select("node", "component", "n", F.size("rare").alias("shared"),
                     F.posexplode(F.slice("rare", 1, F.size("rare") - least + 1)).alias("place", "at"))
             .select("node", "component", "n", "at.code", (F.col("shared") - F.col("place")).alias("left")))
    first = stored(first, "rare-shingles")
    largest = (first.groupBy("code", "component").count().groupBy("code")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), *several)
               .where("low <> high").select("code", "largest"))
    first = first.join(largest, "code")
    others = first.where("component <> largest").select(
        "code", F.col("node").alias("leader"), F.col("component").alias("own"), F.col("n").alias("size"),
        F.col("left").alias("size_left"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return (first.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int")).join(others, ["code", "salt"])
            .where("component <> own AND (component = largest OR leader < node)")
            .where(f"100 * least(n, size) >= {SIMILAR_PERCENT} * greatest(n, size)")
            .where(f"{100 + SIMILAR_PERCENT} * least(left, size_left) >= {SIMILAR_PERCENT} * (n + size)")
            .select("leader", "node").distinct())


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``doc_id, text``.

    A component's id is its smallest doc_id, and that document is kept. Letters
    A-Z count as lower case. A NULL or empty text has no shingles and is linked
    with nothing. Repeated rows fall into one component; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketches = stored(docs.mapInArrow(sketch, f"doc_id {kind}, n_shingles long, set_a long, set_b long, "
                                              "buckets array<long>, signature binary"), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    classes = (sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
               .agg(F.min("doc_id").alias("node")))
    nodes = sketches.join(classes, same).where("doc_id = node")
    placed = nodes.select("node", F.explode("buckets").alias("bucket")).distinct()
    shared = placed.groupBy("bucket").count().where("count > 1")
    members = stored(placed.join(shared, "bucket").select(
        "bucket", "node", F.sum("count").over(Window.partitionBy("node")).alias("weight")), "buckets")
    candidates = members.select("node").distinct()
    marks = stored(nodes.select("node", F.col("signature").alias("mark")).dropDuplicates(["node"])
                   .join(candidates, "node", "left_semi"), "marks")
    sets = stored(docs.withColumnRenamed("doc_id", "node").join(candidates, "node", "left_semi")
                  .dropDuplicates(["node"]).mapInArrow(collect_sets, f"node {kind}, codes array<long>"), "sets")

    links, found = None, None
    for turn in range(LEADER_ROUNDS + 1):
        state = members.withColumn("component", F.col("node")) if found is None else \
            members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        pairs = leader_pairs(state, turn) if turn < LEADER_ROUNDS else remaining_pairs(state, sets)
        pairs = joined(pairs, marks, "mark").mapInArrow(alike, f"leader {kind}, node {kind}")
        new = stored(joined(pairs, sets, "codes").mapInArrow(confirmed, f"leader {kind}, node {kind}")
                     .toDF("u", "v"), "links")
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            found = components(links)

    rows = sketches.select("doc_id", *same).join(classes, same, "left")
    rows = rows.join(found, "node", "left") if found is not None else rows.withColumn("component", F.col("node"))
    component = F.coalesce("component", "node", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"),
                       F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """One row of each component of near-duplicates, with all its columns.

    Of repeated rows one stays. Rows without doc_id go only if they repeat a text.
    """
    gone = similar_groups(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents in ``folder``."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
