"""Merkle manifest of a dataset: one root hash for all rows, and a short proof for each row.

Rows of a language are ordered by doc_id. Eight neighbouring hashes become one, level by
level, until one is left; the languages' hashes are combined likewise. The tree is cut into
blocks of four levels, each one stored row. Within a block, nodes lie in van Emde Boas order:
the upper half of the levels first, then each subtree below it, every part again split at half
its height. A walk from leaf to root then touches few stretches of memory, whatever their size,
and a node's place follows from its level and number alone. Block roots are the leaves of the
next blocks up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewise.llm.components import stored

ARITY = 8
LEVELS = 4
WIDTH = ARITY ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

MEMBERS = "members array<struct<rank:long,digest:string,doc_id:{kind},received:string>>"
BLOCK = f"branch string, total long, block long, nodes binary, root string, {MEMBERS}"
PATH = "subroot string, path array<struct<before:string,after:string>>"


def combined(digests: str) -> str:
    """Hash of the hexadecimal text of one or more hashes."""
    return hashlib.sha256(digests.encode()).hexdigest()


def height(leaves: int) -> int:
    """How often nodes are combined until one is left."""
    steps = 0
    while leaves > 1:
        leaves, steps = -(-leaves // ARITY), steps + 1
    return steps


def tree_size(levels: int) -> int:
    return (ARITY ** levels - 1) // (ARITY - 1)


def address(levels: int, depth: int, node: np.ndarray) -> np.ndarray:
    """Places of nodes of one depth (0 is the root) in a complete tree in van Emde Boas order."""
    if levels == 1:
        return np.zeros_like(node)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, node)
    width = ARITY ** (depth - upper)
    return (tree_size(upper) + node // width * tree_size(levels - upper)
            + address(levels - upper, depth - upper, node % width))


@lru_cache
def places(levels: int, depth: int) -> np.ndarray:
    return address(levels, depth, np.arange(ARITY ** depth))


def build(leaves: list[str], steps: int) -> tuple[bytes, str]:
    """All nodes over some leaves, and the topmost; places without a node stay zero."""
    nodes, row = np.zeros((tree_size(steps + 1), 32), np.uint8), leaves
    for depth in range(steps, -1, -1):
        nodes[places(steps + 1, depth)[:len(row)]] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, 32)
        if depth:
            row = [combined("".join(row[i:i + ARITY])) for i in range(0, len(row), ARITY)]
    return nodes.tobytes(), row[0]


def leaf_paths(nodes: bytes, leaves: int, steps: int) -> Iterator[list[tuple[str, str]]]:
    """For each leaf, the siblings before and after each node on its way up."""
    table, runs, width = np.frombuffer(nodes, np.uint8).reshape(-1, 32), [], leaves
    for depth in range(steps, 0, -1):
        row = table[places(steps + 1, depth)[:width]].tobytes().hex()
        runs.append([row[i:i + 64 * ARITY] for i in range(0, len(row), 64 * ARITY)])
        width = -(-width // ARITY)
    for leaf in range(leaves):
        path, node = [], leaf
        for row in runs:
            node, at = divmod(node, ARITY)
            path.append((row[node][:64 * at], row[node][64 * at + 64:]))
        yield path


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf leads to with the siblings of its path."""
    for before, after in path:
        leaf = combined(before + leaf + after)
    return leaf


def steps_of(total: int) -> int:
    return min(LEVELS, height(total))


def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, roots = [], []
        for total, members in zip(batch.column("total").to_pylist(), batch.column("members")):
            built = build(members.values.field("digest").to_pylist(), steps_of(total))
            nodes.append(built[0])
            roots.append(built[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("branch"), batch.column("total"), batch.column("block"), pa.array(nodes, pa.binary()),
             pa.array(roots, pa.string()), batch.column("members")],
            ["branch", "total", "block", "nodes", "root", "members"])


def tiers(nodes: DataFrame) -> list[DataFrame]:
    """Stored blocks over ``branch, rank, digest, doc_id, received``, the lowest first."""
    kind = nodes.schema["doc_id"].dataType.simpleString()
    totals = nodes.groupBy("branch").agg(F.count("*").alias("total"))
    nodes, found = nodes.join(totals, "branch"), []
    while True:
        members = F.sort_array(F.collect_list(F.struct("rank", "digest", "doc_id", "received"))).alias("members")
        blocks = nodes.groupBy("branch", "total", F.expr(f"rank DIV {WIDTH}").alias("block")).agg(members)
        found.append(stored(blocks.mapInArrow(build_blocks, BLOCK.format(kind=kind)), "manifest"))
        nodes = found[-1].where(f"total > {WIDTH}").select(
            "branch", F.expr(f"(total + {WIDTH - 1}) DIV {WIDTH}").alias("total"), F.col("block").alias("rank"),
            F.col("root").alias("digest"), F.lit(None).cast(kind).alias("doc_id"),
            F.lit(None).cast("string").alias("received"))
        if nodes.isEmpty():
            return found


def branch_roots(found: list[DataFrame]) -> DataFrame:
    tops = [blocks.where(f"total <= {WIDTH}").select("branch", "root") for blocks in found]
    return tops[0] if len(tops) == 1 else tops[0].union(branch_roots(found[1:]))


def extend_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way up from each leaf of some blocks."""
    for batch in batches:
        for row in batch.to_pylist():
            above = [(step["before"], step["after"]) for step in row["path"]]
            found = leaf_paths(row["nodes"], len(row["members"]), steps_of(row["total"]))
            paths = [[{"before": b, "after": a} for b, a in path + above] for path in found]
            ranks = [member["rank"] for member in row["members"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["branch"]] * len(ranks)), pa.array(ranks, pa.int64()),
                 pa.array([row["subroot"]] * len(ranks), pa.string()),
                 pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))],
                ["branch", "block", "subroot", "path"])


def with_paths(found: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks, each with the way up from its root; ``tops`` has each branch's root and way up."""
    blocks = found[0]
    placed = blocks.where(f"total <= {WIDTH}").join(tops, "branch")
    if len(found) == 1:
        return placed
    upper = with_paths(found[1:], tops).mapInArrow(extend_paths, f"branch string, block long, {PATH}")
    return placed.unionByName(blocks.where(f"total > {WIDTH}").join(upper, ["branch", "block"]))


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their ``rank`` in their branch, from 0.

    Rows are split by ranges of branch and order, so that no branch has to fit one task.
    """
    rows = stored(rows.repartitionByRange("branch", *order).withColumn("part", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy("branch").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("branch", "part").count().select(
        "branch", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("branch", "part").orderBy(*order))
    return rows.withColumn("place", place).join(starts, ["branch", "part"]).withColumn(
        "rank", F.col("start") + F.col("place") - 1).drop("part", "start", "place")


def row_digest(text: Column) -> Column:
    """Hash of a row: each field as its length in bytes, a colon and its value, or ``-`` if NULL."""
    fields = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-"))
                             for f in fields)).cast("binary"), 256)


def verified_rows(docs: DataFrame) -> DataFrame:
    """Build the manifest of ``doc_id, source, lang, n_chars, text`` and check every row against its root.

    A column ``received_text`` may hold the texts as they arrived elsewhere: ``folded_root`` is what
    a received row leads to with the siblings of the original, and ``verified`` tells whether that is
    the root. Without this column the texts themselves are checked.

    NULL fields, a NULL lang or doc_id (both first in order) and empty texts count as such. Rows that
    share a doc_id are ordered by their hash, so each keeps a place of its own. Other columns are
    ignored; an empty table gives no rows.
    """
    received = F.col("received_text" if "received_text" in docs.columns else "text")
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("."), "lang"), F.lit("")).alias("branch"), "doc_id",
        row_digest(F.col("text")).alias("digest"), row_digest(received).alias("received"),
        F.monotonically_increasing_id().alias("serial")), "leaves")
    documents = tiers(ranked(leaves, "doc_id", "digest", "serial"))

    subroots = stored(branch_roots(documents), "subroots")
    kind = leaves.schema["doc_id"].dataType.simpleString()
    languages = ranked(subroots.select(
        F.lit("").alias("branch"), F.col("branch").alias("language"), F.col("root").alias("digest"),
        F.lit(None).cast(kind).alias("doc_id"), F.lit(None).cast("string").alias("received")), "language")
    whole = tiers(languages)
    root = branch_roots(whole).first()
    root = root and root["root"]
    start = whole[0].select("branch").distinct().withColumns({
        "subroot": F.lit(None).cast("string"), "path": F.array().cast(PATH.split(" path ")[1])})
    upper = with_paths(whole, start).mapInArrow(extend_paths, f"branch string, block long, {PATH}")
    tops = (languages.join(upper.select(F.col("block").alias("rank"), "path"), "rank")
            .select(F.col("language").alias("branch"), F.col("digest").alias("subroot"), "path"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in ("nodes", "members", "total", "subroot", "path")}
                members = block["members"].values
                above = [(step["before"], step["after"]) for step in block["path"].as_py()]
                shared = "".join(before + after for before, after in above)
                proofs, folded = [], []
                found = leaf_paths(block["nodes"].as_py(), len(members), steps_of(block["total"].as_py()))
                for path, leaf in zip(found, members.field("received").to_pylist()):
                    proofs.append(combined("".join(before + after for before, after in path) + shared))
                    folded.append(fold(leaf, path + above))
                yield pa.RecordBatch.from_arrays(
                    [members.field("doc_id"), members.field("digest"), pa.array([block["subroot"].as_py()] * len(members)),
                     pa.array([root] * len(members)), pa.array(proofs), pa.array(folded),
                     pa.array([f == root for f in folded])],
                    ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return with_paths(documents, tops).mapInArrow(
        check, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, "
               "folded_root string, verified boolean")

