"""The dataset manifest against a plain tree over small rows made up for these tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewise.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, rank string, received_text string"


def made_rows():
    """Made-up rows: one language of more than a block, small ones, NULLs and a repeated row; a few arrive changed."""
    rows = [(i, "web", "en", 5, f"Text {i}") for i in range(4200)]
    rows += [(9000 + i, None, None, None, None if i % 2 else "") for i in range(9)]
    rows += [(9100, "a", "é", 1, "Ä"), (9200, "b", "de", 2, "x"), (9200, "b", "de", 2, "x"), (None, "b", "de", 2, "Y")]
    return [(*row, "own column", row[4] and (row[4].lower() if (row[0] or 0) % 3 == 0 else row[4])) for row in rows]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(fields):
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes, at, siblings):
    while len(nodes) > 1:
        run = at // 8 * 8
        siblings += nodes[run:at] + nodes[at + 1:run + 8]
        nodes, at = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0]


def test_manifest_matches_a_plain_tree(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in manifest.verified_rows(docs).select(
        F.coalesce("doc_id", F.lit(-1)), "leaf", "subroot", "root", "proof_sha256", "verified").collect())
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in langs:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0))
    leaves = {lang: [leaf(r[:5]) for r in groups[lang]] for lang in langs}
    subroots = [climb(leaves[lang], 0, []) for lang in langs]
    want = []
    for k, lang in enumerate(langs):
        for i in [*range(0, len(leaves[lang]), 97), len(leaves[lang]) - 1]:
            siblings = []
            climb(leaves[lang], i, siblings)
            root = climb(subroots, k, siblings)
            row = groups[lang][i]
            want.append((-1 if row[0] is None else row[0], leaves[lang][i], subroots[k], root,
                         digest("".join(siblings)), row[4] == row[6]))
    assert len(got) == len(rows) and set(want) <= set(got)
    assert len({r[3] for r in got}) == 1


def test_an_empty_table_has_no_rows(spark):
    assert manifest.verified_rows(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("levels", [1, 2, 3, 5])
def test_every_node_has_a_place_of_its_own(levels):
    found = np.concatenate([manifest.places(levels, depth) for depth in range(levels)])
    assert sorted(found) == list(range(manifest.tree_size(levels)))
    assert manifest.places(levels, 0)[0] == 0
