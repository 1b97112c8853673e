"""The whole text pipeline on a small corpus made up for this test."""

import random

import pytest

import corpus_pipeline
from tradewise.llm.segmentation import decode_pieces

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def sentence(pick, words):
    return " ".join(pick.choices(words, k=120))


@pytest.fixture(scope="module")
def corpus():
    pick = random.Random(12)
    words = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(3, 8))) for _ in range(2000)]
    clean = [sentence(pick, words) for _ in range(6)]
    passage = " ".join(pick.choices(words, k=40))
    edited = clean[1].split()
    edited[60] = "changed"
    texts = {i: text for i, text in enumerate(clean)}
    texts |= {10: clean[0], 11: " ".join(edited),  # copies
              20: "word " * 300, 21: "too short", 22: "", 23: None,  # poor
              30: f"{sentence(pick, words)} {passage} {sentence(pick, words)}",  # holds a benchmark passage
              40: f"{sentence(pick, words)} token=aB3xK9mQ2pL7vN4cR8tY"}  # a made-up credential
    return texts, passage


def test_each_stage_takes_effect(spark, corpus, scratch):
    texts, passage = corpus
    rows = [(i, "web", "en", None if text is None else len(text), text) for i, text in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    decoded = {r.doc_id: r.text for r in decode_pieces(corpus_pipeline.run(spark, scratch)).collect()}
    secret = "token=aB3xK9mQ2pL7vN4cR8tY"
    assert decoded == {i: texts[i].replace(secret, "<secret>") for i in (*range(6), 40)}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_and_further_columns(spark, scratch, name, stage):
    spark.createDataFrame([(1, "a passage")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    odd = spark.createDataFrame([], f"{COLUMNS}, n_words string, bucket string, kept string")
    result = stage(spark, odd, scratch)
    assert result.count() == 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.columns == odd.columns
