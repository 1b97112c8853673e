"""Filters, searches and age buckets over every combination of blank, known and unknown values."""

import pytest

from tradewise.functions.dates import age_bucket
from tradewise.functions.taxonomy import category_anywhere, chart_filter, segment_filter, type_filter
from tradewise.functions.text import contains, doc_type, is_doc

SEGMENTS = ["AT-KHI", "PMP-LHR ", "ge-khi", "ABB-RTL-ISL", "RIC-MUX", "MISC-HQ", None]


@pytest.fixture(scope="module")
def segs(spark):
    return spark.createDataFrame([(s,) for s in SEGMENTS], "d string")


def kept(df, cond):
    return sorted((r.d for r in df.filter(cond).collect()), key=lambda x: (x is None, x))


def test_segment_filter(segs):
    assert kept(segs, segment_filter("d")) == sorted(SEGMENTS[:-1]) + [None]
    assert kept(segs, segment_filter("d", category="Compressor")) == ["AT-KHI", "PMP-LHR "]
    assert kept(segs, segment_filter("d", category="Electrical", city="KHI")) == ["ge-khi"]
    assert kept(segs, segment_filter("d", city="LHR")) == []  # trailing space is not trimmed
    assert kept(segs, segment_filter("d", segment="at-khi")) == ["AT-KHI"]
    assert kept(segs, segment_filter("d", segment="AT-KHI", city="KHI")) == []
    assert kept(segs, segment_filter("d", category="Metals")) == []
    assert kept(segs, segment_filter("d", city="MUX")) == []


def test_chart_filter_accepts_any_city(segs):
    assert kept(segs, chart_filter("d", city="MUX")) == ["RIC-MUX"]
    assert kept(segs, chart_filter("d", category="Nope")) == []


def test_type_filter_matches_anywhere(spark):
    df = spark.createDataFrame([("Sales ELECTRICAL ABB-LHR",), ("Sales GENERAL",), ("Sales RIC-KHI",)], "d string")
    assert kept(df, type_filter("d", category="Rice")) == ["Sales ELECTRICAL ABB-LHR", "Sales RIC-KHI"]
    assert kept(df, type_filter("d", category="Electrical")) == ["Sales ELECTRICAL ABB-LHR", "Sales GENERAL"]
    assert kept(df, type_filter("d", city="khi", city_as_suffix=True)) == ["Sales RIC-KHI"]
    assert kept(df, category_anywhere("d", "Metals")) == []


def test_search_wildcards_and_literals(spark):
    names = ["Sons & Co", "100% Cotton", "A_B", "a[b]", "x\\y", None]
    df = spark.createDataFrame([(n,) for n in names], "d string")
    assert kept(df, contains("d", "")) == sorted(names[:-1]) + [None]
    assert kept(df, contains("d", None)) == sorted(names[:-1]) + [None]
    assert kept(df, contains("d", "sons")) == ["Sons & Co"]
    assert kept(df, contains("d", "0%c")) == ["100% Cotton"]
    assert kept(df, contains("d", "a_b")) == ["A_B", "a[b]"]  # '_' is any one character
    assert kept(df, contains("d", "[b]")) == ["a[b]"]
    assert kept(df, contains("d", "x\\y")) == ["x\\y"]


def test_doc_kinds(spark):
    df = spark.createDataFrame([("SI-1",), ("si-2",), (" SI-3",), ("CN-4",), ("DN-5",), (None,)], "c string")
    got = [(r.c, r.k, r.s) for r in df.select("c", doc_type("c").alias("k"), is_doc("c", "SI").alias("s")).collect()]
    assert got == [("SI-1", "SI", True), ("si-2", "SI", True), (" SI-3", None, False), ("CN-4", "CN", False),
                   ("DN-5", None, False), (None, None, False)]


def test_age_bucket_edges(spark):
    days = [-5, 0, 60, 61, 120, 121, 180, 181, 365, 366, 730, 731, 1095, 1096, None]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r.b for r in df.select(age_bucket("d").alias("b")).collect()]
    assert got == ["0-60 days", "0-60 days", "0-60 days", "61-120 days", "61-120 days", "121-180 days",
                   "121-180 days", "181-365 days", "181-365 days", "1-2 years", "1-2 years", "2-3 years",
                   "2-3 years", "3+ years", "3+ years"]
