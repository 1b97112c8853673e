"""Parties entered more than once under the same or a misspelt name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewise.operators.paging import conform
from tradewise.schema import TradeTables

PAIRS = "name_a string, name_b string, parties_a bigint, parties_b bigint"


def party_names(t: TradeTables) -> DataFrame:
    """``vendor_id, name_key``: names in lower case, with letters, combining marks and digits only."""
    key = F.regexp_replace(F.lower("description"), r"[^\p{L}\p{M}\p{Nd}]", "")
    return t.parties.select("vendor_id", key.alias("name_key")).where("name_key <> ''")


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of names that one typing error turns into each other, and names that several parties share.

    Two names one error apart become equal once a character is left out of one or both. So each name
    is put under the hash of itself and of itself without each of its characters, and only names
    that meet there are compared: no name meets all others. Where both lack a character, it stood at the
    same place (one was replaced) or it is the same character, one place apart (two were swapped).
    """
    keys = names.groupBy("name_key").agg(F.count("*").alias("parties"))
    forms = keys.select("name_key", "parties", F.explode(F.expr("""
        transform(sequence(0, char_length(name_key)), i -> named_struct(
            'form', xxhash64(concat(left(name_key, i - 1), substring(name_key, i + 1))),
            'place', i, 'letter', if(i = 0, '', substring(name_key, i, 1))))""")).alias("at"))
    forms = forms.select("name_key", "parties", "at.*")
    left, right = forms.toDF("name_a", "parties_a", "form", "place_a", "letter_a"), \
        forms.toDF("name_b", "parties_b", "form", "place_b", "letter_b")
    one_error = ("place_a = 0 OR place_b = 0 OR place_a = place_b OR "
                 "(abs(place_a - place_b) = 1 AND letter_a = letter_b)")
    pairs = left.join(right, "form").where(f"name_a < name_b AND ({one_error})").where(
        "levenshtein(name_a, name_b) <= 2").select("name_a", "name_b", "parties_a", "parties_b").distinct()
    shared = keys.where("parties > 1").select(F.col("name_key").alias("name_a"), F.col("name_key").alias("name_b"),
                                              F.col("parties").alias("parties_a"), F.col("parties").alias("parties_b"))
    return conform(pairs.union(shared), PAIRS)
