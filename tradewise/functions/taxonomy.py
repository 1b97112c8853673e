"""Business lines: product category and city encoded in segment texts.

A segment text looks like ``<CATEGORY>-<CITY>`` (for example ``ABB-LHR``) and a
sales transaction type like ``Sales ELECTRICAL ABB-LHR``. Categories are tested
as prefixes of the segment text, or anywhere in a transaction-type text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Taxonomy:
    # Category name -> segment code prefixes; the cities the reports know.
    categories: dict = field(default_factory=lambda: {
        "Compressor": ("AT", "PMP"),
        "Electrical": ("ABB", "CHT", "ABB-RTL", "GE"),
        "Rice": ("RIC",),
    })
    cities: tuple = ("KHI", "LHR", "ISL")

    def codes(self, category: str) -> tuple | None:
        return self.categories.get(category)


DEFAULT_TAXONOMY = Taxonomy()


def _upper(col: Column | str) -> Column:
    return F.upper(F.col(col) if isinstance(col, str) else col)


def category_prefix(desc: Column | str, category: str, tax: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Segment text starts with one of the category's codes (case ignored).

    An unknown category matches nothing.
    """
    codes = tax.codes(category)
    if not codes:
        return F.lit(False)
    text = _upper(desc)
    cond = F.lit(False)
    for code in codes:
        cond = cond | text.startswith(code.upper())
    return F.coalesce(cond, F.lit(False))


def category_anywhere(desc: Column | str, category: str, tax: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Transaction-type text contains one of the category's codes anywhere.

    So Rice (RIC) also matches ELECTRICAL and Electrical (GE) matches GENERAL.
    """
    codes = tax.codes(category)
    if not codes:
        return F.lit(False)
    text = _upper(desc)
    cond = F.lit(False)
    for code in codes:
        cond = cond | text.contains(code.upper())
    return F.coalesce(cond, F.lit(False))


def city_suffix(desc: Column | str, city: str) -> Column:
    return F.coalesce(_upper(desc).endswith(city.upper()), F.lit(False))


def text_contains(desc: Column | str, term: str) -> Column:
    return F.coalesce(_upper(desc).contains(term.upper()), F.lit(False))


def segment_filter(desc: Column | str, category: str = "", city: str = "", segment: str = "",
                   tax: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Sales line filter on the segment text: category prefix, city suffix, exact segment.

    Given filters combine with AND. A segment together with a city, an unknown
    category or an unknown city gives no rows.
    """
    category, city, segment = category or "", city or "", segment or ""
    if segment and city:
        return F.lit(False)
    if category and category not in tax.categories:
        return F.lit(False)
    if city and city not in tax.cities:
        return F.lit(False)
    cond = F.lit(True)
    if category:
        cond = cond & category_prefix(desc, category, tax)
    if city:
        cond = cond & city_suffix(desc, city)
    if segment:
        cond = cond & F.coalesce(_upper(desc) == F.lit(segment.upper()), F.lit(False))
    return cond


def chart_filter(desc: Column | str, category: str = "", city: str = "",
                 tax: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Monthly chart filter: optional category prefix and optional city suffix (any text)."""
    cond = F.lit(True)
    if category:
        cond = cond & category_prefix(desc, category, tax)
    if city:
        cond = cond & city_suffix(desc, city)
    return cond


def type_filter(desc: Column | str, category: str = "", segment: str = "", city: str = "",
                city_as_suffix: bool = False, tax: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Receivables filter on the transaction-type text, each part optional.

    Category codes, segment and city are all substrings (the city may be asked
    to be a suffix instead); an unknown category gives no rows.
    """
    cond = F.lit(True)
    if category:
        cond = cond & category_anywhere(desc, category, tax)
    if segment:
        cond = cond & text_contains(desc, segment)
    if city:
        cond = cond & (city_suffix(desc, city) if city_as_suffix else text_contains(desc, city))
    return cond
