"""Text predicates: document kinds, free-text searches and party types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r\u00a0"
DOC_KINDS = ("SI", "PI", "CN")  # sales invoice, purchase invoice, credit note


def is_doc(code: Column | str, kind: str) -> Column:
    """The document code starts with ``<kind>-``, case ignored, no trimming.

    A NULL code is no kind of document.
    """
    code = F.col(code) if isinstance(code, str) else code
    return F.coalesce(F.upper(F.substring(code, 1, 3)) == F.lit(f"{kind.upper()}-"), F.lit(False))


def doc_type(code: Column | str) -> Column:
    """'SI', 'PI' or 'CN' from the code prefix, else NULL."""
    prefix = F.upper(F.substring(F.col(code) if isinstance(code, str) else code, 1, 3))
    result = F.lit(None).cast("string")
    for kind in reversed(DOC_KINDS):
        result = F.when(prefix == F.lit(f"{kind}-"), F.lit(kind)).otherwise(result)
    return result


def blank(term: object) -> bool:
    """A search term of None or '' means: no filter."""
    return term is None or (isinstance(term, str) and term == "")


def like_pattern(term: str) -> str:
    """Substring LIKE pattern: '%' and '_' stay wildcards, everything else is literal."""
    return "%" + str(term).replace("\\", "\\\\") + "%"


def contains(col: Column | str, term: object) -> Column:
    """Case-ignored substring search; '' or None passes everything.

    '%' matches any run of characters and '_' any one character. A NULL text
    never matches a given term.
    """
    if blank(term):
        return F.lit(True)
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col.cast("string").ilike(like_pattern(term)), F.lit(False))


def same_text(col: Column | str, value: str) -> Column:
    """Equality ignoring case and surrounding white space (for party types)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.upper(F.trim(col, F.lit(WHITE_SPACE))) == F.lit(value.strip().upper()), F.lit(False))


def is_sale_party(vendor_type: Column | str = "vendor_type") -> Column:
    return same_text(vendor_type, "Sale")
