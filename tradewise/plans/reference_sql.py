"""Reference SQL (DuckDB dialect) for reports, one ``<report>.sql`` file beside this module.

Each file states what the report returns with its default parameters, over the
raw tables registered as views under their own names. They exist to cross-check
the Spark plans with an independent engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
