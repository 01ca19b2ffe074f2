"""Reference SQL that states what each warehouse query returns.

Each ``<query>.sql`` file is plain SQL over the input tables registered as
views under their own names (``card_transactions``, ``transaction_feed``,
``card_registry``, ``trans_type_codes``). The queries are written for
clarity, with global windows where a definition needs them; the Spark
plans compute the same results without those single-task steps. Tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The SQL text of one query."""
    return (_HERE / f"{name}.sql").read_text()
