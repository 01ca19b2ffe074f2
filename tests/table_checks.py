"""DuckDB over the test tables, and a multiset comparison of query results."""

from __future__ import annotations

import math
import os
from pathlib import Path

PROJECT_TABLES = ("card_transactions", "transaction_feed", "card_registry", "trans_type_codes", "stored_fact",
    "stored_customers", "stored_merchants", "stored_dates", "record_deliveries", "feed_manifest")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(data_dir: str | Path):
    import duckdb

    con = duckdb.connect()
    for t in PROJECT_TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def rows_equal(got, expected) -> tuple[bool, str]:
    """Compare two row lists as multisets, with a relative tolerance on doubles."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=repr)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    if len(g) != len(e):
        return False, f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {a} != {b}"
    return True, ""
