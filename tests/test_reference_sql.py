"""Every warehouse query with reference SQL returns what the SQL returns.

Runs on the clean sf0.01 tables and on the small dirty copy (NULLs,
repeated rows, conflicting attributes, repeated keys).
"""

from __future__ import annotations

import pytest

from table_checks import data_root, duck, rows_equal
from starmart.plans import estimates, feed, quality, stored_star, warehouse
from starmart.plans.sql import available, reference_sql

MODULES = (warehouse, quality, feed, estimates, stored_star)


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


NAMES = [n for n in available() if any(hasattr(m, n) for m in MODULES)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    data_dir = str(data_root() / folder)
    got_df = query(name)(spark, data_dir)
    expected = duck(data_dir).execute(reference_sql(name)).fetchall()
    got = [tuple(r) for r in got_df.collect()]
    ok, why = rows_equal(got, expected)
    assert ok, f"{name} on {folder}: {why}"


def test_every_sql_file_belongs_to_a_query():
    assert sorted(NAMES) == available()
