"""Data-quality queries without SQL, against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest

from table_checks import data_root
from starmart.operators.dimensions import project_declared
from starmart.operators.quality import duplicate_rows
from starmart.plans import quality as qq
from starmart.sources.tables import read_transactions


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_text_variants_match_python(spark, folder):
    d = str(data_root() / folder)
    cities = pd.read_parquet(f"{d}/card_transactions.parquet").merchant_city.dropna()
    spellings, records = defaultdict(set), defaultdict(int)
    for c in cities:
        norm = c.strip().lower()
        spellings[norm].add(c)
        records[norm] += 1
    expected = {k: (len(v), records[k]) for k, v in spellings.items() if len(v) >= 2}
    got = {r.city_norm: (r.spellings, r.records) for r in qq.text_variant_conflicts(spark, d).collect()}
    assert got == expected


def test_projection_skips_absent_attributes_and_needs_the_key(spark):
    flat = read_transactions(spark, str(data_root() / "odd"))
    assert project_declared(flat.drop("age"), ("pid", "pname", "age", "gender")).columns == ["pid", "pname", "gender"]
    with pytest.raises(ValueError):
        project_declared(flat.drop("pid"), ("pid", "pname", "age", "gender"))


def test_rows_that_share_a_hash_are_no_copies(spark):
    """Hashes skip NULLs, so these rows differ only in where the NULL stands; a negative zero equals zero."""
    rows = [("a", None, 1.0), (None, "a", 1.0), ("b", "b", 0.0), ("b", "b", -0.0), (None, None, None), (None, None, None)]
    flat = spark.createDataFrame(rows, "x string, y string, z double")
    found = {tuple(r) for r in duplicate_rows(flat, ("x", "y", "z")).collect()}
    assert found == {("b", "b", 0.0, 2), (None, None, None, 2)}
