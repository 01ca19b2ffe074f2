"""Secrets and licences. All secrets and paths are made up for the tests."""

from __future__ import annotations

import random
import re
import string

from starmart.llm.licence_scan import TEMPLATES, page_files, scan_licences
from starmart.llm.secret_scan import find_secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def _known(text):
    text = text or ""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(spans + [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_known_formats_and_random_strings(make_docs, odd_texts):
    rng = random.Random(7)
    key = lambda n, of=string.ascii_letters + string.digits: "".join(rng.choices(of, k=n))
    many = " ".join(f"{rng.getrandbits(160):040x}" + rng.choice(["", "  package-lock/resolved-integrity-sum", " token=abcdefgh1"]) for _ in range(10_000))
    rows = odd_texts + [
        (99, many),
        (100, "é😀 password=abcdefgh1 token=x secret: 'abcdefghij' Token = \"ABCDEFGH.\""),
        (101, "token=secret: abcdefghijk apikey:12345678 API_KEY=1234567"),
        (102, f"AKIA{'A1' * 8} AKIAAKIA123 AKIAAKIA12345678 {'0a' * 16} {'0a' * 15} {'f' * 40}g"),
        (103, f"日本 {key(40)} and token={key(30)}"),
        (104, "internationalization_and_localization_of_software incomprehensibilities/and/counterrevolutionaries"),
        *[(200 + i, f"key {key(44)} end") for i in range(30)],
        *[(300 + i, "see pneumonoultramicroscopicsilicovolcanoconiosis-and-floccinaucinihilipilification") for i in range(30)],
    ]
    got = find_secrets(make_docs(rows)).collect()
    expected = sorted(repr((i, _known(t))) for i, t in rows)
    assert sorted(repr((r.doc_id, sorted((s.start, s.end, s.kind) for s in r.known))) for r in got) == expected
    found = {r.doc_id: [(s.start, s.end) for s in r.random] for r in got}
    assert found[103] == [(3, 43)] and not found[104] and not any(found[300 + i] for i in range(30))
    assert sum(found[200 + i] == [(4, 48)] for i in range(30)) >= 28
    assert find_secrets(make_docs(rows).where("false")).collect() == []


def test_licences_are_stated_or_inherited(spark):
    files = [
        ("h/en/LICENSE", "MIT\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
        ("h/en/a/b/x", "some text\nof no licence"), ("h/en/a/y", "title\nThis work is licensed under the GNU General Public License, version 3."),
        ("h/en/a/b/Z", None), ("h/de/x", "text about a software version"), ("h/en/c/t", "Licensed under CC BY-NC 4.0."), ("h/en/c/u", ""),
        ("h/en/c/u", ""), (None, "words"), ("", "words"), ("h/fr/v", "A licence to a version of the general public is not a notice at all"),
    ]
    docs = spark.createDataFrame([(p, t, "old", i) for i, (p, t) in enumerate(files)], "path string, text string, licence string, folder int")
    got = {(r.path, r.text): (r.licence, r.licence_from) for r in scan_licences(docs).collect()}
    assert [got[f] for f in files] == [
        ("MIT", "h/en/LICENSE"), ("MIT", "h/en/LICENSE"), ("GPL-3.0", "h/en/a/y"), ("MIT", "h/en/LICENSE"), (None, None),
        ("CC-BY-NC-4.0", "h/en/c/t"), ("CC-BY-NC-4.0", "h/en/c/t"), ("CC-BY-NC-4.0", "h/en/c/t"), (None, None), (None, None), (None, None),
    ]
    assert scan_licences(docs).count() == len(files) and scan_licences(docs.where("false")).count() == 0


def test_every_template_finds_itself(spark):
    files = spark.createDataFrame([(f"{i}/f", f"x\n{text}") for i, (_, text) in enumerate(TEMPLATES)], "path string, text string")
    got = {r.path: (r.licence, round(r.score, 6)) for r in scan_licences(files).collect()}
    assert got == {f"{i}/f": (name, 1.0) for i, (name, _) in enumerate(TEMPLATES)}


def test_variants_and_versions_are_told_apart(spark):
    program = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
    notices = {
        "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        f"{program} General Public License version 2 as published by the Free Software Foundation.": "GPL-2.0",
        f"{program} Affero General Public License": "AGPL", "Under the MIT.": "MIT", "Released under the Sunflower License.": None,
        "Licensed under the Apache License, Version 7.0.": None, "Chapter 3. Released under the MIT License.": "MIT",
    }
    files = spark.createDataFrame([(f"{i}/f", f"x\n{text}") for i, text in enumerate(notices)], "path string, text string")
    got = {r.text[2:]: r.licence for r in scan_licences(files).collect()}
    assert got == notices


def test_pages_become_files(spark):
    html = "<html><head><title>A <b>b</b></title><script>var t='</p>'</script></head><body><p>one\ntwo</p><!-- no --><p>three</body>"
    pages = spark.createDataFrame([(1, "https://h.org/en/7?x=1#top", html), (2, None, None)], "page_id long, url string, html string")
    assert [tuple(r) for r in page_files(pages).orderBy("page_id").collect()] == [(1, "h.org/en/7", "A b\none two\nthree"), (2, None, None)]
