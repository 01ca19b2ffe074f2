"""Licences of files, from their own notices or from the nearest licence file above them.

Each line of a file is compared with the templates by the cosine of their TF-IDF
vectors, as far as both name the same licence, variant and version. A file whose own notices match keeps that licence. Any other file takes
the licence of the nearest directory above it that holds a licence file: one named
LICENSE, LICENCE, COPYING or NOTICE, or one whose title is itself a licence notice.

All of it is column expressions and joins, so it runs inside Spark's own operators.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import fresh_dir



def _commons() -> list[tuple[str, str]]:
    """Short and long notices of the Creative Commons licences."""
    names = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    issues = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
    found = []
    for kind in ("BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        long = "-".join(names[k] for k in kind.split("-"))
        for version, issue in issues.items():
            found.append((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}."))
            found.append((f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {long} {version} {issue} License."))
    return found


def _gnu() -> list[tuple[str, str]]:
    """Short and long notices of the GNU licences. A notice that states no version gives a name without one."""
    program = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    found = []
    for name, kind, versions in (
        ("GPL", "", ("1.0", "2.0", "3.0")), ("LGPL", "Library ", ("2.0",)), ("LGPL", "Lesser ", ("2.1", "3.0")), ("AGPL", "Affero ", ("3.0",)),
    ):
        full = f"GNU {kind}General Public License"
        found += [(name, f"This work is licensed under the {full}."), (name, f"{program} {full}")]
        for version in versions:
            v = version.removesuffix(".0")
            found += [(f"{name}-{version}", text) for text in (
                f"This work is licensed under the {full}, version {v}.", f"{program} {full}, version {v}.",
                f"{program} {full} as published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version.",
                f"Licensed under the {name}v{v}.", f"Licensed under {name} {version}.",
            )]
    return found


#: Licence identifiers and the wording of their notices.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under Apache 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "MIT License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Licensed under MPL 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *_commons(),
    *_gnu(),
)
#: How notices word the parts of a licence's identifier; versions are added below.
MARKS = {
    "apache": "apache", "bsd": "bsd", "bsl": "bsl|boost", "epl": "epl|eclipse", "isc": "isc", "mit": "mit", "mpl": "mpl|mozilla",
    "cc0": "cc0|cc zero", "cc": "cc|creative commons", "by": "by|attribution", "nc": "nc|non[- ]?commercial", "sa": "sa|share[- ]?alike",
    "nd": "nd|no[- ]?deriv(?:ative)?s?(?: works)?", "gpl": "gplv?|general public", "lgpl": "lgplv?|lesser|library general", "agpl": "agplv?|affero",
}
MARKS = {k: rf"(?<![a-z])(?:{v})(?![a-z])" for k, v in MARKS.items()}
VERSIONS = sorted({part for name, _ in TEMPLATES for part in name.split("-") if part[0].isdigit()})
MARKS |= {v: rf"(?<![0-9.]){re.escape(v.removesuffix('.0'))}(?:\.0)?(?!\.?[0-9])" for v in VERSIONS}
MATCH = 0.6
TOKEN = r"\p{L}+|[0-9]+(?:\.[0-9]+)*"
NAMED = r"(?i)^(licen[cs]e|copying|notice)([.-][^/]*)?$"


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))


def _template_tokens(text: str) -> Counter:
    return Counter(re.findall(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)*", text.lower()))


WORDS = sorted({w for _, text in TEMPLATES for w in _template_tokens(text)})


def _demands(licence: str, text: str) -> tuple[list[str], list[str]]:
    """The marks that a line must have to match a template, and those that it must not have."""
    parts = licence.lower().split("-")
    needs = [p for p in parts if p in MARKS and re.search(MARKS[p], text.lower())]
    variants = {"cc": ["nc", "sa", "nd"], "gpl": ["lgpl", "agpl"], "lgpl": ["agpl"], "agpl": ["lgpl"]}.get(parts[0], [])
    unversioned = VERSIONS if parts[0] in ("gpl", "lgpl", "agpl") and len(parts) == 1 else []
    return needs, [v for v in variants if v not in parts] + unversioned


def _weights(text: str, idf: dict[str, float]) -> dict[str, float]:
    """The TF-IDF vector of a template, of length 1."""
    vector = {w: k * idf[w] for w, k in _template_tokens(text).items()}
    length = math.sqrt(sum(x * x for x in vector.values()))
    return {w: x / length for w, x in vector.items()}


def cue(idf: dict[str, float], match: float) -> str:
    """A pattern that every lower-case line with a cosine of `match` or more to a template contains.

    The cosine is at most the length of that part of the template's vector whose words
    the line has. So the line has one of the template's rarest words, if all its other
    words together are shorter than `match`.
    """
    chosen = set()
    for _, text in TEMPLATES:
        rest = 1.0
        for w, x in sorted(_weights(text, idf).items(), key=lambda p: (-p[1], p[0])):
            if rest < match**2 * (1 - 1e-9):
                break
            chosen.add(w)
            rest -= x * x
    starts = {}
    for w in sorted(chosen):
        starts.setdefault(w[0], []).append(re.escape(w[1:]))
    letters = "|".join(f"{a}(?:{'|'.join(rest)})" for a, rest in starts.items() if not a.isdigit())
    numbers = "|".join(re.escape(w) for w in sorted(chosen) if w[0].isdigit())
    return "|".join(x for x in (letters and rf"(?<!\p{{L}})(?:{letters})(?!\p{{L}})", numbers and rf"(?<![0-9])(?:{numbers})(?![0-9])") if x)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def word_counts(line: Column) -> Column:
    """How often a line has each word of the templates, the sum of the squared counts of its other words, and the line."""

    def known(own: Column) -> Column:
        count = lambda w: F.size(F.filter(own, lambda x: x == w)).cast("double")
        return F.transform(F.array_distinct(own), lambda w: F.struct(w.alias("word"), count(w).alias("n")))

    def step(s: Column, w: Column) -> Column:
        n = F.when(s["word"] == w, s["n"] + 1).otherwise(F.lit(1.0))
        return F.struct(w.alias("word"), n.alias("n"), (s["squares"] + 2 * n - 1).alias("squares"))

    none = F.struct(F.lit("").alias("word"), F.lit(0.0).alias("n"), F.lit(0.0).alias("squares"))
    return _bound(tokens(line), lambda own: F.struct(
        _bound(F.filter(own, lambda w: w.isin(WORDS)), known).alias("known"),
        F.aggregate(F.array_sort(F.filter(own, lambda w: ~w.isin(WORDS))), none, step, lambda s: s["squares"]).alias("others"),
        F.lower(line).alias("line"),
    ))


def rarity(held: DataFrame) -> tuple[dict[str, float], float]:
    """Inverse document frequency of every word of the templates, and that of a word in no file. held lists each file's words."""
    n = held.count()
    files = {r.word: r["count"] for r in held.select(F.explode_outer("held").alias("word")).groupBy("word").count().collect()}
    idf = lambda k: math.log((n + 1) / (k + 1)) + 1
    return {w: idf(files.get(w, 0)) for w in WORDS}, idf(0)


def best_match(lines: Column, idf: dict[str, float], unseen: float, match: float) -> Column:
    """The highest cosine of `match` or more between a line and a template whose marks agree, as (score, licence), or null.

    lines holds word counts. No cosine exceeds the share of a line's length that the
    templates' words have, so only lines with a large enough share are compared.
    """
    constant = lambda value, kind: F.from_json(F.lit(json.dumps(value)), kind)
    rarities = constant(idf, "map<string,double>")
    squares = lambda line: F.aggregate(line["known"], F.lit(0.0), lambda s, w: s + F.pow(w["n"] * F.try_element_at(rarities, w["word"]), F.lit(2.0)))
    others = lambda line: line["others"] * unseen**2

    templates = []
    for licence, text in TEMPLATES:
        needs, bars = _demands(licence, text)
        weights = {w: x * idf[w] for w, x in _weights(text, idf).items()}
        templates.append({"licence": licence, "weights": weights, "needs": needs, "bars": bars})
    templates = constant(templates, "array<struct<licence:string,weights:map<string,double>,needs:array<string>,bars:array<string>>>")
    patterns = constant([{"mark": k, "pattern": v} for k, v in MARKS.items()], "array<struct<mark:string,pattern:string>>")

    def compare(line: Column) -> Column:
        marks = F.transform(F.filter(patterns, lambda p: F.regexp_like(line["line"], p["pattern"])), lambda p: p["mark"])
        agreeing = lambda own: F.filter(templates, lambda t: (F.size(F.array_except(t["needs"], own)) == 0) & ~F.arrays_overlap(t["bars"], own))
        dot = lambda t: F.aggregate(line["known"], F.lit(0.0), lambda s, w: s + w["n"] * F.coalesce(F.try_element_at(t["weights"], w["word"]), F.lit(0.0)))
        score = lambda norm: F.transform(_bound(marks, agreeing), lambda t: F.struct((dot(t) / norm).alias("score"), t["licence"].alias("licence")))
        return F.array_max(_bound(F.sqrt(squares(line) + others(line)), score))

    near = F.filter(lines, lambda x: squares(x) * (1 - match**2) * (1 + 1e-9) >= others(x) * match**2)
    near = F.filter(near, lambda x: F.size(x["known"]) > 0)
    return F.array_max(F.filter(F.transform(near, compare), lambda x: x["score"] >= match))


def scan_licences(files: DataFrame, match: float = MATCH) -> DataFrame:
    """files with licence, score (of its own notice), and licence_from: the path of the file that states it.

    files needs path and text, whose first line is its title; columns named like the
    new ones are replaced. Directories are separated by "/". A null text has no
    notices, and a null path inherits none. Among a file's notices and among the
    licence files of a directory the best score counts, then the later licence name, then
    the later path. Files without any licence get nulls. Repeated rows stay.
    """
    kept = [F.col(f"`{c}`") for c in files.columns if c not in ("licence", "score", "licence_from")]
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    held = files.select(F.array_intersect(tokens(F.coalesce("text", F.lit(""))), F.array(*map(F.lit, WORDS))).alias("held"))
    idf, unseen = rarity(held)
    near = cue(idf, match)
    best = lambda some: best_match(F.transform(F.filter(some, lambda x: F.lower(x).rlike(near)), word_counts), idf, unseen, match)
    stored = fresh_dir(files.sparkSession, "licences")
    files.select(F.struct(*kept).alias("file"), "path", best(lines).alias("own"), best(F.slice(lines, 1, 1)).alias("title")).write.parquet(stored)
    stated = files.sparkSession.read.parquet(stored)
    name, folder = F.element_at(F.split("path", "/"), -1), F.regexp_replace("path", "/?[^/]*$", "")
    holds = F.col("own").isNotNull() & (name.rlike(NAMED) | F.col("title").isNotNull())
    above = stated.where(holds).groupBy(folder.alias("folder")).agg(
        F.max(F.struct("own.score", "own.licence", F.col("path").alias("licence_from"))).alias("given")
    )
    parts = F.split(folder, "/")
    folders = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    needy = stated.where("own is null and path is not null").select("path").distinct()
    nearest = (
        needy.select("path", F.posexplode(folders).alias("depth", "folder"))
        .join(above, "folder").groupBy(F.col("path").alias("its_path")).agg(F.max(F.struct("depth", "given")).alias("near"))
    )
    own = F.col("own").isNotNull()
    return stated.join(nearest, (F.col("path") == F.col("its_path")) & ~own, "left").select(
        "file.*",
        F.coalesce("own.licence", "near.given.licence").alias("licence"),
        F.col("own.score").alias("score"),
        F.when(own, F.col("path")).otherwise(F.col("near.given.licence_from")).alias("licence_from"),
    )


def page_files(pages: DataFrame) -> DataFrame:
    """Web pages as files: page_id, path (host and path of the address) and text (the title, then one line per block)."""
    plain = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", " ")
    plain = F.regexp_replace(F.regexp_replace(plain, r"\s+", " "), r"(?i)</?(p|div|title|h[1-6]|li|ul|ol|br|tr|table|article|footer|nav|body|head)\b[^>]*>", "\n")
    plain = F.regexp_replace(F.regexp_replace(plain, "<[^>]*>", ""), r"\s*\n\s*", "\n")
    path = F.regexp_replace(F.regexp_replace("url", r"^[a-zA-Z]+://", ""), r"[?#].*$", "")
    return pages.select("page_id", path.alias("path"), F.regexp_replace(plain, r"^\s+|\s+$", "").alias("text"))
