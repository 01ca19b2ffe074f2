"""Secrets in texts: known formats, and strings too random to be words.

Known formats are found by pattern. Other long strings of letters, digits and
signs go through a battery of randomness tests over the alphabet of their
encoding: is each character equally likely (chi-squared), do high and low
characters alternate as in noise (runs), and are neighbours unrelated (serial
correlation). A string that passes as random is reported; the share of random
strings wrongly taken for words is held below MISSED within each class of
lengths, since short strings give the tests less to go by.

All of it is column expressions, so it runs inside Spark's own operators.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import stored_once

#: Kind of secret, a pattern that finds a valid one, the pattern whose matches are taken, the group that counts, its least length.
FORMATS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}""",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]{12}", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32}", r"[0-9a-f]{32,}", 0, 32),
)
RANDOM = ("random", r"[A-Za-z0-9+/_-]{20}", r"[A-Za-z0-9+/_-]{20,}", 0, 20)
#: The share of random strings that may be taken for words.
MISSED = 0.01
HEX = "0123456789abcdef"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: P-values are ranked in steps of a tenth of their order of magnitude, down to 1e-30.
STEPS, LEAST = 10, 30
PARTS = "array<struct<kind:string,place:int,gap:int,size:int,value:string>>"
SPAN = ("start", "end", "kind", "value")


def _parts(text: Column, kind: str, holds: str, pattern: str, group: int, least: int) -> Column:
    """All matches of one kind in order, each with its length and that of the text since the one before, in code points."""
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    part = lambda x, at: F.struct(
        F.lit(kind).alias("kind"), at.alias("place"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("size"),
        F.when(F.length(x["value"]) >= least, x["value"]).alias("value"))
    return F.when(text.rlike(holds), F.filter(F.transform(found, part), lambda x: x["size"].isNotNull())).otherwise(F.array()).cast(PARTS)


def _spans(parts: DataFrame) -> DataFrame:
    """One row per valid match: row, start, end, kind, value. A match starts after all earlier ones of its kind and the gaps before them."""
    upto = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto).cast("int"))
    return placed.where("value is not null").select("row", (F.col("end") - F.col("size")).alias("start"), "end", "kind", "value")


def _apart(spans: DataFrame) -> DataFrame:
    """The spans without long strings that touch a known format."""
    known, upto = F.col("kind") != RANDOM[0], (Window.unboundedPreceding, 0)
    before = F.max(F.when(known, F.col("end"))).over(Window.partitionBy("row").orderBy("start", "end", "kind").rowsBetween(*upto))
    after = F.min(F.when(known, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end"), F.desc("kind")).rowsBetween(*upto))
    touches = F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))
    return spans.withColumn("touches", touches).where(known | ~F.col("touches")).drop("touches")


def _tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds z."""
    return 1 / (1 + F.exp(F.least(0.07056 * z * z * z + 1.5976 * z, F.lit(200.0))))


def _counted(value: Column, alphabet: str) -> Column:
    """What the tests need to know of a string: its characters' squared numbers, and how neighbours relate."""
    chars, number = F.split(value, ""), lambda x: F.lit(x).cast("double")
    squares = F.aggregate(
        F.array_distinct(chars), number(0), lambda s, c: s + F.pow(F.size(F.filter(chars, lambda x: x == c)).cast("double"), F.lit(2.0))
    )
    places = F.transform(chars, lambda c: F.position(c, F.lit(alphabet)) - (len(alphabet) + 1) / 2)
    none = F.struct(number(None).alias("last"), number(0).alias("turns"), number(0).alias("product"))
    both = lambda s, x: F.coalesce(s["last"] * x, number(0))
    pairs = F.aggregate(places, none, lambda s, x: F.struct(
        x.cast("double").alias("last"), (s["turns"] + (both(s, x) < 0).cast("double")).alias("turns"), (s["product"] + both(s, x)).alias("product")))
    return F.struct(number(len(alphabet)).alias("size"), F.length(value).cast("double").alias("n"), squares.alias("squares"), pairs.alias("pairs"))


def with_randomness(strings: DataFrame, judged: Column) -> DataFrame:
    """Strings (value) with p, the chance that a random string of this length and encoding looks as regular; NULL for those not judged.

    Strings of hexadecimal digits in one case are judged over 16 characters, all
    others over the 64 of base64. The three tests are combined by Fisher's method.
    """
    value = F.col("value")
    is_hex = value.rlike("[0-9]") & value.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    counted = F.when(judged & is_hex, _counted(F.lower(value), HEX)).when(judged, _counted(F.translate(value, "-_", "+/"), BASE64))
    # A column of its own, as the formula below uses each number many times.
    strings = strings.withColumn("c", counted)
    size, n = F.col("c.size"), F.col("c.n")
    uneven = (size / n * F.col("c.squares") - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
    runs = F.abs(F.col("c.pairs.turns") - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = F.abs(F.col("c.pairs.product")) / ((size * size - 1) / 12) / F.sqrt(n - 1)
    half = F.greatest(-(F.log(_tail(uneven)) + F.log(2 * _tail(runs)) + F.log(2 * _tail(serial))), F.lit(0.0))
    return strings.withColumn("p", F.when(F.col("c").isNotNull(), F.exp(-half) * (1 + half + half * half / 2))).drop("c")


def _length_class(value: Column) -> Column:
    return F.floor(F.log2(F.length(value).cast("double"))).cast("int")


def word_limits(strings: DataFrame, missed: float = MISSED) -> dict[int, float]:
    """Per class of lengths, the p-value up to which strings (value, p) count as words.

    Benjamini and Hochberg's rule within each class: the largest p for which at
    most `missed` of the strings up to it are expected to be random. Only counts by
    class and step of p are gathered, whose number is fixed.
    """
    step = F.least(F.floor(-F.log10(F.greatest("p", F.lit(10.0**-LEAST))) * STEPS), F.lit(STEPS * LEAST)).cast("int")
    counts = strings.groupBy(_length_class(F.col("value")).alias("length"), step.alias("step")).count()
    upto = Window.partitionBy("length").orderBy(F.desc("step"))
    edge = F.pow(F.lit(10.0), -F.col("step") / STEPS)
    every = F.sum("count").over(Window.partitionBy("length"))
    ranked = counts.select("length", edge.alias("p"), (F.sum("count").over(upto) * missed / every).alias("allowed"))
    return {r["length"]: r["p"] for r in ranked.where("p <= allowed").groupBy("length").agg(F.max("p").alias("p")).collect()}


def find_secrets(docs: DataFrame, missed: float = MISSED) -> DataFrame:
    """One row per document: doc_id, known (spans of known formats) and random (spans of other random strings).

    docs needs doc_id and text; other columns are ignored. A span is (start, end,
    kind, value) in code points, its end exclusive. Matches of one kind do not
    overlap; those of different kinds may. A random string that touches a span of a
    known format is left out. A null text counts as empty. Repeated rows stay as they
    are. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    # The texts are read once; what follows works on their matches.
    found = stored_once(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*[_parts(text, *kind) for kind in (*FORMATS, RANDOM)]).alias("parts")
    ), "secrets")
    spans = _apart(_spans(found.select("row", F.inline("parts"))))
    judged = stored_once(with_randomness(spans, F.col("kind") == RANDOM[0]), "secret-spans")
    limits = word_limits(judged.where("p is not null"), missed)
    limit = reduce(lambda c, x: c.when(_length_class(F.col("value")) == x[0], F.lit(x[1])), limits.items(), F.when(F.lit(False), F.lit(0.0)))
    secrets = judged.where(F.col("p").isNull() | (F.col("p") > F.coalesce(limit, F.lit(0.0))))

    listed = lambda random: F.collect_list(F.when((F.col("kind") == RANDOM[0]) == random, F.struct(*SPAN)))
    by_row = secrets.groupBy("row").agg(listed(False).alias("known"), listed(True).alias("random"))
    some = lambda c: F.coalesce(c, F.array().cast(by_row.schema[c].dataType)).alias(c)
    return found.select("row", "doc_id").join(by_row, "row", "left").select("doc_id", some("known"), some("random"))
