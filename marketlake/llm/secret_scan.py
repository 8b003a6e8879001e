"""Secrets in texts: passwords, access keys and tokens that should not be trained on.

Three kinds are found by their form: values assigned to a telling name, cloud access keys,
and long hexadecimal strings. Other secrets look like nothing but chance, so long strings are
also measured: a window slides over each one, and the Shannon entropy of the window's
characters follows from their counts, which change by one character in and one out. Each class
of strings has its own threshold, because few different characters give less entropy.
An allow-list spares strings that are known to be harmless.

Everything is computed inside the row with built-in functions, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import table

ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
ASSIGNED_MIN = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_STRING = r"[0-9a-f]{32,}"

WINDOW = 20
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}"
# Words and numbers joined by signs, such as paths, have no letter next to a digit.
MIXED = r"[A-Za-z][0-9]|[0-9][A-Za-z]"
# Character classes, the narrowest first: alphabet, and the bits per character from which a
# window counts as random. 20 random characters have about 3.4 bits if there are 16 to
# draw from, and about 4.1 if there are 62 or more.
CLASSES = [
    ("0123456789abcdef", 3.0),
    ("0123456789ABCDEF", 3.0),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 3.7),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-", 3.8),
]
# Harmless strings: examples and placeholders, alphabets in order, and UUIDs, which name things.
ALLOWED = (
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]",
    r"(?i)abcdefgh|01234567",
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
)

# Places of the matches with the lengths ``gaps`` (before each) and ``sizes``. They are added up
# 500 at a time, so that a long list isn't copied once per match.
_PLACES = """
aggregate(
  sequence(1, size(lengths), 500),
  named_struct('at', 0, 'spans', cast(array() AS array<array<struct<start: int, stop: int>>>)),
  (done, first) -> transform(
    array(aggregate(
      slice(lengths, first, 500),
      named_struct('at', done.at, 'spans', cast(array() AS array<struct<start: int, stop: int>>)),
      (f, l) -> named_struct('at', f.at + l.gap + l.match, 'spans', concat(
        f.spans, array(named_struct('start', f.at + l.gap, 'stop', f.at + l.gap + l.match)))))),
    part -> named_struct('at', part.at, 'spans', concat(done.spans, array(part.spans))))[0],
  done -> flatten(done.spans))
"""

# Where the first window of a string with little enough weight begins, and where the last one
# ends. A window's entropy is log2(window) less its weight, the sum of n * log2(n) over the
# counts n of its characters, by its length.
_RANDOM_PART = """
aggregate(
  zip_with(s.codes, slice(concat(array_repeat(0, {window}), s.codes), 1, size(s.codes)),
           (enters, leaves) -> named_struct('enters', enters, 'leaves', leaves)),
  named_struct('n', 0, 'counts', array_repeat(0, s.n_codes), 'weight', 0D,
               'first', cast(NULL AS int), 'last', cast(NULL AS int)),
  (w, c) -> transform(
    array(CASE WHEN c.enters = c.leaves THEN w.weight
               ELSE w.weight + {weights}[w.counts[c.enters - 1] + 1] - {weights}[w.counts[c.enters - 1]]
                    + CASE WHEN c.leaves = 0 THEN 0D
                           ELSE {weights}[w.counts[c.leaves - 1] - 1] - {weights}[w.counts[c.leaves - 1]] END END),
    weight -> named_struct(
      'n', w.n + 1,
      'counts', CASE WHEN c.enters = c.leaves THEN w.counts
                     ELSE transform(w.counts, (n, i) -> n + int(i + 1 = c.enters) - int(i + 1 = c.leaves)) END,
      'weight', weight,
      'first', CASE WHEN w.n + 1 >= {window} AND weight <= s.most THEN coalesce(w.first, w.n + 1 - {window})
                    ELSE w.first END,
      'last', CASE WHEN w.n + 1 >= {window} AND weight <= s.most THEN w.n + 1 ELSE w.last END))[0])
"""


def with_matches(df: DataFrame, name: str, pattern: str, group: int = 0) -> DataFrame:
    """Add ``name``: the matches of the pattern in ``text``, with ``start`` and ``stop`` in code
    points and the ``string`` of the group. The gaps are what splitting by the pattern leaves."""
    text = F.col("text")
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    strings = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else F.col("matches")
    lengths = F.zip_with(F.slice(F.split(text, pattern), F.lit(1), F.size("matches")), "matches",
                         lambda gap, match: F.struct(F.char_length(gap).alias("gap"),
                                                     F.char_length(match).alias("match")))
    found = F.size("matches") > 0
    return (df.withColumn("matches", F.when(text.rlike(pattern), matches).otherwise(F.array()))
            .withColumn("strings", F.when(found, strings))
            .withColumn("lengths", F.when(found, lengths))
            .withColumn(name, F.when(found, F.zip_with(
                F.expr(_PLACES), "strings", lambda place, string: F.struct(
                    place["start"].alias("start"), place["stop"].alias("stop"), string.alias("string")))))
            .drop("matches", "strings", "lengths"))


def measured_strings(strings: Column, allowed: Sequence[str], window: int) -> Column:
    """The strings to measure, without harmless ones: each character's number in the alphabet of
    the string's class, and the most weight that a random window of that class has."""
    def measured(string: Column) -> Column:
        text = string["string"]
        classes = [F.when(F.translate(text, letters, "") == "", F.struct(
            F.lit(letters).alias("alphabet"),
            F.lit(window * (math.log2(window) - bits) + 1e-9).alias("most"))) for letters, bits in CLASSES]
        return F.struct(string["start"].alias("start"), text.alias("text"), F.coalesce(*classes).alias("class"))

    def coded(s: Column) -> Column:
        characters = F.slice(F.split(s["text"], ""), F.lit(1), F.char_length(s["text"]))
        return F.struct(s["start"].alias("start"), s["class"]["most"].alias("most"),
                        F.char_length(s["class"]["alphabet"]).alias("n_codes"),
                        F.transform(characters, lambda c: F.instr(s["class"]["alphabet"], c)).alias("codes"))

    def suspect(s: Column) -> Column:
        return reduce(and_, [~s["string"].rlike(pattern) for pattern in allowed], s["string"].rlike(MIXED))

    candidates = F.filter(strings, suspect)
    return F.transform(F.transform(candidates, measured), coded)


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``secrets``, an array of ``start, stop, kind`` in code
    points, ``stop`` exclusive, by start and then kind.

    Kinds: ``assign`` (the whole assignment), ``access`` and ``hex`` by their form, whatever the
    allow-list says; ``entropy``, the random part of any long string that no pattern in
    ``allowed`` matches. A string may be found as several kinds. A null or empty text has no
    secrets. Repeated rows and ids get a row each; an empty table gives none.
    """
    weights = "array(" + ", ".join(f"{n * math.log2(n) if n else 0.0!r}D" for n in range(window + 1)) + ")"
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for name, pattern, group in (("assign", ASSIGNED, 1), ("access", ACCESS_KEY, 0), ("hex", HEX_STRING, 0),
                                 ("long", LONG_STRING, 0)):
        rows = with_matches(rows, name, pattern, group)
    rows = (rows.withColumn("assign", F.filter("assign", lambda m: F.char_length(m["string"]) >= ASSIGNED_MIN))
            .withColumn("long", measured_strings(F.col("long"), allowed, window))
            .withColumn("long", F.expr("transform(long, s -> struct(s.start AS start, "
                                       f"{_RANDOM_PART.format(window=window, weights=weights)} AS part))"))
            .withColumn("entropy", F.expr(
                "transform(filter(long, s -> s.part.first IS NOT NULL), s -> struct("
                "s.start + s.part.first AS start, s.start + s.part.last AS stop))")))
    kinds = [_as_kind(order, kind) for order, kind in enumerate(("assign", "access", "hex", "entropy"))]
    return rows.select("doc_id", F.transform(F.array_sort(F.concat(*kinds)), lambda m: F.struct(
        m["start"].alias("start"), m["stop"].alias("stop"), m["kind"].alias("kind"))).alias("secrets"))


def _as_kind(order: int, kind: str) -> Column:
    """The spans in column ``kind``, with the kind's place in the order of kinds."""
    return F.coalesce(F.transform(kind, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), m["stop"].alias("stop"),
        F.lit(kind).alias("kind"))), F.array())


def _of_kind(kind: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"] == kind)


def secret_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: how many of each form, and their places."""
    found = find_secrets(table(spark, source_dir, "documents"))

    def joined(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    by_form = F.filter("secrets", lambda s: s["kind"] != "entropy")
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined(by_form).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
