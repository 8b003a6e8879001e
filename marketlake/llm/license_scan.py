"""Finding the licence of every file in a tree of sources.

A notice, in a file's header or in a licence file, is compared with licence templates by
the cosine of their TF-IDF vectors; word weights come from counts over all files. A whole
file is compared with whole licence texts in the same way. A file
without a notice of its own has the licence of the nearest directory above it that holds
a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import stored
from marketlake.llm.license_templates import LICENCE_TEXTS, TEMPLATES

MIN_COSINE = 0.8
# Share of a line's words that templates use, from which it may be part of a notice.
NOTICE_SHARE = 0.6
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][\w.-]*)?$"

WORD = re.compile(r"[a-z]+(?:-[a-z]+)*|[0-9]+(?:\.[0-9]+)*")
VOCABULARY = frozenset(w for _, text in TEMPLATES for w in WORD.findall(text.lower()))
KNOWN_WORDS = VOCABULARY.union(w for _, text in LICENCE_TEXTS for w in WORD.findall(text.lower()))


def document_counts(files: DataFrame) -> tuple[int, dict[str, int]]:
    """The number of files, and in how many each template word occurs. One small row per
    word reaches the Spark driver."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD.pattern), F.lit(0)))
    used = F.filter(words, lambda word: word.isin(sorted(KNOWN_WORDS)))
    rows = (files.select(F.explode(used).alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).collect())
    return files.count(), {row["word"]: row["n"] for row in rows}


class Matcher:
    """Matches notices and whole texts to the templates by TF-IDF cosine."""

    def __init__(self, n_files: int, counts: dict[str, int]):
        self.weights = {w: math.log((1 + n_files) / (1 + counts.get(w, 0))) + 1 for w in KNOWN_WORDS}
        self.notices = self.by_word(TEMPLATES, whole=False)
        self.texts = self.by_word(LICENCE_TEXTS, whole=True)

    def by_word(self, templates: list[tuple[str, str]], whole: bool) -> dict[str, list[tuple[int, str, float]]]:
        """Per word, the templates that use it: number, licence and the word's weight there."""
        found = defaultdict(list)
        for i, (name, text) in enumerate(templates):
            for word, x in self.vector(WORD.findall(text.lower()), whole).items():
                found[word].append((i, name, x))
        return dict(found)

    def vector(self, words: list[str], whole: bool) -> dict[str, float]:
        """Unit vector of the words. Words that no template uses weigh as if in one file of
        a hundred, so that foreign text lowers the cosine. In a whole text the number of
        times counts by its logarithm, or all long texts would be alike in "the" and "of"."""
        rare = math.log(100)
        weights = {w: (1 + math.log(n) if whole else n) * self.weights.get(w, rare) for w, n in Counter(words).items()}
        norm = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / norm for w, x in weights.items()}

    def best(self, text: str) -> tuple[float, str | None]:
        """Highest cosine over the text and its notices, and that template's licence (of
        equal cosines the first by name)."""
        lines = [WORD.findall(line) for line in text.lower().split("\n")]
        found = (0.0, None)
        for words, whole in [*((n, False) for n in notices(lines)), ([w for line in lines for w in line], True)]:
            cosines = defaultdict(float)
            templates = self.texts if whole else self.notices
            for word, x in self.vector(words, whole).items():
                for i, name, y in templates.get(word, ()):
                    cosines[i, name] += x * y
            for (_, name), cosine in cosines.items():
                if (-cosine, name) < (-found[0], found[1] or ""):
                    found = (cosine, name)
        return found


def notices(lines: list[list[str]]) -> Iterator[list[str]]:
    """Word lists of the runs of lines that read like a licence notice, of the paragraphs
    in them, and of each such line alone."""
    run: list[list[str]] = []
    paragraph: list[list[str]] = []
    for words in [*lines, [], [""]]:
        like_notice = words and sum(w in VOCABULARY for w in words) >= NOTICE_SHARE * len(words)
        if like_notice:
            yield words
            run.append(words)
            paragraph.append(words)
            continue
        if len(paragraph) > 1:
            yield [w for line in paragraph for w in line]
        if words:
            if len(run) > max(1, len(paragraph)):
                yield [w for line in run for w in line]
            run = []
        paragraph = []


def own_licences(files: DataFrame) -> DataFrame:
    """``path, licence, cosine`` for every row of ``files(path, text)``; ``licence`` is null
    where no notice comes near enough to a template."""
    n_files, counts = document_counts(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(n_files, counts)
        for batch in batches:
            found = [matcher.best(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"),
                 pa.array([name if cosine >= MIN_COSINE else None for cosine, name in found], pa.string()),
                 pa.array([cosine for cosine, _ in found], pa.float64())],
                names=["path", "licence", "cosine"])

    return files.select("path", "text").mapInArrow(run, "path string, licence string, cosine double")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"(^|/)[^/]*$", "")


def scan_licences(files: DataFrame) -> DataFrame:
    """Per row of ``files(path, text)``: ``path, licence, cosine, found_in``.

    ``found_in`` is the file itself, or the directory whose licence file it inherits from;
    both it and ``licence`` are null where there is neither. A directory with several
    licence files takes the best match, of equal ones the first by path. A null text has no
    notice; a file without a path inherits nothing. Repeated rows get a row each.
    """
    own = stored(own_licences(files), "own-licences").withColumn("directory", _directory(F.col("path")))
    name = F.regexp_extract("path", r"[^/]*$", 0)
    granted = (own.where(name.rlike(LICENCE_FILE) & F.col("licence").isNotNull()).groupBy("directory")
               .agg(F.min(F.struct((-F.col("cosine")).alias("rank"), "path", "licence")).alias("best"))
               .select(F.col("directory").alias("above"), F.col("best.licence").alias("inherited")))
    # A directory's ancestors are its leading path parts, itself and the root included.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)),
                        lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    # Written first, so that Spark can split the join below where a directory has very many files.
    nearest = stored(own.select("directory").where("directory is not null").distinct()
               .select("directory", F.explode(F.array_distinct(above)).alias("above"))
               .join(granted, "above").groupBy("directory")
               .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("nearest")),
                     "nearest-licences")
    return own.join(nearest, "directory", "left").select(
        "path", F.coalesce("licence", "nearest.inherited").alias("licence"), "cosine",
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("nearest.above")).alias("found_in"))
