"""The operators' results against plain Python over small made-up texts."""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from marketlake.llm import (byte_bpe, exact_dedup, license_scan, license_templates, line_dedup, mixing,
                            quality_model, quality_rules, simhash, token_counts)
from marketlake.llm.common import UPPER
from marketlake.llm.safe_split import long_pieces, word_pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture
def texts():
    """Made-up texts of few words, so that windows, lines and whole texts repeat."""
    rnd = random.Random(5)
    out = []
    for _ in range(120):
        words = [rnd.choice(["a", "Bé", "c#", "漢字", "d|", "E!"]) for _ in range(rnd.randint(0, 60))]
        out.append("".join(w + rnd.choice([" ", "  ", "\n", "\t"]) for w in words) * rnd.choice([1, 1, 2]))
    return [*out, *(t.swapcase() for t in out[:20])]


def test_quality_measures(docs, texts):
    got = {r.doc_id: tuple(r)[1:] for r in quality_rules.measured(docs(list(enumerate(texts)))).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        places = defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k:k + 8])].append(k)
        covered = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(8)}
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                          len(lines) - len(set(lines)), len(covered))


def test_exact_dedup(docs, texts):
    low = str.maketrans(UPPER, UPPER.lower())
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text.translate(low)].append(i)
    for bits in (1 << 20, 1 << 15):  # few bits send more rows the grouped way, with equal results
        for r in exact_dedup.group_equal_texts(docs(list(enumerate(texts))), bits).collect():
            normal = texts[r.doc_id].translate(low)
            same = groups[normal]
            assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
            assert r.text_sha256 == hashlib.sha256(normal.encode()).hexdigest()


def test_mixing_targets(docs):
    rnd = random.Random(2)
    rows = [(i, "w " * rnd.randint(1, 9), s) for i, s in enumerate(["a"] * 3000 + ["b"] * 400 + ["c"] * 60 + [None] * 500)]
    report = mixing.mix_report(docs(rows)).collect()
    taken = Counter()
    for r in report:
        taken[r.target, r.source_size] += r.taken
        assert r.taken <= 3 * r.size
    assert len(taken) == 4 and abs(sum(target for target, _ in taken) - sum(r.size for r in report)) < 1e-6
    for (target, size), words in taken.items():
        assert abs(words - target) <= 9 and target <= 3 * size
    assert sum(target == 3 * size for target, size in taken) == 2  # b and c are capped


def test_repeated_lines(docs):
    def one_edit(a, b):
        start = len(os.path.commonprefix([a, b]))
        end = len(os.path.commonprefix([a[start:][::-1], b[start:][::-1]]))
        return max(len(a), len(b)) - start - end <= 1

    rnd = random.Random(3)
    base = ["".join(rnd.choice("abcdé 漢") for _ in range(n)) for n in (1, 5, 30, 31, 32, 33, 63, 64, 65, 96, 200) * 3]
    rows = []
    for i in range(120):
        lines = []
        for _ in range(3):
            line = rnd.choice(base)
            for _ in range(rnd.choice([0, 1, 1, 2])):
                at, kind = rnd.randrange(len(line) or 1), rnd.random()
                line = line[:at] + ("" if kind < .33 else rnd.choice("abé")) + line[at + (kind < .66):]
            lines.append(line)
        rows.append((i, "\n".join(lines)))
    placed = [((i, n), line.strip()) for i, t in rows for n, line in enumerate(t.split("\n")) if line.strip()]
    got = {(r.doc_id, n) for r in line_dedup._without_repeats(docs(rows)).select("doc.doc_id", "removed").collect()
           for n in r.removed}
    assert got == {at for at, line in placed if any(
        before < at and (line == other or min(len(line), len(other)) >= 32 and one_edit(line, other))
        for before, other in placed)}


def test_documents_with_short_lines_of_their_own_stay(docs):
    notice = "This long notice stands in every one of the texts."
    rows = [(1, notice), (2, f"{notice}\nA short line."), (3, f"{notice}\n \n"), (4, notice)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs(rows)).collect()}
    assert got == {1: notice, 2: "A short line."}


def test_simhash_fingerprints_and_pairs(spark, texts):
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        votes = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
        assert simhash.text_fingerprint(text.encode()) == sum(1 << b for b in votes if 2 * votes[b] > len(shingles))
    rng = np.random.default_rng(1)
    marks = [rng.integers(-2**63, 2**63 - 1, 100)]
    for _ in range(3):
        marks.append(marks[-1] ^ (np.int64(1) << rng.integers(0, 64, 100)))
    marks = np.unique(np.concatenate(marks)).tolist()
    near = {(a, b) for a in marks for b in marks if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    found = simhash.near_pairs(spark.createDataFrame([(m,) for m in marks], "fingerprint long"))
    assert {tuple(r) for r in found.collect()} == near


def test_safe_splits_keep_the_tokens(ranks):
    bpe = byte_bpe.ByteBpe(ranks, piece_chars=3)
    count = token_counts.piece_counter(os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json"))
    rnd = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "The", "é", "漢", "12", "'s", "...", "<|endoftext|>", "\xa0", "​", "\x1c", "\x85"]
    for _ in range(2000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 12)))
        assert "".join(word_pieces(text)) == "".join(long_pieces(text, 3)) == text
        assert sum(count(word_pieces(text))) == count([text])[0]
        assert [i for ids in bpe.encode(text) for i in ids] == bpe.by_pattern.encode_ordinary(text)
    text = "a" + " \n" * 1_000_000 + "b"  # longer than the library's pattern matching bears
    assert b"".join(map(bpe.decode, bpe.encode(text))) == text.encode()


def test_quality_model_on_held_out_documents(spark, docs):
    rnd = random.Random(4)
    rows = [(i, " ".join(rnd.choice(["plain", "words", "of", "prose."]) + ("$$$" if i % 5 == 0 else "")
                         for _ in range(30))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(0, 600, 2)], "doc_id long, quality int")
    scored = [r for r in quality_model.score_quality(docs(rows), labels).collect() if r.held_out]
    assert sum(r.predicted == (r.doc_id % 5 != 0) for r in scored) >= 0.95 * len(scored)


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a/x.py", "print('no notice here')"), ("a/b/c/y.py", None), ("z.py", "# Licensed under CC BY-NC 4.0.\ncode")],
        "path string, text string")
    got = {r.path: (r.licence, r.found_in) for r in license_scan.scan_licences(files).collect()}
    assert got["a/x.py"] == ("MIT", "") and got["a/b/c/y.py"] == ("Apache-2.0", "a/b")
    assert got["z.py"] == ("CC-BY-NC-4.0", "z.py")


# The header of a file made up for the test.
GNU_HEADER = """# Copyright (C) 2011 The authors of the example
#
# This program is free software{0} you can redistribute it and/or modify
# it under the terms of the GNU {1} as published by
# the Free Software Foundation{0} either version {2} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {1} for more details.
#
# You should have received a copy of the GNU {1}
# along with this program.  If not, see <http://www.gnu.org/licenses/>.

import os
"""


def test_licences_worded_alike_get_their_own_names():
    matcher = license_scan.Matcher(1000, {"the": 900, "of": 900, "2": 300, "3": 200, "license": 100})
    for name, version, spdx in [
            ("General Public License", "2", "GPL-2.0"), ("General Public License", "3", "GPL-3.0"),
            ("Lesser General Public License", "2.1", "LGPL-2.1"), ("Lesser General Public License", "3", "LGPL-3.0"),
            ("Affero General Public License", "3", "AGPL-3.0")]:
        for mark in ";:":
            cosine, found = matcher.best(GNU_HEADER.format(mark, name, version))
            assert found == spdx and cosine >= license_scan.MIN_COSINE
    texts = [*license_templates.LICENCE_TEXTS,
             *((spdx, text) for spdx, text in license_templates.TEMPLATES if spdx.startswith("BSD"))]
    for spdx, text in texts:
        for width in (72, 10_000):
            own = "Copyright (c) 2011, the authors of the example\n\n" + "\n".join(textwrap.wrap(text, width))
            cosine, found = matcher.best(own)
            assert found == spdx and cosine >= license_scan.MIN_COSINE
