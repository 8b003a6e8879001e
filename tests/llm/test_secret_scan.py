"""The secret scan against plain regular expressions and entropies computed window by window.

All passwords, keys and tokens here are made up for the test.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter

from marketlake.llm import secret_scan

ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def plain_spans(text):
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[1]) >= 8]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    for m in re.finditer(secret_scan.LONG_STRING, text):
        if re.search(secret_scan.MIXED, m[0]) and not any(re.search(p, m[0]) for p in secret_scan.ALLOWED):
            bits = next(bits for letters, bits in secret_scan.CLASSES if set(m[0]) <= set(letters))
            random_at = [i for i in range(len(m[0]) - 19) if entropy(m[0][i:i + 20]) >= bits - 1e-9]
            if random_at:
                spans.append((m.start() + random_at[0], 3, m.start() + random_at[-1] + 20, "entropy"))
    return [(start, stop, kind) for start, _, stop, kind in sorted(spans)]


def entropy(window):
    return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS hex", "2 AS long")
    return [[tuple(s) for s in r["secrets"]] for r in secret_scan.find_secrets(docs).orderBy("doc_id").collect()]


def test_equals_plain_scan(spark):
    draw = random.Random(4)
    pieces = ["password=", "API_KEY: '", "token =", "Secret\":", "AKIA", "é漢\U0001f600 ", "\n", " ", "hunter2", "example",
              "AKIAABCDEFGHIJKL", "/usr/lib/python3/dist-packages/site", "passwd=token:abcdefgh1"]
    alphabets = ["0123456789abcdef", "ABCDEF0123456789", string.ascii_letters + string.digits, "ab1", "+/=_-" + string.ascii_letters]
    texts = ["".join(draw.choice(pieces) if draw.random() < 0.6
                     else "".join(draw.choices(draw.choice(alphabets), k=draw.choice([3, 8, 19, 20, 33, 90])))
                     for _ in range(draw.randint(1, 30))) for _ in range(300)]
    assert found(spark, texts) == [plain_spans(t) for t in texts]


def test_random_strings_and_harmless_ones(spark):
    key = hashlib.sha512(b"made up").hexdigest().upper()[:24]
    harmless = ["see /home/user/projects/2024/notes/of/the/week", "id 123e4567-e89b-42d3-a456-426614174000",
                "key EXAMPLE" + key, "a" * 30 + "1", "Donaudampfschifffahrtsgesellschaft"]
    spans = found(spark, [f"my key is {key}.", *harmless])
    assert spans == [[(10, 34, "entropy")], *[[]] * len(harmless)]


def test_odd_and_long_texts(spark):
    many = "token=abcdefgh é" * 3000
    long = "xb1" * 30_000
    assert found(spark, [None, "", many, long]) == [[], [], plain_spans(many), []]
    docs = spark.createDataFrame([(None, "token=abcdefgh")] * 2, "doc_id long, text string")
    assert [r["doc_id"] for r in secret_scan.find_secrets(docs).collect()] == [None, None]
    assert secret_scan.find_secrets(docs.where("false")).count() == 0
