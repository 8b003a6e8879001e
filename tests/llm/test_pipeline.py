"""The corpus pipeline from raw documents to tokens."""

import hashlib
import random

import corpus_pipeline


def test_stages_take_effect(spark, docs, tmp_path):
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("lo", "mi", "ta", "re", "su", "ka") for b in ("na", "vel", "dor", "pin", "quo", "ster")]

    def prose():
        return "\n".join(" ".join(draw.choices(words, k=12)).capitalize() + "." for _ in range(8))

    good = {i: prose() for i in range(1, 13)}
    shared = "Every single one of these documents ends with the very same sentence."
    texts = good | {i: good[i] + "\n" + shared for i in (3, 4)}
    texts |= {20: "buy now " * 60, 21: None, 22: good[5].replace("\n", " \n")}
    texts[6] += "\nHome | Products | News | Contact"
    docs([(i, t, "web") for i, t in texts.items()]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(good)  # the junk, the null text and the copy are gone
    expected = good | {3: texts[3]}  # the repeated line stays where it comes first
    assert {i: r["decoded_sha256"] for i, r in found.items()} == {
        i: hashlib.sha256(t.encode()).hexdigest() for i, t in expected.items()}
