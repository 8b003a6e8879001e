"""A text-quality classifier learned from positive and unlabelled documents.

Trusted good documents and plain unlabelled text are enough when the share of good text
can be estimated: the risk on negatives is the risk on unlabelled text less the part that
positives contribute. That difference is kept from going below zero, where it would
reward overfitting (the non-negative unbiased risk). The model is linear over measures of
the whole text, so it is small enough to ship to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import table

# Documents the model is fitted on, at most, of each kind.
SAMPLE_ROWS = 10_000
FOLDS, HELD_OUT_FOLD = 3, 1
STEPS, STEP_SIZE, DECAY = 400, 0.05, 1e-4

ASCII = 128
N_MEASURES = ASCII + 9


def measures(text: bytes) -> np.ndarray:
    """Shares of each ASCII character, and how varied words, word pairs and lines are.
    Zeros for an empty text."""
    found = np.zeros(N_MEASURES, np.float32)
    words = text.split()
    if not words:
        return found
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    n = len(words)
    found[:ASCII] = np.sqrt(counts[:ASCII] / len(text))
    found[ASCII:] = (
        counts[65:91].sum() / max(1, counts[65:91].sum() + counts[97:123].sum()),
        counts[ASCII:].sum() / len(text),
        len(text) / n / 10,
        np.log1p(n) / 10,
        len(set(words)) / n,
        len(set(zip(words, words[1:]))) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)) / 10)
    return found


def _measured(text: pa.Array) -> np.ndarray:
    return np.stack([measures(t.as_py() or b"") for t in text.cast(pa.binary())])


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative unbiased risk, with logistic loss.

    ``prior`` is the share of positives in ``unlabelled``. Without rows of either kind the
    model only knows the prior.
    """
    if not len(positive) or not len(unlabelled):
        return np.zeros(N_MEASURES), float(np.log(prior / (1 - prior)))
    centre, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    good, mixed = ((np.clip((x - centre) / spread, -8, 8)) for x in (positive, unlabelled))
    good, mixed = (np.hstack([x, np.ones((len(x), 1))]) for x in (good, mixed))
    weights, mean, square = np.zeros(N_MEASURES + 1), 0.0, 0.0
    for step in range(1, STEPS + 1):
        on_good, on_mixed = good @ weights, mixed @ weights
        as_negative = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_good).mean()
        slope_negative = (mixed.T @ _sigmoid(on_mixed) / len(mixed)
                          - prior * good.T @ _sigmoid(on_good) / len(good))
        if as_negative >= 0:
            slope = slope_negative - prior * good.T @ _sigmoid(-on_good) / len(good)
        else:
            slope = -slope_negative
        slope = slope + DECAY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights = weights - STEP_SIZE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    scaled = weights[:-1] / spread
    return scaled, float(weights[-1] - centre @ scaled)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives in ``unlabelled``, from those two alone.

    Above any score, unlabelled text holds at least its positives. So the share of unlabelled
    text there, by the share of positives there, is no less than the prior, and comes near it
    where hardly any negatives score as high. The smallest such ratio is taken, with a margin
    for chance. Scores come from a model that was fitted on the other half of the rows.
    """
    if min(len(positive), len(unlabelled)) < 4:
        return 0.5
    weights, bias = fit(positive[::2], unlabelled[::2], 0.5)
    good, mixed = (np.sort(x[1::2] @ weights + bias) for x in (positive, unlabelled))
    good_above = 1 - np.arange(len(good)) / len(good)
    mixed_above = 1 - np.searchsorted(mixed, good) / len(mixed)
    margin = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(mixed) ** -0.5)
    best = np.argmin((mixed_above + margin) / good_above)
    return float(np.clip(mixed_above[best] / good_above[best], 0.01, 0.99))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _sample(docs: DataFrame, ids: DataFrame, n: int) -> np.ndarray:
    """Measures of at most ``n`` documents, those with the lowest id hashes. Of
    documents that repeat an id, those beyond twice that number are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = pa.array(list(_measured(batch.column("text"))), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([rows], names=["measures"])

    chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    texts = (docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
             .mapInArrow(run, "measures array<float>"))
    rows = texts.limit(2 * n).toArrow().column("measures").to_pylist()
    return np.array(rows, np.float64).reshape(-1, N_MEASURES)


def fold(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``held_out``, ``score`` (0 to 1, higher is better)
    and ``predicted``.

    Learns from ``labels(doc_id, quality)`` outside the held-out fold, from at most
    ``sample_rows`` positives and as many unlabelled documents. Positives are the ids whose labels
    are all 1; no other label is used. Null ids are never learned from, and an empty text is
    scored as a text without any measures. Repeated rows get a row each; an empty table gives none.
    """
    known = (labels.where((fold() != HELD_OUT_FOLD) & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    texts = docs.select("doc_id", "text")
    positive = _sample(texts, known.where("quality = 1").select("doc_id"), sample_rows)
    unlabelled = _sample(texts, docs.where(fold() != HELD_OUT_FOLD).select("doc_id"), sample_rows)
    weights, bias = fit(positive, unlabelled, estimate_prior(positive, unlabelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = _sigmoid(_measured(batch.column("text")) @ weights + bias)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("held_out"), pa.array(scores),
                     pa.array((scores >= 0.5).astype(np.int32))],
                    names=["doc_id", "held_out", "score", "predicted"])

    held_out = F.coalesce(fold() == HELD_OUT_FOLD, F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text").mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int")


def quality_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn text quality from the labels and score every document."""
    return score_quality(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
