"""Stretches of text that repeat themselves: the same words over and over with one period.

A run with period ``q`` has equal words at distance ``q`` all along, so it shows as an
unbroken diagonal at lag ``q`` when the text is laid against itself. How long that diagonal is
at least follows from the shortest run that counts. So for each band of lags, the k-grams of
such a length that every diagonal holds one at an evenly spaced place are indexed, and pairs of
their occurrences in the same document are extended both ways. Because only every s-th place
asks for partners, and only within the band, pairs grow with the text and not with the square
of a word's count, however often it repeats.

The texts of an Arrow batch are searched together as one array of word numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
MIN_REPEATS = 2
BATCH_WORDS = 2_000_000

# An odd multiplier for the hashes of k-grams, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def lag_bands(longest: int, min_words: int, min_repeats: int) -> Iterator[tuple[int, int, int]]:
    """``first lag, end, overlap``: each run with a lag in the band has a diagonal of at least
    ``overlap`` words. Bands double, but for the first, where ``min_words`` decides."""
    first, end = 1, max(2, min_words // min_repeats + 2)
    while first * min_repeats <= longest:
        overlap = min(max(min_words, min_repeats * q) - q for q in range(first, min(end, first + min_words)))
        yield first, end, overlap
        first, end = end, 2 * end


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return factors.cumprod(dtype=np.uint64)


class Repeats:
    """An index of repeated k-grams over word numbers, for growing k."""

    def __init__(self, words: np.ndarray, document: np.ndarray):
        self.document = document
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        (mixed * _powers(BASE, len(words))).cumsum(dtype=np.uint64, out=self.sums[1:])
        self.scale = _powers(BASE_INVERSE, len(words))
        self.places = np.arange(len(words))

    def pairs(self, k: int, step: int, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``place, lag`` of equal k-grams of one document, where the earlier place is a
        multiple of ``step`` and ``first <= lag < end``. A rare pair may differ after all."""
        places = self.places[self.places + k <= len(self.document)]
        places = places[self.document[places] == self.document[places + k - 1]]
        grams = (self.sums[places + k] - self.sums[places]) * self.scale[places]
        # The document is part of the key, so copies elsewhere in the batch are no partners.
        grams ^= self.document[places].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
        order = np.argsort(grams, kind="stable")
        places, grams = places[order], grams[order]
        same = np.flatnonzero(grams[1:] == grams[:-1])
        repeated = np.union1d(same, same + 1)
        places, grams = places[repeated], grams[repeated]
        self.places = np.sort(places)  # longer k-grams repeat only where shorter ones do

        number = np.zeros(len(grams), np.int64)
        number[1:] = np.cumsum(grams[1:] != grams[:-1])
        span = len(self.document) + end
        keys = number * span + places
        asks = places % step == 0
        low = np.searchsorted(keys, keys[asks] + first)
        # A partner has the same k-gram, so its key lies before the next number's first.
        high = np.searchsorted(keys, np.minimum(keys[asks] + end, (number[asks] + 1) * span))
        counts = np.maximum(high - low, 0)
        starts = np.repeat(places[asks], counts)
        partner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return starts, places[partner] - starts


def _reach(words: np.ndarray, place: int, lag: int, stop: int, step: int) -> int:
    """The first place from ``place`` on, in direction ``step``, whose word differs from that
    ``lag`` words later; ``stop`` if there is none before it."""
    size = 32
    while place != stop:
        to = min(place + size, stop) if step > 0 else max(place - size, stop)
        here = slice(place, to, step) if to >= 0 else slice(place, None, step)
        there = slice(place + lag, to + lag, step) if to + lag >= 0 else slice(place + lag, None, step)
        differs = words[here] != words[there]
        if differs.any():
            return place + step * int(differs.argmax())
        place, size = to, size * 4
    return stop


def find_runs(words: np.ndarray, lengths: np.ndarray, min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows ``start, end, period`` of all maximal runs, by start and period. ``words`` holds the
    documents' word numbers one after the other, ``lengths`` how many each has."""
    ends = np.cumsum(lengths)
    document = np.repeat(np.arange(len(lengths)), lengths)
    index = Repeats(words, document)
    periods: dict[tuple[int, int], int] = {}
    covered_to = np.zeros(len(words), np.int64)  # of each place, where the longest run over it ends
    covered_by = np.ones(len(words), np.int64)  # and the period of that run
    for first, end, overlap in lag_bands(int(lengths.max(initial=0)), min_words, min_repeats):
        k = (overlap + 1) // 2
        places, lags = index.pairs(k, overlap - k + 1, first, end)
        # A lag that is a multiple of the period of a run around the pair has no run of its own.
        known = (covered_to[places] >= places + lags) & (lags % covered_by[places] == 0)
        places, lags = places[~known], lags[~known]
        order = np.lexsort((places, lags))
        lag_now, furthest = 0, 0  # on this lag, how far the diagonals found so far reach
        for place, lag in zip(places[order].tolist(), lags[order].tolist(), strict=True):
            if lag != lag_now:
                lag_now, furthest = lag, 0
            if place < furthest:
                continue
            if covered_to[place] >= place + lag and lag % covered_by[place] == 0:
                continue
            which = document[place]
            begin = int(ends[which] - lengths[which])
            furthest = _reach(words, place, lag, int(ends[which]) - lag, 1)
            start = _reach(words, place, lag, begin - 1, -1) + 1
            stop = furthest + lag
            if stop - start >= max(min_words, min_repeats * lag) and (start, stop) not in periods:
                periods[start, stop] = lag
                longer = covered_to[start:stop] < stop
                covered_by[start:stop][longer] = lag
                covered_to[start:stop][longer] = stop
        if not len(index.places):
            break
    found = [(start, stop, period) for (start, stop), period in periods.items()]
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def collapsed_words(n_words: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay when each run keeps its first period only."""
    changes = np.zeros(n_words + 1, np.int64)
    np.add.at(changes, runs[:, 0] + runs[:, 2], 1)
    np.add.at(changes, runs[:, 1], -1)
    return np.cumsum(changes[:-1]) == 0


def _searched(texts: list[bytes], min_words: int, min_repeats: int) -> tuple[list, list]:
    split = [text.split() for text in texts]
    numbers: dict[bytes, int] = {}
    lengths = np.array([len(words) for words in split], np.int64)
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in split for w in ws), np.int64, lengths.sum())
    runs = find_runs(words, lengths, min_words, min_repeats)
    stays = collapsed_words(len(words), runs)
    begins = np.cumsum(lengths) - lengths
    bounds = np.searchsorted(runs[:, 0], np.append(begins, len(words)))
    found, collapsed = [], []
    for i, ws in enumerate(split):
        own = runs[bounds[i]:bounds[i + 1]] - [begins[i], begins[i], 0]
        found.append([{"start": s, "length": e - s, "period": q} for s, e, q in own.tolist()])
        if found[-1]:
            ws = [ws[j] for j in np.flatnonzero(stays[begins[i]:begins[i] + lengths[i]])]
        collapsed.append(b" ".join(ws).decode())
    return found, collapsed


RUNS = "array<struct<start: long, length: long, period: long>>"
_RUNS_ARROW = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS,
                  batch_words: int = BATCH_WORDS) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``n_words``, its ``runs`` by start and period, and the
    ``collapsed`` text.

    Words are what ASCII white space separates, numbered from 0. A run is a stretch of at least
    ``min_words`` words and ``min_repeats`` periods that no neighbouring word extends; its
    ``period`` is the smallest one. Runs may overlap. In the collapsed text, whose words are
    joined by one blank, every run keeps its first period only. A null, empty or blank text has
    no words and no runs. Repeated rows and ids get a row each; an empty table gives none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("").cast(pa.binary()).to_pylist()
            start = 0
            while start < len(texts):
                stop, size = start, 0
                while stop < len(texts) and size < batch_words:
                    size += len(texts[stop]) // 2 + 1  # as many words at most
                    stop += 1
                found, collapsed = _searched(texts[start:stop], min_words, min_repeats)
                counts = [len(text.split()) for text in texts[start:stop]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start), pa.array(counts, pa.int64()),
                     pa.array(found, _RUNS_ARROW), pa.array(collapsed, pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])
                start = stop

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, n_words long, runs {RUNS}, collapsed string")
