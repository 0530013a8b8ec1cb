"""Periodic runs of words in texts, from the maximal pairs of an LCP-interval tree.

A run is a stretch of consecutive words that repeats with a smallest period, such as a
line printed over and over, and that no neighbouring word continues. It must be
``shortest`` words long and hold its period three times or more.

1. A run of length L and period q makes the L - q words at its start recur q words later,
   so some 16 words recur in it. Texts in which none do have no run.
2. The other texts' suffixes are sorted by prefix doubling; the ranks of all
   doublings give the common prefix of neighbouring suffixes.
3. The LCP-interval tree is walked bottom-up, joining neighbours from the longest common prefix
   to the shortest. An interval lists the places of its suffixes in text order, with the class of
   the word on their left. Two places from different parts have exactly the interval's
   prefix in common, so nothing continues them to the right; if their left words
   differ, nothing does to the left. Such a maximal pair of length l and distance
   d <= l / 2 is a run of length l + d and period d: no extension is needed.

With d <= l / 2 the two places of a run's smallest period are next to each other in the
interval, since a place between them would give a smaller period. So each
place that joins looks at its two neighbours only. Pairs at multiples of the period
span the same stretch and give way to the smallest.

Defined cases: a null or blank text has no words and no runs and collapses to an
empty text; repeated rows give equal rows; an empty table gives no rows. Only ``doc_id``
and ``text`` are read, so other columns cannot clash.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.words import mix, row_slices, text_buffers
from horizoncast.session import ship_package

SHORTEST = 24
#: Words that recur in every run: two thirds of the shortest.
SEED = 16
#: Stands for left words of several classes.
MANY = -2

RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


class Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def may_repeat(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text (a range of ``offsets``), whether any SEED words recur in it."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    seeds, width = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while width < SEED and len(seeds) > width:
        seeds = mix(seeds[:-width]) + seeds[width:]
        width *= 2
    inside = np.flatnonzero(text[: len(seeds)] == text[width - 1 :]) if width == SEED else np.zeros(0, np.int64)
    keys = mix(seeds[inside] + text[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    recurs = order[1:][keys[order[1:]] == keys[order[:-1]]]
    found = np.zeros(len(offsets) - 1, dtype=bool)
    found[text[inside[recurs]]] = True
    return found


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start of each suffix in sorted order, words that each shares with the one before it)."""
    n, width = len(words), 1
    ranks = [np.unique(words, return_inverse=True)[1]]
    while width < n and ranks[-1].max() < n - 1:
        later = np.zeros(n, dtype=np.int64)
        later[:-width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + later, return_inverse=True)[1])
        width *= 2
    order = np.argsort(ranks[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[level], -1)
        # Equal ranks inside the text are whole equal words: two suffixes never end alike.
        same = (rank[np.minimum(a, n)] == rank[np.minimum(b, n)]) & (np.maximum(a, b) < n)
        a[same] += 1 << level
        b[same] += 1 << level
    return order, np.append(0, a - order[:-1])


def runs_of(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in one text, by start, then period."""
    order, shared = suffix_order(words)
    left = [-1, *words.tolist()]
    joints = np.flatnonzero(shared >= SEED)
    joints = joints[np.argsort(-shared[joints], kind="stable")]
    order = order.tolist()
    places: dict[int, list[int]] = {}
    classes: dict[int, int] = {}
    first: dict[int, int] = {}
    last: dict[int, int] = {}
    found: dict[tuple[int, int], int] = {}
    for joint, length in zip(joints.tolist(), shared[joints].tolist()):
        # The interval that ends before the joint and the one that starts there, by their first suffix.
        low, high = first.pop(joint - 1, joint - 1), last.pop(joint, joint)
        large, small = places.pop(low, None) or [order[low]], places.pop(joint, None) or [order[joint]]
        kinds = classes.pop(low, left[large[0]]), classes.pop(joint, left[small[0]])
        if len(large) < len(small):
            large, small = small, large
        one_class = kinds[0] == kinds[1] != MANY
        if not one_class:
            for place in small:
                at = bisect_left(large, place)
                for other in large[max(0, at - 1) : at + 1]:
                    distance = abs(place - other)
                    if 2 * distance <= length and length + distance >= shortest and left[place] != left[other]:
                        run = min(place, other), length + distance
                        found[run] = min(distance, found.get(run, distance))
        if len(small) == 1:
            insort(large, small[0])
        else:
            large += small
            large.sort()
        first[high], last[low], places[low] = low, high, large
        classes[low] = kinds[0] if one_class else MANY
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def periodic_runs(spark: SparkSession, docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Runs of every text of ``docs`` (doc_id, text), and the text without their repetitions.

    Returns doc_id, runs (start and length in words, period) by start, then period,
    and collapsed: the words that no run repeats, joined by blanks. ``shortest`` is at least 24.
    """
    if shortest < SHORTEST:
        raise ValueError(f"runs shorter than {SHORTEST} words are not found")
    ship_package(spark)

    def collapse(batches):
        for batch in batches:
            for low, high in row_slices(batch.column(1)):
                data, offsets = text_buffers(batch.column(1).slice(low, high - low))
                data = data.tobytes()
                texts = [data[a:b].split() for a, b in zip(offsets, offsets[1:])]
                ends = np.cumsum([0, *map(len, texts)])
                numbers = Numbers()
                words = np.fromiter((numbers[w] for text in texts for w in text), np.int64, ends[-1])
                runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for i in np.flatnonzero(may_repeat(words, ends)):
                    runs[i] = runs_of(words[ends[i] : ends[i + 1]], shortest)
                    for start, length, period in runs[i]:
                        texts[i][start + period : start + length] = [b""] * (length - period)
                collapsed = [b" ".join(filter(None, text) if found else text) for text, found in zip(texts, runs)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low),
                     pa.array([[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs], RUNS),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its run of most repetitions and digests of all runs and of the collapsed text.

    Runs are compared by length / period exactly; the earlier start, then the smaller period, breaks ties.
    """
    def order(a, b):
        more = b.length * a.period - a.length * b.period
        return F.signum(F.when(more != 0, more).when(a.start != b.start, a.start - b.start).otherwise(a.period - b.period)).cast("int")

    best = F.get(F.array_sort("runs", order), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    return periodic_runs(spark, docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
