"""Toxicity scores from FTRL-proximal logistic regression over hashed n-grams.

Features are the distinct words, word pairs and pairs with one word between
(skip-grams) of a whole text, hashed to a fixed number of coordinates. FTRL-
proximal gives each coordinate its own learning rate, and its L1 penalty leaves
few weights, which go to every worker. Words here are runs of letters and
digits, so "word," and "word" are one.

Defined cases: a null or empty text has no features and scores the intercept;
texts without labels are scored like others; with several labels for one
document the highest counts; without any labelled row every score is 0.5; an
empty table gives no rows. Only ``doc_id`` and ``text`` are read, so other
columns cannot clash and cannot influence a score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from horizoncast.llm.words import MARKS, SLICE_BYTES, mix, row_slices, word_hashes
from horizoncast.session import ship_package

FEATURE_BITS = 20
FOLDS = 5


@dataclass(frozen=True)
class FtrlSettings:
    """``documents`` bounds the labelled sample that the weights are fitted on.

    An n-gram in fewer than ``least_documents`` of them gets no weight.
    """

    documents: int = 20_000
    least_documents: int = 6
    passes: int = 5
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, coordinate) of every n-gram occurrence."""
    words, offsets = word_hashes(column, MARKS)
    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    rows, features = [text], [mix(words)]
    for gap, salt in ((1, 0x51), (2, 0x52)):
        same = text[gap:] == text[:-gap]
        rows.append(text[gap:][same])
        features.append(mix(mix(words[:-gap][same] + np.uint64(salt)) + words[gap:][same]))
    return np.concatenate(rows), (np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about a megabyte of text; their n-grams take some thirty times that."""
    return row_slices(column, SLICE_BYTES)


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique((rows << FEATURE_BITS) | features)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


class Ftrl:
    """FTRL-proximal logistic regression on sets of coordinates."""

    def __init__(self, settings: FtrlSettings, size: int = 1 << FEATURE_BITS):
        self.s = settings
        self.z = np.zeros(size + 1)  # the last coordinate is the intercept
        self.n = np.zeros(size + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n, s = self.z[at], self.n[at], self.s
        l1 = np.full(len(z), s.l1)
        l1[-1] = 0.0
        rate = (s.beta + np.sqrt(n)) / s.alpha + s.l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / rate)

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, len(self.z) - 1)
        w = self.weights(at)
        gradient = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        grown = self.n[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.s.alpha * w
        self.n[at] = grown


def training_examples(batches: Iterable[pa.RecordBatch], least_documents: int) -> list[tuple[np.ndarray, int]]:
    """(coordinates, label) of every text in ``batches`` of (toxic, place, features), sorted by place and features.

    Copies of a row count once, and coordinates of fewer than ``least_documents`` texts are left out. All texts share
    one array: an object for each would take several times the memory, and the worker would keep it.
    """
    frequency = np.zeros(1 << FEATURE_BITS, dtype=np.int64)
    data, texts, last = bytearray(), [], None
    for batch in batches:
        for toxic, place, features in zip(*batch.columns):
            row = place.as_py(), features.as_py()
            if row != last:
                last = row
                frequency[np.frombuffer(row[1], dtype="<i4")] += 1
                texts.append((len(data) // 4, (len(data) + len(row[1])) // 4, toxic.as_py()))
                data += row[1]
    features, common = np.frombuffer(data, dtype="<i4"), frequency >= least_documents
    examples, end = [], 0
    for low, high, toxic in texts:
        kept = features[low:high][common[features[low:high]]]
        start, end = end, end + len(kept)
        features[start:end] = kept
        examples.append((features[start:end], toxic))
    return examples


def fold_of(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame,
                 settings: FtrlSettings = FtrlSettings()) -> dict[int, float]:
    """Non-zero weights by coordinate; coordinate 2**FEATURE_BITS is the intercept.

    ``labels`` holds doc_id and toxic. At most ``settings.documents`` labelled
    documents, in hash order, are used; their features meet in one task.
    """
    ship_package(spark)
    sample = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.documents)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")

    def extract(batches):
        for batch in batches:
            for low, high in _slices(batch.column(0)):
                rows, features = _distinct(*text_features(batch.column(0).slice(low, high - low)))
                ends = np.searchsorted(rows, np.arange(high - low + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(low, high - low), batch.column(2).slice(low, high - low),
                     pa.array([features[a:b].astype("<i4").tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    names=["toxic", "place", "features"])

    def train(batches):
        model, examples = Ftrl(settings), training_examples(batches, settings.least_documents)
        order = np.random.default_rng(0)
        for _ in range(settings.passes if examples else 0):
            for i in order.permutation(len(examples)):
                model.learn(*examples[i])
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int64()), pa.array(weights[kept])], names=["feature", "weight"])

    extracted = texts.select("text", F.col("toxic").cast("int"), F.xxhash64("doc_id").alias("place")).mapInArrow(
        extract, "toxic int, place long, features binary")
    # A shuffle, so that all tasks read documents and only features meet in one.
    fitted = extracted.repartition(1).sortWithinPartitions("place", "features").mapInArrow(train, "feature long, weight double")
    return {r.feature: r.weight for r in fitted.collect()}


def score_toxicity(spark: SparkSession, docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """``docs`` with column ``toxicity``, from 0 to 1, computed from column ``text``.

    A column of that name is replaced; all others pass through.
    """
    ship_package(spark)
    docs = docs.drop("toxicity")
    names = [f.name for f in docs.schema]
    text, score = names.index("text"), "toxicity"
    size = 1 << FEATURE_BITS
    sent = spark.sparkContext.broadcast({k: v for k, v in weights.items() if k < size})
    intercept = weights.get(size, 0.0)

    def apply(batches):
        dense = np.zeros(size)
        for feature, weight in sent.value.items():
            dense[feature] = weight
        for batch in batches:
            for low, high in _slices(batch.column(text)):
                part = batch.slice(low, high - low)
                rows, features = text_features(part.column(text))
                known = dense[features] != 0
                rows, features = _distinct(rows[known], features[known])
                total = intercept + np.bincount(rows, weights=dense[features], minlength=high - low)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(1.0 / (1.0 + np.exp(-np.clip(total, -35, 35))))], names=[*names, score])

    return docs.mapInArrow(apply, StructType([*docs.schema, StructField(score, DoubleType())]))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned without the fold that is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(fold_of(F.col("doc_id"), FOLDS) == 0, F.lit(False))
    weights = fit_toxicity(spark, docs, labels.filter(~held_out))
    scored = score_toxicity(spark, docs, weights)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
