"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

Counts of words and word pairs over all training documents are quantised on a
logarithmic scale. The filter holds one entry for each level up to an n-gram's
own, so its count is read back by probing level after level until one is
missing. Each pair's count is smoothed with its word's probability.

The filter is built in shards of the n-gram space and holds every n-gram, so it
grows with the corpus. Every executor gets it once, as a file that its workers
map into memory and share.

The probabilities of all words after a given one add up to at most 1: pair
counts are rounded down, those of the word before up, and the pairs that a
filter of this size finds by mistake count in the denominator.

The exact unigram baseline reads the most frequent words from a bounded
broadcast table and joins only the others, summed by document, with their
counts.

Defined cases: a null or empty text is one end token; repeated rows are scored
each; a null doc_id trains like any other; an empty training set scores with
no counts; an empty table gives no rows. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import functools
import math
import os
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.words import mix, row_slices, word_hashes
from horizoncast.session import Workspace, ship_package

SHARD_TEXT_BYTES = 8 << 20
BITS_PER_ENTRY = 24
HEAD_WORDS = 1 << 20
COUNTED_BYTES = 8 << 20
SCORED_BYTES = 2 << 20
LEVEL_BASE = 1.5
BLOCK_WORDS = 8
SMOOTHING = 100.0

END = np.uint64(0x656E64)


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every token, text number); each text closes with one end token."""
    words, offsets = word_hashes(column)
    texts = np.arange(len(column))
    tokens = np.insert(words, offsets[1:], END)
    return tokens, np.repeat(texts, np.diff(offsets) + 1)


def pair_keys(tokens: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each token with the one before it, and that token; texts open after an end."""
    before = np.full_like(tokens, END)
    same = text[1:] == text[:-1]
    before[1:][same] = tokens[:-1][same]
    return mix(mix(before + np.uint64(1)) + tokens), before


def levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(np.maximum(counts, 1)) / math.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def level_counts(level: np.ndarray, highest: bool = False) -> np.ndarray:
    """Lowest (or highest) of the counts that share a level; no count for level 0."""
    count = np.ceil(LEVEL_BASE**level - 1e-6) - 1 if highest else np.ceil(LEVEL_BASE ** (level - 1) - 1e-6)
    return np.where(level > 0, count, 0.0)


def _entry(keys: np.ndarray, level: int, blocks: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(block of the shard, hash that picks one bit in each of its words) that stand for a key at a level."""
    h = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    return (((h >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64), mix(h)


def _bit(picks: np.ndarray, word: int) -> np.ndarray:
    return (picks >> np.uint64(6 * word)) & np.uint64(63)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Filter words of one shard, in blocks of BLOCK_WORDS."""
    level = levels(counts)
    blocks = 1 + int(level.sum()) * BITS_PER_ENTRY // (64 * BLOCK_WORDS)
    bits = np.zeros(blocks * BLOCK_WORDS * 64, dtype=np.uint8)
    for at in range(1, int(level.max(initial=0)) + 1):
        block, picks = _entry(keys[level >= at], at, blocks)
        for word in range(BLOCK_WORDS):
            bits[(block * BLOCK_WORDS + word) * 64 + _bit(picks, word).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view("<u8")


def false_hits(words: np.ndarray) -> float:
    """Chance that a key which the shard lacks is found in it."""
    return float((np.bitwise_count(words.reshape(-1, BLOCK_WORDS)) / 64).prod(axis=1).mean())


@dataclass
class FrequencyFilter:
    """Shards of a log-frequency Bloom filter; shard i lies at ``words[starts[i]:starts[i + 1]]``."""

    words: np.ndarray
    starts: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key's count, never below the true one; 0 for keys not found."""
        found = np.zeros(len(keys), dtype=np.int64)
        shard = shard_of(keys, len(self.starts) - 1)
        start, blocks = self.starts[shard], np.diff(self.starts)[shard] // BLOCK_WORDS
        alive, level = np.flatnonzero(blocks), 1
        while len(alive):
            block, picks = _entry(keys[alive], level, blocks[alive])
            at = start[alive] + block * BLOCK_WORDS
            held = np.ones(len(alive), dtype=np.uint64)
            for word in range(BLOCK_WORDS):
                held &= self.words[at + word] >> _bit(picks, word)
            alive = alive[held == 1]
            found[alive] = level
            level += 1
        return found


@functools.lru_cache(maxsize=1)
def open_filters(file: str, starts: bytes) -> tuple[FrequencyFilter, FrequencyFilter]:
    """Filters of words and of pairs in a file that Spark has sent to this machine."""
    words = np.asarray(np.memmap(SparkFiles.get(file), dtype="<u8", mode="r"))
    return tuple(FrequencyFilter(words, s) for s in np.frombuffer(starts, dtype=np.int64).reshape(2, -1))


@dataclass(frozen=True)
class LanguageModel:
    """The filters' file and places in it, exact counts of frequent words, and totals.

    ``mistaken`` bounds the pairs that the filter finds by mistake after any one word.
    """

    file: str
    starts: bytes
    head: np.ndarray
    head_counts: np.ndarray
    tokens: int
    distinct: int
    mistaken: float


def _gather(docs: DataFrame, shards: int) -> DataFrame:
    """Counts of the n-grams in each slice of text, as arrays dealt by shard."""

    def count(batches):
        for batch in batches:
            for low, high in row_slices(batch.column(0), COUNTED_BYTES):
                tokens, text = token_hashes(batch.column(0).slice(low, high - low))
                words, n_words = np.unique(tokens, return_counts=True)
                pairs, n_pairs = np.unique(pair_keys(tokens, text)[0], return_counts=True)
                rows = []
                for kind, keys, counts in ((0, words, n_words), (1, pairs, n_pairs)):
                    # Keys are sorted, so those of a shard are neighbours.
                    edges = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
                    rows += [(s, kind, keys[a:b].tobytes(), counts[a:b].astype("<u4").tobytes())
                             for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["shard", "kind", "keys", "counts"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "shard long, kind int, keys binary, counts binary")


def _sum_counts(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(frame["keys"]), dtype=np.uint64)
    counts = np.frombuffer(b"".join(frame["counts"]), dtype="<u4")
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def train_language_model(spark: SparkSession, docs: DataFrame, work: Workspace) -> tuple[LanguageModel, DataFrame]:
    """The model of ``docs`` (text) and the exact counts (word, n) of words outside the head."""
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_TEXT_BYTES))
    gathered = _gather(docs, shards)

    def summarise(frame: pd.DataFrame) -> pd.DataFrame:
        kind, shard = int(frame["kind"].iloc[0]), int(frame["shard"].iloc[0])
        keys, counts = _sum_counts(frame)
        words = build_shard(keys, counts)
        return pd.DataFrame({
            "kind": [kind], "shard": [shard], "bits": [words.tobytes()], "mistaken": [false_hits(words)],
            "keys": [keys.astype("<i8").tolist() if kind == 0 else None],
            "counts": [counts.tolist() if kind == 0 else None]})

    summed = work.store(gathered.groupBy("kind", "shard").applyInPandas(
        summarise, "kind int, shard long, bits binary, mistaken double, keys array<long>, counts array<long>"), "counts")
    words = work.store(summed.filter("kind = 0").select(F.explode(F.arrays_zip("keys", "counts")).alias("w")).select(
        F.col("w.keys").alias("word"), F.col("w.counts").alias("n")), "words")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()

    # Frequent words: the highest count classes that together fit the head.
    grade = F.floor(F.log2("n") * 8).cast("int")
    room, least = HEAD_WORDS, 1 << 30
    for row in sorted(words.groupBy(grade.alias("grade")).count().collect(), reverse=True):
        if row["count"] > room:
            break
        room, least = room - row["count"], row.grade
    head = words.filter(grade >= least).toArrow()
    hashes = np.array(head["word"], dtype=np.int64).astype(np.uint64)
    order = np.argsort(hashes)

    file, starts = send_filter(spark, summed, shards)
    # After one word, every other could be mistaken for a pair; few words see four deviations more than the mean.
    mistaken = totals.distinct * (summed.filter("kind = 1").agg(F.max("mistaken")).first()[0] or 0.0)
    work.drop("counts")
    model = LanguageModel(file, starts, hashes[order], np.array(head["n"], dtype=np.int64)[order], int(totals.tokens),
                          int(totals.distinct), mistaken + 4 * math.sqrt(mistaken))
    return model, words.filter(grade < least)


def send_filter(spark: SparkSession, summed: DataFrame, shards: int) -> tuple[str, bytes]:
    """Have Spark send the shards in ``summed`` (kind, shard, bits) to all executors as one file.

    Returns its name and where each kind's shards start. The driver writes one shard after the other.
    """
    sizes = np.zeros((2, shards), dtype=np.int64)
    for kind, shard, size in summed.select("kind", "shard", F.octet_length("bits")).collect():
        sizes[kind, shard] = size // 8
    starts = np.cumsum([0, *sizes.ravel()])
    starts = np.stack([starts[: shards + 1], starts[shards:]])
    path = os.path.join(SparkFiles.getRootDirectory(), f"{uuid.uuid4().hex}.filter")
    with open(path, "wb") as f:
        f.truncate(8 * max(1, int(starts[-1, -1])))
        for row in summed.select("kind", "shard", "bits").toLocalIterator():
            f.seek(8 * int(starts[row.kind, row.shard]))
            f.write(row.bits)
    spark.sparkContext.addFile(path)
    return os.path.basename(path), starts.tobytes()


def token_logs(model: LanguageModel, of_words: FrequencyFilter, of_pairs: FrequencyFilter, tokens: np.ndarray, text: np.ndarray,
               distinct: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Log10 probability of each token after the one before it; token i is ``distinct[place[i]]``."""
    level = of_words.levels(np.append(distinct, END))
    before = np.full(len(tokens), len(distinct))
    same = text[1:] == text[:-1]
    before[1:][same] = place[:-1][same]
    context = level_counts(level, highest=True)[before]
    pairs = np.minimum(level_counts(of_pairs.levels(pair_keys(tokens, text)[0])), context)
    plain = (level_counts(level)[place] + 1) / (model.tokens + model.distinct + 1)
    return np.log10((pairs + SMOOTHING * plain) / (context + SMOOTHING + model.mistaken))


def score_slice(model: LanguageModel, of_words: FrequencyFilter, of_pairs: FrequencyFilter, column: pa.Array) -> dict[str, list | np.ndarray]:
    """Scores of each text, and its words that the head lacks."""
    n = len(column)
    tokens, text = token_hashes(column)
    distinct, place = np.unique(tokens, return_inverse=True)
    logs = token_logs(model, of_words, of_pairs, tokens, text, distinct, place)
    at = np.searchsorted(model.head, distinct)
    at[at == len(model.head)] = 0
    exact = np.where(model.head[at] == distinct, model.head_counts[at], 0) if len(model.head) else np.zeros(len(distinct))
    exact = exact[place]
    rest = exact == 0
    edges = np.searchsorted(text[rest], np.arange(n + 1))
    return {
        "n_tokens": np.bincount(text, minlength=n), "score": np.bincount(text, weights=logs, minlength=n),
        "known": np.bincount(text[~rest], minlength=n),
        "logs": np.bincount(text, weights=np.log10(exact + 1), minlength=n),
        "rest": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(tokens[rest].astype(np.int64)))}


def score_texts(spark: SparkSession, docs: DataFrame, trains: Column) -> DataFrame:
    """Log10 probabilities of ``docs`` (doc_id, text) under a model of some of them.

    The rows where ``trains`` is true are counted. Returns doc_id, trained,
    n_tokens, n_known (tokens with a count), train_tokens, base_score (exact
    add-one unigram model) and score (the filter's smoothed pair model).
    """
    work = Workspace(spark, "language-model")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       trains.alias("trained"))
    model, others = train_language_model(spark, docs.filter("trained").select("text"), work)
    sent = spark.sparkContext.broadcast(model)

    def score(batches):
        model = sent.value
        filters = open_filters(model.file, model.starts)
        for batch in batches:
            for low, high in row_slices(batch.column(3), SCORED_BYTES):
                part = batch.slice(low, high - low)
                scored = score_slice(model, *filters, part.column(3))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *[pa.array(c) for c in scored.values()]],
                                                 names=["row", "doc_id", "trained", *scored])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "trained", "text")
    scored = work.store(numbered.mapInArrow(
        score, "row long, doc_id long, trained boolean, n_tokens long, score double, known long, logs double, "
               "rest array<long>"), "scored")
    rare = scored.select("row", F.explode("rest").alias("word")).join(others, "word").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    total = math.log10(model.tokens + model.distinct + 1)
    return scored.join(rare, "row", "left").select(
        "doc_id", "trained", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * total).alias("base_score"), "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; every seventh hash class is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(spark, docs, ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
