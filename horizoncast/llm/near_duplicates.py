"""Near-duplicate documents by HyperMinHash, confirmed on full shingle sets.

1. Each text becomes its set of word shingles. Every shingle hash belongs to one
   of 512 registers; a register keeps the smallest as leading-zero count and
   mantissa bits. Empty registers borrow from a filled one in a fixed random
   order, so short texts fill all of them.
2. Texts with equal sets form one class; one text of each goes on.
3. Bands of compressed registers give candidate buckets. In each bucket all
   texts are compared with its first: estimated by the registers, corrected for
   equal bits by chance, then exactly on the sets. The links form components.
4. Buckets that still hold several components draw a few more texts to compare
   all others with, twice. Work grows with a bucket's size, not its square, and
   joins nearly all of a large group.
5. What is then still apart is compared pair by pair within its buckets, but only across
   components and where the registers find two texts similar enough.

Two losses are possible, both rare and both falling fast above the threshold.
With 28 bands of 5 registers a pair at similarity 0.8 shares no bucket with
probability 2 in 100,000. The estimate by registers, which comes before the
exact comparison, rejects such a pair with probability 1 in 700,000.

Defined cases: null and blank texts have no shingles and stay alone; a text
shorter than a shingle is one shingle; repeated rows are copies; a null doc_id
is never the smallest unless alone; an empty table gives no rows. Only
``doc_id`` and ``text`` are read, so other columns cannot clash.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.words import mix, row_slices, word_hashes
from horizoncast.session import Workspace, ship_package

REGISTERS = 512
MANTISSA_BITS = 10
BANDS = 28
BAND_REGISTERS = 5
#: Bits of each register that the estimate compares.
SIGNATURE_BITS = 4
SIGNATURE_WORDS = REGISTERS * SIGNATURE_BITS // 64
BEST_FIRSTS = 3
#: Texts that a mixed bucket draws in each turn, and turns.
DRAWS = 4
TURNS = 2
#: Standard deviations by which a pair's estimate may fall short of the threshold.
SLACK = 5

_LENDERS = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)), axis=1).argsort(axis=1).astype(np.uint16)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words, offsets = word_hashes(column)
    joined = words[: max(0, len(words) - width + 1)].copy()
    for i in range(1, width):
        joined = mix(joined) + words[i : i + len(joined)]
    joined = mix(joined)
    sets = []
    for a, b in zip(offsets, offsets[1:]):
        if b - a >= width:
            sets.append(np.unique(joined[a : b - width + 1]))
        elif b > a:
            whole = np.array([b - a], dtype=np.uint64)
            for i in range(a, b):
                whole = mix(whole) + words[i : i + 1]
            sets.append(mix(whole))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """Compressed registers of one non-empty set: exponent and mantissa of each minimum."""
    register = (shingles >> np.uint64(64 - 9)).astype(np.int64)
    first = np.flatnonzero(np.append(True, register[1:] != register[:-1]))
    filled = register[first]
    fraction, exponent = np.frexp((shingles[first] << np.uint64(9)).astype(np.float64))
    values = (exponent.astype(np.int64) << MANTISSA_BITS) | ((fraction - 0.5).clip(0) * (2 << MANTISSA_BITS)).astype(np.int64)
    out = np.full(REGISTERS, -1, dtype=np.int64)
    out[filled] = values
    empty = np.flatnonzero(out < 0)
    if len(empty):
        out[empty] = values[_LENDERS[np.ix_(empty, filled)].argmin(axis=1)]
    return out


def _sketch(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches):
        for batch in batches:
            for low, high in row_slices(batch.column(3)):
                part = batch.slice(low, high - low)
                sets = shingle_sets(part.column(3), width)
                matrix = np.array([registers(s) if len(s) else np.zeros(REGISTERS, np.int64) for s in sets]).astype(np.uint64)
                bands = matrix[:, : BANDS * BAND_REGISTERS].reshape(-1, BANDS, BAND_REGISTERS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
                for i in range(BAND_REGISTERS):
                    keys = mix(keys + np.uint64(1)) + bands[:, :, i]
                bits = (mix(matrix + np.arange(REGISTERS, dtype=np.uint64) * np.uint64(1 << 20)) & np.uint64(15)).astype(np.uint8)
                signature = (bits[:, ::2] | bits[:, 1::2] << 4).view("<i8")
                digest = [(int(mix(s).sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mix(s + np.uint64(1))))) if len(s) else (0, 0)
                          for s in sets]
                halves = np.array(digest, dtype=np.uint64).reshape(-1, 2).view(np.int64)

                def lists(values, size):
                    return pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * size, pa.int32()),
                                                    pa.array(np.ascontiguousarray(values).reshape(-1).view(np.int64)))

                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array([len(s) for s in sets], pa.int64()), pa.array(halves[:, 0]),
                     pa.array(halves[:, 1]), lists(mix(keys), BANDS), lists(signature, SIGNATURE_WORDS)],
                    names=["row", "doc_id", "text_hash", "n_shingles", "sum", "xor", "bands", "signature"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), "text") \
        .mapInArrow(sketch, "row long, doc_id long, text_hash long, n_shingles long, sum long, xor long, "
                            "bands array<long>, signature array<long>")


def differing_registers(a: str, b: str) -> Column:
    """Number of registers whose compared bits differ."""
    def count(i: int) -> Column:
        bits = F.get(f"{a}.signature", F.lit(i)).bitwiseXOR(F.get(f"{b}.signature", F.lit(i)))
        pairs = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        return F.bit_count(pairs.bitwiseOR(F.shiftrightunsigned(pairs, 2)).bitwiseAND(0x1111111111111111))
    return reduce(add, [count(i) for i in range(SIGNATURE_WORDS)])


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether set sizes and registers allow the similarity.

    A differing register has equal bits by chance once in 2 ** SIGNATURE_BITS, so that
    much less than the dissimilarity shows.
    """
    share = (1 - percent / 100) * (1 - 0.5**SIGNATURE_BITS)
    most = REGISTERS * share + SLACK * (REGISTERS * share * (1 - share)) ** 0.5
    sizes = F.least(f"{a}.n_shingles", f"{b}.n_shingles") * 100 >= F.greatest(f"{a}.n_shingles", f"{b}.n_shingles") * percent
    return sizes & (differing_registers(a, b) <= most)


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Shingle sets of the ``wanted`` (node, doc_id, text_hash) documents."""
    def sets(batches):
        for batch in batches:
            for low, high in row_slices(batch.column(1)):
                found = shingle_sets(batch.column(1).slice(low, high - low), width)
                ends = np.cumsum([0, *map(len, found)])
                joined = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), joined)],
                    names=["node", "shingles"])

    texts = docs.withColumn("text_hash", F.xxhash64("text")).alias("d").join(
        wanted.alias("w"), (F.col("d.text_hash") == F.col("w.text_hash")) & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")))
    return texts.select("node", "text").mapInArrow(sets, "node long, shingles array<long>").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets reach the similarity."""
    full = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b") \
        .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    common = F.size(F.array_intersect("left", "right"))
    return full.filter(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def components(work: Workspace, links: DataFrame, name: str) -> DataFrame:
    """node and the smallest node connected with it, for all nodes in ``links`` (a, b)."""
    both = work.store(links.union(links.select("b", "a")).distinct(), f"{name}-links")
    labels = work.store(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), f"{name}-0")
    turn = 0
    while True:
        turn += 1
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.node == near.a, "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        # The label of the label halves the way to the smallest node.
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("ahead"))
        moved = work.store(lower.join(ahead, "label", "left").select(
            "node", "old", F.least("label", "ahead").alias("label")), f"{name}-{turn}")
        labels = moved.select("node", "label")
        if moved.filter("label <> old").isEmpty():
            return labels


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of ``docs`` (doc_id, text) linked at ``percent`` similarity.

    Returns doc_id, text_hash, n_shingles, component_id (the smallest doc_id in
    the component) and first, which is true for exactly one row of each component.
    """
    ship_package(spark)
    work = Workspace(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sketched = work.store(_sketch(docs, width), "sketched")
    equal = ["n_shingles", "sum", "xor"]
    classes = work.store(sketched.filter("n_shingles > 0").groupBy(*equal).agg(F.min("row").alias("node")), "classes")
    leaders = sketched.join(classes.select(F.col("node").alias("row")), "row").withColumnRenamed("row", "node")
    leaders = work.store(leaders.select("node", "doc_id", "text_hash", "n_shingles", "bands", "signature"), "leaders")

    keys = leaders.select("node", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last")).filter("head <> last")
    buckets = work.store(keys.join(shared.select("key", "head"), "key"), "buckets")
    wanted = buckets.select("node").distinct().join(leaders.select("node", "doc_id", "text_hash"), "node")
    sets = work.store(_full_sets(docs, wanted, width), "sets")

    sketch = leaders.select("node", "n_shingles", "signature")

    def best_links(pairs: DataFrame) -> DataFrame:
        """Confirmed links of each node with the most similar of the heads it is paired with."""
        near = pairs.distinct().alias("p").join(sketch.alias("x"), F.col("p.node") == F.col("x.node")) \
            .join(sketch.alias("y"), F.col("p.head") == F.col("y.node")).filter(may_link("x", "y", percent)) \
            .select(F.col("p.node").alias("a"), F.struct(differing_registers("x", "y").alias("differing"), F.col("p.head").alias("b")).alias("to"))
        best = near.groupBy("a").agg(F.slice(F.sort_array(F.collect_set("to")), 1, BEST_FIRSTS).alias("to"))
        return _confirmed(best.select("a", F.explode("to.b").alias("b")), sets, percent)

    links = work.store(best_links(buckets.filter("node <> head").select("node", "head")), "links-0")
    for turn in range(TURNS + 1):
        labels = components(work, links, f"turn-{turn}")
        labelled = work.store(buckets.join(labels, "node", "left").select("key", "node", F.coalesce("label", "node").alias("label")), f"labelled-{turn}")
        drawn = [F.min_by(F.struct("node", "label"), F.xxhash64("node", F.lit(DRAWS * turn + i))) for i in range(DRAWS)]
        mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.array(*drawn).alias("drawn")).filter("low <> high")
        if turn < TURNS:
            heads = mixed.select("key", F.explode(F.array_distinct("drawn")).alias("drawn"))
            others = labelled.join(heads, "key").filter("label <> drawn.label").select("node", F.col("drawn.node").alias("head"))
            links = links.unionByName(work.store(best_links(others), f"links-{turn + 1}"))

    rows = work.store(labelled.join(mixed.select("key"), "key").join(keys.select("key", "node", "band"), ["key", "node"])
                      .join(leaders.select("node", "n_shingles", "bands", "signature"), "node")
                      .select("key", "band", "node", "label", "n_shingles", "bands", "signature"), "mixed")
    earlier = F.arrays_overlap(F.expr("slice(x.bands, 1, x.band)"), F.expr("slice(y.bands, 1, x.band)"))
    across = rows.alias("x").join(rows.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.label") < F.col("y.label"))
                                  & may_link("x", "y", percent) & ~earlier)
    across = work.store(across.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.label").alias("low"),
                                      F.col("y.label").alias("high")), "across")
    late = _confirmed(across.select("a", "b"), sets, percent).join(across, ["a", "b"])
    upper = components(work, late.select(F.col("low").alias("a"), F.col("high").alias("b")), "second")

    final = classes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")) \
        .join(upper.select(F.col("node").alias("label"), F.col("label").alias("above")), "label", "left") \
        .select(*equal, F.coalesce("above", "label").alias("component"))
    members = work.store(sketched.select("row", "doc_id", "text_hash", *equal).join(final, equal, "left")
                         .select("row", "doc_id", "text_hash", "n_shingles", F.coalesce("component", "row").alias("component")), "members")
    smallest = members.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least"))
    return members.join(smallest, "component").select(
        "doc_id", "text_hash", "n_shingles", F.col("least.doc_id").alias("component_id"), (F.col("row") == F.col("least.row")).alias("first"))


def keep_first(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, columns unchanged."""
    first = near_duplicates(spark, docs, width, percent).filter("first").select(
        F.struct("doc_id").alias("id"), "text_hash")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("id"), F.xxhash64(text).alias("text_hash"),
                        F.struct(*docs.columns).alias("doc"))
    # Repeated rows share their key; the join leaves them side by side.
    kept = keyed.join(first, ["id", "text_hash"]).dropDuplicates(["id", "text_hash"])
    return kept.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents on four-word shingles."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = near_duplicates(spark, docs, width=4)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
