"""Near-duplicate documents by SimHash, joined through binary tries of the fingerprints.

Every bit of a fingerprint says whether most hashes of the text's word shingles have it
set. Documents whose fingerprints differ in at most ``ERRORS`` (3) of 64 bits are linked; the links'
connected components are returned.

The join walks pairs of trie nodes of one depth together, adds up the bits in which they differ
and leaves a pair as soon as it exceeds its budget of errors. A plain walk would keep almost
every pair alive near the root. So fingerprints enter four tries, rotated by
a quarter each. Three errors in four quarters leave a rotation whose first quarter has no error, the first two at
most one and the first three at most two: that is the budget by depth,
and no link is lost.

A pair of nodes is a cell. Cells start below the first quarter, one for each of its values. A cell with more than
``CELL_ROWS`` fingerprints is split by eight more bits, over all tasks, until it fits; the others
are finished within a task. Each task passes on a spanning forest of what it links, never all
pairs. Equal fingerprints are joined once, so large groups of copies cost nothing.

Defined cases: a null or blank text has fingerprint zero, linked like any other; a text
shorter than a shingle is one shingle; repeated rows are copies; null ids are only the
smallest of a component without others; an empty table gives no rows. Only ``doc_id`` and ``text``
are read, so other columns cannot clash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.near_duplicates import components
from horizoncast.llm.words import row_slices, text_buffers
from horizoncast.session import Workspace, ship_package

WIDTH = 3
SEED = 42
ERRORS = 3
QUARTER = 16
CELL_ROWS = 8192
SPLIT_BITS = 8
#: Node pairs walked at once; more wait their turn.
FRONT = 1 << 18
CELL = ["rotation", "mask", "base"]


def fingerprint(text: bytes, width: int = WIDTH) -> int:
    """Bits set in over half of the shingles' XXH64 values."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - width + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, n).astype(">u8").view(np.uint8)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, 8 * n, 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)]).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(spark: SparkSession, docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every text."""
    ship_package(spark)

    def sketch(batches):
        for batch in batches:
            for low, high in row_slices(batch.column(1)):
                data, offsets = text_buffers(batch.column(1).slice(low, high - low))
                codes = [fingerprint(data[a:b].tobytes(), width) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(np.array(codes, np.uint64).view(np.int64))],
                                                 names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sketch, "doc_id long, fingerprint long")


def budget(depth: int) -> int:
    """Errors that a pair of nodes may have in its first ``depth`` bits."""
    return ERRORS * (-(-depth // QUARTER)) // 4


def join_tries(codes: np.ndarray, cells: np.ndarray, sides: np.ndarray, errors: np.ndarray, depth: int) -> np.ndarray:
    """For each code the first code that a chain of links reaches from it, as positions.

    Rows are sorted by cell, side and code. A cell is one node (side 0 alone) joined with
    itself, or two nodes, one for each side; ``errors`` are the bits that the two differ in.
    """
    n = len(codes)
    labels = np.arange(n)
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])) if n else np.zeros(0, np.int64)
    ends = np.append(starts[1:], n)
    middle = ends - np.add.reduceat(sides, starts) if n else ends
    paired = errors[starts] > 0 if n else np.zeros(0, bool)
    low, high = np.where(paired, middle, starts), ends
    ones: list[np.ndarray] = []
    waiting = [(depth, np.stack([starts, np.where(paired, middle, ends), low, high, errors[starts] if n else starts]))]
    while waiting:
        at, pairs = waiting.pop()
        a, b = pairs[1] - pairs[0], pairs[3] - pairs[2]
        own = pairs[0] == pairs[2]
        pairs = pairs[:, (a > 0) & (b > 0) & ~(own & (a == 1))]
        # What is left of two single codes is compared at once.
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        x, y = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(codes[x] ^ codes[y]) <= ERRORS
        _link(labels, x[near], y[near])
        pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > FRONT:
            half = pairs.shape[1] // 2
            waiting += [(at, pairs[:, :half]), (at, pairs[:, half:])]
            continue
        while len(ones) <= at - depth:
            bit = (codes >> np.uint64(63 - depth - len(ones))) & np.uint64(1)
            ones.append(np.append(0, np.cumsum(bit)).astype(np.int64))
        set_before = ones[at - depth]
        a0, a2, b0, b2, wrong = pairs
        own = a0 == b0
        a1 = a2 - (set_before[a2] - set_before[a0])
        b1 = b2 - (set_before[b2] - set_before[b0])
        most = budget(at + 1)
        more = wrong < most
        crossed = more & ~own
        waiting.append((at + 1, np.concatenate([
            np.stack([a0, a1, b0, b1, wrong]), np.stack([a1, a2, b1, b2, wrong]),
            np.stack([a0, a1, b1, b2, wrong + 1])[:, more], np.stack([a1, a2, b0, b1, wrong + 1])[:, crossed]], axis=1)))
    return labels


def _link(labels: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join the trees of ``labels`` that hold x and y; every label is a smaller position, or a root's own."""
    while len(x):
        while not (np.array_equal(labels[x], x) and np.array_equal(labels[y], y)):
            x, y = labels[x], labels[y]
        x, y = x[x != y], y[x != y]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))


def _links_within(cells: DataFrame, depth: int) -> DataFrame:
    """Links (a, b) of fingerprints in cells that fit into a task."""
    def solve(rows: pa.Table):
        rotation, mask, base, side, code = (rows.column(c).to_numpy() for c in (*CELL, "side", "code"))
        codes = code.view(np.uint64)
        changed = np.append(True, (rotation[1:] != rotation[:-1]) | (mask[1:] != mask[:-1]) | (base[1:] != base[:-1]))
        labels = join_tries(codes, np.cumsum(changed), side.astype(np.int64), np.bitwise_count(mask.view(np.uint64)).astype(np.int64), depth)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        turn = (rotation * QUARTER).astype(np.uint64)
        own = (codes >> turn) | np.where(turn > 0, codes << ((np.uint64(64) - turn) % np.uint64(64)), np.uint64(0))
        return pa.RecordBatch.from_arrays([pa.array(own[linked].view(np.int64)), pa.array(own[labels[linked]].view(np.int64))], names=["a", "b"])

    def links(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < 16 * CELL_ROWS:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            # The last cell may go on in the next batch.
            keys = np.stack([rows.column(c).to_numpy() for c in CELL])
            whole = int(np.flatnonzero((keys != keys[:, -1:]).any(axis=0)).max(initial=-1)) + 1
            if whole:
                yield solve(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
        if held:
            yield solve(pa.Table.from_batches(held).combine_chunks())

    order = [*CELL, "side", "code"]
    return cells.select(*order).repartition(*CELL).sortWithinPartitions(*order).mapInArrow(links, "a long, b long")


def _turned(rotation: int) -> Column:
    """The fingerprint with ``rotation`` quarters moved from its front to its end."""
    code = F.col("fingerprint")
    bits = rotation * QUARTER
    return F.shiftleft(code, bits).bitwiseOR(F.shiftrightunsigned(code, 64 - bits)) if bits else code


def _split(cells: DataFrame, depth: int) -> DataFrame:
    """The rows of ``cells`` in the pairs of child nodes SPLIT_BITS further down that keep the budget."""
    deeper = depth + SPLIT_BITS
    steps = F.transform(F.sequence(F.lit(0), F.lit((1 << SPLIT_BITS) - 1)), lambda x: F.shiftleft(x.cast("long"), 64 - deeper))
    grown = cells.select("rotation", "code", F.col("mask").alias("above"), F.explode(steps).alias("step")) \
        .select("rotation", "code", F.col("above").bitwiseOR(F.col("step")).alias("mask")).filter(F.bit_count("mask") <= budget(deeper))
    return _placed(grown, deeper)


def _placed(rows: DataFrame, depth: int) -> DataFrame:
    """``rows`` (rotation, code, mask) with the cell's common name and the side on which each code stands."""
    own = F.col("code").bitwiseAND(F.lit(((1 << depth) - 1 << 64 - depth) - (1 << 64)).cast("long"))
    base = F.least(own, own.bitwiseXOR(F.col("mask")))
    return rows.select("rotation", "mask", base.alias("base"), (own != base).cast("long").alias("side"), "code")


def linked_fingerprints(work: Workspace, codes: DataFrame, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of ``codes`` (fingerprint) within ERRORS bits."""
    turns = F.explode(F.array(*[F.struct(F.lit(r).cast("long").alias("rotation"), _turned(r).alias("code"))
                               for r in range(4)])).alias("turn")
    depth = QUARTER
    cells = _placed(codes.select(turns).select("turn.*", F.lit(0).cast("long").alias("mask")), depth)
    found = None
    while True:
        large = work.store(cells.groupBy(*CELL).count().filter(F.col("count") > cell_rows).select(*CELL), f"large-{depth}")
        done = depth + SPLIT_BITS > 64 or large.isEmpty()
        links = work.store(_links_within(cells if done else cells.join(large, CELL, "left_anti"), depth), f"links-{depth}")
        found = links if found is None else found.unionByName(links)
        if done:
            return found.distinct()
        cells = work.store(_split(cells.join(large, CELL, "left_semi"), depth), f"cells-{depth}")
        depth += SPLIT_BITS


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = WIDTH, cell_rows: int = CELL_ROWS) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id, the smallest doc_id that links reach."""
    work = Workspace(spark, "simhash-join")
    coded = work.store(fingerprints(spark, docs, width), "fingerprints")
    codes = work.store(coded.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "codes")
    labels = components(work, linked_fingerprints(work, codes, cell_rows), "linked")
    labelled = codes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    owners = labelled.join(smallest, "label").select("fingerprint", "component_id")
    return coded.join(owners, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, with fingerprints as 16 hex digits."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(spark, docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
