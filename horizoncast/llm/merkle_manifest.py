"""Merkle manifest of documents as a persistent tree, with a version for each changed leaf.

Every document is a leaf. The leaves of a source, ascending by doc_id, form a
tree in which up to three neighbours make one node; the tops of all sources,
ordered by source, form another such tree, whose top is the root of the dataset.

Trees are cut into aligned blocks of 3 ** levels leaves. A task builds the nodes of
one block; the blocks' tops are the leaves of the next blocks above, so even a source
with most of the documents is spread over many tasks, at every height.

The tree is persistent. A changed leaf doesn't rebuild it: its version copies the
nodes from the leaf to the root and shares all others with the tree as it was.
Inside a block the copied nodes come from the block's own levels. Above it the version goes on
in the same task, along the siblings that were found for the block's top, so no
task collects the versions of a whole source.

Defined cases: a null field counts as ``-``, unlike an empty one; a null source has its own
tree, the first; a null doc_id stands before all others; rows with one doc_id stand in
the order of their digests; a lone leaf is its own top; an empty table gives no rows.
Only the named columns are read, so others cannot clash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from horizoncast.session import Workspace, ship_package

FAN = 3
BLOCK_LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

PATH = "array<struct<left: binary, right: binary>>"


def digest(data: bytes) -> bytes:
    return hashlib.sha256(data).hexdigest().encode()


def row_digest(fields: Sequence[Column]) -> Column:
    """Hex SHA-256 of the fields, each written as its UTF-8 length, a colon and its value."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def block_nodes(leaves: list[bytes], levels: int | None) -> list[list[bytes]]:
    """Nodes of a block by level, from its leaves up ``levels`` levels, or until one is left."""
    nodes = [leaves]
    while len(nodes) <= levels if levels is not None else len(nodes[-1]) > 1:
        below = nodes[-1]
        nodes.append([digest(b"".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
    return nodes


def siblings(nodes: list[list[bytes]], place: int) -> Iterator[tuple[bytes, bytes]]:
    """What stands left and right of a leaf's ancestors in their runs, from the leaf to the block's top."""
    for level in nodes[:-1]:
        run = place - place % FAN
        yield b"".join(level[run:place]), b"".join(level[place + 1 : run + FAN])
        place //= FAN


def _numbered(work: Workspace, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` (tree, key, digest ...) with their position in the tree's order and the tree's size.

    Rows are sorted over all partitions. The few (tree, partition) counts give each
    partition's first position, so a tree of any size needs no window over its rows.
    """
    rest = [c for c in rows.columns if c not in ("tree", "key")]
    rows = rows.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key", *rest)
    rows = work.store(rows.withColumn("id", F.monotonically_increasing_id()), name).withColumn("part", F.expr("id >> 33"))
    counts = rows.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(counts, ["tree", "part"]).select("tree", "key", *rest, (F.col("id") + F.col("shift")).alias("position"), "size")


def _in_blocks(nodes: DataFrame, levels: int, values: Sequence[str] = ("digest",)) -> DataFrame:
    """One row for each aligned block, its nodes in order; a block is never larger than 3 ** levels."""
    block = F.expr(f"position div {FAN**levels}").alias("block")
    found = nodes.groupBy("tree", "size", block).agg(F.sort_array(F.collect_list(F.struct("position", *values))).alias("nodes"))
    return found.select("tree", "block", "size", *[F.col(f"nodes.{v}").alias(v) for v in values])


def _above(work: Workspace, blocks: DataFrame, levels: int, name: str) -> DataFrame:
    """For each block (tree, block): the siblings from its top to the tree's top, and that top."""
    capacity = FAN**levels

    def tops(batches):
        for batch in batches:
            sizes = batch.column("size").to_pylist()
            found = [block_nodes(leaves, levels if size > capacity else None)[-1][0]
                     for leaves, size in zip(batch.column("digest").to_pylist(), sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("block"), pa.array([-(-size // capacity) for size in sizes], pa.int64()),
                 pa.array(found, pa.binary())], names=["tree", "position", "size", "digest"])

    roots = work.store(blocks.select("tree", "block", "size", "digest").mapInArrow(
        tops, "tree string, position long, size long, digest binary"), name)
    if roots.filter("size > 1").isEmpty():
        return roots.select("tree", F.col("position").alias("block"), F.array().cast(PATH).alias("path"), F.col("digest").alias("top"))
    return _node_paths(work, roots, levels, f"{name}-up").withColumnRenamed("position", "block")


def _node_paths(work: Workspace, nodes: DataFrame, levels: int, name: str) -> DataFrame:
    """For each of ``nodes`` (tree, position, size, digest): the siblings up to the tree's top, and that top."""
    capacity = FAN**levels

    def paths(batches):
        for batch in batches:
            for tree, block, size, leaves, path, top in zip(*(batch.column(c).to_pylist() for c in (
                    "tree", "block", "size", "digest", "path", "top"))):
                nodes, n = block_nodes(leaves, levels if size > capacity else None), len(leaves)
                out = [[{"left": a, "right": b} for a, b in siblings(nodes, i)] + path for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * n, pa.string()), pa.array(range(block * capacity, block * capacity + n), pa.int64()),
                     pa.array(out, pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))), pa.array([top] * n, pa.binary())],
                    names=["tree", "position", "path", "top"])

    blocks = work.store(_in_blocks(nodes, levels), f"{name}-blocks")
    joined = blocks.join(_above(work, blocks, levels, f"{name}-tops"), ["tree", "block"])
    return joined.select("tree", "block", "size", "digest", "path", "top").mapInArrow(
        paths, f"tree string, position long, path {PATH}, top binary")


def leaf_versions(spark: SparkSession, docs: DataFrame, found: Mapping[str, Column], levels: int = BLOCK_LEVELS) -> DataFrame:
    """Each document's place in the manifest of ``docs``, and the version that holds it as found.

    ``found`` maps fields to what they hold now; fields that it leaves out are unchanged. Returns doc_id,
    leaf, subroot (top of the source's tree), root, proof (the siblings' digests from leaf
    to root) and version: the nodes that the version copied, from the leaf as found to
    the version's root.
    """
    ship_package(spark)
    work = Workspace(spark, "merkle-manifest")
    capacity = FAN**levels
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = work.store(docs.select(
        tree.alias("tree"), F.col("doc_id").cast("long").alias("key"), row_digest([F.col(f) for f in FIELDS]).cast("binary").alias("digest"),
        row_digest([found.get(f, F.col(f)) for f in FIELDS]).cast("binary").alias("changed")), "leaves")
    blocks = work.store(_in_blocks(_numbered(work, leaves, "numbered"), levels, ("key", "digest", "changed")), "blocks")
    above = work.store(_above(work, blocks, levels, "tops"), "above")

    subroots = above.filter("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("digest"))
    # The sources' tops are the leaves of one more tree.
    subroots = _numbered(work, subroots, "sources")
    roots = subroots.select("position", "key").join(_node_paths(work, subroots, levels, "root"), "position").select(
        F.col("key").alias("tree"), F.col("path").alias("rest"), F.col("top").alias("root"))

    def versions(batches):
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("size", "key", "digest", "changed", "path", "top", "root"))
            for size, keys, digests, changed, path, top, root in zip(*columns):
                nodes = block_nodes(digests, levels if size > capacity else None)
                higher = [(step["left"], step["right"]) for step in path]
                proofs, copies = [], []
                for place, node in enumerate(changed):
                    proof, copied = [], [node]
                    for left, right in (*siblings(nodes, place), *higher):
                        proof += left, right
                        copied.append(digest(left + copied[-1] + right))
                    proofs.append(b"".join(proof))
                    copies.append(copied)
                n = len(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), *(pa.array(v, pa.binary()).cast(pa.string()) for v in (digests, [top] * n, [root] * n, proofs)),
                     pa.array(copies, pa.list_(pa.binary())).cast(pa.list_(pa.string()))],
                    names=["doc_id", "leaf", "subroot", "root", "proof", "version"])

    joined = blocks.join(above, ["tree", "block"]).join(roots, "tree")
    return joined.select("size", "key", "digest", "changed", F.concat("path", "rest").alias("path"), "top", "root").mapInArrow(
        versions, "doc_id long, leaf string, subroot string, root string, proof string, version array<string>")
