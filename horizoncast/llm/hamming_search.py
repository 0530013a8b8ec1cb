"""Exact top-k search of binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments, each indexed by value. Two codes within
distance m * (r + 1) - 1 agree in one of m segments up to r bits, so looking up
every segment value within radius r finds them all. Each query grows its radius
until that provably covers the distance of its k-th verified neighbour, and in
the last step looks only into as many segments as the proof needs.

Equal codes are searched once, and the index keeps the k + 1 smallest ids of a
code, which are all that ties can bring into a result. So a code that a large
part of the rows share costs no more than others.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from horizoncast.session import Workspace

CODE_BITS = 64


def sign_code(vector: Column) -> Column:
    """Bit i tells whether element i is positive; elements over 64 are folded in by XOR."""
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.expr("1L")).otherwise(F.expr("0L")))
    placed = F.zip_with(bits, F.sequence(F.lit(0), F.size(vector) - 1), lambda b, i: F.call_function("shiftleft", b, i % CODE_BITS))
    return F.when(F.size(vector) > 0, F.aggregate(placed, F.expr("0L"), lambda a, b: a.bitwiseXOR(F.coalesce(b, F.expr("0L")))))


def segment_edges(n: int) -> list[int]:
    """Bit positions that cut codes into segments of about log2(n) bits."""
    m = min(16, max(2, int(CODE_BITS / math.log2(max(n, 4)))))
    return [round(i * CODE_BITS / m) for i in range(m + 1)]


def _segments(code: Column, edges: list[int]) -> Column:
    return F.array(*[F.shiftrightunsigned(code, low).bitwiseAND((1 << (high - low)) - 1)
                     for low, high in zip(edges, edges[1:])])


def _masks(width: int, radius: int) -> Column:
    """All values with ``radius`` of ``width`` bits set."""
    values = (sum(1 << b for b in bits) for bits in combinations(range(width), radius))
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def nearest_codes(spark: SparkSession, rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows (id, code) nearest to each of ``queries`` (id, code) by Hamming distance.

    Returns query_id, neighbour_id, distance and rank (from 1); ties go to the
    smaller id, and a row is not its own neighbour. Rows and queries without an
    id or a code take no part; repeated rows with one id count once; fewer than
    k rows give fewer neighbours; empty tables give no rows.
    """
    work = Workspace(spark, "hamming-search")
    known = "id IS NOT NULL AND code IS NOT NULL"
    rows = rows.select("id", "code").filter(known).distinct()
    place = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    rows = work.store(rows.withColumn("place", place).filter(F.col("place") <= k + 1).drop("place"), "rows")
    queries = work.store(queries.select("id", "code").filter(known).distinct(), "queries")
    n = rows.count()
    edges, enough = segment_edges(n), min(k + 1, n)
    m, width = len(edges) - 1, max(b - a for a, b in zip(edges, edges[1:]))
    index = work.store(rows.select("id", "code", F.posexplode(_segments(F.col("code"), edges)).alias("segment", "value")), "index")

    best = Window.partitionBy("query").orderBy("distance", "id")
    found = None
    open_queries = queries.select(F.col("code").alias("query")).distinct().withColumn("bound", F.lit(CODE_BITS))
    for radius in range(width + 1):
        # Distances up to m * radius - 1 are covered; one more for each segment searched.
        needed = F.least(F.lit(m), F.col("bound") - (m * radius - 1))
        probes = open_queries.select("query", "bound", F.posexplode(F.slice(_segments(F.col("query"), edges), F.lit(1), needed)).alias("segment", "own"))
        probes = probes.select("query", "bound", "segment", "own", F.explode(_masks(width, radius)).alias("mask")) \
            .select("query", "bound", "segment", F.col("own").bitwiseXOR(F.col("mask")).alias("value"))
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        # The probes grow with every radius, far beyond the small table they come from: too many to broadcast.
        hits = probes.hint("merge").join(index, ["segment", "value"]).filter(distance <= F.col("bound")).select("query", "id", distance.alias("distance"))
        hits = (hits if found is None else hits.unionByName(found)).distinct()
        found = work.store(hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= enough).drop("rank"), f"found-{radius}")
        bounds = found.groupBy("query").agg(F.when(F.count("*") >= enough, F.max("distance")).alias("kth"))
        open_queries = open_queries.select("query").join(bounds, "query", "left").select(
            "query", F.coalesce("kth", F.lit(CODE_BITS)).alias("bound")).filter(F.col("bound") > m * (radius + 1) - 1)
        open_queries = work.store(open_queries, f"open-{radius}")
        if open_queries.isEmpty():
            break
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    pairs = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(found, "query")
    return pairs.filter("query_id <> id").select("query_id", F.col("id").alias("neighbour_id"), "distance") \
        .withColumn("rank", rank).filter(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings, by sign codes, of every fiftieth id against all rows."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    codes = vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(spark, codes, codes.filter(F.col("id") % 50 == 0))
