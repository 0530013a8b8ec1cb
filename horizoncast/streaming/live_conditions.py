"""Each station's latest real-time reading and band, from the feed read as a stream.

Polls are parsed as in the batch parser (bad text becomes null, so a
malformed poll is dropped, never fatal), then folded per station into the
newest reading with a known AQI. Each micro-batch's per-station winners are
merged into a small keyed table (one row per station) by the same ordering,
so arrival order and duplicate polls do not matter and a replayed batch is
harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast import spec
from horizoncast.functions import banding
from horizoncast.sources.feed import parse_polls
from horizoncast.sources.tables import STATION_FEED_SCHEMA

ORDER = [spec.TS, "fetched_at", "reading_id"]
VALUES = [spec.TS, "fetched_at", "reading_id", "aqi"]


def _winners(polls: DataFrame) -> DataFrame:
    known = polls.where(F.col("aqi").isNotNull())
    order = F.struct(*[F.col(c) for c in ORDER])
    row = F.struct(*[F.col(c) for c in VALUES])
    return known.groupBy("station_id").agg(F.max_by(row, order).alias("_w")).select(
        "station_id", *[F.col(f"_w.{c}").alias(c) for c in VALUES]
    )


def merge_batch(spark: SparkSession, batch: DataFrame, stations: DataFrame, table: str, version: list) -> None:
    new = _winners(parse_polls(batch, stations))
    if version:
        current = spark.read.parquet(f"{table}/v{version[-1]}")
        new = _winners(current.unionByName(new))
    nxt = next_version(spark, table)
    new.write.parquet(f"{table}/v{nxt}")
    version.append(nxt)


def _versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """Version numbers in the table's folder, and whether each was written completely."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(table)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return {}
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return {int(n[1:]): fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table}/{n}/_SUCCESS"))
            for n in names if n.startswith("v") and n[1:].isdigit()}


def latest_version(spark: SparkSession, table: str) -> list:
    return sorted(n for n, complete in _versions(spark, table).items() if complete)


def next_version(spark: SparkSession, table: str) -> int:
    """A number that no version has, not even one that an interrupted write left behind."""
    return max(_versions(spark, table), default=-1) + 1


def run(spark: SparkSession, landing: str, stations: DataFrame, out_dir: str) -> DataFrame:
    """Stream the feed files in ``landing`` to completion and return the conditions table.

    Each batch writes a new version of the per-station table; a restart picks
    up the newest complete version and the checkpoint's next batch.
    """
    table = f"{out_dir}/conditions"
    version = latest_version(spark, table)
    stream = spark.readStream.schema(STATION_FEED_SCHEMA).parquet(landing)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, stations, table, version)

    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return conditions(spark, table)


def conditions(spark: SparkSession, table: str) -> DataFrame:
    versions = latest_version(spark, table)
    if not versions:
        return spark.createDataFrame([], "station_id bigint, observed_at timestamp_ntz, reading_id bigint, aqi double, category string")
    cur = spark.read.parquet(f"{table}/v{versions[-1]}")
    return cur.select("station_id", spec.TS, "reading_id", "aqi", banding.category(F.col("aqi")).alias("category"))
