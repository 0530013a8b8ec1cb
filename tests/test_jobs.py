"""Stores, attributions and streams: invariants on real tables."""

from __future__ import annotations

import numpy as np
import pytest

from horizoncast import queries as Q
from horizoncast.session import run_dir
from horizoncast.streaming import live_conditions


def test_live_conditions_stream_equals_batch(spark, data_dir):
    from horizoncast.sources import feed
    from horizoncast.sources.tables import read_table
    root = f"{data_dir}/sf0.001"
    got = {r["station_id"]: (r["observed_at"], r["reading_id"]) for r in Q.live_conditions_stream(spark, root).collect()}
    polls = feed.parse_polls(read_table(spark, root, "station_feed"), read_table(spark, root, "stations"))
    want = {r["station_id"]: (r["observed_at"], r["reading_id"]) for r in feed.latest_readings(polls).collect()}
    assert got == want


def test_interrupted_version_is_passed_over(spark):
    table = run_dir(spark, "test-versions")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/v0")
    assert live_conditions.latest_version(spark, table) == []
    assert live_conditions.next_version(spark, table) == 1
