"""Splits, moments and flattened payloads: the inputs of every fit. All rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from horizoncast import queries as Q
from horizoncast.functions.timeparse import parse_payload_hour
from horizoncast.operators.blocks import with_blocks
from horizoncast.plans import training
from horizoncast.sources.payloads import flatten_aq
from horizoncast.sources.tables import read_table

T0 = datetime(2024, 1, 1)


def top(df) -> str:
    """The executed plan down to its first broadcast: what happens to the rows themselves."""
    return df._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]


def test_splits_follow_time_without_sorting_the_rows(spark):
    sizes = {1: 5000, 2: 731, 3: 199, 4: 200}
    hours = {s: sorted(np.random.default_rng(s).choice(3 * n, n, replace=False).tolist()) for s, n in sizes.items()}
    rows = spark.createDataFrame([(s, 24, T0 + timedelta(hours=h), float(h)) for s, found in hours.items() for h in found],
                                 "station_id long, horizon_h int, observed_at timestamp_ntz, aqi double").repartition(7)
    split = training.label_splits(rows)
    assert "Window" not in top(split) and "Sort" not in top(split)
    got = {(r.station_id, int(r.aqi)): r.split for r in split.collect()}
    want = {}
    for s, found in hours.items():
        train = int(0.8 * len(found))
        for i, h in enumerate(found if len(found) >= 200 else []):
            want[s, h] = "fit" if i < int(0.9 * train) else "validation" if i < train else "test"
    assert got == want


def test_a_group_too_small_to_train_on_is_all_test(spark):
    rows = spark.createDataFrame([(1, 24, T0)], "station_id long, horizon_h int, observed_at timestamp_ntz")
    assert [r.split for r in training.label_splits(rows, min_rows=1).collect()] == ["test"]


def test_moments_of_many_tasks_add_up_and_constants_do_not_vary(spark):
    r = np.random.default_rng(1)
    x = np.column_stack([1e6 + r.normal(size=3000), np.full(3000, 0.1), r.normal(size=3000)])
    rows = spark.createDataFrame([(i % 2, *map(float, v)) for i, v in enumerate(x)], "g int, a double, b double, y double").repartition(6)
    found = training.moments_by_group(rows, ["a", "b"], ["g"])
    for g in (0, 1):
        part, m = x[g::2], found[g,]
        assert m.n == 1500 and np.allclose(m.mean, part.mean(axis=0), rtol=1e-12)
        assert np.allclose(m.products, 1500 * np.cov(part.T, bias=True), rtol=1e-6, atol=1e-6)
        assert m.mean[1] == 0.1 and not m.products[1].any()
    assert training.moments_of(x[:1]).n == 1 and training.moments_by_group(rows.limit(0), ["a", "b"], ["g"]) == {}


def test_payload_hours_are_read_without_a_function_for_each_element(spark, data_dir):
    rows = flatten_aq(read_table(spark, f"{data_dir}/sf0.001", "aq_payloads"), dedupe=False)
    assert "lambdafunction" not in rows._jdf.queryExecution().optimizedPlan().toString()
    texts = ["2024-02-29T23:00", "2023-02-29T00:00", "2024-01-01 05:00", "2024-01-01T05:00:00", "2024-01-01T24:00", "24-1-1T1:00", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_payload_hour(F.col("t")).alias("x")).collect()
    assert [r.x for r in got] == [datetime(2024, 2, 29, 23), *[None] * 7]


def test_blocks_copy_context_without_a_function_for_each_element(spark):
    hours = [-1, 0, 2, 3, 94, 95, 96, 99]
    rows = spark.createDataFrame([(1, T0.replace(year=1970) + timedelta(hours=h)) for h in hours] + [(1, None)],
                                 "station_id long, observed_at timestamp_ntz")
    blocked = with_blocks(rows, before=2, after=3, block_hours=96)
    assert "lambdafunction" not in blocked._jdf.queryExecution().optimizedPlan().toString()
    got = sorted((hours.index(int((r.observed_at - datetime(1970, 1, 1)).total_seconds() // 3600)), r._home, r._blk) for r in blocked.collect())
    assert got == [(0, -1, -1), (0, -1, 0), (1, 0, -1), (1, 0, 0), (2, 0, -1), (2, 0, 0), (3, 0, 0), (4, 0, 0), (4, 0, 1),
                   (5, 0, 0), (5, 0, 1), (6, 1, 0), (6, 1, 1), (7, 1, 1)]


def test_model_rows_are_not_shuffled_again_by_station(spark, data_dir):
    rows = Q._compact_rows(spark, f"{data_dir}/sf0.001")
    assert "Join" not in rows._jdf.queryExecution().executedPlan().toString().split("Window")[0]
