"""Model inputs against the feature table, histogram bins, and rejects of replayed batches."""

from __future__ import annotations
from horizoncast.plans.profile import aqi_histogram


def test_every_value_lies_in_its_published_bin(spark):
    values = [0.0, 0.1, 0.3, 0.7, 0.95, 1.0, 0.6, 0.9]
    rows = spark.createDataFrame([(1, v) for v in values], "station_id long, aqi double")
    bins = aqi_histogram(rows, bins=10).where("scale = 'linear'").orderBy("bin").collect()
    assert bins[0].lo == 0.0 and bins[-1].hi == 1.0
    for b in bins:
        assert b.n == sum(b.lo <= v < b.hi or (b.bin == 10 and v == b.hi) for v in values), b
