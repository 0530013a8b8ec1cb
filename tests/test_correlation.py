"""Pairwise correlations against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from horizoncast.plans import profile


def test_correlations_over_several_blocks(spark, capsys):
    """Made-up series with gaps, a constant column and one that is constant wherever the others are known."""
    r = np.random.default_rng(3)
    n = 5000
    x = pd.DataFrame({"a": r.normal(size=n), "level": 1000 + r.normal(size=n), "flat": np.full(n, 0.1)})
    x["b"] = x["a"] * 0.5 + r.normal(size=n) + np.arange(n) / n
    x["part"] = np.where(np.arange(n) % 2, 0.3, r.normal(size=n))
    x.loc[np.arange(n) % 2 == 0, "b"] = np.nan
    x.loc[r.random(n) < 0.1, "a"] = np.nan
    x["none"] = np.nan
    columns = list(x.columns)
    rows = x.assign(station_id=7, observed_at=pd.date_range("2024-01-01", periods=n, freq="h").astype(str))
    j = spark.createDataFrame(rows.astype(object).where(rows.notna(), None).values.tolist(),
                              ", ".join(f"{c} double" for c in columns) + ", station_id long, observed_at string") \
        .withColumn("observed_at", F.col("observed_at").cast("timestamp_ntz"))
    found = profile.correlation_matrix(j, columns)
    got = {(m.col_a, m.col_b): m for m in found.collect()}
    assert len(got) == len(columns) * (len(columns) - 1) // 2
    for (one, other), m in got.items():
        both = x[[one, other]].dropna()
        assert m.n_pairs == len(both)
        if len(both) < 2 or both[one].nunique() == 1 or both[other].nunique() == 1:
            assert m.r is None
        else:
            assert abs(m.r - np.corrcoef(both[one], both[other])[0, 1]) < 1e-9
    found.explain()
    assert "Generate" not in capsys.readouterr().out, "hours are not repeated for every pair"
