"""Statistics as aggregate expressions that stay inside the JVM.

Correlations come from co-moments (``regr_sxx``, ``regr_sxy``...), which Spark
aggregates partially before the shuffle, and are guarded so a constant side
gives null instead of a division error. Exact quantiles use the per-value
counts of a group (see ``exact_quantiles``), never a collected list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation over pairs where both are non-null; null if a side is constant."""
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def pair_count(y: Column, x: Column) -> Column:
    return F.regr_count(y, x)


def sample_skewness(x: Column) -> Column:
    """Bias-corrected sample skewness; null under three values or zero spread."""
    n = F.count(x)
    g1 = F.skewness(x)
    return F.when((n >= 3) & (F.stddev_samp(x) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def r2_score(y: Column, pred: Column) -> Column:
    """1 - SSE/SST; null when SST is zero."""
    sse = F.sum((y - pred) * (y - pred))
    sst = F.var_pop(y) * F.count(y)
    return F.when(sst > 0, 1 - sse / sst)


def regression_metrics(y: Column, pred: Column) -> list[Column]:
    """n, rmse, mae, r2 of ``pred`` against ``y``."""
    err = y - pred
    return [
        F.count(err).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        r2_score(y, pred).alias("r2"),
    ]


def exact_quantiles(df: DataFrame, keys: Sequence[str], x: str, qs: Sequence[float],
                    prefix: str = "p") -> DataFrame:
    """Exact linear-interpolation quantiles of ``x`` per group of ``keys``.

    Value at position (n - 1) q of the sorted non-null values, interpolated
    between neighbours. Work is one count per distinct (group, value) — the
    partial aggregate collapses repeats before the shuffle — then a running
    sum over each group's distinct values. Memory per group is its number of
    distinct values, not its number of rows. Output column per q is
    ``{prefix}{round(q*100):02d}`` unless ``qs`` are given as (name, q) pairs.
    """
    named = [(q if isinstance(q, tuple) else (f"{prefix}{round(q * 100):02d}", q)) for q in qs]
    counts = df.where(F.col(x).isNotNull()).groupBy(*keys, x).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(x)
    ranked = counts.select(
        *keys, x, "_c",
        (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")).alias("_lo"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    # Each distinct value covers 0-based ranks [_lo, _lo + _c - 1].
    picks = []
    for name, q in named:
        pos = (F.col("_n") - 1) * F.lit(float(q))
        k = F.floor(pos)
        covers_k = (F.col("_lo") <= k) & (k <= F.col("_lo") + F.col("_c") - 1)
        covers_k1 = (F.col("_lo") <= k + 1) & (k + 1 <= F.col("_lo") + F.col("_c") - 1)
        picks += [
            F.max(F.when(covers_k, F.col(x))).alias(f"_a_{name}"),
            F.max(F.when(covers_k1, F.col(x))).alias(f"_b_{name}"),
            F.first(pos - k).alias(f"_f_{name}"),
        ]
    agg = ranked.groupBy(*keys).agg(*picks)
    out = [F.col(k) for k in keys]
    for name, _ in named:
        a, b, f = F.col(f"_a_{name}"), F.col(f"_b_{name}"), F.col(f"_f_{name}")
        out.append(F.when(b.isNull() | (f == 0), a).otherwise(a + (b - a) * f).alias(name))
    return agg.select(*out)
