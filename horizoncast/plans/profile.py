"""Descriptive statistics of the hourly series, per station.

Every report is an aggregate keyed by station (and a period), so Spark
combines partial results map-side before the shuffle and a station with far
more rows than others costs no more than its share of partial aggregates.
Reports that need whole-series order (last rows, lags) use blocked windows
or a per-station row limit that Spark applies before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horizoncast import spec
from horizoncast.functions import banding
from horizoncast.functions.stats import exact_quantiles, pair_count, pearson, sample_skewness
from horizoncast.functions.timeparse import epoch_hours
from horizoncast.operators.blocks import block_window, home_rows, with_blocks
from horizoncast.session import ship_package

ST = spec.STATION
TS = spec.TS



def series_coverage(s: DataFrame) -> DataFrame:
    agg = s.groupBy(ST).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(TS).alias("first_at"), F.max(TS).alias("last_at")
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("first_at"), F.col("last_at")) / F.lit(3.6e9)
    slots = (F.floor(hours) + 1).cast("long")
    return agg.select(
        ST, "n_rows", "first_at", "last_at",
        (hours / 24).alias("span_days"), slots.alias("slots"),
        (F.col("n_rows") / slots).alias("coverage"),
    )


def column_missingness(s: DataFrame, columns: Sequence[str] = spec.AQ_COLUMNS) -> DataFrame:
    agg = s.groupBy(ST).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in columns],
    )
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("null_count")) for c in columns])
    return agg.select(ST, "n_rows", F.inline(arr)).select(
        ST, "column_name", "n_rows", "null_count", (F.col("null_count") / F.col("n_rows")).alias("null_share")
    )


DISTRIBUTION_QS = (0.05, 0.25, 0.5, 0.75, 0.95)


def aqi_distribution(s: DataFrame, x: str = "aqi") -> DataFrame:
    known = s.where(F.col(x).isNotNull())
    moments = known.groupBy(ST).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"), sample_skewness(F.col(x)).alias("skew"),
    )
    qs = exact_quantiles(known, [ST], x, DISTRIBUTION_QS)
    return moments.join(qs, ST).select(
        ST, "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
        "p05", "p25", "p50", "p75", "p95", "max", "skew",
    )


def aqi_quantiles_approx(s: DataFrame, x: str = "aqi", rank_error: float = 0.01) -> DataFrame:
    """Approximate percentiles from a mergeable sketch: rank error at most ``rank_error * n``."""
    accuracy = int(math.ceil(1.0 / rank_error)) * 2
    known = s.where(F.col(x).isNotNull())
    agg = known.groupBy(ST).agg(
        F.count(x).alias("n"),
        F.percentile_approx(x, list(DISTRIBUTION_QS), accuracy).alias("_q"),
    )
    names = [f"p{round(q * 100):02d}" for q in DISTRIBUTION_QS]
    return agg.select(ST, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def exceedance_share(s: DataFrame, threshold: float = spec.HAZARD_THRESHOLD) -> DataFrame:
    agg = s.groupBy(ST).agg(
        F.count("aqi").alias("n_known"), F.count_if(F.col("aqi") >= threshold).alias("n_exceed")
    )
    return agg.select(ST, "n_known", "n_exceed",
                      F.when(F.col("n_known") > 0, F.col("n_exceed") / F.col("n_known")).alias("share"))


def aqi_histogram(s: DataFrame, bins: int = 70) -> DataFrame:
    """Equal-width bins from min to max per station, linear and log(1 + AQI) scales."""
    vals = s.select(
        ST,
        F.inline(F.array(
            F.struct(F.lit("linear").alias("scale"), F.col("aqi").alias("x")),
            F.struct(F.lit("log").alias("scale"), F.when(F.col("aqi") > -1, F.log1p("aqi")).alias("x")),
        )),
    ).where(F.col("x").isNotNull())
    rng = vals.groupBy(ST, "scale").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))

    def edge(b: Column) -> Column:
        return F.when(b > bins, F.col("hi")).otherwise(F.col("lo") + (F.col("hi") - F.col("lo")) * (b - 1) / bins)

    raw = F.floor((F.col("x") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))).cast("int") + 1
    raw = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    # Correct rounding at the edges, so bin b holds exactly [edge(b), edge(b + 1)).
    fixed = F.when(F.col("x") < edge(raw), raw - 1).when(
        (raw < bins) & (F.col("x") >= edge(raw + 1)), raw + 1
    ).otherwise(raw)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
    counts = vals.join(rng, [ST, "scale"]).groupBy(ST, "scale", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    allbins = rng.select(ST, "scale", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return allbins.join(counts, [ST, "scale", "bin"], "left").select(
        ST, "scale", F.col("bin").cast("int").alias("bin"), edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def daily_mean(s: DataFrame) -> DataFrame:
    """Mean AQI per local calendar day, every day of each station's span."""
    day = F.to_date(TS)
    per_day = s.groupBy(ST, day.alias("day")).agg(F.avg("aqi").alias("mean_aqi"), F.count("aqi").alias("n_hours"))
    span = per_day.groupBy(ST).agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    days = span.select(ST, F.explode(F.sequence("_a", "_b")).alias("day"))
    return days.join(per_day, [ST, "day"], "left").select(
        ST, "day", "mean_aqi", F.coalesce(F.col("n_hours"), F.lit(0)).cast("long").alias("n_hours")
    )


def daily_trend(daily: DataFrame, days: int = 30, min_days: int = 10) -> DataFrame:
    """Trailing mean of daily means over ``days`` dates, needing ``min_days`` with data.

    Daily rows per station are few (one per date), so one ordered window per
    station is cheap at any row volume.
    """
    w = Window.partitionBy(ST).orderBy("day").rowsBetween(1 - days, 0)
    trend = F.when(F.count("mean_aqi").over(w) >= min_days, F.avg("mean_aqi").over(w))
    return daily.select(ST, "day", "mean_aqi", trend.alias("trend_30d"))


def monthly_climatology(s: DataFrame) -> DataFrame:
    known = s.where(F.col("aqi").isNotNull()).select(ST, F.month(TS).alias("month"), "aqi")
    agg = known.groupBy(ST, "month").agg(
        F.avg("aqi").alias("mean"), F.stddev_samp("aqi").alias("std"), F.max("aqi").alias("max"),
        F.count("aqi").alias("_n"),
    )
    med = exact_quantiles(known, [ST, "month"], "aqi", [("median", 0.5)])
    return agg.join(med, [ST, "month"]).select(
        ST, F.col("month").cast("int").alias("month"), "mean", "median",
        F.when(F.col("_n") >= 2, F.col("std")).alias("std"), "max",
        banding.category(F.col("mean")).alias("category"),
    )


def period_means(s: DataFrame, *parts: tuple[str, Column]) -> DataFrame:
    """Mean AQI and hour count per station and calendar period(s) with data."""
    known = s.where(F.col("aqi").isNotNull())
    return known.groupBy(ST, *[p.alias(n) for n, p in parts]).agg(
        F.avg("aqi").alias("mean_aqi"), F.count("aqi").alias("n_hours")
    ).select(ST, *[F.col(n).cast("int").alias(n) for n, _ in parts], "mean_aqi", "n_hours")


def year_month_means(s: DataFrame) -> DataFrame:
    return period_means(s, ("year", F.year(TS)), ("month", F.month(TS)))


def hourly_profile(s: DataFrame) -> DataFrame:
    return period_means(s, ("hour", F.hour(TS)))


def weekday_profile(s: DataFrame) -> DataFrame:
    return period_means(s, ("day_of_week", F.weekday(TS)))


def cycle_extremes(s: DataFrame) -> DataFrame:
    """Worst and best month and hour, daily and weekly swings, in one pass.

    Each reading is tagged with its month, hour and weekday, so one grouped
    mean per (station, kind, period) serves all three cycles.
    """
    known = s.where(F.col("aqi").isNotNull())
    tagged = known.select(ST, "aqi", F.inline(F.array(
        F.struct(F.lit("month").alias("kind"), F.month(TS).alias("period")),
        F.struct(F.lit("hour").alias("kind"), F.hour(TS).alias("period")),
        F.struct(F.lit("weekday").alias("kind"), F.weekday(TS).alias("period")),
    )))
    means = tagged.groupBy(ST, "kind", "period").agg(F.avg("aqi").alias("m"))

    def worst(kind: str) -> Column:
        return F.max_by(F.col("period"), F.when(F.col("kind") == kind, F.struct(F.col("m"), -F.col("period"))))

    def best(kind: str) -> Column:
        return F.min_by(F.col("period"), F.when(F.col("kind") == kind, F.struct(F.col("m"), F.col("period"))))

    def swing(kind: str) -> Column:
        m = F.when(F.col("kind") == kind, F.col("m"))
        return F.max(m) - F.min(m)

    return means.groupBy(ST).agg(
        worst("month").cast("int").alias("worst_month"), best("month").cast("int").alias("best_month"),
        worst("hour").cast("int").alias("worst_hour"), best("hour").cast("int").alias("best_hour"),
        swing("hour").alias("daily_swing"), swing("weekday").alias("weekly_swing"),
    )


def hour_month_pivot(s: DataFrame) -> DataFrame:
    known = s.where(F.col("aqi").isNotNull()).select(ST, F.hour(TS).alias("hour"), F.month(TS).alias("month"), "aqi")
    piv = known.groupBy(ST, "hour").pivot("month", list(range(1, 13))).agg(F.avg("aqi"))
    return piv.select(ST, F.col("hour").cast("int").alias("hour"),
                      *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def pair_moments(x: np.ndarray, first: np.ndarray, second: np.ndarray) -> dict[str, np.ndarray]:
    """Over the rows of ``x`` where columns ``first`` and ``second`` are both known (not NaN), for each pair of columns:
    their number, means, ranges and sums of products of deviations."""
    known = ~np.isnan(x)
    seen = known.astype(float)
    from_first = np.where(known, x - np.where(known.any(axis=0), x[known.argmax(axis=0), np.arange(x.shape[1])], 0.0), 0.0)
    count, total = seen.T @ seen, from_first.T @ seen
    per = np.maximum(count, 1)
    squares, products = (from_first**2).T @ seen - total**2 / per, from_first.T @ from_first - total * total.T / per
    low = np.array([np.where(known & one[:, None], x, np.inf).min(axis=0, initial=np.inf) for one in known.T]).T
    high = np.array([np.where(known & one[:, None], x, -np.inf).max(axis=0, initial=-np.inf) for one in known.T]).T
    mean = np.clip(np.where(known, x, 0.0).T @ seen / per, low, high)
    squares = np.where(low < high, np.maximum(squares, 0.0), 0.0)
    out = {"n": count[first, second].astype(np.int64), "xy": products[first, second]}
    for name, own, other in (("x", first, second), ("y", second, first)):
        out |= {f"m{name}": mean[own, other], f"{name}{name}": squares[own, other], f"low_{name}": low[own, other], f"high_{name}": high[own, other]}
    return out


def correlation_matrix(j: DataFrame, columns: Sequence[str] = spec.CORRELATION_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson correlations per station.

    The moments of all pairs come from one pass over each station's time blocks, by matrix products. Spark then
    adds up the blocks, a few rows for each pair, so hours are never multiplied by the number of pairs.
    """
    ship_package(j.sparkSession)
    pairs = [(i, k) for i in range(len(columns)) for k in range(i + 1, len(columns))]
    first, second = np.array(pairs).T
    numbers = ["mx", "my", "xx", "yy", "xy", "low_x", "high_x", "low_y", "high_y"]

    def block_moments(block: pa.Table) -> pa.Table:
        x = np.column_stack([block.column(c).to_numpy() for c in columns])
        found = pair_moments(x.astype(float), first, second)
        station = pa.array([block.column(ST)[0].as_py()] * len(pairs), block.schema.field(ST).type)
        return pa.table({ST: station, "pair": pa.array(np.arange(len(pairs)), pa.int32()), "n": found["n"], **{c: found[c] for c in numbers}})

    hours = j.select(ST, F.floor(epoch_hours(F.col(TS)) / F.lit(spec.BLOCK_HOURS)).alias("_b"), *[F.col(c).cast("double").alias(c) for c in columns])
    blocks = hours.groupBy(ST, "_b").applyInArrow(
        block_moments, f"{ST} {j.schema[ST].dataType.simpleString()}, pair int, n long, " + ", ".join(f"{c} double" for c in numbers))
    n, whole = F.col("n"), Window.partitionBy(ST, "pair")
    apart = {c: F.when(n > 0, F.col(c) - F.sum(F.when(n > 0, n * F.col(c))).over(whole) / F.sum(n).over(whole)) for c in ("mx", "my")}
    agg = blocks.select("*", apart["mx"].alias("dx"), apart["my"].alias("dy")).groupBy(ST, "pair").agg(
        F.sum("n").alias("n_pairs"),
        *[F.sum(F.when(n > 0, F.col(a + b) + n * F.col(f"d{a}") * F.col(f"d{b}"))).alias(a + b) for a, b in ("xx", "yy", "xy")],
        *[(F.min(f"low_{a}") < F.max(f"high_{a}")).alias(f"varies_{a}") for a in "xy"])
    r = F.when((F.col("n_pairs") >= 2) & F.col("varies_x") & F.col("varies_y") & (F.col("xx") > 0) & (F.col("yy") > 0),
               F.col("xy") / F.sqrt(F.col("xx") * F.col("yy")))
    names = F.array(*[F.struct(F.lit(columns[i]).alias("col_a"), F.lit(columns[k]).alias("col_b")) for i, k in pairs])
    return agg.withColumn("_names", names[F.col("pair")]).select(ST, "_names.col_a", "_names.col_b", "n_pairs", r.alias("r"))


def driver_ranking(j: DataFrame, target: str = "aqi",
                   variables: Sequence[str] = spec.CORRELATION_COLUMNS[1:]) -> DataFrame:
    agg = j.groupBy(ST).agg(*[
        F.when(pair_count(F.col(v), F.col(target)) >= 2, pearson(F.col(v), F.col(target))).alias(f"_r_{v}")
        for v in variables
    ])
    arr = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(f"_r_{v}").alias("r")) for v in variables])
    rows = agg.select(ST, F.inline(arr))
    w = Window.partitionBy(ST).orderBy(F.col("r").asc_nulls_last(), F.col("variable"))
    return rows.select(ST, "variable", "r", F.row_number().over(w).cast("int").alias("rank"))


def _response_rows(j: DataFrame) -> DataFrame:
    return j.where(
        F.col("aqi").isNotNull() & F.col("boundary_layer_height").isNotNull()
        & F.col("wind_speed_10m").isNotNull() & F.col("precipitation").isNotNull()
    )


def ventilation_response(j: DataFrame, q: int = 10) -> DataFrame:
    """Mean AQI per quantile bin of ventilation index and of mixing depth.

    Edges are exact quantiles; equal edges merge, bins are right-closed with
    the first also holding its lower edge (ties are never split across bins).
    """
    rows = _response_rows(j).select(ST, "aqi", F.inline(F.array(
        F.struct(F.lit("ventilation").alias("driver"),
                 (F.col("boundary_layer_height") * F.col("wind_speed_10m")).alias("x")),
        F.struct(F.lit("blh").alias("driver"), F.col("boundary_layer_height").alias("x")),
    )))
    qs = [(f"e{i}", i / q) for i in range(q + 1)]
    edges = exact_quantiles(rows, [ST, "driver"], "x", qs).select(
        ST, "driver", F.array_distinct(F.array(*[F.col(n) for n, _ in qs])).alias("edges")
    )
    e = F.col("edges")
    idx = F.greatest(F.size(F.filter(e, lambda v: v < F.col("x"))) - 1, F.lit(0))
    binned = rows.join(edges, [ST, "driver"]).select(ST, "driver", "aqi", e.alias("edges"), idx.alias("bin"))
    return binned.groupBy(ST, "driver", "bin").agg(
        F.first("edges").alias("_e"), F.avg("aqi").alias("mean_aqi"), F.count(F.lit(1)).alias("n")
    ).select(
        ST, "driver", F.col("bin").cast("int").alias("bin"),
        F.get("_e", F.col("bin")).alias("lo"),
        F.coalesce(F.get("_e", F.col("bin") + 1), F.get("_e", F.col("bin"))).alias("hi"),
        "mean_aqi", "n",
    )


def rain_effect(j: DataFrame, wet_above: float = 0.1) -> DataFrame:
    wet = F.col("precipitation") > wet_above
    return _response_rows(j).groupBy(ST).agg(
        F.count_if(wet).alias("n_wet"), F.avg(F.when(wet, F.col("aqi"))).alias("wet_mean"),
        F.count_if(~wet).alias("n_dry"), F.avg(F.when(~wet, F.col("aqi"))).alias("dry_mean"),
    )


def category_share(s: DataFrame) -> DataFrame:
    band = banding.category(F.col("aqi"))
    agg = s.groupBy(ST).agg(*[F.count_if(band == lab).alias(f"_{i}") for i, lab in enumerate(spec.BAND_LABELS)])
    total = sum(F.col(f"_{i}") for i in range(len(spec.BAND_LABELS)))
    arr = F.array(*[F.struct(F.lit(lab).alias("category"), F.col(f"_{i}").alias("hours"))
                    for i, lab in enumerate(spec.BAND_LABELS)])
    return agg.select(ST, total.alias("_t"), F.inline(arr)).select(
        ST, "category", "hours", F.when(F.col("_t") > 0, 100 * F.col("hours") / F.col("_t")).alias("pct")
    )


def category_mix(s: DataFrame) -> DataFrame:
    labels = [*spec.BAND_LABELS, spec.UNKNOWN_BAND]
    known = s.where(F.col("aqi").isNotNull())
    band = banding.category(F.col("aqi"))
    agg = known.groupBy(ST, F.month(TS).alias("month")).agg(
        F.count(F.lit(1)).alias("_t"), *[F.count_if(band == lab).alias(f"_{i}") for i, lab in enumerate(labels)]
    )
    arr = F.array(*[F.struct(F.lit(lab).alias("category"), F.col(f"_{i}").alias("hours"))
                    for i, lab in enumerate(labels)])
    return agg.select(ST, F.col("month").cast("int").alias("month"), "_t", F.inline(arr)).select(
        ST, "month", "category", "hours", (100 * F.col("hours") / F.col("_t")).alias("pct")
    )


def autocorrelation(g: DataFrame, max_lag: int = spec.WEEK_HOURS) -> DataFrame:
    """Pearson correlation of AQI with itself k hours earlier, each lag on its own pairs.

    Lags come from blocked windows; each row then contributes one
    (lag, x_t, x_{t-k}) triple per k, folded map-side into co-moments per
    (station, lag) before the shuffle.
    """
    blocked = with_blocks(g.select(ST, TS, "aqi"), before=max_lag, after=0)
    w = block_window()
    lags = F.array(*[F.lag("aqi", k).over(w) for k in range(1, max_lag + 1)])
    rows = home_rows(blocked.select(ST, TS, "_blk", "_home", "aqi", lags.alias("_lags")))
    pairs = rows.where(F.col("aqi").isNotNull()).select(ST, "aqi", F.posexplode("_lags").alias("_k", "prev"))
    agg = pairs.groupBy(ST, (F.col("_k") + 1).alias("lag_h")).agg(
        pair_count(F.col("aqi"), F.col("prev")).alias("n_pairs"),
        pearson(F.col("aqi"), F.col("prev")).alias("_r"),
    )
    r = F.when(F.col("n_pairs") >= 2, F.col("_r"))
    return agg.select(ST, F.col("lag_h").cast("int").alias("lag_h"), F.col("n_pairs").cast("long").alias("n_pairs"),
                      r.alias("r"), (r * r).alias("r2"))


def latest_rows(s: DataFrame, n: int) -> DataFrame:
    """Each station's ``n`` newest rows with ``recency`` 1 for the newest.

    ``row_number() <= n`` lets Spark keep only n rows per station in every map
    task before the shuffle (a window group limit), so a long series never
    travels whole.
    """
    w = Window.partitionBy(ST).orderBy(F.col(TS).desc())
    return s.select("*", F.row_number().over(w).alias("recency")).where(F.col("recency") <= n)


def last_hours_window(s: DataFrame, n: int = spec.WEEK_HOURS) -> DataFrame:
    rows = latest_rows(s, n)
    return rows.select(ST, TS, F.col("recency").cast("int").alias("recency"), *spec.AQ_COLUMNS)


def recent_summary(s: DataFrame, days: Sequence[int] = (7, 14, 30),
                   threshold: float = spec.HAZARD_THRESHOLD) -> DataFrame:
    rows = latest_rows(s.select(ST, TS, "aqi"), 24 * max(days))
    tagged = rows.select(ST, "aqi", F.explode(F.filter(
        F.array(*[F.lit(d) for d in days]), lambda d: F.col("recency") <= d * 24
    )).alias("days"))
    agg = tagged.groupBy(ST, "days").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("aqi").alias("mean_aqi"), F.max("aqi").alias("max_aqi"),
        F.min("aqi").alias("min_aqi"), F.count("aqi").alias("_k"), F.count_if(F.col("aqi") >= threshold).alias("_h"),
    )
    return agg.select(ST, F.col("days").cast("int").alias("days"), "n_rows", "mean_aqi", "max_aqi", "min_aqi",
                      F.when(F.col("_k") > 0, 100 * F.col("_h") / F.col("_k")).alias("pct_hazard"))


def aqi_banding(s: DataFrame) -> DataFrame:
    cat = banding.category(F.col("aqi"))
    return s.select(ST, TS, "aqi", cat.alias("category")).select(
        ST, TS, "aqi", "category", banding.color(F.col("category")).alias("color"),
        banding.advice(F.col("category")).alias("advice"),
    )
