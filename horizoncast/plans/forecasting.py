"""Scoring, publishing forecasts, hazard alerts and linear explanations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horizoncast import spec
from horizoncast.functions import banding
from horizoncast.functions.stats import r2_score
from horizoncast.functions.timeparse import add_hours
from horizoncast.operators.blocks import block_window, home_rows, with_blocks
from horizoncast.plans.training import H, ST, TS, LinearModel, predict_by_group



def ridge_table(models: Mapping[int, LinearModel], metrics: DataFrame) -> DataFrame:
    """One row per horizon and term with the pooled test metrics repeated."""
    spark = metrics.sparkSession
    rows = []
    for h, m in sorted(models.items()):
        rows += [(int(h), f, float(b)) for f, b in zip(m.features, m.coef)]
        rows.append((int(h), "intercept", float(m.intercept)))
    terms = spark.createDataFrame(rows, f"{H} int, term string, coefficient double")
    return terms.join(metrics.select(H, F.col("n").alias("n_test"), "rmse", "mae", "r2"), H, "left")


def batch_scores(rows: DataFrame, models: Mapping[int, LinearModel]) -> DataFrame:
    scored = predict_by_group(rows, models)
    return scored.select(ST, TS, H, add_hours(F.col(TS), F.col(H)).alias("valid_at"), "prediction")


def publish(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Forecast from each station's newest fully-featured hour, per horizon."""
    newest = scored.groupBy(ST, H).agg(F.max_by(F.struct(TS, "prediction"), F.col(TS)).alias("_w"))
    cat = catalog.select(H, F.col("model_name").alias("registered_model"), "version")
    out = newest.select(
        ST, H, F.col(f"_w.{TS}").alias("origin_at"),
        add_hours(F.col(f"_w.{TS}"), F.col(H)).alias("valid_at"),
        F.col("_w.prediction").alias("forecast"),
    )
    return out.join(cat, H, "left").select(
        ST, H, "origin_at", "valid_at", "forecast", banding.category(F.col("forecast")).alias("category"),
        "registered_model", F.col("version").cast("int").alias("version"),
    )


def alerts(forecasts: DataFrame, threshold: float = spec.HAZARD_THRESHOLD) -> DataFrame:
    """Breached horizons per station and the worst one (earliest horizon on ties).

    Input columns: station_id, horizon_h, origin_at, valid_at, forecast.
    """
    hit = forecasts.where(F.col("forecast") >= threshold)
    agg = hit.groupBy(ST).agg(
        F.sort_array(F.collect_set(F.col(H))).alias("_hs"),
        F.max_by(F.struct(H, "forecast", "valid_at", "origin_at"),
                 F.struct(F.col("forecast"), -F.col(H))).alias("_w"),
    )
    return agg.select(
        ST, F.col("_w.origin_at").alias("origin_at"),
        F.array_join(F.transform("_hs", lambda h: F.concat(h.cast("string"), F.lit("h"))), ", ").alias("breached"),
        F.col(f"_w.{H}").cast("int").alias("worst_h"), F.col("_w.forecast").alias("worst_value"),
        F.col("_w.valid_at").alias("worst_at"), banding.category(F.col("_w.forecast")).alias("worst_category"),
    )


def stand_in_forecasts(g: DataFrame, horizons: Sequence[int] = spec.HORIZONS) -> DataFrame:
    """Observed AQI at t+H from the latest hour t where every horizon has one.

    Stands in for a model when checking the alert logic on real series.
    """
    blocked = with_blocks(g.select(ST, TS, "aqi"), before=0, after=max(horizons))
    w = block_window()
    wide = home_rows(blocked.select(ST, TS, "_blk", "_home", *[F.lead("aqi", h).over(w).alias(f"_f{h}") for h in horizons]))
    ok = None
    for h in horizons:
        ok = F.col(f"_f{h}").isNotNull() if ok is None else ok & F.col(f"_f{h}").isNotNull()
    latest = wide.where(ok).groupBy(ST).agg(
        F.max_by(F.struct(TS, *[f"_f{h}" for h in horizons]), F.col(TS)).alias("_w")
    )
    arr = F.array(*[F.struct(F.lit(h).alias(H), F.col(f"_w._f{h}").alias("forecast")) for h in horizons])
    return latest.select(ST, F.col(f"_w.{TS}").alias("origin_at"), F.inline(arr)).select(
        ST, H, "origin_at", add_hours(F.col("origin_at"), F.col(H)).alias("valid_at"), "forecast"
    )


def timeline(observed_tail: DataFrame, published: DataFrame) -> DataFrame:
    obs = observed_tail.select(ST, F.lit("observed").alias("kind"), F.col(TS).alias("at"),
                               F.lit(None).cast("int").alias(H), F.col("aqi").alias("value"))
    fc = published.select(ST, F.lit("forecast").alias("kind"), F.col("valid_at").alias("at"),
                          F.col(H).cast("int").alias(H), F.col("forecast").alias("value"))
    return obs.unionByName(fc)


def linear_attributions(test: DataFrame, models: Mapping[int, LinearModel]) -> DataFrame:
    """Mean |coef * (z - mean train z)| per horizon and feature; train z has mean 0."""
    parts = []
    for h, m in models.items():
        z = m.standardized()
        arr = F.array(*[F.struct(F.lit(f).alias("feature"), (F.lit(b) * zj).alias("a"))
                        for f, b, zj in zip(m.features, m.coef, z)])
        parts.append(test.where(F.col(H) == h).select(H, F.inline(arr)))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    imp = long.groupBy(H, "feature").agg(F.avg(F.abs("a")).alias("importance"))
    rank = F.row_number().over(Window.partitionBy(H).orderBy(F.col("importance").desc(), F.col("feature")))
    return imp.select(H, "feature", "importance", rank.cast("int").alias("rank"),
                      F.when(F.col("feature").startswith("fc_"), F.lit("forecast")).otherwise(F.lit("history")).alias("kind"))


def permutation_importance(test: DataFrame, models: Mapping[int, LinearModel], repeats: int = 3,
                           seed: int = 42, bucket_rows: int = 1_000_000) -> DataFrame:
    """Mean fall in test R-squared when one feature's values are shuffled among test rows.

    For each repeat the test rows are put in a random order inside random buckets of about ``bucket_rows`` rows.
    Every row takes the feature's value of the row before it, and the first one that of the last, so the
    shuffled column is a permutation of the original values. One order serves all features, each shuffled on
    its own, so the rows are dealt out once for each repeat.
    """
    feats = list(next(iter(models.values())).features)
    counts = {r[H]: r["n"] for r in test.groupBy(H).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_buckets = max(1, max(counts.values(), default=1) // bucket_rows)
    copies = test.select(ST, TS, H, "y", *feats, F.explode(F.array(*[F.lit(r) for r in range(1, repeats + 1)])).alias("rep"))
    keyed = copies.select(
        H, "rep", "y", *feats,
        F.pmod(F.xxhash64(ST, TS, "rep", F.lit(seed)), F.lit(n_buckets)).alias("_bk"),
        F.xxhash64(ST, TS, "rep", F.lit(seed + 1)).alias("_u"),
    )
    part = Window.partitionBy(H, "rep", "_bk").orderBy("_u", "y", *feats)
    whole = part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    donor, final = F.lag(F.struct(*feats)).over(part), F.last(F.struct(*feats)).over(whole)
    paired = keyed.select(H, "rep", "y", *feats, F.coalesce(donor, final).alias("_donor"))
    shuffled = None
    for h, m in models.items():
        each = F.array(*[F.struct(F.lit(f).alias("feature"), m.prediction({f: F.col(f"_donor.{f}")}).alias("pred")) for f in feats])
        shuffled = F.when(F.col(H) == h, each) if shuffled is None else shuffled.when(F.col(H) == h, each)
    scored = paired.select(H, "rep", "y", F.inline(shuffled))
    per_rep = scored.groupBy(H, "feature", "rep").agg(r2_score(F.col("y"), F.col("pred")).alias("r2"))
    base_r2 = predict_by_group(test, models).groupBy(H).agg(r2_score(F.col("y"), F.col("prediction")).alias("base_r2"))
    mean_r2 = per_rep.groupBy(H, "feature").agg(F.avg("r2").alias("_m"))
    return mean_r2.join(base_r2, H).select(H, "feature", "base_r2", (F.col("base_r2") - F.col("_m")).alias("importance"))
