"""Model inputs, time-ordered splits, baselines and the pooled linear forecaster.

Design notes for scale:

* Model rows come from one blocked-window pass over the joined grid (AQI now,
  a day ago, weather at the target hour, AQI at the target hour).
* Splits in time order need no sort of the rows: rows are counted per
  (station, horizon, time block), a running sum over the few blocks tells in
  which ones the fit and training rows end, and only those blocks' rows are
  put in order. Two times per station and horizon then label every row.
* The ridge forecaster is solved exactly from means and sums of products per
  horizon (a few dozen numbers), which tasks work out as matrix products;
  only those reach the driver, and scoring is a column expression evaluated
  on executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from horizoncast import spec
from horizoncast.functions.stats import regression_metrics
from horizoncast.functions.timeparse import epoch_hours
from horizoncast.operators.blocks import block_window, home_rows, with_blocks
from horizoncast.session import ship_package

ST = spec.STATION
TS = spec.TS
H = "horizon_h"

# Weather columns read at the target hour, by model feature name.
TARGET_WEATHER = {
    "fc_temperature_2m": "temperature_2m",
    "fc_wind_speed_10m": "wind_speed_10m",
    "fc_precipitation": "precipitation",
    "fc_boundary_layer_height": "boundary_layer_height",
}


# ------------------------------------------------------------------ ordering and splits

def split_ends(rows: DataFrame, keys: Sequence[str] = (ST, H), min_rows: int = spec.MIN_TRAIN_ROWS,
               test_frac: float = spec.TEST_FRACTION, val_frac: float = spec.VALIDATION_FRACTION,
               block_hours: int = spec.BLOCK_HOURS) -> DataFrame:
    """Per group the times of its last fit row (``_fit_end``) and last training row (``_train_end``).

    The first int((1 - test_frac) n) rows train; of those the first int((1 - val_frac) n_train) fit.
    Groups under ``min_rows`` rows are left out.
    """
    b = F.floor(epoch_hours(F.col(TS)) / F.lit(block_hours)).cast("long")
    tagged = rows.select(*keys, TS, b.alias("_b"))
    whole = Window.partitionBy(*keys)
    counts = tagged.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c")).select(
        *keys, "_b", "_c", F.sum("_c").over(whole).alias("_n"),
        (F.sum("_c").over(whole.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")).alias("_off"),
    ).where(F.col("_n") >= min_rows)
    n_train = F.floor(F.col("_n") * F.lit(1 - test_frac))
    n_fit = F.floor(n_train * F.lit(1 - val_frac))
    placed = counts.select(*keys, "_b", "_c", "_off", (n_fit - F.col("_off")).alias("_fit"), (n_train - F.col("_off")).alias("_train"))
    # Only blocks in which a part ends need their rows in order; a group without training rows keeps its first block.
    ending = placed.where(F.col("_fit").between(1, F.col("_c")) | F.col("_train").between(1, F.col("_c"))
                          | ((F.col("_off") == 0) & (F.col("_train") < 1)))
    place = F.row_number().over(Window.partitionBy(*keys, "_b").orderBy(TS))
    ranked = tagged.join(ending, [*keys, "_b"]).withColumn("_rn", place)
    return ranked.groupBy(*keys).agg(F.max(F.when(F.col("_rn") == F.col("_fit"), F.col(TS))).alias("_fit_end"),
                                     F.max(F.when(F.col("_rn") == F.col("_train"), F.col(TS))).alias("_train_end"))


def with_splits(rows: DataFrame, ends: DataFrame, keys: Sequence[str] = (ST, H)) -> DataFrame:
    """``rows`` of the groups in ``ends`` (from ``split_ends``), labelled ``fit``, ``validation`` or ``test``."""
    split = F.when(F.col(TS) <= F.col("_fit_end"), F.lit("fit")).when(F.col(TS) <= F.col("_train_end"), F.lit("validation")) \
        .otherwise(F.lit("test"))
    return rows.join(F.broadcast(ends), list(keys)).select(*rows.columns, split.alias("split"))


def label_splits(rows: DataFrame, keys: Sequence[str] = (ST, H), min_rows: int = spec.MIN_TRAIN_ROWS,
                 test_frac: float = spec.TEST_FRACTION, val_frac: float = spec.VALIDATION_FRACTION) -> DataFrame:
    """Label rows ``fit``, ``validation`` or ``test`` in time order per group, one row per group and hour.

    ``rows`` are read three times, so store them first if they are costly to make.
    """
    return with_splits(rows, split_ends(rows, keys, min_rows, test_frac, val_frac), keys)


# ------------------------------------------------------------------ model rows

def baseline_rows(g: DataFrame, horizons: Sequence[int] = spec.HORIZONS) -> DataFrame:
    """Grid rows with aqi now, 24 h earlier and at t+H all known, one row per horizon."""
    blocked = with_blocks(g.select(ST, TS, "aqi"), before=24, after=max(horizons))
    w = block_window()
    wide = home_rows(blocked.select(
        ST, TS, "_blk", "_home", "aqi", F.lag("aqi", 24).over(w).alias("aqi_lag_24h"),
        *[F.lead("aqi", h).over(w).alias(f"_y{h}") for h in horizons],
    ))
    arr = F.array(*[F.struct(F.lit(h).alias(H), F.col(f"_y{h}").alias("y")) for h in horizons])
    long = wide.select(ST, TS, "aqi", "aqi_lag_24h", F.inline(arr))
    return long.where(F.col("aqi").isNotNull() & F.col("aqi_lag_24h").isNotNull() & F.col("y").isNotNull()).select(
        ST, F.col(H).cast("int").alias(H), TS, "aqi", "aqi_lag_24h", "y"
    )


def compact_rows(j: DataFrame, horizons: Sequence[int] = spec.HORIZONS) -> DataFrame:
    """Per hour with a reading and horizon: the six compact features and the target ``y``.

    Rows are kept when all six features are known; ``y`` may be null (such
    rows are scored but never trained on).
    """
    blocked = with_blocks(j.select(ST, TS, "aqi", *TARGET_WEATHER.values()), before=24, after=max(horizons))
    w = block_window()
    cols = [F.col("aqi"), F.lag("aqi", 24).over(w).alias("aqi_lag_24h")]
    for h in horizons:
        cols += [F.lead(src, h).over(w).alias(f"_{h}_{name}") for name, src in TARGET_WEATHER.items()]
        cols.append(F.lead("aqi", h).over(w).alias(f"_{h}_y"))
    wide = home_rows(blocked.select(ST, TS, "_blk", "_home", *cols))
    arr = F.array(*[
        F.struct(F.lit(h).alias(H), *[F.col(f"_{h}_{n}").alias(n) for n in TARGET_WEATHER], F.col(f"_{h}_y").alias("y"))
        for h in horizons
    ])
    long = wide.select(ST, TS, "aqi", "aqi_lag_24h", F.inline(arr))
    complete = None
    for f in spec.COMPACT_FEATURES:
        complete = F.col(f).isNotNull() if complete is None else complete & F.col(f).isNotNull()
    return long.where(complete).select(ST, F.col(H).cast("int").alias(H), TS, *spec.COMPACT_FEATURES, "y")


def split_compact(rows: DataFrame) -> DataFrame:
    """Training rows (target known) labelled by the per-station time split."""
    return label_splits(rows.where(F.col("y").isNotNull()))


def is_train(split: Column | None = None) -> Column:
    s = split if split is not None else F.col("split")
    return s.isin("fit", "validation")


# ------------------------------------------------------------------ standardisation

def standardize_stats(train: DataFrame, columns: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Long table of n, mean and population deviation (1 for a constant column) per column."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    long = train.select(*group, F.inline(arr))
    agg = long.groupBy(*group, "column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("_sd")
    )
    scale = F.when(F.col("n") == 0, F.lit(None)).when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd"))
    return agg.select(*group, "column_name", "n", "mean", scale.alias("scale"))


# ------------------------------------------------------------------ ridge

@dataclass(frozen=True)
class LinearModel:
    """A linear forecaster on standardised inputs: y = b0 + sum(coef * (x - mean) / scale)."""

    features: tuple[str, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]
    coef: tuple[float, ...]
    intercept: float
    n_train: int

    def standardized(self, values: Mapping[str, Column] | None = None) -> list[Column]:
        vals = values or {}
        return [
            (vals.get(f, F.col(f)) - F.lit(m)) / F.lit(s)
            for f, m, s in zip(self.features, self.mean, self.scale)
        ]

    def prediction(self, values: Mapping[str, Column] | None = None) -> Column:
        z = self.standardized(values)
        out = F.lit(self.intercept)
        for b, zj in zip(self.coef, z):
            out = out + F.lit(b) * zj
        return out


@dataclass(frozen=True)
class Moments:
    """Row count, means and sums of products of deviations of the inputs and, last, the target."""

    n: int
    mean: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        apart = other.mean - self.mean
        return Moments(n, self.mean + apart * (other.n / n),
                       self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n))

    def ridge(self, features: Sequence[str], alpha: float = spec.RIDGE_ALPHA) -> LinearModel:
        """The L2-penalised least-squares model of these rows, intercept unpenalised.

        Solves the normal equations on standardised inputs:
        (Z'Z + alpha I) b = Z'(y - mean y), intercept = mean y.
        """
        sd = np.sqrt(np.maximum(np.diag(self.products)[:-1] / self.n, 0.0))
        scale = np.where(sd > 0, sd, 1.0)
        ztz = self.products[:-1, :-1] / np.outer(scale, scale)
        coef = np.linalg.solve(ztz + alpha * np.eye(len(scale)), self.products[:-1, -1] / scale)
        return LinearModel(tuple(features), tuple(self.mean[:-1]), tuple(scale), tuple(coef), float(self.mean[-1]), self.n)


def moments_of(x: np.ndarray) -> Moments:
    """Moments of the rows of ``x``; columns that don't vary get products of exactly 0."""
    apart = x - x[0]
    mean = apart.mean(axis=0)
    apart -= mean
    return Moments(len(x), x[0] + mean, apart.T @ apart)


def moments_by_group(rows: DataFrame, features: Sequence[str], group: Sequence[str], target: str = "y") -> dict[tuple, Moments]:
    """Moments per group, from one pass over ``rows`` without nulls; groups must be few.

    Every task sends one row for each group that it met, and these are added up by group.
    """
    ship_package(rows.sparkSession)
    group, names = list(group), [*features, target]
    partial = T.StructType([*[rows.schema[g] for g in group], T.StructField("n", T.LongType()),
                            T.StructField("mean", T.BinaryType()), T.StructField("products", T.BinaryType())])

    def row(key: tuple, m: Moments) -> tuple:
        return (*key, m.n, m.mean.tobytes(), m.products.tobytes())

    def read(n: int, mean: bytes, products: bytes) -> Moments:
        return Moments(n, np.frombuffer(mean), np.frombuffer(products).reshape(len(names), -1))

    def sum_up(frames):
        found: dict[tuple, Moments] = {}
        for frame in frames:
            values = frame[names].to_numpy(float)
            for key, at in frame.groupby(group, dropna=False, sort=False).indices.items():
                key, m = key if isinstance(key, tuple) else (key,), moments_of(values[at])
                found[key] = found[key] + m if key in found else m
        if found:
            yield pd.DataFrame([row(key, m) for key, m in found.items()], columns=partial.names)

    def add_up(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [read(*part) for part in zip(frame["n"], frame["mean"], frame["products"])]
        return pd.DataFrame([row(tuple(frame[group].iloc[0]), reduce(Moments.__add__, parts))], columns=partial.names)

    sums = rows.select(*group, *[F.col(c).cast("double").alias(c) for c in names]).mapInPandas(sum_up, partial)
    found = sums.groupBy(*group).applyInPandas(add_up, partial).collect()
    return {tuple(r[g] for g in group): read(r["n"], r["mean"], r["products"]) for r in found}


def fit_ridge_by_group(train: DataFrame, features: Sequence[str], target: str = "y",
                       alpha: float = spec.RIDGE_ALPHA, group: str = H) -> dict:
    """Exact ridge model per group; only the groups' moments reach the driver."""
    return {key: m.ridge(features, alpha) for (key,), m in moments_by_group(train, features, [group], target).items()}


def predict_by_group(rows: DataFrame, models: Mapping[int, LinearModel], group: str = H,
                     out: str = "prediction") -> DataFrame:
    """Score each row with its group's linear model, as one CASE expression."""
    expr = None
    for g, m in models.items():
        expr = F.when(F.col(group) == g, m.prediction()) if expr is None else expr.when(F.col(group) == g, m.prediction())
    if expr is None:
        expr = F.lit(None).cast("double")
    return rows.select("*", expr.alias(out))


def scored_metrics(scored: DataFrame, keys: Sequence[str], y: str = "y", pred: str = "prediction") -> DataFrame:
    return scored.groupBy(*keys).agg(*regression_metrics(F.col(y), F.col(pred)))


def baseline_scores(test_rows: DataFrame) -> DataFrame:
    """Persistence and same-hour-yesterday as forecasts of the target, per station and horizon."""
    arr = F.array(
        F.struct(F.lit("persistence").alias("model"), F.col("aqi").alias("pred")),
        F.struct(F.lit("same_hour_yesterday").alias("model"), F.col("aqi_lag_24h").alias("pred")),
    )
    long = test_rows.select(ST, H, "y", F.inline(arr))
    return long.groupBy(ST, H, "model").agg(*regression_metrics(F.col("y"), F.col("pred")))
