"""How the forecaster would have done: refitted month by month, and with the weather forecasts of the time."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horizoncast import spec
from horizoncast.functions.stats import regression_metrics
from horizoncast.functions.timeparse import add_hours
from horizoncast.plans.training import H, ST, TARGET_WEATHER, TS, LinearModel, moments_by_group

HOUR_MICROSECONDS = 3_600_000_000


# ------------------------------------------------------------------ rolling origin

def monthly_models(rows: DataFrame) -> dict[tuple[int, date], LinearModel]:
    """By horizon and month, the ridge model of all rows whose target was known before the month began.

    Rows are summed up once, by the month of their target hour. Adding up the months in order gives the
    moments of every training set, so no refit reads the rows again. A model stands at the first month after its
    last target; later months without new targets have the same one.
    """
    month = F.trunc(add_hours(F.col(TS), F.col(H)), "month")
    found = moments_by_group(rows.withColumn("_month", month), spec.COMPACT_FEATURES, [H, "_month"])
    models = {}
    for horizon in sorted({h for h, _ in found}):
        months = sorted(m for h, m in found if h == horizon)
        for last, total in zip(months, accumulate(found[horizon, m] for m in months)):
            models[horizon, date(last.year + last.month // 12, last.month % 12 + 1, 1)] = total.ridge(spec.COMPACT_FEATURES)
    return models


def rolling_scores(rows: DataFrame, models: Mapping[tuple[int, date], LinearModel], min_rows: int = spec.MIN_TRAIN_ROWS) -> DataFrame:
    """Each month's rows scored by the latest model fitted before it, against persistence.

    ``rows`` have a known target. The models travel as one small table, a row for each month and horizon.
    """
    spark = rows.sparkSession
    names = [f"_w{i}" for i in range(len(spec.COMPACT_FEATURES))]
    table = []
    for (h, start), m in sorted(models.items()):
        following = min((other for g, other in models if g == h and other > start), default=date(9999, 1, 1))
        weights = [float(b / s) for b, s in zip(m.coef, m.scale)]
        constant = float(m.intercept - sum(w * c for w, c in zip(weights, m.mean)))
        table.append((h, start, following, m.n_train, constant, *weights))
    fitted = spark.createDataFrame(table, f"{H} int, _from date, _to date, n_train long, _c double, {', '.join(f'{n} double' for n in names)}")
    month = F.trunc(TS, "month")
    scored = rows.withColumn("month_start", month).join(F.broadcast(fitted.where(F.col("n_train") >= min_rows)), H) \
        .where((F.col("month_start") >= F.col("_from")) & (F.col("month_start") < F.col("_to")))
    prediction = sum((F.col(w) * F.col(f) for w, f in zip(names, spec.COMPACT_FEATURES)), F.col("_c"))
    n, rmse, mae, r2 = regression_metrics(F.col("y"), prediction)
    out = scored.groupBy(H, "month_start").agg(F.max("n_train").alias("n_train"), n.alias("n_test"), rmse, mae, r2,
                                               F.sqrt(F.avg((F.col("y") - F.col("aqi")) ** 2)).alias("persistence_rmse"))
    lift = F.when(F.col("persistence_rmse") > 0, 100 * (1 - F.col("rmse") / F.col("persistence_rmse")))
    return out.select("*", lift.alias("lift_pct"))


# ------------------------------------------------------------------ forecast weather

def with_run_weather(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """``rows`` (station, hour, horizon ...) with the weather forecast for their target hour as known at their hour.

    ``weather`` holds flattened payload hours. Of the forecast runs fetched by then, the latest that has all four
    values at the target hour counts; rows without one are left out. Adds ``run_fetched_at``
    and ``run_`` columns of the values.

    Runs and rows meet in one window for each station and target hour, in order of time: a row takes the
    last run before it. So a run is never paired with all rows that it could serve.
    """
    values = {f"run_{name}": F.col(source) for name, source in TARGET_WEATHER.items()}
    runs = weather.where((F.col("source") == "forecast") & (F.col("fetched_at") <= add_hours(F.col(TS), -min(spec.HORIZONS)))) \
        .dropna(subset=list(TARGET_WEATHER.values()))
    run = F.struct(F.col("fetched_at").alias("run_fetched_at"), *[v.alias(name) for name, v in values.items()])
    runs = runs.select(ST, F.col(TS).alias("_target"), F.col("fetched_at").alias("_at"), "payload_id", run.alias("_run"))
    asked = rows.select(ST, add_hours(F.col(TS), F.col(H)).alias("_target"), F.col(TS).alias("_at"), F.struct(*rows.columns).alias("_row"))
    # At one moment runs come first, the highest payload last of them.
    order = [F.col("_at"), F.col("_row").isNotNull(), F.col("payload_id")]
    known = F.last("_run", ignorenulls=True).over(Window.partitionBy(ST, "_target").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    met = runs.unionByName(asked, allowMissingColumns=True).select("_row", known.alias("_known"))
    return met.where("_row IS NOT NULL AND _known IS NOT NULL").select("_row.*", "_known.*")


def weather_penalty(test: DataFrame, weather: DataFrame, models: Mapping[int, LinearModel]) -> DataFrame:
    """Errors per horizon with the weather that came and with the weather forecast that was available."""
    swapped = {name: F.col(f"run_{name}") for name in TARGET_WEATHER}

    def error(values: Mapping[str, Column] | None) -> Column:
        by_horizon = [F.when(F.col(H) == h, m.prediction(values)) for h, m in models.items()]
        return F.col("y") - F.coalesce(*by_horizon, F.lit(None).cast("double"))

    rows = with_run_weather(test, weather)
    age = F.timestamp_diff("MICROSECOND", F.col("run_fetched_at"), F.col(TS)) / HOUR_MICROSECONDS
    out = rows.groupBy(H).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error(None) ** 2)).alias("rmse_actual"),
        F.sqrt(F.avg(error(swapped) ** 2)).alias("rmse_forecast"), F.avg(age).alias("mean_age_h"))
    penalty = F.when(F.col("rmse_actual") > 0, 100 * (F.col("rmse_forecast") / F.col("rmse_actual") - 1))
    return out.select(H, "n", "rmse_actual", "rmse_forecast", penalty.alias("penalty_pct"), "mean_age_h")
