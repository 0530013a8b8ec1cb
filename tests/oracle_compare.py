"""Compare a Spark job's rows with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("aq_payloads", "weather_payloads", "station_feed", "stations", "ground_csv", "model_runs")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple("" if x is None else (str(x) if not isinstance(x, float) else "") for x in row)


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-6) -> list[str]:
    """Problems found (empty when the frames agree up to float tolerance)."""
    problems = []
    cols = list(spark_df.columns)
    if sorted(cols) != sorted(duck_df.columns):
        return [f"columns differ: spark {cols} duck {list(duck_df.columns)}"]
    duck_df = duck_df[cols]
    if len(spark_df) != len(duck_df):
        problems.append(f"row count spark {len(spark_df)} duck {len(duck_df)}")
    a = sorted((tuple(_norm(v) for v in r) for r in spark_df.itertuples(index=False)), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_df.itertuples(index=False)), key=_key)
    bad = 0
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
            else:
                ok = x == y or (x is None and y is None)
            if not ok:
                bad += 1
                if bad <= 5:
                    problems.append(f"{c}: spark {x!r} duck {y!r} in row {ra[:4]}")
    if bad:
        problems.append(f"{bad} differing values")
    return problems
