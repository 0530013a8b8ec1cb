"""Explicit schemas and readers for the landed tables.

Every reader takes the folder that holds the tables, so one code path serves
any deployment. Parquet scans keep Catalyst's column pruning and filter
pushdown; no schema is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from horizoncast import spec


def _hourly(arrays) -> T.StructType:
    fields = [T.StructField("time", T.ArrayType(T.StringType()))]
    fields += [T.StructField(a, T.ArrayType(T.DoubleType())) for a in arrays]
    return T.StructType(fields)


def _payload_schema(arrays) -> T.StructType:
    return T.StructType(
        [
            T.StructField("payload_id", T.LongType()),
            T.StructField("station_id", T.LongType()),
            T.StructField("source", T.StringType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("request_start", T.StringType()),
            T.StructField("request_end", T.StringType()),
            T.StructField("hourly", _hourly(arrays)),
        ]
    )


AQ_PAYLOAD_SCHEMA = _payload_schema(spec.AQ_PAYLOAD_ARRAYS.values())
WEATHER_PAYLOAD_SCHEMA = _payload_schema(spec.WEATHER_COLUMNS)

STATION_FEED_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("aqi", T.StringType()),
                    T.StructField("city", T.StructType([T.StructField("name", T.StringType())])),
                    T.StructField("time", T.StructType([T.StructField("iso", T.StringType())])),
                    T.StructField(
                        "iaqi",
                        T.MapType(T.StringType(), T.StructType([T.StructField("v", T.DoubleType())])),
                    ),
                ]
            ),
        ),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("tz_name", T.StringType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("active_from", T.TimestampNTZType()),
        T.StructField("active_to", T.TimestampNTZType()),
    ]
)

GROUND_CSV_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("station_code", T.StringType()), T.StructField("date", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in spec.AQ_COLUMNS]
)

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("trained_at", T.TimestampNTZType()),
        T.StructField("horizon_h", T.IntegerType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("is_baseline", T.BooleanType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("registered_version", T.IntegerType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("artifact_uri", T.StringType()),
    ]
)

_MODEL_KEY = [T.StructField("run_id", T.LongType()), T.StructField("horizon_h", T.IntegerType()),
              T.StructField("model_name", T.StringType())]

MODEL_TREES_SCHEMA = T.StructType(
    _MODEL_KEY
    + [
        T.StructField("tree_no", T.IntegerType()),
        T.StructField("node_no", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("cover", T.LongType()),
    ]
)

MODEL_TERMS_SCHEMA = T.StructType(
    _MODEL_KEY
    + [T.StructField("term", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("coefficient", "center", "scale")]
)

SCHEMAS = {
    "aq_payloads": AQ_PAYLOAD_SCHEMA,
    "weather_payloads": WEATHER_PAYLOAD_SCHEMA,
    "station_feed": STATION_FEED_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "ground_csv": GROUND_CSV_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "model_trees": MODEL_TREES_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
