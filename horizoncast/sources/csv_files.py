"""Raw CSV files of ground stations, each with its own columns, to typed rows.

Files are matched by header, not by position: one may lack a pollutant, name its columns differently
or order them otherwise. The caller names the columns that hold the time and the AQI; other
names are cleaned (lower case, ``_`` for blanks and hyphens) and matched with the measures.

Files are read as lines, so Spark splits large ones. One pass over the files' first splits finds the
headers; each becomes the positions of the wanted columns, and every line is then cut
once and read at its file's positions. Fields may be quoted and hold commas, but no line ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast import spec
from horizoncast.sources.csv_seed import decimal_text, seed_time

STATION_CODE = "station_code"


def clean_name(name: Column) -> Column:
    """A column name as stores hold it: lower case, with ``_`` for blanks and hyphens."""
    return F.translate(F.lower(F.trim(name)), "- ", "__")


def _cells(line: Column, n: int) -> Column:
    """The first ``n`` fields of a CSV line as text."""
    names = [f"c{i}" for i in range(n)]
    fields = F.from_csv(line, ", ".join(f"{name} string" for name in names), {"maxColumns": str(max(n, 20480))})
    return F.array(*[fields[name] for name in names])


def read_csv_files(spark: SparkSession, folder: str, time_column: str, aqi_column: str) -> DataFrame:
    """Every data line of the CSV files in ``folder``, typed.

    Returns file_name, line_order (rises within a file), station_code as written, observed_at
    and the measures. observed_at is null where the time can't be read; a measure is null where its
    text is no number or the file has no such column. Raises ValueError if no file has
    ``time_column`` or ``aqi_column``.
    """
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value"),
        F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line")).alias("line_order"))
    first = lines.where("line_order.split = 0").groupBy("file_name").agg(
        F.ltrim(F.min_by("value", "line_order"), F.lit("\ufeff")).alias("header"), F.min("line_order").alias("header_order"))
    width = first.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    headers = first.withColumn("names", F.transform(_cells(F.col("header"), width), lambda name: F.coalesce(F.trim(name), F.lit(""))))
    cleaned = F.transform("names", clean_name)
    wanted = {spec.TS: F.array_position("names", time_column), "aqi": F.array_position("names", aqi_column)}
    wanted |= {name: F.array_position(cleaned, name) for name in (STATION_CODE, *spec.POLLUTANTS)}
    headers = headers.select("file_name", "header_order", F.struct(*[at.alias(name) for name, at in wanted.items()]).alias("at"))
    seen = headers.agg(F.max(f"at.{spec.TS}"), F.max("at.aqi")).first()
    absent = [name for name, at in zip((time_column, aqi_column), seen) if not at]
    if absent:
        raise ValueError(f"no file in {folder} has the column {' or '.join(absent)}")

    cut = lines.join(headers, "file_name").where((F.col("line_order") > F.col("header_order")) & (F.trim("value") != "")) \
        .withColumn("cells", _cells(F.col("value"), width))

    def cell(name: str) -> Column:
        return F.get("cells", F.nullif(F.col(f"at.{name}"), F.lit(0)) - 1)

    return cut.select("file_name", "line_order", cell(STATION_CODE).alias(STATION_CODE), seed_time(cell(spec.TS)).alias(spec.TS),
                      *[decimal_text(cell(name)).alias(name) for name in spec.AQ_COLUMNS])


def latest_lines(rows: DataFrame) -> DataFrame:
    """One row for each station code and time: the last line of the last file, whole."""
    values = F.struct(*spec.AQ_COLUMNS)
    best = rows.where(F.col(spec.TS).isNotNull()).groupBy(STATION_CODE, spec.TS).agg(
        F.max_by(values, F.struct("file_name", "line_order")).alias("row"))
    return best.select(STATION_CODE, spec.TS, *[F.col(f"row.{c}").alias(c) for c in spec.AQ_COLUMNS])
