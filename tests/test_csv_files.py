"""Raw CSV files with differing headers: matching by name, typing, winners and repeated loads.

All station codes and readings are made up for these tests.
"""

from datetime import datetime

import pytest
from horizoncast.sources import csv_files

FILES = {
    "a.csv": "﻿Station-Code,Reading Time,AQI US,PM25,so2\n"
             "LHE-1,2024-01-01 00:00:00,100, 1.5e1 ,2\n"
             'LHE-1,2024-01-01T01:00,-,NA,"1,5"\n'
             "LHE-1,yesterday,90,1,1\n"
             "\n"
             "LHE-1,2024-01-01 00:00:00,101,nan,\n",
    "b.csv": "so2,note,Reading Time,Station Code,aqi,AQI US\r\n"
             '7,"x, y",2024-01-01T01:00, lhe-1 ,5,60\r\n'
             "8,z,2024-01-01 01:00:00,LHE-1,5\r\n",
    "c.csv": "station_code,Reading Time,co\nLHE-2,2024-02-30 00:00:00,1\nLHE-2,2024-02-29 23:00:00,.5\n",
    "d.csv": "station_code,Reading Time,AQI US\n",
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "files").mkdir()
    for name, text in FILES.items():
        (tmp_path / "files" / name).write_text(text, newline="")
    return f"{tmp_path}/files"


def test_split_files_keep_their_order(spark, tmp_path):
    lines = [f"S,2024-01-01 {i % 24:02}:00:00,{i}" for i in range(5000)]
    (tmp_path / "long.csv").write_text("\n".join(["station_code,at,value", *lines]))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert spark.read.text(f"{tmp_path}/long.csv").rdd.getNumPartitions() > 4
        read = csv_files.read_csv_files(spark, f"{tmp_path}/long.csv", "at", "value")
        got = {r.observed_at.hour: r.aqi for r in csv_files.latest_lines(read).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i % 24: float(i) for i in range(4976, 5000)}


@pytest.mark.parametrize("columns", [("Time", "AQI US"), ("Reading Time", "aqi_us")])
def test_column_in_no_file_raises(spark, folder, columns):
    with pytest.raises(ValueError, match="no file"):
        csv_files.read_csv_files(spark, folder, *columns)
