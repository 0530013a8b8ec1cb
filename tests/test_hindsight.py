"""Repair requests, episodes, the provider's forecasts and models in service, on hand-worked rows."""

from datetime import date, datetime, timedelta

import pytest

from horizoncast.plans import network

DAY = datetime(2024, 3, 1)
SERIES = "station_id long, observed_at timestamp_ntz, aqi double"


def hour(n: float) -> datetime:
    return DAY + timedelta(hours=n)


def test_repair_requests_cover_missing_whole_hours(spark):
    # Station 1 is active from 01:30 on day one to 03:00 on day four; station 2 never delivered; 3 starts too late.
    stations = spark.createDataFrame([(1, hour(1.5), hour(75)), (2, hour(70), None), (3, hour(90), None)],
                                     "station_id long, active_from timestamp_ntz, active_to timestamp_ntz")
    aq = [(1, hour(h), None) for h in range(0, 120) if h not in (1, 2, 50, 73, 75)]
    delivered = network.delivered_hours(spark.createDataFrame(aq, SERIES), "air_quality")
    weather = network.delivered_hours(spark.createDataFrame([(1, hour(h), 1.0) for h in range(0, 200)], SERIES), "weather")
    got = network.repair_requests(stations, delivered.unionByName(weather), hour(100), 20).collect()
    # Hour 1 lies before the start, hour 75 after the end; 70 to 80 are eleven hours.
    assert sorted(map(tuple, got)) == [
        (1, "air_quality", date(2024, 3, 1), date(2024, 3, 1), 1), (1, "air_quality", date(2024, 3, 3), date(2024, 3, 4), 2),
        (2, "air_quality", date(2024, 3, 3), date(2024, 3, 4), 11), (2, "weather", date(2024, 3, 3), date(2024, 3, 4), 11)]
    assert network.repair_requests(stations, delivered.limit(0), None, 20).collect() == []
