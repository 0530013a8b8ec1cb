"""horizoncast: hourly air-quality and weather analytics and forecasting on Spark.

Every operator is a function from DataFrames to a DataFrame, keyed by station
and hour, so one job covers any number of monitoring stations.
"""

__all__ = []
