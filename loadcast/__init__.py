"""loadcast: fleet-wide electrical load analytics and forecasting on Spark.

Every operator is a function from DataFrames to DataFrames keyed by
``station_ref_id``. Features, cleaning and metrics are built-in Spark
expressions; model fitting runs inside grouped Spark tasks; fitted state
(scalers, feature lists, weights, metrics) is stored as ordinary tables.
"""

__version__ = "0.1.0"
