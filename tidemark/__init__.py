"""tidemark: lead-lag analytics for market and environmental time series on Spark.

The library lands raw feeds (market bars, space-weather records, ephemeris text,
uploaded sensor files), keeps a catalog of every load, aligns all series on a
common hourly UTC grid and screens every market series against every other
series for same-hour and lagged correlation.  Every operator is a function from
DataFrames to a DataFrame, so whole jobs stay one lazy Spark plan.
"""

__version__ = "0.1.0"
