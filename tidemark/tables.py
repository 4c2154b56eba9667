"""Access to the landed tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import ensure_utc

RAW_TABLES = ("bars", "weather", "ephemeris", "uploads", "loads",
              "series_names", "bodies", "trade_rules", "aligned_runs")


class Tables:
    """Lazily reads ``{root}/{name}.parquet`` for each table name."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.read(name)
        raise AttributeError(name)
