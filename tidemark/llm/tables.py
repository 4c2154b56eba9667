"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path


class Scratch:
    """Writes intermediate results of one job below a folder of its own.

    A written table survives lost executors, and the plans that read it start
    afresh.  In loops this matters: ``checkpoint()`` keeps the size estimates of
    the plan before it, and repeated joins multiply them until planning stalls.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.root, self.count = spark, scratch_path(spark, name), 0

    def store(self, df: DataFrame, *folders: str) -> DataFrame:
        """``df`` written as Parquet, one folder per value of the columns ``folders``, and read back."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.partitionBy(*folders).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def lookup(rows: DataFrame, table: DataFrame, key: str, count: str, share: int = 1000) -> DataFrame:
    """``rows`` with the columns that ``table`` holds for their ``key``; keys that many rows share are joined apart.

    ``table`` has one row per key, with the number of rows of that key in
    column ``count``.  Fewer than ``share`` keys can each hold more than one row
    in ``share``, so these are sent to all tasks and their rows stay where they are.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    often = F.broadcast(table.where(F.col(count) * share > total))
    rest = rows.join(often.select(key), key, "left_anti").join(table, key)
    return rows.join(often, key).unionByName(rest).drop(count)


def dense_table(values: DataFrame, size: int) -> np.ndarray:
    """An array of ``size`` bytes from rows of distinct ``bucket`` and ``value`` (0 to 255).

    Its size does not depend on the data, so it may be sent to every task.
    """
    page = 1 << 16

    def fill(pdf: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros(page, np.uint8)
        own[pdf["bucket"].to_numpy() % page] = pdf["value"]
        return pd.DataFrame({"page": [int(pdf["page"].iloc[0])], "own": [own.tobytes()]})

    pages = (values.withColumn("page", F.shiftright("bucket", 16)).groupBy("page")
             .applyInPandas(fill, "page long, own binary").toArrow())
    table = np.zeros(size, np.uint8)
    for number, own in zip(pages["page"].to_pylist(), pages["own"]):
        table[number * page:(number + 1) * page] = np.frombuffer(own.as_buffer(), np.uint8)
    return table
