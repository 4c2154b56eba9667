"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column,
                   max_rows: int) -> pd.DataFrame:
    """At most ``max_rows`` labelled texts, half of them of each label at most.

    The rows are chosen by a hash of ``doc_id``, so a sample is the same on
    every run.  ``usable`` is a condition on ``doc_id``.  Labels other than 0
    and 1, null ids and null texts are left out.  Returns ``text`` and
    ``label`` in hash order.
    """
    known = labels.select(F.col("doc_id"), F.col(label_col).cast("int").alias("label")).where(
        usable & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("label").alias("label"))
    half = max_rows // 2
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(half) for c in (0, 1)]
    picked = F.broadcast(chosen[0].unionByName(chosen[1]))  # max_rows ids
    return (docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(picked, "doc_id")
            .toArrow().to_pandas().sort_values("doc_id", key=lambda s: pd.util.hash_array(s.to_numpy()))
            .drop_duplicates("doc_id")[["text", "label"]].reset_index(drop=True))
