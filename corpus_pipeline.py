"""From raw documents to packed training sequences.

The stages drop toxic documents, drop poor ones, keep one document of each
group of near copies, and pack the rest.  Each takes the documents that its
predecessor kept; ``run`` writes them between stages, so a stage that fails can
be repeated on its own and no lineage grows over the whole pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import queries
from tidemark.llm.jaccard import similar_documents
from tidemark.llm.quality import quality_score
from tidemark.llm.tables import Scratch
from tidemark.llm.toxicity import toxicity_score
from tidemark.session import scratch_path


def texts_at_once(spark: SparkSession, n: int) -> None:
    """Hand Python ``n`` rows at a time, so that whole texts take little memory beside the executor's own."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", n)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below 0.5; null and empty texts score 0 and stay."""
    texts_at_once(spark, 2000)
    tagger = queries.toxicity_tagger(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(F.col("text"), tagger) < queries.TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score 0.3 or more; null texts are judged like empty ones."""
    texts_at_once(spark, 2000)
    classifier = queries.quality_classifier(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), classifier) >= queries.GOOD_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id of each group; wordless texts are no copies.

    Rows are told apart by a stored key, as a doc_id may be null or repeated.
    """
    texts_at_once(spark, 10000)  # n-grams are known as frequent by how often they recur among these
    rows = Scratch(spark, "rows").store(docs.withColumn("row_key", F.monotonically_increasing_id()))
    groups = similar_documents(rows, "row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = (groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id")
            .agg(F.min(order)["row_key"].alias("row_key")))
    copies = rows.select("row_key").join(kept, "row_key", "left_anti")
    return rows.join(copies, "row_key", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token pieces with their places in sequences of 2,048 tokens."""
    texts_at_once(spark, 2000)
    return queries.pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near_copies", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
