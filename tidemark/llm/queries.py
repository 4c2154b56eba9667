"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and reads whole tables.  Columns that
only identify a result, such as checksums of texts or token ids, are derived
here; the operators themselves return the texts, spans and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, extraction, packing, phrases, quality, repeats, sharding, simhash, toxicity, vectors
from tidemark.llm.jaccard import similar_documents
from tidemark.llm.samples import labelled_texts

#: Labelled documents that a classifier is fitted on, at most.
TRAINING_ROWS = 4000
SEQUENCE_TOKENS = 2048
TOXIC_FROM = 0.5
GOOD_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, never trained on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_tagger(docs: DataFrame, labels: DataFrame) -> toxicity.Tagger:
    sample = labelled_texts(docs, labels, "toxic", ~held_out(F.col("doc_id")), TRAINING_ROWS)
    return toxicity.Tagger(sample["text"].tolist(), sample["label"].to_numpy())


def quality_classifier(docs: DataFrame, labels: DataFrame) -> quality.Classifier:
    sample = labelled_texts(docs, labels, "quality", ~held_out(F.col("doc_id")), TRAINING_ROWS)
    return quality.Classifier(sample["text"].tolist(), sample["label"].to_numpy())


def inner_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors by integer inner product, for every 50th vector."""
    return vectors.top_k(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("id") % 50 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its offending spans."""
    docs = _table(spark, data_dir, "documents")
    tagger = toxicity_tagger(docs, _table(spark, data_dir, "labels"))
    tagged = docs.select("doc_id", toxicity.tag_toxicity(F.col("text"), tagger).alias("t"))
    return tagged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("t.score").alias("score"),
                         (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"), F.col("t.spans").alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = _table(spark, data_dir, "documents")
    classifier = quality_classifier(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), classifier).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """All documents shuffled into 40 shards whose row counts differ by one at most."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(raw) + 16).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    return sharding.shard_rows(docs, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    path = _tokenizer("byte_bpe_50k.json")
    encoded = _table(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode(F.col("ids"), path).alias("text"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by 80 % similarity of their 5-word sequences."""
    return similar_documents(_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Documents as token pieces, each with its place in a training sequence."""
    pieces = packing.cut_documents(docs, "doc_id", "text", _tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack(pieces, ["doc_id", "piece"], F.col("length"), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages")
    trees = extraction.fit_trees(spark, pages)
    found = pages.select("page_id", "url", extraction.main_text(F.col("html"), trees).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by fingerprints that differ in 4 bits at most."""
    found = simhash.near_copies(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_repeats(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeated words, the most repetitive of them, and checksums of all of them and of the rest."""
    found = docs.select("doc_id", repeats.repeats(F.col("text")).alias("r")).select("doc_id", "r.runs", "r.collapsed")
    best = F.expr("""array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period != b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)
        WHEN a.start != b.start THEN IF(a.start < b.start, -1, 1) ELSE IF(a.period < b.period, -1, 1) END)""")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", F.get(best, 0)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that are most typical of it."""
    found = phrases.collocations(_table(spark, data_dir, "documents"), F.col("lang"), F.col("text"))
    return phrases.best_collocations(found, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
