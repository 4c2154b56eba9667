"""The load catalog: an append log of one write per fetch or upload.

Every view here is an aggregation over the log, so rewriting a key, writing
it again or reading the log in another order never changes a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import entity_of, family_of
from tidemark.functions.timeparse import instant, parse_iso_utc

# Source families, in display order.
FAMILIES = ("market", "planetary", "geomagnetic", "schumann", "gcp")

# Catalog ids of the file-based sources; their loads are matched by file key.
UPLOAD_SOURCE_IDS = ("schumann_upload", "gcp_upload")


def _nonempty(c):
    return F.when(F.length(c) > 0, c)


def with_parsed_time(loads: DataFrame) -> DataFrame:
    """``ingestion_time`` parsed to a UTC timestamp, ``data_key`` resolved."""
    return loads.withColumns({
        "ingestion_time": parse_iso_utc(F.col("ingestion_time")),
        "data_key": F.coalesce(_nonempty(F.col("s3_key")), _nonempty(F.col("processed_key"))),
    })


def catalog_current(loads: DataFrame) -> DataFrame:
    """Current entry per ``(source_id, load_key)``: latest write, ties to greater entry_id."""
    cols = ["s3_key", "original_key", "processed_key", "status", "record_count",
            "ingestion_time", "load_id", "entry_id"]
    parsed = with_parsed_time(loads)
    best = F.max_by(F.struct(*cols), F.struct("ingestion_time", "entry_id"))
    return (parsed.groupBy("source_id", "load_key").agg(best.alias("e"))
            .select("source_id", "load_key", *[F.col(f"e.{c}").alias(c) for c in cols]))


def latest_per_entity(loads: DataFrame, only_success: bool = False,
                      as_of=None) -> DataFrame:
    """Newest catalog entry per ``source_id``.

    Default mode ignores status, so a failed latest load hides the entity
    (``usable`` is false).  ``only_success`` keeps only successful entries
    with a data location.  ``as_of`` ignores entries written after it.
    """
    parsed = with_parsed_time(loads)
    if as_of is not None:
        parsed = parsed.where(F.col("ingestion_time") <= instant(as_of))
    if only_success:
        parsed = parsed.where((F.col("status") == "success") & F.col("data_key").isNotNull())
    cols = ["load_key", "status", "data_key", "original_key", "load_id", "ingestion_time"]
    best = F.max_by(F.struct(*cols), F.struct("ingestion_time", "load_key", "entry_id"))
    out = (parsed.groupBy("source_id").agg(best.alias("e"))
           .select("source_id", *[F.col(f"e.{c}").alias(c) for c in cols]))
    return out.withColumn("usable", F.col("data_key").isNotNull())


def load_times(loads: DataFrame) -> DataFrame:
    """Time of each landed load: ``load_ref`` (load id as text, or the
    uploaded file key) and its latest catalog ``ingestion_time``."""
    parsed = with_parsed_time(loads)
    ref = F.when(F.col("source_id").isin(list(UPLOAD_SOURCE_IDS)), F.col("original_key")) \
        .otherwise(F.col("load_id").cast("string"))
    return (parsed.select(ref.alias("load_ref"), "ingestion_time")
            .where(F.col("load_ref").isNotNull())
            .groupBy("load_ref").agg(F.max("ingestion_time").alias("load_time")))


def source_status(loads: DataFrame, families=FAMILIES) -> DataFrame:
    """One status card per family, ``no_data`` when the catalog has none."""
    cur = catalog_current(loads).withColumn("source", family_of(F.col("source_id")))
    cur = cur.withColumn("data_key", F.coalesce(_nonempty(F.col("s3_key")), F.col("processed_key")))
    best = F.max_by(F.struct("status", "load_key", "ingestion_time", "data_key"),
                    F.struct("ingestion_time", "source_id", "load_key"))
    agg = cur.groupBy("source").agg(best.alias("e"), F.count(F.lit(1)).alias("load_count"))
    fam = cur.sparkSession.createDataFrame([(f,) for f in families], "source string")
    return (fam.join(agg, "source", "left").select(
        "source",
        F.coalesce(F.col("e.status"), F.lit("no_data")).alias("status"),
        F.col("e.load_key").alias("last_timestamp"),
        F.col("e.ingestion_time").alias("last_ingestion"),
        F.col("e.data_key").alias("data_key"),
        F.coalesce(F.col("load_count"), F.lit(0)).cast("bigint").alias("load_count")))


def list_entities(loads: DataFrame) -> DataFrame:
    """Distinct ``(source, entity)`` named in the catalog."""
    ids = loads.select("source_id").distinct()
    return ids.select(family_of(F.col("source_id")).alias("source"),
                      entity_of(F.col("source_id")).alias("entity"))


def ingest_summary(loads: DataFrame) -> DataFrame:
    """Catalog writes per family and UTC day of ingestion."""
    parsed = with_parsed_time(loads)
    return (parsed.groupBy(family_of(F.col("source_id")).alias("family"),
                           F.to_date("ingestion_time").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("status") == "success").alias("succeeded"),
                 F.count_if(F.col("status") == "failed").alias("failed"))
            .withColumn("partial", (F.col("succeeded") > 0) & (F.col("failed") > 0)))


def pending_uploads(uploads: DataFrame, loads: DataFrame) -> DataFrame:
    """Upload files with no successful catalog entry, and attempts so far."""
    per_file = (loads.where(F.col("original_key").isNotNull())
                .groupBy(F.col("original_key").alias("file_key"))
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.max(F.col("status") == "success").alias("done")))
    files = uploads.select("file_key", "source", "modified")
    return (files.join(per_file, "file_key", "left")
            .where(~F.coalesce(F.col("done"), F.lit(False)))
            .select("file_key", "source", "modified",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")))
