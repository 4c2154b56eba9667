"""Resolve "not modified" crawl records to the full response they confirm.

A crawler that gets status 304 stores no page, only the headers.  Each such
revisit is joined, by canonical URL, to the latest full response fetched
before it.  The validators both sides carry (entity tag, last-modified date,
payload digest) must agree; then the stored headers are updated with those
that a 304 may change, and the stored payload is taken over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Fields that describe one connection or the stored body; a 304 never replaces them.
KEPT_FIELDS = ["connection", "content-encoding", "content-length", "content-range", "content-type",
               "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
               "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, default port or fragment; sorted parameters."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?@]*@)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)?$", ""), r"^www\.", "")
    path = F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*(/[^?]*)?", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path),
                    F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _field(headers: Column, name: str) -> Column:
    """First non-empty value of a header field, any case."""
    found = F.filter(headers, lambda h: (F.lower(h["name"]) == name) & (F.trim(h["value"]) != ""))
    return F.trim(F.get(found, F.lit(0))["value"])


def merge_headers(stored: Column, fresh: Column) -> Column:
    """Stored fields, with every field that the fresh response may update replaced by its values."""
    named = F.filter(F.coalesce(fresh, F.array()), lambda h: h["name"].isNotNull())
    allowed = F.filter(named, lambda h: ~F.lower(h["name"]).isin(KEPT_FIELDS))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    rest = F.filter(F.coalesce(stored, F.array()),
                    lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False)))
    return F.concat(rest, allowed)


def resolve_revisits(captures: DataFrame, slice_by: str = "day") -> DataFrame:
    """One row per revisit (status 304) of ``captures``.

    ``captures`` has ``record_id``, ``url``, ``fetched_at`` (timestamp),
    ``status``, ``headers`` (array of name and value), ``digest`` and
    ``payload``; other columns are not read.  Full responses have status 200.

    Returns ``record_id``, ``url_key``, ``fetched_at``, ``base_id``, ``state``,
    ``headers`` and ``payload``.  ``state`` is ``resolved``; ``unchecked`` when
    the two sides share no validator (taken over as well); ``changed`` when a
    validator differs; or ``missing`` without an earlier full response or
    without URL or time.  The last two have no payload and keep their own
    headers.  A response fetched at the same instant is not earlier; of several
    responses at one instant the greatest ``record_id`` counts.  Rows that
    repeat a ``record_id`` are one record; each row without one is a record.

    A busy URL is split into time slices: the newest response is found within
    each slice, and one row per slice carries it into the following ones.
    """
    # Rows without record_id are found again by their content; equal ones may stand for each other.
    content = F.xxhash64("url", "fetched_at", "status", "headers", "digest")
    captures = captures.withColumn("key", F.struct("record_id", F.when(F.col("record_id").isNull(), content).alias("content")))
    single = F.when(F.col("record_id").isNull(), F.monotonically_increasing_id())
    tag = F.regexp_replace(_field(F.col("headers"), "etag"), "^W/", "")
    light = (captures.where(F.col("status").isin(200, 304)).select(
        "record_id", "key", single.alias("single"), canonical_url(F.col("url")).alias("url_key"), "fetched_at",
        (F.col("status") == 200).alias("full"), tag.alias("etag"),
        _field(F.col("headers"), "last-modified").alias("modified"), "digest",
        F.date_trunc(slice_by, "fetched_at").alias("slice")).dropDuplicates(["record_id", "single"]).drop("single"))
    response = F.when(F.col("full"), F.struct("fetched_at", "record_id", "etag", "modified", "digest", "key"))
    within = (Window.partitionBy("url_key", "slice").orderBy("fetched_at", "full", "record_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    known = light.where(F.col("url_key").isNotNull() & F.col("fetched_at").isNotNull())
    near = known.withColumn("near", F.last(response, ignorenulls=True).over(within)).where(~F.col("full"))
    slices = known.groupBy("url_key", "slice").agg(F.max(response).alias("newest"))
    earlier = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("url_key", "slice", F.last("newest", ignorenulls=True).over(earlier).alias("far"))
    found = near.join(carried, ["url_key", "slice"], "left").withColumn("base", F.coalesce("near", "far"))
    lost = light.where(~F.col("full") & (F.col("url_key").isNull() | F.col("fetched_at").isNull()))
    found = found.unionByName(lost, allowMissingColumns=True)

    pairs = [(F.col(c), F.col(f"base.{c}")) for c in ("etag", "modified", "digest")]
    differs = [F.coalesce(a != b, F.lit(False)) for a, b in pairs]
    shared = [a.isNotNull() & b.isNotNull() for a, b in pairs]
    state = (F.when(F.col("base").isNull(), "missing")
             .when(differs[0] | differs[1] | differs[2], "changed")
             .when(shared[0] | shared[1] | shared[2], "resolved").otherwise("unchecked"))
    found = found.select("key", "record_id", "url_key", "fetched_at", F.col("base.record_id").alias("base_id"),
                         state.alias("state"), F.col("base.key").alias("base_key"))
    taken = F.col("state").isin("resolved", "unchecked")
    own = (captures.where(F.col("status") == 304).dropDuplicates(["key"])
           .select("key", F.col("headers").alias("fresh")))
    stored = (captures.where(F.col("status") == 200).dropDuplicates(["key"])
              .select(F.col("key").alias("base_key"), F.col("headers").alias("stored"), "payload"))
    found = found.join(own, "key", "left").withColumnRenamed("fresh", "headers").drop("key")
    merged = (found.where(taken).join(stored, "base_key")
              .withColumn("headers", merge_headers(F.col("stored"), F.col("headers"))).drop("base_key", "stored"))
    return merged.unionByName(found.where(~taken).drop("base_key"), allowMissingColumns=True)
