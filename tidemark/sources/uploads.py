"""Uploaded sensor files: every supported layout to long numeric records.

Each upload is one row holding the whole file text.  Parsing happens inside
that row with Spark's array and JSON functions, so a batch of files never
shuffles and each file is handled on its own (one bad file cannot stop a run).

Layouts: CSV with a header line; whitespace-separated text with a header
line; JSON as an array of records, an object of equal-length column arrays,
an object with a ``data`` record array, or any other object as one record.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.stats import clean_double
from tidemark.functions.timeparse import parse_iso_utc
from tidemark.session import evaluate_once
from tidemark.sources import sinks

# Candidate time fields, in priority order, matched with exact case.
TIME_FIELDS = ("Date", "date", "timestamp", "Time", "time", "datetime", "time_tag")

# Columns each family's files are expected to carry; a missing one is only
# reported, never a reason to reject the file.
EXPECTED_COLUMNS = {
    "schumann": ("timestamp", "power", "frequency"),
    "gcp": ("timestamp", "z_score"),
}

NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

_REC = "array<map<string,string>>"


def _text(content: Column) -> Column:
    """Drop a leading byte-order mark and read CRLF as LF."""
    return F.regexp_replace(F.regexp_replace(content, "^\ufeff", ""), "\r\n", "\n")


def _split_fields(line: Column, fmt: Column) -> Column:
    return F.when(fmt == "txt", F.split(F.trim(line), r"\s+")).otherwise(F.split(line, ","))


def _unquote(v: Column) -> Column:
    # Non-string JSON tokens such as NaN come back as quoted JSON text.
    return F.regexp_replace(v, r'^"(.*)"$', "$1")


def _json_stage(df: DataFrame) -> DataFrame:
    """Parse JSON text once per shape (staged so each parse runs once)."""
    text = F.col("_text")
    s1 = df.select("*",
                   F.from_json(text, _REC).alias("_arr"),
                   F.from_json(text, "map<string,string>").alias("_obj"),
                   F.from_json(text, "map<string,array<string>>").alias("_cols"))
    s2 = s1.select("*",
                   F.from_json(F.col("_obj")["data"], _REC).alias("_data"),
                   F.array_distinct(F.transform(F.map_values("_cols"), lambda a: F.size(a)))
                   .alias("_lens"))
    n = F.col("_lens")[0]
    cols = F.col("_cols")
    zipped = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.map_from_entries(F.transform(
            F.map_entries(cols), lambda e: F.struct(e["key"], e["value"][i]))))
    zipped = F.when(n > 0, zipped).otherwise(F.array().cast(_REC))
    recs = F.coalesce(
        F.col("_arr"),
        F.when(F.col("_obj").isNotNull() & F.col("_data").isNotNull(), F.col("_data")),
        F.when(cols.isNotNull() & (F.size(cols) > 0) & (F.size("_lens") == 1), zipped),
        F.when(F.col("_obj").isNotNull(), F.array(F.col("_obj"))))
    return s2.select(*df.columns, recs.alias("_recs"))


def read_upload_files(uploads: DataFrame) -> DataFrame:
    """One row per upload with its parsed table.

    Columns: ``file_key, source, format, modified, readable, columns`` (field
    names in file order), ``first_columns`` (header, or keys of the first JSON
    record), ``rows`` (one array of field texts per data record, aligned with
    ``columns``) and ``record_count``.
    """
    base = uploads.select("file_key", "source", "format", "modified",
                          _text(F.col("content")).alias("_text"))
    js = evaluate_once(_json_stage(base.where(F.col("format") == "json")))
    js = js.select("file_key", "source", "format", "modified", "_recs",
                   F.array_distinct(F.flatten(F.transform("_recs", lambda r: F.map_keys(r))))
                   .alias("columns"))
    js = evaluate_once(js)
    js = js.select(
        "file_key", "source", "format", "modified", "columns",
        F.coalesce(F.map_keys(F.col("_recs")[0]), F.array().cast("array<string>"))
        .alias("first_columns"),
        F.transform("_recs", lambda r: F.transform(
            F.col("columns"), lambda k: _unquote(r[k]))).alias("rows"))

    fmt = F.col("format")
    tab = base.where(F.col("format") != "json").select(
        "file_key", "source", "format", "modified",
        F.filter(F.split("_text", "\n"), lambda s: F.trim(s) != "").alias("_lines"))
    has_header = F.size("_lines") > 0
    tab = tab.select(
        "file_key", "source", "format", "modified",
        F.when(has_header, _split_fields(F.col("_lines")[0], fmt)).alias("columns"),
        F.when(has_header, F.slice("_lines", 2, F.size("_lines"))).alias("_body"))
    tab = evaluate_once(tab)
    tab = tab.select(
        "file_key", "source", "format", "modified", "columns",
        F.transform("_body", lambda line: _split_fields(line, fmt)).alias("_vals"))
    tab = tab.select(
        "file_key", "source", "format", "modified", "columns",
        F.col("columns").alias("first_columns"),
        F.transform("_vals", lambda v: F.transform(
            F.col("columns"), lambda k, i: F.try_element_at(v, i + 1))).alias("rows"))
    out = evaluate_once(js.unionByName(tab))
    return out.select(
        "file_key", "source", "format", "modified",
        F.col("columns").isNotNull().alias("readable"),
        "columns", "first_columns", "rows",
        F.size("rows").cast("bigint").alias("record_count"))


def _is_empty(v: Column) -> Column:
    return v.isNull() | (F.trim(v) == "")


def _is_number(v: Column) -> Column:
    t = F.trim(v)
    return t.rlike(NUMBER) | (F.lower(t) == "nan")


def _time_field(columns: Column) -> Column:
    return F.coalesce(*[F.when(F.array_contains(columns, f), F.lit(f)) for f in TIME_FIELDS])


def _with_layout(files: DataFrame) -> DataFrame:
    """Add ``_tpos`` (1-based index of the time field, 0 if none) and the
    per-file ``metrics`` mask: a field other than the time field is a metric
    when every non-empty value of it in the file reads as a number."""
    cols = F.col("columns")
    tpos = F.coalesce(F.array_position(cols, _time_field(cols)), F.lit(0)).cast("int")
    staged = files.withColumn("_tpos", tpos)
    numeric = F.transform(
        F.col("columns"),
        lambda k, i: F.forall(F.col("rows"), lambda r: _is_empty(r[i]) | _is_number(r[i])))
    mask = F.transform(numeric, lambda ok, i: ok & (i + 1 != F.col("_tpos")))
    return evaluate_once(staged.withColumn("metrics", mask))


def _parsed_records(rows: Column, tpos: Column) -> Column:
    recs = F.transform(
        rows,
        lambda r, i: F.struct(
            F.when(tpos > 0, parse_iso_utc(F.try_element_at(r, tpos))).alias("ts"),
            (i + 1).cast("bigint").alias("seq"),
            r.alias("vals")))
    return F.filter(recs, lambda s: s["ts"].isNotNull())


def file_records(files: DataFrame, last_per_time: bool = False) -> DataFrame:
    """Data records with a parsed time, one row per record.

    Adds ``seq`` (1-based position among data records), ``ts`` and the
    per-file ``metrics`` mask.  With ``last_per_time`` only the record with
    the greatest ``seq`` among records of equal ``ts`` in a file survives;
    the choice is made by sorting inside the file's row, without a shuffle.
    """
    staged = _with_layout(files.where(F.col("readable")))
    cols = ["file_key", "source", "format", "modified", "columns", "metrics"]
    recs = staged.select(*cols, _parsed_records(F.col("rows"), F.col("_tpos")).alias("_recs"))
    if last_per_time:
        srt = evaluate_once(recs.select(*cols, F.array_sort("_recs").alias("_srt")))
        s_ = F.col("_srt")
        recs = srt.select(*cols, F.filter(
            s_, lambda r, i: (i + 1 == F.size(s_)) | (s_[i + 1]["ts"] != r["ts"])).alias("_recs"))
    out = recs.select(*cols, F.explode("_recs").alias("rec"))
    return out.select(*cols, "rec.seq", "rec.ts", "rec.vals")


def metric_name(name: Column) -> Column:
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))


def long_records(records: DataFrame) -> DataFrame:
    """Explode records to one row per metric field: ``metric, value``."""
    fields = F.filter(
        F.transform(F.col("columns"), lambda k, i: F.struct(
            k.alias("name"), F.col("metrics")[i].alias("ok"),
            F.col("vals")[i].alias("text"))),
        lambda f: f["ok"])
    ex = records.select("file_key", "source", "modified", "seq", "ts",
                        F.explode(fields).alias("f"))
    value = F.when(_is_empty(F.col("f.text")), F.lit(None).cast("double")).otherwise(
        clean_double(F.trim(F.col("f.text")).cast("double")))
    return ex.select("file_key", "source", "modified", "seq",
                     metric_name(F.col("f.name")).alias("metric"), "ts", value.alias("value"))


def ingest_uploads(uploads: DataFrame, source: str | None = None) -> DataFrame:
    """Long numeric records ``file_key, source, seq, metric, ts, value``."""
    src = uploads if source is None else uploads.where(F.col("source") == source)
    recs = file_records(read_upload_files(src))
    return long_records(recs).select("file_key", "source", "seq", "metric", "ts", "value")


def _json_text(v: Column) -> Column:
    """A field as JSON: plain numbers as such, other text quoted, NaN and empty cells null."""
    t = F.trim(v)
    text = F.to_json(F.array(v))
    return (F.when(_is_empty(v) | (F.lower(t) == "nan"), F.lit("null"))
            .when(t.rlike(r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$"), t)
            .otherwise(F.substring(text, F.lit(2), F.length(text) - 2)))


def json_records(files: DataFrame, *keep: str) -> DataFrame:
    """Every data record of readable files as JSON text ``value``, with all its fields.

    Records whose time does not parse are included.  ``keep`` names columns of
    ``files`` to carry along.
    """
    rows = files.where("readable").select(*keep, "columns", F.explode("rows").alias("vals"))
    fields = F.transform("columns", lambda k, i: F.concat(_json_text(k), F.lit(":"), _json_text(F.col("vals")[i])))
    return rows.select(*keep, F.concat(F.lit("{"), F.concat_ws(",", fields), F.lit("}")).alias("value"))


def write_converted(uploads: DataFrame, out_root: str, run: str, stamp: dt.datetime) -> tuple[DataFrame, str]:
    """Write each upload's records as JSON in a folder of its own, named after the file and the ``run``.

    Returns one catalog entry per upload, with the folder that holds its records,
    and the root of all folders.  Files without records have failed and have no
    folder.  Writing a run again replaces its folders.
    """
    stem = F.regexp_replace(F.substring_index(F.col("file_key"), "/", -1), r"\.[^.]*$", "")
    name = F.concat(stem, F.lit(f"_{run}_"), F.hex(F.crc32(F.col("file_key").cast("binary"))), F.lit(".json"))
    files = read_upload_files(uploads).withColumn("file", name)
    path = os.path.join(out_root, "processed")
    sinks.write_folders(json_records(files, "source", "file"), path, ["source", "file"], fmt="text")
    ok = F.col("readable") & (F.col("record_count") > 0)
    return files.select(
        F.concat(F.col("source"), F.lit("_upload")).alias("source_id"), F.lit(stamp.isoformat()).alias("load_key"),
        F.lit(None).cast("string").alias("s3_key"), F.col("file_key").alias("original_key"),
        F.when(ok, sinks.partition_path(path, "source", "file")).alias("processed_key"),
        F.when(ok, "success").otherwise("failed").alias("status"),
        F.when(ok, F.col("record_count")).otherwise(0).alias("record_count"),
        F.lit(stamp.isoformat()).alias("ingestion_time"), F.lit(None).cast("bigint").alias("load_id")), path


def read_converted(spark: SparkSession, path: str) -> DataFrame:
    """Converted uploads as ``source``, ``file`` and ``record``, a map from field names to texts.

    Names of different files may differ in case only, so they can't be columns.
    """
    return spark.read.text(path).select("source", "file", F.from_json("value", "map<string,string>").alias("record"))


def field_records(uploads: DataFrame) -> DataFrame:
    """One row per upload, data record and field, nothing dropped: ``file_key, seq, field, number, text``.

    ``field`` is named as written.  ``number`` holds finite numbers, quoted or
    not, and ``text`` any other value as written; empty, NaN and missing
    values leave both null.  Of equal names in one record the last counts.
    """
    files = read_upload_files(uploads).where("readable")
    rows = files.select("file_key", "columns", F.posexplode("rows").alias("at", "vals"))
    fields = F.filter(F.transform("columns", lambda k, i: F.struct(k.alias("name"), i.alias("i"), F.col("vals")[i].alias("text"))),
                      lambda f: ~F.array_contains(F.slice("columns", f["i"] + 2, F.size("columns")), f["name"]))
    cells = rows.select("file_key", (F.col("at") + 1).cast("bigint").alias("seq"), F.explode(fields).alias("f"))
    plain = F.trim(_unquote(F.trim("f.text")))
    number = F.when(plain.rlike(NUMBER), clean_double(plain.try_cast("double")))
    empty = _is_empty(plain) | (F.lower(plain) == "nan")
    return cells.select("file_key", "seq", F.col("f.name").alias("field"), number.alias("number"),
                        F.when(number.isNull() & ~empty, F.col("f.text")).alias("text"))


def convert_report(uploads: DataFrame) -> DataFrame:
    """Per readable file: record count and field names in file order."""
    return (read_upload_files(uploads).where(F.col("readable"))
            .select("file_key", "source", "format", "record_count",
                    F.col("first_columns").alias("columns")))


def missing_expected(uploads: DataFrame, expected=EXPECTED_COLUMNS) -> DataFrame:
    """Per readable file: expected columns absent from its fields, in order."""
    files = read_upload_files(uploads).where(F.col("readable"))
    exp = F.coalesce(*[F.when(F.col("source") == s, F.array(*[F.lit(c) for c in cols]))
                       for s, cols in expected.items()],
                     F.array().cast("array<string>"))
    missing = F.filter(exp, lambda c: ~F.array_contains(F.col("first_columns"), c))
    return files.select("file_key", "source", missing.alias("missing"))


def quarantine(uploads: DataFrame) -> DataFrame:
    """Files that yield no output rows, with the reason.

    ``unreadable``: invalid JSON, or no header line; ``no_time_column``: none
    of the time fields is present; ``no_rows``: no record has a parseable
    time (or the file has no numeric field to report).
    """
    staged = _with_layout(read_upload_files(uploads))
    counted = staged.select(
        "file_key", "source", "readable", "_tpos",
        F.size(_parsed_records(F.col("rows"), F.col("_tpos"))).alias("_n_ok"),
        F.exists(F.col("metrics"), lambda m: m).alias("_has_metric"))
    reason = (F.when(~F.col("readable"), F.lit("unreadable"))
              .when(F.col("_tpos") == 0, F.lit("no_time_column"))
              .when((F.coalesce(F.col("_n_ok"), F.lit(0)) == 0)
                    | ~F.coalesce(F.col("_has_metric"), F.lit(False)), F.lit("no_rows")))
    return (counted.select("file_key", "source", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
