import os

from pyspark.sql import functions as F
from tidemark.sources import uploads as U

# Made-up sensor files, broken ones included.
FILES = {
    "uploads/schumann/A/x.csv": b"\xef\xbb\xbfTime,Frequency,Note\r\n2025-10-01 00:00:00,7.8,ok\r\nERROR\r\n2025-10-01 01:00:00,,\"9.5\",extra\r\n",
    "uploads/gcp/deep/er/y.txt": b"timestamp z_score z_score\n2025-10-01T00:00:00 1.5 2e0\n",
    "uploads/gcp/z.json": b'[{"time": "2025-10-01 00:00:00", "Egg ID": "12", "n": null, "v": {"a": 1}}, {"v": "1e999", "n": "NaN"}]',
    "uploads/gcp/broken.json": b'[{"time": ',
    "uploads/gcp/latin.csv": b"time,v\n2025-10-01 00:00:00,\xff\n",
    "uploads/gcp/upper.CSV": b"time,v\n2025-10-01 00:00:00,1\n",
    "uploads/other/o.csv": b"time,v\n2025-10-01 00:00:00,1\n",
    "elsewhere/uploads/gcp/e.csv": b"time,v\n2025-10-01 00:00:00,1\n",
}


def lay_out(root):
    for name, content in FILES.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "wb") as f:
            f.write(content)


def test_all_fields_of_uploads_are_kept(spark):
    rows = [(name, name.split("/")[1], name.rsplit(".")[-1], content.decode(), None) for name, content in list(FILES.items())[:4]]
    files = spark.createDataFrame(rows, "file_key string, source string, format string, content string, modified timestamp")
    got = {(r.file_key.rsplit("/", 1)[1], r.seq, r.field): (r.number, r.text) for r in U.field_records(files).collect()}
    assert got == {
        ("x.csv", 1, "Time"): (None, "2025-10-01 00:00:00"), ("x.csv", 1, "Frequency"): (7.8, None), ("x.csv", 1, "Note"): (None, "ok"),
        ("x.csv", 2, "Time"): (None, "ERROR"), ("x.csv", 2, "Frequency"): (None, None), ("x.csv", 2, "Note"): (None, None),
        ("x.csv", 3, "Time"): (None, "2025-10-01 01:00:00"), ("x.csv", 3, "Frequency"): (None, None), ("x.csv", 3, "Note"): (9.5, None),
        ("y.txt", 1, "timestamp"): (None, "2025-10-01T00:00:00"), ("y.txt", 1, "z_score"): (2.0, None),
        ("z.json", 1, "time"): (None, "2025-10-01 00:00:00"), ("z.json", 1, "Egg ID"): (12.0, None), ("z.json", 1, "n"): (None, None),
        ("z.json", 1, "v"): (None, '{"a":1}'), ("z.json", 2, "time"): (None, None), ("z.json", 2, "Egg ID"): (None, None),
        ("z.json", 2, "n"): (None, None), ("z.json", 2, "v"): (None, "1e999")}
    seqs = U.field_records(files).groupBy("file_key").agg(F.count_distinct("seq").alias("n"))
    counts = {r.file_key: r.record_count for r in U.convert_report(files).collect()}
    assert {r.file_key: r.n for r in seqs.collect()} == counts
