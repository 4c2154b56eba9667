"""Expected rows of jobs on small hand-built tables."""

import datetime as dt
import json
import math
from types import SimpleNamespace

import pytest
from tidemark.operators import observations as O
from tidemark.session import checkpoint_root

D = dt.datetime(2025, 1, 1)
UPLOADS = "file_key string, source string, format string, content string, size_bytes long, modified timestamp"


def hour(h):
    return D + dt.timedelta(hours=h)


def test_history_takes_the_newest_load(spark):
    loads = spark.createDataFrame(
        [(1, "market_A", "k", "s", None, None, "success", 1, "2025-01-02T00:00:00", 10),
         (2, "market_A", "l", "s", None, None, "success", 1, "2025-01-03T00:00:00", 11),
         (3, "market_A", "m", "s", None, None, "success", 1, "2025-01-03T00:00:00", 12)],
        "entry_id long, source_id string, load_key string, s3_key string, original_key string, processed_key string, "
        "status string, record_count long, ingestion_time string, load_id long")
    obs = spark.createDataFrame(
        [("market", "A", "close", D, 1.0, 0, "10"), ("market", "A", "close", D, None, 0, "11"),
         ("market", "A", "open", D, 1.0, 0, "11"), ("market", "A", "open", D, 2.0, 0, "12"),
         ("market", "A", "high", D, 5.0, 0, "10"), ("market", "A", "low", D, 5.0, 0, "99")],
        "source string, entity string, metric string, ts timestamp, value double, seq long, load_ref string")
    got = {r.metric: (r.value, r.load_ref) for r in O.history_observations(obs, loads).collect()}
    assert got == {"close": (None, "11"), "open": (2.0, "12"), "high": (5.0, "10")}


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context))
