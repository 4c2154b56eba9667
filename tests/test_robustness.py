"""Cases that once gave wrong results or ended a job: level shifts, time zones, single bad values."""

import datetime as dt
import os
import subprocess
import sys

import numpy as np
from tidemark.plans import models

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_literals_are_utc_on_any_machine():
    code = ("import datetime as dt; from pyspark.sql import SparkSession\n"
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
            ".config('spark.sql.session.timeZone', 'UTC').getOrCreate()\n"
            "from tidemark.operators.align import time_spine\n"
            "a = dt.datetime(2025, 1, 1)\n"
            "print('FIRST', time_spine(s, a, a).selectExpr('string(ts)').first()[0])")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"TZ": "America/New_York", "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120).stdout
    assert "FIRST 2025-01-01 00:00:00" in out


def test_empty_cells_are_no_readings(spark):
    # File content made up for the test.
    text = "Time,Egg_ID,z_score\n2025-01-01 00:00:00,1,1.0\n2025-01-01 00:00:00,2,\n2025-01-01 00:00:00,3,3.0\n"
    df = spark.createDataFrame([("uploads/gcp/a.csv", "gcp", "csv", text, len(text), START)],
                               "file_key string, source string, format string, content string, size_bytes long, modified timestamp")
    assert sorted(r.z for r in models.network_records(df).collect() if r.z is not None) == [1.0, 3.0]
