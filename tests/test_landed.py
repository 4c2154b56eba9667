import datetime as dt
import os

import pytest
from tidemark.operators.stations import station_hours

UPLOAD = "file_key string, source string, format string, content string, size_bytes bigint, modified timestamp"


def upload(key, content, source="schumann", at="2025-10-01T00:00"):
    return (key, source, key.rsplit(".", 1)[1], content, len(content), dt.datetime.fromisoformat(at))


def station_rows(spark, *files):
    return {(r.station, r.metric, r.hour.hour): r for r in station_hours(spark.createDataFrame(list(files), UPLOAD)).collect()}


def test_stations_are_compared_with_the_mean_of_the_others(spark):
    a = [upload("uploads/schumann/A/1.csv", "timestamp,power\n2025-10-01 05:00:00,1\n2025-10-01 05:00:00,3\n2025-10-01 05:30:00,5"),
         upload("uploads/schumann/A/2.csv", "timestamp,power\n2025-10-01 05:59:59,10\n2025-10-01 06:00:00,7")]
    others = [upload("uploads/schumann/b/1.csv", "timestamp,power\n2025-10-01 05:10:00,1e18"),
              upload("uploads/schumann/C/1.csv", "timestamp,power\n2025-10-01 05:10:00,2\n2025-10-01 05:20:00,"),
              upload("uploads/schumann/loose.csv", "timestamp,power\n2025-10-01 05:10:00,99"),
              upload("uploads/gcp/A/1.csv", "timestamp,power\n2025-10-01 05:10:00,99", "gcp")]
    alone, all_ = station_rows(spark, *a), station_rows(spark, *a, *others)
    assert tuple(alone["A", "power", 5])[3:] == (6.0, 3, 1, None, None)
    assert (all_["A", "power", 5].value, all_["A", "power", 5].n) == (6.0, 3)
    # The huge value of the faulty station leaves the mean of the others exact.
    assert tuple(all_["b", "power", 5])[3:] == (1e18, 1, 3, 4.0, 1e18 - 4)
    assert len(all_) == 4 and all_["A", "power", 6].stations == 1
