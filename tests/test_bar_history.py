import datetime as dt
import os

from tidemark.operators import bar_history as H
from tidemark.sources.bars import ingest_market_bars

ROWS = ("entity string, interval string, ts timestamp, open double, high double, low double, close double, "
        "volume bigint, load_id bigint, row_in_load bigint")
LOADS = ("entry_id bigint, source_id string, load_key string, s3_key string, original_key string, "
         "processed_key string, status string, record_count bigint, ingestion_time string, load_id bigint")


def at(text):
    return dt.datetime.fromisoformat(text)


def bar(ts, close, load, row=0, interval="1d", **other):
    v = {"open": 1.0, "high": 2.0, "low": 0.5, "volume": 10} | other
    return ("A", interval, at(ts), v["open"], v["high"], v["low"], close, v["volume"], load, row)


def catalog(spark, **hours):
    return spark.createDataFrame([(i, "market_A", "k", "s", None, None, "success", 1, f"2025-10-01T{h:02}:00:00", int(load[1:]))
                                  for i, (load, h) in enumerate(hours.items())], LOADS)


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_merging_loads_in_any_order_and_again_gives_the_same_tables(spark, small_dir, tmp_dir):
    loads = spark.read.parquet(os.path.join(small_dir, "loads.parquet"))
    rows = ingest_market_bars(spark.read.parquet(os.path.join(small_dir, "bars.parquet"))).checkpoint()
    a, b = rows.where("load_id % 2 = 0"), rows.where("load_id % 2 = 1")
    for name, order in (("one", (a, b, b)), ("two", (b, a))):
        for part in order:
            H.merge_into_current_bars(part, loads, f"{tmp_dir}/{name}")
            H.merge_into_bar_versions(part, f"{tmp_dir}/{name}-versions")
        current = H.read_current_bars(spark, f"{tmp_dir}/{name}")
        versions = H.read_bar_versions(spark, f"{tmp_dir}/{name}-versions", loads)
        full = H.current_bars(rows, loads)
        assert same(current.select(full.columns), full)
        assert same(versions, H.bar_versions(rows, loads))
        last = versions.where("valid_to IS NULL")
        assert same(last.select(*H.KEY, *H.BAR_FIELDS), full.select(*H.KEY, *H.BAR_FIELDS))


def test_a_load_merged_in_two_parts_keeps_its_last_row(spark, tmp_dir):
    loads = catalog(spark, L7=1)
    older = spark.createDataFrame([bar("2025-09-30", 1.0, 7, row=3)], ROWS)
    newer = spark.createDataFrame([bar("2025-09-30", 2.0, 7, row=8)], ROWS)
    for part in (newer, older):
        H.merge_into_current_bars(part, loads, tmp_dir)
    assert [r.close for r in H.read_current_bars(spark, tmp_dir).collect()] == [2.0]


def test_merge_leaves_other_months_untouched_and_ignores_stopped_writes(spark, tmp_dir):
    loads = catalog(spark, L1=1, L2=2)
    H.merge_into_current_bars(spark.createDataFrame([bar("2025-09-30", 1.0, 1), bar("2025-10-01", 1.5, 1)], ROWS), loads, tmp_dir)
    path = H.merge_into_current_bars(spark.createDataFrame([bar("2025-10-01", 3.0, 2)], ROWS), loads, tmp_dir)
    assert [n for n in os.listdir(path) if n.startswith("month=")] == ["month=2025-10"]
    closes = lambda: [r.close for r in H.read_current_bars(spark, tmp_dir).orderBy("ts").collect()]
    assert closes() == [1.0, 3.0]
    os.rename(f"{path}/_SUCCESS", f"{path}/_stopped")
    assert closes() == [1.0, 1.5]


def test_versions_start_where_values_change(spark):
    loads = catalog(spark, L1=1, L2=2, L3=3, L4=4, L5=5)
    rows = [bar("2025-09-30", 1.0, 1), bar("2025-09-30", 1.0, 2), bar("2025-09-30", None, 3), bar("2025-09-30", None, 4),
            bar("2025-09-30", 9.0, 5, row=0), bar("2025-09-30", 1.0, 5, row=1), bar("2025-09-30", 5.0, 6)]
    got = H.bar_versions(spark.createDataFrame(rows, ROWS), loads).orderBy("version").collect()
    hour = lambda t: t and t.hour
    assert [(r.version, r.close, r.load_id, hour(r.valid_from), hour(r.valid_to)) for r in got] == [
        (1, 1.0, 1, 1, 3), (2, None, 3, 3, 5), (3, 1.0, 5, 5, None)]


def test_daily_rollup_passes_over_nulls(spark):
    rows = [bar("2025-09-30T14:00", 5.0, 1, interval="1m", open=None, high=None, low=4.0, volume=None),
            bar("2025-09-30T14:01", 6.0, 1, interval="1m", open=4.5, high=7.0, low=None, volume=3),
            bar("2025-09-30T14:02", None, 1, interval="1m", open=8.0, high=6.5, low=5.0, volume=4),
            bar("2025-09-30T04:00", 6.5, 1), bar("2025-09-30T05:00", None, 1),
            bar("2025-10-01T04:00", 6.5, 1), bar("2025-10-02T14:00", 1.0, 1, interval="1h"),
            bar("2025-10-03T14:00", 3.0, 1, interval="1m", volume=None), bar("2025-10-03T04:00", 2.0, 1)]
    got = H.daily_rollup(spark.createDataFrame(rows, ROWS)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [
        (dt.date(2025, 9, 30), 4.5, 7.0, 4.0, 6.0, 7, 3, None, None),
        (dt.date(2025, 10, 3), 1.0, 2.0, 0.5, 3.0, None, 1, 2.0, 1.0)]


def test_stored_revisions_lie_side_by_side_and_move_once(spark, tmp_dir):
    rows = [bar(f"2025-09-{day:02}", float(load), load) for load in (1, 2, 3) for day in range(1, 29)]
    path = H.merge_into_bar_versions(spark.createDataFrame(rows, ROWS), tmp_dir)
    for file in spark.read.parquet(path).inputFiles():
        times = [r.ts for r in spark.read.parquet(file).select("ts").collect()]
        assert times == sorted(times)
    versions = H.read_bar_versions(spark, tmp_dir, catalog(spark, L1=1, L2=2, L3=3))
    assert versions.count() == len(rows)
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(entity") == 1
