import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import align as A

D = dt.datetime(2024, 1, 1)


def h(x):
    return D + dt.timedelta(hours=x)


def obs(spark, rows, source="market", metric="close"):
    return spark.createDataFrame(
        [(source, "e", metric, ts, v, i) for i, (ts, v) in enumerate(rows)],
        "source string, entity string, metric string, ts timestamp, value double, seq bigint")


def values(df, series):
    return [r.value for r in df.where(F.col("series") == series).orderBy("ts").collect()]


def test_spine_has_721_hours(spark):
    start, end = A.spine_bounds(dt.datetime(2024, 1, 30, 23, 30))
    assert (start, end) == (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31))
    assert A.time_spine(spark, start, end).count() == 721


def test_asof_keeps_null_matches_and_has_no_age_limit(spark):
    o = obs(spark, [(h(1), 10.0), (h(3), None), (h(4), 12.0), (h(5.5), 13.0)])
    got = A.align_asof(o, h(0), h(7))
    assert values(got, "market_e_close") == [None, 10, 10, None, 12, 12, 13, 13]


def test_asof_is_seeded_before_the_spine_and_never_reads_ahead(spark):
    o = obs(spark, [(h(-100), 5.0), (h(2.5), 6.0)])
    got = A.align_asof(o, h(0), h(4)).orderBy("ts").collect()
    assert [r.value for r in got] == [5, 5, 5, 6, 6]
    assert all(r.src_ts <= r.ts for r in got)


def test_hourly_mean_with_edge_copies(spark):
    o = obs(spark, [(h(2 + 10 / 60), 1.0), (h(2 + 50 / 60), 3.0), (h(5 + 20 / 60), 8.0)],
            source="schumann", metric="power")
    got = A.align_hourly(o, h(0), h(7))
    assert values(got, "schumann_e_power") == [None, 2, 2, None, None, 8, 8, None]


def test_edge_copies_stay_within_one_step(spark):
    o = obs(spark, [(h(-24 * 7), 3.0)], source="gcp", metric="z")
    got = A.align_hourly(o, h(0), h(7))
    assert values(got, "gcp_e_z") == [None] * 8


def test_sample_of_13_hours_gives_15_values(spark):
    o = obs(spark, [(h(100 + i), float(i % 5)) for i in range(13)], source="schumann", metric="power")
    got = A.align_hourly(o, h(0), h(720))
    assert sum(v is not None for v in values(got, "schumann_e_power")) == 15


def test_common_range_spine(spark):
    a = obs(spark, [(h(1.5), 1.0), (h(9.2), 1.0)], source="market")
    b = obs(spark, [(h(0.5), 1.0), (h(6.7), 1.0)], source="gcp")
    got = [r.ts for r in A.common_range_spine(a.unionByName(b)).orderBy("ts").collect()]
    assert got == [h(2), h(3), h(4), h(5), h(6)]


def test_find_gaps(spark):
    al = spark.createDataFrame([("s", h(i), v) for i, v in enumerate([1.0, None, None, 2.0, None])],
                               "series string, ts timestamp, value double")
    got = A.find_gaps(al).orderBy("gap_start").collect()
    assert [(r.gap_start, r.gap_end, r.hours) for r in got] == [(h(1), h(2), 2), (h(4), h(4), 1)]
    assert got[0].coverage == 0.4
