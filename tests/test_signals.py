import datetime as dt
import random
import statistics
import zlib

from pyspark.sql import functions as F

from tidemark.operators import regimes

D = dt.datetime(2024, 1, 1)


def test_every_regime_gets_its_nearest_earlier_ones(spark, monkeypatch):
    monkeypatch.setattr(regimes, "BLOCK_HOURS", 7)
    rng, start = random.Random(4), dt.datetime(2025, 1, 1)
    words = {s: [rng.choice(["ab", "ba", "cd"]) for _ in range(40)] for s in ("x", "y")}
    rows = [(s, start + dt.timedelta(hours=i), w) for s, own in words.items() for i, w in enumerate(own)]
    df = spark.createDataFrame(rows, "series string, window_start timestamp, word string")
    size = lambda text: len(zlib.compress(text.encode(), 9))
    expected = set()
    for s, own in words.items():
        texts = ["".join(own[i:i + 4]) for i in range(37)]
        for q, text in enumerate(texts):
            near = sorted(((size(text + t) - min(size(text), size(t))) / max(size(text), size(t)), m)
                          for m, t in enumerate(texts) if m + 6 + 3 <= q)
            expected |= {(s, q, m, ncd, i + 1) for i, (ncd, m) in enumerate(near[:3])}
    hours = lambda t: (t - start) // dt.timedelta(hours=1)
    found = lambda **limit: {(r.series, hours(r.query_start), hours(r.match_start), r.ncd, r.rank) for r in
                             regimes.similar_regimes(df, k=3, context=4, span_hours=6, **limit).collect()}
    assert found() == expected
    assert found(queries=2) == {e for e in expected if e[1] >= 35}


def test_state_tokens_of_many_series_whose_hours_repeat(spark):
    hours = spark.range(100).select(F.timestamp_seconds(F.col("id") * 3600).alias("ts"), (F.col("id") % 7).alias("state"))
    names = spark.range(600).select(F.concat(F.lit("s"), F.col("id").cast("string")).alias("series"), "id")
    aligned = hours.crossJoin(names).select("series", "ts", (F.col("state") + F.col("id")).cast("double").alias("value"))
    token = {r.ts.timestamp() // 3600: r.token for r in regimes.state_tokens(aligned, k=60).collect()}
    assert len(token) == 100 and len(set(token.values())) == 7
    assert all(token[h] == token[h % 7] for h in token)
