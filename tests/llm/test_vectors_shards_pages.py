import random
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import extraction, revisits, sharding, vectors


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vectors, "CANDIDATE_BLOCK", 40)
    rng = np.random.default_rng(1)
    rows = {i: [float(np.float32(x)) for x in rng.normal(size=6)] for i in range(150)}
    rows |= {i: rows[3] for i in range(150, 170)}  # ties
    odd = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (None, [1.0] * 6), (905, [1.0, 2.0])]
    df = spark.createDataFrame([*rows.items(), (3, rows[3]), *odd], "vec_id long, embedding array<float>").withColumn("id", F.lit("x"))
    got = {}
    for r in vectors.top_k(df, "vec_id", "embedding", F.col("id") % 10 == 0, k=5, pivots=4).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows.items()}
    for q in (i for i in rows if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert sorted(got.pop(q)) == [(k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert not got
    assert vectors.top_k(df.limit(0), "vec_id", "embedding", F.col("id") > 0).count() == 0


def test_permutation_and_its_inverse(spark):
    for n in (1, 2, 3, 7, 100, 1009):
        a, b = sharding.network_shape(n)
        assert a * b >= n
        df = spark.range(n).withColumn("p", sharding.permute(F.col("id"), n, 5)).withColumn("back", sharding.permute(F.col("p"), n, 5, inverse=True))
        rows = df.collect()
        assert sorted(r.p for r in rows) == list(range(n)) and all(r.back == r.id for r in rows)
    assert [r.p for r in rows] != sorted(r.p for r in rows)


def test_shards_are_even_and_repeatable(spark):
    rows = [(i if i % 9 else None, f"t{i % 5}", 1) for i in range(503)]
    df = spark.createDataFrame(rows, "id long, text string, slot int")
    got = sharding.shard_rows(df, ["id", "text"], 7, seed=2).toPandas()
    for _, own in got.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own))) and len(own) in (71, 72)
    again = sharding.shard_rows(df.repartition(5), ["id", "text"], 7, seed=2).toPandas()
    place = lambda d: sorted(map(str, d[["id", "text", "shard", "slot"]].itertuples(index=False)))
    assert place(got) == place(again)
    assert sharding.shard_rows(df.limit(0), ["id"], 7).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    head = lambda **kw: [(k.replace("_", "-"), v) for k, v in kw.items()]
    day = lambda d, h=0: datetime(2024, 1, d, h)
    url = "http://www.Site.org:80/a?y=2&x=1#top"
    rows = [
        (1, url, day(1), 200, head(ETag='"a"', Content_Type="text/html", Age="1"), None, "old"),
        (2, "https://site.org/a?x=1&y=2", day(3), 200, head(ETag='"b"'), None, "new"),
        (3, url, day(2), 304, head(etag='W/"a"', Content_Type="x", age="2"), None, None),
        (4, url, day(9), 304, head(etag='"b"'), None, None),
        (5, url, day(9), 304, head(etag='"a"'), None, None),
        (6, url, day(9), 304, None, None, None),
        (7, url, day(1), 304, head(etag='"a"'), None, None),  # same instant: not earlier
        (8, None, day(9), 304, head(etag='"a"'), None, None),
        (9, url, None, 304, head(etag='"a"'), None, None),
        (4, url, day(9), 304, head(etag='"b"'), None, None),
        (10, url, day(4), 500, None, None, "error"),
    ]
    df = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, "
                                     "headers array<struct<name: string, value: string>>, digest string, payload string").withColumn("state", F.lit(1))
    got = {r.record_id: r for r in revisits.resolve_revisits(df).collect()}
    assert {i: (r.base_id, r.state, r.payload) for i, r in got.items()} == {
        3: (1, "resolved", "old"), 4: (2, "resolved", "new"), 5: (2, "changed", None), 6: (2, "unchecked", "new"),
        7: (None, "missing", None), 8: (None, "missing", None), 9: (None, "missing", None)}
    assert [tuple(h) for h in got[3].headers] == [("Content-Type", "text/html"), ("etag", 'W/"a"'), ("age", "2")]
    assert revisits.resolve_revisits(df.limit(0)).count() == 0


def test_records_without_id_keep_their_revisits(spark):
    day, url = (lambda d: datetime(2024, 1, d)), "http://site.org/"
    rows = [(None, url, day(1), 200, None, "a", "old"), (None, url, day(3), 200, None, "b", "new"),
            (None, url, day(2), 304, None, "a", None), (None, url, day(4), 304, None, "b", None),
            (None, url, day(4), 304, None, "b", None), (7, url, day(5), 304, None, "b", None)]
    df = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, "
                                     "headers array<struct<name: string, value: string>>, digest string, payload string")
    got = sorted((r.fetched_at.day, r.state, r.payload) for r in revisits.resolve_revisits(df).collect())
    assert got == [(2, "resolved", "old"), (4, "resolved", "new"), (4, "resolved", "new"), (5, "resolved", "new")]


def test_decoding_keeps_no_child_of_a_dropped_parent():
    rng = np.random.default_rng(3)
    for _ in range(30):
        parent = np.array([-1, *(rng.integers(0, i) for i in range(1, 8))])
        odds = rng.normal(size=8)
        keep = extraction.decode(parent, odds)
        fits = lambda k: k[0] and all(k[parent[i]] or not k[i] for i in range(1, 8))
        total = lambda k: sum(o if x else -o for o, x in zip(odds, k))
        assert fits(keep)
        every = [[bool(n >> i & 1) for i in range(8)] for n in range(256)]
        assert abs(total(keep) - max(total(k) for k in every if fits(k))) < 1e-9


def test_a_head_ends_where_its_tags_are_omitted():
    pages = {
        "<html><head><title>T</title><meta charset=utf-8><p>One<p>two": "One\ntwo",
        "<head><title>T</title><link href=a><h1>One</h1>two</body></html>": "One\ntwo",
        "<head><title>The <body> tag</title><style>p{}</style><template><p>x</p></template>One": "One",
        "<head><script>if (a<b) f() // don't</script><p>It's <b>one</b></p>": "It's one",
        "<head><title>T</head><p>One": "One", "<head><script>x<body><p>One": "One", "<head><template>x</head><p>One": "One",
    }
    for html, text in pages.items():
        page = extraction.Page(html)
        assert page.kept_text(np.ones(len(page.tag))) == text, html


def test_main_text_of_unseen_layouts(spark):
    rng = random.Random(9)
    words = ["river", "stone", "cloud", "tree", "house", "light", "door", "wind"]
    prose = lambda: " ".join(rng.choices(words, k=rng.randint(15, 70))) + "."
    plain = [[prose() for _ in range(rng.randint(3, 9))] for _ in range(60)]
    pages = spark.createDataFrame([("<article>" + "".join(f"<p>{p}</p>" for p in own) + "</article>",) for own in plain], "html string")
    trees = extraction.fit_trees(spark, pages)
    tests = {
        '<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></li><li><a>News</a></li></ul></nav>'
        '<div class="cookie-notice">We use cookies.</div><div class="post-content"><h1>A &amp; B</h1><p>%s<p>two  %s<br>x</div>'
        '<div id="comments"><p>%s</p><p>%s</p></div><footer>&copy; us</footer><script>var t = "</p>";</script>' % tuple(plain[0][:3] + plain[1][:1]):
            f"A & B\n{plain[0][0]}\ntwo {plain[0][1]} x",
        None: "", "": "", "<html><body></body></html>": "", "<script>x": "", "just  text": "just text",
    }
    df = spark.createDataFrame([(i, h, "x") for i, h in enumerate(tests)], "id int, html string, text string")
    got = df.select("id", extraction.main_text(F.col("html"), trees).alias("t")).orderBy("id").collect()
    assert [r.t for r in got] == list(tests.values())
