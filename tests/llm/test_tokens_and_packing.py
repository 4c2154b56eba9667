import base64
import os
import random
import time
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import bpe, packing

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test: words, signs, spaces and letters that tokenizers treat in special ways.
BITS = [*"aab'sStT .!%éßΣİ中🙂ñ19\n\t ²ⅷ\x1c\x85 ", "<|endoftext|>", "'ll", " the", "ing", "  "]


def odd_texts(n, seed=3):
    rng = random.Random(seed)
    made = ["".join(rng.choice(BITS) for _ in range(rng.randint(0, 30))) for _ in range(n)]
    return ["", " ", "a" * 3000, " " * 200, *made]


def test_ids_equal_those_of_the_tokenizers_library():
    for file in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(FOLDER, file)
        library, merger = Tokenizer.from_file(path), bpe.Merger(path)
        texts = odd_texts(3000)
        for text, ids in zip(texts, merger.encode(texts, {})):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_long_texts_without_spaces_have_exact_ids():
    rng = random.Random(5)
    # Made up for the test: encoded data in one piece, and Chinese texts of random letters.
    data = base64.b64encode(rng.randbytes(4_000_000)).decode()
    chinese = ["".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(5000)) + "。" for _ in range(400)]
    for file in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(FOLDER, file)
        library, merger = Tokenizer.from_file(path), bpe.Merger(path)
        for texts in ([data], chinese):
            for text, ids in zip(texts, merger.encode(texts, {}), strict=True):
                assert np.array_equal(np.frombuffer(ids, "<u4"), library.encode(text, add_special_tokens=False).ids)


def test_long_runs_take_seconds_and_have_exact_ids():
    texts = ["=" * 1_000_000, "a" * 999_999, "ab" * 300_000 + "b", "-=" * 200_001, "é" * 100_001, " " * 500_000]
    for file in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(FOLDER, file)
        library, merger = Tokenizer.from_file(path), bpe.Merger(path)
        started = time.monotonic()
        ids = list(merger.encode(texts, {}))
        assert time.monotonic() - started < 60
        one_by_one = bpe.Merger(path)
        one_by_one.together = False
        for text, own in zip(texts, ids, strict=True):
            assert np.frombuffer(own, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        short = [t[:501] for t in texts]
        assert list(one_by_one.encode(short, {})) == list(merger.encode(short, {}))


def test_decoding_returns_the_text(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    texts = odd_texts(200)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None])], "id int, text string, ids string")
    got = df.select("id", "text", bpe.encode(F.col("text"), path).alias("n")).withColumn("back", bpe.decode(F.col("n"), path))
    assert all(r.back == (r.text or "") for r in got.collect())
    assert df.limit(0).select(bpe.encode(F.col("text"), path)).count() == 0


def test_best_fit_never_overfills_and_leaves_no_gap():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 2000)
    bins, at, fill = packing.best_fit(lengths, 100)
    assert fill.max() <= 100 and len(fill) <= 1.02 * lengths.sum() / 100 + 1
    for b in range(len(fill)):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(at[own])]
        assert at[own].tolist() == [0, *np.cumsum(lengths[own])[:-1].tolist()]


def test_rounds_merge_underfull_bins(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 40)
    rng = np.random.default_rng(2)
    rows = [(i % 450, int(n), "x") for i, n in enumerate(rng.integers(1, 101, 500))]  # some ids repeat
    df = spark.createDataFrame(rows, "id int, size int, offset string")
    got = packing.pack(df, ["id"], F.col("size"), 100).toPandas()
    assert len(got) == 500 and got["size"].sum() == sum(r[1] for r in rows)
    for _, own in got.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["size"].cumsum().tolist()[:-1]]
        assert own["size"].sum() <= 100
    assert got["sequence_id"].nunique() <= 1.1 * got["size"].sum() / 100
    assert packing.pack(df.limit(0), ["id"], F.col("size"), 100).count() == 0


def test_only_long_documents_are_cut(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = {1: "some words here", 2: None, 3: "", 4: "long " * 50, 5: "a b c d e f g"}
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, piece int")
    got = packing.cut_documents(df, "doc_id", "text", path, 8).toPandas()
    for i, own in got.groupby("doc_id"):
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        own = own.sort_values("piece")
        assert own["start"].tolist() == list(range(0, len(ids), 8))
        assert b"".join(own["tokens"].map(bytes)) == np.array(ids, "<u4").tobytes()
        assert zlib.crc32(own["tokens"].iloc[0]) == zlib.crc32(np.array(ids[:8], "<u4").tobytes())


def test_open_bins_meet_in_later_rounds_although_they_are_many(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 40)
    # Long items first meet the short ones they need when bins are dealt to other groups.
    sizes = [60] * 500 + [40] * 480
    items = spark.createDataFrame([(0, n) for n in sizes], "doc_id long, length long")  # one repeated key
    rows = packing.pack(items, ["doc_id"], F.col("length"), 100).collect()
    fill = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert len(rows) == len(sizes) and max(fill.values()) <= 100
    assert len(fill) <= 1.05 * 500
    assert packing.pack(items.limit(0), ["doc_id"], F.col("length"), 100).count() == 0
