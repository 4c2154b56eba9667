import itertools
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import fingerprints, jaccard, quality, samples, toxicity
from tidemark.llm.components import components

WORDS = ["river", "stone", "cloud", "tree", "house", "light", "door", "wind", "field", "road", "lamp", "bridge"]


def groups_of(links, nodes):
    """Smallest node reachable from each node."""
    at = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            at[a] = at[b] = min(at[a], at[b])
    return at


def test_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 115)]
    want = groups_of(links, {n for link in links for n in link if link[0] != link[1]} | {n for link in links for n in link})
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in want.items() if n in got}
    assert {n for a, b in links if a != b for n in (a, b)} == set(got)


def test_search_finds_every_connection():
    rng = np.random.default_rng(5)
    for _ in range(60):
        base = [rng.integers(0, 60, rng.integers(1, 40)) for _ in range(4)]
        sets = []
        for _ in range(rng.integers(2, 40)):
            one = np.append(base[rng.integers(4)], rng.integers(0, 200, rng.integers(0, 4)))
            sets.append(np.unique(one[rng.random(len(one)) > 0.05]).astype(np.uint64))
        plain = [set(s.tolist()) for s in sets]
        true = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
                if plain[a] and plain[b] and 100 * len(plain[a] & plain[b]) >= 80 * len(plain[a] | plain[b])]
        assert groups_of(jaccard.divide_skip(sets, 80), range(len(sets))) == groups_of(true, range(len(sets)))


def test_similar_documents_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    line = " ".join(rng.choice(WORDS) for _ in range(12))  # many texts share it
    texts = {}
    for i in range(0, 150):
        if i % 3 and i % 20:
            words = texts[rng.randrange(i // 20 * 20, i)].split()
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(WORDS) + str(rng.randrange(99))
        else:
            words = f"{line} {' '.join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(rng.randint(5, 120)))}".split()
        texts[i] = " ".join(words)
    texts |= {200: None, 201: "", 202: " \t ", 203: "two words", 204: "Two\tWORDS", 205: "two", 206: "ÄB c d e f", 207: "äB c d e f"}

    def grams(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(t) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(texts, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups_of(links, texts)
    df = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, component_id int")
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 12)  # so that groups span several tasks
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(df).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in texts}
    assert jaccard.similar_documents(df.limit(0)).count() == 0


def test_peeling_recovers_what_differs():
    rng = np.random.default_rng(7)
    pairs = []
    for n in (0, 1, 5, 60, 3000):
        both, a, b = (rng.integers(0, 2**63, k).astype(np.uint64) for k in (50, n, n // 2))
        pairs.append((np.concatenate([both, a]), np.concatenate([b, both]), a, b))
    for (_, _, a, b), (x, y) in zip(pairs, fingerprints.peel([p[0] for p in pairs], [p[1] for p in pairs])):
        assert sorted(x) == sorted(a) and sorted(y) == sorted(b)


def test_fingerprints(spark):
    text = "\n".join(" ".join(random.Random(i).choices(WORDS, k=20)) for i in range(30))
    rows = [(1, text, text), (2, text, text[:len(text) // 2]), (3, text, "nothing of that"), (4, None, ""), (5, "w " * 5000, None)]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    df = df.select("id", fingerprints.digests(F.col("a")).alias("a"), fingerprints.digests(F.col("b")).alias("b"))
    got = {r.id: r for r in df.select("id", fingerprints.fingerprint(F.col("a")).alias("fa"), fingerprints.fingerprint(F.col("b")).alias("fb"),
                                      fingerprints.compare(F.col("a"), F.col("b")).alias("c")).collect()}
    assert got[1].fa == got[1].fb == got[2].fa != got[2].fb
    assert got[1].c.likeness == got[4].c.likeness == 1 and got[3].c.likeness == got[5].c.likeness == 0
    assert 0.5 < got[2].c.likeness < 0.8 and len(got[2].c.removed) > len(got[2].c.added)


def labelled(n, seed):
    """Texts made up for the test; the insults are mild and invented ones."""
    rng = random.Random(seed)
    texts, toxic, good = [], [], []
    for i in range(n):
        words = [rng.choice(WORDS) + rng.choice(["", "", str(rng.randrange(500))]) for _ in range(rng.randint(20, 80))]
        bad, poor = i % 3 == 0, i % 5 == 0
        for _ in range(3 * bad):
            words[rng.randrange(len(words))] = rng.choice(["dunderhead", "blockbrain", "Dunderhead!"])
        texts.append(" ".join(w + "***" if poor else w for w in words))
        toxic.append(int(bad))
        good.append(int(not poor))
    return texts, np.array(toxic), np.array(good)


def test_tagger_finds_toxic_spans_in_unseen_texts(spark):
    texts, toxic, _ = labelled(400, 1)
    tagger = toxicity.Tagger(texts, toxic)
    texts, toxic, _ = labelled(100, 2)
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, None, "", "word " * 30000])], "id int, text string, score int")
    got = [r.t for r in df.select("id", toxicity.tag_toxicity(F.col("text"), tagger).alias("t")).orderBy("id").collect()]
    assert [int(r.score >= 0.5) for r in got] == [*toxic.tolist(), 0, 0, 0]
    alone = df.select("id", toxicity.toxicity_score(F.col("text"), tagger).alias("s")).orderBy("id").collect()
    assert [r.s for r in alone] == [r.score for r in got]
    for text, row in zip(texts, got):
        assert all("brain" in text[s.start:s.end] or "head" in text[s.start:s.end] for s in row.spans)
        assert bool(row.spans) == (row.score >= 0.5)


def test_chain_marginals_equal_those_of_all_labellings():
    rng = np.random.default_rng(8)
    odds, turn = np.exp(rng.normal(size=6)), np.exp(rng.normal(size=(2, 2)))
    ahead, back = toxicity.marginals(odds, np.array([0, 5]), np.array([5, 1]), turn)
    weights = {y: np.prod([odds[i] if y[i] else 1 for i in range(5)]) * np.prod([turn[y[i], y[i + 1]] for i in range(4)])
               for y in itertools.product((0, 1), repeat=5)}
    for i in range(5):
        p = sum(w for y, w in weights.items() if y[i]) / sum(weights.values())
        assert abs(p - ahead[i] * back[i] / (1 + ahead[i] * back[i])) < 1e-9


def test_quality_of_unseen_texts(spark):
    texts, _, good = labelled(400, 1)
    classifier = quality.Classifier(texts, good)
    texts, _, good = labelled(100, 2)
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "id int, text string")
    got = [r.s for r in df.select("id", quality.quality_score(F.col("text"), classifier).alias("s")).orderBy("id").collect()]
    assert np.mean((np.array(got[:100]) >= 0.5) == good) > 0.97
    assert got[100] == got[101] and 0 <= got[100] <= 1
    assert quality.Classifier([], np.array([])).score("text", {}) == 0.5
    same = quality.Classifier(["same text"] * 40, np.array([0, 1] * 20))
    assert same.score("same text", {}) == same.score("", {}) == 0.5


def test_samples_are_bounded_and_keep_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(100)] + [(None, "x"), (7, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 4 == 0, None) for i in range(100)] + [(None, True, 1)], "doc_id long, bad boolean, text string")
    got = samples.labelled_texts(docs, labels, "bad", F.col("doc_id") != 8, 30)
    assert len(got) == 30 and (got["label"] == 1).sum() == 15 and "text 8" not in set(got["text"])
    assert all((int(t.split()[1]) % 4 == 0) == b for t, b in zip(got["text"], got["label"]))


def test_one_row_of_each_group_of_near_copies_stays(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(5, text("a")), (5, text("a")), (None, text("b")), (None, text("b")), (3, text("c")), (4, text("c")),
            (4, text("d")), (None, text("e")), (9, text("e")), (6, ""), (6, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, df, "").collect()]
    assert sorted(got, key=str) == sorted([(5, text("a")), (None, text("b")), (3, text("c")), (4, text("d")),
                                           (9, text("e")), (6, ""), (6, None)], key=str)
