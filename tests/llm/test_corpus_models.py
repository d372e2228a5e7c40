"""Near duplicates, language identification, text scoring and nearest vectors against brute force.

All texts are made up for the tests.
"""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caremart.llm import backoff_lm, components, jaccard_join, key_counts, language_id, nearest_vectors


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300), (300, 301)]
    got = dict(components.connected(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 300: 300, 301: 300}
    assert components.connected(spark.createDataFrame([], "a long, b long")).count() == 0


def similar_texts():
    """Unrelated texts, chains of ever more edited copies, exact copies, and a line that many share."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    line = " ".join(word() for _ in range(12))
    texts = []
    for _ in range(25):
        words = [word() for _ in range(rng.randint(5, 120))]
        texts.append(" ".join(words) + " " + line)
        for _ in range(rng.randint(0, 8)):
            words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words).upper() + "\n" + line)
    return texts + [texts[0]] * 5 + ["one two", "One  two", "one", "", None, " \t", None]


def brute_components(texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root, links = list(range(len(texts))), [0] * len(texts)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return [(len(s), r, n) for s, r, n in zip(sets, root, links)]


def test_blocks_write_no_more_messages_than_keys(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("the"), "id", F.col("id") % 7).alias("text"))
    dealt, blocks = key_counts.deal(docs, block_chars=5)
    assert blocks > 300

    def numbers(table):
        words = " ".join(table.column("text").to_pylist()).split()
        return np.unique(np.array([int(w) if w != "the" else 999 for w in words], np.uint64) << np.uint64(53), return_counts=True)

    rows = key_counts.count_keys(dealt, blocks, numbers, 6).collect()
    assert len(rows) <= 3 * 300
    counts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in rows])
    assert counts.max() == 300


def test_ranges_cut_all_keys_evenly():
    keys = np.sort(np.random.default_rng(1).integers(0, 2 ** 64, 1000, np.uint64, endpoint=False))
    for many in (1, 3, 6_000_001):
        ranges, places = key_counts.key_ranges(keys, many)
        assert [(int(k) * many >> 64, int(k) * many % 2 ** 64) for k in keys] == list(zip(ranges.tolist(), places.tolist()))


@pytest.mark.parametrize("sizes", [{}, {"block_chars": 5_000, "cell_shingles": 150}, {"block_chars": 5_000, "cell_shingles": 5}])
def test_near_duplicates_equal_all_pairs(spark, sizes):
    texts = similar_texts()
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r[0]: tuple(r)[1:] for r in jaccard_join.similar_documents(table, **sizes).collect()}
    assert [got[i] for i in range(len(texts))] == brute_components(texts)


def test_near_duplicates_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert jaccard_join.similar_documents(spark.createDataFrame([], schema)).count() == 0
    only_empty = spark.createDataFrame([(1, None), (2, ""), (None, " ")], schema)
    assert sorted(jaccard_join.similar_documents(only_empty).collect(), key=str) == [(1, 0, 1, 0), (2, 0, 2, 0), (None, 0, None, 0)]
    repeated = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "a b c"), (4, "d")], schema)
    assert sorted(tuple(r) for r in jaccard_join.similar_documents(repeated).collect() if r[0]) == [(4, 1, 4, 0)] + [(4, 1, 4, 2)] * 2


def test_count_tree_never_rules_out_a_link():
    rng = np.random.default_rng(1)
    base = np.unique(rng.integers(0, 2**63, 300, dtype=np.uint64))
    sets = [np.unique(np.concatenate([base[rng.random(len(base)) < keep], rng.integers(0, 2**63, 20, dtype=np.uint64)]))
            for keep in rng.uniform(0.5, 1, 400)]
    linked = lambda a, b: 100 * len(np.intersect1d(a, b)) >= jaccard_join.PERCENT * len(np.union1d(a, b))
    tree = jaccard_join.CountTree(sets)
    for i in range(0, 400, 7):
        near = set(tree.near(i).tolist())
        assert {j for j in range(400) if linked(sets[i], sets[j])} <= near


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    # Made-up languages with their own syllables.
    sounds = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ein", "ung", "er"], "cc": ["éa", "ou", "ti", "ka"]}
    text = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(12))
    known = [(text(lang), lang) for lang in sounds for _ in range(60)] + [(None, "aa"), ("x", None), ("", "bb")]
    trees = language_id.train(spark.createDataFrame(known, "text string, lang string"))
    asked = [(i, text(lang), lang) for i, lang in enumerate(list(sounds) * 20)]
    asked += [(100, None, "und"), (101, "", "und"), (102, "12 + 3!", "und"), (103, "éaou " * 50_000, "cc")]
    table = spark.createDataFrame(asked, "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language_id.identify(table, trees).collect()}
    assert [got[i].lang_pred for i, _, _ in asked] == [lang for _, _, lang in asked]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[100].score == 0
    # Every context's byte probabilities add up to at most 1.
    for _, bits in trees.trees:
        assert np.exp2(-bits.astype(float)).reshape(-1, trees.base).sum(1).max() < 1 + 1e-3
    assert language_id.train(spark.createDataFrame([], "text string, lang string")) is None
    assert {r.lang_pred for r in language_id.identify(table, None).collect()} == {"und"}


def test_copies_of_a_text_do_not_change_the_trees(spark):
    known = [(f"text number {i} of {lang}", lang) for lang in ("aa", "bb") for i in range(20)]
    once, often = (language_id.train(spark.createDataFrame(known + [known[0]] * n, "text string, lang string")) for n in (0, 500))
    assert all(np.array_equal(a, b) for one, other in zip(once.trees, often.trees) for a, b in zip(one, other))


def plain_code_length(known: list[str], text: str) -> float:
    """Bits of ``text`` by prediction by partial matching, one byte at a time; None stands before every text."""
    follows = defaultdict(Counter)
    for one in known:
        data = [None, None, *one.encode()]
        for i in range(2, len(data)):
            for order in range(3):
                follows[tuple(data[i - order:i])][data[i]] += 1

    def chance(context, byte):
        shorter = chance(context[1:], byte) if context else 1 / 256
        seen = follows.get(context)
        if not seen:
            return shorter
        whole = seen.total() + len(seen)
        return seen[byte] / whole if byte in seen else len(seen) / whole * shorter

    data = [None, None, *text.encode()]
    return -sum(math.log2(chance(tuple(data[i - 2:i]), data[i])) for i in range(2, len(data)))


def test_code_lengths_equal_plain_partial_matching(spark):
    known = {"aa": ["the cat sat", "a hat", "that"], "bb": ["le chat était là", "l'été"], "cc": ["x"]}
    rows = [(text, lang) for lang, texts in known.items() for text in texts]
    trees = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    asked = ["the chat", "été", "", "zzz 漢字", "x", "tat at the hat"]
    want = [[plain_code_length(known[lang], text) for lang in trees.languages] for text in asked]
    assert np.allclose(trees.code_lengths(pa.array(asked)), want, rtol=1e-5)


def test_scores_follow_the_backoff_model(spark):
    rng = random.Random(7)
    vocabulary = ["the", "The", "cat", "é", "a,b", "x" * 500] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(120)] + [None, "", "new words only", "the"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x")]
    tokens = [[*(t or "").replace("T", "t").split(), None] for _, t, _ in rows]
    train = [i % 5 != 1 for i, _, _ in rows]
    one = Counter(w for t, use in zip(tokens, train) if use for w in t)
    two = Counter(p for t, use in zip(tokens, train) if use for p in zip(t, t[1:]))
    total, kinds = sum(one.values()), len(one)

    def expected(t):
        base = [(one[w] + 0.5) / (total + 0.5 * (kinds + 1)) for w in t]
        full = [base[0]]
        for before, word, p in zip(t, t[1:], base[1:]):
            full.append(p if not one[before] else 0.1 * two[before, word] / one[before] + 0.9 * p)
        return len(t), sum(one[w] > 0 for w in t), total, sum(map(math.log10, base)), sum(map(math.log10, full))

    table = spark.createDataFrame(rows, "doc_id long, text string, block string")
    got = backoff_lm.score_texts(table, F.col("doc_id") % 5 != 1, block_chars=2_000).collect()
    assert len(got) == len(rows)
    want = {i: expected(t) for (i, _, _), t in zip(rows, tokens)}
    for r in got:
        assert tuple(r)[2:5] == want[r.doc_id][:3] and tuple(r)[5:] == pytest.approx(want[r.doc_id][3:])
    assert backoff_lm.score_texts(table.limit(0), F.lit(True)).count() == 0
    assert {r.n_known for r in backoff_lm.score_texts(table, F.lit(None).cast("boolean")).collect()} == {0}


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(nearest_vectors, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[200:400] = vectors[0]  # one vector that a third of all rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [0.0] * 16), (1020, [math.nan] * 16), (1030, [math.inf] + [1.0] * 15), (1040, [None] + [1.0] * 15),
           (1050, [1.0, 2.0]), (1051, [1.0, 4.0]), (None, [1.0] * 16), (1060, []), rows[10]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors.nearest(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    exact = vectors.astype(float)
    for q in range(0, 600, 10):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(600), distance))[:10]
        assert [(k, i) for k, i, _ in got.pop(q)] == list(enumerate(best, 1))
    assert got == {1050: [(1, 1051, 2.0)]}
