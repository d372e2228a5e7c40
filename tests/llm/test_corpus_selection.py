"""Importance draws, benchmark passages and conversation repair against plain Python.

All texts and chat turns are made up for the tests.
"""

import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caremart.llm import decontaminate, importance_draw, jobs, turn_repair
from caremart.llm.plain_words import find_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(text):
    return WORD.findall((text or "").translate(SMALL))


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 5) for i, t in rows], "doc_id long, text string, hits string, score long")


def prose(seed, words, known=30):
    random.seed(seed)
    sep = [" ", " ", " ", "\n", ". ", ", ", "  \n"]
    return "".join(random.choice(["Of", "the", "é1", "ÉTÉ", "n" * 70, *[f"w{k}" for k in range(known)]]) + random.choice(sep)
                   for _ in range(words))


ODD_TEXTS = [None, "", " \n", "...", "One", "one", "ONE two-three", "\n".join(["same line here"] * 50), "x" * 300_000,
             "A\nb\n\nc d\n", "日本語 テスト", "a\x00b\x7fc"]


@pytest.mark.parametrize("width", [1, 3])
def test_draws_follow_importance_weights(spark, width):
    rows = [(i, prose(i, 5 + i % 60)) for i in range(300)] + list(enumerate(ODD_TEXTS, 1000))
    rows += [(7, rows[7][1]), (None, prose(1, 40)), (2000, prose(5, 30_000))]
    target = [prose(i, 40, 6) for i in range(900, 910)] + [None, ""]

    def features(text):
        words = plain(text)
        return [zlib.crc32(" ".join(words[i:i + k]).encode()) % 500
                for k in range(1, width + 1) for i in range(len(words) - k + 1)]

    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([r[1] for r in rows], target))
    ns, nt = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (ns + 500) / ((s[b] + 1) * (nt + 500)))) for b in range(500)]
    want, order = [], []
    for doc, text in rows:
        found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append((doc, len(plain(text)), len(found), weight, score))
        if len(plain(text)) >= 20:
            order.append((-score, doc is None, doc or 0))
    ranks = {}
    for rank, (_, missing, doc) in enumerate(sorted(order)[:len(order) // 10], 1):
        ranks.setdefault(None if missing else doc, []).append(rank)
    drawn = importance_draw.draw(documents(spark, rows), documents(spark, enumerate(target)), width=width, buckets=500)
    got = [tuple(r) for r in drawn.collect()]
    assert sorted(map(str, (r[:5] for r in got))) == sorted(map(str, want))
    assert {d: sorted(r[5] for r in got if r[0] == d and r[5]) for d in ranks} == ranks
    assert sum(r[5] is not None for r in got) == len(order) // 10


def test_nothing_is_drawn_from_an_empty_table(spark):
    none = documents(spark, [])
    assert importance_draw.draw(none, none).count() == 0
    assert importance_draw.draw(documents(spark, [(1, "a b")]), none).first()["rank"] is None


def windows(text, width):
    words = plain(text)
    return [words[i:i + width] for i in range(max(len(words) - width + 1, 1))] if words else []


@pytest.mark.parametrize("pass_chars", [10**6, 300])
def test_benchmark_passages_are_found(spark, pass_chars):
    items = [(i, prose(i, 12 + i, 200)) for i in range(20)] + [(100, "Rare-word"), (101, "two, words"), (102, None),
                                                               (103, ""), (None, "nameless item"), (3, "second text of three")]
    random.seed(3)
    texts = list(ODD_TEXTS) + ["rare word", "rareword", "words two words", "a nameless\nITEM", "", "second text of three"]
    for i in range(200):
        inner = plain(items[i % 20][1])
        a = random.randrange(len(inner))
        passage = random.choice([" ", "\n", " - "]).join(inner[a:a + random.randrange(4, 20)]).upper()
        texts.append(prose(i, i % 50, 200) + passage + random.choice(["", " ", "x", "."]) + prose(i + 1, i % 7, 200))
    texts.append(prose(77, 20_000, 200) + " " + items[5][1])
    rows = list(enumerate(texts)) + [(18, texts[18])]
    want = []
    for doc, text in rows:
        words, hit, found = plain(text), set(), set()
        for name, item in items:
            for window in windows(item, 10):
                at = [i for i, w in enumerate(words) if w == window[0] and words[i:i + len(window)] == window]
                hit.update(i + k for i in at for k in range(len(window)))
                found |= {str(name)} if at and name is not None else set()
        want.append((doc, len(words), sorted(hit), sorted(found)))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_items(documents(spark, rows), table, pass_chars=pass_chars).collect()
    assert sorted((r.doc_id, r.n_words, [i for h in r.hits for i in range(h.start, h.stop)], r["items"]) for r in got) == sorted(want)
    assert all(r.n_hit == sum(h.stop - h.start for h in r.hits) for r in got)
    assert sum(bool(w[2]) for w in want) > 50


def test_no_passages_without_items_or_documents(spark):
    no_items = spark.createDataFrame([], "item_id long, text string")
    row = decontaminate.find_items(documents(spark, [(1, "some words")]), no_items).first()
    assert (row.n_words, row.n_hit, row.hits, row["items"]) == (2, 0, [], [])
    assert decontaminate.find_items(documents(spark, []), no_items).count() == 0


def test_words_never_reach_over_texts():
    import pyarrow as pa
    words = find_words(pa.array(["a b", None, "", "c", "d e f"]))
    assert words.before.tolist() == [0, 2, 2, 2, 3, 6]
    assert words.runs(2).tolist() == [0, 3, 4] and words.runs(9).tolist() == []


def cheapest(turns):
    """The least (cost, edits) by trying every sequence of edits in that order."""
    todo, done = [(0, "", 0, "")], set()
    while todo:
        cost, edits, i, last = heapq.heappop(todo)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) // 2 and last in ("", "a"):
            return cost, edits
        after = "a" if last == "u" else "u"
        heapq.heappush(todo, (cost + 2, edits + "I", i, after))
        if i < len(turns) // 2:
            role, fault = turns[2 * i:2 * i + 2]
            heapq.heappush(todo, (cost + 3, edits + "D", i + 1, last))
            if fault != "!":
                more = fault == "~"
                heapq.heappush(todo, (cost + 2 + more, edits + "R", i + 1, after))
                if role == after or role == "s" and last == "":
                    heapq.heappush(todo, (cost + more, edits + "K", i + 1, role))


def test_repairs_are_cheapest_and_first_in_letter_order():
    random.seed(1)
    for n in [0, 1, 2, 3, 4, 5, 6, 7] * 150 + [15, 16, 17, 40, 100]:
        turns = "".join(random.choice("suaua ") + random.choice("   !~") for _ in range(n))
        assert turn_repair.cheapest_edits(turns) == cheapest(turns), turns


def test_long_conversations_are_repaired_in_linear_time():
    assert turn_repair.cheapest_edits("u " * 5_000) == (5_000, "KR" * 2_500)


def test_faults_are_counted_and_repaired(spark):
    chats = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi"), (1, 4, "assistant", "Yes.\n"), (1, 4, "assistant", "Yes.\n"),
             (1, 5, "user", " \t"), (1, 6, "user", "Bye."), (2, None, None, None), (3, None, "user", "A?"), (3, 2, "tool", "B!"),
             (None, 1, "user", "C."), (None, 2, "assistant", "D.")]
    rows = spark.createDataFrame([(*c, "x") for c in chats], "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(rows).collect()}
    one = got[1]
    assert tuple(one)[1:8] == (2, 1, 1, 1, 2, 9, "KKKDDKI")
    assert [t.role for t in got[3].repaired] == ["user", "assistant"] and got[3].audit == "KR" and got[3].gaps == 0
    assert tuple(got[2])[1:8] == (0, 1, 0, 0, 0, 3, "D") and got[2].repaired == []
    assert got[None].audit == "KK" and got[None].cost == 0
    assert turn_repair.repair_conversations(rows.where("false")).count() == 0


def test_queries_give_digests(spark, small_dir):
    rows = jobs.benchmark_passages(spark, small_dir).collect()
    clean = hashlib.sha256(b"").hexdigest()
    assert any(r.contaminated for r in rows)
    assert all((r.items_sha256 == clean) == (r.n_items == 0) and r.contaminated == (r.n_hit > 0) for r in rows)
    drawn = jobs.documents_like_benchmark(spark, small_dir)
    long_enough = sum(len(plain(r.text)) >= 20 for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect())
    ranks = sorted(r[0] for r in drawn.where(F.col("rank").isNotNull()).select("rank").collect())
    assert ranks == list(range(1, long_enough // 10 + 1))
