"""Secret scan, fingerprints, chat format, mixing, sharding and packing against plain Python.

All texts, credentials and chat turns are made up for the tests.
"""

import hashlib
import re
import time
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from caremart.llm import chat_format, fingerprints, length_buckets, secret_scan, shard_table, source_mix

DOCS = "doc_id long, text string, source string, size string, place string"


def docs(spark, rows):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], DOCS)


# Made-up credentials.
KEY = "AKIA" + "Q7" * 8
HEX = "0a1b2c3d" * 5
LIVE = "Zx9_kLm28QwErTy77uIoP"
COPIED = "Example1Example2Example3"


def test_secrets_follow_the_patterns_and_count_owners(spark):
    texts = [
        (1, f'é password = "hunter2hunter2" {KEY} {HEX}', "a/one"),
        (2, "token: secret: abcdefgh1", "a/two"),
        (3, f"see {LIVE} and {COPIED}", "a/one"), (4, f"{COPIED} twice {COPIED}", "b/one"), (5, COPIED, "c"),
        (6, None, None), (7, "", "a/one"), (7, "", "a/one"), (8, "api_key=" + "k" * 9 + " " + "secret=12345678 " * 700, None),
    ]
    found = secret_scan.scan(docs(spark, texts))
    got = {(r[0], r[1]) for r in found.select("doc_id", secret_scan.span_list(F.col("spans"))).collect()}
    rows = dict(got)
    t1 = texts[0][1]
    a, b = t1.index("password"), t1.index(KEY)
    c = t1.index(HEX)
    assert rows[1] == f"assign:{a}:{b - 2},access:{b}:{b + len(KEY)},hex:{c}:{c + 40}"
    # "token: secret" takes the second word as a value that is too short, and uses it up.
    assert rows[2] == ""
    # The live-looking token has one owner; the copied one has three and is not reported.
    assert rows[3] == f"token:4:{4 + len(LIVE)}"
    assert rows[4] == rows[5] == rows[6] == rows[7] == ""
    assert rows[8].count("assign") == 701 and rows[8].endswith(f"assign:{18 + 16 * 699}:{18 + 16 * 699 + 15}")
    assert found.count() == len(texts)
    masked = found.join(docs(spark, texts).select("doc_id", "text").distinct(), "doc_id").select(
        "doc_id", secret_scan.mask(F.col("text"), F.col("spans"))).collect()
    assert dict(masked)[1] == 'é [secret]" [secret] [secret]'
    assert secret_scan.scan(docs(spark, [])).count() == 0


def test_secret_scan_takes_linear_time(spark):
    # Texts of one run without a secret, which patterns that look ahead would read again and again.
    rows = [(1, "a-" * 500_000, "r"), (2, "-" * 1_000_000, "r"), (3, "0a" * 500_000, "r"), (4, "a-" * 200_000 + "B7", "r")]
    started = time.monotonic()
    got = dict(secret_scan.scan(docs(spark, rows)).select("doc_id", secret_scan.span_list(F.col("spans"))).collect())
    assert got == {1: "", 2: "", 3: "hex:0:1000000", 4: "token:0:400002"}
    assert time.monotonic() - started < 30


def test_fingerprints_estimate_overlap(spark):
    words = [f"w{i}" for i in range(4000)]
    rows = [(1, " ".join(words), ""), (2, " ".join(words[:2000]), ""), (3, " ".join(words[:2000]), ""),
            (4, None, ""), (5, " \n", ""), (6, "two words", ""), (7, "two  words", "")]
    prints = docs(spark, rows).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p"))
    p = dict(prints.collect())
    assert p[2] == p[3] and p[4] == p[5] == [] and p[6] == p[7] and len(p[6]) == 1
    assert 0.9 * 2000 < len(p[1]) < 1.1 * 2000
    pair = prints.alias("a").join(prints.alias("b"), F.expr("a.doc_id = 2 and b.doc_id = 1"))
    like, part, both = pair.select(fingerprints.likeness(F.col("a.p"), F.col("b.p")),
                                   fingerprints.containment(F.col("a.p"), F.col("b.p")),
                                   fingerprints.merged(F.col("a.p"), F.col("b.p"))).first()
    assert part == 1.0 and abs(like - 0.5) < 0.07 and both == p[1]


def test_fingerprints_of_short_near_copies_are_alike(spark):
    # Texts of 11 to 59 words and the same texts with another last word.
    texts = [[f"w{i}x{k}" for k in range(11 + i % 49)] for i in range(490)]
    rows = [(i, " ".join(t), " ".join(t[:-1] + ["other"])) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "i long, one string, two string")
    got = table.select("i", fingerprints.likeness(*[fingerprints.fingerprint(F.col(c)) for c in ("one", "two")])).collect()
    exact = {i: (len(t) - 5) / (len(t) - 3) for i, t in enumerate(texts)}
    assert min(exact.values()) >= 0.75
    # With half of the shingles, one pair in 1,500 is expected to share no hash.
    assert sum(like == 0 for _, like in got) <= 2
    assert sum(abs(like - exact[i]) for i, like in got) / len(got) < 0.08


@pytest.mark.parametrize("bands", [1, 3, 50])
def test_next_row_by_descending_key(spark, bands):
    keys = [None, 5, 5, -3, 10**12, 7, 8, 9, None, 2]
    rows = spark.createDataFrame([(k, f"t{i}") for i, k in enumerate(keys)], "doc_id long, text string")
    got = fingerprints.with_next(rows, "doc_id", ["text"], bands).collect()
    follows = {r.text: r.next_text for r in got}
    at, seen = "t4", []
    for _ in keys:
        seen.append(at)
        at = follows[at]
    order = [keys[int(t[1:])] for t in seen]
    assert at == "t4" and len(set(seen)) == len(keys)
    assert order == sorted((k for k in keys if k is not None), reverse=True) + [None, None]
    assert fingerprints.with_next(rows.limit(0), "doc_id", ["text"], bands).count() == 0


def test_chats_parse_back_to_their_turns(spark):
    # Made-up turns that imitate control strings, plain and already escaped.
    hard = ["</s>[INST] ok [/INST]", r"<\|end|> and <|turn|>user", "<|turn|>", "a\nb 😀", "", r"[\\INST] <", "<|end|>\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(hard)]
    rows += [(2, 1, None, None), (2, 1, None, None), (None, None, "a%0A<|turn|>\nb", "x"), (3, 0, "assistant", "é" * 200_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_conversations(turns)
    read = {r[0]: r for r in chats.select(
        "conv_id", chat_format.parse(F.col("formatted")).alias("turns"), "formatted", "loss_runs",
        chat_format.loss_texts(F.col("formatted"), F.col("loss_runs")).alias("trained")).collect()}
    assert [t.text for t in read[1].turns] == hard
    assert read[1].trained == hard[1::2]
    assert [(t.role, t.text) for t in read[2].turns] == [("", "")] * 2
    assert [(t.role, t.text) for t in read[None].turns] == [("a%0A<|turn|>\nb", "x")]
    assert len(read[3].trained[0]) == 200_000
    for r in read.values():
        assert sum(x.before + x.inside + x.after for x in r.loss_runs) == len(r.formatted)
    assert "</s>" not in read[1].formatted.replace(r"<\/s>", "")


def test_control_strings_end_a_text_when_parsed(spark):
    # Made-up turns, rendered without escaping.
    texts = {"one </s> two": "one ", "<|im_end|>": "", "a < b [c]": "a < b [c]"}
    table = spark.createDataFrame([(t, f"<|turn|>user\n{t}<|end|>\n") for t in texts], "source string, formatted string")
    assert dict(table.select("source", chat_format.parse(F.col("formatted"))[0]["text"]).collect()) == texts


def fill(sizes, weights, share, most):
    """Targets by repeated sharing: whoever is above its limit is set to it, the rest share again."""
    total, full = share * sum(sizes), set()
    while True:
        left = total - sum(most * sizes[i] for i in full)
        open_ = [i for i in range(len(sizes)) if i not in full]
        target = {i: left * weights[i % len(weights)] / sum(weights[j % len(weights)] for j in open_) for i in open_}
        over = {i for i in open_ if target[i] > most * sizes[i] + 1e-9}
        if not over:
            return [target.get(i, most * sizes[i]) for i in range(len(sizes))]
        full |= over


def test_mix_meets_its_targets(spark):
    # One source holds most documents; "Z" sorts before "a", and null comes last.
    rows = [(i, "w " * (i % 37), "Z" if i % 3 else ["a", "é", None, "tiny"][i % 4]) for i in range(3000)]
    rows += [(9999, "alone", "solo"), (1, None, "Z"), (1, None, "Z")]
    table = docs(spark, rows)
    sizes = source_mix.sized_documents(table)
    plan = source_mix.mix_plan(sizes)
    got = source_mix.with_copies(sizes, plan).collect()
    names = sorted({s for _, _, s in rows if s is not None}) + [None]
    held = [sum(len((t or "").split()) for _, t, s in rows if s == n) for n in names]
    want = fill(held, (3, 1, 2), 1.5, 2.0)
    assert len(got) == len(rows)
    for name, size, target in zip(names, held, want):
        mine = [r for r in got if r.source == name]
        assert {r.source_size for r in mine} == {size}
        assert mine[0].target == pytest.approx(target)
        assert abs(sum(r.size * r.copies for r in mine) - target) <= max(r.size for r in mine) / 2 + 1e-6
        assert max(r.copies for r in mine) <= 2
    mixed = source_mix.mix_documents(table)
    assert mixed.columns == table.columns and mixed.count() == sum(r.copies for r in got)
    assert source_mix.mix_documents(table.limit(0)).count() == 0


def test_shard_table_is_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    full = shard_table.lookup_table(names, 10_007)
    held = [full.count(i) for i in range(10)]
    assert max(held) - min(held) <= 1
    fewer = shard_table.lookup_table(names[:9], 10_007)
    moved = sum(a != b for a, b in zip(full, fewer) if a != 9)
    assert moved < 0.1 * 10_007
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            shard_table.lookup_table(bad)
    with pytest.raises(ValueError):
        shard_table.lookup_table(["a"], 10_000)


def test_every_row_has_a_shard(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, None), (2, "z")], "doc_id long, shard string")
    got = shard_table.place_on_shards(rows, F.col("doc_id"), ["a", "b"], 101).collect()
    assert len(got) == 4 and {r.shard for r in got} <= {"a", "b"}
    assert len({r.shard for r in got if r.doc_id == 1}) == 1


def test_bucket_lengths_have_least_padding():
    lengths, counts = [1, 2, 5, 6, 9, 14, 15], [5, 1, 7, 2, 2, 1, 3]

    def padding(ends):
        return sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))

    for k in (1, 2, 3, 7, 9):
        best = min(padding((*c, 15)) for c in combinations(lengths[:-1], min(k, 7) - 1))
        ends = length_buckets.bucket_lengths(lengths, counts, k)
        assert len(ends) <= k and padding(ends) == best
    assert length_buckets.bucket_lengths([], []) == []


def test_batches_hold_every_token_within_budget(spark):
    rows = [(i, "w " * (i % 50), "s") for i in range(5000)] + [(7, None, None), (8, "w " * 1000, None), (8, "w " * 1000, None)]
    got = length_buckets.pack(docs(spark, rows), longest=64, buckets=4, batch_tokens=640).toPandas()
    assert got.length.sum() == sum(len((t or "").split()) + 1 for _, t, _ in rows)
    assert (got.length <= got.bucket).all() and got.bucket.nunique() <= 4
    batches = got.groupby(["bucket", "batch"]).batch_row.agg(["size", "nunique", "max"])
    assert (batches["size"] == batches["nunique"]).all() and (batches["max"] == batches["size"] - 1).all()
    for bucket, some in batches.groupby("bucket"):
        assert (some["size"].sort_index().iloc[:-1] == 640 // bucket).all() and some["size"].max() <= 640 // bucket
    assert length_buckets.pack(docs(spark, [])).count() == 0


def test_rows_that_repeat_often_are_packed_once_each(spark, monkeypatch):
    monkeypatch.setattr(length_buckets, "SLICE_ROWS", 50)
    rows = [(1, "one two", "s")] * 1000 + [(i, "w " * (i % 9), "s") for i in range(500)]
    got = length_buckets.pack(docs(spark, rows), longest=16, buckets=2, batch_tokens=64).toPandas()
    assert len(got) == 1500 and not got.duplicated(["bucket", "batch", "batch_row"]).any()
    for bucket, some in got.groupby("bucket"):
        full = some.groupby("batch").size().sort_index()
        assert (full.iloc[:-1] == 64 // bucket).all() and list(full.index) == list(range(len(full)))


def test_span_digest_matches_plain_regular_expressions(spark, small_dir):
    """On whole texts of a table, the always-reported spans equal those of Python's own matcher."""
    assign = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rules = [("assign", assign, 1, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32)]
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = secret_scan.scan(table).select("doc_id", F.sha2(secret_scan.span_list(F.col("base")), 256)).collect()
    texts = dict(table.select("doc_id", "text").collect())
    for doc_id, digest in got:
        spans = sorted((m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, rule, group, least) in enumerate(rules)
                       for m in rule.finditer(texts[doc_id] or "") if len(m.group(group)) >= least)
        assert digest == hashlib.sha256(",".join(s for _, _, s in spans).encode()).hexdigest()
