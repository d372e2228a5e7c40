"""The stages of the corpus pipeline on a small made-up table."""

import corpus_pipeline

TEXT = "The quick words of this made up text number {} follow one another without any deeper sense at all {}"


def test_stages_keep_clean_documents(spark):
    clean = [(i, TEXT.format(i, f"{i} " * 9 + f"x{i} y{i} z{i} q{i} r{i} s{i} t{i}"), "en", f"src{i % 3}") for i in range(30)]
    # A copy, a repeated row, a made-up credential, and texts in no language.
    extra = [(100, clean[3][1].upper(), None, "src1"), clean[4], (101, "password = 'hunter2hunter2' is not safe", "en", None),
             (102, None, "en", "src1"), (103, "123 !", None, "src0"), (None, "A row without an id of its own", "en", "src2")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, doc string"
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "d") for r in clean + extra], schema)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.schema == spark.createDataFrame([], schema).schema
    ids = lambda name: sorted((r.doc_id for r in kept[name]), key=str)
    assert 102 not in ids("language") and 103 not in ids("language") and len(ids("language")) == 34
    left = ids("near_duplicates")
    assert len(left) == 32 and len({3, 100} & set(left)) == 1 and left.count(4) == 1 and None in left
    assert ids("secrets") == left
    masked = next(r for r in kept["secrets"] if r.doc_id == 101)
    assert masked.text == "[secret]' is not safe" and masked.n_chars == len(masked.text)
    words = sum(len(r.text.split()) + 1 for r in kept["source_mix"])
    assert sum(r.length for r in kept["packing"]) == words


def test_documents_without_any_label_are_kept(spark):
    texts = ["Plain words", None, "", "12 + 3!", "\u00e9", "\u4e2d\u6587", "x"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 5, 6]
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").count() == 0
