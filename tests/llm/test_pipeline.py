"""The corpus pipeline on a small made-up table."""

import corpus_pipeline
from floodscope.llm import stages


def test_stages_keep_clean_documents(spark, scratch):
    words = [f"w{n}x" for n in range(400)]
    clean = [" ".join(words[(7 * i + k * (i + 1)) % 400] for k in range(40)) for i in range(1, 9)]
    item = " ".join(words[100:115])
    rows = list(enumerate([*clean, clean[0].upper(), clean[1], None, "123 ...", f"before {item} after", clean[2]]))
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.unionByName(docs.where("doc_id = 7")).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in packed) == [3, 4, 5, 6, 7, 8, 9, 13]
    assert len({r.sequence_id for r in packed}) == 1


def test_null_and_repeated_ids_lose_no_text(spark, scratch):
    texts = [" ".join(f"w{(7 * i + k * (i + 1)) % 400}x" for k in range(40)) for i in range(1, 8)]
    a, b, c, d, e, near, item = texts
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, a), (None, b), (None, b.upper()), (5, c), (5, d), (5, d), (9, c), (5, None), (None, "12 !"), (5, f"{item} end"),
            (None, f"{item} or"), (None, e), (3, near), (5, near + " "), (None, near + "\n")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id bigint, text string, lang string")
    for stage in (stages.keep_known_languages, stages.drop_exact_copies, stages.drop_near_copies, stages.drop_contaminated):
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang"]
    kept = [(r.doc_id, r.text.lower()) for r in docs.collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (9, c), (5, d), (None, e), (3, near)], key=str)


def test_documents_without_any_language_label_stay(spark, scratch):
    rows = [(1, "some words", None), (2, "more words", None), (3, None, None), (4, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in stages.keep_known_languages(spark, docs, scratch).collect()) == [1, 2]
    assert stages.keep_known_languages(spark, docs, scratch, wanted=["en"]).isEmpty()


def test_only_wanted_languages_stay_and_labels_are_filled_in(spark, scratch):
    """Made-up texts of two languages; some have no label, a wrong one, or further columns."""
    texts = {"en": "the house and the garden with the old tree", "de": "das haus und der garten mit dem alten baum"}
    rows = [(n, f"{texts[lang]} {n}", lang if n % 5 else None, "x") for n in range(60) for lang in [("en", "de")[n % 2]]]
    rows += [(60, texts["de"], "en", "x"), (61, None, "en", "x"), (62, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, found string")
    kept = stages.keep_known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns and "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
    want = [(n, text, lang or ("en", "de")[n % 2], found) for n, text, lang, found in rows[:61]]
    assert sorted(map(tuple, kept.collect())) == want
    german = stages.keep_known_languages(spark, docs, scratch, wanted=["de"]).collect()
    assert sorted(r.doc_id for r in german) == [*range(1, 60, 2), 60]
