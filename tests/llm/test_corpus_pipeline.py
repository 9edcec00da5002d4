"""Stages of the corpus pipeline on odd documents, all made up for the tests."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, text, lang in rows], DOCS)


def test_short_documents_have_a_known_language(spark):
    prose = "the river walks under seven quick brown towers while nobody looks at the lamp "
    rows = [(i, prose * 9, "en") for i in range(9)] + [(20, "Avec.", "fr"), (21, "A.", "en"), (22, "Zyx.", None), (23, "12 !?", "en"), (24, None, "en")]
    kept = corpus_pipeline.known_language(spark, _docs(spark, rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(9), 20, 21, 22]


def test_only_wanted_languages_stay(spark):
    english = "the river walks under seven quick brown towers while nobody looks at the lamp "
    german = "der fluss geht unter sieben schnellen braunen türmen und niemand sieht die lampe "
    rows = [(i, text * 5, lang) for i, (text, lang) in enumerate([(english, "en"), (german, "de")] * 6)]
    rows += [(20, german * 3, None), (21, english * 3, None), (22, "Ja.", "de"), (23, "", "de"), (24, german * 4, "en")]
    kept = corpus_pipeline.known_language(spark, _docs(spark, rows), "", wanted=["de"]).collect()
    assert sorted(r.doc_id for r in kept) == [1, 3, 5, 7, 9, 11, 20, 22, 24] and {r.lang for r in kept} == {"de"}


def test_all_documents_stay_without_labelled_languages(spark):
    rows = [(1, "a river", None), (2, "12", None), (3, None, None)]
    assert corpus_pipeline.known_language(spark, _docs(spark, rows), "").count() == 3


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d, e, f = (" ".join(f"{word}{k}" for k in range(30)) for word in "abcdef")
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (1, d), (None, e), (3, e), (2, e), (2, e), (4, f)]
    kept = corpus_pipeline.one_of_each(spark, _docs(spark, [(i, text, "en") for i, text in rows]), "")
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(a, None), (b, None), (c, 1), (d, 1), (e, 2), (f, 4)]


def test_ids_of_every_text_are_verified(spark):
    rows = [(i, f"the river {i} " * (i % 4), "en") for i in range(40)] + [(50, None, "en")]
    found = corpus_pipeline.token_ids(spark, _docs(spark, rows), "").collect()
    assert len(found) == 41 and all(r.agrees is True and r.round_trip for r in found)
