"""Every stage of the corpus pipeline on made-up documents with a result worked out by hand."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    story = " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60))
    other = " ".join("".join(rng.choice("mnopqrst") for _ in range(5)) for _ in range(60))
    texts = {
        1: (story, "aa"), 2: (story, "aa"), 3: (story + " x", None), 4: (other, "bb"), 5: (f"Q {other[:120]} Z", "bb"),
        6: (None, "aa"), 7: ("12 34", "bb"), 8: ("", None), 9: (other[:120], "bb"),
    }
    rows = [(i, t, lang, None, None if t is None else len(t)) for i, (t, lang) in texts.items()]
    return spark.createDataFrame(rows, SCHEMA), texts


def _texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_documents_without_a_language_go(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs[0], "")
    assert set(_texts(kept)) == {1, 2, 3, 4, 5, 9} and kept.columns == docs[0].columns
    assert {r.doc_id: r.lang for r in kept.collect()}[3] == "aa"


def test_each_language_is_predicted_once(spark, docs, capsys):
    pipeline.keep_known_languages(spark, docs[0], "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_one_of_similar_documents_stays(spark, docs):
    kept = pipeline.keep_one_of_similar(spark, docs[0], "")
    # 5 and 9 share 16 of 18 n-grams.
    assert set(_texts(kept)) == {1, 4, 5, 6, 7, 8} and kept.columns == docs[0].columns


def test_repeated_passages_are_cut(spark, docs):
    table, texts = docs
    kept = pipeline.cut_repeated_passages(spark, table.where("doc_id not in (2, 3)"), "")
    found = _texts(kept)
    # Document 9 says only what document 4 does; document 5 keeps what it adds.
    assert found == {i: texts[i][0] for i in (1, 4, 6, 7, 8)} | {5: "Q  Z"}
    assert {r.doc_id: r.n_chars for r in kept.collect()}[5] == 4


def test_batches_hold_all_documents(spark, docs):
    batches = pipeline.batch_by_length(spark, docs[0], "").toPandas()
    assert batches.groupby("doc_id")["n_tokens"].sum().to_dict() == {i: len(t or "") for i, (t, _) in docs[1].items()}


def test_stages_take_empty_tables(spark, docs):
    for _, step in pipeline.STAGES:
        assert step(spark, docs[0].where("false"), "").isEmpty()
