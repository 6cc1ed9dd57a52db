"""Near words and usual forms against a comparison of all pairs, on made-up words."""

import random

import pytest

from horimetro.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def words():
    rng = random.Random(4)
    found = {"".join(rng.choice("abé×") for _ in range(rng.randint(6, 10))) for _ in range(700)}
    found |= {"x" * 300, "x" * 301, "aaaaaa", "aaaaaaa"}
    return {w: rng.choice([5, 6, 25, 30, 200, 1000]) for w in sorted(found)}


@pytest.mark.parametrize("size", [20_000, 50])
def test_forms_match_all_pairs(spark, words, monkeypatch, size):
    monkeypatch.setattr(spelling, "INDEX_WORDS", size)
    expected = {}
    for w, n in words.items():
        found = [v for v in words if near(w, v)]
        best = min(found, key=lambda v: (-words[v], v), default=None)
        expected[w] = (best if best and words[best] >= 5 * n else None, n, len(found))
    vocabulary = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r.word: r for r in spelling.spelling_forms(vocabulary).collect()}
    assert {w: (r.form, r.n, r.n_near) for w, r in got.items()} == expected
    for w, r in got.items():
        end = w
        while expected[end][0]:
            end = expected[end][0]
        assert (r.root, r.form_n) == (end, words.get(r.form))


def test_words_and_counts(spark):
    rows = [(1, "Garden-gardEn ÀÉÎÕÜß short", "kept"), (2, None, None), (3, "", ""), (4, "garden " * 3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = spelling.words_of(docs)
    assert sorted(r.word for r in found.where("doc_id = 1").collect()) == ["garden", "garden", "ÀÉÎÕÜß"]
    assert [tuple(r) for r in spelling.word_counts(found).collect()] == [("garden", 5)]
    assert spelling.spelling_forms(spelling.word_counts(found.where("false"))).isEmpty()
