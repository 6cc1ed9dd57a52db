"""MinHash groups against all pairs, on made-up texts."""

import itertools
import random
import re

import numpy as np
import pytest

from horimetro.llm import minhash


def _sets(texts):
    out = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    return out


def _groups(sets, percent):
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    out = [None, "", " \n", "one", "One", "a a a a a a", "a a a a a a a", "x" * 3000]
    for _ in range(30):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(20, 400))]
        for _ in range(rng.choice([1, 1, 2, 9])):
            out.append(" ".join(words))
            for _ in range(rng.randint(0, 3)):  # chains of near copies, and copies of copies
                words[rng.randrange(len(words))] = "edited"
    template = [f"t{i}" for i in range(60)]
    out += [" ".join([*template, *(f"u{i}-{k}" for k in range(25))]) for i in range(30)]  # alike, yet below the threshold
    return out


def test_groups_match_all_pairs(spark, texts):
    # Other columns have names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, keys int")
    sets = _sets(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs.repartition(4), "doc_id").collect()}
    assert got == {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, _groups(sets, 85)))}
    assert minhash.near_duplicates(docs.where("false"), "doc_id").isEmpty()


def test_rows_of_one_id_stay(spark):
    docs = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (7, "other words"), (3, "other words")], "doc_id long, text string")
    got = sorted(tuple(r) for r in minhash.near_duplicates(docs, "doc_id").collect())
    assert got == [(3, 1, 3, True), (7, 1, 3, False), (7, 1, 3, False), (7, 1, 3, False)]


def test_copies_below_the_threshold_are_not_compared_in_pairs(spark, monkeypatch):
    rng = random.Random(5)
    texts = []
    for _ in range(150):  # made-up copies of one text; three places of each are edited, with few different words
        words = [f"t{i}" for i in range(150)]
        for place in rng.sample(range(150), 3):
            words[place] = f"e{rng.randrange(3)}"
        texts.append(" ".join(words))
    compared, confirmed = [], minhash._confirmed

    def counted(pairs, *args):
        compared.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(minhash, "_confirmed", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs, "doc_id").collect()}
    assert got == dict(enumerate(_groups(_sets(texts), 85)))
    assert sum(compared) < 2 * len(texts)


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(4)
    for own in (0, 1, 12, 90, 2000):
        shared, *more = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (300, own, own // 2))
        ends = np.cumsum([0, 300 + own, 0, 300 + own // 2])
        bits = minhash.parity_bits(np.concatenate([shared, more[0], shared, more[1]]), ends)
        odd = int(np.bitwise_count(bits[0] ^ bits[2]).sum())
        assert odd <= own + own // 2 and not bits[1].any()
        assert own != 90 or odd > 80


def test_keys_meet_as_often_as_the_similarity_says():
    rng = np.random.default_rng(2)
    same = 0
    for _ in range(200):
        shared = rng.integers(0, 1 << 63, 170, dtype=np.uint64)
        sides = [np.concatenate([shared, rng.integers(0, 1 << 63, 15, dtype=np.uint64)]) for _ in range(2)]
        keys, _ = minhash.minhash_sketch(np.concatenate(sides), np.array([0, 185, 370]))
        same += (keys[0] == keys[1]).mean()
    assert abs(same / 200 - 0.85**3) < 0.03
