"""Token alignment against a comparison of all token pairs, on made-up texts."""

import collections
import itertools
import os

import pytest
from pyspark.sql import functions as F

from horimetro.llm import alignment

TEXTS = [
    None, "", " ", "\n\n  x", "The garden isn't far.", "The garden isn't far.", "naïve café – 漢字 😀", "a ▁ sign that the pieces lose",
    "<s> and <|endoftext|> are words here", "tokenization of internationalization " * 40, "\x00\t<0x41>", "1234567 89,5",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


@pytest.fixture(scope="module")
def expected(files):
    import sentencepiece
    from tokenizers import Tokenizer

    side_a, side_b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    side_a.encode_special_tokens = True
    letters = {_letter(b): b for b in range(256)}

    def spans(parts):
        ends = list(itertools.accumulate(map(len, parts)))
        return [(e - len(p), e) for p, e in zip(parts, ends)]

    rows, holders = [], collections.Counter()
    for text in TEXTS:
        encoded = side_a.encode(" " + (text or ""), add_special_tokens=False)
        a, b = encoded.ids, side_b.encode(text or "")
        names = [side_b.id_to_piece(i) for i in b]
        pieces = [bytes([int(n[3:5], 16)]) if side_b.is_byte(i) else n.replace("▁", " ").encode() for n, i in zip(names, b)]
        if not text or b"".join(pieces) != (" " + text).encode():
            rows.append((0, 0, 0, [], ""))
            continue
        in_a, in_b = spans([bytes(letters[c] for c in t) for t in encoded.tokens]), spans(pieces)
        links = [(a[i], b[j]) for i, x in enumerate(in_a) for j, y in enumerate(in_b) if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({e for _, e in in_a} & {e for _, e in in_b})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            sides = [[str(i) for i, (s, e) in zip(ids, at) if low <= s and e <= high] for ids, at in ((a, in_a), (b, in_b))]
            groups.append("|".join(map(",".join, sides)))
        holders.update(set(links))
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    most = collections.defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    return [
        (i, *r[:3], len(r[3]), r[4], sum(holders[x] == most[x[0]] for x in r[3]), sum(holders[x] for x in r[3]))
        for i, r in enumerate(rows)
    ]


def _letter(byte: int) -> str:
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(byte) if byte in shown else chr(256 + [b for b in range(256) if b not in shown].index(byte))


@pytest.mark.parametrize("broadcast", [1 << 20, 30])
def test_alignment_matches_all_pairs(spark, files, expected, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    # Other columns have names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string").repartition(3)
    got = alignment.with_link_counts(alignment.align_tokens(docs, "doc_id", *files))
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert alignment.with_link_counts(alignment.align_tokens(docs.where("false"), "doc_id", *files)).isEmpty()


def test_rows_of_one_id_are_counted_apart(spark, files):
    docs = spark.createDataFrame([(1, "garden"), (1, "garden"), (1, None)], "doc_id long, text string")
    got = alignment.with_link_counts(alignment.align_tokens(docs, "doc_id", *files))
    assert got.where(F.col("n_a") > 0).select("n_links", "count_sum").distinct().count() == 1 and got.count() == 3
