"""The text operators against brute force, exact round trips and held-out accuracy. All rows are made up."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from horimetro.llm import archives, batching, language, pages, repeats, sharding, similar, tokens

WORDS = ["ba", "Ze", "tori", "mun", "éla", "ko", "漢字", "xi", "po,", "ru", "da", "ni"]


def texts(seed: int, n: int = 60) -> list[str | None]:
    """Made-up texts with exact copies, near copies, shared passages, a long text and odd ones."""
    rng = random.Random(seed)
    passage = " ".join(rng.choice(WORDS) for _ in range(40))
    out: list[str | None] = [None, "", " \n\t", "a", "a b c d", "a b c d", "😀" * 30, "aaaa" * 200, "aaaa" * 150]
    for _ in range(n):
        words = [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(rng.randint(1, 90))]
        out.append(" ".join(words))
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = "edited"
            out.append(" ".join(words))
        if rng.random() < 0.3:
            out.append(f"{words[0]} {passage} {words[-1]}")
    out += [out[12]] * 5 + [" ".join(rng.choice(WORDS) for _ in range(20_000))]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "note") for i, t in enumerate(texts(1))]
    # Further columns have names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_repeated_strings_match_brute_force(docs, empty):
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs, "doc_id").collect()}
    first: dict[bytes, int] = {}
    for i, t in enumerate(texts(1)):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if first.setdefault(raw[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        spans = sum(b and not a for a, b in zip(b"\0" + gone, gone))
        assert got[i] == (sum(gone), spans, bytes(c for c, g in zip(raw, gone) if not g))
    assert repeats.without_repeats(empty, "doc_id").isEmpty()


def test_frequent_anchors_are_dealt_by_string(docs):
    usual = repeats.without_repeats(docs, "doc_id").select("doc_id", "kept").collect()
    code = repeats.FREQUENT
    try:
        repeats.FREQUENT = 2
        dealt = repeats.without_repeats(docs, "doc_id").select("doc_id", "kept").collect()
    finally:
        repeats.FREQUENT = code
    assert sorted(usual) == sorted(dealt)


def test_suffixes_sort_like_bytes():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    at, size = rng.integers(0, 2900, 400), rng.integers(1, 60, 400)
    group = np.sort(rng.integers(0, 5, 400))
    order = repeats.sort_suffixes(data, repeats.prefix_hashes(data), at, size, group)
    whole = data.tobytes()
    key = [(group[i], whole[at[i] : at[i] + size[i]]) for i in range(400)]
    assert [key[i] for i in order] == sorted(key)


def test_similar_groups_match_brute_force(docs, empty):
    sets = []
    for t in texts(1):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(docs, "doc_id").collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert similar.similar_groups(empty, "doc_id").isEmpty()


def test_short_texts_with_nothing_in_common_stay_apart(spark):
    # The n-grams of the first two agree in 48 bits of their hashes.
    rows = [(1, "04229932"), (2, "06690855"), (3, "a b C d e"), (4, "A b c d e"), (5, "a b c d"), (6, "z z z z z z"), (7, "z z z z z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in similar.similar_groups(docs, "doc_id").collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 6}


def test_tokens_match_the_tokenizers_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    more = spark.createDataFrame([("It's <|endoftext|>a TEST!! 123",), ("ΑΣ İé́ don't",), ("tionthanther" * 30,)], "text string")
    rows = docs.select("text").union(more).select("text", tokens.encode("text", vocabulary).alias("ids"), tokens.round_trip("text", vocabulary).alias("both"))
    for r in rows.withColumn("back", tokens.decode("ids", vocabulary)).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.back) == tuple(r.both) == (ids, library.decode(ids, skip_special_tokens=False))


def test_shards_are_even_and_gapless(docs, empty):
    placed = sharding.shard_by_bytes(docs.drop("size"), 4, "doc_id").toPandas()
    assert len(placed) == len(texts(1))
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * placed["size"].max()
    assert sharding.shard_by_bytes(empty, 4, "doc_id").isEmpty()


def test_languages_of_held_out_rows(spark):
    rng = random.Random(5)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ei", "en"], "cc": ["ção", "lh", "os", "em"]}
    rows = [(i, "".join(rng.choice(sounds[k]) for _ in range(40)), k) for i, k in enumerate(list(sounds) * 60)]
    rows += [(900, None, "aa"), (901, "123 !", "bb"), (902, "kato", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id % 4 <> 1"), "doc_id")
    got = {r.doc_id: r.lang_pred for r in language.identify(table, model).collect()}
    assert got[900] == got[901] == "und"
    assert np.mean([got[i] == k for i, _, k in rows[:180] if i % 4 == 1]) > 0.95
    none = language.train(table.where("false"), "doc_id")
    assert language.identify(table, none).where("lang_pred <> 'und'").isEmpty()


def test_boundaries_waste_least():
    rng = np.random.default_rng(0)
    for _ in range(20):
        sizes, counts = np.sort(rng.choice(30, 7, replace=False) + 1), rng.integers(1, 9, 7)
        waste = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(sizes, counts))
        best = min(waste((*e, sizes[-1])) for e in itertools.combinations(sizes[:-1], 2))
        assert waste(batching.best_boundaries(sizes, counts, 3)) == best


def test_batches_hold_every_token_within_budget(docs, empty):
    got = batching.batch_by_length(docs, "doc_id", max_length=500, buckets=3, token_budget=2000).toPandas()
    assert got.groupby("doc_id")["n_tokens"].sum().to_dict() == {i: len((t or "").encode()) for i, t in enumerate(texts(1))}
    filled = got.dropna().groupby(["padded_length", "batch"]).agg(rows=("row", "count"), last=("row", "max")).reset_index()
    assert (filled.padded_length * filled.rows <= 2000).all() and (filled["last"] + 1 == filled.rows).all()
    assert batching.batch_by_length(empty, "doc_id").isEmpty()


def test_main_text_follows_the_host(spark):
    page = "<html><body><div class='menu'>{m}</div><div class='story s{i}'><h1>T &amp; x</h1><p>{a}<br>b</p><form>f</form></div>"
    rows = [(i, "http://h.example/x", page.format(i=i, m="m", a="long words " * 9)) for i in range(5)]
    # Here a box that no word gives away is longer than the story.
    rows.append((9, "http://h.example/y", "<body><div>box " + "w " * 99 + "</div>" + page.format(i=9, m="m", a="a")[12:]))
    rows += [(10, None, None), (11, "", "<p>only <b>te</b>xt"), (12, "x", "<div <<a '")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.extract_main_text(table).collect()}
    assert got[0] == "T & x " + "long words " * 9 + "b"
    assert (got[10], got[11]) == ("", "only text") and len(got) == len(rows)


def _own_text(html):
    """Main text of a page that is alone on its host."""
    page = pages.parse(html)
    return pages.main_text(page, [page.containers[pages.best_container(page)].path])


def test_open_table_cells_end_with_their_table():
    calendar = "<nav><table>" + "<tr>" + "<td>1<th>2" * 60 + "</table></nav>"
    assert _own_text(f"<body>{calendar}<article><p>The story.</article>") == "The story."
    deep = "<aside>" + "<div>" * 80 + "x</aside>"
    assert _own_text(f"<body>{deep}<article><p>The story.</article>") == "The story."
    # A start tag ends what HTML lets it end, and nothing outside an inner table.
    assert _own_text("<article><p class='share'>Share<p>The story.</article>") == "The story."
    assert _own_text("<table><tr><td class='menu'><table><tr><td>a</table>b<td>The story.</table>") == "The story."


def test_text_goes_on_after_a_boxed_span():
    byline = "<p>By Ann <span class='comments-link'><span>3</span> comments</span> today <i class='fa fa-share'></i>at noon</p>"
    assert _own_text(f"<article>{byline}<p>The story.</article>") == "By Ann today at noon The story."
    assert _own_text("<article><p>See <a class='related' href='/x'>this</a> too.<p>The story.</article>") == "See too. The story."


def test_layout_words_do_not_skip_the_article():
    story = "<p>" + "The story. " * 9 + "</p>"
    around = "<body class='has-sidebar'>{}<div class='sidebar'>Read more</div></body>"
    for html in (
        f"<div class='content no-sidebar'>{story}</div>",
        f"<div class='content no-sidebar'><article>{story}</article></div>",
        f"<article class='post comments-open'>{story}</article>",
        f"<form id='page'><div class='main-menu'>Home</div>{story}</form>",
        f"<article>{story}<div class='comments'>{'<p>I agree.' * 15}</div></article>",
        f"<main><div class='no-sidebar'>{story}</div><div id='comments'><article class='comment'>{'I agree. ' * 9}</article></div></main>",
        f"<div class='no-sidebar'><article>{story}</article></div><div id='comments'><article>{'I agree. ' * 15}</article></div>",
    ):
        assert _own_text(around.format(html)) == ("The story. " * 9).strip(), html


def test_title_lead_and_all_sections_are_kept():
    long = "The story. " * 30
    want = f"Title Lead {long}{long}End."
    parts = f"<h1>Title</h1><p>Lead</p><div class='body'>{long}</div><div class='more'>{long}</div><p>End.</p>"
    assert _own_text(f"<body><div>Other</div><article>{parts}</article></body>") == want
    assert _own_text(f"<body><div class='page'>{parts}</div></body>") == want
    assert _own_text(f"<body><article class='a'>{long}</article><article class='b'>{long}</article></body>") == (long * 2).strip()
    assert _own_text(f"<body><div><h1>Title</h1></div><div class='body'>{long}</div></body>") == f"Title {long}".strip()


def test_archives_round_trip(spark, scratch):
    body = b"<p>" + b"x" * 200 + b"\r\n\r\nWARC/1.1\r\n"
    about = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    records = b"".join(b"http://a/%d 192.0.2.1 20200102 text/html %d\n%s\n" % (i, len(b), b) for i, b in enumerate([body, b"", body]))
    content = b"filedesc://t.arc 0.0.0.0 20200102 text/plain %d\n" % len(about) + about + records
    table = spark.createDataFrame([("t.arc", bytearray(content)), ("none", None)], "name string, content binary")
    found = archives.with_revisits(archives.convert(table), F.col("target_uri"))
    batch = archives.write_warc(found, f"{scratch}/warc")
    rows = sorted(archives.read_warc(spark, f"{scratch}/warc", batch).collect(), key=lambda r: r.fields["WARC-Target-URI"])
    assert [r.fields["WARC-Type"] for r in rows] == ["response", "response", "revisit"]
    assert [bytes(r.payload) for r in rows] == [body, b"", b""]
    assert rows[2].fields["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(body).hexdigest()
    assert rows[2].fields["WARC-Refers-To"] == rows[0].fields["WARC-Record-ID"]
    with pytest.raises(archives.ArchiveError):
        list(archives.arc_records(content[:-9]))
