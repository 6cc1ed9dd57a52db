"""Spelling variants of a corpus's words, found with FM-indexes over the vocabulary.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  Such a change lies in one half of a word, so the other half is unchanged.  The
search therefore matches either half exactly and then extends the match across the other
half, allowing one error there.  The right half is matched from the end of the words
leftwards, the left half in an index of the reversed words.  Words are dealt to tasks by
their halves, so each index holds only words that can match there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horimetro.sources.store import stage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = "[A-Za-zÀ-ÿ]"
# About how many words one index holds.
INDEX_WORDS = 20_000


class WordIndex:
    """Suffix-rank intervals over a list of distinct words, each closed by a delimiter of its own.

    A suffix's rank is its place among all sorted suffixes.  Suffixes that begin with the
    same characters form an interval of ranks, and a step to the left maps an interval to that
    of a longer beginning.
    """

    def __init__(self, words: list[str]):
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        # Characters are numbered from 1; 0 is the delimiter.
        self.alphabet, text = np.unique(np.concatenate([codes, np.zeros(1, np.uint32)]), return_inverse=True)
        text = text[:-1].astype(np.int64)
        self.size = n = len(text)
        ends = text == 0
        word = np.cumsum(ends) - ends
        # Sort suffixes by ever longer beginnings; delimiters differ, so all ranks end up distinct.
        rank, reach = np.where(ends, word, len(words) + text), 1
        while True:
            then = np.zeros(n, np.int64)
            then[:-reach] = rank[reach:] + 1
            order = np.lexsort((then, rank))
            new = np.diff(rank[order], prepend=-1) != 0
            new |= np.diff(then[order], prepend=-1) != 0
            rank[order] = np.cumsum(new) - 1
            if rank[order[-1]] == n - 1 or reach >= n:
                break
            reach *= 2
        before = np.concatenate([[0], text[:-1]])[order]  # the character to the left of each suffix
        self.before, self.word = before, word[order]
        self.steps = np.sort(before * (n + 1) + np.arange(n))
        self.words = len(words)

    def step(self, char: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after one more character to the left; empty where nothing matches."""
        at = char * (self.size + 1)
        return np.searchsorted(self.steps, at + low), np.searchsorted(self.steps, at + high)

    def near(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and word, by number, one error apart before the last ``exact`` characters."""
        length = np.array([len(q) for q in queries])
        joined = np.frombuffer("".join(queries).encode("utf-32-le"), np.uint32)
        place = np.minimum(np.searchsorted(self.alphabet, joined), len(self.alphabet) - 1)
        chars = np.where(self.alphabet[place] == joined, place, len(self.alphabet))
        first = np.cumsum(length) - length
        query = np.arange(len(queries))
        left = length.copy()
        low, high = np.zeros(len(query), np.int64), np.full(len(query), self.words, np.int64)
        # Intervals without an error so far, and those with one; all read on to the left.
        wrong: list[np.ndarray] = [np.zeros(0, np.int64)] * 4
        found = []
        while len(query) or len(wrong[0]):
            rest = left <= length[query] - exact[query]
            some = self._one_error(query[rest], left[rest], low[rest], high[rest], chars, first)
            wrong = [np.concatenate(x) for x in zip(wrong, some, strict=True)]
            done = wrong[1] == 0
            found.append([x[done] for x in wrong])
            query, left, low, high = self._read(query, left, low, high, chars, first)
            wrong = list(self._read(*(x[~done] for x in wrong), chars, first))
        who, _, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
        rows, source = _spread(low, high)
        whole = self.before[rows] == 0  # the word begins here
        pairs = np.unique(who[source[whole]] * self.words + self.word[rows[whole]])
        return pairs // self.words, pairs % self.words

    def _read(self, query, left, low, high, chars, first):
        query, left, low, high = (x[left > 0] for x in (query, left, low, high))
        low, high = self.step(chars[first[query] + left - 1], low, high)
        some = high > low
        return query[some], left[some] - 1, low[some], high[some]

    def _one_error(self, query, left, low, high, chars, first):
        """Every way to make one error at the next character: skip it, replace it or insert one."""
        skipped = left > 0
        size = len(self.alphabet)
        few = high - low < size
        # In a small interval the characters to the left are read off, in a large one all are tried.
        rows, source = _spread(low[few], high[few])
        pairs = np.unique(source * size + self.before[rows])
        many = np.flatnonzero(~few)
        source = np.concatenate([np.flatnonzero(few)[pairs // size], np.repeat(many, size)])
        char = np.concatenate([pairs % size, np.tile(np.arange(size), len(many))])
        source, char = source[char > 0], char[char > 0]
        new_low, new_high = self.step(char, low[source], high[source])
        some = new_high > new_low
        source, char, new_low, new_high = source[some], char[some], new_low[some], new_high[some]
        instead = left[source] > 0
        instead[instead] = chars[first[query[source[instead]]] + left[source[instead]] - 1] != char[instead]
        return (
            np.concatenate([query[skipped], query[source], query[source[instead]]]),
            np.concatenate([left[skipped] - 1, left[source], left[source[instead]] - 1]),
            np.concatenate([low[skipped], new_low, new_low[instead]]),
            np.concatenate([high[skipped], new_high, new_high[instead]]),
        )


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several intervals, each with the interval that it is from."""
    size = high - low
    source = np.repeat(np.arange(len(low)), size)
    return np.arange(len(source)) - np.repeat(np.cumsum(size) - size, size) + low[source], source


def words_of(docs: DataFrame, text: str = "text", letters: int = 6) -> DataFrame:
    """A row for every run of at least ``letters`` letters, in ``word``; only A-Z become lower case.

    Other columns are kept, but for one named ``word``.  Null texts have no words.
    """
    lower = F.translate(text, UPPER, UPPER.lower())
    found = F.regexp_extract_all(lower, F.lit(f"{LETTERS}{{{letters},}}"), F.lit(0))
    return docs.withColumn("word", F.explode(found))


def word_counts(words: DataFrame, least: int = 5, letters: int = 6) -> DataFrame:
    """``word`` and ``n`` of all words with at least ``letters`` characters and ``least`` occurrences."""
    long_enough = words.where(F.char_length("word") >= letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words one character apart, both ways round: ``word``, ``near`` and ``near_n``.

    ``vocabulary`` has distinct ``word`` of two characters or more, and ``n``.
    """
    size = F.char_length("word")
    tasks = max(1, -(-vocabulary.count() * 4 // INDEX_WORDS))

    # A word of n characters looks for its own halves.  It is found by words with a character
    # more or less, so it is posted under the halves that those have.
    def halves(side: str, lengths: Column, query: bool) -> DataFrame:
        length = F.explode(F.array_distinct(lengths))
        rows = vocabulary.select("word", "n", length.alias("half_size"))
        half = F.left("word", F.col("half_size")) if side == "left" else F.right("word", F.col("half_size"))
        return rows.select("word", "n", "half_size", F.lit(side).alias("side"), F.lit(query).alias("query"), half.alias("half"))

    left, right = F.floor(size / 2), F.ceil(size / 2)
    posted = [halves("left", F.array(left), True), halves("right", F.array(right), True)]
    posted.append(halves("left", F.array(F.floor((size - 1) / 2), left, F.floor((size + 1) / 2)), False))
    posted.append(halves("right", F.array(F.ceil((size - 1) / 2), right, F.ceil((size + 1) / 2)), False))
    rows = posted[0].union(posted[1]).union(posted[2]).union(posted[3])
    rows = rows.withColumn("task", F.pmod(F.xxhash64("side", "half"), F.lit(tasks)))

    def search(table: pa.Table) -> pa.Table:
        found = []
        for side in ("left", "right"):
            here = table.filter(pc.equal(table["side"], side))
            asked = here.filter(here["query"]).to_pandas()
            held = here.filter(pc.invert(here["query"])).to_pandas().drop_duplicates("word")
            if len(asked) and len(held):
                turn = slice(None, None, -1 if side == "left" else 1)
                index = WordIndex([w[turn] for w in held["word"]])
                query, word = index.near([w[turn] for w in asked["word"]], asked["half_size"].to_numpy())
                found.append((asked["word"].to_numpy()[query], held["word"].to_numpy()[word], held["n"].to_numpy()[word]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[], [], []]
        kinds = (pa.string(), pa.string(), pa.int64())
        return pa.table({k: pa.array(c, t) for k, c, t in zip(("word", "near", "near_n"), columns, kinds, strict=True)})

    pairs = rows.groupBy("task").applyInArrow(search, "word string, near string, near_n long")
    # The same change may be found from both halves.
    return pairs.distinct()


def spelling_forms(vocabulary: DataFrame, times: int = 5) -> DataFrame:
    """The usual form of every word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent near word (ties: the first in code-point order) if it occurs
    at least ``times`` as often as the word, else null.  ``root`` is where following the forms
    ends.  An empty vocabulary gives no rows.
    """
    vocabulary = stage(vocabulary, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= times * F.col("n")
    forms = stage(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    # Counts grow at each step, so forms lead to an end.  Each pass doubles the steps taken.
    ahead = stage(forms.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        after = ahead.select(F.col("word").alias("root"), F.col("root").alias("then"))
        further = stage(ahead.join(after, "root", "left").select("word", F.coalesce("then", "root").alias("root"), "then"), "word-roots")
        ahead = further.drop("then")
        if further.where("then is not null").isEmpty():
            break
    return forms.join(ahead, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
