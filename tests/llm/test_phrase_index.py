"""Benchmark passages found in documents, against a direct search."""

from __future__ import annotations

import random
import re

import numpy as np

from epistream.llm import phrase_index as P
from epistream.llm.words import SPACED, split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, width):
    windows = {}
    for item, text in items:
        words = _words(text)
        size = min(width, len(words))
        for at in range(len(words) - size + 1) if words else ():
            windows.setdefault(tuple(words[at:at + size]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        words, hits, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at:at + size])):
                    hits.update(range(at, at + size))
                    found |= owners
        out[doc] = (len(words), sorted(hits), sorted(found))
    return out


def _data():
    """Texts made up for the test; some documents quote items in part or whole."""
    draw = random.Random(9)
    vocabulary = ["the", "The", "of", "Été", "x1", "q", "zebra", "rare", "日本"]
    items = [(i, " ".join(draw.choice(vocabulary) for _ in range(draw.randrange(25)))) for i in range(40)]
    items += [(90, None), (91, "short, item!"), (10, "the of the of the of the of the of the of")]
    docs = [(0, None), (1, ""), (2, "the of " * 60), (3, "SHORT item")]
    for doc in range(4, 120):
        words = [draw.choice(vocabulary) for _ in range(draw.randrange(60))]
        if doc % 3 == 0:
            words += (draw.choice(items)[1] or "").split() + ["end"]
        docs.append((doc, draw.choice((" ", ", ", "\n")).join(words)))
    return docs, items


def test_matches_direct_search(spark, monkeypatch):
    docs, items = _data()
    index = P.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    wanted = spark.createDataFrame(items, "item_id long, text string")
    want = _expected(docs, items, 10)
    got = {r.doc_id: (r.n_words, sorted(r.hits), r["items"]) for r in P.search(index, wanted, 10).collect()}
    assert got == want
    monkeypatch.setattr(P.phrase_blocks, "__defaults__", (50,))
    monkeypatch.setattr(P, "CANDIDATES", 7)
    got = {r.doc_id: (r.n_words, sorted(r.hits), r["items"]) for r in P.search(index, wanted, 10).collect()}
    assert got == want


def test_one_word_repeated():
    """An item and a document of one word each, many times: a window is looked up once, in parts."""
    data = np.frombuffer(b"ha " * 1_000_000, np.uint8)
    names = split_words(data, np.array([0, len(data)]), SPACED).names
    size = len(names)
    segment = P.Segment({"first_words": np.array([0, size]).tobytes(), "terms": names[:1].tobytes(),
                         "bounds": np.array([0, size]).tobytes(), "positions": np.arange(size, dtype=np.uint32).tobytes()})
    phrases = P.Phrases(names[:1000], np.array([0]), np.array([10]), np.array([0]), np.array([0, 1]), ["a"])
    found = [len(begin) for _, begin in segment.matches(phrases)]
    assert sum(found) == size - 9 and max(found) <= P.CANDIDATES


def test_equal_windows_are_one_phrase(spark):
    items = spark.createDataFrame([(1, "ha " * 1000), (2, "ha " * 12), (3, "ha ha")], "item_id long, text string")
    block, = P.phrase_blocks(items, 10)
    assert sorted(block.sizes) == [2, 10]
    assert [[block.items[o] for o in block.owners[a:b]] for a, b in zip(block.bounds, block.bounds[1:])] in (
        [["3"], ["1", "2"]], [["1", "2"], ["3"]])


def test_proximity(spark):
    index = P.build_index(spark.createDataFrame(
        [(1, "red big fox runs"), (2, "red fox runs"), (3, "red runs fox"), (4, "red a b c fox runs")],
        "doc_id long, text string"))
    items = spark.createDataFrame([("a", "red fox runs")], "item_id string, text string")
    exact = {r.doc_id for r in P.search(index, items).collect() if r.hits}
    near = {r.doc_id for r in P.search(index, items, slack=1).collect() if r.hits}
    assert exact == {2} and near == {1, 2, 3}


def test_contaminated_documents_go(spark):
    docs = spark.createDataFrame(
        [(1, "some text with the secret answer in it", 5), (2, "clean", 6), (None, "secret answer", 7)],
        "doc_id long, text string, hits int")
    items = spark.createDataFrame([(1, "Secret answer"), (None, None)], "item_id long, text string")
    assert sorted(r.hits for r in P.without_contaminated(docs, items).collect()) == [6, 7]
    assert P.without_contaminated(docs, items.limit(0)).count() == 3
    assert P.without_contaminated(docs.limit(0), items).count() == 0


def test_words_of_the_same_letters_differ():
    """Two long words that sums of powers can't tell apart: a and b swapped by the parity of the place's bits."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1 << 15))
    other = one.translate({97: "b", 98: "a"})
    texts = [one[:1024], other[:1024], one, other, "ab", "ba", "a" * 40 + "bc", "a" * 40 + "cb", "ab"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    names = split_words(data, bounds, SPACED).names
    assert len(set(names.tolist())) == 8 and names[4] == names[8]
