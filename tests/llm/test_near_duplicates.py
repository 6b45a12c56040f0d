"""Classes of near duplicates, against all pairs compared directly."""

from __future__ import annotations

import random

import numpy as np
import pytest

from epistream.llm import near_duplicates as N


def _shingles(text, width=5):
    words = (text or "").lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _expected(rows):
    label = {i: i for i, _ in rows}
    sets = {i: _shingles(t) for i, t in rows}

    def find(x):
        while label[x] != x:
            x = label[x]
        return x

    ids = sorted(label)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if both and both / len(sets[a] | sets[b]) >= 0.8:
                low, high = sorted((find(a), find(b)))
                label[high] = low
    return {i: find(i) for i in ids}


def test_matches_all_pairs(spark):
    """Texts made up for the test, with copies, edited copies and chains of edits."""
    draw = random.Random(4)
    rows, doc = [(0, None), (1, ""), (2, " \n"), (3, "two words"), (4, "Two  words"), (5, "one two three four five")], 10
    for _ in range(25):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice((30, 120, 400)))]
        for _ in range(draw.randrange(1, 12)):
            rows.append((doc, " ".join(words)))
            doc += 1
            if draw.random() < 0.7:
                words = list(words)
                words[draw.randrange(len(words))] = f"edit{doc}"
    draw.shuffle(rows)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, class_id string")
    assert {r.doc_id: r.class_id for r in N.near_duplicates(df).collect()} == _expected(rows)


def _edited(words, draw, name, edits):
    """``words`` with so many of them replaced, far enough apart to break five shingles each."""
    words = list(words)
    for n, at in enumerate(draw.sample(range(5, len(words) - 5, 6), edits)):
        words[at] = f"{name}-{n}"
    return words


def test_large_families_of_edited_copies(spark):
    """Made-up texts: copies that only their original links, and pairs among many similar texts."""
    draw = random.Random(6)
    original, absent = ([f"{name}{n}" for n in range(400)] for name in "ab")
    rows = [(i, " ".join(original if i == 150 else _edited(original, draw, i, 8))) for i in range(300)]
    for i in range(1000, 1200, 2):
        words = _edited(absent, draw, i, 9)
        rows += [(i, " ".join(words)), (i + 1, " ".join([*words[:-1], "end"]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    expected = _expected(rows)
    assert len({expected[i] for i in range(300)}) == 1 and len(set(expected.values())) > 90
    assert {r.doc_id: r.class_id for r in N.near_duplicates(df).collect()} == expected


def test_one_document_of_each_class_stays(spark):
    text = " ".join(map(str, range(100)))
    df = spark.createDataFrame([(5, text), (3, text + " end"), (None, text), (8, "other"), (9, None)],
                               "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in N.without_near_duplicates(df).collect()) == [0, 3, 8, 9]
    assert N.near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("weighted", (False, True))
def test_registers_agree_as_often_as_documents_are_similar(weighted):
    draw = np.random.default_rng(2)
    names = draw.integers(1, 2**63, 300, dtype=np.uint64)
    counts = draw.integers(1, 9, 300).astype(np.uint32)
    a, b = (np.sort(names[:240]), np.sort(names[60:]))
    weight = dict(zip(names.tolist(), counts.tolist()))
    of = [np.array([weight[n] for n in s.tolist()], np.uint32) for s in (a, b)]
    texts = np.repeat([0, 1], [len(a), len(b)])
    signed = N.signatures(np.concatenate((a, b)), texts, 2, 4096,
                          np.concatenate(of).astype(float) if weighted else None)
    assert abs((signed[0] == signed[1]).mean() - N.similarity(a, b, *of, weighted)) < 0.03
