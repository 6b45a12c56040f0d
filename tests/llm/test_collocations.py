"""Frequent phrases and collocations, against a direct count."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from epistream.llm import collocations as C


def counts(rows):
    phrases, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                phrases.update((lang, tuple(found[i:i + size])) for i in range(len(found) - size + 1))
    return phrases, words


def expected(rows, least, most=2000):
    phrases, words = counts(rows)
    frequent = {k: a for k, a in phrases.items() if len(k[1]) > 1 and a >= least}
    out = []
    for lang in {k[0] for k in frequent}:
        found = []
        own = {p: a for (x, p), a in frequent.items() if x == lang}
        for phrase, a in own.items():
            if any(100 * b >= 80 * a and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))
                   for longer, b in own.items() if len(longer) > len(phrase)):
                continue
            score, _, left, right = min(
                (2_000_000 * a // (phrases[lang, phrase[:k]] + phrases[lang, phrase[k:]]), k,
                 phrases[lang, phrase[:k]], phrases[lang, phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def texts(seed, size=400):
    chance = random.Random(seed)
    words = ["the", "The", "new", "york", "times", "é", "É", "of", "a", "zebra-x", "\x1cq", *map(str, range(20))]
    rows = []
    for _ in range(size):
        text = "".join(chance.choice(words) + chance.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"])
                       for _ in range(chance.randint(0, 40)))
        text += " New York  Times today" * chance.randint(0, 2)
        rows.append((text, chance.choice(["en", "en", "fr", None, "und"])))
    return rows + [(None, "en"), ("", None), (" .\t", "xx")]


@pytest.mark.parametrize("sampled", [1, 8, 10**6])
def test_phrases_are_whole_whatever_the_sample_proposes(spark, sampled):
    rows = texts(sampled)
    docs = spark.createDataFrame([(t or "", "und" if x is None else x) for t, x in rows], "text string, lang string")
    phrases, words = counts(rows)
    found = {(r.lang, r.phrase): r["count"] for r in C.frequent_phrases(docs.repartition(4), 6, sampled=sampled).collect()}
    assert found == {(x, " ".join(p)): a for (x, p), a in phrases.items() if a >= 6} | {
        (x, None): n for x, n in words.items()}


def test_collocations(spark):
    rows = texts(3)
    docs = spark.createDataFrame([(*r, 5) for r in rows], "text string, lang string, rank int").repartition(3)
    assert sorted(map(tuple, C.collocations(docs, least=5).collect())) == expected(rows, 5)
    assert sorted(map(tuple, C.collocations(docs, least=5, most=7).collect())) == expected(rows, 5, 7)
    assert C.collocations(docs.limit(0)).count() == 0
