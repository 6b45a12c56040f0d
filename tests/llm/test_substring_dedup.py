"""Passages repeated across documents, against a direct search."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from epistream.llm.substring_dedup import kept_words_digest, without_repeats

SCHEMA = "doc_id long, text string, n_words string, marks int"


def _expected(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for doc in sorted(words):
        for at in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][at:at + window]), doc)
    out = {}
    for doc, own in words.items():
        gone = set()
        for at in range(len(own) - window + 1):
            if first[tuple(own[at:at + window])] < doc:
                gone.update(range(at, at + window))
        kept = " ".join(w for at, w in enumerate(own) if at not in gone)
        out[doc] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def _run(spark, rows, window):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = without_repeats(df, window).select(
        "doc_id", "n_words", "n_removed", kept_words_digest().alias("digest"), "marks")
    return {r[0]: tuple(r[1:4]) for r in got.collect()}


def test_matches_direct_search(spark):
    """Texts made up for the test from shared, edited and periodic passages."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["été", "x" * 500]
    passages = [[draw.choice(vocabulary) for _ in range(draw.choice((60, 50, 49, 130)))]
                for _ in range(12)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "a " * 400), (4, "b a " + "a " * 130), (5, "a b " * 90)]
    for doc in range(6, 160):
        words = []
        for _ in range(draw.randrange(5)):
            part = list(draw.choice(passages))
            if draw.random() < 0.3:
                part[draw.randrange(len(part))] = "edited"
            words += part + [draw.choice(vocabulary) for _ in range(draw.randrange(30))]
        rows.append((doc, draw.choice((" ", "\n", "  ")).join(words)))
    rows += [(900 + i, rows[40][1]) for i in range(5)]
    draw.shuffle(rows)
    assert _run(spark, rows, 50) == _expected(rows, 50)


def test_rows_without_or_with_equal_ids(spark):
    text = " ".join(map(str, range(70)))
    df = spark.createDataFrame(
        [(None, text), (3, text), (3, text), (3, "other words"), (7, text + " end")], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.n_removed, r.text) for r in without_repeats(df).collect())
    assert got == [(-1, 0, text), (3, 0, text), (3, 0, text), (3, 0, "other words"), (7, 70, "end")]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(df).count() == 0


def test_text_left_over_keeps_its_layout(spark):
    shared = " ".join(map(str, range(50)))
    df = spark.createDataFrame(
        [(1, shared), (2, f"\n one\ttwo\n{shared}\n\nthree  four ")], "doc_id long, text string")
    left = without_repeats(df).where(F.col("doc_id") == 2).first()
    assert left.text == "\n one\ttwo\nthree  four "
