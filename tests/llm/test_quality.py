"""Rule counts against a direct count, and the forest on labelled rows it hasn't seen."""

from __future__ import annotations

import random
import re
from collections import Counter

from epistream.llm import quality as Q


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_counts(spark):
    """Texts made up for the test."""
    draw = random.Random(1)
    parts = ["a", "b", "é", "日本", "#x", "|", " ", "\n", "\n", "\t", "same line\n", "a b c a b c a b c "]
    rows = [(i, "".join(draw.choice(parts) for _ in range(draw.randrange(60)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "\n \n"), (903, "word " * 5000)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: r for r in Q.judged(df, labels).collect()}
    for doc, text in rows:
        want = _counts(text)
        assert tuple(got[doc][c] for c in Q.COUNTS) == want, text
        failed = want[0] < 10 or 100 * want[4] > 20 * want[0]
        assert (got[doc].base_failed, got[doc].kept) == (failed, not failed)


def test_forest_finds_unseen_junk(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    seen, unseen = labels.where("doc_id % 3 <> 0"), labels.where("doc_id % 3 = 0")
    rows = Q.judged(docs, seen).drop("text").join(unseen, "doc_id").where("not base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) > 0.985 * len(good)
    assert sum(bad) < 0.1 * len(bad)
