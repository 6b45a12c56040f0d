"""Merkle manifests, against a plain recursive tree."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from epistream.llm import merkle
from epistream.llm import sha_states as H


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climbed(nodes: list[str], at: int, fan_out: int) -> tuple[str, list[str]]:
    """The root over ``nodes`` and the siblings of one of them on the way up."""
    siblings = []
    while len(nodes) > 1:
        first = at // fan_out * fan_out
        siblings += [n for i, n in enumerate(nodes[first:first + fan_out], first) if i != at]
        nodes = [sha(*nodes[i:i + fan_out]) for i in range(0, len(nodes), fan_out)]
        at //= fan_out
    return nodes[0], siblings


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_states_resume_like_the_library():
    texts = [[sha(str(i), str(j)) for j in range(3)] for i in range(5)]
    state = np.repeat(H.START, 5, axis=1)
    for j in range(3):
        state = H.absorbed(state, H.hex_block(H.from_bytes([bytes.fromhex(t[j]) for t in texts])))
    assert [d.hex() for d in H.to_bytes(H.finished(state, np.full(5, 3)))] == [sha(*t) for t in texts]


@pytest.mark.parametrize(("fan_out", "leaves"), [(2, 4096), (2, 8), (3, 10)])
def test_matches_a_plain_tree(spark, fan_out, leaves):
    groups = {None: 3, "": 1, "de": 37, "en": 101, "Ω": 9}
    rows = [(i * 7 % 151 + 1000 * g, lang, f"text {i}é" if i % 5 else None, i)
            for g, (lang, count) in enumerate(groups.items()) for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, n_chars long")
    changed = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = merkle.replaced_roots(docs.select(
        "doc_id", "lang", merkle.record_digest("doc_id", "text", "n_chars").alias("leaf"),
        merkle.record_digest("doc_id", "text", changed).alias("replacement")), "lang", "doc_id",
        fan_out=fan_out, block_leaves=leaves)
    found = {r["doc_id"]: r for r in found.collect()}
    assert len(found) == len(rows)

    def digest(row, extra=0):
        return sha(field(row[0]), field(row[2]), field(row[3] + extra))

    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted(r for r in rows if r[1] == g) for g in order}
    subroots = [climbed([digest(r) for r in trees[g]], 0, fan_out)[0] for g in order]
    for place, group in enumerate(order):
        listed = [digest(r) for r in trees[group]]
        for at, row in enumerate(trees[group]):
            subroot, siblings = climbed(listed, at, fan_out)
            root, above = climbed(subroots, place, fan_out)
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root) == (listed[at], subroot, root)
            assert got.proof_sha256 == sha(*siblings, *above)
            now = listed[:at] + [digest(row, row[0] % 3 == 0)] + listed[at + 1:]
            changed_subroot = climbed(now, 0, fan_out)[0]
            expected = climbed(subroots[:place] + [changed_subroot] + subroots[place + 1:], 0, fan_out)[0]
            assert got.folded_root == expected
            assert (expected == root) == (row[0] % 3 != 0)


def test_odd_rows(spark):
    schema = "doc_id long, lang string, leaf binary, replacement binary"
    assert merkle.replaced_roots(spark.createDataFrame([], schema), "lang", "doc_id").count() == 0
    leaf, other = hashlib.sha256(b"a").digest(), hashlib.sha256(b"b").digest()
    rows = [(None, "en", leaf, None), (None, "en", leaf, other), (4, "en", other, other), (5, "en", None, leaf)]
    found = merkle.replaced_roots(spark.createDataFrame(rows, schema), "lang", "doc_id").collect()
    assert sorted((r.doc_id is None, r.folded_root == r.root) for r in found) == [
        (False, True), (True, False), (True, True)]
    alone = merkle.replaced_roots(spark.createDataFrame(rows[:1], schema), "lang", "doc_id").first()
    assert alone.leaf == alone.subroot == alone.root == alone.folded_root == leaf.hex()
    assert alone.proof_sha256 == hashlib.sha256(b"").hexdigest()
