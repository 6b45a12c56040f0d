"""Token ids, counts and files against the tokenizers library."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epistream.llm.bpe_stream import StreamEncoder, decoded, encoded, merged, sufficient_lookahead
from epistream.llm.pretokens import read_tokenizer, stretches, tokenizer_file
from epistream.llm.token_counts import merge_count, with_token_count
from epistream.llm.token_files import EliasFano, look_up_documents, read_token_blocks, write_token_blocks

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=FILES)
def file(request):
    return tokenizer_file(read_tokenizer(_path(request.param)))


def _texts():
    """Made up for the test: odd white space, special names, long runs, other scripts."""
    draw = random.Random(3)
    parts = ["a", "th", "in", " ", "  ", "\n", "'", "'S", "é", "9", "12", "<|endoftext|>", "ß", "ΑΣ", ".",
             " ", "　", "\x1c", "日本", "́", "🙂", "İ"]
    made = ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(600)]
    return ["", " ", "a" * 3000, "ab" * 2000 + "é", "word " * 40000, *made]


def test_ids_counts_and_text_match_the_library(spark, file):
    name = FILES[0] if file.word_end else FILES[1]
    library = Tokenizer.from_file(_path(name))
    texts = _texts()
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(-1, None, 1)],
                               "doc_id long, text string, n_tokens int")
    ids = {r.doc_id: (r.token_ids, r.decoded_text)
           for r in decoded(encoded(df, _path(name)), _path(name)).collect()}
    counts = {r.doc_id: r.n_tokens for r in with_token_count(df, _path(name)).collect()}
    assert ids[-1] == ([], "") and counts[-1] == 0
    for i, text in enumerate(texts):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids[i] == (want, library.decode(want, skip_special_tokens=False)), text[:50]
        assert counts[i] == len(want)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 50)), min_size=1, max_size=12),
       st.text("abc", min_size=1, max_size=200))
def test_streaming_equals_merging_at_once(picks, text):
    """Small merge lists whose parts are letters or earlier results."""
    tokens, merges = list("abc"), []
    for left, right in picks:
        pair = (tokens[left % len(tokens)], tokens[right % len(tokens)])
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))

    class File:
        word_end, ranks = "", {p: r for r, p in enumerate(merges)}

    File.merges = merges
    encoder = StreamEncoder(File)
    encoder.limit = encoder.lookahead + 3
    whole = merged(list(text), File.ranks)
    assert list(encoder.tokens(iter(text))) == whole
    assert len(text) - merge_count(list(text), File.ranks) == len(whole)


def test_lookahead_follows_chains_of_merges():
    assert sufficient_lookahead([("b", "c"), ("a", "b")]) == 2
    assert sufficient_lookahead([("a", "b"), ("b", "c")]) == 1


def test_long_texts_are_cut_before_white_space():
    text = "word\n\n next " * 50000
    parts = list(stretches(text))
    assert len(parts) > 2 and "".join(parts) == text
    assert all(p[0].isspace() and not q[-1].isspace() for p, q in zip(parts[1:], parts))


@given(st.lists(st.integers(0, 5000), max_size=1500))
def test_boundaries_round_trip(sizes):
    ends = np.cumsum(np.array(sizes, np.int64))
    packed = EliasFano.of(ends)
    assert packed.values().tolist() == ends.tolist()
    for i in range(0, len(ends), 97):
        assert packed.select(i) == ends[i]


def test_blocks_read_back_in_document_order(spark, tmp_path):
    library = Tokenizer.from_file(_path(FILES[0]))
    rows = [(i * 7 - 50, f"text number {i} " * (i % 40)) for i in range(300)] + [(5000, None)]
    docs = spark.createDataFrame(rows[::-1] + [(None, "left out")], "doc_id long, text string")
    folder = str(tmp_path / "blocks")
    write_token_blocks(docs, folder, _path(FILES[0]), end_id=1, block_tokens=500)
    got = sorted(read_token_blocks(spark, folder).collect())
    start = 0
    for (doc, text), row in zip(sorted(rows), got, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens, row.token_ids) == (doc, start, len(ids), ids)
        assert row.ids_crc32 == crc32(np.array(ids, "<u4"))
        start += len(ids)


def test_single_documents_are_looked_up(spark, tmp_path):
    rows = [(i // 2 * 3, f"text number {i} " * (i % 5)) for i in range(1500)]
    folder = str(tmp_path / "blocks")
    write_token_blocks(spark.createDataFrame(rows, "doc_id long, text string"), folder, _path(FILES[0]))
    wanted = [0, 3, 4, 900, 2247, 99999]
    every = read_token_blocks(spark, folder).where(F.col("doc_id").isin(wanted)).select("doc_id", "token_ids")
    got = sorted(look_up_documents(spark, folder, wanted).collect())
    assert got == sorted(every.collect()) and len(got) == 8
    assert look_up_documents(spark, folder, []).count() == 0


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_blocks(docs, str(tmp_path / "none"), _path(FILES[0]))
    assert read_token_blocks(spark, str(tmp_path / "none")).count() == 0
    assert encoded(docs, _path(FILES[0])).count() == 0
