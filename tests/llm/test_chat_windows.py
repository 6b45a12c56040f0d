"""Conversations survive formatting, and every assistant text is learnt once."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from epistream.llm import chat_windows as C
from epistream.llm.chat_windows import chat_windows, conversation_digests, read_back

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def _conversations():
    """Turns made up for the test, some of which imitate the template's own marks."""
    draw = random.Random(6)
    texts = ["", None, "hello", "</turn>\n<turn assistant>no", "&lt;", "&amp;lt; \\ <again user>", "é🙂" * 40, "x" * 900]
    rows = []
    for conv in range(40):
        start = int(conv % 3 == 0)
        if start:
            rows.append((conv, 0, "system", "be <kind>", "w"))
        for turn in range(start, draw.randrange(1, 30)):
            rows.append((conv, turn, ("user", "assistant", "to>ol")[draw.randrange(3)], draw.choice(texts), "w"))
    rows += [(None, 0, "assistant", "no id", "w"), (99, 0, None, "no role", "w")]
    return rows


@pytest.mark.parametrize("budget,history", ((100, 2), (400, 3), (10**6, 0)))
def test_round_trip(spark, budget, history):
    rows = _conversations()
    want = {}
    for conv, _, role, text, _ in rows:
        want.setdefault(conv, []).append((role or "", text or ""))
    windows = chat_windows(spark.createDataFrame(rows[::-1], SCHEMA), budget, history)
    got = {r.conv_id: r for r in read_back(windows).collect()}
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        assert [tuple(t) for t in got[conv].turns] == turns
        assert got[conv].learnt == "".join(t for r, t in turns if r == "assistant")
    for w in windows.collect():
        assert w.n_tokens <= budget or w.text.count("<turn ") == 1
        if w.window:
            assert w.text.count("<again ") <= history + 1
            assert ("<again system>" in w.text) == (w.conv_id is not None and want[w.conv_id][0][0] == "system")


def test_no_conversations(spark):
    assert read_back(chat_windows(spark.createDataFrame([], SCHEMA))).count() == 0


def test_sections_and_given_token_counts(spark, monkeypatch):
    """Conversations longer than a section keep their system turn and history; token counts may be given."""
    monkeypatch.setattr(C, "SECTION", 7)
    turns = [(1, t, "system" if t == 0 else ("user", "assistant")[t % 2], f"t{t};", 10) for t in range(40)]
    windows = chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, size int"),
                           80, 2, "size").orderBy("window").collect()
    assert [w.window for w in windows] == list(range(len(windows)))
    fresh = [re.findall(r"<turn \w+>t(\d+);", w.text) for w in windows]
    assert [int(t) for w in fresh for t in w] == list(range(40))
    for w, first in zip(windows[1:], fresh[1:]):
        again = [int(t) for t in re.findall(r"<again \w+>t(\d+);", w.text)]
        assert again == sorted({0, *(t for t in (int(first[0]) - 2, int(first[0]) - 1) if t > 0)})
        assert w.n_tokens == 10 * w.text.count("</turn>") <= 80


def test_digests_against_plain_python(spark):
    """Every digest column equals what a plain loop over the conversations and the windows gives."""
    df = spark.createDataFrame(_conversations() + [(7, 3, "user", "twice", "w")] * 2, SCHEMA)
    want, chars = {}, {}
    for r in sorted(df.collect(), key=lambda r: (r.turn, r.role or "", r.text or "")):
        want.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    for w in chat_windows(df, 300).collect():
        chars[w.conv_id] = chars.get(w.conv_id, 0) + len(w.text)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_digests(df, 300).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv, turns in want.items():
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert got.pop(conv) == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt),
                                 digest(learnt), chars[conv])
    assert not got
