"""Conversations as training texts of bounded length.

A conversation is cut between turns into windows that fit a budget of tokens.
Prefix sums of the turns' tokens say where. Each window starts with the system
turn and a few turns of history, marked as repeated, and only assistant turns that
a window holds for the first time are learnt from.

A turn reads ``<turn role>text</turn>``, a repeated one ``<again role>text</turn>``.
``&``, ``<`` and ``>`` in roles and texts are written as entities, so no text can
look like a mark and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"
#: Most turns of a conversation that are held in one row.
SECTION = 512
ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escaped(text: Column) -> Column:
    for plain, entity in ENTITIES:
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def unescaped(text: Column) -> Column:
    for plain, entity in reversed(ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def _written(turn: Column, mark: str) -> Column:
    return F.concat(F.lit(f"<{mark} "), turn["role"], F.lit(">"), turn["text"], F.lit(END))


def _starts(turns: Column, room: Column) -> Column:
    """Where windows begin: at a turn that no longer fits after the last beginning.

    Turns count from 1; their ``end`` is the running token sum of the conversation.
    """
    def step(state: Column, at: Column) -> Column:
        turn = F.element_at(turns, at)
        return F.when(turn["end"] - state["before"] <= room, state).otherwise(F.struct(
            (turn["end"] - turn["tokens"]).alias("before"), F.concat(state["starts"], F.array(at)).alias("starts")))

    opening = F.element_at(turns, 1)
    first = F.struct((opening["end"] - opening["tokens"]).alias("before"), F.array(F.lit(1)).alias("starts"))
    later = F.when(F.size(turns) > 1, F.sequence(F.lit(2), F.size(turns))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(later, first, step)["starts"]


def _loss_spans(again: Column, fresh: Column) -> Column:
    """Start and length of each fresh assistant text within the window, in characters from 1."""
    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(F.concat(F.lit("<turn "), turn["role"], F.lit(">")))
        span = F.struct(start.alias("start"), F.length(turn["text"]).alias("length"))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + F.length(_written(turn, "turn"))).alias("at"), spans.alias("spans"))

    first = F.struct((F.length(again) + 1).alias("at"),
                     F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return F.aggregate(fresh, first, step)["spans"]


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 2, tokens: str | None = None) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role``, ``text`` rows into windows.

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``n_tokens`` and ``loss``, the
    spans to learn from. The column ``tokens`` says how many tokens each written turn
    has (null: none); without it they are estimated as a third of the written bytes. Up
    to ``history`` turns are repeated while they take at most a quarter of the
    budget. Turns are never cut: one that exceeds what is left has a window to itself.

    Conversations of any length are formatted in sections of ``SECTION`` turns, so no
    row holds more than a section; a window ends where its section does, and at most
    ``SECTION`` turns can be repeated.

    Rows go by ``turn``, then role and text; repeated rows are turns of their own.
    Null texts and roles count as empty, and a null ``conv_id`` is a conversation.
    """
    estimated = F.ceil((F.octet_length("role") + F.octet_length("text") + len("<turn >" + END)) / 3).cast("long")
    rows = turns.select("conv_id", "turn", *(escaped(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in ("role", "text")),
                        (F.coalesce(F.col(tokens).cast("long"), F.lit(0)) if tokens else F.lit(None)).alias("tokens"))
    rows = rows if tokens else rows.withColumn("tokens", estimated)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.select("*", F.row_number().over(order).alias("place"), F.sum("tokens").over(
        order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"))
    # All of this is grouped by conversation, so texts are shuffled once.
    sections = rows.groupBy("conv_id", F.floor((F.col("place") - 1) / SECTION).alias("section")).agg(
        F.array_sort(F.collect_list(F.struct("place", "end", "tokens", "role", "text"))).alias("turns"))
    order = Window.partitionBy("conv_id").orderBy("section")
    system = F.filter(F.slice("turns", 1, 1), lambda t: t["role"] == "system")
    latest = F.filter("turns", lambda t: t["place"] > (F.col("section") + 1) * SECTION - history)
    sections = sections.select(
        "conv_id", "section", "turns", F.first(system).over(order).alias("system"),
        F.coalesce(F.lag(latest).over(order), F.slice("turns", 1, 0)).alias("earlier"))
    room = F.lit(budget - budget // 4) - F.coalesce(F.get("system", F.lit(0))["tokens"], F.lit(0))
    sections = sections.withColumn("starts", _starts(F.col("turns"), room))
    sections = sections.withColumn("done", F.coalesce(F.sum(F.size("starts")).over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("int"))

    def window(start: Column, number: Column) -> Column:
        following = F.coalesce(F.get("starts", number + 1), F.size("turns") + 1)
        opening = F.element_at("turns", start)
        repeated = F.filter(F.concat("earlier", "turns"), lambda t: (
            (t["place"] < opening["place"]) & (t["place"] >= opening["place"] - history)
            & (t["place"] > F.size("system"))
            & (opening["end"] - opening["tokens"] - t["end"] + t["tokens"] <= budget // 4)))
        return F.struct(
            (F.col("done") + number).alias("window"), F.slice("turns", start, following - start).alias("fresh"),
            F.when(opening["place"] > 1, F.concat("system", repeated)).otherwise(F.slice("turns", 1, 0)).alias("repeated"))

    parts = sections.select("conv_id", F.inline(F.transform("starts", window)))
    written = parts.select(
        "conv_id", "window", "fresh",
        F.array_join(F.transform("repeated", lambda t: _written(t, "again")), "").alias("again"),
        F.aggregate(F.concat("repeated", "fresh"), F.lit(0).cast("long"), lambda s, t: s + t["tokens"]).alias("n_tokens"))
    return written.select(
        "conv_id", "window",
        F.concat("again", F.array_join(F.transform("fresh", lambda t: _written(t, "turn")), "")).alias("text"),
        "n_tokens", _loss_spans(F.col("again"), F.col("fresh")).alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """The conversations that windows were made from, read from their texts alone.

    Returns ``conv_id``, ``turns`` (role and text, in order, each once), ``learnt`` (all
    text under the loss spans, joined) and ``formatted_chars``.
    """
    def turn(written: Column) -> Column:
        head = F.instr(written, ">")
        return F.struct(
            unescaped(F.substring(written, F.lit(len("<turn ") + 1), head - len("<turn >"))).alias("role"),
            unescaped(F.substring(written, head + 1, F.length(written))).alias("text"))

    fresh = F.filter(F.split("text", END), lambda t: t.startswith("<turn "))
    learnt = F.array_join(F.transform(
        "loss", lambda s: unescaped(F.substring(F.col("text"), s["start"], s["length"]))), "")
    each = windows.select("conv_id", F.struct(
        "window", F.transform(fresh, turn).alias("turns"), learnt.alias("learnt"),
        F.length("text").cast("long").alias("chars")).alias("part"))
    whole = each.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return whole.select(
        "conv_id", F.flatten(F.col("parts")["turns"]).alias("turns"),
        F.array_join(F.col("parts")["learnt"], "").alias("learnt"),
        F.aggregate(F.col("parts")["chars"], F.lit(0).cast("long"), lambda s, c: s + c).alias("formatted_chars"))


def conversation_digests(turns: DataFrame, budget: int = 2048, history: int = 2) -> DataFrame:
    """Format conversations and digest what is read back from the formatted windows."""
    back = read_back(chat_windows(turns, budget, history))
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars")
