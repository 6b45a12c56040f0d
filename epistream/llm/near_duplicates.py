"""Near-duplicate documents by ProbMinHash signatures.

A document's five-word shingles arrive at random times, the heavier the sooner,
and each arrival falls on one of the signature's registers, which keeps its
first. Times depend on the shingle alone, so two documents agree in a register
as often as their probability Jaccard similarity says. Once all registers are
taken, shingles that could only arrive later are dropped.

Registers are compared in bands. Within a bucket of equal bands, each document is
first paired with two leaders only: the document that shares the most buckets with
others, such as the original of many edited copies, and one that differs between
bands. Pairs are verified on the full sets of shingles, and verified pairs joined
into classes. Documents that a bucket then still holds in different classes are all
compared with each other. Equal texts take part once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistream.llm import tables as T
from epistream.llm.words import SPACED_FOLDED, Words, mix, split_words, text_slices, window_names, window_starts

BANDS, ROWS = 24, 4
#: Bands take turns in how they order documents for the choice of a leader.
ORDERS = (0, 0x5DEECE66D5DEECE6, 0x2545F4914F6CDD1D)
#: Large buckets are compared in blocks of about so many documents a side.
BLOCK = 256


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of all windows of ``width`` words, and their texts.

    A shorter text with words is a single shingle.
    """
    first = words.first
    starts = window_starts(first, width)
    texts = np.searchsorted(first, starts, side="right") - 1
    names = window_names(words.names, width)[starts]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < width))
    if len(short):
        lone = [window_names(words.names[first[t]:first[t + 1]], first[t + 1] - first[t])[0] for t in short]
        texts, names = np.concatenate((texts, short)), np.concatenate((names, np.array(lone, np.uint64)))
    return names, texts


def signatures(names: np.ndarray, texts: np.ndarray, count: int, registers: int,
               weights: np.ndarray | None = None) -> np.ndarray:
    """The first shingle to arrive at each register of each text.

    Without weights all shingles count alike, however often they occur; then the
    probability Jaccard similarity is the Jaccard similarity.
    """
    times = np.full(count * registers, np.inf)
    firsts = np.zeros(count * registers, np.uint64)
    now, turn = np.zeros(len(names)), 0
    while len(names):
        turn += 1
        drawn = mix(names + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        wait = -np.log(((drawn >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52)
        now = now + (wait if weights is None else wait / weights)
        at = texts * registers + (mix(drawn) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(times, at, now)
        won = times[at] == now
        firsts[at[won]] = names[won]
        # A shingle's next arrival is later still: it matters only while some register is later.
        going = now < times.reshape(count, registers).max(axis=1)[texts]
        names, texts, now = names[going], texts[going], now[going]
        weights = None if weights is None else weights[going]
    return firsts.reshape(count, registers)


def counted(names: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their numbers of occurrences."""
    order = np.lexsort((names, texts))
    names, texts = names[order], texts[order]
    heads = np.flatnonzero(np.concatenate(
        ([True] * bool(len(names)), (names[1:] != names[:-1]) | (texts[1:] != texts[:-1]))))
    return names[heads], texts[heads], np.diff(np.append(heads, len(names))).astype(np.float64)


def _signed(docs: DataFrame, width: int, weighted: bool) -> DataFrame:
    """Each document's text key and band names. Texts without words have neither."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            words = split_words(data, bounds, SPACED_FOLDED)
            names, texts = shingles(words, width)
            weights = None
            if weighted:
                names, texts, weights = counted(names, texts)
            signed = signatures(names, texts, len(rows), BANDS * ROWS, weights).reshape(-1, ROWS)
            band = np.tile(np.arange(BANDS, dtype=np.uint64), len(rows))
            for row in range(ROWS):
                band = mix(band * np.uint64(31) + signed[:, row])
            full = np.diff(words.first) > 0
            keys = [blake2b(words.names[a:b].tobytes(), digest_size=16).digest() if b > a else None
                    for a, b in zip(words.first, words.first[1:])]
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(rows) + 1) * BANDS, pa.int32()), pa.array(band.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(keys, pa.binary()), lists],
                names=["doc_id", "text_key", "bands"]).filter(pa.array(full))

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        run, "doc_id long, text_key binary, bands array<long>")


def _order(band: Column) -> Column:
    return F.element_at(F.array(*(F.lit(o) for o in ORDERS)), (F.pmod(band, F.lit(len(ORDERS))) + 1).cast("int"))


def _shared(texts: DataFrame) -> DataFrame:
    """The buckets of more than one document: ``band``, ``doc_id``, ``size`` and a ``leader``."""
    rows = texts.select("doc_id", F.explode("bands").alias("band"))
    leaders = T.stored(
        rows.groupBy("band").agg(F.min(F.col("doc_id").bitwiseXOR(_order(F.col("band")))).alias("least"),
                                 F.count("*").alias("size"))
        .where("size > 1").select("band", "size", F.col("least").bitwiseXOR(_order(F.col("band"))).alias("leader")),
        "near-leaders")
    return T.stored(rows.join(leaders, "band"), "near-buckets")


def _candidates(shared: DataFrame) -> DataFrame:
    """Pairs of a document and a leader that agree in a band."""
    company = shared.groupBy("doc_id").agg(F.sum("size").alias("company"))
    central = T.stored(shared.where("size > 2").join(company, "doc_id").groupBy("band").agg(
        F.max_by("doc_id", F.struct("company", "doc_id")).alias("central")), "near-central")
    led = shared.select("doc_id", "leader").unionAll(
        shared.where("size > 2").join(central, "band").select("doc_id", "central"))
    return (led.where("doc_id <> leader")
            .select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct())


def _sets(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Shingles of all paired documents, with their numbers of occurrences."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            names, texts, counts = counted(*shingles(split_words(data, bounds, SPACED_FOLDED), width))
            edges = np.searchsorted(texts, np.arange(len(rows) + 1))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), T.packed(names, edges),
                 T.packed(counts.astype(np.uint32), edges)], names=["doc_id", "names", "counts"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # What is looked up grows with the corpus, so these are sorted joins at any size.
    return T.stored(docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi").mapInArrow(
        sets, "doc_id long, names binary, counts binary").dropDuplicates(["doc_id"]), "near-shingles")


def _verified(pairs: DataFrame, known: DataFrame, least: float, weighted: bool) -> DataFrame:
    """The pairs whose sets of shingles are similar enough."""

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("names_a", "names_b", "counts_a", "counts_b")]
            keep = [similarity(*(np.frombuffer(x, t) for x, t in zip(one, (np.uint64,) * 2 + (np.uint32,) * 2)),
                               weighted) >= least for one in zip(*columns)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = [known.select(F.col("doc_id").alias(s), F.col("names").alias(f"names_{s}"),
                          F.col("counts").alias(f"counts_{s}")) for s in "ab"]
    return pairs.join(sides[0].hint("merge"), "a").join(sides[1].hint("merge"), "b").mapInArrow(similar, "a long, b long")


def _between_classes(shared: DataFrame, classes: DataFrame, known: DataFrame, least: float,
                     weighted: bool) -> DataFrame:
    """Links between documents that share a bucket but no class yet.

    Of two such documents, one at least is outside the bucket's largest class. Those
    outside ask all documents of the bucket, block by block.
    """

    def links(cell: pa.Table) -> pa.Table:
        ids, classes, asks = (cell.column(c).to_numpy().copy() for c in ("doc_id", "class_id", "asks"))
        sets = [np.frombuffer(x, np.uint64) for x in cell.column("names").to_pylist()]
        counts = [np.frombuffer(x, np.uint32) for x in cell.column("counts").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        owners, ends = np.repeat(np.arange(len(sets)), sizes), np.cumsum(sizes)
        shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
        held, found = np.zeros(len(shingle), bool), []
        for x in np.flatnonzero(asks):
            mine = shingle[ends[x] - sizes[x]:ends[x]]
            held[mine] = True
            both = np.bincount(owners[held[shingle]], minlength=len(sets))
            held[mine] = False
            other = ~asks & (classes != classes[x]) & (both > 0)
            if not weighted:
                other &= both / (sizes + sizes[x] - both) >= least
            for y in np.flatnonzero(other):
                # A link may have joined the two classes by now.
                if classes[y] != classes[x] and (not weighted or similarity(
                        sets[x], sets[y], counts[x], counts[y], True) >= least):
                    found.append((ids[x], ids[y]))
                    classes[classes == classes[y]] = classes[x]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    members = T.stored(shared.where("size > 2").join(classes, "doc_id", "left").select(
        "band", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")), "near-members")
    mixed = T.stored(members.groupBy("band", "class_id").count().groupBy("band").agg(
        F.max_by("class_id", F.struct("count", "class_id")).alias("largest"),
        F.ceil(F.sum("count") / BLOCK).alias("blocks"),
        F.ceil((F.sum("count") - F.max("count")) / BLOCK).alias("asking")).where("asking > 0"), "near-mixed")
    rows = members.join(mixed, "band")
    block = F.xxhash64("doc_id")
    asking = rows.where("class_id <> largest").select(
        "band", "doc_id", "class_id", F.lit(True).alias("asks"), F.pmod(block, F.col("asking")).alias("i"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("j"))
    asked = rows.select(
        "band", "doc_id", "class_id", F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("asking") - 1)).alias("i"),
        F.pmod(block, F.col("blocks")).alias("j"))
    return asking.unionAll(asked).join(known.hint("merge"), "doc_id").groupBy("band", "i", "j").applyInArrow(
        links, "a long, b long")


def similarity(names_a: np.ndarray, names_b: np.ndarray, counts_a: np.ndarray, counts_b: np.ndarray,
               weighted: bool = False) -> float:
    """Jaccard similarity of two sets, or probability Jaccard of their counts."""
    _, in_a, in_b = np.intersect1d(names_a, names_b, assume_unique=True, return_indices=True)
    if not weighted:
        return len(in_a) / max(1, len(names_a) + len(names_b) - len(in_a))
    both = np.zeros((2, len(names_a) + len(names_b) - len(in_a)))
    both[0, :len(names_a)] = counts_a
    both[1, in_a] = counts_b[in_b]
    both[1, len(names_a):] = np.delete(counts_b, in_b)
    a, b = both[:, in_a]
    return float(sum(1 / np.maximum(both[0] / x, both[1] / y).sum() for x, y in zip(a, b)))


def connected(pairs: DataFrame) -> DataFrame:
    """The smallest member of each member's class: ``doc_id``, ``class_id``.

    Each round, members take the smallest class among their partners, then that
    class's own class, so long chains need few rounds.
    """
    links = T.stored(pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("of"), F.col("b").alias("to")),
        F.struct(F.col("b").alias("of"), F.col("a").alias("to")))).alias("x")).select("x.*"), "near-links")
    classes = T.stored(links.groupBy(F.col("of").alias("doc_id")).agg(
        F.least(F.min("to"), F.first("of")).alias("class_id"), F.lit(True).alias("changed")), "near-classes")
    while not classes.where("changed").isEmpty():
        near = links.join(classes.select(F.col("doc_id").alias("to"), "class_id"), "to") \
            .groupBy(F.col("of").alias("doc_id")).agg(F.min("class_id").alias("near"))
        lower = classes.join(near, "doc_id").select(
            "doc_id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("next"))
        above = classes.select(F.col("doc_id").alias("next"), F.col("class_id").alias("above"))
        classes = T.stored(lower.join(above, "next").select(
            "doc_id", F.least("next", "above").alias("class_id"),
            (F.least("next", "above") < F.col("old")).alias("changed")), "near-classes")
    return classes.select("doc_id", "class_id")


def near_duplicates(docs: DataFrame, width: int = 5, least: float = 0.8, weighted: bool = False) -> DataFrame:
    """Give each document (``doc_id``, ``text``) its class of near duplicates.

    Two documents are near duplicates if their sets of ``width``-word shingles have
    a Jaccard similarity of ``least`` or more (with ``weighted``, a probability
    Jaccard similarity of the shingles' counts); classes join whatever such links
    connect. Words are runs of anything but ASCII white space, with A-Z equal to a-z.

    Returns ``doc_id`` and ``class_id``, the smallest ``doc_id`` of the class. A
    text without words is a class of its own, so is null. Rows without a ``doc_id``
    have no class and are left out. Rows that share a ``doc_id`` give one row each.
    """
    signed = T.stored(_signed(docs, width, weighted), "near-signatures")
    copies = T.stored(signed.groupBy("text_key").agg(F.min("doc_id").alias("same_as")), "near-copies")
    texts = signed.join(copies, ["text_key"]).where("doc_id = same_as").dropDuplicates(["doc_id"])
    shared = _shared(texts.select("doc_id", "bands"))
    pairs = T.stored(_candidates(shared), "near-pairs")
    sets = _sets(pairs, docs, width)
    classes = connected(_verified(pairs, sets, least, weighted))
    links = T.stored(_between_classes(shared, classes, sets, least, weighted), "near-late-links")
    if not links.isEmpty():
        classes = connected(links.unionAll(classes.select("doc_id", "class_id")))
    known = (signed.select("doc_id", "text_key").join(copies, "text_key").join(
        classes.withColumnRenamed("doc_id", "same_as"), "same_as", "left")
        .groupBy("doc_id").agg(F.min(F.coalesce("class_id", "same_as")).alias("class_id")))
    return docs.select("doc_id").where("doc_id is not null").join(known, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def without_near_duplicates(docs: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each class, and rows without one."""
    classes = near_duplicates(docs, width, least).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(classes, "doc_id", "left_anti").select(*docs.columns)
