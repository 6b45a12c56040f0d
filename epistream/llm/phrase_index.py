"""A positional inverted index over a corpus, and phrase search in it.

Documents are indexed in segments of a few megabytes: for each term, the
ascending positions at which it stands. A phrase is looked up in a segment from
its rarest term on: that term's positions, shifted to where the phrase would
start, are intersected with the shifted positions of the next rarest term, and
so on. Most phrases end at a term that the segment lacks.

The index is a table and is never moved; phrases travel to it in blocks of
bounded size, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistream.llm import tables as T
from epistream.llm.words import ALPHANUMERIC, split_words, text_slices, window_starts

INDEX = ("part int, segment int, doc_ids array<long>, first_words binary, "
         "terms binary, bounds binary, positions binary")
MATCHES = "part int, segment int, place int, doc_id long, n_words long, hits array<int>, items array<string>"
BLOCK_WORDS = 1 << 20
#: Positions of rarest terms that are tried at once.
CANDIDATES = 1 << 20


def build_index(docs: DataFrame) -> DataFrame:
    """Index ``doc_id`` and ``text``, once, in the shared checkpoint folder.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    equal to a-z. A null or empty text has no terms but is part of the index.
    """

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for segment, (rows, data, bounds) in enumerate(text_slices(batches)):
            words = split_words(data, bounds, ALPHANUMERIC)
            order = np.argsort(words.names, kind="stable")
            terms, begins = np.unique(words.names[order], return_index=True)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()),
                "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "first_words": [words.first.astype(np.int64).tobytes()], "terms": [terms.tobytes()],
                "bounds": [np.append(begins, len(order)).astype(np.int64).tobytes()],
                "positions": [order.astype(np.uint32).tobytes()]})

    return T.stored(docs.select("doc_id", "text").mapInArrow(segments, INDEX), "phrase-index")


@dataclass
class Phrases:
    """Different windows ``starts[i] : starts[i] + sizes[i]`` of ``names``.

    The items that hold window ``i`` are ``owners[bounds[i]:bounds[i + 1]]``, as places in ``items``.
    """

    names: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray
    items: list[str]


def phrase_blocks(items: DataFrame, width: int, most: int = BLOCK_WORDS) -> Iterator[Phrases]:
    """The windows of ``width`` terms of all items, in blocks of about ``most`` terms.

    An item with fewer terms is one window; one without terms has none.
    """
    held: list[tuple[str, np.ndarray]] = []

    def block() -> Phrases:
        names = np.concatenate([n for _, n in held])
        first = np.cumsum([0, *(len(n) for _, n in held)])
        short = np.flatnonzero(np.diff(first) < width)
        whole = window_starts(first, width)
        starts = np.concatenate((whole, first[short]))
        sizes = np.concatenate((np.full(len(whole), width), np.diff(first)[short]))
        owners = np.searchsorted(first, starts, side="right") - 1
        # Windows as rows of equal width: their size, then their terms.
        rows = np.zeros((len(starts), width + 1), np.uint64)
        rows[:, 0] = sizes
        for offset in range(width):
            inside = offset < sizes
            rows[inside, offset + 1] = names[starts[inside] + offset]
        _, once, same = np.unique(rows.view(f"V{8 * (width + 1)}").ravel(), return_index=True, return_inverse=True)
        pairs = np.unique(np.stack((same, owners), 1), axis=0)
        return Phrases(names, starts[once], sizes[once], pairs[:, 1],
                       np.searchsorted(pairs[:, 0], np.arange(len(once) + 1)), [i for i, _ in held])

    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    for item, text in rows.toLocalIterator():
        data = np.frombuffer((text or "").encode(), np.uint8)
        names = split_words(data, np.array([0, len(data)]), ALPHANUMERIC).names
        if len(names):
            held.append((item, names))
        if sum(len(n) for _, n in held[-1:]) and sum(len(n) for _, n in held) >= most:
            yield block()
            held.clear()
    if held:
        yield block()


class Segment:
    """Postings of one segment, ready to be intersected."""

    def __init__(self, row: dict):
        self.first = np.frombuffer(row["first_words"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.bounds = np.frombuffer(row["bounds"], np.int64)
        self.positions = np.frombuffer(row["positions"], np.uint32).astype(np.int64)
        self.span = self.first[-1] + 1
        # Postings in one rising sequence: term number, then position.
        self.postings = np.repeat(np.arange(len(self.terms)), np.diff(self.bounds)) * self.span + self.positions

    def matches(self, phrases: Phrases, slack: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Phrases found, and the position at which each begins, in parts of bounded size.

        With ``slack``, every term may stand so many words before or after its
        place in the phrase, as seen from the rarest one.
        """
        if not len(self.terms) or not len(phrases.starts):
            return
        term = np.searchsorted(self.terms, phrases.names).clip(max=len(self.terms) - 1)
        count = np.where(self.terms[term] == phrases.names, np.diff(self.bounds)[term], 0)
        widest = int(phrases.sizes.max())
        offsets = np.arange(widest)
        inside = offsets < phrases.sizes[:, None]
        at = np.where(inside, phrases.starts[:, None] + offsets, phrases.starts[:, None])
        counts = np.where(inside, count[at], np.iinfo(np.int64).max)
        alive = np.flatnonzero(counts.min(axis=1) > 0)
        ranked = np.argsort(counts[alive], axis=1, kind="stable")
        rarest = term[at[alive, ranked[:, 0]]]
        size = phrases.sizes[alive]
        tried = np.cumsum(np.append(0, self.bounds[rarest + 1] - self.bounds[rarest]))
        for low in range(0, int(tried[-1]), CANDIDATES):
            candidate = np.arange(low, min(low + CANDIDATES, int(tried[-1])))
            which = np.searchsorted(tried, candidate, side="right") - 1
            begin = self.positions[self.bounds[rarest][which] + candidate - tried[which]] - ranked[which, 0]
            text = np.searchsorted(self.first, begin, side="right") - 1
            fits = (begin >= 0) & (begin + size[which] <= self.first[(text + 1).clip(0, len(self.first) - 1)])
            which, begin = which[fits], begin[fits]
            for turn in range(1, widest):
                place = ranked[which, turn]
                needed = place < size[which]
                wanted = term[at[alive[which], place]] * self.span
                found = np.searchsorted(self.postings, wanted + np.maximum(begin + place - slack, 0))
                near = self.postings[found.clip(max=len(self.postings) - 1)]
                good = ~needed | ((found < len(self.postings)) & (near <= wanted + begin + place + slack))
                which, begin = which[good], begin[good]
            yield alive[which], begin


def search(index: DataFrame, items: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """Find every window of ``width`` terms of ``items`` (``item_id``, ``text``) in the index.

    Returns a row for each indexed document: ``doc_id``, ``n_words``, the positions
    of all words inside matches (``hits``) and the ids of the items found, as
    sorted strings (``items``). ``slack`` asks for proximity matches instead of
    exact phrases. An item without an id is named by the empty string.
    """

    def look_up(phrases: Phrases):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number in range(len(batch)):
                    row = batch.slice(number, 1).to_pylist()[0]
                    segment = Segment(row)
                    change = np.zeros(segment.first[-1] + 1, np.int64)
                    pairs = np.empty((0, 2), np.int64)
                    for found, begin in segment.matches(phrases, slack):
                        np.add.at(change, begin, 1)
                        np.add.at(change, begin + phrases.sizes[found], -1)
                        text = np.searchsorted(segment.first, begin, side="right") - 1
                        pairs = np.unique(np.concatenate((pairs, np.stack((text, found), 1))), axis=0)
                    hits = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                    count = len(row["doc_ids"])
                    bounds = np.searchsorted(hits, segment.first)
                    items: list[set[str]] = [set() for _ in range(count)]
                    for one, window in pairs:
                        owners = phrases.owners[phrases.bounds[window]:phrases.bounds[window + 1]]
                        items[one].update(phrases.items[owner] for owner in owners)
                    local = hits - np.repeat(segment.first[:-1], np.diff(bounds))
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([row["part"]] * count, pa.int32()),
                        "segment": pa.array([row["segment"]] * count, pa.int32()),
                        "place": pa.array(range(count), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "n_words": np.diff(segment.first),
                        "hits": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                         pa.array(local, pa.int32())),
                        "items": pa.array(map(list, items), pa.list_(pa.string()))})
        return run

    none = Phrases(*(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int64)), np.zeros(1, np.int64), [])
    blocks = list(phrase_blocks(items, width)) or [none]
    found = index.mapInArrow(look_up(blocks[0]), MATCHES)
    for phrases in blocks[1:]:
        found = found.unionAll(index.mapInArrow(look_up(phrases), MATCHES))
    if len(blocks) > 1:
        found = found.groupBy("part", "segment", "place").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"))
    return found.select("doc_id", "n_words", F.array_distinct("hits").alias("hits"),
                        F.array_sort(F.array_distinct("items")).alias("items"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents that hold no window of ``width`` terms of a benchmark item.

    Rows without a ``doc_id`` can't be told apart, so they stay.
    """
    found = search(build_index(docs), benchmark, width).where(F.size("hits") > 0)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
