"""Removal of passages that an earlier document already holds.

A passage is a window of consecutive words. Texts are recompressed into symbols
(see ``recompression``); a window can only repeat elsewhere if every symbol in
it does, so one shuffle of symbols rules out nearly all text that is unique. The
windows that are left are compared by name in a second shuffle, which finds the
smallest document of each.

Both shuffles carry packed arrays, already reduced within each slice of
documents: a passage that a third of all documents share sends one entry for
each slice, not one for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistream.llm import tables as T
from epistream.llm.recompression import Symbols, excluded, recompress
from epistream.llm.words import SPACED, mix, split_words, text_slices, window_names, window_starts

ROUNDS = 5
#: One symbol in so many, chosen by name, is looked up. A window holds about ten.
THINNING = 3

ENTRIES = "part int, names binary, docs binary, texts binary, marks binary"
FOUND = "part int, docs binary, texts binary, marks binary"
ANSWERS = "doc_id long, text_key long, marks binary"

Settle = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _extremes(names: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest document with each entry's name."""
    order = np.argsort(names, kind="stable")
    ranked, ids = names[order], docs[order]
    heads = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    sizes = np.diff(np.append(heads, len(ranked)))
    least, most = np.empty_like(docs), np.empty_like(docs)
    least[order] = np.repeat(np.minimum.reduceat(ids, heads), sizes)
    most[order] = np.repeat(np.maximum.reduceat(ids, heads), sizes)
    return least, most


def in_other_documents(names: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose name another document has, and entries others must see."""
    least, most = _extremes(names, docs)
    return least < most, (docs == least) | (docs == most)


def in_earlier_documents(names: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose name a smaller document has, and entries others must see."""
    least, _ = _extremes(names, docs)
    return docs > least, docs == least


def _entries(settle: Settle, width: int, names: np.ndarray, docs: np.ndarray,
             texts: np.ndarray, marks: np.ndarray, turn: int) -> pa.RecordBatch | None:
    """Rows for the shuffle: open entries by name, and one row of settled ones."""
    if not len(names):
        return None
    found, needed = settle(names, docs)
    part = ((names >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)).astype(np.int64)
    ask = np.flatnonzero(needed)
    ask = ask[np.argsort(part[ask], kind="stable")]
    bounds = np.append(np.searchsorted(part[ask], np.arange(width)), len(ask))
    told = np.flatnonzero(found & ~needed)
    # The settled entries follow the open ones, without names.
    order, bounds = np.concatenate((ask, told)), np.append(bounds, len(ask) + len(told))
    name_bounds = np.minimum(bounds, len(ask))
    rows = pa.RecordBatch.from_arrays([
        pa.array([*range(width), turn % width], pa.int32()),
        T.packed(names[ask], name_bounds), T.packed(docs[order], bounds),
        T.packed(texts[order], bounds), T.packed(marks[order].astype(np.uint32), bounds),
    ], names=["part", "names", "docs", "texts", "marks"])
    return rows.filter(pa.array(np.diff(bounds) > 0))


def _numbers(batch: pa.RecordBatch, columns: dict[str, type]) -> Iterator[list[np.ndarray]]:
    for values in zip(*(batch.column(c).to_pylist() for c in columns)):
        yield [np.frombuffer(v, t) for v, t in zip(values, columns.values())]


def _answered(entries: DataFrame, settle: Settle, width: int) -> DataFrame:
    """Settle all entries of a name in one place, then gather the found ones by document."""
    owned = {"docs": np.int64, "texts": np.int64, "marks": np.uint32}

    def resolve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, settled = [], []
        for batch in batches:
            for names, *rest in _numbers(batch, {"names": np.uint64} | owned):
                opened.append((names, *rest)) if len(names) else settled.append(rest)
        if opened:
            names, *rest = (np.concatenate(x) for x in zip(*opened))
            found, _ = settle(names, rest[0])
            settled.append([x[found] for x in rest])
        if settled:
            docs, texts, marks = (np.concatenate(x) for x in zip(*settled))
            part = (mix(docs.view(np.uint64)) % np.uint64(width)).astype(np.int64)
            order = np.lexsort((docs, part))
            bounds = np.searchsorted(part[order], np.arange(width + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(width), pa.int32()), *(T.packed(x[order], bounds) for x in (docs, texts, marks))],
                names=["part", *owned]).filter(pa.array(np.diff(bounds) > 0))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := [x for batch in batches for x in _numbers(batch, owned)]:
            docs, texts, marks = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((texts, docs))
            docs, texts, marks = docs[order], texts[order], marks[order]
            heads = np.flatnonzero(np.concatenate(
                ([True], (docs[1:] != docs[:-1]) | (texts[1:] != texts[:-1]))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[heads]), pa.array(texts[heads]), T.packed(marks, np.append(heads, len(docs)))],
                names=["doc_id", "text_key", "marks"])

    return (entries.repartitionById(width, "part").mapInArrow(resolve, FOUND)
            .repartitionById(width, "part").mapInArrow(gather, ANSWERS))


def _marked(rows: pa.RecordBatch, column: str, first: np.ndarray) -> np.ndarray:
    """Marks count from each text's first item; True for the items they name."""
    out = np.zeros(first[-1], dtype=bool)
    for text, marks in enumerate(rows.column(column).to_pylist()):
        if marks:
            out[first[text] + np.frombuffer(marks, np.uint32)] = True
    return out


def _looked_up(names: np.ndarray, first: np.ndarray, width: int) -> Symbols:
    """The symbols that decide whether windows can repeat."""
    found = recompress(names, first, ROUNDS)
    keep = (found.names % np.uint64(THINNING) == 0) & (found.high - found.low <= width)
    return Symbols(found.names[keep], found.texts[keep], found.low[keep], found.high[keep])


def _symbol_bounds(symbols: Symbols, count: int) -> np.ndarray:
    return np.searchsorted(symbols.texts, np.arange(count + 1))


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every passage of ``window`` words that a smaller ``doc_id`` also holds.

    Words are runs of anything but ASCII white space, compared as they are. Every
    window is judged on the input texts, so the result doesn't depend on order.

    Returns ``docs`` with what is left in ``text``, and the counts ``n_words`` and
    ``n_removed`` (columns of these names are replaced). A text that keeps all
    its words is unchanged; otherwise removed words go with the white space after
    them. A null text has no words and stays null. Rows without a ``doc_id`` are
    neither cut nor a reason to cut others. Rows that share a ``doc_id`` never
    count as earlier than each other.
    """
    width = T.shuffle_width(docs.sparkSession)
    marks_column, key_column = T.unused_name(docs, "marks"), T.unused_name(docs, "text_key")
    keyed = docs.withColumn(key_column, F.xxhash64("text"))

    def owners(rows: pa.RecordBatch, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(rows.column(c).cast(pa.int64()).to_numpy()[texts] for c in ("doc_id", key_column))

    def with_marks(answers: DataFrame) -> DataFrame:
        # Both joins read the same columns, so Spark shuffles the texts for them once.
        answers = answers.withColumnsRenamed({"text_key": key_column, "marks": marks_column})
        return keyed.join(answers, ["doc_id", key_column], "left").select(*docs.columns, key_column, marks_column)

    def identified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.filter(batch.column("doc_id").is_valid()) for batch in batches)

    def symbols(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, (rows, data, bounds) in enumerate(text_slices(identified(batches))):
            words = split_words(data, bounds, SPACED)
            found = _looked_up(words.names, words.first, window)
            marks = np.arange(len(found.names)) - _symbol_bounds(found, len(rows))[found.texts]
            if out := _entries(in_other_documents, width, found.names,
                               *owners(rows, found.texts), marks, turn):
                yield out

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, (rows, data, bounds) in enumerate(text_slices(identified(batches))):
            words = split_words(data, bounds, SPACED)
            found = _looked_up(words.names, words.first, window)
            shared = _marked(rows, marks_column, _symbol_bounds(found, len(rows)))
            starts = window_starts(words.first, window)
            starts = starts[~excluded(found, ~shared, window, len(words.names))[starts]]
            texts = np.searchsorted(words.first, starts, side="right") - 1
            names = window_names(words.names, window)[starts]
            if out := _entries(in_earlier_documents, width, names, *owners(rows, texts),
                               starts - words.first[texts], turn):
                yield out

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            words = split_words(data, bounds, SPACED)
            change = np.zeros(len(words.names) + 1, dtype=np.int64)
            begins = np.flatnonzero(_marked(rows, marks_column, words.first))
            change[begins] += 1
            np.add.at(change, begins + window, -1)
            removed = np.cumsum(change[:-1]) > 0
            so_far = np.concatenate(([0], np.cumsum(removed)))
            lost = so_far[words.first[1:]] - so_far[words.first[:-1]]
            changed = np.flatnonzero(lost)
            left = [_rest(data, bounds[t], bounds[t + 1], *(
                x[words.first[t]:words.first[t + 1]] for x in (words.starts, words.ends, removed)))
                for t in changed]
            texts = pc.replace_with_mask(rows.column("text"), pa.array(lost > 0), pa.array(left, pa.string()))
            yield T.with_arrays(rows.drop_columns([marks_column, key_column]), text=texts,
                                n_words=np.diff(words.first), n_removed=lost)

    shared = _answered(keyed.select("doc_id", "text", key_column).mapInArrow(symbols, ENTRIES),
                       in_other_documents, width)
    repeated = _answered(with_marks(shared).mapInArrow(windows, ENTRIES), in_earlier_documents, width)
    return with_marks(repeated).mapInArrow(
        cut, T.extended(docs.schema, "text string, n_words long, n_removed long"))


def _rest(data: np.ndarray, begin: int, end: int, starts: np.ndarray, ends: np.ndarray,
          removed: np.ndarray) -> str:
    """The text ``data[begin:end]`` without removed words and the space after them."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], removed, [False]))))
    pieces, at = [], begin
    for low, high in edges.reshape(-1, 2):
        pieces.append(data[at:starts[low]])
        at = starts[high] if high < len(starts) else end
    pieces.append(data[at:end])
    return b"".join(p.tobytes() for p in pieces).decode()


def kept_words_digest(text: str = "text") -> F.Column:
    """SHA-256 of a text's words joined by single spaces."""
    single = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[ \\x09-\\x0D]+", " ")
    return F.sha2(F.trim(single), 256)
