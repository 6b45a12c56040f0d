"""Words of many texts at once, as arrays of 64-bit names.

Texts arrive as Arrow string columns. Their bytes are split into words and
hashed with array operations, so a task never loops over words in Python. Equal
words get equal names in every task, so names can be shuffled and compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 4 << 20
PIECE_BYTES = 1 << 18
#: Places in a word whose bytes have codes of their own; later ones are derived.
PLACES = 32


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words (``inside``) and the code of each byte at each place."""

    inside: np.ndarray
    codes: np.ndarray


def alphabet_of(separators: Iterable[int], fold_case: bool) -> Alphabet:
    """Words are what lies between the given ASCII bytes."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    codes = np.random.default_rng(20).integers(1, 2**64, (PLACES, 256), dtype=np.uint64)
    if fold_case:
        codes[:, ord("A"):ord("Z") + 1] = codes[:, ord("a"):ord("z") + 1]
    return Alphabet(inside, codes)


SPACES = [*range(0x09, 0x0E), 0x20]
#: Runs of anything but ASCII white space, compared as they are.
SPACED = alphabet_of(SPACES, fold_case=False)
#: The same, with A-Z equal to a-z.
SPACED_FOLDED = alphabet_of(SPACES, fold_case=True)
#: Runs of ASCII letters, digits and all non-ASCII characters; A-Z equal a-z.
ALPHANUMERIC = alphabet_of(
    [b for b in range(0x80) if not chr(b).isalnum()], fold_case=True)


def mix(names: np.ndarray) -> np.ndarray:
    """Scramble 64-bit names so that every bit depends on all others."""
    names = (names ^ (names >> np.uint64(32))) * MULTIPLIER
    names = (names ^ (names >> np.uint64(29))) * BASE
    return names ^ (names >> np.uint64(32))


def _word_names(letters: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The name of each word, given the bytes of all words end to end.

    A byte counts by its value and its place in the word together, so words of the same
    letters in another order get other names.
    """
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    values = codes.ravel().take((place % PLACES << 8) + letters)
    if lengths.max() > PLACES:
        far = np.flatnonzero(place >= PLACES)
        values[far] = mix(values[far] + (place[far] // PLACES).astype(np.uint64) * MULTIPLIER)
    return mix(np.add.reduceat(values, starts))


@dataclass
class Words:
    """Words of consecutive texts: their names and byte ranges.

    ``first[d] : first[d + 1]`` are the words of text ``d``.
    """

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, bounds: np.ndarray, alphabet: Alphabet) -> Words:
    """Words of the texts ``data[bounds[d]:bounds[d + 1]]``."""
    size = len(data)
    inside = alphabet.inside[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < size)]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    names = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        # Whole words of about PIECE_BYTES at a time keep the arrays small.
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + PIECE_BYTES, side="right")))
        piece = slice(low, ends[upto - 1])
        names[done:upto] = _word_names(data[piece][inside[piece]], (ends - starts)[done:upto], alphabet.codes)
        done = upto
    return Words(names, starts, ends, np.searchsorted(starts, bounds))


def window_names(names: np.ndarray, width: int) -> np.ndarray:
    """The name of each ``width`` consecutive names, ``len(names) - width + 1`` in all."""
    count = len(names) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    block, length, covered = names, 1, 0
    while width:
        if width & 1:
            total = total * np.uint64(pow(int(BASE), length, 2**64)) + block[covered:covered + count]
            covered += length
        width >>= 1
        if width:
            factor = np.uint64(pow(int(BASE), length, 2**64))
            block = block[:-length] * factor + block[length:]
            length *= 2
    return mix(total)


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Positions at which a window of ``width`` words lies within one text."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    offsets = np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return np.arange(counts.sum()) + offsets


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``limit`` bytes of text.

    Yields the rows, the bytes of their texts and the texts' bounds in them. A
    null text counts as empty; a text over the limit is a slice of its own.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        if not len(texts):
            continue
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(content, dtype=np.uint8) if content else np.empty(0, np.uint8)
        row = 0
        while row < len(texts):
            upto = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
            yield (batch.slice(row, upto - row), data[bounds[row]:bounds[upto]],
                   bounds[row:upto + 1] - bounds[row])
            row = upto
