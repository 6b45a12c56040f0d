"""Recompression of word sequences into symbols that repeats share.

A text starts as a row of word names. Each round looks at neighbouring symbols
and merges them where they are equal (a run), or where the first falls in the
left and the second in the right half of the alphabet (a pair). The merged
symbol's name is computed from what it holds, and the halves from the names, so
every task in the cluster gives the same content the same symbol without a
dictionary. Inside two equal passages the parse is therefore the same, but for
a few symbols near their ends.

How near is tracked exactly: each symbol carries the range of words that decided
its extent and name. Wherever those words occur, the symbol occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from epistream.llm.words import BASE, MULTIPLIER, mix

FAR = np.int64(2**60)


@dataclass
class Symbols:
    """Symbols of several texts, with the words ``low:high`` that decided each."""

    names: np.ndarray
    texts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(names: np.ndarray, first: np.ndarray, rounds: int) -> Symbols:
    """Merge the words of texts ``names[first[d]:first[d + 1]]`` in ``rounds`` rounds.

    A stop follows each text's last word. Nothing merges with it, and whatever
    was decided by it, or by the start of a text, counts as decided by words
    infinitely far away, since the same words may stand elsewhere in mid-text.
    """
    count = len(first) - 1
    texts = np.repeat(np.arange(count), np.diff(first) + 1)
    position = np.arange(len(texts)) - texts
    stop = np.zeros(len(texts), dtype=bool)
    stop[first[1:] + np.arange(count)] = True
    symbols = np.zeros(len(texts), dtype=np.uint64)
    symbols[~stop] = names[first[0]:first[-1]]
    # Words that decided the boundary before each symbol.
    low, high = position.copy(), position.copy()
    for turn in range(rounds):
        if not len(symbols):
            break
        right = (symbols >> np.uint64(turn)) & np.uint64(1) == 1
        joined = (symbols[1:] == symbols[:-1]) | (right[1:] & ~right[:-1])
        joined &= ~(stop[1:] | stop[:-1])
        heads = np.flatnonzero(np.concatenate(([True], ~joined)))
        before, after = np.maximum(heads - 1, 0), np.minimum(heads + 1, len(symbols) - 1)
        new_low = np.minimum(np.minimum(low[before], low[heads]), low[after])
        new_high = np.maximum(np.maximum(high[before], high[heads]), high[after])
        new_low[stop[before] | (heads == 0)] = -FAR
        new_high[stop[heads]] = FAR
        sizes = np.diff(np.append(heads, len(symbols)))
        merged = symbols[heads]
        many = sizes > 1
        if many.any():
            # A merged stretch is a run of one symbol, then perhaps a run of a
            # second: its ends, length and sum fix both and their counts.
            sums = np.add.reduceat(symbols, heads)[many]
            ends = symbols[heads[many] + sizes[many] - 1]
            merged[many] = mix(mix(merged[many] * MULTIPLIER + ends) * BASE
                               + sums + sizes[many].astype(np.uint64))
        symbols, low, high = merged, new_low, new_high
        texts, stop = texts[heads], stop[heads]
    real = np.flatnonzero(~stop)
    return Symbols(symbols[real], texts[real],
                   np.minimum(low[real], low[real + 1]), np.maximum(high[real], high[real + 1]))


def excluded(symbols: Symbols, lone: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which windows of ``width`` words hold a symbol marked ``lone``.

    A window that holds all words that decided a symbol found nowhere else can
    itself be found nowhere else.
    """
    fits = lone & (symbols.high - symbols.low <= width)
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, np.maximum(symbols.high[fits] - width, 0), 1)
    np.add.at(change, symbols.low[fits] + 1, -1)
    return np.cumsum(change[:size]) > 0
