"""Token counts without tokens.

Every merge turns two symbols into one, so a piece has as many tokens as it has
bytes, less the merges that happen. The merges are found with a heap of adjacent
pairs over a linked list; no token ids are looked up or kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epistream.llm import tables as T
from epistream.llm.pretokens import Memo, TokenizerFile, read_tokenizer, tokenizer_file


def merge_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges the list makes, always taking the leftmost pair of lowest rank."""
    size, merges = len(symbols), 0
    symbols = list(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(rank, at, at + 1) for at, pair in enumerate(zip(symbols, symbols[1:]))
            if (rank := ranks.get(pair)) is not None]
    heapify(heap)
    while heap:
        rank, left, right = heappop(heap)
        # Symbols only grow, so a pair whose rank still fits hasn't changed.
        if after[left] != right or not symbols[left] or ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merges += 1
        symbols[left] += symbols[right]
        symbols[right] = ""
        following, preceding = after[right], before[left]
        after[left] = following
        if following < size:
            before[following] = left
            if (rank := ranks.get((symbols[left], symbols[following]))) is not None:
                heappush(heap, (rank, left, following))
        if preceding >= 0 and (rank := ranks.get((symbols[preceding], symbols[left]))) is not None:
            heappush(heap, (rank, preceding, left))
    return merges


class TokenCounter:
    """Counts the tokens of texts, remembering words and pieces."""

    def __init__(self, file: TokenizerFile):
        self.file = file
        self.pieces = Memo(self._piece)
        self.units = Memo(lambda unit: sum(map(self.pieces.__getitem__, file.pieces(unit))))

    def _piece(self, piece: str) -> int:
        if piece in self.file.added:
            return 1
        symbols = self.file.symbols(piece)
        return len(symbols) - merge_count(symbols, self.file.ranks)

    def count(self, text: str) -> int:
        return sum(sum(map(self.units.__getitem__, some)) for some in self.file.units(text))


@lru_cache(maxsize=2)
def _counter(content: str) -> TokenCounter:
    return TokenCounter(tokenizer_file(content))


def with_token_count(docs: DataFrame, tokenizer_path: str, text: str = "text",
                     count: str = "n_tokens") -> DataFrame:
    """Add how many tokens each whole text has, 0 for null and empty ones.

    Counts are those of the tokenizers library without added special tokens; the
    name of a special token inside a text counts as one. A column named ``count``
    is replaced.
    """
    content = read_tokenizer(tokenizer_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(content)
        for batch in batches:
            counts = [counter.count(t) if t else 0 for t in batch.column(text).to_pylist()]
            yield T.with_arrays(batch, **{count: np.array(counts, np.int64)})

    return docs.mapInArrow(run, T.extended(docs.schema, f"`{count}` long"))
