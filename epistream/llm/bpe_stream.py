"""Byte-pair encoding and decoding as streams with bounded memory.

A merge near the end of what has been read can undo merges to its left, but only
through a chain of overlapping merges with rising ranks. The merge list bounds
how many symbols such a chain spans. Tokens that end further back than this are
final, so they are emitted while the rest of a piece is still to come, and the
encoder never holds more than a few times that many symbols.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epistream.llm import tables as T
from epistream.llm.pretokens import (
    BYTE_ALPHABET, Memo, TokenizerFile, read_tokenizer, tokenizer_file)


def sufficient_lookahead(merges: list[tuple[str, str]], word_end: str = "") -> int:
    """How many symbols after a token can still change it.

    Suppose a merge takes a token whose right neighbour has just been read. Only
    a later merge whose right part begins with that token can notice, and then
    its own left part changes, and so on. The answer is the greatest sum of left
    parts over such chains.
    """
    made = {left + right: left for left, right in merges}

    def size(token: str) -> int:
        return len(token.removesuffix(word_end)) if word_end else len(token)

    noticed: dict[str, int] = {}
    most = 0
    for left, right in reversed(merges):
        spans = size(left) + noticed.get(left, 0)
        most = max(most, spans)
        token: str | None = right
        while token:
            if noticed.get(token, 0) < spans:
                noticed[token] = spans
            token = made.get(token)
    return most


def merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Apply the merge list to a bounded number of symbols."""
    symbols, none = list(symbols), len(ranks)
    order = [ranks.get(pair, none) for pair in zip(symbols, symbols[1:])]
    while order and (rank := min(order)) < none:
        at = order.index(rank)
        symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        del order[at]
        if at:
            order[at - 1] = ranks.get((symbols[at - 1], symbols[at]), none)
        if at < len(order):
            order[at] = ranks.get((symbols[at], symbols[at + 1]), none)
    return symbols


class StreamEncoder:
    """Turns the symbols of one piece into tokens while they arrive."""

    def __init__(self, file: TokenizerFile):
        self.file = file
        self.lookahead = sufficient_lookahead(file.merges, file.word_end)
        self.limit = 2 * self.lookahead + 16
        self.pieces = Memo(self._ids)
        self.units = Memo(lambda unit: b"".join(map(self.pieces.__getitem__, file.pieces(unit))))

    def tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        held: list[str] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) > self.limit:
                # The last symbol waits: it may carry the word's end.
                end, stable = 0, len(held) - 1 - self.lookahead
                for token in merged(held[:-1], self.file.ranks):
                    if end + len(token) > stable:
                        break
                    end += len(token)
                    yield token
                held = held[end:]
        yield from merged(held, self.file.ranks)

    def _ids(self, piece: str) -> bytes:
        if piece in self.file.added:
            return array("i", [self.file.added[piece]]).tobytes()
        tokens = self.tokens(self.file.symbols(piece))
        return array("i", [self.file.vocabulary[t] for t in tokens]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        return b"".join(b"".join(map(self.units.__getitem__, some)) for some in self.file.units(text))


class StreamDecoder:
    """Turns ids back into text, holding only the bytes of an unfinished character.

    Files with a byte-level decoder give the encoded text. Others name no decoder;
    their tokens are written out with a space between them.
    """

    def __init__(self, file: TokenizerFile):
        alphabet = {c: b for b, c in enumerate(BYTE_ALPHABET)}
        names = {i: t for t, i in file.vocabulary.items()} | {i: t for t, i in file.added.items()}
        self.spaced = not file.byte_level_decoder
        self.spell = [b""] * (max(names) + 1)
        for i, token in names.items():
            self.spell[i] = token.encode() if self.spaced or i in file.added.values() \
                else bytes(map(alphabet.__getitem__, token))

    def text(self, ids: np.ndarray, step: int = 1 << 16) -> Iterator[str]:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        joint = b" " if self.spaced else b""
        for at in range(0, len(ids), step):
            data = joint.join(map(self.spell.__getitem__, ids[at:at + step].tolist()))
            yield machine.decode((joint if at else b"") + data)
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def _encoder(content: str) -> StreamEncoder:
    return StreamEncoder(tokenizer_file(content))


@lru_cache(maxsize=2)
def _decoder(content: str) -> StreamDecoder:
    return StreamDecoder(tokenizer_file(content))


def encoded(docs: DataFrame, tokenizer_path: str, text: str = "text",
            ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array.

    The ids are those of the tokenizers library without added special tokens;
    names of special tokens inside a text become their ids. A null or empty text
    has no ids. A column named ``ids`` is replaced.
    """
    content = read_tokenizer(tokenizer_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content)
        for batch in batches:
            for rows in _steps(batch):
                each = [encoder.encode(t or "") for t in rows.column(text).to_pylist()]
                bounds = np.cumsum([0, *map(len, each)]) // 4
                flat = pa.array(np.frombuffer(b"".join(each), np.int32))
                yield T.with_arrays(rows, **{ids: pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), flat)})

    return docs.mapInArrow(run, T.extended(docs.schema, f"`{ids}` array<int>"))


def decoded(encoded_docs: DataFrame, tokenizer_path: str, ids: str = "token_ids",
            text: str = "decoded_text") -> DataFrame:
    """Add the text that the library's decoder gives for the ids, special tokens included.

    Null ids count as none and give an empty text. A column named ``text`` is replaced.
    """
    content = read_tokenizer(tokenizer_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(content)
        for batch in batches:
            for rows in _steps(batch):
                column = rows.column(ids)
                texts = ["".join(decoder.text(column[i].values.to_numpy(zero_copy_only=False)))
                         if column[i].is_valid else "" for i in range(len(rows))]
                yield T.with_arrays(rows, **{text: pa.array(texts, pa.string())})

    return encoded_docs.mapInArrow(run, T.extended(encoded_docs.schema, f"`{text}` string"))


def _steps(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A few hundred rows at a time, so that results don't pile up."""
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)
