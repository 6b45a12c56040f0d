"""Token ids of a corpus as binary blocks with compact document boundaries.

Documents are laid out in ascending order of their ids. A block holds the token
ids of consecutive documents end to end, in two or four bytes each, and the ends
of its documents as an Elias-Fano sequence: the low bits of every end as they
are, the high bits in unary. That takes about two bits and the low bits for each
document, and one rank directory entry for each 512 documents makes any end a
short scan away. Blocks are rows of a Parquet table, so Spark commits, lists and
reads them on any storage. Each block says how many ids its partition holds before
it, so positions in the whole corpus need only one sum for each partition.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistream.llm import tables as T
from epistream.llm.pretokens import Memo, TokenizerFile, read_tokenizer, tokenizer_file

SAMPLE = 512
BLOCK_TOKENS = 1 << 21
BLOCKS = ("part int, before long, n_docs long, n_tokens long, id_bytes int, "
          "ids binary, doc_ids binary, low_width int, low binary, high binary, samples binary")


@dataclass
class EliasFano:
    """A rising sequence of whole numbers in near-minimal space."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count, last = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (last // max(count, 1)).bit_length() - 1)
        low = values & ((1 << width) - 1)
        bits = (low[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=np.uint8)
        high[ones] = 1
        return cls(count, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLE].astype(np.uint32))

    def select(self, index: int) -> int:
        """The value at ``index``: a scan of the high bits from the nearest sample."""
        at = int(self.samples[index // SAMPLE])
        wanted, byte = index % SAMPLE + 1, at // 8
        bits = np.unpackbits(self.high[byte:byte + 1], bitorder="little")
        bits[:at % 8] = 0
        while (found := int(bits.sum())) < wanted:
            wanted -= found
            byte += 1
            bits = np.unpackbits(self.high[byte:byte + 1], bitorder="little")
        one = byte * 8 + int(np.flatnonzero(bits)[wanted - 1])
        return ((one - index) << self.low_width) | int(self._low(index, index + 1)[0])

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((ones - np.arange(self.count)) << self.low_width) | self._low(0, self.count)

    def _low(self, start: int, end: int) -> np.ndarray:
        first, last = start * self.low_width, end * self.low_width
        bits = np.unpackbits(self.low[first // 8:(last + 7) // 8], bitorder="little")
        bits = bits[first % 8:first % 8 + last - first].reshape(end - start, self.low_width)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_width, dtype=np.int64))


class LibraryEncoder:
    """The tokenizers library's ids, asked for once for each piece of text.

    The pieces are already cut and normalised, so its merging model gets them directly.
    """

    def __init__(self, file: TokenizerFile):
        self.file, self.model = file, file.tokenizer().model
        self.dtype = np.uint16 if max(*file.vocabulary.values(), *file.added.values()) < 1 << 16 else np.uint32
        self.letter = np.dtype(self.dtype).char
        self.pieces = Memo(self._ids)
        self.units = Memo(self._unit_ids)

    def _unit_ids(self, unit: str) -> bytes:
        pieces = self.file.pieces(unit)
        return self.pieces[pieces[0]] if len(pieces) == 1 else b"".join([self.pieces[p] for p in pieces])

    def _ids(self, piece: str) -> bytes:
        if piece in self.file.added:
            ids = [self.file.added[piece]]
        else:
            ids = [token.id for token in self.model.tokenize(self.file.spelled(piece))]
        return array(self.letter, ids).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(b"".join(map(self.units.__getitem__, some)) for some in self.file.units(text))


@lru_cache(maxsize=2)
def _encoder(content: str) -> LibraryEncoder:
    return LibraryEncoder(tokenizer_file(content))


def write_token_blocks(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None,
                       block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the token ids of all documents to ``folder`` in ascending ``doc_id`` order.

    ``end_id`` follows each document's ids. Null texts count as empty; rows
    without a ``doc_id`` are not written; rows that share one stand side by side.
    """
    content = read_tokenizer(tokenizer_path)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content)
        end = b"" if end_id is None else encoder.dtype(end_id).tobytes()
        part = before = size = 0
        ids: list[bytes] = []
        owners: list[int] = []

        def block() -> pa.RecordBatch:
            lengths = np.array([len(i) for i in ids], np.int64) // encoder.dtype().itemsize
            ends = EliasFano.of(np.cumsum(lengths))
            row = [part, before, len(owners), int(lengths.sum()), encoder.dtype().itemsize,
                   b"".join(ids), np.array(owners, np.int64).tobytes(), ends.low_width,
                   ends.low.tobytes(), ends.high.tobytes(), ends.samples.tobytes()]
            ids.clear()
            owners.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, types)], names=names)

        for batch in batches:
            for part, owner, text in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "text"))):
                ids.append(encoder.encode(text or "") + end)
                owners.append(owner)
                size += len(ids[-1])
                if size >= block_tokens * encoder.dtype().itemsize:
                    yield block()
                    before, size = before + size // encoder.dtype().itemsize, 0
        if owners:
            yield block()

    names, kinds = zip(*(f.split() for f in BLOCKS.split(", ")))
    types = [{"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[k] for k in kinds]
    width = T.shuffle_width(docs.sparkSession)
    (docs.where("doc_id is not null").select("doc_id", "text")
     .repartitionByRange(width, "doc_id").sortWithinPartitions("doc_id")
     .select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(blocks, BLOCKS).write.parquet(folder))


def read_token_blocks(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents of a folder of blocks: where their ids start, how many, and which.

    ``start`` counts the ids of all documents before this one in the corpus and
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers. The
    ``token_ids`` themselves are left out on request.
    """
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    # One row for each partition that wrote blocks, so few that one task can add them up.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("part_start"))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = np.frombuffer(b["ids"], np.uint16 if b["id_bytes"] == 2 else np.uint32)
                ends = EliasFano(b["n_docs"], b["low_width"], *(
                    np.frombuffer(b[c], t) for c, t in
                    (("low", np.uint8), ("high", np.uint8), ("samples", np.uint32)))).values()
                starts = np.concatenate(([0], ends[:-1]))
                ids = ids.astype("<u4")
                columns = {
                    "doc_id": pa.array(np.frombuffer(b["doc_ids"], np.int64)),
                    "start": pa.array(b["part_start"] + b["before"] + starts),
                    "n_tokens": pa.array(ends - starts),
                    "ids_crc32": pa.array([crc32(ids[s:e]) for s, e in zip(starts, ends)], pa.int64())}
                if with_ids:
                    columns["token_ids"] = pa.ListArray.from_arrays(
                        pa.array(np.append(starts, len(ids)), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * with_ids
    return blocks.join(F.broadcast(parts), "part").mapInArrow(documents, schema)


def look_up_documents(spark: SparkSession, folder: str, doc_ids: Iterable[int]) -> DataFrame:
    """The ``doc_id`` and ``token_ids`` of the requested documents only.

    Their ends are selected one by one, so no block's boundaries are decoded as a whole.
    """
    wanted = np.unique(np.array(list(doc_ids), np.int64))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                owners = np.frombuffer(b["doc_ids"], np.int64)
                places = np.flatnonzero(np.isin(owners, wanted))
                if not len(places):
                    continue
                ids = np.frombuffer(b["ids"], np.uint16 if b["id_bytes"] == 2 else np.uint32)
                ends = EliasFano(b["n_docs"], b["low_width"], *(
                    np.frombuffer(b[c], t) for c, t in
                    (("low", np.uint8), ("high", np.uint8), ("samples", np.uint32))))
                found = [ids[ends.select(p - 1) if p else 0:ends.select(p)].astype(np.int32) for p in places.tolist()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(owners[places]), "token_ids": pa.array(found, pa.list_(pa.int32()))})

    return spark.read.schema(BLOCKS).parquet(folder).mapInArrow(documents, "doc_id long, token_ids array<int>")
