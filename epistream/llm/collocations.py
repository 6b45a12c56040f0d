"""Phrases whose words stand together more often than their parts suggest.

The frequent phrases are found after Toivonen. A sample of the texts proposes phrases.
A full pass then counts those, and their negative border: all other phrases whose
shorter parts were proposed or are frequent words. Where a phrase of the border turns
out frequent, longer ones around it were not counted yet, so another full pass counts
just these, until no such phrase is left. The sample therefore decides how many
passes it takes, but never the result.

Passes count 64-bit names of phrases. Which phrases are proposed is told to the tasks as
a bit array of fixed size, however many there are; where two phrases share a bit, a
few more are counted than needed. A last pass writes the frequent phrases out as text
and counts them by it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistream.llm import tables as T
from epistream.llm.words import BASE, alphabet_of, mix, split_words, text_slices

#: Phrases don't reach across these characters. Spaces and tabs end words only.
PIECE_ENDS = b".,;:!?\n\v\f\r"
WORDS = alphabet_of([*PIECE_ENDS, *b" \t"], fold_case=True)
NO_LANGUAGE = "und"
LONGEST = 4

#: The set of proposed phrases takes this many bits, 16 MB, in every task.
SET_BITS = 27
#: Names are counted in so many buckets for each shuffle partition, one after the other.
BUCKETS = 4
#: One text in so many is sampled, and a phrase seen twice there is proposed.
SAMPLED = 8
PROPOSED_FROM = 2

#: The lowest bits of a phrase's name tell how many words it has.
TAG = np.uint64(7)

Member = Callable[[np.ndarray], np.ndarray]


def _tagged(names: np.ndarray, width: int) -> np.ndarray:
    return names & ~TAG | np.uint64(width - 1)


@dataclass
class Phrases:
    """The words of some texts, with names that differ by language."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    names: np.ndarray
    keys: np.ndarray
    joined: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray, languages: list[str]) -> Phrases:
        words = split_words(data, bounds, WORDS)
        texts = words.text_of_word()
        ends = np.zeros(256, dtype=bool)
        ends[list(PIECE_ENDS)] = True
        pieces = np.searchsorted(np.flatnonzero(ends[data]), words.starts) + texts
        salts = {x: int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in set(languages)}
        salt = np.array([salts[x] for x in languages], np.uint64)
        return cls(data, words.starts, words.ends, texts, words.names, _tagged(mix(words.names + salt[texts]), 1),
                   pieces[1:] == pieces[:-1])

    def longer(self, member: Member, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Where phrases of 2 and more words start whose shorter parts are all members.

        Yields their width, places and names.
        """
        keys, here = self.keys.copy(), member(self.keys)
        for width in range(2, longest + 1):
            at = np.flatnonzero(here[:-1] & here[1:] & self.joined)
            keys[at] = _tagged(mix(keys[at] * BASE + self.names[at + width - 1]), width)
            yield width, at, keys[at]
            here = np.zeros(len(keys), dtype=bool)
            here[at] = member(keys[at])

    def text(self, at: int, width: int) -> str:
        found = self.data[self.starts[at]:self.ends[at + width - 1]].tobytes()
        return b" ".join(found.lower().split()).decode()


class NameSet:
    """A set of names as a bit array: it has all its names, and rarely some others."""

    def __init__(self, names: DataFrame):
        word, bit = (F.shiftrightunsigned("name", 64 - SET_BITS + s) for s in (6, 0))
        filled = names.select(word.cast("int").alias("word"), (bit % 64).cast("int").alias("bit")) \
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
        bits = np.zeros(1 << (SET_BITS - 6), np.uint64)
        bits[filled["word"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
        self.shared = names.sparkSession.sparkContext.broadcast(bits)

    def __call__(self, names: np.ndarray) -> np.ndarray:
        place = names >> np.uint64(64 - SET_BITS)
        return self.shared.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) != 0


def _seen(docs: DataFrame, names: Callable[[Phrases], np.ndarray], least: int) -> DataFrame:
    """The names that the function finds at least ``least`` times in all texts.

    Each slice of texts sends its names packed by bucket, and a task adds up one bucket at
    a time.
    """
    width = T.shuffle_width(docs.sparkSession)
    buckets = width * BUCKETS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            found, counts = np.unique(names(Phrases.of(data, bounds, rows.column("lang").to_pylist())),
                                      return_counts=True)
            # Names are sorted, so those of a bucket stand together.
            bucket = (found >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            ends = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(buckets), pa.int32()), T.packed(found, ends), T.packed(counts.astype(np.uint32), ends)],
                names=["bucket", "names", "counts"]).filter(pa.array(np.diff(ends) > 0))

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = ((row["bucket"], row) for batch in batches for row in batch.to_pylist())
        for _, rows in groupby(parts, key=itemgetter(0)):
            found, counts = zip(*((np.frombuffer(r["names"], np.int64), np.frombuffer(r["counts"], np.uint32))
                                  for _, r in rows))
            different, which = np.unique(np.concatenate(found), return_inverse=True)
            sums = np.bincount(which, np.concatenate(counts))
            yield pa.RecordBatch.from_arrays([pa.array(different[sums >= least])], names=["name"])

    packed = docs.mapInArrow(count, "bucket int, names binary, counts binary")
    return packed.repartitionById(width, F.expr(f"bucket div {BUCKETS}").cast("int")).sortWithinPartitions("bucket") \
        .mapInArrow(total, "name long")


def frequent_phrases(docs: DataFrame, least: int, longest: int = LONGEST, sampled: int = SAMPLED) -> DataFrame:
    """All phrases of up to ``longest`` words (8 at most) that occur at least ``least`` times in their language.

    ``docs`` holds ``text`` and ``lang``, neither null. Returns ``lang``, ``phrase`` and
    ``count``, and for each language a row with a null phrase that counts all words.
    """
    words = T.stored(_seen(docs, lambda p: p.keys, least), "frequent-words")
    frequent_word = NameSet(words)

    def sample(phrases: Phrases) -> np.ndarray:
        first = frequent_word(phrases.keys)
        known = replace(phrases, joined=phrases.joined & first[1:] & first[:-1])
        return np.concatenate([names for _, _, names in known.longer(lambda x: np.ones(len(x), bool), longest)])

    proposed = _seen(docs.sample(1 / sampled, seed=1), sample, PROPOSED_FROM)
    candidates = T.stored(words.union(proposed), "proposed-phrases")
    frequent, before, member = words, None, NameSet(candidates)
    while True:
        def counted(phrases: Phrases, member: NameSet = member, before: NameSet | None = before) -> np.ndarray:
            """The phrases to count, but for those of the pass before."""
            done = np.zeros((longest + 1, len(phrases.keys)), dtype=bool)
            for width, at, _ in phrases.longer(before, longest) if before else ():
                done[width, at] = True
            return np.concatenate([names[~done[width, at]] for width, at, names in phrases.longer(member, longest)])

        found = T.stored(_seen(docs, counted, least), "frequent-phrases")
        frequent = frequent.union(found)
        failures = found.where((F.col("name").bitwiseAND(int(TAG))) < longest - 1).join(candidates, "name", "left_anti")
        if failures.isEmpty():
            break
        candidates = T.stored(candidates.union(failures), "proposed-phrases")
        before, member = member, NameSet(candidates)
    return _written_out(docs, NameSet(frequent), longest).where(F.col("phrase").isNull() | (F.col("count") >= least))


def _written_out(docs: DataFrame, member: NameSet, longest: int) -> DataFrame:
    """Count the members by their text, and all words of each language."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            languages = rows.column("lang").to_pylist()
            phrases = Phrases.of(data, bounds, languages)
            single = np.flatnonzero(member(phrases.keys))
            out: list[tuple[str, str | None, int]] = []
            for width, at, names in [(1, single, phrases.keys[single]), *phrases.longer(member, longest)]:
                known = member(names)
                _, first, counts = np.unique(names[known], return_index=True, return_counts=True)
                for place, count in zip(at[known][first].tolist(), counts.tolist()):
                    out.append((languages[phrases.texts[place]], phrases.text(place, width), count))
            totals: Counter[str] = Counter()
            for lang, size in zip(languages, np.bincount(phrases.texts, minlength=len(languages)).tolist()):
                totals[lang] += size
            out += [(lang, None, size) for lang, size in totals.items()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*out), (pa.string(), pa.string(), pa.int64()))], names=["lang", "phrase", "count"])

    return docs.mapInArrow(run, "lang string, phrase string, count long").groupBy("lang", "phrase") \
        .agg(F.sum("count").alias("count"))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, absorbed_percent: int = 80) -> DataFrame:
    """The ``most`` best collocations of 2 to 4 words in each language.

    A phrase is cut in two at each place; a cut's score is 2,000,000 times the phrase's
    count over the sum of its parts' counts, rounded down, and the weakest cut decides
    (ties: the first). Phrases with fewer than ``least`` occurrences are left out, as are
    those that lie in a longer frequent phrase with ``absorbed_percent`` of their count.

    Words are compared with A-Z in lower case. Null texts have no words, and a null
    ``lang`` counts as ``und``. Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the
    counts ``l`` and ``r`` of its parts, the language's words ``n``, and ``score``.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    counted = T.stored(frequent_phrases(texts, least), "phrase-counts")
    totals = counted.where("phrase is null").select("lang", F.col("count").alias("n"))
    known = counted.where("phrase is not null")
    phrases = known.select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words")) \
        .where(F.size("words") > 1)

    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.expr("array_join(slice(words, 1, cut), ' ')").alias("head"),
        F.expr("array_join(slice(words, cut + 1, size(words)), ' ')").alias("tail"))
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("count").alias(count)), ["lang", part])
    exact = "cast({} as decimal(20, 0))"
    score = F.expr(f"{exact.format('2000000')} * {exact.format('a')} div ({exact.format('l')} + {exact.format('r')})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("w"))

    inside = phrases.where(F.size("words") > 2).select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), w -> "
        "transform(sequence(1, size(words) - w + 1), i -> array_join(slice(words, i, w), ' '))))")).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    absorbed = F.expr(f"longer * 100BD >= a * {absorbed_percent}BD")
    kept = scored.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))

    best = Window.partitionBy("lang").orderBy(F.desc("w.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "w.l", "w.r", "n", F.col("w.score").cast("long").alias("score"))
