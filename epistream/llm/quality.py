"""Quality rules and an isolation forest on their statistics.

Fixed rules reject texts that are too short or mostly repeat themselves. An
isolation forest judges the rest: it splits documents at random by their rule
statistics, and the fewer splits it takes to part a document from those known to
be good, the odder the document. How odd is too odd is read off labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistream.llm import tables as T
from epistream.llm.words import SPACED, alphabet_of, mix, split_words, text_slices, window_names, window_starts

SYMBOLS = b"#*$%&|<>"
LINES = alphabet_of([0x0A], fold_case=False)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Labelled rows that the forest is fitted to and calibrated on, chosen by a hash of their ids.
MOST_LABELS = 20_000


def _within(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each range ``bounds[i]:bounds[i + 1]``."""
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _again(names: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names that occur more than once in their text, and those that occurred before."""
    keys = mix(names ^ mix(texts.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, many = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    many[order[1:]] = same
    many[order[:-1]] |= same
    return many, later


def statistics(data: np.ndarray, bounds: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The rule counts of each text, and what the forest looks at."""
    words, lines = split_words(data, bounds, SPACED), split_words(data, bounds, LINES)
    letters = (data & 0xC0) != 0x80
    symbols = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, words.starts, 1)
    np.add.at(edge, words.ends, -1)
    n_words = np.diff(words.first)

    starts = window_starts(words.first, 5)
    many, _ = _again(window_names(words.names, 5)[starts],
                     np.searchsorted(words.first, starts, side="right") - 1)
    change = np.zeros(len(words.names) + 1, np.int64)
    change[starts[many]] += 1
    np.add.at(change, starts[many] + 5, -1)

    spoken = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    _, later = _again(lines.names, lines.text_of_word())
    counts = {
        "n_words": n_words, "word_chars": _within(letters & (np.cumsum(edge[:-1]) > 0), bounds),
        "n_symbols": _within(symbols, bounds), "n_dup_lines": _within(later & spoken, lines.first),
        "n_repeat_words": _within(np.cumsum(change[:-1]) > 0, words.first)}
    doubled = np.zeros(len(words.names), bool)
    doubled[1:] = (words.names[1:] == words.names[:-1]) & (words.text_of_word()[1:] == words.text_of_word()[:-1])
    total = np.maximum(n_words, 1)
    shares = np.stack([
        counts["n_symbols"] / np.maximum(counts["word_chars"], 1),
        counts["n_dup_lines"] / np.maximum(np.diff(lines.first), 1),
        counts["n_repeat_words"] / total, _within(doubled, words.first) / total], axis=1)
    return counts, np.sqrt(shares)


def breaks_rules(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than ten words, or over a fifth of them in repeated five-word windows."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


@dataclass
class IsolationForest:
    """Random trees as arrays of nodes, and the score above which a row is odd.

    ``below`` is a node's first child, the second follows it; leaves have none.
    """

    column: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    length: np.ndarray
    roots: np.ndarray
    usual: float
    threshold: float = 1.0

    @classmethod
    def fit(cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 200,
            sample: int = 256, depth: int = 12, seed: int = 7) -> IsolationForest:
        """Grow trees on ``rows``, cutting the whole space from ``low`` to ``high``.

        Space that no row uses is cut off early, so what falls there has short paths.
        """
        draw = np.random.default_rng(seed)
        sample, nodes, roots = min(sample, len(rows)), [], []
        for _ in range(trees):
            roots.append(len(nodes))
            nodes.append(None)
            open_nodes = [(roots[-1], rows[draw.choice(len(rows), sample, replace=False)], low, high, 0)]
            while open_nodes:
                node, own, least, most, level = open_nodes.pop()
                wide = np.flatnonzero(least < most)
                if len(own) < 2 or level == depth or not len(wide):
                    nodes[node] = (0, 0.0, -1, level + _path(len(own)))
                    continue
                column = draw.choice(wide)
                cut = draw.uniform(least[column], most[column])
                nodes[node] = (column, cut, len(nodes), 0.0)
                left, upto, since = own[:, column] < cut, most.copy(), least.copy()
                upto[column] = since[column] = cut
                open_nodes += [(len(nodes), own[left], least, upto, level + 1),
                               (len(nodes) + 1, own[~left], since, most, level + 1)]
                nodes += [None, None]
        return cls(*map(np.array, zip(*nodes)), np.array(roots), depth + _path(sample))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The closer to 1, the fewer cuts part a row from the fitted ones."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            while (inner := self.below[node] >= 0).any():
                right = rows[every, self.column[node]] >= self.cut[node]
                node = np.where(inner, self.below[node] + right, node)
            total += self.length[node]
        return 2.0 ** (-total / len(self.roots) / self.usual)


def _path(count: int) -> float:
    """The mean path length of an unsuccessful search among ``count`` rows."""
    return 0.0 if count < 2 else 2 * (np.log(count - 1) + 0.5772156649) - 2 * (count - 1) / count


def fitted_forest(docs: DataFrame, labels: DataFrame, good_weight: float = 10,
                  most: int = MOST_LABELS) -> IsolationForest | None:
    """Fit to labelled documents; None where fewer than twenty are good.

    Every other good document grows the trees, in the space that all labelled
    documents span. The rest and the bad ones set the threshold, where losing a share
    of good documents counts ``good_weight`` times as much as keeping one of bad.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            counts, shares = statistics(data, bounds)
            keep = pa.array(~breaks_rules(counts))
            yield pa.RecordBatch.from_pydict({
                "quality": rows.column("quality").cast(pa.int32()), "doc_id": rows.column("doc_id").cast(pa.int64()),
                "shares": pa.array(list(shares), pa.list_(pa.float64()))}).filter(keep)

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(measure, "quality int, doc_id long, shares array<double>")
            .orderBy(F.xxhash64("doc_id"), "shares").limit(most).toArrow())
    good = rows["quality"].to_numpy() > 0
    if good.sum() < 20:
        return None
    shares = np.array(rows["shares"].to_pylist())
    forest = IsolationForest.fit(shares[good][::2], shares.min(0), shares.max(0))
    forest.threshold = calibrated(forest.scores(shares[good][1::2]), forest.scores(shares[~good]), good_weight)
    return forest


def calibrated(good: np.ndarray, bad: np.ndarray, good_weight: float) -> float:
    """The score above which the share of bad rows outweighs that of good ones the most."""
    scores = np.unique(np.concatenate((good, bad)))
    lost, caught = (1 - np.searchsorted(np.sort(x), scores, side="right") / max(len(x), 1) for x in (good, bad))
    return float(scores[np.argmax(caught * bool(len(bad)) - good_weight * lost)])


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the rule counts, ``base_failed`` and ``kept`` to each document.

    Words are runs of anything but ASCII white space. A null text has none, and
    so fails. Without twenty good labelled documents only the fixed rules count.
    Columns with the names of the added ones are replaced.
    """
    forest = fitted_forest(docs, labels)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            counts, shares = statistics(data, bounds)
            failed = breaks_rules(counts)
            odd = forest.scores(shares) > forest.threshold if forest else np.zeros(len(rows), bool)
            yield T.with_arrays(rows, **{c: counts[c].astype(np.int64) for c in COUNTS},
                                base_failed=failed, kept=~failed & ~odd)

    added = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean"
    return docs.mapInArrow(judge, T.extended(docs.schema, added))
