"""Find stretches of text that repeat the same few words over and over.

A run is a stretch of words with a smallest period ``q`` that holds at least ``REPEATS``
periods and cannot be made longer. Words become numbers, and the texts of a batch are
searched as one row of numbers with a mark of its own after each text.

Every run contains ``REPEATS`` neighbours on the grid 0, q, 2q, ..., so equal words there
point to all candidates, for n log n comparisons over all periods. How far a candidate
reaches is the length that two suffixes (and two prefixes) have in common. To look that up, only
suffixes that start on a difference cover are sorted: of any two positions, some equal
shift of less than ``PERIOD`` words brings both onto the cover. Words are compared up to
there; the rest is a minimum over the neighbours in sorted order, from a sparse table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile("[^ \t-\r]+")
REPEATS, SHORTEST = 4, 6
#: The differences of these numbers give every number below PERIOD.
COVER, PERIOD = np.array([0, 1, 3, 13, 32, 36, 43, 52]), 57
#: Words that are searched at once; a longer text is searched alone.
BATCH_WORDS = 500_000


class CommonPrefixes:
    """How many words the suffixes at any two positions of ``words`` have in common."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.words = np.concatenate([words, -1 - np.arange(2 * PERIOD)])  # no two of these are equal
        residue = np.full(PERIOD, -1)
        residue[COVER] = np.arange(len(COVER))
        self.shift = np.zeros((PERIOD, PERIOD), np.int64)
        for a in range(PERIOD):
            for b in range(PERIOD):
                self.shift[a, b] = next(s for s in range(PERIOD) if residue[(a + s) % PERIOD] >= 0 and residue[(b + s) % PERIOD] >= 0)
        # Sampled positions, residue by residue, so that the next sample of a chain is its neighbour.
        per_residue = -(-(n + PERIOD) // PERIOD)
        starts = COVER[:, None] + PERIOD * np.arange(per_residue)
        self.slot = lambda at: residue[at % PERIOD] * per_residue + at // PERIOD
        self.order(starts, per_residue)

    def order(self, starts: np.ndarray, per_residue: int) -> None:
        """Sort the sampled suffixes by their first block, then by twice as many blocks each time."""
        padded = np.concatenate([self.words, -1 - 2 * PERIOD - np.arange(2 * PERIOD)])
        blocks = np.lib.stride_tricks.sliding_window_view(padded, PERIOD)[starts.reshape(-1)]
        raw = np.ascontiguousarray((blocks + 2**31).astype(">u4")).view(f"V{4 * PERIOD}").reshape(-1)
        _, rank = np.unique(raw, return_inverse=True)
        levels, width = [rank.reshape(starts.shape)], 1
        while levels[-1].max() + 1 < starts.size and width < per_residue:
            later = np.full(starts.shape, -1)
            later[:, :-width] = levels[-1][:, width:]
            _, rank = np.unique(levels[-1] * (starts.size + 1) + later + 1, return_inverse=True)
            levels.append(rank.reshape(starts.shape))
            width *= 2
        self.rank = levels[-1].reshape(-1)
        by_rank = np.argsort(self.rank, kind="stable")
        left, right = by_rank[:-1], by_rank[1:]
        common = np.zeros(len(left), np.int64)
        for level in range(len(levels) - 1, -1, -1):  # whole blocks that neighbours share
            ranks = np.append(levels[level].reshape(-1), [-1, -2])
            at = [np.where(side % per_residue + common < per_residue, side + common, ranks.size - 2 + i) for i, side in enumerate((left, right))]
            common += np.where(ranks[at[0]] == ranks[at[1]], 2**level, 0)
        flat = starts.reshape(-1)
        shared = common * PERIOD + self.scan(flat[left] + common * PERIOD, flat[right] + common * PERIOD, np.full(len(left), PERIOD))
        self.least = [shared]
        while 2 ** len(self.least) <= len(shared):
            half, last = 2 ** (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def scan(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, compared one by one, ``most`` at the most."""
        common, going, end = np.zeros(len(a), np.int64), np.arange(len(a)), len(self.words) - 1
        for step in range(int(most.max(initial=0))):
            left, right = a[going] + step, b[going] + step
            going = going[(step < most[going]) & (left < end) & (right < end) & (self.words[np.minimum(left, end)] == self.words[np.minimum(right, end)])]
            if not len(going):
                break
            common[going] += 1
        return common

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words of the suffixes at ``a`` and ``b``, which differ."""
        shift = self.shift[a % PERIOD, b % PERIOD]
        common = self.scan(a, b, shift)
        left, right = self.rank[self.slot(a + shift)], self.rank[self.slot(b + shift)]
        low, high = np.minimum(left, right), np.maximum(left, right)
        level = np.frexp(np.maximum(high - low, 1).astype(float))[1] - 1
        rest = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            of = np.flatnonzero(level == k)
            rest[of] = np.minimum(self.least[k][low[of]], self.least[k][high[of] - 2**k])
        return np.where(common == shift, common + rest, common)


def candidates(words: np.ndarray, text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid positions and periods at which ``REPEATS`` neighbours on the grid are equal, some at a time."""
    places, periods, size = [], [], 0
    for period in range(1, longest // REPEATS + 1):
        grid = words[::period]
        same = grid[1:] == grid[:-1]
        found = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * period
        found = found[text[found] == text[found + (REPEATS - 1) * period]]
        places.append(found)
        periods.append(np.full(len(found), period))
        size += len(found)
        if size > BATCH_WORDS:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, size = [], [], 0
    if size:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, lengths: np.ndarray) -> pd.DataFrame:
    """All runs (text, start, length, period) in texts that lie one after the other in ``words``.

    ``start`` counts from the beginning of the text; the rows are sorted by text, start and period.
    """
    text = np.repeat(np.arange(len(lengths)), lengths + 1)
    row, ends, longest = np.empty(len(text), np.int64), np.cumsum(lengths + 1) - 1, int(lengths.max(initial=0))
    inside = np.ones(len(row), bool)
    inside[ends] = False
    row[inside], row[ends] = words, words.max(initial=0) + 1 + np.arange(len(ends))
    suspect = np.zeros(len(lengths), bool)
    for at, _ in candidates(row, text, longest):
        suspect[text[at]] = True
    row, text, lengths = row[suspect[text]], text[suspect[text]], lengths[suspect]
    columns = ["text", "start", "length", "period"]
    if not len(row):
        return pd.DataFrame(columns=columns, dtype=np.int64)
    ahead, behind, runs = CommonPrefixes(row), CommonPrefixes(row[::-1]), []
    for at, period in candidates(row, text, int(lengths.max())):
        before = behind(len(row) - at, len(row) - at - period)
        found = np.stack([text[at], at - before, before + period + ahead(at, at + period), period], axis=1)
        runs.append(np.unique(found[found[:, 2] >= np.maximum(SHORTEST, REPEATS * period)], axis=0))
    # A stretch is also found with multiples of its period; the smallest comes first.
    runs = pd.DataFrame(np.concatenate(runs), columns=columns).sort_values(columns).drop_duplicates(columns[:3])
    first = pd.Series(np.cumsum(lengths + 1) - lengths - 1, np.flatnonzero(suspect))
    runs["start"] -= runs["text"].map(first)
    return runs.sort_values(["text", "start", "period"], ignore_index=True)


def search(texts: list[str]) -> tuple[list[list[dict]], list[str]]:
    """The runs of each text, and each text with every run cut down to its first period."""
    split = [WORD.findall(text) for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    words = np.array(list(chain.from_iterable(split)), object)
    runs = find_runs(pd.factorize(words)[0].astype(np.int64), lengths)
    begin = np.cumsum(lengths) - lengths
    start = begin[runs["text"]] + runs["start"]
    cut = np.zeros(len(words) + 1, np.int64)
    np.add.at(cut, start + runs["period"], 1)
    np.add.at(cut, start + runs["length"], -1)
    kept, found = np.cumsum(cut[:-1]) == 0, [[] for _ in texts]
    for text, *run in runs.itertuples(index=False, name=None):
        found[text].append(dict(zip(("start", "length", "period"), run)))
    return found, [" ".join(words[at:at + n][kept[at:at + n]] if some else own)
                   for at, n, some, own in zip(begin, lengths, found, split)]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs and its text without their repeats: (doc_id, runs, collapsed).

    ``runs`` holds (start, length, period) in words, by start and period. Words are stretches without
    white space; ``collapsed`` has those outside runs and the first period of each run,
    joined by one space. A null or empty text has no runs and an empty ``collapsed``.
    Repeated rows are all answered, other columns ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            # A word and the space after it take two characters at least.
            part = np.cumsum([len(text) for text in texts]) // (2 * BATCH_WORDS)
            for first, last in pairwise([0, *np.flatnonzero(np.diff(part)) + 1, len(texts)]):
                runs, collapsed = search(texts[first:last])
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:last], pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())],
                                                 names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """The number of runs of every document, its longest run, and hashes of all runs and of the collapsed text.

    Of equally long runs the one with the smallest start counts, then the one with the smallest period.
    """
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length.alias("length"), (-run.start).alias("start"), (-run.period).alias("period"))))
    return (collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"),
                    F.floor(F.expr("longest.length * 1000 div -longest.period")).alias("exponent_milli"),
                    F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
