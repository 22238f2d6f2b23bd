"""Score texts for toxicity by their nearest labelled examples.

Texts and examples are TF-IDF vectors over telling terms: words, or the beginnings of
words, that are clearly more frequent in toxic examples than in others. The nearest
examples by cosine are found exactly in an inverted index whose postings are cut into
blocks; a block is skipped if its greatest weights can't reach the nearest found so far.
Their votes, weighted by distance, are turned into probabilities by what the same votes
say about examples whose labels are known.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.common import Recent, spread, written

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = range(3, 10)
WORDS_KEPT = 50_000
VOTES_KEPT = 5_000
BLOCK = 64


def word_terms(word: str) -> list[str]:
    """The terms a word can stand for: itself, and its beginnings marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if n < len(word))]


class Examples:
    """The fitted model: telling terms, and an index of example vectors.

    ``strength`` ranks terms; a word counts as its strongest. ``rarity`` is their inverse
    document frequency. ``groups`` maps a vector, as sorted (term, times) pairs, to its
    [examples, toxic examples, smallest id]: equal vectors are one entry.
    """

    def __init__(self, strength: dict[str, float], rarity: dict[str, float],
                 groups: dict[tuple, list[int]], k: int = 25):
        self.strength, self.k = strength, k
        self.terms = {term: i for i, term in enumerate(sorted(strength))}
        self.rarity = np.array([rarity[term] for term in self.terms])
        self.words = Recent(WORDS_KEPT, self.strongest_term)
        self.scores = Recent(VOTES_KEPT, self.score_vector)
        self.curve = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
        self.place = {vector: i for i, vector in enumerate(sorted(groups))}
        self.counts = np.array([groups[v] for v in self.place], dtype=np.int64).reshape(-1, 3)
        postings = defaultdict(list)
        for vector, i in self.place.items():
            for term, weight in zip(*self.weights(vector)):
                postings[term].append((i, weight))
        self.blocks = max(1, -(-len(groups) // BLOCK))
        self.most = np.zeros((len(self.terms), self.blocks), np.float32)
        self.postings = {}
        for term, entries in postings.items():
            at, weights = np.array([e[0] for e in entries]), np.array([e[1] for e in entries])
            np.maximum.at(self.most[term], at // BLOCK, weights.astype(np.float32) * np.float32(1 + 1e-6))
            self.postings[term] = at, weights, np.searchsorted(at, np.arange(self.blocks + 1) * BLOCK)

    def strongest_term(self, word: str) -> str | None:
        """The telling term that a word counts as, if any."""
        return max((term for term in word_terms(word) if term in self.strength), key=self.strength.__getitem__, default=None)

    def vector(self, text: str) -> tuple:
        """The telling terms of a text and how often they occur."""
        self.words.trim()
        found = Counter(map(self.words.__getitem__, WORD.findall(text.lower())))
        found.pop(None, None)
        return tuple(sorted(found.items()))

    def weights(self, vector: tuple) -> tuple[list[int], np.ndarray]:
        """Term numbers and TF-IDF weights, scaled to length 1."""
        terms = [self.terms[term] for term, _ in vector]
        weights = np.array([1 + math.log(times) for _, times in vector]) * self.rarity[terms]
        return terms, weights / (np.linalg.norm(weights) or 1)

    def nearest(self, vector: tuple) -> list[tuple[float, int]]:
        """(cosine, entry) of the nearest entries that together hold ``k`` examples or more.

        Entries as near as the last are listed too. A text without telling terms is nearest
        to the examples without any.
        """
        if not vector:
            return [(1.0, self.place[()])] if () in self.place else []
        terms, weights = self.weights(vector)
        reach = weights @ self.most[terms]
        found, last = [], 0.0
        for block in np.argsort(-reach, kind="stable"):
            if reach[block] <= 0 or reach[block] < last - 1e-9:
                break
            cosine = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                if term in self.postings:
                    at, held, starts = self.postings[term]
                    part = slice(starts[block], starts[block + 1])
                    cosine[at[part] - block * BLOCK] += weight * held[part]
            found += [(float(cosine[i]), int(block * BLOCK + i)) for i in np.flatnonzero(cosine > last - 1e-9) if cosine[i] > 0]
            found.sort(key=lambda x: (-x[0], x[1]))
            reached = np.cumsum([self.counts[i, 0] for _, i in found])
            if len(found) and reached[-1] >= self.k:
                last = found[int(np.searchsorted(reached, self.k))][0]
                found = [x for x in found if x[0] >= last - 1e-9]
        return found

    def vote(self, vector: tuple, own: int | None = None) -> tuple[float, list[int]]:
        """Share of toxic votes and the examples behind it. ``own``: leave out one such example."""
        total = toxic = 0.0
        evidence = []
        for cosine, entry in self.nearest(vector):
            n, bad, example = self.counts[entry]
            if own is not None and entry == self.place.get(vector):
                n, bad = n - 1, bad - own
            weight = 1 / (0.05 + 1 - min(cosine, 1.0))
            total, toxic = total + weight * n, toxic + weight * bad
            evidence.append(int(example))
        return toxic / total if total else 0.0, evidence[:3]

    def calibrate(self, votes: np.ndarray, labels: np.ndarray) -> None:
        """Map votes to the share of toxic examples at such votes, never falling."""
        blocks: list[list[float]] = []  # votes, toxic, examples
        for vote, bad, n in pd.DataFrame({"v": votes, "bad": labels, "n": 1}).groupby("v", as_index=False).sum().to_numpy():
            blocks.append([vote * n, bad, n])
            while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
        if blocks:
            x, bad, n = np.array(blocks).T
            self.curve = x / n, (bad + 0.05) / (n + 0.1)

    def score_vector(self, vector: tuple) -> tuple[float, list[int]]:
        vote, evidence = self.vote(vector)
        # The vote itself keeps a little influence, so that equal steps are still ranked.
        return 0.999 * float(np.interp(vote, *self.curve)) + 0.001 * vote, evidence

    def score(self, text: str) -> tuple[float, list[int]]:
        """The probability that a text is toxic, and the ids of its nearest examples."""
        self.scores.trim()
        return self.scores[self.vector(text)]


def term_counts(examples: DataFrame, wanted: set[str] | None = None) -> DataFrame:
    """Number of ``examples`` (text, toxic) that have each term: (term, n, bad)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, bad = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                terms = {term for word in set(WORD.findall(text.lower())) for term in word_terms(word)}
                terms = terms & wanted if wanted is not None else terms
                n.update(terms)
                if toxic:
                    bad.update(terms)
            # From rows, as an empty list of terms alone would pass for numbers.
            yield pd.DataFrame([(term, times, bad[term]) for term, times in n.items()], columns=["term", "n", "bad"])

    return (examples.mapInPandas(count, "term string, n long, bad long")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, k: int = 25) -> Examples:
    """Learn from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks with 0 or 1.

    At most ``max_examples`` labelled rows are used, chosen by a hash of their id. This bounds
    the model; all that is collected comes from them. Examples with equal texts and labels count
    once, else the words of a text that is copied often would look telling. A term is telling if it is in 1% of the
    toxic examples, at least twice as often toxic as examples are on average, and further from
    that average than chance explains (5 standard deviations). Null labels are left out, null
    texts count as empty. Without examples, or without toxic ones, every score is near 0.
    """
    chosen = (labels.where("toxic is not null").select("doc_id", "toxic")
              .orderBy(spread("doc_id"), "doc_id", "toxic").limit(max_examples))
    examples = written(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                       .join(F.broadcast(chosen), "doc_id").groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id"))
                       .repartition(32), "examples")
    total, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    common = term_counts(examples.where("toxic = 1")).where(F.col("n") >= max(2, toxic / 100)).select("term")
    candidates = {row.term for row in common.collect()}
    counts = term_counts(examples, candidates).toPandas()
    share = toxic / total if total else 0.0
    expected = counts["n"] * share
    counts["strength"] = (counts["bad"] - expected) / np.sqrt(np.maximum(expected * (1 - share), 1e-9))
    telling = counts[(counts["strength"] >= 5) & (counts["bad"] >= 2 * expected)]
    strength = dict(zip(telling["term"], telling["strength"]))
    rarity = dict(zip(telling["term"], np.log(1 + total / telling["n"])))

    reader = Examples(strength, rarity, {}, k)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [reader.vector(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "terms": [[t for t, _ in v] for v in found], "times": [[n for _, n in v] for v in found]})

    rows = examples.mapInPandas(vectors, "doc_id long, toxic int, terms array<string>, times array<int>").toPandas()
    groups: dict[tuple, list[int]] = {}
    own = [tuple(zip(terms, map(int, times))) for terms, times in zip(rows["terms"], rows["times"])]
    for vector, doc_id, bad in zip(own, rows["doc_id"], rows["toxic"]):
        n, b, first = groups.get(vector, (0, 0, doc_id))
        groups[vector] = [n + 1, b + int(bad), min(first, doc_id)]
    model = Examples(strength, rarity, groups, k)
    known = {key: model.vote(key[0], key[1])[0] for key in set(zip(own, map(int, rows["toxic"])))}
    model.calibrate(np.array([known[key] for key in zip(own, map(int, rows["toxic"]))]), rows["toxic"].to_numpy(dtype=float))
    return model


def toxicity(text: Column, model: Examples) -> Column:
    """Struct of ``score`` (0 to 1) and ``evidence`` (ids of up to three nearest examples)."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("score double, evidence array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.score(t) for t in texts], columns=["score", "evidence"])

    return score(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``.

    Each row is judged by its text alone; null and empty texts stay.
    """
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.select(F.struct("*").alias("row")).withColumn("judged", toxicity(F.col("row.text"), model))
            .where(F.col("judged.score") < threshold).select("row.*"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("judged"))
            .select("doc_id", "held_out", "judged.score", (F.col("judged.score") >= 0.5).cast("int").alias("predicted"),
                    "judged.evidence"))
