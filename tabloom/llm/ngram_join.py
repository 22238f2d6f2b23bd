"""Link texts that share most of their five-word runs, by a chosen-path join.

A text is the set of its runs of five words, and two texts are linked when the Jaccard
similarity of their sets is 0.8 or more. Comparing all is out of the question. Instead
every run of the join samples a token of each set by min-hashing, so that similar sets
mostly choose the same one, and sets that chose alike share a bucket. Large buckets are
split again by further tokens. Small ones are compared by brute force. A run misses a
pair at the limit with a known chance, and runs repeat until the target recall is reached.
What the buckets connect is then compared exactly, whole text against whole text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.common import components, numbered, written

WORDS = 5
WORD = re.compile(r"\w+")
HASHES = 64
BRANCHES = 2
DEPTH = 3
BUCKET = 256
MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
POWERS = np.array([pow(0x9E3779B97F4A7C15, i, 2**64) for i in range(WORDS)], np.uint64)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one run."""
    words = np.array([xxhash.xxh3_64_intdigest(word) for word in WORD.findall(text.lower())], np.uint64)
    n = max(1, len(words) - WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for i, power in enumerate(POWERS[:len(words)]):
        runs += words[i:i + n] * power
    return np.unique(runs ^ (runs >> np.uint64(29))) if len(words) else runs[:0]


def sketch(tokens: np.ndarray) -> np.ndarray:
    """For each hash function, the token with the smallest hash, as 32 bits of that hash."""
    least = np.full(HASHES, 2**64 - 1, np.uint64)
    for first in range(0, len(tokens), 4096):
        hashed = tokens[first:first + 4096, None] * MULTIPLIERS
        np.minimum(least, (hashed ^ (hashed >> np.uint64(32))).min(axis=0), out=least)
    return (least & np.uint64(2**32 - 1)).astype(np.uint32)


def token_sets(rows: DataFrame) -> DataFrame:
    """(number, doc_id, node, sketch) for ``rows`` (number, doc_id, text).

    ``node`` is a 128-bit name of the set, so texts with equal sets are one node.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            named = [(xxhash.xxh3_128_hexdigest(tokens.tobytes()), sketch(tokens).tobytes())
                     for tokens in map(shingles, batch["text"])]
            yield batch[["number", "doc_id"]].assign(node=[node for node, _ in named], sketch=[s for _, s in named])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(read, f"number long, doc_id {kind}, node string, sketch binary")


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair at the limit has met with probability ``recall``.

    It meets in a run if the first token agrees, and at each further split one of BRANCHES.
    """
    meets = similarity * (1 - (1 - similarity) ** BRANCHES) ** DEPTH
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def paths(nodes: DataFrame, runs: int) -> DataFrame:
    """The leaves of the chosen-path tree: (path, node, size), for leaves of two nodes or more.

    Buckets above BUCKET nodes are split up to DEPTH times.
    """
    def token(place: Column) -> Column:
        return F.substr("sketch", place * 4 + 1, F.lit(4))

    leaves = None
    first = F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")
    level = nodes.select("node", "sketch", first).withColumn("path", F.xxhash64("run", token(F.col("run"))))
    for depth in range(DEPTH + 1):
        sizes = level.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        level = written(level.select("node", "run", "path").join(sizes, "path"), "level")
        done = level.where(F.lit(depth == DEPTH) | (F.col("size") <= BUCKET)).select("path", "node", "size")
        leaves = done if leaves is None else leaves.union(done)
        large = level.where(F.col("size") > BUCKET)
        if depth == DEPTH or large.isEmpty():
            return leaves
        # The path decides which tokens its members are sampled by next.
        place = F.pmod(F.xxhash64("path", "branch"), F.lit(HASHES)).cast("int")
        level = (large.join(nodes.select("node", "sketch"), "node")
                 .withColumn("branch", F.explode(F.array(*map(F.lit, range(BRANCHES)))))
                 .withColumn("path", F.xxhash64("path", "branch", token(place))))
    return leaves


def blocks(members: DataFrame, size: str, most: int) -> DataFrame:
    """Deal each group out to pairs of blocks, so that any two members meet in one pair.

    Adds (x, y, side): the pair's blocks, and which of them the member is in. A group of up to
    ``most`` members is the single pair (0, 0).
    """
    count = F.ceil(F.col(size) / most)
    own = F.pmod(F.xxhash64("node"), count)
    others = F.transform(F.sequence(F.lit(0).cast("long"), count - 1), lambda other: F.struct(
        F.least(own, other).alias("x"), F.greatest(own, other).alias("y"), own.alias("side")))
    return members.withColumn("_pair", F.explode(others)).select(*members.columns, "_pair.*")


def linked_rows(near: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the first row of each row's connected component."""
    label = np.arange(len(near))
    while True:
        lower = np.where(near, label[None, :], len(near)).min(axis=1, initial=len(near))
        lower = np.minimum(label, lower)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def candidate_links(leaves: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that connect what the sketches find similar in a leaf, a tree per group."""
    def compare(leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.sort_values("node")  # the trees of one group then share their roots, and their links repeat
        values = np.frombuffer(b"".join(leaf["sketch"]), np.uint32).reshape(len(leaf), HASHES)
        same = np.zeros((len(leaf), len(leaf)), np.uint8)
        for column in values.T:
            same += column[:, None] == column[None, :]
        root = linked_rows(same >= least * HASHES)
        names = leaf["node"].to_numpy()
        moved = root != np.arange(len(leaf))
        return pd.DataFrame({"a": names[moved], "b": names[root[moved]]})

    return (blocks(leaves, "size", 1024).join(nodes.select("node", "sketch"), "node")
            .groupBy("path", "x", "y").applyInPandas(compare, "a string, b string"))


def similar(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Which sets have a Jaccard similarity of ``least`` or more, as a boolean matrix."""
    sizes = np.array([len(s) for s in sets])
    tokens, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[place] > 1
    column = (np.cumsum(times > 1) - 1)[place[shared]]
    owner, common = owner[shared], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, int((times > 1).sum()), 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[part], column[part] - first] = 1
        common += has @ has.T
    return common >= least * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def exact_links(members: DataFrame, least: float) -> DataFrame:
    """Compare whole texts: (a, b, links), ``links`` counting the documents that ``a`` is near to.

    ``members`` has (component, size, node, copies, text). Rows for one ``a`` are to be summed;
    ``b`` is a node that it is connected with, or itself. No pairs are listed.
    """
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")
        near = similar([shingles(text) for text in group["text"]], least)
        np.fill_diagonal(near, False)
        side, pair = group["side"].to_numpy(), group[["x", "y"]].iloc[0]
        counted = near if pair["x"] == pair["y"] else near & (side[:, None] != side[None, :])
        names = group["node"].to_numpy()
        return pd.DataFrame({"a": names, "b": names[linked_rows(near)], "links": counted @ group["copies"].to_numpy()})

    return (blocks(members, "size", 512)
            .groupBy("component", "x", "y").applyInPandas(compare, "a string, b string, links long"))


def near_classes(rows: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Classes of near texts: (number, doc_id, class_id, keep_number, n_links), one row per row.

    ``rows`` has (number, row) as :func:`numbered` gives them. Rows are in one class if links lead
    from one to the other. ``class_id`` is the smallest ``doc_id`` of the class, ``keep_number`` a
    row with that id, and ``n_links`` the number of other rows that are linked to this one. Texts
    are compared in lower case and by words alone. Null counts as empty; texts without words are
    linked with each other.
    """
    texts = rows.select("number", "row.doc_id", F.coalesce("row.text", F.lit("")).alias("text"))
    sets = written(token_sets(texts), "sets")
    nodes = written(sets.groupBy("node").agg(F.count("*").alias("copies"), F.min("number").alias("example"),
                                             F.first("sketch").alias("sketch")), "nodes")
    # Sketches only choose what is compared exactly, so their limit leaves them room for error.
    found = components(candidate_links(paths(nodes, runs_needed(similarity, recall)), nodes, similarity - 0.2))
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    members = (found.join(sizes, "component").join(nodes.select("node", "copies", "example"), "node")
               .join(texts.select("number", "text"), F.col("example") == F.col("number"))
               .select("component", "size", "node", "copies", "text"))
    links = written(exact_links(members, similarity), "exact")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = (nodes.select("node", "copies").join(counts, "node", "left")
             .join(components(links.select("a", "b")), "node", "left")
             .select("node", F.coalesce("component", "node").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    own = sets.select("number", "doc_id", "node").join(named, "node")
    kept = own.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.min_by("number", F.coalesce("doc_id", F.lit(2**63 - 1))).alias("keep_number"))
    return own.join(kept, "class").select("number", "doc_id", "class_id", "keep_number", "n_links")


def drop_near_copies(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each class of near texts."""
    rows = numbered(docs)
    kept = near_classes(rows, similarity, recall).where("number = keep_number").select("number")
    return rows.join(kept, "number", "left_semi").select("row.*")


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near texts of every document, and the number of documents linked to it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_classes(numbered(docs)).select("doc_id", "class_id", "n_links")
