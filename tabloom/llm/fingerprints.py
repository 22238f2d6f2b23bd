"""SimHash fingerprints: near texts get fingerprints that differ in few bits.

Every run of five words votes on the 64 bits of the fingerprint with the bits of its
hash. A run that comes back weighs twice, however often it does, so that one repeated
word can't outvote the rest of a text. Two texts that share a part ``c`` of their runs (as
a cosine) differ in about ``acos(c) / pi`` of the bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.llm.common import written

WORDS = 5
BITS = 64
#: Two counters of 32 bits share a long: for each of these shifts, the votes for two bits are summed at once.
SHIFTS = range(BITS // 2)
PAIR = 0x0000000100000001


def terms(text: Column) -> Column:
    """A hash for every word together with the up to four words before it; those that come back vote twice."""
    words = F.transform(F.split(F.trim(F.lower(text)), r"\s+"), lambda x: F.xxhash64(x))
    # The outer array has one element, which names the words so that they are split once.
    runs = F.transform(F.array(words), lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w)), lambda i: F.xxhash64(F.slice(w, F.greatest(i - WORDS + 1, F.lit(1)), F.least(i, F.lit(WORDS))))))
    again = lambda run: F.array_distinct(F.filter(run, lambda x, i: (i > 0) & (x == F.get(run, i - 1))))
    return F.get(F.transform(F.transform(runs, lambda run: F.sort_array(run)), lambda run: F.concat(F.array_distinct(run), again(run))), 0)


def word_terms(text: Column) -> Column:
    """64 bits of the MD5 digest of every distinct word, so that only the vocabulary of a text counts."""
    words = F.array_distinct(F.filter(F.split(text, "[ \t\n\r]+"), lambda x: x != ""))
    half = lambda digest, start: F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
    return F.transform(F.transform(words, lambda x: F.md5(x.cast("binary"))),
                       lambda digest: F.shiftleft(half(digest, 1), 32).bitwiseOR(half(digest, 9)))


def simhash(texts: DataFrame, terms: Callable[[Column], Column] = terms) -> DataFrame:
    """Replace the column ``text`` by ``fingerprint``, a long.

    ``terms`` gives the hashes that vote for a text; a text without any has no row. The
    other columns are kept and should be small. Equal texts have equal fingerprints;
    null counts as empty. Every row is counted for itself, repeated rows too. Bits with a
    tie are 0. Up to 2**32 words per text are counted exactly.
    """
    keep = [F.col(f"`{name}`") for name in texts.columns if name != "text"]
    votes = (texts.withColumn("_row", F.monotonically_increasing_id())
             .select("_row", *keep, F.explode(terms(F.coalesce("text", F.lit("")))).alias("_term")))
    counts = votes.groupBy("_row", *keep).agg(
        F.count("*").alias("_n"),
        *[F.sum(F.shiftrightunsigned("_term", i).bitwiseAND(F.lit(PAIR))).alias(f"_{i}") for i in SHIFTS])
    fingerprint = F.lit(0).cast("long")
    for i in SHIFTS:
        for place, ones in ((i, F.col(f"_{i}").bitwiseAND(F.lit(2**32 - 1))), (i + 32, F.shiftrightunsigned(f"_{i}", 32))):
            bit = 1 << place if place < 63 else -(1 << 63)
            fingerprint = fingerprint.bitwiseOR(F.when(ones * 2 > F.col("_n"), F.lit(bit)).otherwise(F.lit(0)).cast("long"))
    return counts.select(*keep, fingerprint.alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' terms, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (math.pi / BITS)))


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs (query, fingerprint) of distinct fingerprints at most ``radius`` bits apart.

    Both tables have a column ``fingerprint``. The bits are cut into ``blocks``; as
    ``radius`` changed bits touch ``radius`` blocks at most, the others are equal. There is
    one table for each choice of ``blocks - radius`` blocks, and fingerprints meet where all
    chosen blocks are equal. A pair is reported from the first table in which it meets.
    The tables are merged, never broadcast: they hold every fingerprint many times over.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << edges[b + 1]) - 1) ^ ((1 << edges[b]) - 1) for b in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(masks)])

    def permuted(df: DataFrame, name: str) -> DataFrame:
        return (df.select(F.col("fingerprint").alias(name)).distinct().withColumn("t", F.explode(tables))
                .select(name, "t.table", F.col(name).bitwiseAND(F.col("t.mask")).alias("key")))

    differ = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.array_min(F.transform(F.filter(tables, lambda t: differ.bitwiseAND(t["mask"]) == 0), lambda t: t["table"]))
    return (permuted(queries, "query").join(permuted(fingerprints, "fingerprint").hint("merge"), ["table", "key"])
            .where((F.bit_count(differ) <= radius) & (F.col("table") == first))
            .select("query", "fingerprint", F.bit_count(differ).alias("distance")))


def near_documents(docs: DataFrame, radius: int = 6, blocks: int = 8) -> DataFrame:
    """All ordered pairs of documents whose vocabularies have fingerprints at most ``radius`` bits apart.

    (doc_id, near_id, distance). Null texts and texts without words match nothing, repeated
    rows count once, and a row without an id isn't listed. More ``blocks`` make more tables
    with fewer candidates each, which pays for larger corpora.
    """
    prints = written(simhash(docs.where("doc_id is not null").select("doc_id", "text"), word_terms).distinct(), "vocabularies")
    pairs = written(near_fingerprints(prints, prints, radius, blocks), "near")
    own = prints.select("doc_id", F.col("fingerprint").alias("query"))
    near = prints.select(F.col("doc_id").alias("near_id"), "fingerprint")
    # Files of fingerprints are small, but not the rows in memory, so these joins merge too.
    return (pairs.join(own.hint("merge"), "query").join(near.hint("merge"), "fingerprint").where("doc_id != near_id")
            .select("doc_id", "near_id", F.col("distance").cast("int").alias("distance")))


def near_fingerprint_search(spark: SparkSession, root: str) -> DataFrame:
    """For every document, all others with nearly the same words."""
    return near_documents(spark.read.parquet(f"{root}/documents.parquet"))


def following(ids: DataFrame) -> DataFrame:
    """Add ``next_id`` to ``ids`` (doc_id, ...): the next larger id, and for the last the first."""
    ranged = written(ids.where("doc_id is not null").repartitionByRange("doc_id")
                     .withColumn("_part", F.spark_partition_id()), "ordered")
    # One row per partition: where the next one begins.
    order = Window.orderBy("_part")
    heads = (ranged.groupBy("_part").agg(F.min("doc_id").alias("_head"))
             .select(F.col("_part").alias("_of"), F.coalesce(F.lead("_head").over(order), F.min("_head").over(Window.partitionBy())).alias("_next")))
    inside = F.lead("doc_id").over(Window.partitionBy("_part").orderBy("doc_id"))
    return (ranged.withColumn("next_id", inside).join(F.broadcast(heads), F.col("_part") == F.col("_of"))
            .withColumn("next_id", F.coalesce("next_id", "_next")).drop("_part", "_of", "_next"))


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of the same text with its last quarter exchanged
    for the beginning of the next document, to see how they tell near from other texts."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = following(docs.select("doc_id", F.char_length("text").cast("long").alias("n_chars")))
    sizes = written(sizes.withColumn("cut", F.floor(F.col("n_chars") / 4)), "following")
    ends = (docs.join(sizes.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("of"), "cut"), "doc_id")
            .select(F.col("of").alias("doc_id"), F.expr("substring(text, 1, cast(cut as int))").alias("end")))
    both = (docs.join(sizes, "doc_id").join(ends, "doc_id")
            .withColumn("edited", F.concat(F.expr("substring(text, 1, cast(n_chars - cut as int))"), "end"))
            .withColumn("edited_sha256", F.sha2("edited", 256))
            .select("doc_id", "next_id", "n_chars", "edited_sha256",
                    F.explode(F.create_map(F.lit("own"), "text", F.lit("edited"), "edited")).alias("kind", "text")))
    prints = written(simhash(both), "fingerprints")
    own = prints.where("kind = 'own'").drop("kind")
    edited = prints.where("kind = 'edited'").select("doc_id", F.col("fingerprint").alias("edited"))
    after = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next"))
    text = lambda name: F.lpad(F.lower(F.hex(name)), 16, "0")
    return (own.join(edited, "doc_id").join(after, "next_id")
            .select("doc_id", "n_chars", "edited_sha256", text("fingerprint").alias("fingerprint"),
                    text("edited").alias("edited_fingerprint"),
                    likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next")).alias("near_next")))
