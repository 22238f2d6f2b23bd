"""Keep one copy of every text, through an extendible-hash index on shared files.

A text's 64-bit key picks a slot of the directory, and slots lead to buckets. The
directory doubles until no bucket holds more than ``capacity`` bytes of distinct
keys. Texts that share a key are compared byte by byte and chained in their bucket.
Copies are folded before they are shuffled, so a text that makes up a third of the
corpus costs no task more than any other.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.common import numbered, written

MAX_SLOT_BITS = 20


def normalised(text: Column) -> Column:
    """The text as it is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def split_directory(sizes: np.ndarray, capacity: float) -> np.ndarray:
    """The bucket of every directory slot, named by the bucket's first slot.

    ``sizes`` has the bytes of each slot; their number is a power of two. All slots
    begin in one bucket, and overfull buckets split in halves until all fit or hold
    a single slot.
    """
    slots = np.arange(len(sizes))
    bucket, width = np.zeros_like(slots), np.full(len(sizes), len(sizes))
    while True:
        full = (np.bincount(bucket, sizes, len(sizes))[bucket] > capacity) & (width > 1)
        if not full.any():
            return bucket
        width = np.where(full, width // 2, width)
        bucket = slots // width * width


def directory(texts: DataFrame, capacity: float) -> tuple[DataFrame, int]:
    """The table (slot, bucket) for ``texts`` (key, bytes), and the number of bits in a slot.

    There are 2**20 slots at most, which bounds the table at 16 MB.
    """
    distinct = written(texts.groupBy("key").agg(F.max("bytes").alias("bytes")), "keys")
    total = distinct.agg(F.sum("bytes")).first()[0] or 0
    bits = min(MAX_SLOT_BITS, 3 + max(0, math.ceil(math.log2(max(1, total) / capacity))))
    held = distinct.groupBy(slot(bits).alias("slot")).agg(F.sum("bytes").alias("bytes")).toPandas()
    sizes = np.zeros(2**bits)
    sizes[held["slot"].to_numpy(dtype=int)] = held["bytes"]
    rows = pd.DataFrame({"slot": np.arange(2**bits), "bucket": split_directory(sizes, max(capacity, total / 2**17))})
    return texts.sparkSession.createDataFrame(rows, "slot long, bucket long"), bits


def slot(bits: int) -> Column:
    """The directory slot of a key: its highest bits."""
    return F.shiftrightunsigned("key", 64 - bits)


def copy_index(rows: DataFrame, capacity: float = 64e6) -> DataFrame:
    """The index over ``rows`` of :func:`numbered`, with one entry per distinct text.

    (bucket, key, text_sha256, keep_number, keep_id, group_size), written in order of
    the buckets. The kept row has the largest ``doc_id`` (null counts as smallest);
    of rows that repeat it, one is kept.
    """
    texts = rows.select("number", F.col("row.doc_id").alias("doc_id"), normalised(F.col("row.text")).alias("body"))
    keyed = texts.withColumn("key", F.xxhash64("body"))
    slots, bits = directory(keyed.select("key", F.octet_length("body").cast("long").alias("bytes")), capacity)
    # Grouping by the body compares the bytes of texts with equal keys.
    chains = (keyed.groupBy("key", "body")
              .agg(F.max_by("number", F.coalesce("doc_id", F.lit(-(2**63)))).alias("keep_number"),
                   F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .withColumn("text_sha256", F.sha2("body", 256)).drop("body"))
    return written(chains.withColumn("slot", slot(bits)).join(F.broadcast(slots), "slot").drop("slot")
                   .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "index")


def mark_copies(docs: DataFrame) -> DataFrame:
    """What becomes of each row: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty, and the empty text is a text like others.
    """
    rows = numbered(docs.select("doc_id", "text"))
    body = normalised(F.col("row.text"))
    return (rows.select("row.doc_id", "number", F.xxhash64(body).alias("key"), F.sha2(body, 256).alias("text_sha256"))
            .join(copy_index(rows), ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", (F.col("number") == F.col("keep_number")).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of equal texts."""
    rows = numbered(docs)
    kept = copy_index(rows).select(F.col("keep_number").alias("number"))
    return rows.join(kept, "number", "left_semi").select("row.*")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of another, and which row of each group stays."""
    return mark_copies(spark.read.parquet(f"{root}/documents.parquet"))
