"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, as a written table::

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/sequences")

The folder holds ``documents.parquet`` and, for the toxicity stage, ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.llm.common import written
from tabloom.llm.exact_dedup import drop_copies
from tabloom.llm.mixing import mix
from tabloom.llm.ngram_join import drop_near_copies
from tabloom.llm.packing import pack, tokenizer_config
from tabloom.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is more likely harmless than toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mix(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return pack(docs, tokenizer_config())


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
