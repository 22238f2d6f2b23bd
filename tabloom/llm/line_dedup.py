"""Remove passages of several lines that documents share.

Texts are cut into chunks of lines where a rolling hash over the hashes of the last lines
says so. The cuts depend on the lines nearby alone, so a shared passage is cut alike in
every text, whatever stands before it. Chunks whose hash occurs again are compared byte by
byte, and of equal ones all but one occurrence are removed.
A long line counts as several: it also ends after each sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.common import written

LINE_END = re.compile(r"\n+|(?<=[.!?]) +")
WINDOW = 2
MIN_LINES = 2
#: One line in so many ends a chunk that is long enough.
SPACING = 2
MIXER = 0x9E3779B97F4A7C15


def line_ends(text: str) -> list[int]:
    """Where the lines of a text end."""
    ends = [m.end() for m in LINE_END.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return ends


def chunks(text: str) -> list[tuple[int, int, int]]:
    """(start, end, lines) of the chunks, which together make up the text."""
    found, start, lines, last, rolling = [], 0, 0, 0, 0
    for end in line_ends(text):
        # The hash of the line before last is shifted out of the 64 bits.
        rolling = (rolling << 64 // WINDOW & 2**64 - 1) + (xxhash.xxh3_64_intdigest(text[last:end].strip()) >> 64 // WINDOW)
        last, lines = end, lines + 1
        if lines >= MIN_LINES and (rolling * MIXER >> 40) % SPACING == 0 or end == len(text):
            found.append((start, end, lines))
            start, lines = end, 0
    return found


def chunk_keys(texts: DataFrame) -> DataFrame:
    """Where the chunks of two lines or more lie, and a hash of each: (doc_id, version, start, end, lines, key)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, version, start, end, lines, xxhash.xxh3_128_digest(text[start:end].strip()))
                    for doc_id, version, text in zip(batch["doc_id"], batch["version"], batch["text"])
                    for start, end, lines in chunks(text) if lines >= MIN_LINES]
            yield pd.DataFrame(rows, columns=["doc_id", "version", "start", "end", "lines", "key"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(read, f"doc_id {kind}, version long, start int, end int, lines int, key binary")


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` without repeated passages: (doc_id, text, n_lines, removed_lines, removed).

    ``removed`` lists the (start, end) of what was cut, in code points of the old text. Of equal
    chunks, the first one in the document with the smallest id stays, null ids before others; chunks that differ in
    white space at their ends alone are equal. A null text counts as empty. Rows that repeat an id and a
    text are one document to this rule and come out alike. Other columns are ignored.
    """
    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("version", F.xxhash64("text")))
    document = ["doc_id", "version"]
    found = written(chunk_keys(texts), "chunks")
    often = found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    # Only chunks whose hash recurs are compared byte by byte.
    suspects = written(found.join(often, "key"), "suspects")
    spans = suspects.groupBy(*document).agg(F.collect_set(F.struct("start", "end", "key")).alias("spans"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, version, span["key"], text[span["start"]:span["end"]].strip())
                    for doc_id, version, text, spans in batch.itertuples(index=False, name=None) for span in spans]
            yield pd.DataFrame(rows, columns=[*document, "key", "body"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    repeated = (with_document(texts, spans, "inner").select(*document, "text", "spans")
                .mapInPandas(read, f"doc_id {kind}, version long, key binary, body string")
                .groupBy("key", "body").agg(F.count("*").alias("n"), F.min(F.struct(*document)).alias("owner"))
                .where("n > 1").select("key", "owner"))
    cuts = (suspects.join(repeated, "key")
            .groupBy(*document).agg(F.collect_set(F.struct("start", "end", "lines", "key", F.struct(*document).eqNullSafe(F.col("owner")).alias("own"))).alias("cuts")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, marks in batch.itertuples(index=False, name=None):
                left, at, lines, removed, seen = "", 0, 0, [], set()
                for mark in sorted(marks if marks is not None else (), key=lambda mark: mark["start"]):
                    if not mark["own"] or mark["key"] in seen:
                        left, at, lines = left + text[at:mark["start"]], mark["end"], lines + mark["lines"]
                        removed.append({"start": mark["start"], "end": mark["end"]})
                    seen.add(mark["key"])
                rows.append((doc_id, left + text[at:], len(line_ends(text)), lines, removed))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "n_lines", "removed_lines", "removed"])

    return (with_document(texts, cuts, "left").select("doc_id", "text", "cuts")
            .mapInPandas(cut, f"doc_id {kind}, text string, n_lines long, removed_lines long, removed array<struct<start:long,end:long>>"))


def with_document(texts: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """``texts`` with what ``marks`` says about each document; null ids match."""
    marks = marks.withColumnsRenamed({"doc_id": "of", "version": "of_version"})
    return texts.join(marks, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), how)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has too."""
    return remove_repeated_chunks(spark.read.parquet(f"{root}/documents.parquet"))
