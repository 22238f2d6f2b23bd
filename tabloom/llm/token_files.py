"""Write the token ids of a corpus as compact binary files, and read them back.

Ids are coded with a range asymmetric numeral system: an id that makes up a share ``p``
of the corpus takes about ``-log2(p)`` bits. One table of frequencies, counted over the
whole corpus, serves all files. A dataset is a folder::

    files/part-00000-000.rans   blocks of whole documents, in ascending order of doc_id
    index/                      Parquet: the tokens and documents in each file
    frequencies/                Parquet: the shared table

A block is coded by ``LANES`` coders side by side, whose output words are interleaved.
Blocks don't depend on each other. The coders' states are also kept at checkpoints
inside a block, from which its stretches are decoded at the same time. A checksum
covers each block. Layout, all numbers little-endian::

    b"RANS", crc32 of the rest, length of the header, header (JSON), states, words

The header holds the documents' ids and lengths and the positions of the checkpoints.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.llm.common import written
from tabloom.llm.packing import encoder, tokenizer_config
from tabloom.session import scratch_path

LANES = 512
#: Steps of all lanes between two checkpoints.
STRETCH = 256
BLOCK_TOKENS = 2 * LANES * STRETCH
FILE_TOKENS = 64 * BLOCK_TOKENS
#: States stay in LOW..2**63 and move 32 bits at a time.
LOW, WORD = np.uint64(2**31), np.uint64(32)


@dataclass
class Frequencies:
    """How many of ``2**bits`` slots each id has; ids that occur have at least one."""

    slots: np.ndarray
    bits: int
    starts: np.ndarray = field(init=False)
    owner: np.ndarray = field(init=False)

    def __post_init__(self):
        self.slots = self.slots.astype(np.uint64)
        self.starts = np.cumsum(self.slots) - self.slots
        self.owner = np.repeat(np.arange(len(self.slots), dtype=np.uint32), self.slots.astype(np.int64))

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Frequencies:
        """Share the slots out in proportion to ``counts``."""
        present = np.flatnonzero(counts)
        bits = max(16, len(present).bit_length() + 2)
        slots = np.zeros(len(counts), np.int64)
        if len(present):
            free = 2**bits - len(present)
            slots[present] = 1 + np.floor(counts[present] / counts.sum() * free).astype(np.int64)
            slots[np.argmax(counts)] += 2**bits - slots.sum()
        return cls(slots, bits)


def encode_block(doc_ids: list, parts: list[np.ndarray], table: Frequencies) -> bytes:
    """The documents' token ids as one block."""
    ids = np.concatenate(parts).astype(np.int64)
    lanes = max(1, min(LANES, len(ids)))
    steps = -(-len(ids) // lanes)
    filled = np.full(steps * lanes, np.argmax(table.slots))
    filled[:len(ids)] = ids
    slots, starts = (of[filled].reshape(steps, lanes) for of in (table.slots, table.starts))
    bits, limit = np.uint64(table.bits), np.uint64(2 ** (63 - table.bits))
    state, words, count, marks = np.full(lanes, LOW), [], 0, []
    for step in range(steps - 1, -1, -1):
        full = state >= slots[step] * limit
        words.append(state[full].astype(np.uint32))
        count += len(words[-1])
        state = np.where(full, state >> WORD, state)
        times, rest = np.divmod(state, slots[step])
        state = (times << bits) + rest + starts[step]
        if step % STRETCH == 0:
            marks.append((count, state))
    header = json.dumps({"docs": doc_ids, "lengths": [len(part) for part in parts], "lanes": lanes,
                         "marks": [count - at for at, _ in reversed(marks)]}).encode()
    states = b"".join(state.astype("<u8").tobytes() for _, state in reversed(marks))
    coded = b"".join(part.astype("<u4").tobytes() for part in reversed(words))
    rest = b"".join(np.array([len(header), len(states), len(coded)], "<u4")) + header + states + coded
    return b"RANS" + np.uint32(zlib.crc32(rest)).astype("<u4").tobytes() + rest


def decode_blocks(data: bytes, table: Frequencies) -> Iterator[tuple[list, list[np.ndarray]]]:
    """The document ids and token ids of each block in a file."""
    at = 0
    while at < len(data):
        crc, *sizes = np.frombuffer(data, "<u4", 4, at + 4).tolist()
        end = at + 20 + sum(sizes)
        if data[at:at + 4] != b"RANS" or zlib.crc32(memoryview(data)[at + 8:end]) != crc:
            raise ValueError(f"damaged block at byte {at}")
        first, second = at + 20 + sizes[0], at + 20 + sizes[0] + sizes[1]
        header = json.loads(data[at + 20:first])
        states = np.frombuffer(data, "<u8", sizes[1] // 8, first).astype(np.uint64).reshape(-1, header["lanes"])
        words = np.append(np.frombuffer(data, "<u4", sizes[2] // 4, second), np.uint32(0)).astype(np.uint64)
        lengths = header["lengths"]
        ids = decode_stretches(states, words, np.array(header["marks"]), sum(lengths), table)
        yield header["docs"], np.split(ids, np.cumsum(lengths)[:-1])
        at = end


def decode_stretches(state: np.ndarray, words: np.ndarray, at: np.ndarray, n: int, table: Frequencies) -> np.ndarray:
    """Decode from all checkpoints at once: ``state`` has one row of lanes for each.

    The last stretch may be shorter; what is decoded beyond its end is cut off.
    """
    steps = min(STRETCH, -(-n // state.shape[1]))
    ids = np.empty((len(state), steps, state.shape[1]), np.uint32)
    bits, mask, last = np.uint64(table.bits), np.uint64(2**table.bits - 1), len(words) - 1
    for step in range(steps):
        slot = state & mask
        found = ids[:, step] = table.owner[slot]
        state = table.slots[found] * (state >> bits) + slot - table.starts[found]
        low = state < LOW
        read = np.cumsum(low, axis=1)
        state = np.where(low, state << WORD | words[np.minimum(at[:, None] + read - 1, last)], state)
        at = at + read[:, -1]
    return ids.reshape(-1)[:n]


def token_ids(docs: DataFrame, config: str, end: int) -> DataFrame:
    """(doc_id, ids): the ids of each whole text and the id ``end``, two or four bytes each."""
    schema = docs.select("doc_id", F.lit(b"").alias("ids")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(config)
        kind = id_type(config)
        for batch in batches:
            ids = [np.append(encode_text(text or ""), np.uint32(end)).astype(kind).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def id_type(config: str) -> str:
    return "<u2" if max(json.loads(config)["model"]["vocab"].values()) < 2**16 else "<u4"


def counted(tokens: DataFrame, kind: str) -> DataFrame:
    """(id, n): how often each id occurs. Each task counts first, so little is shuffled."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            part = np.bincount(np.frombuffer(b"".join(batch["ids"]), kind), minlength=len(total))
            part[:len(total)] += total
            total = part
        present = np.flatnonzero(total)
        yield pd.DataFrame({"id": present, "n": total[present]})

    return tokens.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def shared_table(spark: SparkSession, path: str) -> Frequencies:
    """The stored frequency table; it has at most one row for each entry of the vocabulary."""
    rows = spark.read.parquet(f"{path}/frequencies").toPandas()
    counts = np.zeros(int(rows["id"].max() + 1) if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(dtype=int)] = rows["n"]
    return Frequencies.of_counts(counts)


def write_token_files(docs: DataFrame, path: str, config: str, end: int = 2, file_tokens: int = FILE_TOKENS) -> None:
    """Write the ids of all ``docs`` (doc_id, text) to the new folder ``path``.

    ``path`` must be on storage that all executors share. A null text counts as empty;
    repeated rows are all written, null ids first; other columns are ignored. A file is written
    under another name and renamed when complete, so a task that runs again does no harm.
    """
    spark, kind = docs.sparkSession, id_type(config)
    tokens = written(token_ids(docs, config, end), "token-ids")
    counted(tokens, kind).coalesce(1).write.parquet(f"{path}/frequencies")
    table = shared_table(spark, path)
    store, folder = fs.FileSystem.from_uri(f"{path}/files" if ":" in path else f"file://{path}/files")
    store.create_dir(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for number, blocks in enumerate(files_of(blocks_of(batches, kind), file_tokens)):
            name = f"part-{task.partitionId():05d}-{number:03d}.rans"
            held = [0, 0]
            with store.open_output_stream(f"{folder}/{name}.{task.taskAttemptId()}") as out:
                for doc_ids, parts in blocks:
                    out.write(encode_block(doc_ids, parts, table))
                    held = [held[0] + len(doc_ids), held[1] + sum(map(len, parts))]
            store.move(f"{folder}/{name}.{task.taskAttemptId()}", f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "documents": held[:1], "tokens": held[1:]})

    total = tokens.agg(F.sum(F.length("ids"))).first()[0] or 0
    files = max(1, round(total / np.dtype(kind).itemsize / file_tokens * 2))
    (tokens.repartitionByRange(files, "doc_id", F.xxhash64("ids")).sortWithinPartitions("doc_id", F.xxhash64("ids"))
     .mapInArrow(write, "file string, documents long, tokens long").write.parquet(f"{path}/index"))


def blocks_of(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Whole documents in blocks that are closed at ``BLOCK_TOKENS`` or more."""
    doc_ids, parts, size = [], [], 0
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
            doc_ids.append(doc_id)
            parts.append(np.frombuffer(ids, kind))
            size += len(parts[-1])
            if size >= BLOCK_TOKENS:
                yield doc_ids, parts
                doc_ids, parts, size = [], [], 0
    if parts:
        yield doc_ids, parts


def files_of(blocks: Iterator[tuple[list, list[np.ndarray]]], file_tokens: int) -> Iterator[Iterator]:
    """The blocks in turn, file by file; each file is to be used up before the next."""
    def one(block) -> Iterator:
        size = 0
        while block is not None:
            yield block
            size += sum(map(len, block[1]))
            if size >= file_tokens:
                return
            block = next(blocks, None)

    while (block := next(blocks, None)) is not None:
        yield one(block)


def read_token_files(spark: SparkSession, path: str, id_kind: str = "long") -> DataFrame:
    """Every document in the files: (doc_id, start, ids) with ``start`` ids before it in the dataset."""
    return decoded(spark, path, id_kind, "ids array<long>", lambda parts: [part.astype(np.int64) for part in parts], pa.list_(pa.int64()))


def decoded(spark: SparkSession, path: str, id_kind: str, column: str, make, kind: pa.DataType) -> DataFrame:
    """(doc_id, start, n_tokens) and ``column``, which ``make`` derives from a block's token ids."""
    table = shared_table(spark, path)
    index = spark.read.parquet(f"{path}/index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    index = index.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    id_type_ = spark.createDataFrame([], f"doc_id {id_kind}").toArrow().schema.field(0).type

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch["file"].to_pylist(), batch["content"]):
                start = 0
                for doc_ids, parts in decode_blocks(data.as_py(), table):
                    lengths = np.array([len(part) for part in parts])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(parts)), pa.array(doc_ids, id_type_), pa.array(start + np.cumsum(lengths) - lengths),
                         pa.array(lengths), pa.array(make(parts), kind)], ["file", "doc_id", "within", "n_tokens", column.split()[0]])
                    start += int(lengths.sum())

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.rans").load(f"{path}/files")
             .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))
    return (files.mapInArrow(decode, f"file string, doc_id {id_kind}, within long, n_tokens long, {column}")
            .join(index, "file").select("doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", column.split()[0]))


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, then list them from these: place, length and checksum."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    path = scratch_path(spark, "token-files")
    write_token_files(docs, path, tokenizer_config())
    checksums = lambda parts: [zlib.crc32(part.astype("<u4").tobytes()) for part in parts]
    return decoded(spark, path, docs.schema["doc_id"].dataType.simpleString(), "ids_crc32 long", checksums, pa.int64())
