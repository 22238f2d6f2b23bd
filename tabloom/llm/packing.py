"""Pack documents into token sequences of a fixed length with little room left.

Only a document longer than a sequence is cut. All other choices depend on lengths
alone, so the plan is made from the number of pieces of each length: at most
``capacity`` numbers for any corpus. Martello and Toth's reduction first fixes the sets
of lengths that no better sequence could replace, such as pairs that fill a sequence
exactly. Best fit, longest first, packs the rest. Spark then deals the pieces of each
length out to the places that the plan has for it.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tabloom.llm.common import Recent, running_index, spread, written

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The classes of SPLIT among the characters up to U+00FF: lower-case letters, digits and white space.
LETTERS, NUMBERS, SPACES = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")
WORDS_KEPT = 200_000


class Encoder:
    """Token ids of whole texts, equal to those of the tokenizer in ``config`` (its JSON file).

    Words recur, so those in use are kept encoded, about ``WORDS_KEPT`` of them. This needs the split pattern above and a text within U+00FF.
    All other texts and tokenizers take the tokenizer's own path.
    """

    def __init__(self, config: str):
        parts = json.loads(config)
        self.tokenizer = Tokenizer.from_str(config)
        steps = (parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.by_word = parts["model"].get("end_of_word_suffix") == "</w>" and steps[0].get("pattern") == {"Regex": SPLIT}
        self.special = [token["content"] for token in parts["added_tokens"]]
        if self.by_word:
            self.words = Tokenizer.from_str(config)
            self.words.normalizer = normalizers.Sequence([])
            self.words.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            vocabulary = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.kept = Recent(WORDS_KEPT)

    def learn(self, words: list[str]) -> None:
        """Encode new words in one call; a token with a word end closes each."""
        for first in range(0, len(words), 1000):
            part = words[first:first + 1000]
            ids = np.array(self.words.encode(" ".join(part), add_special_tokens=False).ids, np.uint32)
            ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            raw = ids.tobytes()
            self.kept.update(zip(part, (raw[a:b] for a, b in zip([0, *ends], ends)), strict=True))

    def __call__(self, text: str) -> np.ndarray:
        try:
            text.encode("latin-1")
            plain = self.by_word and not any(token in text for token in self.special)
        except UnicodeEncodeError:
            plain = False
        if not plain:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        words = LATIN.findall(text.lower())
        self.kept.trim()
        new = [word for word in set(words) if word not in self.kept and word not in self.kept.aside]
        if new:
            self.learn(new)
        return np.frombuffer(b"".join(map(self.kept.__getitem__, words)), np.uint32)


@lru_cache(maxsize=1)
def encoder(config: str) -> Encoder:
    return Encoder(config)


def token_pieces(docs: DataFrame, config: str, capacity: int, end: int = 0) -> DataFrame:
    """Each document's tokens in pieces: (doc_id, piece, start, length, ids_crc32).

    A document is its text's ids and the id ``end``; null counts as empty. Pieces hold
    ``capacity`` tokens, the last one may hold fewer.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(config)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text), np.uint32(end)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": batch["doc_id"].dtype})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"))


def fix_dominant(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Take the sets out of ``counts`` that dominate all others with the same longest piece.

    ``counts[n]`` is the number of pieces of length ``n``; the capacity is its last index.
    Let ``k`` be the longest piece that fits beside a piece ``n``. The two are fixed if they
    fill the sequence, if no two pieces fit beside ``n``, or if at most two fit and ``k`` is as
    long as any such two. A piece that fits with no other is fixed alone.
    """
    capacity, fixed = len(counts) - 1, []
    for n in range(capacity, 0, -1):
        while counts[n]:
            counts[n] -= 1
            present = np.flatnonzero(counts[:capacity - n + 1])
            small = np.repeat(present[:3], np.minimum(counts[present[:3]], 3))[:3]
            counts[n] += 1
            if not len(present):
                fixed.append(((n,), times := int(counts[n])))
                counts[n] -= times
                continue
            k, room = int(present[-1]), capacity - n
            two = len(small) > 1 and small[:2].sum() <= room
            three = len(small) > 2 and small.sum() <= room
            if k < room and (three or two and longest_two(counts, n, room) > k):
                break
            times = int(counts[n] // 2 if k == n else min(counts[n], counts[k]))
            fixed.append(((n, k), times))
            counts[n] -= times
            counts[k] -= times
    return fixed


def longest_two(counts: np.ndarray, n: int, room: int) -> int:
    """The greatest sum within ``room`` of two pieces other than one piece of length ``n``."""
    left = counts[:room + 1].copy()
    if n <= room:
        left[n] -= 1
    present = np.flatnonzero(left)
    partner = np.searchsorted(present, room - present, side="right") - 1
    sums = [int(a + present[b]) for a, b in zip(present, partner) if b >= 0 and (present[b] != a or left[a] > 1)]
    sums += [int(a + present[b - 1]) for a, b in zip(present, partner) if b >= 1]
    return max(sums, default=0)


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``counts`` longest first, each piece where it leaves the least room.

    Sequences with equal contents are handled as one entry with a number of times. As the
    fullest sequence that takes a piece stays the fullest, it takes as many as fit at once.
    """
    capacity = len(counts) - 1
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for n in range(capacity, 0, -1):
        left = int(counts[n])
        for room in range(n, capacity + 1):
            if not left:
                break
            each = room // n
            while left and (by_room.get(room) or room == capacity):
                held, times = by_room[room].pop() if by_room[room] else ((), left)
                used = min(times, left // each)
                if used:
                    by_room[room - each * n].append((held + (n,) * each, used))
                    left -= used * each
                if used < times and 0 < left < each:
                    by_room[room - left * n].append((held + (n,) * left, 1))
                    left, used = 0, used + 1
                if held and used < times:
                    by_room[room].append((held, times - used))
    return [entry for entries in by_room.values() for entry in entries]


def packing_plan(counts: np.ndarray) -> pd.DataFrame:
    """Places for the pieces of every length: (of_length, first, last, sequence, offset).

    Pieces number ``first`` to ``last`` of a length go to the sequences from ``sequence``
    on, one each, at ``offset``.
    """
    counts = counts.copy()
    dealt, sequence, rows = np.zeros(len(counts), np.int64), 0, []
    for held, times in fix_dominant(counts) + best_fit(counts):
        offset = 0
        for length in held:
            rows.append((length, dealt[length], dealt[length] + times - 1, sequence, offset))
            dealt[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["of_length", "first", "last", "sequence", "offset"], dtype="int64")


def pack(docs: DataFrame, config: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Packed sequences: the pieces of :func:`token_pieces` with (sequence_id, offset).

    Offsets in a sequence are gapless from 0. Repeated rows are packed one by one; an
    empty table gives an empty table. Columns other than doc_id and text are ignored.
    """
    pieces = written(token_pieces(docs, config, capacity, end)
                     .withColumn("draw", spread("doc_id", "piece", "ids_crc32")), "pieces")
    lengths = pieces.groupBy("length").agg(F.count("*").alias("n")).toPandas()  # one row per length
    counts = np.zeros(capacity + 1, np.int64)
    counts[lengths["length"].to_numpy(dtype=int)] = lengths["n"]
    plan = docs.sparkSession.createDataFrame(
        packing_plan(counts), "of_length long, first long, last long, sequence long, offset long")
    return (running_index(pieces, "length", "draw")
            .join(F.broadcast(plan), (F.col("length") == F.col("of_length")) & F.col("position").between(F.col("first"), F.col("last")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.col("position") - F.col("first")).alias("sequence_id"), "offset"))


def tokenizer_config(path: str | None = None) -> str:
    """The tokenizer's JSON file; by default the word-level BPE in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token sequences of 2048 with as few sequences as best fit finds."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_config())
