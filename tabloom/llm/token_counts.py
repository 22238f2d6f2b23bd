"""Count the word pieces of texts without building them.

Greedy longest match takes the longest vocabulary piece at each point of a word. Done
naively, it reads characters again after every piece. Here a trie has failure links: each
node knows how many pieces greedy matching would have closed before the text left over
continues at another node. So every byte is read once and a word's count is a sum.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r" ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
WORDS_KEPT = 1_000_000
ROOT = 0


class PieceCounter:
    """Number of greedy longest-match pieces of a word, given as bytes.

    ``pieces`` should hold all 256 single bytes; a byte that no piece covers is counted as
    one piece.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.step: dict[int, int] = {}  # node * 256 + byte -> node
        whole, parents = [False], [(ROOT, 0)]
        for piece in sorted({*pieces, *(bytes([b]) for b in range(256))} - {b""}):
            node = ROOT
            for byte in piece:
                at = node * 256 + byte
                node = self.step.setdefault(at, len(whole))
                if node == len(whole):
                    whole.append(False)
                    parents.append((at // 256, byte))
            whole[node] = True
        self.fail, self.closed = [ROOT] * len(whole), [0] * len(whole)
        depth = [0] * len(whole)
        for node in range(1, len(whole)):
            depth[node] = depth[parents[node][0]] + 1
        for node in sorted(range(1, len(whole)), key=depth.__getitem__):
            if whole[node]:
                self.closed[node] = 1
                continue
            parent, byte = parents[node]
            self.closed[node] = self.closed[parent]
            left = self.fail[parent]
            while (to := self.step.get(left * 256 + byte)) is None:
                self.closed[node] += self.closed[left]
                left = self.fail[left]
            self.fail[node] = to
        self.kept: dict[str, int] = {}

    def count(self, word: bytes) -> int:
        step, fail, closed, node, total = self.step, self.fail, self.closed, ROOT, 0
        for byte in word:
            while (to := step.get(node * 256 + byte)) is None:
                total += closed[node]
                node = fail[node]
            node = to
        while node:
            total += closed[node]
            node = fail[node]
        return total

    def count_text(self, text: str) -> tuple[int, int]:
        """Words and pieces of a text. Counts of recent words are kept."""
        words, kept = WORD.findall(text), self.kept
        if len(kept) > WORDS_KEPT:
            kept.clear()
        for word in set(words):
            if word not in kept:
                kept[word] = self.count(word.encode("utf-8", "surrogatepass"))
        return len(words), sum(map(kept.__getitem__, words))


def byte_pieces(config: str) -> set[bytes]:
    """The vocabulary of a byte-level tokenizer's JSON file as bytes.

    Such files write printable Latin-1 characters as themselves and the other bytes, in
    order, as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    parts = json.loads(config)
    special = {token["content"] for token in parts["added_tokens"]}
    return {bytes(byte_of[c] for c in piece) for piece in parts["model"]["vocab"] if piece not in special}


@lru_cache(maxsize=1)
def counter(config: str) -> PieceCounter:
    return PieceCounter(byte_pieces(config))


def count_tokens(docs: DataFrame, config: str) -> DataFrame:
    """Add up the pieces of each text: (doc_id, n_words, n_tokens).

    Words are runs of letters, digits or other characters with the space before them, and
    runs of white space. Null counts as empty and has none. One row per row of ``docs``,
    whose other columns are ignored.
    """
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = counter(config)
        for batch in batches:
            words, tokens = zip(*map(pieces.count_text, batch["text"]), strict=True) if len(batch) else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": words, "n_tokens": tokens})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(counts, f"doc_id {kind}, n_words long, n_tokens long"))


def vocabulary_config(path: str | None = None) -> str:
    """The vocabulary's JSON file; by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), vocabulary_config())
