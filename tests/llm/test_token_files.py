"""Token files: an exact round trip, damage that is noticed, and odd rows. All texts are made up."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabloom.llm import token_files
from tabloom.llm.packing import tokenizer_config

SCHEMA = "doc_id long, text string, ids string, file string, start int"


def test_files_give_back_all_ids(spark, tmp_path):
    rng = random.Random(1)
    words = ["plain", "words", "Zoë", "naïve", "x1", "—", "日本", "don't"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(300)] + [None, "", "long text " * 40_000]
    rows = [(900 - i, text, "a", "b", 1) for i, text in enumerate(texts)] + [(7, "twice", "a", "b", 1)] * 2 + [(None, "no id", "a", "b", 1)]
    config = tokenizer_config()
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/out", config, file_tokens=5000)
    got = sorted(token_files.read_token_files(spark, f"{tmp_path}/out").collect(), key=lambda row: row.start)
    tokenizer, at = Tokenizer.from_str(config), 0
    assert len(list((tmp_path / "out/files").glob("*.rans"))) > 3
    for row, (doc_id, text, *_) in zip(got, sorted(rows, key=lambda row: row[0] or 0), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, list(row.ids)) == (doc_id, at, len(ids), ids)
        at += len(ids)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    token_files.write_token_files(docs, f"{tmp_path}/out", tokenizer_config())
    assert token_files.read_token_files(spark, f"{tmp_path}/out").count() == 0


@pytest.mark.parametrize("counts", [[5], [1, 0, 10**9], [3] * 70_000])
def test_blocks(counts):
    """Blocks of one id, of very rare ones and of many, over several checkpoints."""
    rng, counts = np.random.default_rng(2), np.array(counts)
    table = token_files.Frequencies.of_counts(counts)
    assert table.slots.sum() == 2**table.bits and ((table.slots > 0) == (counts > 0)).all()
    for sizes in ([1], [3, 1, 700], [2 * token_files.BLOCK_TOKENS + 5]):
        parts = [rng.choice(np.flatnonzero(counts), size) for size in sizes]
        block = token_files.encode_block(list(range(len(sizes))), parts, table)
        (ids, got), (_, again) = token_files.decode_blocks(block * 2, table)
        assert ids == list(range(len(sizes))) and all(map(np.array_equal, got, parts)) and all(map(np.array_equal, again, parts))
    damaged = bytearray(block)
    damaged[-3] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.decode_blocks(bytes(damaged), table))
