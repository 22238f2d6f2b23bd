"""Run detection against a search word by word. All texts are made up."""

import numpy as np
import pandas as pd

from tabloom.llm import periodic_runs


def runs_of(words):
    """All runs (start, length, period), by trying every period at every word."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs(monkeypatch):
    monkeypatch.setattr(periodic_runs, "BATCH_WORDS", 200)
    rng = np.random.default_rng(4)
    for _ in range(80):
        texts = []
        for n in [0, *rng.integers(1, 250, 5), 900]:
            words = rng.integers(0, rng.choice([1, 2, 3, 40]), n)
            if n and rng.random() < 0.6:
                at, period = int(rng.integers(0, n)), 1 + int(rng.integers(0, n // 5 + 1))
                words[at:] = np.resize(words[at:at + period], n - at)
            texts.append(words)
        got = periodic_runs.find_runs(np.concatenate(texts), np.array([len(words) for words in texts]))
        for i, words in enumerate(texts):
            own = got[got["text"] == i][["start", "length", "period"]]
            assert list(own.itertuples(index=False, name=None)) == runs_of(words.tolist())


def test_collapse(spark):
    texts = [None, "", " \n", "no runs here", "so " * 9 + "it\tgoes", "a b c " * 5 + "a b x", "na " * 50_000, "so " * 9 + "it\tgoes"]
    docs = spark.createDataFrame([(i or None, text, "x", 2) for i, text in enumerate(texts)], "doc_id long, text string, runs string, words int")
    got = {row.doc_id: row for row in periodic_runs.collapse_runs(docs).collect()}
    assert {i: [tuple(run) for run in row.runs] for i, row in got.items()} == {
        None: [], 1: [], 2: [], 3: [], 4: [(0, 9, 1)], 5: [(0, 17, 3)], 6: [(0, 50_000, 1)], 7: [(0, 9, 1)]}
    assert [got[i].collapsed for i in (None, 1, 2, 3, 4, 5, 6)] == ["", "", "", "no runs here", "so it goes", "a b c x", "na"]
    report = periodic_runs.run_report(docs).toPandas().set_index("doc_id").loc[5]
    assert (report["n_runs"], report["start"], report["length"], report["period"], report["exponent_milli"]) == (1, 0, 17, 3, 5666)
    assert pd.isna(periodic_runs.run_report(docs.where("doc_id = 3")).first().start)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
