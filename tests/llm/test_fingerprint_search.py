import hashlib
import re

import numpy as np

from tabloom.llm.fingerprints import fingerprinted_documents, near_documents, near_fingerprints


def fingerprint(text: str) -> int | None:
    words = {w for w in re.split("[ \t\n\r]+", text or "") if w}
    if not words:
        return None
    bits = np.array([[int(b) for b in f"{int.from_bytes(hashlib.md5(w.encode()).digest()[:8]):064b}"] for w in words])
    return int("".join("1" if 2 * n > len(words) else "0" for n in bits.sum(axis=0)), 2)


def test_near_documents_match_brute_force(spark):
    """Texts with a few changed words, copies, other white space, and odd rows."""
    rng = np.random.default_rng(4)
    texts = []
    for _ in range(12):
        words = [f"wört{w}" for w in rng.integers(0, 5000, 150)]
        texts.append(" ".join(words))
        for changed in (1, 2, 5, 12, 40):
            other = list(words)
            for i in rng.choice(150, changed, replace=False):
                other[i] = f"new{rng.integers(0, 5000)}"
            texts.append("\n".join(reversed(other)))
    texts += [texts[0], texts[0].replace(" ", "\t\r "), texts[0].upper(), "one", "one one", "", None, " \n", " "]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, texts[0])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = near_documents(docs).collect()
    prints = {i: fingerprint(t) for i, t in enumerate(texts) if fingerprint(t) is not None}
    want = {(a, b, (x ^ y).bit_count()) for a, x in prints.items() for b, y in prints.items()
            if a != b and (x ^ y).bit_count() <= 6}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert len({d for *_, d in want}) > 4
    assert near_documents(docs.where("false")).isEmpty()


def test_search_broadcasts_no_table(spark, capsys):
    """Block tables and documents grow with the corpus, so none is gathered by the driver."""
    prints = spark.range(100).withColumnRenamed("id", "fingerprint")
    near_fingerprints(prints, prints).explain()
    near_documents(spark.createDataFrame([(1, "a b"), (2, "b a")], "doc_id long, text string")).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 3 and "Broadcast" not in plans


def test_edited_documents_stay_near(spark, tmp_path):
    """The report on edited texts: what it exchanges, and that one word repeated for a quarter of a text doesn't take over."""
    rng = np.random.default_rng(6)
    prose = [" ".join(f"w{w}" for w in rng.integers(0, 900, 300)) for _ in range(6)]
    texts = {3: prose[0], 5: "again " * 400, 8: prose[1], 9: None, 12: "a few short words make up this one", 20: prose[2], 21: prose[2]}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in fingerprinted_documents(spark, str(tmp_path)).collect()}
    assert set(got) == set(texts)
    ids = sorted(texts)
    for doc_id, after in zip(ids, ids[1:] + ids[:1]):
        text, following = texts[doc_id] or "", texts[after] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert got[doc_id].n_chars == len(text)
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert all(got[i].near_edited > 0.5 > got[i].near_next for i in (3, 8, 12))
    assert got[20].fingerprint == got[21].fingerprint and got[20].near_next == 1
