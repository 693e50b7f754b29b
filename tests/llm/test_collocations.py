"""Phrases against counts made in memory; quotient filters against plain counters."""

import os
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import collocations as module
from ledgerline.llm import quotient_filter as qf
from ledgerline.llm.collocations import Packing, collocations


def _in_memory(rows, top):
    counts = {}
    for lang, text in rows:
        found, total = counts.setdefault(lang or "und", (Counter(), Counter()))
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total["words"] += len(words)
            for size in (1, 2, 3):
                found.update(tuple(words[at : at + size]) for at in range(len(words) - size + 1))
    out = []
    for lang, (found, total) in counts.items():
        candidates = {phrase: count for phrase, count in found.items() if len(phrase) > 1 and count >= 10}
        kept = []
        for phrase, a in candidates.items():
            if any(100 * candidates.get(longer, 0) >= 50 * a for longer in candidates if len(longer) > len(phrase) and phrase in (longer[:2], longer[1:])):
                continue
            score, k = min((1000000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total["words"], -score))
    return sorted(out)


def test_filters_lose_nothing():
    random = np.random.default_rng(1)
    for bits in (1, 2, 7, 40, 63):
        spread = qf.Permutation(bits)
        numbers = random.integers(0, 2**bits, 3000, dtype=np.uint64)
        assert (spread.undo(spread.apply(numbers)) == numbers).all()
        if bits == 7:
            assert len(set(spread.apply(np.arange(128)).tolist())) == 128
        parts = [np.unique(spread.apply(part), return_counts=True) for part in np.array_split(numbers, 3)]
        merged = qf.merge([qf.load(*qf.store(*part, bits), bits) for part in parts])
        assert Counter(numbers.tolist()) == dict(zip(spread.undo(merged[0]).tolist(), merged[1].tolist(), strict=True))


@pytest.mark.parametrize("most", [1, 4000, 2**21 - 1, 2**21, 2**30])
def test_phrases_as_numbers(most):
    words = [np.array([0, 1, most, most // 2]) for _ in range(3)]
    words[1], words[2] = words[1][::-1], np.roll(words[2], 1)
    high, packed = Packing(most).pack(words)
    assert packed.max() < 2**63
    for row in range(4):
        assert [int(word[0]) for word in Packing(most).unpack(int(high[row]), packed[row : row + 1])] == [int(word[row]) for word in words]


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_of_documents(spark, data_root, monkeypatch, top):
    monkeypatch.setattr(module, "RANGE_WORDS", 10_000)
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("lang", "text")
    found = sorted(map(tuple, collocations(documents, top).collect()))
    assert found == _in_memory(map(tuple, documents.collect()), top)
    assert len(found) >= 4 * min(top, 100)


def test_odd_rows(spark):
    texts = [None, "", " \t ", "...", "New York\tNEW  york, new. York" * 12, "é É è;" * 11, "a a a a a a a a a a a a a", "x\x0by z\x1cw x y " * 10]
    rows = [(lang, text) for text in texts for lang in (None, "en", "und")]
    df = spark.createDataFrame([(*row, 1, "w") for row in rows], "lang string, text string, n int, words string")
    assert sorted(map(tuple, collocations(df, 2000).collect())) == _in_memory(rows, 2000)
    assert collocations(df.limit(0), 10).count() == 0
    assert collocations(df.limit(2), 10).count() == 0
