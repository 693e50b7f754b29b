"""SimHash groups against fingerprints computed bit by bit and links found over all pairs."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.simhash_groups import Groups, fingerprint, segments, simhash_groups


def _bit_by_bit(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[at : at + 4]) for at in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes) > 0)


def _by_all_pairs(prints, distance=4):
    """Smallest id reachable for each (id, print), by comparing every two."""
    groups = Groups()
    values = np.array([value for _, value in prints], dtype=np.uint64)
    ids = [number for number, _ in prints]
    for at, value in enumerate(values):
        for other in np.flatnonzero(np.bitwise_count(values[at:] ^ value) <= distance) + at:
            groups.join(ids[at], ids[int(other)])
    return {number: groups.top(number) for number in ids}


def test_fingerprints_bit_by_bit():
    texts = [None, "", " \t\n", "One", "a b c", "A b C d", "a b c d e\x1cf \x0b g", "ÄÖ x y z ä ö x y z ß", "tick tock " * 700]
    assert [fingerprint(text) for text in texts] == [_bit_by_bit(text) for text in texts]


def test_one_segment_of_close_fingerprints_differs_by_at_most_one_bit():
    for distance in range(9):
        cut = segments(distance)
        assert [bit for segment in cut for bit in segment] == list(range(64))
        assert distance < 2 * len(cut)


def test_groups_equal_those_of_all_pairs(spark, small_dir):
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    found = {row["id"]: row["component"] for row in simhash_groups(documents).collect()}
    prints = [(row["doc_id"], _bit_by_bit(row["text"])) for row in documents.collect()]
    assert found == _by_all_pairs(prints)
    assert len(set(found.values())) < len(found)


@pytest.mark.parametrize("dense", [True, False])
def test_links_that_variants_alone_can_find(spark, monkeypatch, dense):
    """Made-up fingerprints: a chain and a cloud around one value, each step or member a few bits away."""
    random = np.random.default_rng(3)
    value, prints = 0x0123456789ABCDEF, []
    for number in range(300):
        start = value if dense or not prints else prints[-1][1]
        flips = random.choice(64, size=2 if dense else 4, replace=False).tolist()
        prints.append((number, start ^ sum(1 << bit for bit in flips)))
    prints += [(1000 + number, int(other)) for number, other in enumerate(random.integers(0, 2**63, 200))]
    signed = [(number, int(np.uint64(value).astype(np.int64))) for number, value in prints]
    rows = spark.createDataFrame(signed, "doc_id long, text long")
    monkeypatch.setattr(
        "ledgerline.llm.simhash_groups.fingerprints", lambda df, *_: df.select(F.col("doc_id").alias("id"), F.col("text").alias("print"))
    )
    assert {row["id"]: row["component"] for row in simhash_groups(rows).collect()} == _by_all_pairs(prints)


def test_odd_rows(spark, odd_documents):
    found = simhash_groups(odd_documents).collect()
    assert len(found) == odd_documents.count()
    component = {row["id"]: row["component"] for row in found if row["id"] != 3}
    assert component[0] == component[1] == component[2] == 0, "texts without words are alike"
    assert component[10] == component[11] == 10
    assert component[None] is None
    assert simhash_groups(odd_documents.limit(0)).count() == 0
