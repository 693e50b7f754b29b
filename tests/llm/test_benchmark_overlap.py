"""Benchmark overlap against a brute-force search on made-up rows."""

import re
from collections import Counter

from ledgerline.llm.benchmark_overlap import find_overlap, without_overlap

PASSAGE = "one Two three four five six seven eight nine ten eleven twelve"


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items, size=10):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        item_words = words(item_text)
        length = min(size, len(item_words))
        for start in range(len(item_words) - length + 1 if item_words else 0):
            window = item_words[start : start + length]
            for at in range(len(own) - length + 1):
                if own[at : at + length] == window:
                    hit.update(range(at, at + length))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def tables(spark):
    items = [(1, PASSAGE), (12, PASSAGE + " thirteen"), (3, "short, item É"), (4, None), (5, "..."), (6, "lone"), (7, "a a a a a a a a a a a")]
    texts = [
        None, "", "!!", PASSAGE, f"x {PASSAGE.upper()}. y", "one two three four five six seven eight nine", "short item É and SHORT-ITEM é",
        f"{PASSAGE} z {PASSAGE}", "a " * 30, "clean words only here", "alone lone", PASSAGE + " thirteen fourteen", "b " * 50_000 + PASSAGE, PASSAGE,
    ]
    docs = [(number, text, "clash", 5) for number, text in enumerate(texts)] + [(None, PASSAGE, "clash", 5), (3, "repeats an id", "", 1)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, item_id string, n_hit int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
        items,
    )


def test_overlap_equals_brute_force(spark):
    docs, benchmark, items = tables(spark)
    want = Counter((row.doc_id, *brute_force(row.text, items)[:2], ",".join(brute_force(row.text, items)[2])) for row in docs.collect())
    found = find_overlap(docs, benchmark).collect()
    assert Counter((row.id, row.n_words, row.n_hit, ",".join(row["items"])) for row in found) == want
    assert all(row.n_hit == sum(span.end - span.start for span in row.spans) for row in found)


def test_contaminated_documents_go_and_clean_ones_keep_their_columns(spark):
    docs, benchmark, items = tables(spark)
    gone = {row.doc_id for row in docs.collect() if brute_force(row.text, items)[1]}
    kept = without_overlap(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(row.doc_id for row in docs.collect() if row.doc_id not in gone)


def test_empty_tables(spark):
    docs, benchmark, _ = tables(spark)
    assert find_overlap(docs.limit(0), benchmark).collect() == []
    assert sum(row.n_hit for row in find_overlap(docs, benchmark.limit(0)).collect()) == 0


def test_a_broadcast_too_large_is_joined_by_a_shuffle(spark, monkeypatch):
    from ledgerline.llm import benchmark_overlap

    docs, benchmark, _ = tables(spark)
    whole = sorted(map(str, find_overlap(docs, benchmark).collect()))
    monkeypatch.setattr(benchmark_overlap, "BROADCAST_WINDOWS", 0)
    assert sorted(map(str, find_overlap(docs, benchmark).collect())) == whole
