"""Near-duplicate groups against all pairs, and the pipeline on made-up documents."""

import random
import re
from itertools import combinations

import corpus_pipeline
from ledgerline.llm.components import components
from ledgerline.llm.near_duplicates import bands_for, least_agreement, near_duplicate_groups, without_near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[at : at + 5]) for at in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def grouped(links, nodes):
    group = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def made_up_texts():
    chooser = random.Random(5)
    words = [f"w{n}" for n in range(3000)]
    texts = [None, "", " \n", "short one", "Short ONE", "É x", "é x"]
    for _ in range(12):
        base = chooser.choices(words, k=200)
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 3, 8, 30):
            copy = list(base)
            for at in chooser.sample(range(200), edits):
                copy[at] = chooser.choice(words)
            texts.append("  ".join(copy).upper())
    return texts + [texts[7]] * 40 + ["z y x w v u " * 20_000]


def test_groups_equal_all_pairs(spark):
    texts = dict(enumerate(made_up_texts()))
    sets = {number: shingles(text) for number, text in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = {number: (len(sets[number]), group) for number, group in grouped(links, sets).items()}
    rows = [(number, text, "clash", -1) for number, text in texts.items()]
    docs = spark.createDataFrame([*rows, (None, texts[7], "clash", 0)], "doc_id long, text string, component string, a int").repartition(4)
    found = near_duplicate_groups(docs).collect()
    assert {row.id: (row.n_shingles, row.component) for row in found if row.id is not None} == want
    assert [row.component for row in found if row.id is None] == [None]
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {None} | {number for number, (_, group) in want.items() if number == group}
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_pairs_hidden_in_a_template_are_found(spark):
    chooser = random.Random(9)

    def edited(words, edits, name):
        words = list(words)
        for at in chooser.sample(range(400), edits):
            words[at] = f"{name}x{at}"
        return words

    template = [f"t{n}" for n in range(400)]
    texts = [edited(template, 5, f"form{n}") for n in range(300)]
    texts += [edited(texts[n], 1, f"copy{n}") for n in range(0, 300, 30)]
    texts = {number: " ".join(words) for number, words in enumerate(texts)}
    sets = {number: shingles(text) for number, text in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {row.id: row.component for row in found.collect()} == grouped(links, sets)


def test_the_similarity_is_a_choice(spark):
    assert (bands_for(85), least_agreement(85)) == (24, 105)
    chooser = random.Random(4)
    texts = []
    for name in range(400):
        base = [f"b{name}x{n}" for n in range(104)]
        copy = list(base)
        # Two changed words a distance apart touch 10 of 100 shingles: 90 of 110 are shared.
        for at in (chooser.randrange(10, 40), chooser.randrange(50, 90)):
            copy[at] = "changed"
        texts += [" ".join(base), " ".join(copy)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert without_near_duplicates(docs, similarity=85).count() == 800
    assert {row.doc_id for row in without_near_duplicates(docs, similarity=80).collect()} == set(range(0, 800, 2))
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, "").count() == 400


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 130)] + [(129, 99), (7, 7), (200, 201), (201, 200)]
    found = {row.id: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {node for link in links for node in link}
    assert found == grouped(links, nodes)


def test_pipeline_stages_take_effect(spark, tmp_path):
    chooser = random.Random(2)
    clean = [" ".join(chooser.choices([f"wor{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(600)], k=80)) for _ in range(6)]
    passage = " ".join(f"bench{chr(97 + n)}" for n in range(12))
    # The password is made up for the test.
    texts = [*clean, clean[0], f"{clean[1]} {passage}", "12 34", None, f"{clean[2][::-1]} password = abcdef99"]
    rows = [(number, text, "en", "src", len(text or "")) for number, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {0, 1, 2, 3, 4, 5, 10}
    assert all(row.round_trip and row.n_tokens > 0 for row in found.values())
