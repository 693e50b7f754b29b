"""Text measures against brute force, and cutoffs against exact binomial sums, on made-up rows."""

import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from ledgerline.llm.quality_rules import Rule, binomial_tail, judge, proven_cutoffs
from ledgerline.llm.text_measures import with_measures


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    repeated = {at + n for at, window in enumerate(windows) if seen[window] > 1 for n in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_brute_force(spark, odd_documents):
    more = ["a b c a b c", "a b c d\na b c d\n\n\n x \n x ", "a a a a", "é# $| x <b>", "x y z " * 5_000, " \t\n"]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(more, 100)), "doc_id long, text string"))
    docs = docs.withColumn("n_words", F.lit("clash"))
    measured = with_measures(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, measured.collect())) == Counter((row.doc_id, *brute_force(row.text)) for row in docs.collect())


def test_binomial_tail_is_exact(spark):
    cases = [(10, 0), (100, 1), (1000, 7), (5000, 30), (5000, 49), (3, 2)]
    df = spark.createDataFrame(cases, "n long, k long").withColumn("tail", binomial_tail(F.col("n"), F.col("k"), 0.01))
    for n, k, tail in df.collect():
        want = sum(comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) if k <= n * 0.01 else 1.0
        assert abs(tail - want) < 1e-9


def test_only_proven_cutoffs_apply(spark):
    # Stratum "a" has many good documents of which few exceed 3; "b" has too few to prove anything.
    rows = [("a", float(n % 4)) for n in range(2000)] + [("a", 9.0)] * 5 + [("b", 1.0)] * 20
    good = spark.createDataFrame(rows, "stratum string, value double")
    rule = Rule("value", "value", (2.0, 3.0, 8.0))
    found = {row.stratum: row.cutoffs for row in proven_cutoffs(good, (rule,), 0.02, 0.05).collect()}
    assert found == {"a": {"value": 3.0}}


def test_a_few_hundred_good_documents_prove_cutoffs(spark):
    # Made-up measures: "d" has long words throughout, which must not keep the other rules from applying; "e" is too small.
    rows = [(lang, 0.0, 5.0) for lang in "abc" for _ in range(230)] + [("d", 0.0, 40.0)] * 230 + [("e", 0.0, 5.0)] * 20
    good = spark.createDataFrame(rows, "stratum string, symbols double, length double")
    rules = (Rule("symbols", "symbols", (0.1, 0.2, 1.0)), Rule("length", "length", (7.0, 15.0)))
    found = {row.stratum: row.cutoffs for row in proven_cutoffs(good, rules, 0.02, 0.05).collect()}
    assert found == {lang: {"symbols": 0.1, "length": 7.0} for lang in "abc"} | {"d": {"symbols": 0.2}}


def test_judging_keeps_every_row(spark, odd_documents):
    measured = with_measures(odd_documents.withColumn("lang", F.lit(None).cast("string")))
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = judge(measured, none)
    assert judged.count() == odd_documents.count()
    assert judged.where(F.size("rejected_by") > 0).count() == 0
    assert judge(measured.limit(0), none).collect() == []
    # Columns with the names that judging uses itself stay as they are.
    clashing = measured.withColumns({"stratum": F.lit("own"), "cutoffs": F.lit(7), "rejected_by": F.lit("old")})
    good = measured.select("doc_id", F.lit(1).alias("quality"))
    found = judge(clashing, good).select("stratum", "cutoffs", "rejected_by").distinct().collect()
    assert [tuple(row) for row in found] == [("own", 7, [])]
