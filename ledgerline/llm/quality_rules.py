"""Quality cutoffs that reject only few good documents, proven on labelled ones.

Every rule measures a text and has a ladder of cutoffs.  The ladders are joined
into one fixed sequence of cutoffs, and every cutoff adds to those before it.  For
each stratum, an exact binomial test on the labelled good documents asks after each
step whether all cutoffs so far reject more than the allowed share of good ones.
Rejections only grow along the sequence, so that the first failure ends it, and the
tests of a stratum need no more than the error level of one.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize


@dataclass(frozen=True)
class Rule:
    """Rejects documents in which ``measure`` (an SQL expression) exceeds the cutoff; ``ladder`` ascends."""

    name: str
    measure: str
    ladder: tuple[float, ...]


#: Over the columns of ``text_measures``.
RULES = (
    Rule("symbols_per_word", "n_symbols / greatest(n_words, 1)", (0.1, 0.2, 0.5, 1.0, 2.0)),
    Rule("repeated_share", "n_repeat_words / greatest(n_words, 1)", (0.2, 0.3, 0.4, 0.5, 0.7, 0.9)),
    Rule("repeated_lines", "n_dup_lines", (2.0, 4.0, 8.0, 16.0)),
    Rule("word_length", "word_chars / greatest(n_words, 1)", (6.5, 7.0, 8.0, 10.0, 15.0)),
)


def binomial_tail(n: Column, at_most: Column, chance: float) -> Column:
    """Probability of at most so many rejections among ``n`` documents that are each rejected with ``chance``.

    Summed term by term in logarithms.  Beyond the mean the answer is near one
    half or more, which no test accepts, so 1 is returned without summing.
    """
    odds = F.log(F.lit(chance / (1 - chance)))
    first = n * F.log(F.lit(1 - chance))
    start = F.struct(first.alias("log"), F.exp(first).alias("sum"))

    def add(total: Column, k: Column) -> Column:
        log = total["log"] + F.log((n - k + 1) / k) + odds
        return F.struct(log.alias("log"), (total["sum"] + F.exp(log)).alias("sum"))

    terms = F.when(at_most > 0, F.sequence(F.lit(1).cast("long"), at_most)).otherwise(F.array().cast("array<long>"))
    return F.when(at_most > n * chance, F.lit(1.0)).otherwise(F.aggregate(terms, start, add, lambda total: total["sum"]))


def tightening(rules: tuple[Rule, ...]) -> list[tuple[Rule, float]]:
    """The sequence of cutoffs: each rule's ladder in turn without its strictest cutoff, then the strictest of each.

    The strictest cutoffs fail first where good documents are unusual, and would keep the rules after them from applying.
    """
    return [(rule, cutoff) for rule in rules for cutoff in rule.ladder[:0:-1]] + [(rule, rule.ladder[0]) for rule in rules]


def proven_cutoffs(good: DataFrame, rules: tuple[Rule, ...], false_rejection: float, error: float) -> DataFrame:
    """Cutoffs from good documents (``stratum`` and the rules' columns): ``stratum``, ``cutoffs`` (a map by rule name).

    ``false_rejection`` is the share of good documents that all rules together
    may reject in a stratum; ``error`` the chance that they reject more in any.
    Strata with too few good documents to prove anything take no part of it.
    """
    steps = tightening(rules)
    # The step that rejects a document first; 0 if none does.
    first = F.array_position(F.array(*(F.expr(rule.measure) > cutoff for rule, cutoff in steps)), True)
    reached = good.select("stratum", first.alias("first")).groupBy("stratum", "first").agg(F.count("*").alias("rows"))
    strata = (
        reached.groupBy("stratum")
        .agg(F.sum("rows").alias("n"), F.collect_list(F.struct("first", "rows")).alias("reached"))
        .where(F.pow(F.lit(1 - false_rejection), "n") <= error)
        # One row for each stratum: small enough to be counted in one place.
        .withColumn("strata", F.count("*").over(Window.partitionBy()))
    )
    ladder = F.array(*(F.struct(F.lit(rule.name).alias("rule"), F.lit(cutoff).alias("cutoff")) for rule, cutoff in steps))
    tests = strata.select("*", F.posexplode(ladder).alias("step", "added"))
    rejected = F.aggregate(
        F.filter("reached", lambda one: one["first"].between(1, F.col("step") + 1)), F.lit(0).cast("long"), lambda total, one: total + one["rows"]
    )
    tests = tests.select("stratum", "added.*", "n", "strata", rejected.alias("rejected"))
    proven = tests.where(binomial_tail(F.col("n"), F.col("rejected"), false_rejection) <= error / F.col("strata"))
    strictest = proven.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
    return strictest.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def _unused(name: str, columns: list[str]) -> str:
    """The name, lengthened until no column has it."""
    taken = {column.lower() for column in columns}
    while name in taken:
        name += "_"
    return name


def judge(
    measured: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    id_column: str = "doc_id",
    label_column: str = "quality",
    rules: tuple[Rule, ...] = RULES,
    false_rejection: float = 0.02,
    error: float = 0.05,
) -> DataFrame:
    """``measured`` (columns of ``text_measures``) with ``rejected_by``, the names of the rules each document breaks.

    ``labels`` has 1 for good documents; a document with several labels counts
    as good if all are 1.  A null stratum is a stratum of its own.  Without
    enough labels nothing is proven and nothing rejected.  Null ids are judged
    like others but match no label.  All columns stay, whatever their names; only
    an older ``rejected_by`` is replaced.
    """
    columns = [name for name in measured.columns if name.lower() != "rejected_by"]
    stratum, cutoffs_name = (_unused(name, columns) for name in ("stratum", "cutoffs"))
    measured = measured.select(*columns, F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias(stratum))
    good = labels.groupBy(F.col(id_column).alias("good_id")).agg(F.min(label_column).alias("good")).where("good = 1")
    holdout = measured.join(good, measured[id_column] == good["good_id"], "left_semi")
    # Written, so that its size is known and the join below broadcasts it while it is small.
    stratified = holdout if stratum == "stratum" else holdout.drop("stratum").withColumnRenamed(stratum, "stratum")
    cutoffs = materialize(proven_cutoffs(stratified, rules, false_rejection, error)).toDF(stratum, cutoffs_name)
    broken = F.array_compact(
        F.array(*(F.when(F.expr(rule.measure) > F.col(cutoffs_name)[rule.name], F.lit(rule.name)) for rule in rules))
    )
    joined = measured.join(cutoffs, stratum, "left")
    return joined.select(*columns, F.coalesce(broken, F.array().cast("array<string>")).alias("rejected_by"))
