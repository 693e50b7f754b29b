"""Key lookups from facts into dimensions, with a size check before any broadcast."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Up to so many keys go to every task, so that the rows compared with them stay where they are.
FEW_KEYS = 500_000
#: The same for whole rows, which take more room.
FEW_ROWS = 100_000


def lookup_key(
    facts: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    id_col: str,
    out_col: str | None = None,
    fallback: int | None = None,
) -> DataFrame:
    """Left-join facts to a key-unique dimension and add its surrogate key.

    ``on`` pairs a fact column with a dimension column.  A miss gives
    ``fallback`` when one is given, else NULL.

    No broadcast is forced.  Dimensions are materialised tables, so the planner
    knows their size and broadcasts one only below
    ``spark.sql.autoBroadcastJoinThreshold``; above it the join shuffles, and
    adaptive execution splits the partitions of hot keys (one supplier or buyer
    can carry a large share of the facts).
    """
    out_col = out_col or id_col
    right = dim.select(*[F.col(d).alias(f"_k{i}") for i, (_, d) in enumerate(on)], F.col(id_col).alias("_id"))
    cond = [F.col(f) == F.col(f"_k{i}") for i, (f, _) in enumerate(on)]
    joined = facts.join(right, cond, "left")
    value = F.col("_id") if fallback is None else F.coalesce(F.col("_id"), F.lit(fallback).cast("bigint"))
    return joined.withColumn(out_col, value).drop("_id", *[f"_k{i}" for i in range(len(on))])


def fallback_key(c: str, fallback: int) -> Column:
    """Substitute a fixed member when a lookup missed."""
    return F.coalesce(F.col(c), F.lit(fallback).cast("bigint"))


def first_on_key(rows: DataFrame, keys: Sequence[str], turn: Column, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per key: the one with the least ``turn``, an integer that no two rows of a key share.

    For tables in which few keys repeat.  Only keys and turns are shuffled; the
    rows stay where they are and lose those that another row of their key
    precedes.  ``keep`` holds the repeated keys, so that their number decides how
    they are joined.  ``rows`` is read twice.
    """
    repeated = rows.select(*keys, turn.alias("_turn")).groupBy(*keys).agg(F.min("_turn").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = keep(repeated.where("_n > 1").drop("_n"))
    return rows.join(repeated, list(keys), "left").where(F.col("_first").isNull() | (F.col("_first") == turn)).drop("_first")


def few_or_many(keys: DataFrame, most: int | None = None) -> tuple[DataFrame, bool]:
    """Written keys ready for a join, and whether they are few: rows joined to few keys are not shuffled."""
    few = keys.count() <= (FEW_KEYS if most is None else most)
    return (F.broadcast(keys) if few else keys), few


def keys_in(table: DataFrame, rows: DataFrame, keys: Sequence[str], keep: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, bool]:
    """The keys of ``rows`` that ``table`` holds, as :func:`few_or_many` gives them; only keys are shuffled to find them."""
    return few_or_many(keep(table.select(*keys).join(rows.select(*keys), list(keys), "left_semi")))


def with_ids(
    rows: DataFrame,
    keys: Sequence[str],
    lookups: Mapping[str, tuple[DataFrame, Callable[[DataFrame, DataFrame], DataFrame]]],
    carried: Sequence[str],
    most: int | None = None,
) -> DataFrame:
    """``keys``, ``carried`` and the surrogate key of every dimension, dealt out by ranges of ``keys``, which no two rows share.

    ``lookups`` gives for each surrogate key the dimension and what adds the key
    from it.  Small dimensions go to every task.  For large ones only the columns
    looked up are shuffled; the ids found then meet their rows in the one
    shuffle that deals these out, so a row moves once however many dimensions
    have grown large.
    """
    found, small, large = rows, [], []
    for id_col, (dim, look_up) in lookups.items():
        dim, few = few_or_many(dim, most)
        if few:
            rows = look_up(rows, dim)
        else:
            found = look_up(found, dim)
        (small if few else large).append(id_col)
    if not large:
        return rows.select(*keys, *carried, *small).repartitionByRange(*keys)
    whole = rows.select(*keys, F.struct(*carried, *small).alias("_row"))
    both = whole.unionByName(found.select(*keys, F.struct(*large).alias("_ids")), allowMissingColumns=True)
    met = both.repartitionByRange(*keys).groupBy(*keys).agg(F.max("_row").alias("_row"), F.max("_ids").alias("_ids"))
    return met.select(*keys, "_row.*", "_ids.*")


def distinct_on_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order_by`` (``DISTINCT ON`` with an explicit order)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk")
