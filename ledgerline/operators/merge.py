"""Merges of a source batch into a keyed target table.

Parquet has no ``MERGE``, so each merge is one join that returns the whole new
target plus an action column (``insert``, ``update`` or ``keep``); the caller
writes it and reads the counts from the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "_action"


class DuplicateKeyError(ValueError):
    """Two different source rows carry one key in a single merge."""


def null_safe_changed(cols: Sequence[str], left: str = "t", right: str = "s") -> Column:
    """True when any column differs between the two sides, NULL equal to NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` when two distinct source rows share a key."""
    dup = source.distinct().groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"two different source rows for key {dup[0].asDict()}")


def upsert_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    check_unique: bool = True,
) -> DataFrame:
    """Insert new keys; for known keys overwrite ``update_cols`` only, NULLs included.

    Source rows must have the target's columns.  A known key's other columns
    keep their target values.  The result carries ``_action``: ``insert`` for new
    keys, ``update`` for known keys met by the source, ``keep`` otherwise.
    """
    if check_unique:
        assert_unique_keys(source, keys)
    cols = target.columns
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.select(*cols).withColumn("_in_s", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    j = t.join(s, cond, "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in update_cols:
            # ``when`` rather than ``coalesce``: a NULL in the source overwrites.
            out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    action = F.when(~in_t, "insert").when(in_s, "update").otherwise("keep")
    return j.select(*out, action.alias(ACTION))


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append source rows whose key the target lacks; one row per new key."""
    new = source.select(*target.columns).dropDuplicates(list(keys)).join(target.select(*keys), list(keys), "left_anti")
    return target.withColumn(ACTION, F.lit("keep")).unionByName(new.withColumn(ACTION, F.lit("insert")))


def scd1_overwrite(dim: DataFrame, source: DataFrame, keys: Sequence[str], keep: Sequence[str] = ("insert_dt",)) -> DataFrame:
    """Type 1 dimension: overwrite every attribute except the key and ``keep`` columns."""
    attrs = [c for c in dim.columns if c not in keys and c not in keep]
    return upsert_columns(dim, source, keys, attrs)


def merge_changed(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    stamp_col: str,
    stamp: Column,
) -> DataFrame:
    """Insert new keys; update a known key only when a compared column differs.

    An updated row takes the source's ``compare_cols`` and ``stamp`` in
    ``stamp_col``; unchanged rows keep everything.  NULL equals NULL.
    """
    cols = target.columns
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.select(*cols).withColumn("_in_s", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    j = t.join(s, cond, "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    changed = in_t & in_s & null_safe_changed(compare_cols)
    out = []
    for c in cols:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        elif c == stamp_col:
            out.append(F.when(~in_t, stamp).when(changed, stamp).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in compare_cols:
            out.append(F.when(~in_t | changed, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    action = F.when(~in_t, "insert").when(changed, "update").otherwise("keep")
    return j.select(*out, action.alias(ACTION))


def conditional_update(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on the rows matching ``predicate``; other rows are unchanged."""
    return df.withColumns({c: F.when(predicate, v).otherwise(F.col(c)) for c, v in assignments.items()})


def merge_counts(merged: DataFrame) -> tuple[int, int]:
    """Rows inserted and rows updated by a merge result."""
    row = merged.agg(
        F.count_if(F.col(ACTION) == "insert").alias("i"),
        F.count_if(F.col(ACTION) == "update").alias("u"),
    ).first()
    return int(row["i"]), int(row["u"])
