"""Surrogate keys that are unique, deterministic and never change once given."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def surrogate_keys(
    new_rows: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    bucket_by: Sequence[str] = (),
    start: int | Column = 0,
    hash_buckets: int = 16,
) -> DataFrame:
    """Give each row of ``new_rows`` a unique bigint ``id_col`` greater than ``start``.

    Rows are split into buckets by ``bucket_by`` (for example the run that first
    saw them) and a hash of ``order_by``.  A small table of bucket sizes is
    prefix-summed to give each bucket its offset, and ``row_number`` runs inside
    each bucket only, so no task ever numbers the whole input.  The ids depend on
    the data alone, not on partitioning, and ``order_by`` must identify a row.
    """
    hashed = new_rows.withColumn("_kb", F.pmod(F.xxhash64(*order_by), F.lit(hash_buckets)))
    bucket_cols = [*bucket_by, "_kb"]
    sizes = hashed.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_n"))
    # The sizes table has one row per bucket, so a single ordered pass over it is cheap.
    before = Window.orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(*bucket_cols).orderBy(*order_by)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        hashed.join(offsets, bucket_cols)
        .withColumn(id_col, (start_col + F.col("_off") + F.row_number().over(inside)).cast("bigint"))
        .drop("_kb", "_off")
    )


def next_key_start(existing: DataFrame, id_col: str) -> int:
    """The greatest id already given (0 for an empty table); new ids start above it."""
    row = existing.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None and row["m"] > 0 else 0
