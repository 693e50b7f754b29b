"""Type 2 (versioned) dimensions: merges, history building and as-of lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import OPEN_END


def _changed(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def scd2_merge(
    dim: DataFrame,
    source: DataFrame,
    key: str,
    tracked: Sequence[str],
    run_date: Column,
    id_col: str,
) -> tuple[DataFrame, DataFrame]:
    """One type 2 load.  Returns ``(kept_and_closed, new_versions)``.

    ``dim`` holds every version with ``start_dt``, ``end_dt`` and ``is_active``;
    ``source`` one candidate row per key with the tracked attributes.  An open
    version whose tracked attributes differ from its candidate is closed with
    ``end_dt = run_date - 1`` and ``is_active = 'N'``; every candidate left
    without an open version gets a new one from ``run_date`` to 9999-12-31.
    Keys absent from the source stay open.  New versions come back without a
    surrogate key so that the caller can number them.
    """
    open_v = dim.where(F.col("is_active") == "Y").alias("d")
    src = source.select(key, *tracked).alias("s")
    j = open_v.join(src, F.col(f"d.{key}") == F.col(f"s.{key}"), "inner")
    to_close = j.where(_changed(tracked, "d", "s")).select("d.*")
    closed = to_close.withColumn("end_dt", F.date_sub(run_date, 1)).withColumn("is_active", F.lit("N"))
    unchanged = dim.join(to_close.select(id_col), id_col, "left_anti")
    still_open = dim.where(F.col("is_active") == "Y").join(to_close.select(key), key, "left_anti").select(key)
    new_versions = (
        source.join(still_open, key, "left_anti")
        .withColumn("start_dt", run_date)
        .withColumn("end_dt", F.lit(OPEN_END).cast("date"))
        .withColumn("is_active", F.lit("Y"))
    )
    return unchanged.unionByName(closed), new_versions


def versions_from_candidates(
    candidates: DataFrame,
    key: str,
    run_order: str,
    run_date: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Type 2 history from one candidate per key and run.

    ``candidates`` holds, for each key and each run in which the key's
    candidate could change, the tracked attributes that run settles on.  A new
    version opens whenever they differ from the previous run's; it ends the
    day before the next version's start.  Each key has at most one row per run,
    so the window below is bounded by the number of runs.
    """
    w = Window.partitionBy(key).orderBy(run_order)
    prev = F.lag(F.struct(*tracked)).over(w)
    cur = F.struct(*tracked)
    opened = (
        candidates.withColumn("_open", prev.isNull() | ~prev.eqNullSafe(cur))
        .where("_open")
        .drop("_open")
        .withColumn("version_no", F.row_number().over(w).cast("int"))
        .withColumn("start_dt", F.col(run_date))
        .withColumn("_next", F.lead(run_date).over(w))
    )
    return (
        opened.withColumn("end_dt", F.coalesce(F.date_sub("_next", 1), F.lit(OPEN_END).cast("date")))
        .withColumn("is_active", F.when(F.col("_next").isNull(), "Y").otherwise("N"))
        .withColumn("closed_in", F.lead(run_order).over(w))
        .drop("_next")
    )


def version_as_of(facts: DataFrame, versions: DataFrame, key: str, as_of: Column, take: Sequence[str]) -> DataFrame:
    """Attach the version of each fact's key that was valid on ``as_of``.

    Versions closed on the day they opened (``end_dt < start_dt``) never match.
    The date is one value, so the versions are filtered first and the join is a
    plain equi-join with at most one match per key.
    """
    valid = versions.where((F.col("start_dt") <= as_of) & (as_of <= F.col("end_dt"))).select(key, *take)
    return facts.join(valid, key, "left")


def inferred_members(dim: DataFrame, refs: DataFrame, keys: Sequence[str], defaults: Mapping[str, Column]) -> DataFrame:
    """Placeholder rows for keys that ``refs`` names but ``dim`` lacks (no ids yet)."""
    missing = refs.select(*keys).distinct().join(dim.select(*keys), list(keys), "left_anti")
    return missing.withColumns(dict(defaults))
