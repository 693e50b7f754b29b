"""The run schedule, and which run takes which delivered file.

A run sees the files that landed at or before its ``run_ts`` and were not
taken by an earlier successful run.  While runs succeed, run ``r`` therefore
takes exactly the files with ``prev_run_ts < received_at <= run_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_runs(runs: DataFrame) -> DataFrame:
    """Runs numbered ``rn`` = 1, 2, ... in execution order, with the time files were last taken.

    ``runs`` may carry ``exec_no`` (several executions of one run, in order) and
    ``state_saved`` (false for an execution stopped before it stored its load
    state).  ``prev_ts`` is the time of the latest earlier execution that saved
    its state: the files after it are still pending.  The schedule has one row
    per run (hundreds per year), so numbering it in one ordered pass is cheap
    whatever the data volume.
    """
    if "exec_no" not in runs.columns:
        runs = runs.withColumn("exec_no", F.lit(0))
    if "state_saved" not in runs.columns:
        runs = runs.withColumn("state_saved", F.lit(True))
    w = Window.orderBy("run_ts", "run_id", "exec_no")
    saved_ts = F.when(F.col("state_saved"), F.col("run_ts"))
    return (
        runs.select("run_id", "run_ts", "triggered_by", "exec_no", "state_saved")
        .withColumn("rn", F.row_number().over(w))
        .withColumn("run_date", F.to_date("run_ts"))
        .withColumn("prev_ts", F.max(saved_ts).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    )


def file_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``(file_name, rn)`` for every delivered file that some run takes.

    Each run's interval ``(prev_ts, run_ts]`` is spread over the calendar days
    it spans, so a file finds its run by an equi-join on its landing day plus a
    residual time check, with no nested-loop join.  Files that land after the
    last run are pending and absent.
    """
    files = rows.select("file_name", "received_at").distinct()
    lo = files.agg(F.to_date(F.min("received_at")).alias("_lo"))
    spans = runs.crossJoin(lo).select(
        "rn",
        "run_ts",
        "prev_ts",
        F.explode(
            F.sequence(
                F.least(F.coalesce(F.to_date("prev_ts"), F.col("_lo")), F.to_date("run_ts")),
                F.to_date("run_ts"),
            )
        ).alias("_day"),
    )
    took = (F.col("received_at") <= F.col("run_ts")) & (
        F.col("prev_ts").isNull() | (F.col("received_at") > F.col("prev_ts"))
    )
    return (
        files.withColumn("_day", F.to_date("received_at"))
        .join(spans, "_day")
        .where(took)
        .select("file_name", "rn")
    )


def first_run_on_or_after(dates: DataFrame, date_col: str, runs: DataFrame) -> DataFrame:
    """For each distinct date, the first run whose run date is on or after it.

    Both sides are small (distinct calendar dates and the schedule).
    """
    d = dates.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    return (
        d.join(runs.select("rn", "run_date"), F.col("run_date") >= F.col(date_col))
        .groupBy(date_col)
        .agg(F.min("rn").alias("first_rn"))
    )
