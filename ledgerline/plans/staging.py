"""Staging of one order feed over the whole run schedule, computed in one pass.

Rules of a staging run (per feed):

* the batch is the files the run takes (see :mod:`ledgerline.plans.schedule`);
* rows need an order id and a date with ``mark <= order_dt <= run date``;
  rows dated after the run date are quarantined, undated rows dropped;
* rows equal in every feed column count once;
* a new order id inserts its feed columns with ``insert_dt = run_ts``; a known
  one overwrites ``revenue, product_cost, profit, order_dt`` only;
* two different kept rows for one id fail the run: nothing is written and
  its files stay pending;
* the mark is the staged table's greatest ``order_dt`` after the last run that
  wrote rows (no lower bound before that).

Instead of running hundreds of runs one after another, the plan uses two facts
that follow from these rules:

1. Every kept row is dated on or after the staged table's current maximum,
   so that maximum after run ``r`` is the running maximum, over runs up to
   ``r``, of the batch's greatest order date not after the run date.  The mark
   of every run is therefore a window over a table with one row per run.
2. A failed run keeps its files pending, so its conflicting rows come back in
   every later batch with the same mark: once a feed fails, every later run
   of it fails.  Runs before the first conflict are exactly the successful ones.

With the marks known, every run's kept rows are one filter over all delivered
rows, and the staged table is a per-order aggregate over those rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.schedule import file_runs, first_run_on_or_after
from ledgerline.schemas import MEASURES, NOT_AVAILABLE, FeedSpec

CHANGE_COLS = ["revenue", "product_cost", "profit", "order_dt"]


def _before(limit: int | None) -> Column:
    return F.lit(True) if limit is None else F.col("rn") < F.lit(limit)


class FeedReplay:
    """Staged and clean tables of one feed for every prefix of the schedule."""

    #: The staged table's newest order date before the first run; None while it is empty.
    start_mark = None
    #: The column of an event that holds the values its clean row was inserted with.
    clean_source = "first"
    #: Whether the latest of several different rows for one order id counts, instead of failing the run.
    latest_wins = False
    #: Whether the events lie in files that hold a range of order ids each.
    laid_out = True

    def __init__(self, rows: DataFrame, runs: DataFrame, spec: FeedSpec, materialize, keep=None):
        self.spec = spec
        self.runs = runs
        self._materialize = materialize
        self._keep = keep or materialize
        self._events: dict[int | None, DataFrame] = {}
        self.cols = spec.feed_columns
        self.rows = rows

    @cached_property
    def file_runs(self) -> DataFrame:
        """``(file_name, rn, run_ts, run_date)``: the run that takes each file.

        One row per delivered file; held apart, its small size lets the planner
        broadcast it instead of shuffling the feed.
        """
        taken = file_runs(self.rows, self.runs)
        return self._keep(taken.join(self.runs.select("rn", "run_ts", "run_date"), "rn"))

    @cached_property
    def batch(self) -> DataFrame:
        """Every delivered row with the run that takes it."""
        return self.rows.join(self.file_runs, "file_name")

    # -- marks and kept rows -------------------------------------------------
    @cached_property
    def marks(self) -> DataFrame:
        """``(rn, mark)``: the mark each run uses while all earlier runs succeed."""
        top = (
            self.batch.where(F.col("order_src_id").isNotNull() & (F.col("order_dt") <= F.col("run_date")))
            .groupBy("rn")
            .agg(F.max("order_dt").alias("_top"))
        )
        earlier = Window.orderBy("rn").rowsBetween(Window.unboundedPreceding, -1)
        # A run stopped before its state write leaves the stored mark unchanged.
        saved_top = F.when(F.col("state_saved"), F.col("_top"))
        start = F.lit(self.start_mark).cast("date")
        return self._keep(
            self.runs.select("rn", "state_saved")
            .join(top, "rn", "left")
            .select("rn", F.greatest(F.max(saved_top).over(earlier), start).alias("mark"))
        )

    def keep_rule(self) -> Column:
        """Rows a run keeps: an order id, and a date from the mark to the run date."""
        return (
            F.col("order_src_id").isNotNull()
            & F.col("order_dt").isNotNull()
            & (F.col("order_dt") <= F.col("run_date"))
            & (F.col("mark").isNull() | (F.col("order_dt") >= F.col("mark")))
        )

    @cached_property
    def marked_files(self) -> DataFrame:
        """The files of every run with the run's mark, which one join brings to the feed."""
        return self._keep(self.file_runs.join(self.marks, "rn"))

    def marked_rows(self) -> DataFrame:
        """Every delivered row with its run and that run's mark."""
        return self.rows.join(self.marked_files, "file_name")

    def kept_lines(self) -> DataFrame:
        """Delivered rows each run keeps, with their file and line (copies included)."""
        return self.marked_rows().where(self.keep_rule())

    @cached_property
    def kept_events(self) -> DataFrame:
        """Distinct kept rows of every run, as if every run succeeded, each with its order's first and previous row.

        ``same_run`` counts the different rows of an order in one run, and
        ``next_rn`` is the run of the order's next row.  The feed is shuffled
        once, by ranges of order ids: copies, first and previous rows are all
        found inside a range, and the ranges stay together in the files written.
        """
        lines = self.kept_lines().repartitionByRange("order_src_id")
        run = ["rn", "run_ts", "run_date"]
        if self.latest_wins:
            latest = F.max_by(F.struct(*self.cols), F.struct("received_at", "file_name", "line_no"))
            kept = lines.groupBy(*run, "order_src_id").agg(latest.alias("_r"))
            kept = kept.select(*run, "order_src_id", *(F.col(f"_r.{c}").alias(c) for c in self.cols if c != "order_src_id"))
        else:
            kept = lines.select(*run, *self.cols).distinct()
        w = Window.partitionBy("order_src_id").orderBy("rn")
        return self._materialize(
            kept.select(
                *run,
                "order_src_id",
                *CHANGE_COLS,
                F.first(F.struct(*self.cols, F.col("run_ts").alias("insert_dt"))).over(w).alias("first"),
                F.lag(F.struct(*CHANGE_COLS)).over(w).alias("prev"),
                F.lead("rn").over(w).alias("next_rn"),
                F.count(F.lit(1)).over(Window.partitionBy("order_src_id", "rn")).alias("same_run"),
            )
        )

    @cached_property
    def first_failure(self) -> int | None:
        """The first run whose batch holds two different kept rows for one id, if any."""
        row = self.kept_events.where("same_run > 1").agg(F.min("rn").alias("r")).first()
        return None if row is None or row["r"] is None else int(row["r"])

    def conflicts(self) -> DataFrame:
        """``(rn, order_src_id, rows)`` of every id with several kept rows in one batch."""
        return self.kept_events.where("same_run > 1").select("rn", "order_src_id", F.col("same_run").alias("rows")).distinct()

    # -- applied events -------------------------------------------------------
    def events(self, limit: int | None) -> DataFrame:
        """Kept rows of the runs before ``limit``, each with its order's first row.

        One row per order and run that applied a row to it.  ``first`` holds the
        columns the order was inserted with; ``prev`` the previous stored values
        of the columns a match overwrites; ``is_last`` marks the order's latest
        row.  An order has at most one row per run.  The staged and clean tables,
        the row states and the audit counts are all read from the same files.
        """
        if limit not in self._events:
            self._events[limit] = self._order_events(limit)
        return self._events[limit]

    def _order_events(self, limit: int | None) -> DataFrame:
        is_last = F.col("next_rn").isNull() if limit is None else F.col("next_rn").isNull() | (F.col("next_rn") >= limit)
        return self.kept_events.where(_before(limit)).withColumn("is_last", is_last).drop("next_rn", "same_run")

    def staged(self, limit: int | None) -> DataFrame:
        """The staged table after the runs before ``limit``: one row per order id."""
        last = self.events(limit).where("is_last")
        out = []
        for c in self.cols:
            out.append(F.col(c) if c in CHANGE_COLS else F.col(f"first.{c}").alias(c))
        return last.select(*out, F.col("first.insert_dt").alias("insert_dt"))

    def clean_values(self) -> list[Column]:
        """Clean-layer values of an order from its first staged row, NULLs filled."""
        out = []
        for c in self.cols:
            src = F.col(f"{self.clean_source}.{c}")
            if c in ("product_src_id", "buyer_src_id", "branch_src_id"):
                out.append(F.coalesce(src, F.lit(0)).alias(c))
            elif c in self.spec.text_columns:
                out.append(F.coalesce(src, F.lit(NOT_AVAILABLE)).alias(c))
            elif c in MEASURES:
                out.append(F.coalesce(src, F.lit(0).cast("decimal(10,2)")).alias(c))
            elif c == "order_dt":
                out.append(F.col("order_dt"))
            else:
                out.append(src.alias(c))
        return out

    def clean(self, limit: int | None) -> DataFrame:
        """The clean table after the runs before ``limit``.

        Each run cleans the staged rows dated on or after the clean mark, which
        is the staged table's previous maximum, so every order reaches the clean
        table in the run that first stages it, with the values staged then.
        Later runs only move its ``order_dt``; corrected measures stay behind.
        """
        last = self.events(limit).where("is_last")
        return last.select(
            *self.clean_values(),
            F.lit("SRC").alias("source_system"),
            F.lit(self.spec.entity).alias("source_entity"),
            F.col(f"{self.clean_source}.insert_dt").alias("insert_dt"),
        )

    def clean_events(self, limit: int | None) -> DataFrame:
        """Every state a clean row takes: its clean values with the order date set by that run."""
        return self.events(limit).select(
            "rn",
            "run_ts",
            "run_date",
            *self.clean_values(),
            F.lit(self.spec.entity).alias("source_entity"),
            F.col("prev").isNull().alias("is_insert"),
            (F.col("prev").isNotNull() & (F.col("prev.order_dt") != F.col("order_dt"))).alias("date_moved"),
        )

    def run_counts(self, limit: int | None) -> DataFrame:
        """Per run: rows applied, new orders, and orders whose stored values changed."""
        ev = self.events(limit)
        cur = F.struct(*CHANGE_COLS)
        return ev.groupBy("rn").agg(
            F.count(F.lit(1)).alias("applied"),
            F.count_if(F.col("prev").isNull()).alias("inserted"),
            F.count_if(F.col("prev").isNotNull() & ~F.col("prev").eqNullSafe(cur)).alias("stage_updated"),
            F.count_if(F.col("prev").isNotNull() & (F.col("prev.order_dt") != F.col("order_dt"))).alias(
                "clean_updated"
            ),
            F.max("order_dt").alias("top_dt"),
        )

    # -- accounting of delivered rows ----------------------------------------
    def reconciliation(self) -> DataFrame:
        """Every delivered row of every run's batch, classed by the first rule it meets."""
        fail = self.first_failure
        runs = self.runs.select("rn", "run_id")
        ok_part = self._reconcile_successful(fail)
        if fail is None:
            return runs.join(ok_part, "rn", "left").na.fill(0).withColumn("status", F.lit("SUCCESS"))
        ok_rows = runs.where(F.col("rn") < fail).join(ok_part, "rn", "left").na.fill(0)
        failed_rows = self._reconcile_failed(fail)
        return ok_rows.withColumn("status", F.lit("SUCCESS")).unionByName(failed_rows.withColumn("status", F.lit("FAILED")))

    def _classified(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "_cls",
            F.when(F.col("order_dt").isNull(), "null_date")
            .when(F.col("order_dt") > F.col("run_date"), "future")
            .when(F.col("mark").isNotNull() & (F.col("order_dt") < F.col("mark")), "late")
            .when(F.col("order_src_id").isNull(), "null_id")
            .otherwise("pass"),
        )

    def _reconcile_successful(self, fail: int | None) -> DataFrame:
        rows = self._classified(self.marked_rows().where(_before(fail)))
        counts = rows.groupBy("rn").agg(
            F.count(F.lit(1)).alias("batch_rows"),
            F.count_if(F.col("_cls") == "null_date").alias("null_date_rows"),
            F.count_if(F.col("_cls") == "future").alias("future_rows"),
            F.count_if(F.col("_cls") == "late").alias("late_rows"),
            F.count_if(F.col("_cls") == "null_id").alias("null_id_rows"),
        )
        # Copies collapse in the partial aggregation, so a hot group of repeats
        # never lands whole on one task.
        others = [c for c in self.cols if c != "order_src_id"]
        copies = (
            rows.where(F.col("_cls") == "pass")
            .groupBy("rn", "order_src_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.size(F.collect_set(F.struct(*others))).alias("_d"))
            .groupBy("rn")
            .agg(F.sum(F.col("_n") - F.col("_d")).alias("repeated_rows"))
        )
        applied = self.run_counts(fail).select(
            "rn", F.col("inserted").alias("inserted_rows"), (F.col("applied") - F.col("inserted")).alias("matched_rows")
        )
        return counts.join(copies, "rn", "left").join(applied, "rn", "left")

    def _reconcile_failed(self, fail: int) -> DataFrame:
        """Runs from the first failure on: each batch is every file pending since then."""
        mark = self.marks.where(F.col("rn") == fail).select(F.col("mark").alias("_m"))
        rows = self.batch.where(F.col("rn") >= fail).crossJoin(mark)
        entry = first_run_on_or_after(rows, "order_dt", self.runs)
        rows = (
            rows.join(entry, "order_dt", "left")
            .withColumn("_entry", F.greatest("rn", "first_rn"))
            .withColumn(
                "_cls",
                F.when(F.col("order_dt").isNull(), "null_date")
                .when(F.col("_m").isNotNull() & (F.col("order_dt") < F.col("_m")), "late")
                .when(F.col("order_src_id").isNull(), "null_id")
                .otherwise("pass"),
            )
        )
        by_arrival = rows.groupBy("rn").agg(
            F.count(F.lit(1)).alias("batch_rows"),
            F.count_if(F.col("order_dt").isNull()).alias("null_date_rows"),
            F.count_if(F.col("order_dt").isNotNull()).alias("_dated"),
        )
        by_entry = (
            rows.where(F.col("order_dt").isNotNull() & F.col("_entry").isNotNull())
            .groupBy(F.col("_entry").alias("rn"))
            .agg(
                F.count(F.lit(1)).alias("_entered"),
                F.count_if(F.col("_cls") == "late").alias("late_rows"),
                F.count_if(F.col("_cls") == "null_id").alias("null_id_rows"),
                F.count_if(F.col("_cls") == "pass").alias("_pass"),
            )
        )
        contents = (
            rows.where((F.col("_cls") == "pass") & F.col("_entry").isNotNull())
            .groupBy(*self.cols)
            .agg(F.min("_entry").alias("rn"))
            .groupBy("rn")
            .agg(F.count(F.lit(1)).alias("_contents"))
        )
        runs = self.runs.where(F.col("rn") >= fail).select("rn", "run_id")
        inc = runs.join(by_arrival, "rn", "left").join(by_entry, "rn", "left").join(contents, "rn", "left").na.fill(0)
        upto = Window.orderBy("rn").rowsBetween(Window.unboundedPreceding, 0)
        cum = {c: F.sum(c).over(upto) for c in
               ["batch_rows", "null_date_rows", "_dated", "_entered", "late_rows", "null_id_rows", "_pass", "_contents"]}
        acc = inc.select("rn", "run_id", *[v.alias(k) for k, v in cum.items()])
        return acc.select(
            "rn",
            "run_id",
            "batch_rows",
            "null_date_rows",
            (F.col("_dated") - F.col("_entered")).alias("future_rows"),
            "late_rows",
            "null_id_rows",
            (F.col("_pass") - F.col("_contents")).alias("repeated_rows"),
            F.lit(0).cast("bigint").alias("inserted_rows"),
            F.lit(0).cast("bigint").alias("matched_rows"),
        )
