"""The whole warehouse load over a schedule of runs, computed set-wise.

:class:`Warehouse` gives every table the twenty-step load leaves after the
runs of a schedule: staged and clean sales, the six core dimensions with type 2
product history, the core fact, the mart copies, the load state and the audit
log.  Each table is derived from the per-feed replays of
:mod:`ledgerline.plans.staging`, so the work is a fixed number of joins,
aggregations and windows over the delivered rows, whatever the number of runs.

Why that is exact, step by step:

* Clean: every order enters the clean table in the run that first stages it,
  with the values staged then; later runs only move its date.
* Dimensions are insert-only on business keys that a clean row fixes when it
  is inserted, so each key belongs to the first run that staged a row with it.
  Dates are the exception: a moved order brings its new date in the moving run.
* Product history: a run's candidate for a product is its clean row with the
  greatest ``(order_dt, order_src_id, source_entity)``.  Dates only move
  forward, so the candidate after run ``r`` is the running maximum of that key
  over every row state the product's orders took up to ``r``.  The history is
  the sequence of candidates with consecutive equal attributes merged.
* Core fact: insert-only on ``(order_id, order_dt)``, so each key is a fact
  from the first run in which a clean row holds it (LOCAL first within a run),
  with that row's clean values and the keys open in that run.
* Mart: core rows never change after insert, so the mart dimensions and the
  mart fact are copies with the insert time of their first run, and the mart
  fact's update branch never fires.

The schedule stops at the first failing step: a failing staging run makes
every later run of that feed fail (see the staging module), and a failed step
stops its run, so every later step runs on a prefix of the schedule.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import date_parts, period_label, quarter_start
from ledgerline.functions.keys import composite_key, fact_row_id, key_text
from ledgerline.operators.keys import surrogate_keys
from ledgerline.operators.lookup import fallback_key, first_on_key, lookup_key, with_ids
from ledgerline.operators.scd import inferred_members, versions_from_candidates
from ledgerline.plans.schedule import ordered_runs
from ledgerline.plans.staging import FeedReplay
from ledgerline.schemas import (
    FACT_COLUMNS,
    GLOBAL,
    LOCAL,
    NEVER_LOADED,
    NOT_AVAILABLE,
    UNKNOWN,
    UNKNOWN_MEMBER_ID,
    FeedSpec,
)
from ledgerline.session import materialize
from ledgerline.sources.feeds import read_feed, read_runs

PRODUCT_TRACKED = ["product_category", "supplier_name", "supplier_country"]

STEPS = [
    "stage_local_sales",
    "stage_international_sales",
    "clean_local_sales",
    "clean_global_sales",
    "dim_supplier",
    "dim_geo",
    "dim_buyer",
    "dim_product_scd2",
    "dim_branch",
    "dim_time",
    "quarter_ranges_core",
    "full_load",
    "mart_dim_geo",
    "mart_dim_supplier",
    "mart_dim_buyer",
    "mart_dim_branch",
    "mart_dim_product",
    "mart_dim_time",
    "quarter_ranges_mart",
    "fact_sales_mart",
]


def _min_limit(*limits: int | None) -> int | None:
    present = [x for x in limits if x is not None]
    return min(present) if present else None


def _before(limit: int | None) -> Column:
    return F.lit(True) if limit is None else F.col("rn") < F.lit(limit)


def quarter_ranges(dates: DataFrame, date_col: str, prefix: str, pattern: str) -> DataFrame:
    """Every calendar quarter from the least to the greatest date, empty ones included."""
    bounds = dates.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi")).where(F.col("_lo").isNotNull())
    q = bounds.select(
        F.explode(F.sequence(quarter_start("_lo"), quarter_start("_hi"), F.expr("INTERVAL 3 MONTHS"))).alias(
            "start_dt"
        )
    )
    return q.select(
        period_label(prefix, "start_dt", pattern).alias("label"),
        "start_dt",
        F.add_months("start_dt", 3).alias("end_dt"),
    )


class Warehouse:
    """Every warehouse table after a schedule of runs over the two feeds."""

    def __init__(
        self, spark: SparkSession, local_rows: DataFrame, global_rows: DataFrame, runs: DataFrame, latest_wins: bool = False
    ):
        self.spark = spark
        self.runs = ordered_runs(runs).persist(StorageLevel.MEMORY_AND_DISK)
        self.local = self._replay(local_rows, LOCAL)
        self.glob = self._replay(global_rows, GLOBAL)
        self.local.latest_wins = self.glob.latest_wins = latest_wins

    # -- what was loaded before the first run: nothing; a load over stored tables overrides these --
    #: Branches whose last update a run renews, and mart facts that the first run corrects.
    branches_before = 0
    mart_corrections = 0
    #: First days of the first and last quarter that held facts.
    quarters_before: tuple[str, str] | None = None

    def _replay(self, rows: DataFrame, spec: FeedSpec) -> FeedReplay:
        return FeedReplay(rows, self.runs, spec, materialize, self._keep)

    def _fresh(self, rows: DataFrame, table: str, keys: list[str]) -> DataFrame:
        """Members that ``table`` lacked before the first run."""
        return rows

    def _members(self, table: str) -> DataFrame:
        """All members of a core dimension, for lookups."""
        return {
            "ce_supplier": lambda: self.ce_supplier,
            "ce_buyer": lambda: self.ce_buyer,
            "ce_branch": lambda: self.ce_branch,
            "ce_geo": lambda: self.ce_geo,
            "ce_time": lambda: self.ce_time,
            "ce_product_scd2": lambda: self.ce_product,
        }[table]()

    def _last_id(self, id_col: str) -> int:
        """The greatest surrogate key given before the first run."""
        return 0

    def _earlier_candidates(self, per_run: DataFrame) -> DataFrame | None:
        """The candidates (``_best``) and version numbers that products had before the first run, as run 0."""
        return None

    def _closings(self) -> DataFrame:
        """``closed_in`` of every product version that a run closed."""
        return self.ce_product.where(F.col("closed_in").isNotNull()).select("closed_in")

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        return cls(
            spark, read_feed(spark, data_dir, LOCAL), read_feed(spark, data_dir, GLOBAL), read_runs(spark, data_dir)
        )

    # -- which runs execute which steps -------------------------------------
    @cached_property
    def local_stage_limit(self) -> int | None:
        """Local staging succeeds in the runs before this one (None: all runs)."""
        return self.local.first_failure

    @cached_property
    def global_stage_limit(self) -> int | None:
        """International staging runs only after local staging succeeded."""
        return _min_limit(self.glob.first_failure, self.local.first_failure)

    @cached_property
    def core_limit(self) -> int | None:
        """Cleaning and every later step run in the runs before this one."""
        return _min_limit(self.local.first_failure, self.glob.first_failure)

    @cached_property
    def last_run(self) -> int:
        return int(self.runs.agg(F.max("rn")).first()[0] or 0)

    def last_core_run(self) -> int:
        return self.last_run if self.core_limit is None else self.core_limit - 1

    # -- staged and clean tables ---------------------------------------------
    def staged(self, spec_entity: str, full_load: bool = True) -> DataFrame:
        if spec_entity == "LOCAL":
            return self.local.staged(self.local_stage_limit)
        limit = self.global_stage_limit if full_load else self.glob.first_failure
        return self.glob.staged(limit)

    def clean(self, spec_entity: str, full_load: bool = True) -> DataFrame:
        feed = self.local if spec_entity == "LOCAL" else self.glob
        limit = self.core_limit if full_load else feed.first_failure
        return feed.clean(limit)

    @cached_property
    def sale_events(self) -> DataFrame:
        """Every state of every clean row, both feeds, conformed to one shape; read from the written events."""
        loc = self.local.clean_events(self.core_limit).select(
            "rn",
            "run_ts",
            "run_date",
            "source_entity",
            "order_src_id",
            "order_dt",
            F.lit(NOT_AVAILABLE).alias("country"),
            F.col("location").alias("city"),
            "product_src_id",
            "product_category",
            "supplier_name",
            "supplier_country",
            "supplier_rating",
            "buyer_src_id",
            "branch_src_id",
            "sales_price",
            "revenue",
            "product_cost",
            "profit",
            F.lit(NOT_AVAILABLE).alias("shipping_type"),
            F.lit(0).cast("decimal(10,2)").alias("shipping_cost"),
            "is_insert",
            "date_moved",
        )
        glo = self.glob.clean_events(self.core_limit).select(*loc.columns)
        return loc.unionByName(glo)

    def _inserts(self) -> DataFrame:
        return self.sale_events.where("is_insert")

    def _run_ts(self) -> DataFrame:
        return self.runs.select("rn", "run_ts")

    @staticmethod
    def _hold(df: DataFrame) -> DataFrame:
        """Keep a table of a few rows in memory, filled by its first reader."""
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    @staticmethod
    def _keep(df: DataFrame) -> DataFrame:
        """Hold a small table derived from written intermediates in memory and on local disk.

        Its lineage is short (it is computed from written tables), so a lost
        executor recomputes it cheaply; no extra write job is spent on it.  It is
        filled at once, so the planner sees its real size and broadcasts it into
        fact lookups only when it is small.
        """
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept

    def _keyed(self, rows: DataFrame, order_by: list[str], id_col: str, first_col: str = "first_rn") -> DataFrame:
        """Surrogate keys bucketed by the run (``run_id``) that first saw each row.

        Buckets follow run ids rather than execution numbers, so a run executed
        again after a stop gives its keys the same ids.
        """
        ids = self.runs.select(F.col("rn").alias(first_col), F.col("run_id").alias("_first_run_id"))
        start = self._last_id(id_col)
        return surrogate_keys(rows.join(ids, first_col), order_by, id_col, bucket_by=["_first_run_id"], start=start).drop(
            "_first_run_id"
        )

    # -- core dimensions ------------------------------------------------------
    @cached_property
    def supplier_firsts(self) -> DataFrame:
        """One row per supplier (name, country) with its first run and rating."""
        tenths = F.when(F.col("supplier_rating").between(1.0, 5.0), (F.col("supplier_rating") * 10).cast("long"))
        # The least of these numbers is the first run's best rating, so each task keeps one number per supplier.
        first = F.min(F.col("rn") * F.lit(100).cast("long") + 99 - F.coalesce(tenths, F.lit(0)))
        found = self._inserts().groupBy("supplier_name", "supplier_country").agg(first.alias("_first"))
        best = 99 - F.col("_first") % 100
        return found.select(
            "supplier_name",
            "supplier_country",
            F.floor(F.col("_first") / 100).cast("int").alias("first_rn"),
            F.when(best > 0, best / 10).cast("decimal(2,1)").alias("supplier_rating"),
        )

    @cached_property
    def ce_supplier(self) -> DataFrame:
        firsts = self.supplier_firsts
        # Suppliers a product version names but no clean row inserted (none
        # while both come from the same rows) enter with a NULL rating.
        refs = self.product_versions_raw.select("supplier_name", "supplier_country", F.col("rn").alias("first_rn"))
        inferred = (
            inferred_members(firsts, refs, ["supplier_name", "supplier_country"], {})
            .join(refs, ["supplier_name", "supplier_country"])
            .groupBy("supplier_name", "supplier_country")
            .agg(F.min("first_rn").alias("first_rn"))
            .withColumn("supplier_rating", F.lit(None).cast("decimal(2,1)"))
        )
        rows = self._fresh(firsts.unionByName(inferred), "ce_supplier", ["supplier_name", "supplier_country"])
        keyed = self._keyed(rows, ["supplier_name", "supplier_country"], "supplier_id")
        return self._keep(
            keyed.join(self._run_ts(), F.col("first_rn") == F.col("rn")).select(
                "supplier_id",
                composite_key("supplier_name", "supplier_country").alias("supplier_src_id"),
                "supplier_name",
                "supplier_country",
                "supplier_rating",
                F.col("run_ts").alias("last_updated"),
                "first_rn",
            )
        )

    def _first_seen(self, df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.min("rn").alias("first_rn"))

    @cached_property
    def ce_geo(self) -> DataFrame:
        places = self._fresh(self._first_seen(self._inserts(), ["country", "city"]), "ce_geo", ["country", "city"])
        keyed = self._keyed(places, ["country", "city"], "geo_id")
        return self._keep(
            keyed.join(self._run_ts(), F.col("first_rn") == F.col("rn")).select(
                "geo_id", "country", "city", F.col("run_ts").alias("insert_dt"), "first_rn"
            )
        )

    @cached_property
    def ce_buyer(self) -> DataFrame:
        buyers = self._first_seen(self._inserts().withColumn("buyer_src_id", key_text("buyer_src_id")), ["buyer_src_id"])
        keyed = self._keyed(self._fresh(buyers, "ce_buyer", ["buyer_src_id"]), ["buyer_src_id"], "buyer_id")
        return self._keep(
            keyed.join(self._run_ts(), F.col("first_rn") == F.col("rn")).select(
                "buyer_id",
                "buyer_src_id",
                F.lit(NOT_AVAILABLE).alias("buyer_name"),
                F.lit(NOT_AVAILABLE).alias("buyer_country"),
                F.col("run_ts").alias("insert_dt"),
                "first_rn",
            )
        )

    @cached_property
    def ce_branch(self) -> DataFrame:
        branches = self._first_seen(
            self._inserts().withColumn("branch_src_id", key_text("branch_src_id")), ["branch_src_id"]
        )
        keyed = self._keyed(self._fresh(branches, "ce_branch", ["branch_src_id"]), ["branch_src_id"], "branch_id")
        last = self.runs.where(F.col("rn") == self.last_core_run()).select(F.col("run_ts").alias("last_updated"))
        return self._keep(
            keyed.join(self._run_ts(), F.col("first_rn") == F.col("rn"))
            .crossJoin(last)
            .select(
                "branch_id",
                "branch_src_id",
                F.lit(UNKNOWN).alias("branch_name"),
                F.lit(UNKNOWN).alias("branch_region"),
                "last_updated",
                F.col("run_ts").alias("insert_dt"),
                "first_rn",
            )
        )

    @cached_property
    def ce_time(self) -> DataFrame:
        dates = self._first_seen(self.sale_events, ["order_dt"]).withColumnRenamed("order_dt", "order_date")
        keyed = self._keyed(self._fresh(dates, "ce_time", ["order_date"]), ["order_date"], "time_id")
        parts = date_parts("order_date")
        return self._keep(
            keyed.join(self._run_ts(), F.col("first_rn") == F.col("rn")).select(
                "time_id",
                "order_date",
                *[v.alias(k) for k, v in parts.items()],
                F.col("run_ts").alias("insert_dt"),
                "first_rn",
            )
        )

    # -- type 2 product history ----------------------------------------------
    @cached_property
    def product_candidates(self) -> DataFrame:
        """``(product_src_id, rn)`` with the candidate that run settles on and its version number."""
        ev = self.sale_events.withColumn("product_src_id", key_text("product_src_id"))
        key = F.struct("order_dt", "order_src_id", "source_entity", *PRODUCT_TRACKED)
        # Pre-aggregate per product and run, so a hot product never brings more
        # than one row per run into the ordered window below.
        # Dealt first, as hardly any two sales of a task share product and run.
        dealt = ev.select("product_src_id", "rn", key.alias("_sale")).repartition("product_src_id", "rn")
        per_run = dealt.groupBy("product_src_id", "rn").agg(F.max("_sale").alias("_best")).withColumn("_versions", F.lit(0))
        earlier = self._earlier_candidates(per_run)
        if earlier is not None:
            per_run = per_run.unionByName(earlier)
        upto = Window.partitionBy("product_src_id").orderBy("rn").rowsBetween(Window.unboundedPreceding, 0)
        cand = per_run.withColumn("_cand", F.max("_best").over(upto)).select(
            "product_src_id", "rn", "_best", "_versions", *[F.col(f"_cand.{c}").alias(c) for c in PRODUCT_TRACKED]
        )
        w = Window.partitionBy("product_src_id").orderBy("rn")
        prev = F.lag(F.struct(*PRODUCT_TRACKED)).over(w)
        opened = prev.isNull() | ~prev.eqNullSafe(F.struct(*PRODUCT_TRACKED))
        return materialize(
            # Run 0 stands for the versions a product had before, of which the last is open.
            cand.withColumn("_open", F.when(F.col("rn") == 0, F.col("_versions")).otherwise(opened.cast("int"))).withColumn(
                "version_no", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
            )
        )

    @cached_property
    def product_versions_raw(self) -> DataFrame:
        runs = self.runs.select("rn", "run_date")
        cand = self.product_candidates.where("_open = 1").withColumnRenamed("version_no", "_no").join(runs, "rn")
        versions = versions_from_candidates(cand, "product_src_id", "rn", "run_date", PRODUCT_TRACKED)
        return versions.withColumn("version_no", F.col("_no")).drop("_no", "_best", "_versions")

    @cached_property
    def ce_product(self) -> DataFrame:
        """Every product version with its surrogate key and supplier key."""
        v = self._keyed(self.product_versions_raw, ["product_src_id"], "product_id", first_col="rn")
        v = lookup_key(v, self._members("ce_supplier"), [("supplier_name", "supplier_name"), ("supplier_country", "supplier_country")], "supplier_id")
        return self._keep(
            v.join(self._run_ts(), "rn").select(
                "product_id",
                "product_src_id",
                F.lit(UNKNOWN).alias("product_name"),
                "product_category",
                "supplier_id",
                "supplier_name",
                "supplier_country",
                "start_dt",
                "end_dt",
                "is_active",
                F.col("run_ts").alias("last_updated"),
                "version_no",
                F.col("rn").alias("open_rn"),
                "closed_in",
            )
        )

    # -- core fact ------------------------------------------------------------
    @cached_property
    def fact_rows(self) -> DataFrame:
        """One clean row state per fact key: the first run's, LOCAL before GLOBAL."""
        # A clean row takes a new key when it is inserted or its date moves.
        ev = self.sale_events.where("is_insert OR date_moved")
        turn = F.col("rn") * F.lit(2).cast("long") + F.when(F.col("source_entity") == "LOCAL", 0).otherwise(1)
        picked = first_on_key(ev, ["order_src_id", "order_dt"], turn, self._keep)
        rows = picked.withColumn("order_id", F.col("order_src_id").cast("bigint"))
        return self._fresh(rows, "ce_fact_sales", ["order_id", "order_dt"])

    @cached_property
    def version_spans(self) -> DataFrame:
        """``(_product, product_id, _from, _until)``: the runs in which each product version is the open one.

        Versions from before the first run have run 0, so only the last of them has a span.
        """
        versions = self._members("ce_product_scd2").withColumn("_from", F.coalesce("open_rn", F.lit(0)))
        following = Window.partitionBy("product_src_id").orderBy("version_no")
        return self._keep(
            versions.select(
                F.col("product_src_id").alias("_product"), "product_id", "_from", F.lead("_from").over(following).alias("_until")
            ).where("_until IS NULL OR _until > _from")
        )

    @cached_property
    def ce_fact(self) -> DataFrame:
        f = self.fact_rows.withColumn("product_src_id", key_text("product_src_id"))
        f = f.withColumn("buyer_src_id", key_text("buyer_src_id")).withColumn("branch_src_id", key_text("branch_src_id"))

        def member(table: str, id_col: str, *on: tuple[str, str]):
            return self._members(table), lambda rows, dim: lookup_key(rows, dim, on, id_col, fallback=UNKNOWN_MEMBER_ID)

        lookups = {
            "product_id": (self.version_spans, self._open_version),
            "supplier_id": member("ce_supplier", "supplier_id", ("supplier_name", "supplier_name"), ("supplier_country", "supplier_country")),
            "buyer_id": member("ce_buyer", "buyer_id", ("buyer_src_id", "buyer_src_id")),
            "branch_id": member("ce_branch", "branch_id", ("branch_src_id", "branch_src_id")),
            "geo_id": member("ce_geo", "geo_id", ("country", "country"), ("city", "city")),
            "time_id": member("ce_time", "time_id", ("order_dt", "order_date")),
        }
        carried = ["sales_price", "revenue", "product_cost", "profit", "run_ts", "source_entity", "shipping_type", "shipping_cost", "rn"]
        # Dealt out by ranges of dates, so that the stored facts, kept by quarter, are copied from these files as they lie.
        f = with_ids(f, ["order_dt", "order_src_id"], lookups, carried)
        return materialize(
            f.select(
                fact_row_id("order_src_id", "order_dt").alias("transaction_id"),
                F.col("order_src_id").cast("bigint").alias("order_id"),
                "order_dt",
                *lookups,
                "sales_price",
                "revenue",
                "product_cost",
                "profit",
                F.col("run_ts").alias("insert_dt"),
                F.lit("SRC").alias("source_system"),
                "source_entity",
                F.col("order_src_id").cast("string").alias("source_id"),
                "shipping_type",
                "shipping_cost",
                "rn",
            )
        )

    @staticmethod
    def _open_version(rows: DataFrame, spans: DataFrame) -> DataFrame:
        """Add ``product_id``: the version of the product that was open in the row's run."""
        open_then = (F.col("rn") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("rn") < F.col("_until")))
        met = rows.join(spans, (F.col("product_src_id") == F.col("_product")) & open_then, "left")
        return met.withColumn("product_id", fallback_key("product_id", UNKNOWN_MEMBER_ID)).drop("_product", "_from", "_until")

    def core_fact(self) -> DataFrame:
        return self.ce_fact.drop("rn")

    @cached_property
    def _misses(self) -> DataFrame:
        """One row: for each fact key column, whether some fact's lookup missed."""
        keys = ["product_id", "supplier_id", "buyer_id", "branch_id", "geo_id", "time_id"]
        flags = self.ce_fact.agg(*[F.coalesce(F.max(F.col(c) == UNKNOWN_MEMBER_ID), F.lit(False)).alias(c) for c in keys])
        return self._hold(flags)

    def with_unknown_member(self, dim: DataFrame, id_col: str, fact_col: str) -> DataFrame:
        """The dimension plus its unknown member -1, present only when some fact's lookup missed.

        Lazy: the member row exists iff a fact carries -1 in ``fact_col``, so no
        job runs just to decide.
        """
        needed = self._misses.where(F.col(fact_col)).select(F.lit(1).alias("_n"))
        cols = []
        for f in dim.schema.fields:
            if f.name == id_col:
                value = F.lit(UNKNOWN_MEMBER_ID)
            elif f.dataType.typeName() == "string":
                value = F.lit(UNKNOWN)
            else:
                value = F.lit(None)
            cols.append(value.cast(f.dataType).alias(f.name))
        return dim.unionByName(needed.select(*cols))

    # -- mart -----------------------------------------------------------------
    def mart_fact(self) -> DataFrame:
        """The mart fact: every core fact, copied by the run that inserted it."""
        return self.ce_fact.select(F.col("transaction_id").alias("fact_id"), *FACT_COLUMNS)

    @staticmethod
    def recent(facts: DataFrame) -> DataFrame:
        """Facts loaded within 24 hours of the newest load (a row exactly 24 hours older is kept)."""
        newest = facts.agg(F.max("insert_dt").alias("_m"))
        return (
            facts.crossJoin(newest)
            .where(F.col("insert_dt") >= F.col("_m") - F.expr("INTERVAL 24 HOURS"))
            .select(*FACT_COLUMNS)
        )

    # -- load state and audit --------------------------------------------------
    def _feed(self, entity: str) -> FeedReplay:
        return self.local if entity == "LOCAL" else self.glob

    def stage_state(self, entity: str, full_load: bool = True) -> DataFrame:
        """The staging load-state row a feed is left with."""
        feed = self._feed(entity)
        fail = feed.first_failure
        if entity == "LOCAL" or not full_load:
            executed_to = self.last_run
            limit = fail
        else:
            executed_to = self.last_run if self.local.first_failure is None else self.local.first_failure - 1
            limit = self.global_stage_limit
        failed = fail is not None and fail <= executed_to
        last_ok = executed_to if limit is None else min(executed_to, limit - 1)
        counts = feed.run_counts(limit)
        applied = counts.where(F.col("rn") == last_ok).select(F.col("applied").cast("int").alias("n"))
        mark = counts.agg(F.max("top_dt").alias("last_order_date"))
        status = "FAILED" if failed else ("SUCCESS" if last_ok >= 1 else "PENDING")
        error = None
        if failed:
            clashing = feed.conflicts().where(F.col("rn") == fail).count()
            error = f"{clashing} order ids with two different rows in the batch of run {fail}"
        return (
            mark.join(applied, how="left")
            .select(
                F.lit(feed.spec.stage_state_name).alias("table_name"),
                F.coalesce("last_order_date", F.lit(NEVER_LOADED).cast("date")).alias("last_order_date"),
                F.coalesce("n", F.lit(0)).cast("int").alias("inserted_rows"),
                F.lit(status).alias("status"),
                F.lit(error).cast("string").alias("error_message"),
            )
        )

    def clean_state(self, entity: str) -> DataFrame:
        """The clean load-state row of a feed after the last executed clean run."""
        feed = self._feed(entity)
        last = self.last_core_run()
        if last < 1:
            return self.spark.range(1).select(
                F.lit(feed.spec.clean_state_name).alias("table_name"),
                F.lit(NEVER_LOADED).cast("date").alias("last_order_date"),
                F.lit(0).alias("inserted_rows"),
                F.lit("PENDING").alias("status"),
                F.lit(None).cast("string").alias("error_message"),
            )
        staged_then = feed.staged(last + 1)
        mark = feed.marks.where(F.col("rn") == last).select(F.col("mark").alias("_mk"))
        taken = staged_then.crossJoin(mark).where(F.col("_mk").isNull() | (F.col("order_dt") >= F.col("_mk")))
        agg = taken.agg(F.count(F.lit(1)).cast("int").alias("n"))
        top = staged_then.agg(F.max("order_dt").alias("m"))
        return agg.crossJoin(top).select(
            F.lit(feed.spec.clean_state_name).alias("table_name"),
            F.coalesce("m", F.lit(NEVER_LOADED).cast("date")).alias("last_order_date"),
            F.col("n").alias("inserted_rows"),
            F.lit("SUCCESS").alias("status"),
            F.lit(None).cast("string").alias("error_message"),
        )

    @cached_property
    def execution_log(self) -> DataFrame:
        """One audit row per run and executed step, then a completion row per finished run."""
        runs = self.runs.select("rn", "run_id", "run_ts")
        core = self.core_limit

        def per_run(df: DataFrame, ins: Column, upd: Column | None = None) -> DataFrame:
            return df.groupBy("rn").agg(ins.alias("i"), (upd if upd is not None else F.lit(0)).alias("u"))

        one = F.count(F.lit(1))
        counts: dict[str, DataFrame] = {}
        lc = self.local.run_counts(self.local_stage_limit)
        gc = self.glob.run_counts(self.global_stage_limit)
        counts["stage_local_sales"] = lc.select("rn", F.col("inserted").alias("i"), F.col("stage_updated").alias("u"))
        counts["stage_international_sales"] = gc.select("rn", F.col("inserted").alias("i"), F.col("stage_updated").alias("u"))
        lcc = self.local.run_counts(core)
        gcc = self.glob.run_counts(core)
        counts["clean_local_sales"] = lcc.select("rn", F.col("inserted").alias("i"), F.col("clean_updated").alias("u"))
        counts["clean_global_sales"] = gcc.select("rn", F.col("inserted").alias("i"), F.col("clean_updated").alias("u"))
        counts["dim_supplier"] = per_run(self.ce_supplier.withColumnRenamed("first_rn", "rn"), one)
        counts["dim_geo"] = per_run(self.ce_geo.withColumnRenamed("first_rn", "rn"), one)
        counts["dim_buyer"] = per_run(self.ce_buyer.withColumnRenamed("first_rn", "rn"), one)
        opened = self.ce_product.groupBy(F.col("open_rn").alias("rn")).agg(one.alias("i"))
        closed = self._closings().groupBy(F.col("closed_in").alias("rn")).agg(one.alias("u"))
        counts["dim_product_scd2"] = opened.join(closed, "rn", "full_outer")
        new_branches = self.ce_branch.groupBy(F.col("first_rn").alias("rn")).agg(one.alias("i"))
        upto_before = Window.orderBy("rn").rowsBetween(Window.unboundedPreceding, -1)
        counts["dim_branch"] = (
            runs.select("rn")
            .join(new_branches, "rn", "left")
            .na.fill(0)
            .withColumn("u", F.coalesce(F.sum("i").over(upto_before), F.lit(0)) + F.lit(self.branches_before))
        )
        counts["dim_time"] = per_run(self.ce_time.withColumnRenamed("first_rn", "rn"), one)
        counts["quarter_ranges_core"] = self._new_quarters(self.sale_events)
        counts["full_load"] = per_run(self.ce_fact, one)
        counts["mart_dim_geo"] = counts["dim_geo"].withColumn("u", F.lit(0))
        counts["mart_dim_supplier"] = counts["dim_supplier"]
        counts["mart_dim_buyer"] = counts["dim_buyer"]
        counts["mart_dim_branch"] = new_branches.withColumn("u", F.lit(0))
        counts["mart_dim_product"] = opened.withColumn("u", F.lit(0))
        counts["mart_dim_time"] = counts["dim_time"]
        counts["quarter_ranges_mart"] = self._new_quarters(self.ce_fact)
        corrected = F.when(F.col("rn") == 1, F.lit(self.mart_corrections)).otherwise(F.lit(0))
        counts["fact_sales_mart"] = runs.select("rn").join(counts["full_load"], "rn", "left").na.fill(0).withColumn("u", corrected)

        parts = []
        lfail, gfail = self.local.first_failure, self.glob.first_failure
        for step_no, name in enumerate(STEPS, start=1):
            c = counts[name].select("rn", F.col("i").cast("bigint").alias("i"), F.col("u").cast("bigint").alias("u"))
            base = runs.join(c, "rn", "left").na.fill(0, ["i", "u"])
            if step_no == 1:
                executed = F.lit(True)
                ok = _before(lfail)
            elif step_no == 2:
                executed = _before(lfail)
                ok = _before(gfail)
            else:
                executed = _before(core)
                ok = F.lit(True)
            part = base.where(executed).select(
                "run_id",
                F.lit(step_no).alias("step_no"),
                F.lit(name).alias("step_name"),
                F.when(ok, F.col("i")).otherwise(F.lit(0)).cast("bigint").alias("rows_inserted"),
                F.when(ok, F.col("u")).otherwise(F.lit(0)).cast("bigint").alias("rows_updated"),
                F.when(ok, "SUCCESS").otherwise("FAILED").alias("status"),
                F.col("run_ts").alias("logged_at"),
            )
            parts.append(part)
        done = runs.where(_before(core)).select(
            "run_id",
            F.lit(21).alias("step_no"),
            F.lit("run_complete").alias("step_name"),
            F.lit(0).cast("bigint").alias("rows_inserted"),
            F.lit(0).cast("bigint").alias("rows_updated"),
            F.lit("SUCCESS").alias("status"),
            F.col("run_ts").alias("logged_at"),
        )
        out = parts[0]
        for p in parts[1:] + [done]:
            out = out.unionByName(p)
        return out

    def _new_quarters(self, dated: DataFrame) -> DataFrame:
        """Quarters added per run to a range spanning every date seen so far."""
        per_run = dated.groupBy("rn").agg(F.min("order_dt").alias("lo"), F.max("order_dt").alias("hi"))
        upto = Window.orderBy("rn").rowsBetween(Window.unboundedPreceding, 0)
        first, last = (F.lit(day).cast("date") for day in self.quarters_before or (None, None))
        spans = self.runs.select("rn").join(per_run, "rn", "left").select(
            "rn",
            F.least(F.min("lo").over(upto), first).alias("lo"),
            F.greatest(F.max("hi").over(upto), last).alias("hi"),
        )

        def quarters(lo: Column, hi: Column) -> Column:
            return F.coalesce((F.months_between(quarter_start(hi), quarter_start(lo)) / 3 + 1).cast("bigint"), F.lit(0).cast("bigint"))

        w = Window.orderBy("rn")
        return spans.withColumn("_n", quarters(F.col("lo"), F.col("hi"))).select(
            "rn", (F.col("_n") - F.coalesce(F.lag("_n").over(w), quarters(first, last))).alias("i"), F.lit(0).alias("u")
        )

