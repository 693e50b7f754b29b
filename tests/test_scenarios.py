"""Hand-written load scenarios over a few runs (every row here is made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.first_load import latest_sale_per_product
from ledgerline.plans.warehouse import Warehouse

T = dt.datetime
D = dt.date
M = Decimal

LOCAL_SCHEMA = (
    "order_src_id int, order_dt date, location string, state string, product_src_id int, product_category string, "
    "supplier_name string, supplier_country string, supplier_rating decimal(2,1), buyer_src_id int, branch_src_id int, "
    "sales_price decimal(10,2), revenue decimal(10,2), product_cost decimal(10,2), profit decimal(10,2), "
    "file_name string, line_no int, received_at timestamp_ntz"
)
GLOBAL_SCHEMA = (
    "order_src_id int, order_dt date, country string, city string, product_src_id int, product_category string, "
    "supplier_name string, supplier_country string, supplier_rating decimal(2,1), buyer_src_id int, branch_src_id int, "
    "sales_price decimal(10,2), revenue decimal(10,2), product_cost decimal(10,2), profit decimal(10,2), "
    "shipping_type string, shipping_cost decimal(10,2), file_name string, line_no int, received_at timestamp_ntz"
)
RUNS = [(1, T(2023, 3, 31, 3), "schedule"), (2, T(2023, 4, 1, 3), "schedule"), (3, T(2023, 4, 2, 3), "schedule")]


def _local(order, day, revenue, file, line, at, price="10.00", location="Austin", category="Dresses", rating="4.5"):
    return (order, day, location, "TX", 7, category, "Acme", "USA", M(rating) if rating else None, 3, 1,
            M(price), M(revenue), M("1.00"), M(revenue) - M("1.00"), file, line, at)


def _global(order, day, revenue, file, line, at):
    return (order, day, "UK", "London", 8, "Knitwear", "Brit", "UK", M("3.0"), 4, 2,
            M("5.00"), M(revenue), M("1.00"), M(revenue) - M("1.00"), None, None, file, line, at)


@pytest.fixture(scope="module")
def wh(spark):
    f1, f2, f3 = "local_sales_20230331_s000.csv", "local_sales_20230401_s000.csv", "local_sales_20230402_s000.csv"
    local = [
        _local(1, D(2023, 3, 30), "20.00", f1, 2, T(2023, 3, 31, 1)),
        _local(2, D(2023, 3, 30), "30.00", f1, 3, T(2023, 3, 31, 1)),
        _local(2, D(2023, 3, 30), "30.00", f1, 4, T(2023, 3, 31, 1)),  # exact copy
        _local(5, D(2023, 3, 30), "50.00", f1, 5, T(2023, 3, 31, 1)),
        # run 2: a correction of order 1 on the mark day (new revenue and price), a late row, an undated row
        _local(1, D(2023, 3, 30), "25.00", f2, 2, T(2023, 4, 1, 1), price="99.00"),
        _local(9, D(2023, 3, 1), "90.00", f2, 3, T(2023, 4, 1, 1)),
        _local(10, None, "10.00", f2, 4, T(2023, 4, 1, 1)),
        # run 3: order 2 re-sent with a later date; order 5 clashes with a global order of the same id and date
        _local(2, D(2023, 4, 1), "30.00", f3, 2, T(2023, 4, 2, 1)),
    ]
    glob = [
        _global(5, D(2023, 3, 30), "55.00", "international_sales_20230331_s000.csv", 2, T(2023, 3, 31, 1, 30)),
        _global(6, D(2023, 4, 1), "60.00", "international_sales_20230402_s000.csv", 2, T(2023, 4, 2, 1)),
    ]
    runs = spark.createDataFrame(RUNS, "run_id bigint, run_ts timestamp_ntz, triggered_by string")
    return Warehouse(spark, spark.createDataFrame(local, LOCAL_SCHEMA), spark.createDataFrame(glob, GLOBAL_SCHEMA), runs)


def test_correction_reaches_staging_only(wh):
    staged = {r["order_src_id"]: r for r in wh.staged("LOCAL").collect()}
    assert staged[1]["revenue"] == M("25.00") and staged[1]["sales_price"] == M("10.00")
    clean = {r["order_src_id"]: r for r in wh.clean("LOCAL").collect()}
    assert clean[1]["revenue"] == M("20.00")
    facts = wh.core_fact().where(F.col("order_id") == 1).collect()
    assert [f["revenue"] for f in facts] == [M("20.00")]


def test_late_undated_and_copies(wh):
    staged = {r["order_src_id"] for r in wh.staged("LOCAL").collect()}
    assert staged == {1, 2, 5}
    rec = {r["run_id"]: r for r in wh.local.reconciliation().collect()}
    assert (rec[1]["batch_rows"], rec[1]["repeated_rows"], rec[1]["inserted_rows"]) == (4, 1, 3)
    assert (rec[2]["late_rows"], rec[2]["null_date_rows"], rec[2]["matched_rows"]) == (1, 1, 1)


def test_moved_date_keeps_two_facts_and_one_clean_row(wh):
    clean = wh.clean("LOCAL").where(F.col("order_src_id") == 2).collect()
    assert [r["order_dt"] for r in clean] == [D(2023, 4, 1)]
    facts = sorted(r["order_dt"] for r in wh.core_fact().where(F.col("order_id") == 2).collect())
    assert facts == [D(2023, 3, 30), D(2023, 4, 1)]


def test_cross_source_clash_keeps_local(wh):
    facts = wh.core_fact().where(F.col("order_id") == 5).collect()
    assert [(f["source_entity"], f["revenue"]) for f in facts] == [("LOCAL", M("50.00"))]


def test_local_place_and_marks(wh):
    geo = {(r["country"], r["city"]) for r in wh.ce_geo.collect()}
    assert ("N/A", "Austin") in geo and ("UK", "London") in geo
    state = wh.stage_state("LOCAL").first()
    assert state["last_order_date"] == D(2023, 4, 1) and state["status"] == "SUCCESS"


def test_empty_feeds(spark):
    runs = spark.createDataFrame(RUNS, "run_id bigint, run_ts timestamp_ntz, triggered_by string")
    local = spark.createDataFrame([], LOCAL_SCHEMA)
    glob = spark.createDataFrame([], GLOBAL_SCHEMA)
    wh = Warehouse(spark, local, glob, runs)
    assert wh.staged("LOCAL").count() == 0 and wh.core_fact().count() == 0
    state = wh.stage_state("GLOBAL").first()
    assert state["last_order_date"] == D(1900, 1, 1) and state["inserted_rows"] == 0
    from ledgerline.plans.warehouse import quarter_ranges

    assert quarter_ranges(wh.core_fact(), "order_dt", "x_", "yyyyMM").count() == 0


def test_planner_knows_that_files_and_marks_are_small(spark, small_dir):
    """Else it shuffles the whole feed to find the run of each row."""
    feed = Warehouse.from_folder(spark, small_dir).local
    for table in (feed.file_runs, feed.marks):
        assert int(str(table.select("rn")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1_000_000


def test_latest_of_two_rows_in_one_run_counts_where_corrections_may_land_together(spark):
    file, at = "local_sales_20230331_s000.csv", T(2023, 3, 31, 1)
    rows = [_local(1, D(2023, 3, 30), "20.00", file, 2, at), _local(1, D(2023, 3, 30), "25.00", file, 3, at)]
    runs = spark.createDataFrame(RUNS, "run_id long, run_ts timestamp_ntz, triggered_by string")
    load = Warehouse(spark, spark.createDataFrame(rows, LOCAL_SCHEMA), spark.createDataFrame([], GLOBAL_SCHEMA), runs, latest_wins=True)
    assert [row["revenue"] for row in load.staged("LOCAL").collect()] == [M("25.00")]


def test_latest_sale_per_product_is_found_without_sorting_all_sales(spark):
    sales = spark.createDataFrame(
        [(5, D(2023, 1, 1), "LOCAL", 7, "Old", "Acme", "USA"), (-2, D(2023, 1, 2), "GLOBAL", 7, "Mid", "Acme", "USA"), (-2, D(2023, 1, 2), "LOCAL", 7, "New", "Acme", "USA")],
        "order_src_id int, order_dt date, source_entity string, product_src_id int, product_category string, supplier_name string, supplier_country string",
    )
    latest = latest_sale_per_product(sales)
    assert [row["product_category"] for row in latest.collect()] == ["New"]
    assert "HashAggregate" in latest._jdf.queryExecution().executedPlan().toString()
