"""Operators on small hand-built tables, odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.calendar import date_parts, quarter_start
from ledgerline.functions.keys import composite_key, fact_row_id
from ledgerline.functions.text import normalise_text
from ledgerline.operators.keys import surrogate_keys
from ledgerline.operators.lookup import distinct_on_key, first_on_key, lookup_key
from ledgerline.operators.merge import (
    ACTION,
    DuplicateKeyError,
    insert_if_absent,
    merge_changed,
    merge_counts,
    scd1_overwrite,
    upsert_columns,
)
from ledgerline.operators.scd import scd2_merge, version_as_of, versions_from_candidates
from ledgerline.plans.warehouse import Warehouse, quarter_ranges

D = dt.date


def test_upsert_overwrites_listed_columns_with_nulls(spark):
    target = spark.createDataFrame([(1, "a", Decimal("1.00")), (2, "b", Decimal("2.00"))], "id int, name string, rev decimal(10,2)")
    source = spark.createDataFrame([(2, "B", None), (3, "c", Decimal("3.00"))], "id int, name string, rev decimal(10,2)")
    out = upsert_columns(target, source, ["id"], ["rev"])
    rows = {r["id"]: (r["name"], r["rev"], r[ACTION]) for r in out.collect()}
    assert rows == {1: ("a", Decimal("1.00"), "keep"), 2: ("b", None, "update"), 3: ("c", Decimal("3.00"), "insert")}
    assert merge_counts(out) == (1, 1)


def test_upsert_rejects_two_rows_for_one_key(spark):
    target = spark.createDataFrame([(1, "a")], "id int, name string")
    source = spark.createDataFrame([(5, "x"), (5, "y"), (5, "x")], "id int, name string")
    with pytest.raises(DuplicateKeyError):
        upsert_columns(target, source, ["id"], ["name"])


def test_insert_if_absent_and_scd1(spark):
    dim = spark.createDataFrame([(1, "old", "t0")], "k int, v string, insert_dt string")
    src = spark.createDataFrame([(1, "new", "t1"), (2, "two", "t1"), (2, "two", "t1")], "k int, v string, insert_dt string")
    ins = {r["k"]: r["v"] for r in insert_if_absent(dim, src, ["k"]).collect()}
    assert ins == {1: "old", 2: "two"}
    s1 = {r["k"]: (r["v"], r["insert_dt"]) for r in scd1_overwrite(dim, src.dropDuplicates(), ["k"]).collect()}
    assert s1 == {1: ("new", "t0"), 2: ("two", "t1")}


def test_merge_changed_is_null_safe(spark):
    target = spark.createDataFrame(
        [(1, None, "t0"), (2, Decimal("5.00"), "t0"), (3, Decimal("1.00"), "t0")], "k int, cost decimal(10,2), ts string"
    )
    source = spark.createDataFrame([(1, Decimal("5.00"), "x"), (2, Decimal("5.00"), "x"), (4, None, "x")], "k int, cost decimal(10,2), ts string")
    out = merge_changed(target, source, ["k"], ["cost"], "ts", F.lit("t9"))
    rows = {r["k"]: (r["cost"], r["ts"], r[ACTION]) for r in out.collect()}
    assert rows[1] == (Decimal("5.00"), "t9", "update")
    assert rows[2] == (Decimal("5.00"), "t0", "keep")
    assert rows[3] == (Decimal("1.00"), "t0", "keep")
    assert rows[4] == (None, "t9", "insert")


def test_scd2_merge_closes_changed_and_opens_new(spark):
    dim = spark.createDataFrame(
        [(10, "p1", "Dresses", D(2024, 1, 1), D(9999, 12, 31), "Y"), (11, "p2", "Knitwear", D(2024, 1, 1), D(9999, 12, 31), "Y")],
        "product_id long, product_src_id string, cat string, start_dt date, end_dt date, is_active string",
    )
    src = spark.createDataFrame([("p1", "Coats"), ("p2", "Knitwear"), ("p3", "Shoes")], "product_src_id string, cat string")
    kept, new = scd2_merge(dim, src, "product_src_id", ["cat"], F.lit(D(2024, 1, 3)), "product_id")
    k = {(r["product_src_id"], r["is_active"]): r["end_dt"] for r in kept.collect()}
    assert k == {("p1", "N"): D(2024, 1, 2), ("p2", "Y"): D(9999, 12, 31)}
    assert sorted((r["product_src_id"], r["cat"], r["start_dt"]) for r in new.collect()) == [
        ("p1", "Coats", D(2024, 1, 3)),
        ("p3", "Shoes", D(2024, 1, 3)),
    ]


def test_history_from_candidates_merges_equal_neighbours(spark):
    # Two runs on one day: the version opened by the first closes the day before it opened.
    cands = spark.createDataFrame(
        [("p", 1, D(2024, 1, 1), "A"), ("p", 2, D(2024, 1, 2), "A"), ("p", 3, D(2024, 1, 3), "B"), ("p", 4, D(2024, 1, 3), "C")],
        "product_src_id string, rn int, run_date date, cat string",
    )
    v = versions_from_candidates(cands, "product_src_id", "rn", "run_date", ["cat"]).orderBy("version_no").collect()
    assert [(r["version_no"], r["cat"], r["start_dt"], r["end_dt"], r["is_active"]) for r in v] == [
        (1, "A", D(2024, 1, 1), D(2024, 1, 2), "N"),
        (2, "B", D(2024, 1, 3), D(2024, 1, 2), "N"),
        (3, "C", D(2024, 1, 3), D(9999, 12, 31), "Y"),
    ]
    facts = spark.createDataFrame([(1, "p"), (2, "q")], "order_id int, product_src_id string")
    got = version_as_of(facts, spark.createDataFrame(v), "product_src_id", F.lit(D(2024, 1, 3)), ["version_no"]).collect()
    assert sorted((r["order_id"], r["version_no"]) for r in got) == [(1, 3), (2, None)]


def test_surrogate_keys_unique_and_partition_independent(spark):
    rows = spark.createDataFrame([(f"k{i}", i % 7) for i in range(500)], "key string, run int")
    a = surrogate_keys(rows, ["key"], "id", bucket_by=["run"], start=100, hash_buckets=4)
    b = surrogate_keys(rows.repartition(13), ["key"], "id", bucket_by=["run"], start=100, hash_buckets=4)
    ida = {r["key"]: r["id"] for r in a.collect()}
    assert ida == {r["key"]: r["id"] for r in b.collect()}
    assert sorted(ida.values()) == list(range(101, 601))


def test_fact_row_id_is_injective_on_edges(spark):
    keys = [(0, D(1970, 1, 1)), (0, D(1969, 12, 31)), (-1, D(2024, 1, 1)), (2147483647, D(2123, 5, 1)), (-2147483648, D(1900, 1, 1)), (1, D(1970, 1, 1))]
    df = spark.createDataFrame(keys, "o int, d date").select(fact_row_id("o", "d").alias("id"))
    ids = [r["id"] for r in df.collect()]
    assert len(set(ids)) == len(keys)


def test_calendar_parts_and_quarters(spark):
    df = spark.createDataFrame([(D(2021, 1, 1),), (D(2024, 12, 30),), (D(2023, 3, 31),)], "d date")
    parts = [tuple(r) for r in df.select(*date_parts("d").values(), quarter_start("d")).collect()]
    assert parts[0] == (2021, 1, 1, 53, 1, D(2021, 1, 1))
    assert parts[1] == (2024, 4, 12, 1, 30, D(2024, 10, 1))
    dates = spark.createDataFrame([(D(2023, 3, 31),), (D(2023, 4, 1),), (D(2023, 10, 1),)], "order_dt date")
    q = quarter_ranges(dates, "order_dt", "ce_fact_sales_", "yyyyMM").orderBy("start_dt").collect()
    assert [r["label"] for r in q] == ["ce_fact_sales_202301", "ce_fact_sales_202304", "ce_fact_sales_202307", "ce_fact_sales_202310"]
    assert q[0]["end_dt"] == D(2023, 4, 1)
    empty = spark.createDataFrame([], "order_dt date")
    assert quarter_ranges(empty, "order_dt", "x_", "yyyyMM").count() == 0


def test_composite_key_and_lookup(spark):
    df = spark.createDataFrame([("A-B", "C"), ("A", "B-C"), (None, "C")], "n string, c string")
    labels = [r[0] for r in df.select(composite_key("n", "c")).collect()]
    assert labels == ["A-B-C", "A-B-C", None]
    dim = spark.createDataFrame([("A-B", "C", 7)], "n string, c string, sid long")
    out = lookup_key(df, dim, [("n", "n"), ("c", "c")], "sid", fallback=-1).collect()
    assert sorted(r["sid"] for r in out) == [-1, -1, 7]


def test_distinct_on_key_takes_first_by_order(spark):
    df = spark.createDataFrame([(1, 3, "x"), (1, 5, "y"), (2, 1, "z")], "k int, o int, v string")
    out = {r["k"]: r["v"] for r in distinct_on_key(df, ["k"], [F.col("o").desc()]).collect()}
    assert out == {1: "y", 2: "z"}


def test_normalise_text(spark):
    # Made-up supplier spellings: composed and decomposed forms, case and spacing.
    df = spark.createDataFrame([("  Café   Lumière ",), ("CAFÉ lumière",), ("Café Lumière",)], "s string")
    assert {r[0] for r in df.select(normalise_text("s")).collect()} == {"café lumière"}


def test_recent_keeps_exactly_one_day(spark):
    t = dt.datetime(2024, 1, 3)
    rows = [(1, D(2024, 1, 1), t), (2, D(2024, 1, 1), t - dt.timedelta(hours=24)), (3, D(2024, 1, 1), t - dt.timedelta(hours=24, seconds=1))]
    from ledgerline.schemas import FACT_COLUMNS

    schema = "order_id long, order_dt date, insert_dt timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    for c in FACT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    assert sorted(r["order_id"] for r in Warehouse.recent(df).collect()) == [1, 2]


def test_quarter_write_replaces_only_touched_quarters(spark, tmp_path):
    from ledgerline.sources.tables import quarter_partitioned_write, read_or_empty

    path = str(tmp_path / "facts")
    schema = "order_id long, order_dt date, revenue decimal(10,2)"
    first = [(1, D(2023, 3, 31), Decimal("1.00")), (2, D(2023, 4, 1), Decimal("2.00")), (3, D(2023, 10, 1), Decimal("3.00"))]
    quarter_partitioned_write(spark.createDataFrame(first, schema), path)
    quarter_partitioned_write(spark.createDataFrame([(2, D(2023, 4, 1), Decimal("9.00"))], schema), path)
    got = sorted((r["order_id"], r["revenue"], r["order_quarter"]) for r in spark.read.parquet(path).collect())
    assert got == [
        (1, Decimal("1.00"), D(2023, 1, 1)),
        (2, Decimal("9.00"), D(2023, 4, 1)),
        (3, Decimal("3.00"), D(2023, 10, 1)),
    ]
    from pyspark.sql import types as T

    empty = read_or_empty(spark, str(tmp_path / "absent"), T.StructType([T.StructField("x", T.IntegerType())]))
    assert empty.count() == 0 and empty.columns == ["x"]


def test_first_on_key_keeps_the_least_turn_and_rows_with_null_keys(spark):
    rows = spark.createDataFrame([(1, 4, "late"), (1, 2, "early"), (2, 9, "only"), (None, 1, "no key")], "k int, turn int, v string")
    assert {r["v"] for r in first_on_key(rows, ["k"], F.col("turn"), lambda df: df).collect()} == {"early", "only", "no key"}
