"""File-stream ingestion: the result does not depend on how files are grouped into micro-batches."""

import datetime as dt
import os
from decimal import Decimal

from ledgerline.streaming.feeds_stream import daily_revenue, latest_on_time, run_feed_stream

SCHEMA = (
    "order_src_id int, order_dt date, product_src_id int, buyer_src_id int, branch_src_id int, "
    "revenue decimal(10,2), product_cost decimal(10,2), profit decimal(10,2), file_name string, line_no int, "
    "received_at timestamp_ntz"
)


def _write_files(spark, folder):
    """Five delivered files, one per day; the rows are made up for the test."""
    d = dt.date
    days = [d(2024, 1, 2) + dt.timedelta(days=i) for i in range(5)]
    files = []
    for i, day in enumerate(days):
        name = f"international_sales_{day:%Y%m%d}_s000.csv"
        at = dt.datetime.combine(day, dt.time(1, 30))
        rows = [
            (100 + i, day - dt.timedelta(days=1), 1, 1, 1, Decimal("10.00"), Decimal("4.00"), Decimal("6.00"), name, 2, at),
            (1, day - dt.timedelta(days=1), 1, 1, 1, Decimal(f"{i + 1}.00"), None, None, name, 3, at),
        ]
        if i == 3:
            rows.append((7, day - dt.timedelta(days=30), 1, 1, 1, Decimal("99.00"), None, None, name, 4, at))  # late
            rows.append((8, day + dt.timedelta(days=30), 1, 1, 1, Decimal("99.00"), None, None, name, 5, at))  # future
            rows.append((None, day, 1, 1, 1, Decimal("99.00"), None, None, name, 6, at))  # no order id
        files.append((at, rows))
    for at, rows in files:
        path = os.path.join(folder, f"part-{at:%Y%m%d}.parquet")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        stamp = at.replace(tzinfo=dt.timezone.utc).timestamp()
        for root, _, names in os.walk(path):
            for n in names:
                os.utime(os.path.join(root, n), (stamp, stamp))


def test_grouping_does_not_change_the_result(spark, tmp_path):
    src = str(tmp_path / "files")
    os.makedirs(src)
    _write_files(spark, src)
    schema = spark.createDataFrame([], SCHEMA).schema
    one = run_feed_stream(spark, src + "/*", schema, str(tmp_path / "one"), max_files_per_trigger=1)
    many = run_feed_stream(spark, src + "/*", schema, str(tmp_path / "many"), max_files_per_trigger=100)
    a = sorted(tuple(r) for r in latest_on_time(spark, one, "GLOBAL").collect())
    b = sorted(tuple(r) for r in latest_on_time(spark, many, "GLOBAL").collect())
    assert a == b
    ids = {r[1] for r in a}
    assert ids == {1, 100, 101, 102, 103, 104}
    latest_1 = [r for r in a if r[1] == 1][0]
    assert latest_1[6] == Decimal("5.00")
    daily = {(r["order_dt"], r["orders"]) for r in daily_revenue(spark, one, "GLOBAL").collect()}
    assert (dt.date(2024, 1, 1), 2) in daily


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    src = str(tmp_path / "files")
    os.makedirs(src)
    _write_files(spark, src)
    schema = spark.createDataFrame([], SCHEMA).schema
    out = str(tmp_path / "out")
    first = run_feed_stream(spark, src + "/*", schema, out, max_files_per_trigger=2)
    before = sorted(tuple(r) for r in latest_on_time(spark, first, "GLOBAL").collect())
    again = run_feed_stream(spark, src + "/*", schema, out, max_files_per_trigger=2)
    after = sorted(tuple(r) for r in latest_on_time(spark, again, "GLOBAL").collect())
    assert before == after
    rows = spark.read.parquet(again.on_time).count()
    assert rows == 10
