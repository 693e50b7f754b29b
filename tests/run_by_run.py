"""A literal, run-by-run warehouse load in DuckDB, used as a brute-force reference.

Every scheduled run is executed in turn with plain SQL statements and
Python-held load state, exactly as the load's rules are stated: take the
pending files, filter by the stored mark, upsert, store the new mark, and so on
through the dimensions and the core fact.  It is slow (one statement batch per
run) and only meant for small test tables.
"""

from __future__ import annotations

import datetime as dt

import duckdb

LOCAL_COLS = [
    "order_src_id", "order_dt", "location", "state", "product_src_id", "product_category", "supplier_name",
    "supplier_country", "supplier_rating", "buyer_src_id", "branch_src_id", "sales_price", "revenue",
    "product_cost", "profit",
]
GLOBAL_COLS = [
    "order_src_id", "order_dt", "country", "city", "product_src_id", "product_category", "supplier_name",
    "supplier_country", "supplier_rating", "buyer_src_id", "branch_src_id", "sales_price", "revenue",
    "product_cost", "profit", "shipping_type", "shipping_cost",
]
FEEDS = {"L": LOCAL_COLS, "G": GLOBAL_COLS}
TEXT = {"L": ["location", "state"], "G": ["country", "city"]}
