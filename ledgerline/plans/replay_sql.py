"""Set-wise SQL for reports over the replayed core fact, for DuckDB over the feed tables.

The shared prefix restates the replay: runs take the files landed since the
previous run, kept rows follow the staging rules, cleaning and later steps run
before the first failing run, every kept row is a state of its order's clean
row, a product's version at a run is the latest opened by then, and a fact is
the first state holding its (order id, date), LOCAL first within a run.
"""

from __future__ import annotations

_FEED_PREFIX = """WITH runs AS (
    SELECT run_id, run_ts, CAST(run_ts AS DATE) AS run_date,
           row_number() OVER (ORDER BY run_ts, run_id) AS rn
    FROM load_runs
), spans AS (
    SELECT *, lag(run_ts) OVER (ORDER BY rn) AS prev_ts FROM runs
), l_batch AS (
    SELECT l.*, s.rn, s.run_date FROM local_orders_feed l JOIN spans s
      ON l.received_at <= s.run_ts AND (s.prev_ts IS NULL OR l.received_at > s.prev_ts)
), g_batch AS (
    SELECT g.*, s.rn, s.run_date FROM intl_orders_feed g JOIN spans s
      ON g.received_at <= s.run_ts AND (s.prev_ts IS NULL OR g.received_at > s.prev_ts)
), l_marks AS (
    SELECT rn, max(top) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM (
        SELECT s.rn, max(CASE WHEN b.order_src_id IS NOT NULL AND b.order_dt <= s.run_date THEN b.order_dt END) AS top
        FROM spans s LEFT JOIN l_batch b ON b.rn = s.rn GROUP BY s.rn) t
), g_marks AS (
    SELECT rn, max(top) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM (
        SELECT s.rn, max(CASE WHEN b.order_src_id IS NOT NULL AND b.order_dt <= s.run_date THEN b.order_dt END) AS top
        FROM spans s LEFT JOIN g_batch b ON b.rn = s.rn GROUP BY s.rn) t
), l_kept AS (
    SELECT DISTINCT b.rn, b.order_src_id, b.order_dt, b.location, b.state, b.product_src_id, b.product_category,
           b.supplier_name, b.supplier_country, b.supplier_rating, b.buyer_src_id, b.branch_src_id, b.sales_price,
           b.revenue, b.product_cost, b.profit
    FROM l_batch b JOIN l_marks m USING (rn)
    WHERE b.order_src_id IS NOT NULL AND b.order_dt IS NOT NULL AND b.order_dt <= b.run_date
      AND (m.mark IS NULL OR b.order_dt >= m.mark)
), g_kept AS (
    SELECT DISTINCT b.rn, b.order_src_id, b.order_dt, b.country, b.region, b.product_src_id, b.product_category,
           b.supplier_name, b.supplier_country, b.supplier_rating, b.buyer_src_id, b.branch_src_id, b.sales_price,
           b.revenue, b.product_cost, b.profit, b.shipping_type, b.shipping_cost
    FROM g_batch b JOIN g_marks m USING (rn)
    WHERE b.order_src_id IS NOT NULL AND b.order_dt IS NOT NULL AND b.order_dt <= b.run_date
      AND (m.mark IS NULL OR b.order_dt >= m.mark)
), stop AS (
    SELECT least(
        (SELECT coalesce(min(rn), 2147483647) FROM (SELECT rn FROM l_kept GROUP BY rn, order_src_id HAVING count(*) > 1) a),
        (SELECT coalesce(min(rn), 2147483647) FROM (SELECT rn FROM g_kept GROUP BY rn, order_src_id HAVING count(*) > 1) b)
    ) AS r
)"""

_STATES = """
, states AS (
    SELECT k.rn, k.order_src_id, k.order_dt, 'LOCAL' AS source_entity,
           first_value(k.product_src_id) OVER w AS product_src_id,
           first_value(k.product_category) OVER w AS product_category,
           first_value(k.supplier_name) OVER w AS supplier_name,
           first_value(k.supplier_country) OVER w AS supplier_country,
           first_value(k.revenue) OVER w AS revenue,
           first_value(k.profit) OVER w AS profit,
           first_value(k.supplier_rating) OVER w AS supplier_rating,
           first_value(k.rn) OVER w AS first_rn
    FROM l_kept k, stop WHERE k.rn < stop.r
    WINDOW w AS (PARTITION BY k.order_src_id ORDER BY k.rn ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    UNION ALL
    SELECT k.rn, k.order_src_id, k.order_dt, 'GLOBAL',
           first_value(k.product_src_id) OVER w, first_value(k.product_category) OVER w,
           first_value(k.supplier_name) OVER w, first_value(k.supplier_country) OVER w,
           first_value(k.revenue) OVER w, first_value(k.profit) OVER w,
           first_value(k.supplier_rating) OVER w, first_value(k.rn) OVER w
    FROM g_kept k, stop WHERE k.rn < stop.r
    WINDOW w AS (PARTITION BY k.order_src_id ORDER BY k.rn ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), filled AS (
    SELECT rn, order_dt, order_src_id, source_entity,
           CAST(coalesce(product_src_id, 0) AS VARCHAR) AS product_src_id,
           coalesce(product_category, 'N/A') AS product_category,
           coalesce(supplier_name, 'N/A') AS supplier_name,
           coalesce(supplier_country, 'N/A') AS supplier_country,
           coalesce(revenue, 0.00) AS revenue, coalesce(profit, 0.00) AS profit, supplier_rating, first_rn
    FROM states
), per_run AS (
    SELECT product_src_id, rn,
           max(struct_pack(d := order_dt, i := order_src_id, e := source_entity, c := product_category,
                           n := supplier_name, k := supplier_country)) AS best
    FROM filled GROUP BY product_src_id, rn
), candidates AS (
    SELECT product_src_id, rn,
           max(best) OVER (PARTITION BY product_src_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
    FROM per_run
), changes AS (
    SELECT product_src_id, rn, c.c AS product_category,
           lag(struct_pack(c := c.c, n := c.n, k := c.k)) OVER (PARTITION BY product_src_id ORDER BY rn) AS prev,
           struct_pack(c := c.c, n := c.n, k := c.k) AS cur
    FROM candidates
), opened AS (
    SELECT product_src_id, rn, product_category FROM changes WHERE prev IS NULL OR prev IS DISTINCT FROM cur
), facts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_src_id, order_dt
                                     ORDER BY rn, CASE source_entity WHEN 'LOCAL' THEN 0 ELSE 1 END) AS pick
        FROM filled) t
    WHERE pick = 1
)
"""

# Orders the insert-only core fact keeps as several facts because their date moved.
MOVED_ORDER_FACTS_SQL = (
    _FEED_PREFIX
    + _STATES
    + """
SELECT source_entity, CAST(order_src_id AS BIGINT) AS order_id, count(*) AS facts, min(order_dt) AS first_dt,
       max(order_dt) AS last_dt, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
FROM facts GROUP BY source_entity, order_src_id HAVING min(order_dt) <> max(order_dt)
"""
)

# Facts, revenue and profit by calendar year, quarter, product category (of the version open when
# the fact was loaded) and source.
STAR_SALES_SQL = (
    _FEED_PREFIX
    + _STATES
    + """
, versioned AS (
    SELECT f.*, o.product_category AS version_category
    FROM facts f ASOF LEFT JOIN opened o ON f.product_src_id = o.product_src_id AND f.rn >= o.rn
)
SELECT CAST(year(order_dt) AS INTEGER) AS year, CAST(quarter(order_dt) AS INTEGER) AS quarter,
       version_category AS product_category, source_entity, count(*) AS orders,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue, CAST(sum(profit) AS DECIMAL(20,2)) AS profit
FROM versioned GROUP BY 1, 2, 3, 4
"""
)

_CLEAN = """
, clean AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_entity, order_src_id ORDER BY rn DESC) AS last_no FROM filled) t
    WHERE last_no = 1
)
"""

# Facts and revenue in every quarter from the earliest to the latest clean order date.
QUARTER_PARTITION_SIZES_SQL = (
    _FEED_PREFIX
    + _STATES
    + _CLEAN
    + """
, bounds AS (SELECT min(order_dt) AS lo, max(order_dt) AS hi FROM clean)
, quarters AS (
    SELECT CAST(q AS DATE) AS start_dt, CAST(q + INTERVAL 3 MONTH AS DATE) AS end_dt
    FROM bounds, generate_series(date_trunc('quarter', bounds.lo), date_trunc('quarter', bounds.hi), INTERVAL 3 MONTH) AS t(q)
    WHERE bounds.lo IS NOT NULL
)
SELECT 'ce_fact_sales_' || strftime(q.start_dt, '%Y%m') AS label, q.start_dt, count(f.order_src_id) AS rows,
       CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(20,2)) AS revenue
FROM quarters q LEFT JOIN facts f ON f.order_dt >= q.start_dt AND f.order_dt < q.end_dt
GROUP BY q.start_dt
"""
)

# Local and international clean sales sharing an order id and date: the fact's source and the other's measures.
SOURCE_CLASH_SQL = (
    _FEED_PREFIX
    + _STATES
    + _CLEAN
    + """
SELECT CAST(l.order_src_id AS BIGINT) AS order_id, l.order_dt, f.source_entity AS kept_entity,
       CASE WHEN f.source_entity = 'GLOBAL' THEN 'LOCAL' ELSE 'GLOBAL' END AS lost_entity,
       CASE WHEN f.source_entity = 'GLOBAL' THEN l.revenue ELSE g.revenue END AS lost_revenue,
       CASE WHEN f.source_entity = 'GLOBAL' THEN l.profit ELSE g.profit END AS lost_profit
FROM clean l
JOIN clean g ON l.source_entity = 'LOCAL' AND g.source_entity = 'GLOBAL'
            AND l.order_src_id = g.order_src_id AND l.order_dt = g.order_dt
LEFT JOIN facts f ON f.order_src_id = l.order_src_id AND f.order_dt = l.order_dt
"""
)

# Per mart supplier: facts, revenue, profit, margin and the rating fixed in the run that first saw it.
SUPPLIER_SCORECARD_SQL = (
    _FEED_PREFIX
    + _STATES
    + """
, inserted AS (SELECT * FROM filled WHERE rn = first_rn)
, suppliers AS (
    SELECT supplier_name, supplier_country, min(rn) AS first_seen FROM inserted GROUP BY 1, 2
), ratings AS (
    SELECT s.supplier_name, s.supplier_country,
           max(CASE WHEN i.supplier_rating BETWEEN 1.0 AND 5.0 THEN i.supplier_rating END) AS supplier_rating
    FROM suppliers s JOIN inserted i
      ON i.supplier_name = s.supplier_name AND i.supplier_country = s.supplier_country AND i.rn = s.first_seen
    GROUP BY 1, 2
), per_supplier AS (
    SELECT supplier_name, supplier_country, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
           CAST(sum(profit) AS DECIMAL(20,2)) AS profit
    FROM facts GROUP BY 1, 2
)
SELECT r.supplier_name, r.supplier_country, r.supplier_rating, coalesce(p.orders, 0) AS orders,
       coalesce(p.revenue, CAST(0 AS DECIMAL(20,2))) AS revenue, coalesce(p.profit, CAST(0 AS DECIMAL(20,2))) AS profit,
       CASE WHEN coalesce(p.revenue, 0) <> 0 THEN CAST(p.profit AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS margin
FROM ratings r LEFT JOIN per_supplier p USING (supplier_name, supplier_country)
"""
)
