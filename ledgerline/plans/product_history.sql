-- Every product version the scheduled load writes, stated set-wise.  Runs take the files landed
-- since the previous run; a feed's kept rows follow staged_local_sales.sql; cleaning and every
-- later step run only before the first run in which either feed fails.  Each kept row is a state
-- of its order's clean row (category and supplier from the order's first row, date from the kept
-- row).  Per product, the candidate after a run is the greatest (order_dt, order_src_id,
-- source_entity) state so far; a version opens whenever the candidate's category or supplier
-- differs from the previous run's.
WITH runs AS (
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
), states AS (
    SELECT k.rn, k.order_src_id, k.order_dt, 'LOCAL' AS source_entity,
           first_value(k.product_src_id) OVER w AS product_src_id,
           first_value(k.product_category) OVER w AS product_category,
           first_value(k.supplier_name) OVER w AS supplier_name,
           first_value(k.supplier_country) OVER w AS supplier_country
    FROM l_kept k, stop WHERE k.rn < stop.r
    WINDOW w AS (PARTITION BY k.order_src_id ORDER BY k.rn ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    UNION ALL
    SELECT k.rn, k.order_src_id, k.order_dt, 'GLOBAL',
           first_value(k.product_src_id) OVER w,
           first_value(k.product_category) OVER w,
           first_value(k.supplier_name) OVER w,
           first_value(k.supplier_country) OVER w
    FROM g_kept k, stop WHERE k.rn < stop.r
    WINDOW w AS (PARTITION BY k.order_src_id ORDER BY k.rn ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), filled AS (
    SELECT rn, order_dt, order_src_id, source_entity,
           CAST(coalesce(product_src_id, 0) AS VARCHAR) AS product_src_id,
           coalesce(product_category, 'N/A') AS product_category,
           coalesce(supplier_name, 'N/A') AS supplier_name,
           coalesce(supplier_country, 'N/A') AS supplier_country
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
    SELECT product_src_id, rn, c.c AS product_category, c.n AS supplier_name, c.k AS supplier_country,
           lag(struct_pack(c := c.c, n := c.n, k := c.k)) OVER (PARTITION BY product_src_id ORDER BY rn) AS prev
    FROM candidates
), opened AS (
    SELECT ch.product_src_id, ch.rn, ch.product_category, ch.supplier_name, ch.supplier_country, r.run_date AS start_dt
    FROM changes ch JOIN runs r USING (rn)
    WHERE ch.prev IS NULL OR ch.prev IS DISTINCT FROM struct_pack(c := ch.product_category, n := ch.supplier_name, k := ch.supplier_country)
)
SELECT product_src_id,
       CAST(row_number() OVER (PARTITION BY product_src_id ORDER BY rn) AS INTEGER) AS version_no,
       product_category, supplier_name, supplier_country, start_dt,
       coalesce(lead(start_dt) OVER (PARTITION BY product_src_id ORDER BY rn) - INTERVAL 1 DAY, DATE '9999-12-31')::DATE AS end_dt,
       CASE WHEN lead(rn) OVER (PARTITION BY product_src_id ORDER BY rn) IS NULL THEN 'Y' ELSE 'N' END AS is_active
FROM opened
