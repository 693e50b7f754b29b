-- The staged local sales table after every run of load_runs, stated set-wise:
-- each run takes the files landed since the previous run; its mark is the greatest
-- order date (not after the run date) of earlier batches; kept rows are distinct;
-- the first run holding two different kept rows for one id and every later run fail;
-- an order keeps its first row's columns and its latest row's measures and date.
WITH runs AS (
    SELECT run_id, run_ts, CAST(run_ts AS DATE) AS run_date,
           row_number() OVER (ORDER BY run_ts, run_id) AS rn
    FROM load_runs
), spans AS (
    SELECT *, lag(run_ts) OVER (ORDER BY rn) AS prev_ts FROM runs
), files AS (
    SELECT DISTINCT file_name, received_at FROM local_orders_feed
), file_run AS (
    SELECT f.file_name, s.rn FROM files f JOIN spans s
      ON f.received_at <= s.run_ts AND (s.prev_ts IS NULL OR f.received_at > s.prev_ts)
), batch AS (
    SELECT l.*, s.rn, s.run_ts, s.run_date
    FROM local_orders_feed l JOIN file_run USING (file_name) JOIN spans s USING (rn)
), tops AS (
    SELECT s.rn, max(CASE WHEN b.order_src_id IS NOT NULL AND b.order_dt <= s.run_date THEN b.order_dt END) AS top
    FROM spans s LEFT JOIN batch b ON b.rn = s.rn GROUP BY s.rn
), marks AS (
    SELECT rn, max(top) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM tops
), kept AS (
    SELECT DISTINCT b.rn, b.run_ts, b.order_src_id, b.order_dt, b.location, b.state, b.product_src_id,
           b.product_category, b.supplier_name, b.supplier_country, b.supplier_rating, b.buyer_src_id,
           b.branch_src_id, b.sales_price, b.revenue, b.product_cost, b.profit
    FROM batch b JOIN marks m USING (rn)
    WHERE b.order_src_id IS NOT NULL AND b.order_dt IS NOT NULL AND b.order_dt <= b.run_date
      AND (m.mark IS NULL OR b.order_dt >= m.mark)
), first_failure AS (
    SELECT coalesce(min(rn), 2147483647) AS r
    FROM (SELECT rn, order_src_id FROM kept GROUP BY rn, order_src_id HAVING count(*) > 1) c
), applied AS (
    SELECT k.* FROM kept k, first_failure f WHERE k.rn < f.r
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_src_id ORDER BY rn) AS first_no,
              row_number() OVER (PARTITION BY order_src_id ORDER BY rn DESC) AS last_no
    FROM applied
)
SELECT f.order_src_id, l.order_dt, f.location, f.state, f.product_src_id, f.product_category, f.supplier_name,
       f.supplier_country, f.supplier_rating, f.buyer_src_id, f.branch_src_id, f.sales_price,
       l.revenue, l.product_cost, l.profit, f.run_ts AS insert_dt
FROM ranked f JOIN ranked l ON f.order_src_id = l.order_src_id AND f.first_no = 1 AND l.last_no = 1
