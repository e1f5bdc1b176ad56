"""Reference SQL for the planning jobs, written for DuckDB over the raw ERP tables.

Like ``reference_sql``, each statement says independently of the Spark code what a job returns: the backtest looks at
every calendar day here, and restatements recompute each month from the documents known at its end.
"""

from stocklens.plans.reference_sql import (
    DEMAND_PROFILE,
    EXTRACT_LINE_STATS,
    EXTRACT_MONTHLY_STATS,
    EXTRACT_MOVEMENTS,
    MONTHLY_DEMAND,
    MONTHLY_POLICY_HISTORY,
    PURCHASE_REVIEW,
    REORDER_POINTS_COMPARE,
    SALES_LINES,
    STAGED_PURCHASES,
)

STOCK_POLICY_AS_OF = f"""
WITH history AS ({MONTHLY_POLICY_HISTORY}),
deviations AS (SELECT code, CAST(round(stddev_samp(quantity), 4) AS DECIMAL(23,4)) AS monthly_stddev
               FROM ({MONTHLY_DEMAND}) GROUP BY code)
SELECT DATE '2025-08-24' AS as_of, month, code, description, group_name, min_stock, lead_time, reorder_point,
       monthly_mean, ma3, ma6, monthly_stddev, stock_status
FROM history JOIN deviations USING (code) WHERE month IN (DATE '2025-08-01', DATE '2025-07-01')"""

REORDER_POINT_BACKTEST = f"""
WITH daily AS (
    SELECT code, CAST(moved_at AS DATE) AS day, sum(quantity) AS quantity
    FROM ({EXTRACT_MOVEMENTS}) WHERE quantity IS NOT NULL GROUP BY 1, 2
),
products AS (
    SELECT m.code, CASE WHEN c.lead_time = 0 THEN 1 ELSE c.lead_time END AS lead_time, c.whole AS reorder_point,
           min(day) AS first_day, max(day) AS last_day
    FROM daily m JOIN ({REORDER_POINTS_COMPARE}) c USING (code) GROUP BY ALL
),
calendar AS (
    SELECT code, lead_time, reorder_point, last_day,
           CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM products
),
running AS (
    SELECT code, lead_time, reorder_point, day,
           sum(COALESCE(quantity, 0)) OVER (PARTITION BY code ORDER BY day) AS total
    FROM calendar LEFT JOIN daily USING (code, day)
),
totals AS (  -- one row per window, named by its last day
    SELECT r.code, r.reorder_point, r.total - COALESCE(b.total, 0) AS demand
    FROM running r JOIN products p USING (code)
    LEFT JOIN running b ON b.code = r.code AND b.day = r.day - CAST(r.lead_time AS INTEGER)
    WHERE r.lead_time > 0 AND r.day >= p.first_day + CAST(r.lead_time - 1 AS INTEGER)
),
judged AS (
    SELECT code, count(*) AS windows, max(demand) AS max_demand, count(*) FILTER (demand > reorder_point) AS short
    FROM totals GROUP BY code
)
SELECT code, lead_time, reorder_point, COALESCE(windows, 0) AS windows, CAST(max_demand AS BIGINT) AS max_demand,
       CASE WHEN reorder_point IS NOT NULL THEN short END AS short_windows,
       CASE WHEN reorder_point IS NOT NULL THEN 1 - short / windows END AS coverage
FROM products LEFT JOIN judged USING (code)"""

# The movement rows again, with the date of posting and the product's attributes as the policy reads them.
POLICY_RESTATEMENTS = f"""
WITH attended AS (
    SELECT rl.requisition_id FROM requisition_lines rl JOIN requisitions r USING (requisition_id) WHERE rl.status = 2
),
movements AS (
    SELECT l.code, CAST(date_trunc('month', h.moved_at) AS DATE) AS month, h.posted_at, CAST(trunc(l.quantity) AS BIGINT) AS quantity,
           CAST(trunc(p.min_stock) AS BIGINT) AS min_stock,
           CASE WHEN p.lead_time = 0 THEN 1 ELSE p.lead_time END AS lead_time
    FROM issue_lines l JOIN issue_headers h USING (issue_id) LEFT JOIN attended a ON a.requisition_id = l.issue_id
    JOIN products p USING (code) JOIN product_groups g USING (group_id)
    WHERE h.moved_at >= TIMESTAMP '2023-01-01' AND p.status = 0 AND p.group_id NOT IN (5000, 3068) AND l.quantity IS NOT NULL
),
ends AS (SELECT DISTINCT code, month AS reported, min_stock, lead_time FROM movements),
known AS (
    SELECT e.code, e.reported, e.min_stock, e.lead_time, m.month, sum(m.quantity) AS quantity
    FROM ends e JOIN movements m ON m.code = e.code AND m.posted_at < e.reported + INTERVAL 1 MONTH GROUP BY ALL
),
moments AS (
    SELECT code, reported, min_stock, lead_time, bool_or(month = reported) AS has_month,
           CAST(CASE WHEN sum(quantity) >= 0 THEN (2 * sum(quantity) + count(*)) // (2 * count(*))
                ELSE -((-2 * sum(quantity) + count(*)) // (2 * count(*))) END AS BIGINT) AS mean_whole,
           CAST(round(stddev_samp(quantity), 4) AS DECIMAL(23,4)) AS s4
    FROM known GROUP BY ALL
),
past AS (
    SELECT code, reported AS month, CAST(round((mean_whole // 22) * lead_time + s4) AS BIGINT) AS reorder_point_then,
           CASE WHEN (mean_whole // 22) * lead_time + s4 > min_stock THEN 'estoque minimo abaixo do recomendado'
                ELSE 'estoque minimo acima do recomendado' END AS status_then
    FROM moments WHERE has_month
)
SELECT code, month, reorder_point_then, status_then, reorder_point AS reorder_point_now, stock_status AS status_now,
       status_then IS DISTINCT FROM stock_status AS changed
FROM ({MONTHLY_POLICY_HISTORY}) LEFT JOIN past USING (code, month)"""

DEMAND_FORECAST = f"""
WITH averages AS (
    SELECT *, avg(quantity) OVER (PARTITION BY code ORDER BY month ROWS 2 PRECEDING) AS ma3,
           avg(quantity) OVER (PARTITION BY code ORDER BY month ROWS 5 PRECEDING) AS ma6,
           avg(quantity) OVER (PARTITION BY code ORDER BY month ROWS UNBOUNDED PRECEDING) AS expanding,
           lead(quantity) OVER (PARTITION BY code ORDER BY month) AS actual
    FROM ({MONTHLY_DEMAND})
),
scores AS (
    SELECT code, max(month) AS last_month, count(actual) AS judged, avg(abs(actual - ma3)) AS error_ma3,
           avg(abs(actual - ma6)) AS error_ma6, avg(abs(actual - expanding)) AS error_mean,
           arg_max(ma3, month) AS ma3, arg_max(ma6, month) AS ma6, arg_max(expanding, month) AS expanding
    FROM averages GROUP BY code
),
chosen AS (
    SELECT *, least(error_ma3, error_ma6, error_mean) * (1 + 1e-9) AS allowed,
           CASE WHEN judged = 0 OR error_ma3 <= allowed THEN 'ma3' WHEN error_ma6 <= allowed THEN 'ma6' ELSE 'mean' END AS method
    FROM scores
)
SELECT code, last_month, judged, error_ma3, error_ma6, error_mean, method,
       CASE method WHEN 'ma3' THEN ma3 WHEN 'ma6' THEN ma6 ELSE expanding END AS forecast
FROM chosen"""

ABC_XYZ_CLASSES = f"""
WITH valued AS (
    SELECT s.code, CAST(CAST(s.monthly_sum AS DECIMAL(20,0)) * p.avg_cost AS DECIMAL(35,4)) AS value,
           CASE WHEN s.monthly_mean > 0 THEN s.monthly_stddev / s.monthly_mean END AS variation
    FROM ({EXTRACT_MONTHLY_STATS}) s JOIN products p USING (code)
),
shares AS (
    SELECT code, sum(value) OVER (ORDER BY value DESC RANGE UNBOUNDED PRECEDING) AS up_to,
           up_to - sum(value) OVER (PARTITION BY value) AS larger, sum(value) OVER () AS whole
    FROM valued WHERE value > 0
)
SELECT code, value, CAST(up_to AS DOUBLE) / CAST(whole AS DOUBLE) AS cumulative_share,
       CASE WHEN larger * 100 < whole * 80 THEN 'A' WHEN larger * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class,
       variation,
       CASE WHEN round(variation, 4) <= 0.5 THEN 'X' WHEN round(variation, 4) <= 1 THEN 'Y' ELSE 'Z' END AS xyz_class
FROM valued LEFT JOIN shares USING (code)"""

ISSUE_LINE_AUDIT = """
WITH judged AS (
    SELECT l.code, l.quantity,
           CASE WHEN NOT EXISTS (SELECT 1 FROM issue_headers h WHERE h.issue_id = l.issue_id) THEN 'no header'
                WHEN h.moved_at IS NULL THEN 'no date'
                WHEN h.moved_at < TIMESTAMP '2023-01-01' THEN 'too old'
                WHEN l.code IS NULL OR l.code NOT IN (SELECT code FROM products) THEN 'no product'
                WHEN p.status IS DISTINCT FROM 0 THEN 'inactive'
                WHEN p.group_id IN (5000, 3068) THEN 'excluded group'
                WHEN p.group_id IS NULL OR p.group_id NOT IN (SELECT group_id FROM product_groups) THEN 'no group'
                ELSE 'kept' END AS reason
    FROM issue_lines l LEFT JOIN issue_headers h USING (issue_id) LEFT JOIN products p USING (code)
)
SELECT code, reason, count(*) AS lines, CAST(sum(quantity) AS DECIMAL(28,4)) AS quantity FROM judged GROUP BY code, reason"""

OPEN_ORDERS_BY_PRODUCT = f"""
WITH orders AS (
    SELECT code, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
           CAST(sum(line_value) AS DECIMAL(31,2)) AS line_value, min(due_date) AS first_due, max(due_date) AS last_due,
           count(*) FILTER (order_check = 'VERIFICAR ORDEM DE COMPRA') AS flagged_lines
    FROM ({PURCHASE_REVIEW}) GROUP BY code
)
SELECT o.*, COALESCE(p.reorder_point, 0) AS reorder_point,
       CASE WHEN s.monthly_mean > 0 THEN o.quantity / s.monthly_mean END AS months_covered,
       CASE WHEN o.quantity * 5 > p.reorder_point * 6 THEN 'VERIFICAR ORDEM DE COMPRA' ELSE 'OK' END AS order_check
FROM orders o LEFT JOIN ({DEMAND_PROFILE}) p USING (code) LEFT JOIN ({EXTRACT_MONTHLY_STATS}) s USING (code)"""

IDLE_PRODUCTS = f"""
WITH monthly AS ({MONTHLY_DEMAND}),
ordered AS (SELECT code, sum(balance) AS on_order FROM ({STAGED_PURCHASES}) GROUP BY code),
earlier AS (SELECT code, max(month) AS last_month FROM monthly WHERE month < DATE '2025-08-01' GROUP BY code)
SELECT p.code, p.description, g.group_name, p.min_stock, last_month,
       datediff('month', last_month, DATE '2025-08-01') AS idle_months,
       CAST(p.min_stock AS DECIMAL(18,4)) * p.avg_cost AS tied_value, CAST(COALESCE(o.on_order, 0) AS BIGINT) AS on_order
FROM products p JOIN product_groups g USING (group_id) LEFT JOIN ordered o ON o.code = p.code LEFT JOIN earlier e ON e.code = p.code
WHERE p.status = 0 AND p.group_id NOT IN (5000, 3068)
  AND NOT EXISTS (SELECT 1 FROM monthly m WHERE m.code = p.code AND m.month = DATE '2025-08-01')"""

# Half away from zero of the mean month total, as in the stock reports; {movements} is a table of movement rows.
_LEVELS = """
    SELECT code, CAST(CASE WHEN sum(quantity) >= 0 THEN (2 * sum(quantity) + count(*)) // (2 * count(*))
                      ELSE -((-2 * sum(quantity) + count(*)) // (2 * count(*))) END AS BIGINT) AS mean_whole,
           CAST(round(stddev_samp(quantity), 4) AS DECIMAL(23,4)) AS s4
    FROM (SELECT code, date_trunc('month', moved_at) AS month, sum(quantity) AS quantity FROM {movements}
          WHERE quantity IS NOT NULL GROUP BY 1, 2)
    GROUP BY code"""

LEAD_TIME_CHECK = f"""
WITH due AS (
    SELECT l.code, datediff('day', CAST(h.issued_at AS DATE), CAST(COALESCE(
               try_strptime(trim(l.due_date), '%Y-%m-%d'), try_strptime(trim(l.due_date), '%Y-%m-%d %H:%M:%S'),
               try_strptime(trim(l.due_date), '%Y-%m-%d %H:%M:%S.%f')) AS DATE)) AS days
    FROM purchase_lines l JOIN purchase_headers h USING (order_id)
),
orders AS (
    SELECT code, count(*) FILTER (days >= 0) AS lines, count(*) FILTER (days < 0) AS backdated,
           quantile_cont(days, 0.5) FILTER (days >= 0) AS median_days
    FROM due WHERE days IS NOT NULL GROUP BY code
),
movements AS ({EXTRACT_MOVEMENTS}),
levels AS ({_LEVELS.format(movements="movements")})
SELECT c.code, o.lines, o.backdated, o.median_days, c.lead_time, c.whole AS reorder_point,
       CAST(round((v.mean_whole // 22) * CASE WHEN round(o.median_days) = 0 THEN 1 ELSE CAST(round(o.median_days) AS BIGINT) END + v.s4) AS BIGINT) AS reorder_point_ordered
FROM ({REORDER_POINTS_COMPARE}) c JOIN orders o USING (code) JOIN levels v USING (code)"""

OUTLIER_EFFECT = f"""
WITH movements AS ({EXTRACT_MOVEMENTS}),
judged AS (
    SELECT m.*, m.quantity < s.line_q1 - 3 * (s.line_q3 - s.line_q1) OR m.quantity > s.line_q3 + 3 * (s.line_q3 - s.line_q1) AS unusual
    FROM movements m JOIN ({EXTRACT_LINE_STATS}) s USING (code) WHERE m.quantity IS NOT NULL
),
usual AS (SELECT * FROM judged WHERE NOT unusual),
every_level AS ({_LEVELS.format(movements="judged")}),
usual_level AS ({_LEVELS.format(movements="usual")}),
products AS (
    SELECT code, min_stock, CASE WHEN lead_time = 0 THEN 1 ELSE lead_time END AS lead, count(*) FILTER (unusual) AS outliers,
           CAST(COALESCE(sum(quantity) FILTER (unusual), 0) AS BIGINT) AS outlier_quantity
    FROM judged GROUP BY ALL
)
SELECT code, outliers, outlier_quantity, CAST(round((e.mean_whole // 22) * lead + e.s4) AS BIGINT) AS reorder_point,
       CAST(round((u.mean_whole // 22) * lead + u.s4) AS BIGINT) AS reorder_point_without,
       CASE WHEN (e.mean_whole // 22) * lead + e.s4 > min_stock THEN 'estoque minimo abaixo do recomendado'
            ELSE 'estoque minimo acima do recomendado' END AS status,
       CASE WHEN (u.mean_whole // 22) * lead + u.s4 > min_stock THEN 'estoque minimo abaixo do recomendado'
            ELSE 'estoque minimo acima do recomendado' END AS status_without
FROM products JOIN every_level e USING (code) LEFT JOIN usual_level u USING (code)"""

ISSUED_TOGETHER = """
WITH baskets AS (
    SELECT DISTINCT l.issue_id, l.code
    FROM issue_lines l JOIN issue_headers h USING (issue_id) JOIN products p USING (code) JOIN product_groups g USING (group_id)
    WHERE h.moved_at >= TIMESTAMP '2023-01-01' AND p.status = 0 AND p.group_id NOT IN (5000, 3068)
),
counts AS (SELECT code, count(*) AS n FROM baskets GROUP BY code),
pairs AS (
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS documents
    FROM baskets a JOIN baskets b ON a.issue_id = b.issue_id AND a.code < b.code GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT code_a, code_b, documents, a.n AS documents_a, b.n AS documents_b, documents * total / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.code = code_a JOIN counts b ON b.code = code_b,
     (SELECT count(DISTINCT issue_id) AS total FROM baskets)
WHERE documents * total > a.n * b.n"""

DUPLICATE_PRODUCTS = f"""
WITH named AS (
    SELECT code, description, lead_time,
           trim(regexp_replace(translate(lower(description), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc'), '[\\x09-\\x0D\\x20\\x{{A0}}]+', ' ', 'g')) AS name
    FROM products p JOIN product_groups g USING (group_id) WHERE p.status = 0 AND p.group_id NOT IN (5000, 3068)
),
same AS (
    SELECT name, min(code) AS first_code, list(DISTINCT code ORDER BY code) AS codes,
           max(CASE WHEN lead_time = 0 THEN 1 ELSE lead_time END) AS lead
    FROM named WHERE name <> '' GROUP BY name HAVING count(DISTINCT code) > 1
),
movements AS (SELECT s.first_code AS code, m.month AS moved_at, m.quantity FROM ({MONTHLY_DEMAND}) m JOIN named n USING (code) JOIN same s USING (name)),
levels AS ({_LEVELS.format(movements="movements")}),
separate AS (
    SELECT name, count(*) AS moved, sum(whole) AS separate FROM ({REORDER_POINTS_COMPARE}) JOIN named USING (code) GROUP BY name
)
SELECT first_code, n.description, codes, COALESCE(moved, 0) AS moved, CAST(separate AS BIGINT) AS separate,
       CAST(round((mean_whole // 22) * lead + s4) AS BIGINT) AS joint
FROM same s JOIN named n ON n.code = s.first_code LEFT JOIN separate e ON e.name = s.name LEFT JOIN levels l ON l.code = first_code"""

REVENUE_CHANGE = f"""
WITH sold AS (
    SELECT code, year(issued_at) AS y, quantity,
           CAST(CAST(quantity * price AS DECIMAL(26,8)) * CAST(1 - COALESCE(discount_pct, 0) * 0.01 AS DECIMAL(7,4)) AS DECIMAL(38,12)) AS net
    FROM ({SALES_LINES}) WHERE year(issued_at) IN (2023, 2024) AND quantity IS NOT NULL AND price IS NOT NULL
),
sums AS (
    SELECT code, COALESCE(sum(quantity) FILTER (y = 2023), 0) AS quantity_before, COALESCE(sum(quantity) FILTER (y = 2024), 0) AS quantity_after,
           round(COALESCE(sum(net) FILTER (y = 2023), 0), 2) AS revenue_before, round(COALESCE(sum(net) FILTER (y = 2024), 0), 2) AS revenue_after
    FROM sold GROUP BY code
),
whole AS (  -- in cents and ten-thousandths of a unit
    SELECT *, CAST((quantity_after - quantity_before) * 10000 AS HUGEINT) * CAST(revenue_before * 100 AS HUGEINT) AS amount,
           CAST(quantity_before * 10000 AS HUGEINT) AS units
    FROM sums
),
split AS (
    SELECT *, CASE WHEN quantity_before > 0 AND quantity_after > 0 THEN sign(amount) * ((2 * abs(amount) + units) // (2 * units)) * 0.01
                   ELSE revenue_after - revenue_before END AS volume_effect
    FROM whole
)
SELECT code, quantity_before, quantity_after, revenue_before, revenue_after, volume_effect,
       revenue_after - revenue_before - volume_effect AS price_effect
FROM split"""

PLANNING_SQL = {
    "stock_policy_as_of": STOCK_POLICY_AS_OF,
    "reorder_point_backtest": REORDER_POINT_BACKTEST,
    "policy_restatements": POLICY_RESTATEMENTS,
    "demand_forecast": DEMAND_FORECAST,
    "abc_xyz_classes": ABC_XYZ_CLASSES,
    "issue_line_audit": ISSUE_LINE_AUDIT,
    "open_orders_by_product": OPEN_ORDERS_BY_PRODUCT,
    "idle_products": IDLE_PRODUCTS,
    "lead_time_check": LEAD_TIME_CHECK,
    "outlier_effect": OUTLIER_EFFECT,
    "issued_together": ISSUED_TOGETHER,
    "duplicate_products": DUPLICATE_PRODUCTS,
    "revenue_change": REVENUE_CHANGE,
}
