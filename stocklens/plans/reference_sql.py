"""Reference SQL for the batch reports, written for DuckDB over the raw ERP tables.

Each constant states what one report returns, independently of the Spark code: the
requisition fan-out is a literal many-to-many join here, quantiles and deviations
are the database's own, and dates are parsed with ``strptime``. The test suite runs
each statement on the same Parquet files and compares the rows with the Spark job.
Reports that take a reporting date use the latest month with demand, as the jobs do.
"""

# Stock movements, repeated once per attended requisition line of the same document.
_MOVEMENTS = """
movements AS (
    SELECT l.code, p.description, h.moved_at,
           CAST(trunc(l.quantity) AS BIGINT) AS quantity, g.group_name,
           CAST(trunc(p.min_stock) AS BIGINT) AS min_stock, CAST(p.lead_time AS BIGINT) AS lead_time
    FROM issue_lines l
    JOIN issue_headers h ON h.issue_id = l.issue_id
    LEFT JOIN (
        SELECT rl.requisition_id FROM requisition_lines rl
        JOIN requisitions r ON r.requisition_id = rl.requisition_id
        WHERE rl.status = 2
    ) rq ON rq.requisition_id = l.issue_id
    JOIN products p ON p.code = l.code
    JOIN product_groups g ON g.group_id = p.group_id
    WHERE h.moved_at >= TIMESTAMP '2023-01-01 00:00:00'
      AND p.status = 0 AND p.group_id NOT IN (5000, 3068)
)"""

_MOVEMENTS_NO_FAN_OUT = """
movements AS (
    SELECT l.code, p.description, h.moved_at,
           CAST(trunc(l.quantity) AS BIGINT) AS quantity, g.group_name,
           CAST(trunc(p.min_stock) AS BIGINT) AS min_stock, CAST(p.lead_time AS BIGINT) AS lead_time
    FROM issue_lines l
    JOIN issue_headers h ON h.issue_id = l.issue_id
    JOIN products p ON p.code = l.code
    JOIN product_groups g ON g.group_id = p.group_id
    WHERE h.moved_at >= TIMESTAMP '2023-01-01 00:00:00'
      AND p.status = 0 AND p.group_id NOT IN (5000, 3068)
)"""

_MONTHLY = """
monthly AS (
    SELECT code, CAST(date_trunc('month', moved_at) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS quantity
    FROM movements WHERE quantity IS NOT NULL GROUP BY 1, 2
)"""


def _stats(source: str, prefix: str) -> str:
    return f"""
{prefix}_stats AS (
    SELECT code,
           CAST(sum(quantity) AS BIGINT) AS {prefix}_sum,
           CAST(min(quantity) AS BIGINT) AS {prefix}_min,
           CAST(max(quantity) AS BIGINT) AS {prefix}_max,
           CAST(avg(quantity) AS DOUBLE) AS {prefix}_mean,
           stddev_samp(quantity) AS {prefix}_stddev,
           CAST(quantile_cont(quantity, 0.5) AS DOUBLE) AS {prefix}_median,
           CAST(count(quantity) AS BIGINT) AS {prefix}_count,
           CAST(quantile_cont(quantity, 0.25) AS DOUBLE) AS {prefix}_q1,
           CAST(quantile_cont(quantity, 0.75) AS DOUBLE) AS {prefix}_q3
    FROM {source} WHERE quantity IS NOT NULL GROUP BY code
)"""


def _staged(prefix: str) -> str:
    return f"""
staged_{prefix} AS (
    SELECT code, {prefix}_sum, {prefix}_max, {prefix}_min,
           CAST(round({prefix}_mean, 10) AS DECIMAL(28,10)) AS {prefix}_mean,
           CAST(round({prefix}_stddev, 4) AS DECIMAL(23,4)) AS {prefix}_stddev,
           CAST(round({prefix}_median, 2) AS DECIMAL(21,2)) AS {prefix}_median,
           {prefix}_count,
           CAST(round({prefix}_q1, 10) AS DECIMAL(28,10)) AS {prefix}_q1,
           CAST(round({prefix}_q3, 10) AS DECIMAL(28,10)) AS {prefix}_q3
    FROM {prefix}_stats
)"""


_DIMENSION = """
dimension AS (
    SELECT code, min(description) AS description, min_stock,
           CASE WHEN lead_time = 0 THEN 1 ELSE lead_time END AS lead_time, group_name,
           lead_time AS stored_lead_time
    FROM movements GROUP BY code, group_name, min_stock, lead_time
)"""

_AVERAGES = """
averages AS (
    SELECT code, month, quantity,
           avg(quantity) OVER (PARTITION BY code ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3,
           avg(quantity) OVER (PARTITION BY code ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma6,
           avg(quantity) OVER (PARTITION BY code ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS expanding_mean,
           CAST(sum(quantity) OVER (PARTITION BY code ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
    FROM monthly
)"""


def _policy(status_days: int) -> str:
    # Half away from zero of sum / count with integer arithmetic, then the whole level.
    return f"""
moments AS (
    SELECT code,
           CASE WHEN sum(quantity) >= 0
                THEN (2 * sum(quantity) + count(*)) // (2 * count(*))
                ELSE -((-2 * sum(quantity) + count(*)) // (2 * count(*))) END AS mean_whole,
           CAST(round(stddev_samp(quantity), 4) AS DECIMAL(23,4)) AS s4
    FROM monthly GROUP BY code
),
policy AS (
    SELECT a.code, a.month, d.description, d.group_name, d.min_stock, d.lead_time,
           CAST(round((CAST(m.mean_whole AS BIGINT) // 22) * d.lead_time + m.s4) AS BIGINT) AS reorder_point,
           CAST(m.mean_whole AS BIGINT) AS monthly_mean,
           CAST(round_even(a.ma3, 0) AS BIGINT) AS ma3,
           CAST(round_even(a.ma6, 0) AS BIGINT) AS ma6,
           m.s4 AS monthly_stddev,
           CASE WHEN (CAST(m.mean_whole AS BIGINT) // {status_days}) * d.lead_time + m.s4 > d.min_stock
                THEN 'estoque minimo abaixo do recomendado'
                ELSE 'estoque minimo acima do recomendado' END AS stock_status
    FROM averages a JOIN moments m USING (code) JOIN dimension d USING (code)
),
as_of AS (SELECT max(month) AS this_month FROM monthly)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_STOCK = (_MOVEMENTS, _MONTHLY, _DIMENSION, _AVERAGES)
_POLICY_COLUMNS = "code, description, group_name, min_stock, lead_time, reorder_point, monthly_mean, ma3, ma6"

EXTRACT_MOVEMENTS = _with(_MOVEMENTS) + "SELECT * FROM movements"

EXTRACT_MOVEMENTS_NO_FAN_OUT = _with(_MOVEMENTS_NO_FAN_OUT) + "SELECT * FROM movements"

STAGED_MOVEMENTS = _with(_MOVEMENTS) + """
SELECT code, description, CAST(moved_at AS DATE) AS moved_at, CAST(quantity AS DOUBLE) AS quantity,
       group_name, CAST(min_stock AS INTEGER) AS min_stock, lead_time
FROM movements"""

PRODUCT_DIMENSION = _with(_MOVEMENTS, _DIMENSION) + """
SELECT code, description, min_stock, lead_time, group_name FROM dimension ORDER BY code"""

EXTRACT_LINE_STATS = _with(_MOVEMENTS, _stats("movements", "line")) + """
SELECT code, line_sum, line_min, line_max, line_mean, line_stddev, line_median, line_count, line_q1, line_q3
FROM line_stats"""

EXTRACT_MONTHLY_STATS = _with(_MOVEMENTS, _MONTHLY, _stats("monthly", "monthly")) + """
SELECT code, monthly_sum, monthly_min, monthly_max, monthly_mean, monthly_stddev, monthly_median,
       monthly_count, monthly_q1, monthly_q3
FROM monthly_stats"""

STAGED_LINE_STATS = _with(_MOVEMENTS, _stats("movements", "line"), _staged("line")) + "SELECT * FROM staged_line"

STAGED_MONTHLY_STATS = (
    _with(_MOVEMENTS, _MONTHLY, _stats("monthly", "monthly"), _staged("monthly")) + "SELECT * FROM staged_monthly"
)

COMBINED_STATS = _with(
    _MOVEMENTS, _MONTHLY, _stats("movements", "line"), _staged("line"), _stats("monthly", "monthly"), _staged("monthly")
) + "SELECT * FROM staged_line JOIN staged_monthly USING (code)"

MONTHLY_DEMAND = _with(_MOVEMENTS, _MONTHLY) + "SELECT * FROM monthly"

DEMAND_MOVING_AVERAGES = _with(_MOVEMENTS, _MONTHLY, _AVERAGES) + "SELECT * FROM averages"

LATEST_ACTIVE_MONTH = _with(_MOVEMENTS, _MONTHLY) + """
SELECT code, month, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY month DESC) AS rn FROM monthly
) WHERE rn = 1"""

_PROFILE = """
profile AS (
    SELECT a.code, a.month AS month_start, d.stored_lead_time,
           avg(a.quantity) OVER (PARTITION BY a.code) AS mean_all,
           a.ma3, a.ma6,
           max(a.month) OVER (PARTITION BY a.code) AS latest
    FROM averages a JOIN dimension d USING (code)
),
profile_final AS (
    SELECT p.code, CAST(year(p.month_start) AS INTEGER) AS year, CAST(month(p.month_start) AS INTEGER) AS month,
           CAST(round_even(p.mean_all / 22 * p.stored_lead_time + CAST(CAST(round(s.monthly_stddev, 4) AS DECIMAL(23,4)) AS DOUBLE), 0) AS BIGINT) AS reorder_point,
           CAST(round_even(p.mean_all, 0) AS BIGINT) AS monthly_mean,
           CAST(round_even(p.ma3, 0) AS BIGINT) AS ma3,
           CAST(round_even(p.ma6, 0) AS BIGINT) AS ma6,
           CAST(round(CAST(round(s.monthly_stddev, 4) AS DECIMAL(23,4))) AS BIGINT) AS monthly_stddev,
           CAST(round(CAST(round(s.monthly_median, 2) AS DECIMAL(21,2))) AS BIGINT) AS monthly_median,
           CAST(round(s.monthly_q1, 10) AS DECIMAL(28,10)) AS monthly_q1,
           CAST(round(s.monthly_q3, 10) AS DECIMAL(28,10)) AS monthly_q3
    FROM profile p JOIN monthly_stats s USING (code)
    WHERE p.month_start = p.latest
)"""

DEMAND_PROFILE = _with(*_STOCK, _stats("monthly", "monthly"), _PROFILE) + "SELECT * FROM profile_final"

STOCK_POLICY = _with(*_STOCK, _policy(22)) + f"""
SELECT {_POLICY_COLUMNS}, stock_status FROM policy
WHERE month = (SELECT this_month FROM as_of)
ORDER BY description NULLS LAST, code"""

STOCK_POLICY_30_DAY = _with(*_STOCK, _policy(30)) + f"""
SELECT {_POLICY_COLUMNS}, stock_status FROM policy
WHERE month = (SELECT this_month FROM as_of)
ORDER BY group_name NULLS LAST, monthly_mean DESC NULLS LAST, code"""

# Previous month within the same year: nothing when the reporting date is in January.
_PREVIOUS_SAME_YEAR = """
month = (SELECT this_month - INTERVAL 1 MONTH FROM as_of) AND (SELECT month(this_month) FROM as_of) > 1"""


def _group_report(group: str) -> str:
    return _with(*_STOCK, _policy(22)) + f"""
SELECT {_POLICY_COLUMNS}, monthly_stddev, stock_status FROM policy
WHERE {_PREVIOUS_SAME_YEAR} AND group_name = '{group}'
ORDER BY description NULLS LAST, code"""


STOCK_POLICY_MOULDED = _group_report("INJETADO")
STOCK_POLICY_PREPARATION = _group_report("ALMOXARIFADO ELABORACAO")
STOCK_POLICY_SUSEPE = _group_report("SUSEPE")
STOCK_POLICY_PACKAGING = _group_report("EMBALAGEM")
STOCK_POLICY_PAINTING = _group_report("PINTURA")

STOCK_POLICY_OTHER = _with(*_STOCK, _policy(22)) + f"""
SELECT {_POLICY_COLUMNS}, stock_status FROM policy
WHERE {_PREVIOUS_SAME_YEAR}
  AND (group_name IS NULL OR group_name NOT IN ('INJETADO', 'ALMOXARIFADO ELABORACAO', 'SUSEPE', 'EMBALAGEM'))
ORDER BY group_name NULLS LAST, description NULLS LAST, code"""

STOCK_POLICY_PREVIOUS_MONTH = _with(*_STOCK, _policy(22)) + f"""
SELECT {_POLICY_COLUMNS}, monthly_stddev, stock_status FROM policy
WHERE month = (SELECT this_month - INTERVAL 1 MONTH FROM as_of)
ORDER BY group_name NULLS LAST, description NULLS LAST, code"""

STOCK_REPORT = _with(*_STOCK, _policy(22)) + f"""
SELECT code, description, min_stock, lead_time, reorder_point, monthly_mean, ma3, ma6, stock_status FROM policy
WHERE {_PREVIOUS_SAME_YEAR} AND group_name = 'INJETADO'
ORDER BY description NULLS LAST, code"""

STOCK_REPORT_OTHER = _with(*_STOCK, _policy(22)) + f"""
SELECT {_POLICY_COLUMNS}, stock_status FROM policy
WHERE {_PREVIOUS_SAME_YEAR}
  AND (group_name IS NULL OR group_name NOT IN ('INJETADO', 'ALMOXARIFADO ELABORACAO', 'SUSEPE', 'EMBALAGEM'))
ORDER BY group_name NULLS LAST, description NULLS LAST, code"""

MONTHLY_POLICY_HISTORY = _with(*_STOCK, _policy(22)) + """
SELECT code, month, description, group_name, min_stock, lead_time, reorder_point, monthly_mean, ma3, ma6, stock_status
FROM policy"""

REORDER_POINTS_COMPARE = _with(*_STOCK, _stats("monthly", "monthly"), _PROFILE, _policy(22)) + """
SELECT f.code, d.stored_lead_time AS lead_time,
       CAST(round((CAST(m.mean_whole AS BIGINT) // 22) * d.lead_time + m.s4) AS BIGINT) AS whole,
       f.reorder_point AS fractional,
       CASE WHEN f.reorder_point IS NULL OR round((CAST(m.mean_whole AS BIGINT) // 22) * d.lead_time + m.s4) IS NULL THEN NULL
            ELSE CAST(round((CAST(m.mean_whole AS BIGINT) // 22) * d.lead_time + m.s4) AS BIGINT) <> f.reorder_point END AS differs
FROM profile_final f JOIN moments m USING (code) JOIN dimension d USING (code)"""

GROUP_FREQUENCY = _with(_MOVEMENTS) + """
, counts AS (SELECT group_name, count(*) AS line_count FROM movements GROUP BY group_name),
framed AS (
    SELECT group_name, line_count, sum(line_count) OVER () AS total,
           sum(line_count) OVER (ORDER BY line_count DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM counts
)
SELECT group_name, CAST(line_count AS BIGINT) AS line_count, CAST(total AS BIGINT) AS total,
       CAST((200 * line_count + total) // (2 * total) AS DECIMAL(7,0)) * 0.01 AS share,
       CAST((200 * cum + total) // (2 * total) AS DECIMAL(7,0)) * 0.01 AS cumulative_share
FROM framed"""

_PRODUCT_FREQUENCY = """
items AS (SELECT group_name, code, count(*) AS item_count FROM movements GROUP BY group_name, code),
groups AS (SELECT group_name, count(*) AS group_count FROM movements GROUP BY group_name),
descriptions AS (SELECT code, min(description) AS description FROM movements GROUP BY code),
frequency AS (
    SELECT i.group_name, i.code, d.description, CAST(g.group_count AS BIGINT) AS group_count,
           CAST(i.item_count AS BIGINT) AS item_count,
           CAST(CAST((2000000 * i.item_count + g.group_count) // (2 * g.group_count) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(10,6)) AS share
    FROM items i JOIN groups g ON g.group_name IS NOT DISTINCT FROM i.group_name
    LEFT JOIN descriptions d USING (code)
)"""

PRODUCT_FREQUENCY = _with(_MOVEMENTS, _PRODUCT_FREQUENCY) + """
SELECT * FROM frequency ORDER BY group_count DESC, item_count DESC, group_name NULLS LAST, code"""

PRODUCT_STATISTICS = _with(
    _MOVEMENTS, _MONTHLY, _DIMENSION, _stats("movements", "line"), _staged("line"),
    _stats("monthly", "monthly"), _staged("monthly"), _PRODUCT_FREQUENCY,
) + """
SELECT d.code, d.description, d.group_name,
       l.line_sum, l.line_max, l.line_min, l.line_mean, l.line_stddev, l.line_median, l.line_count, l.line_q1, l.line_q3,
       m.monthly_max, m.monthly_min, m.monthly_mean, m.monthly_stddev, m.monthly_median, m.monthly_count,
       m.monthly_q1, m.monthly_q3, f.group_count, f.item_count, f.share
FROM dimension d JOIN staged_line l USING (code) JOIN staged_monthly m USING (code) JOIN frequency f USING (code)
ORDER BY f.group_count DESC, f.share DESC, d.code"""

DEMAND_INFLATION_BY_PRODUCT = (
    "WITH" + _MOVEMENTS_NO_FAN_OUT.replace("movements AS", "base AS", 1) + "," + _MOVEMENTS + """
, b AS (SELECT code, count(*) AS base_rows, sum(quantity) AS base_quantity FROM base GROUP BY code),
f AS (SELECT code, count(*) AS rows, sum(quantity) AS quantity FROM movements GROUP BY code)
SELECT code, CAST(base_rows AS BIGINT) AS base_rows, CAST(rows AS BIGINT) AS rows,
       CAST(base_quantity AS BIGINT) AS base_quantity, CAST(quantity AS BIGINT) AS quantity,
       CAST(rows AS DOUBLE) / base_rows AS inflation
FROM b JOIN f USING (code)"""
)

LATE_POSTINGS = _with(_MOVEMENTS.replace("h.moved_at,", "h.moved_at, h.posted_at,", 1)) + """
, marked AS (
    SELECT CAST(date_trunc('month', moved_at) AS DATE) AS month, quantity,
           posted_at >= date_trunc('month', moved_at) + INTERVAL 1 MONTH AS late,
           date_diff('day', CAST(moved_at AS DATE), CAST(posted_at AS DATE)) AS delay
    FROM movements
)
SELECT month, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(quantity) FILTER (WHERE late) AS BIGINT) AS late_quantity,
       CAST(max(delay) FILTER (WHERE late) AS INTEGER) AS max_delay_days
FROM marked GROUP BY month ORDER BY month"""

MOVEMENT_NULL_REPORT = _with(_MOVEMENTS) + """
SELECT 'code' AS column_name, CAST(count(*) FILTER (WHERE code IS NULL) AS BIGINT) AS null_count FROM movements
UNION ALL SELECT 'description', CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) FROM movements
UNION ALL SELECT 'moved_at', CAST(count(*) FILTER (WHERE moved_at IS NULL) AS BIGINT) FROM movements
UNION ALL SELECT 'quantity', CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) FROM movements"""

CATALOG_KEY_CHECK = """
SELECT 'products' AS table_name, code AS key, CAST(count(*) AS BIGINT) AS occurrences
FROM products WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'product_groups', CAST(group_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM product_groups WHERE group_id IS NOT NULL GROUP BY group_id HAVING count(*) > 1"""

# Open purchase lines: exact status, planning state 0 or 2, a header present.
_PURCHASES = r"""
purchases AS (
    SELECT l.order_id, l.code, l.description, l.unit,
           CAST(CASE WHEN l.unit = 'CT' THEN l.balance * 100 ELSE l.balance END AS DOUBLE) AS balance,
           CAST(l.price AS DOUBLE) AS price,
           CAST(l.balance * l.price AS DOUBLE) AS line_value,
           CASE WHEN regexp_full_match(trim(l.due_date), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
                THEN try_strptime(trim(l.due_date), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
           END AS due_date,
           s.supplier_name, s.supplier_id, l.due_date AS due_text
    FROM purchase_lines l
    JOIN purchase_headers h ON h.order_id = l.order_id
    LEFT JOIN suppliers s ON s.supplier_id = h.supplier_id
    WHERE l.status = 'Pendente' AND l.mrp_status IN (0, 2)
),
staged_purchases AS (
    SELECT order_id, code, description, unit, CAST(round_even(balance, 0) AS BIGINT) AS balance, price,
           CAST(round(CAST(line_value AS DECIMAL(38,12)), 2) AS DECIMAL(21,2)) AS line_value,
           CAST(due_date AS DATE) AS due_date, supplier_name, supplier_id
    FROM purchases
)"""

EXTRACT_PURCHASES = _with(_PURCHASES) + """
SELECT order_id, code, description, unit, balance, price, line_value, due_date, supplier_name, supplier_id
FROM purchases"""

STAGED_PURCHASES = _with(_PURCHASES) + "SELECT * FROM staged_purchases"

UNPARSEABLE_DUE_DATES = _with(_PURCHASES) + """
SELECT order_id, code, due_text FROM purchases WHERE due_text IS NOT NULL AND due_date IS NULL"""

PURCHASE_SCHEDULE = _with(_PURCHASES) + """
SELECT due_date, supplier_name, order_id, code, description, balance AS quantity, line_value
FROM staged_purchases
ORDER BY supplier_name NULLS LAST, due_date NULLS LAST, order_id NULLS LAST, code NULLS LAST,
         quantity NULLS LAST, line_value NULLS LAST"""

_REVIEW = """
review AS (
    SELECT p.due_date, p.supplier_name, p.order_id, p.code, p.description, p.balance AS quantity, p.line_value,
           COALESCE(f.reorder_point, 0) AS reorder_point,
           CASE WHEN f.reorder_point IS NOT NULL AND p.balance > 1.2 * f.reorder_point
                THEN 'VERIFICAR ORDEM DE COMPRA' ELSE 'OK' END AS order_check,
           p.supplier_id
    FROM staged_purchases p LEFT JOIN profile_final f ON f.code = p.code
)"""

PURCHASE_REVIEW = _with(*_STOCK, _stats("monthly", "monthly"), _PROFILE, _PURCHASES, _REVIEW) + """
SELECT * EXCLUDE (supplier_id) FROM review
ORDER BY supplier_name NULLS LAST, due_date NULLS LAST, code NULLS LAST, order_id NULLS LAST,
         quantity NULLS LAST, line_value NULLS LAST"""

PURCHASE_REPORT = _with(*_STOCK, _stats("monthly", "monthly"), _PROFILE, _PURCHASES, _REVIEW) + """
SELECT due_date, order_id, code, description, order_check, quantity, reorder_point FROM review"""

REVIEW_BY_SUPPLIER = _with(*_STOCK, _stats("monthly", "monthly"), _PROFILE, _PURCHASES, _REVIEW) + """
SELECT supplier_id, supplier_name, CAST(count(*) AS BIGINT) AS open_lines,
       CAST(count(*) FILTER (WHERE order_check = 'VERIFICAR ORDEM DE COMPRA') AS BIGINT) AS review_lines,
       CAST(sum(line_value) AS DECIMAL(38,2)) AS open_value,
       CAST(COALESCE(sum(line_value) FILTER (WHERE order_check = 'VERIFICAR ORDEM DE COMPRA'), 0) AS DECIMAL(38,2)) AS review_value
FROM review GROUP BY supplier_id, supplier_name
ORDER BY review_value DESC, supplier_name NULLS LAST, supplier_id NULLS LAST"""

STOCK_STATUS_BY_GROUP = _with(*_STOCK, _policy(22)) + """
SELECT group_name, CAST(count(*) AS BIGINT) AS products,
       CAST(count(*) FILTER (WHERE stock_status = 'estoque minimo abaixo do recomendado') AS BIGINT) AS minimum_too_low
FROM policy WHERE month = (SELECT this_month FROM as_of)
GROUP BY group_name ORDER BY minimum_too_low DESC, group_name NULLS LAST"""

_SALES_LINES = """
sales_lines AS (
    SELECT l.invoice_id, i.issued_at, l.code, l.quantity, l.price, l.discount_pct,
           p.description, p.product_ref, p.group_id, b.brand_name
    FROM invoice_lines l
    JOIN invoices i ON i.invoice_id = l.invoice_id
    JOIN products p ON p.code = l.code
    JOIN brands b ON b.brand_id = p.brand_id
)"""

_INVOICE_TOTALS = """
invoice_totals AS (
    SELECT issued_at, invoice_id, code, discount_pct,
           CAST(sum(quantity) AS DECIMAL(28,4)) AS quantity,
           CAST(sum(quantity * price) AS DECIMAL(38,8)) AS gross,
           product_ref, group_id, brand_name,
           CAST(month(issued_at) AS INTEGER) AS month, CAST(year(issued_at) AS INTEGER) AS year
    FROM sales_lines WHERE issued_at >= TIMESTAMP '2024-01-01 00:00:00'
    GROUP BY issued_at, invoice_id, code, discount_pct, product_ref, group_id, brand_name
)"""

SALES_LINES = _with(_SALES_LINES) + "SELECT * FROM sales_lines"

INVOICE_TOTALS = _with(_SALES_LINES, _INVOICE_TOTALS) + "SELECT * FROM invoice_totals"

MONTHLY_NET_SALES = _with(_SALES_LINES, _INVOICE_TOTALS) + """
SELECT brand_name, month, code, product_ref, CAST(sum(quantity) AS DECIMAL(38,4)) AS quantity,
       CAST(round(sum(gross) - sum(gross * discount_pct / 100), 2) AS DECIMAL(38,2)) AS net_revenue
FROM invoice_totals
WHERE issued_at <= TIMESTAMP '2024-12-31 00:00:00' AND brand_name = 'INFINITY' AND group_id = 5009
GROUP BY brand_name, month, code, product_ref
ORDER BY product_ref NULLS LAST, code DESC NULLS LAST, month NULLS LAST"""

_VARIABILITY = """
months AS (
    SELECT code, product_ref, month(issued_at) AS month, CAST(trunc(sum(quantity)) AS BIGINT) AS quantity
    FROM sales_lines
    WHERE issued_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
      AND brand_name = 'INFINITY' AND group_id = 5009 AND quantity IS NOT NULL
    GROUP BY code, product_ref, month(issued_at)
),
variability AS (
    SELECT code, product_ref, min(quantity) AS qty_min, max(quantity) AS qty_max, CAST(sum(quantity) AS BIGINT) AS qty_sum,
               CAST(sum(quantity) AS DOUBLE) / count(*) AS qty_mean,
           var_samp(quantity) AS qty_variance, stddev_samp(quantity) AS qty_stddev,
           max(quantity) - min(quantity) AS qty_range
    FROM months GROUP BY code, product_ref
)"""

SALES_VARIABILITY = _with(_SALES_LINES, _VARIABILITY) + "SELECT * FROM variability"

# The text shows the double nearest to the exact variance, so it is formed from integer
# sums with a single division. DuckDB prints doubles in their shortest round-trip form,
# positionally below 1e16.
_VARIABILITY_EXACT = _VARIABILITY.replace(
    "var_samp(quantity) AS qty_variance, stddev_samp(quantity) AS qty_stddev",
    "CASE WHEN count(*) > 1 THEN CAST(count(*) * sum(CAST(quantity AS HUGEINT) * quantity) - sum(quantity) * sum(quantity) AS DOUBLE)"
    " / CAST(count(*) * (count(*) - 1) AS DOUBLE) END AS qty_variance,"
    " sqrt(CASE WHEN count(*) > 1 THEN CAST(count(*) * sum(CAST(quantity AS HUGEINT) * quantity) - sum(quantity) * sum(quantity) AS DOUBLE)"
    " / CAST(count(*) * (count(*) - 1) AS DOUBLE) END) AS qty_stddev",
)

SALES_REPORT_EXPORT = _with(_SALES_LINES, _VARIABILITY_EXACT) + """
SELECT code, COALESCE(product_ref, '') AS product_ref,
       CAST(qty_min AS VARCHAR) AS qty_min, CAST(qty_max AS VARCHAR) AS qty_max, CAST(qty_sum AS VARCHAR) AS qty_sum,
       COALESCE(replace(CAST(qty_mean AS VARCHAR), '.', ','), 'nan') AS qty_mean,
       COALESCE(replace(CAST(qty_variance AS VARCHAR), '.', ','), 'nan') AS qty_variance,
       COALESCE(replace(CAST(qty_stddev AS VARCHAR), '.', ','), 'nan') AS qty_stddev,
       CAST(qty_range AS VARCHAR) AS qty_range
FROM variability ORDER BY variability.product_ref NULLS LAST, code DESC"""

SALES_VARIABILITY_ALL_SCOPES = _with(_SALES_LINES) + """
, months AS (
    SELECT code, brand_name, group_id, product_ref, CAST(year(issued_at) AS INTEGER) AS year, month(issued_at) AS month,
           CAST(trunc(sum(quantity)) AS BIGINT) AS quantity
    FROM sales_lines WHERE issued_at IS NOT NULL AND quantity IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT year, code, brand_name, group_id, product_ref, min(quantity) AS qty_min, max(quantity) AS qty_max,
       CAST(sum(quantity) AS BIGINT) AS qty_sum, avg(quantity) AS qty_mean, var_samp(quantity) AS qty_variance,
       stddev_samp(quantity) AS qty_stddev, max(quantity) - min(quantity) AS qty_range
FROM months GROUP BY year, code, brand_name, group_id, product_ref"""

REFERENCE_SQL = {
    "extract_movements": EXTRACT_MOVEMENTS,
    "extract_movements_no_fan_out": EXTRACT_MOVEMENTS_NO_FAN_OUT,
    "staged_movements": STAGED_MOVEMENTS,
    "product_dimension": PRODUCT_DIMENSION,
    "extract_line_stats": EXTRACT_LINE_STATS,
    "extract_monthly_stats": EXTRACT_MONTHLY_STATS,
    "staged_line_stats": STAGED_LINE_STATS,
    "staged_monthly_stats": STAGED_MONTHLY_STATS,
    "combined_stats": COMBINED_STATS,
    "monthly_demand": MONTHLY_DEMAND,
    "demand_moving_averages": DEMAND_MOVING_AVERAGES,
    "latest_active_month": LATEST_ACTIVE_MONTH,
    "demand_profile": DEMAND_PROFILE,
    "stock_policy": STOCK_POLICY,
    "stock_policy_30_day": STOCK_POLICY_30_DAY,
    "stock_policy_moulded": STOCK_POLICY_MOULDED,
    "stock_policy_preparation": STOCK_POLICY_PREPARATION,
    "stock_policy_susepe": STOCK_POLICY_SUSEPE,
    "stock_policy_packaging": STOCK_POLICY_PACKAGING,
    "stock_policy_painting": STOCK_POLICY_PAINTING,
    "stock_policy_other": STOCK_POLICY_OTHER,
    "stock_policy_previous_month": STOCK_POLICY_PREVIOUS_MONTH,
    "stock_report": STOCK_REPORT,
    "stock_report_other": STOCK_REPORT_OTHER,
    "monthly_policy_history": MONTHLY_POLICY_HISTORY,
    "reorder_points_compare": REORDER_POINTS_COMPARE,
    "group_frequency": GROUP_FREQUENCY,
    "product_frequency": PRODUCT_FREQUENCY,
    "product_statistics": PRODUCT_STATISTICS,
    "demand_inflation_by_product": DEMAND_INFLATION_BY_PRODUCT,
    "movement_null_report": MOVEMENT_NULL_REPORT,
    "late_postings": LATE_POSTINGS,
    "catalog_key_check": CATALOG_KEY_CHECK,
    "extract_purchases": EXTRACT_PURCHASES,
    "staged_purchases": STAGED_PURCHASES,
    "unparseable_due_dates": UNPARSEABLE_DUE_DATES,
    "purchase_schedule": PURCHASE_SCHEDULE,
    "purchase_review": PURCHASE_REVIEW,
    "purchase_report": PURCHASE_REPORT,
    "review_by_supplier": REVIEW_BY_SUPPLIER,
    "stock_status_by_group": STOCK_STATUS_BY_GROUP,
    "sales_lines": SALES_LINES,
    "invoice_totals": INVOICE_TOTALS,
    "monthly_net_sales": MONTHLY_NET_SALES,
    "sales_variability": SALES_VARIABILITY,
    "sales_report_export": SALES_REPORT_EXPORT,
    "sales_variability_all_scopes": SALES_VARIABILITY_ALL_SCOPES,
}
