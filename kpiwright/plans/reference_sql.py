"""Reference SQL for the reports, written independently of the Spark code.

Each constant is a complete query over the raw feeds registered as views
under their own names (customer_feed, product_feed, order_feed,
order_line_feed, spend_feed, events). They restate the load rules row by row
(window functions and NOT IN / NOT EXISTS), unlike the Spark operators,
which aggregate verdicts per delivery; the tests run both and compare. The
dialect is DuckDB's.
"""


def _rounded_cents_ratio(total: str, count: str) -> str:
    """total / count rounded to cents, halves away from zero, in integer arithmetic."""
    cents = f"CAST({total} * 100 AS HUGEINT)"
    return (
        f"CAST(CASE WHEN {cents} >= 0 THEN (2 * {cents} + {count}) // (2 * {count}) "
        f"ELSE -((2 * -{cents} + {count}) // (2 * {count})) END AS DECIMAL(38,0)) / 100"
    )


# Facts as the sequential, all-or-nothing load leaves them.
CURRENT_FACTS_CTE = """
order_bad AS (
    SELECT DISTINCT batch_id FROM order_feed
    WHERE customer_id IS NULL OR order_ts IS NULL OR gross IS NULL OR discount IS NULL
       OR gross < 0 OR discount < 0
       OR customer_id NOT IN (SELECT customer_id FROM customer_feed)
    UNION
    SELECT batch_id FROM order_feed GROUP BY batch_id, order_id HAVING count(*) > 1
),
order_ok AS (SELECT * FROM order_feed WHERE batch_id NOT IN (SELECT batch_id FROM order_bad)),
cur_orders AS (
    SELECT order_id, customer_id, order_ts, gross, discount, CAST(gross - discount AS DECIMAL(12,2)) AS net
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC) AS rn FROM order_ok)
    WHERE rn = 1
),
order_first AS (SELECT order_id, min(batch_id) AS first_batch FROM order_ok GROUP BY order_id),
line_bad AS (
    SELECT DISTINCT batch_id FROM order_line_feed l
    WHERE product_id IS NULL OR price IS NULL OR qty <= 0 OR price < 0
       OR NOT EXISTS (SELECT 1 FROM order_first f WHERE f.order_id = l.order_id AND f.first_batch <= l.batch_id)
    UNION
    SELECT batch_id FROM order_line_feed GROUP BY batch_id, order_id, product_id HAVING count(*) > 1
),
line_ok AS (SELECT * FROM order_line_feed WHERE batch_id NOT IN (SELECT batch_id FROM line_bad)),
cur_lines AS (
    SELECT order_id, product_id, qty, price, CAST(qty * price AS DECIMAL(12,2)) AS line_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY batch_id DESC) AS rn
          FROM line_ok)
    WHERE rn = 1
),
spend_bad AS (
    SELECT DISTINCT batch_id FROM spend_feed
    WHERE spend IS NULL OR spend < 0 OR day < DATE '2020-01-01' OR day > DATE '2030-12-31'
    UNION
    SELECT batch_id FROM spend_feed GROUP BY batch_id, day, channel_name HAVING count(*) > 1
),
spend_ok AS (SELECT * FROM spend_feed WHERE batch_id NOT IN (SELECT batch_id FROM spend_bad)),
cur_spend AS (
    SELECT day, channel_name, spend
    FROM (SELECT *, row_number() OVER (PARTITION BY day, channel_name ORDER BY batch_id DESC) AS rn
          FROM spend_ok)
    WHERE rn = 1
),
dim_customer AS (
    SELECT customer_id, sha256(email) AS email_hash, country, CAST(signup_ts AS DATE) AS signup_date
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
          FROM customer_feed)
    WHERE rn = 1
),
dim_channel AS (
    SELECT CAST(row_number() OVER (ORDER BY channel_name) AS BIGINT) AS channel_id, channel_name
    FROM (SELECT DISTINCT channel_name FROM spend_feed WHERE channel_name IS NOT NULL)
),
firsts AS (
    SELECT customer_id, min(CAST(order_ts AS DATE)) AS first_day FROM cur_orders GROUP BY customer_id
),
kpi AS (
    SELECT CAST(order_ts AS DATE) AS day, count(*) AS orders, count(DISTINCT customer_id) AS customers,
           CAST(sum(net) AS DECIMAL(22,2)) AS revenue, CAST(sum(gross) AS DECIMAL(22,2)) AS gross,
           CAST(sum(discount) AS DECIMAL(22,2)) AS discounts, CAST(sum(net) AS DOUBLE) / count(*) AS aov
    FROM cur_orders GROUP BY 1
),
day_spend AS (SELECT day, CAST(sum(spend) AS DECIMAL(22,2)) AS spend FROM cur_spend GROUP BY day),
cac_new AS (
    SELECT s.day, s.spend, coalesce(n.n, 0) AS new_customers,
           CASE WHEN coalesce(n.n, 0) = 0 THEN NULL ELSE CAST(s.spend AS DOUBLE) / n.n END AS cac
    FROM day_spend s LEFT JOIN (SELECT first_day AS day, count(*) AS n FROM firsts GROUP BY 1) n USING (day)
),
summary AS (
    SELECT k.*, CAST(coalesce(s.spend, 0) AS DECIMAL(22,2)) AS spend,
           CAST(coalesce(s.spend, 0) AS DOUBLE) / k.customers AS cac
    FROM kpi k LEFT JOIN day_spend s USING (day)
),
activity AS (
    SELECT o.customer_id, CAST(date_trunc('month', o.order_ts) AS DATE) AS activity_month, o.net,
           CAST(date_trunc('month', f.first_day) AS DATE) AS cohort_month
    FROM cur_orders o JOIN firsts f USING (customer_id)
),
activity_offset AS (
    SELECT *, CAST((year(activity_month) - year(cohort_month)) * 12
                   + month(activity_month) - month(cohort_month) AS INTEGER) AS m_offset
    FROM activity
),
cohort_totals AS (
    SELECT cohort_month, CAST(sum(net) AS DECIMAL(22,2)) AS total_revenue,
           count(DISTINCT customer_id) AS total_customers
    FROM activity_offset GROUP BY cohort_month
),
cohort_ltv AS (
    SELECT cohort_month, total_revenue, total_customers,
           {avg_ltv} AS avg_ltv
    FROM cohort_totals
),
retention AS (
    SELECT cohort_month, m_offset, count(DISTINCT customer_id) AS active_customers
    FROM activity_offset GROUP BY 1, 2
),
retention_wrapped AS (
    SELECT cohort_month, CAST(m_offset % 12 AS INTEGER) AS m_offset, count(DISTINCT customer_id) AS active_customers
    FROM activity_offset GROUP BY 1, 2
),
dated_lines AS (
    SELECT l.*, o.order_ts FROM cur_lines l JOIN cur_orders o USING (order_id)
),
product_monthly AS (
    SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, product_id,
           count(DISTINCT order_id) AS orders, CAST(sum(qty) AS BIGINT) AS units,
           CAST(sum(qty * price) AS DECIMAL(22,2)) AS line_revenue
    FROM dated_lines GROUP BY 1, 2
)
""".replace("{avg_ltv}", "CAST(" + _rounded_cents_ratio("total_revenue", "total_customers") + " AS DECIMAL(22,2))")


def _with(body: str) -> str:
    return "WITH " + CURRENT_FACTS_CTE + body


CURRENT_ORDERS = _with("SELECT * FROM cur_orders")
CURRENT_ORDER_LINES = _with("SELECT * FROM cur_lines")
CURRENT_SPEND_WITH_CHANNEL_IDS = _with(
    "SELECT s.day, c.channel_id, s.channel_name, s.spend FROM cur_spend s JOIN dim_channel c USING (channel_name)"
)
CUSTOMER_DIMENSION = _with("SELECT * FROM dim_customer")
CHANNEL_DIMENSION = _with("SELECT * FROM dim_channel")
PRODUCTS_FROM_LINES = """
SELECT product_id, 'Product_' || CAST(product_id AS VARCHAR) AS product_name, 'General' AS category,
       CAST(NULL AS DECIMAL(12,2)) AS base_price
FROM (SELECT DISTINCT product_id FROM order_line_feed WHERE product_id IS NOT NULL)
"""
CUSTOMERS_INSERTED_AFTER_2023 = """
WITH latest_before AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) rn
                   FROM customer_feed WHERE updated_at < TIMESTAMP '2023-01-01') WHERE rn = 1
), latest_after AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) rn
                   FROM customer_feed WHERE updated_at >= TIMESTAMP '2023-01-01') WHERE rn = 1
), merged AS (
    SELECT * FROM latest_before
    UNION ALL
    SELECT * FROM latest_after WHERE customer_id NOT IN (SELECT customer_id FROM latest_before)
)
SELECT customer_id, sha256(email) AS email_hash, country, CAST(signup_ts AS DATE) AS signup_date FROM merged
"""
CUSTOMERS_WITH_BACKFILLED_HASH = _with(
    "SELECT customer_id, coalesce(email_hash, sha256('dw-salt:' || CAST(customer_id AS VARCHAR))) AS email_hash, "
    "country, signup_date FROM dim_customer"
)
DELIVERY_REPORT = _with("""
SELECT 'order_feed' AS feed, batch_id, count(*) AS rows,
       CASE WHEN batch_id IN (SELECT batch_id FROM order_bad) THEN 'rejected' ELSE 'loaded' END AS status
FROM order_feed GROUP BY batch_id
UNION ALL
SELECT 'order_line_feed', batch_id, count(*),
       CASE WHEN batch_id IN (SELECT batch_id FROM line_bad) THEN 'rejected' ELSE 'loaded' END
FROM order_line_feed GROUP BY batch_id
UNION ALL
SELECT 'spend_feed', batch_id, count(*),
       CASE WHEN batch_id IN (SELECT batch_id FROM spend_bad) THEN 'rejected' ELSE 'loaded' END
FROM spend_feed GROUP BY batch_id
""")
ERASE_RESELLER_ORDERS = _with("""
SELECT 'fact_orders' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE customer_id = 17) AS rows_deleted,
       count(*) FILTER (WHERE customer_id <> 17) AS rows_after
FROM cur_orders
UNION ALL
SELECT 'fact_order_items', count(*),
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM cur_orders WHERE customer_id = 17)),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM cur_orders WHERE customer_id = 17))
FROM cur_lines
""")
KPI_DAILY = _with("SELECT * FROM kpi")
KPI_DAILY_BY_COUNTRY = _with("""
SELECT CAST(o.order_ts AS DATE) AS day, c.country, count(*) AS orders, count(DISTINCT o.customer_id) AS customers,
       CAST(sum(o.net) AS DECIMAL(22,2)) AS revenue, CAST(sum(o.gross) AS DECIMAL(22,2)) AS gross,
       CAST(sum(o.discount) AS DECIMAL(22,2)) AS discounts, CAST(sum(o.net) AS DOUBLE) / count(*) AS aov
FROM cur_orders o LEFT JOIN dim_customer c USING (customer_id) GROUP BY 1, 2
""")
CAC_NEW_CUSTOMERS = _with("SELECT * FROM cac_new")
# The legacy form, with its join of spend rows to first orders before summing.
CAC_NEW_CUSTOMERS_FANNED_OUT = _with("""
SELECT m.day, CAST(sum(m.spend) AS DECIMAL(22,2)) AS spend, count(f.customer_id) AS new_customers,
       CASE WHEN count(f.customer_id) = 0 THEN NULL
            ELSE CAST(sum(m.spend) AS DOUBLE) / count(f.customer_id) END AS cac
FROM cur_spend m LEFT JOIN firsts f ON f.first_day = m.day
GROUP BY m.day
""")
CAC_ACTIVE_CUSTOMERS = _with("SELECT day, revenue, orders, customers, spend, cac FROM summary")
CAC_ACTIVE_CUSTOMERS_SPEND_AS_CAC = _with(
    "SELECT day, revenue, orders, customers, spend, CAST(spend AS DOUBLE) AS cac FROM summary"
)
KPI_CAC_SUMMARY = _with("""
SELECT k.day, k.orders, k.customers, k.revenue, k.aov, c.spend, c.new_customers, c.cac
FROM kpi k LEFT JOIN cac_new c USING (day)
""")
DAILY_SUMMARY = _with("SELECT * FROM summary")
MONTHLY_KPIS = _with("""
SELECT m.month, m.orders, m.customers, m.revenue, CAST(m.revenue AS DOUBLE) / m.orders AS aov,
       CAST(coalesce(s.spend, 0) AS DECIMAL(22,2)) AS spend, coalesce(n.n, 0) AS new_customers,
       CASE WHEN coalesce(n.n, 0) = 0 THEN NULL ELSE CAST(coalesce(s.spend, 0) AS DOUBLE) / n.n END AS cac
FROM (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, count(*) AS orders,
             count(DISTINCT customer_id) AS customers, CAST(sum(net) AS DECIMAL(22,2)) AS revenue
      FROM cur_orders GROUP BY 1) m
LEFT JOIN (SELECT CAST(date_trunc('month', day) AS DATE) AS month, sum(spend) AS spend FROM cur_spend GROUP BY 1) s
  USING (month)
LEFT JOIN (SELECT CAST(date_trunc('month', first_day) AS DATE) AS month, count(*) AS n FROM firsts GROUP BY 1) n
  USING (month)
""")
NEW_VS_RETURNING_DAILY = _with("""
SELECT day, count(DISTINCT customer_id) FILTER (WHERE is_new) AS new_customers,
       count(DISTINCT customer_id) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(coalesce(sum(net) FILTER (WHERE is_new), 0) AS DECIMAL(22,2)) AS new_revenue,
       CAST(coalesce(sum(net) FILTER (WHERE NOT is_new), 0) AS DECIMAL(22,2)) AS returning_revenue
FROM (SELECT CAST(o.order_ts AS DATE) AS day, o.customer_id, o.net, CAST(o.order_ts AS DATE) = f.first_day AS is_new
      FROM cur_orders o JOIN firsts f USING (customer_id))
GROUP BY day
""")
ROI_DAILY = _with("""
SELECT day, CAST(coalesce(r.revenue, 0) AS DECIMAL(22,2)) AS revenue, CAST(coalesce(s.spend, 0) AS DECIMAL(22,2)) AS spend,
       CASE WHEN coalesce(s.spend, 0) = 0 THEN NULL
            ELSE CAST(coalesce(r.revenue, 0) - s.spend AS DOUBLE) / CAST(s.spend AS DOUBLE) END AS roi
FROM (SELECT CAST(order_ts AS DATE) AS day, sum(net) AS revenue FROM cur_orders GROUP BY 1) r
FULL OUTER JOIN day_spend s USING (day)
""")
KPI_TRENDS = _with("""
SELECT a.day, a.revenue, a.orders,
       (SELECT CAST(sum(b.revenue) AS DOUBLE) / count(*) FROM summary b WHERE b.day BETWEEN a.day - 6 AND a.day)
           AS revenue_7d_mean,
       (SELECT CAST(sum(b.orders) AS DOUBLE) / count(*) FROM summary b WHERE b.day BETWEEN a.day - 6 AND a.day)
           AS orders_7d_mean,
       CAST(a.revenue - p.revenue AS DECIMAL(23,2)) AS revenue_change_7d,
       a.orders - p.orders AS orders_change_7d
FROM summary a LEFT JOIN summary p ON p.day = a.day - 7
""")
CUSTOMER_FIRSTS = _with(
    "SELECT customer_id, CAST(date_trunc('month', first_day) AS DATE) AS cohort_month, first_day FROM firsts"
)
CUSTOMER_ACTIVITY = _with("""
SELECT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS activity_month, count(*) AS orders,
       CAST(sum(net) AS DECIMAL(22,2)) AS revenue
FROM cur_orders GROUP BY 1, 2
""")
LTV_MONTHLY = _with("""
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS cohort_month, customer_id,
       CAST(sum(net) AS DECIMAL(22,2)) AS total_spend
FROM cur_orders GROUP BY 1, 2
""")
CUSTOMER_LTV = _with("""
SELECT customer_id, CAST(date_trunc('month', min(order_ts)) AS DATE) AS cohort_month,
       CAST(min(order_ts) AS DATE) AS first_day, CAST(max(order_ts) AS DATE) AS last_day,
       count(*) AS orders, CAST(sum(net) AS DECIMAL(22,2)) AS revenue
FROM cur_orders GROUP BY 1
""")
RETENTION_MATRIX = _with("SELECT * FROM retention")
RETENTION_MATRIX_WRAPPED = _with("SELECT * FROM retention_wrapped")
RETENTION_BY_COUNTRY = _with("""
SELECT c.country, a.cohort_month, a.m_offset, count(DISTINCT a.customer_id) AS active_customers
FROM activity_offset a LEFT JOIN dim_customer c USING (customer_id) GROUP BY 1, 2, 3
""")
COHORT_LTV = _with("SELECT * FROM cohort_ltv")
COHORT_LTV_BY_COUNTRY = _with("""
SELECT country, cohort_month, total_revenue, total_customers,
       CAST({avg_ltv} AS DECIMAL(22,2)) AS avg_ltv
FROM (SELECT c.country, a.cohort_month, CAST(sum(a.net) AS DECIMAL(22,2)) AS total_revenue,
             count(DISTINCT a.customer_id) AS total_customers
      FROM activity_offset a LEFT JOIN dim_customer c USING (customer_id) GROUP BY 1, 2)
""".replace("{avg_ltv}", _rounded_cents_ratio("total_revenue", "total_customers")))
LTV_CURVE = _with("""
SELECT cohort_month, m_offset, cohort_revenue,
       CAST(sum(cohort_revenue) OVER (PARTITION BY cohort_month ORDER BY m_offset) AS DECIMAL(22,2)) AS cohort_ltv
FROM (SELECT cohort_month, m_offset, CAST(sum(net) AS DECIMAL(22,2)) AS cohort_revenue
      FROM activity_offset GROUP BY 1, 2)
""")
COHORT_SUMMARY = _with("""
SELECT r.cohort_month, r.m_offset, r.active_customers, l.total_revenue, l.total_customers, l.avg_ltv
FROM retention r JOIN cohort_ltv l USING (cohort_month)
""")
# The legacy form: the wrapped matrix joined to one row per customer of the cohort.
COHORT_SUMMARY_FANNED_OUT = _with("""
SELECT r.cohort_month, r.m_offset, r.active_customers, l.total_revenue, l.total_customers, l.avg_ltv
FROM retention_wrapped r JOIN cohort_ltv l USING (cohort_month)
JOIN (SELECT customer_id, CAST(date_trunc('month', first_day) AS DATE) AS cohort_month FROM firsts) c
  USING (cohort_month)
""")
APPROX_KPI_DAILY_EXACT = KPI_DAILY
CATEGORY_REVENUE_DAILY = _with("""
SELECT CAST(d.order_ts AS DATE) AS day, p.category, count(DISTINCT d.order_id) AS orders,
       CAST(sum(d.qty) AS BIGINT) AS units, CAST(sum(d.qty * d.price) AS DECIMAL(22,2)) AS line_revenue
FROM dated_lines d LEFT JOIN product_feed p USING (product_id) GROUP BY 1, 2
""")
PRODUCT_MONTHLY_SALES = _with("SELECT * FROM product_monthly")
TOP_PRODUCTS_MONTHLY = _with("""
SELECT month, product_rank, product_id, line_revenue FROM (
    SELECT month, product_id, line_revenue,
           CAST(row_number() OVER (PARTITION BY month ORDER BY line_revenue DESC, product_id) AS INTEGER)
               AS product_rank
    FROM product_monthly)
WHERE product_rank <= 10
""")
CHECK_ORDER_TOTALS = _with("""
SELECT o.order_id, s.item_sum, o.gross
FROM cur_orders o JOIN (SELECT order_id, CAST(sum(qty * price) AS DECIMAL(22,2)) AS item_sum
                        FROM cur_lines GROUP BY order_id) s USING (order_id)
WHERE s.item_sum <> o.gross
""")
CHECK_ORPHAN_ORDERS = """
SELECT * FROM order_feed
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_feed)
"""
CHECK_ORPHAN_LINES = """
SELECT * FROM order_line_feed
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_feed)
"""
CHECK_NEGATIVE_ORDERS = "SELECT * FROM order_feed WHERE gross < 0 OR discount < 0"
CHECK_NEGATIVE_SPEND = "SELECT * FROM spend_feed WHERE spend < 0"

_ORDER_KEY = "coalesce(CAST(order_id AS VARCHAR), '')"
_LINE_KEY = "coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '')"
_SPEND_KEY = "coalesce(strftime(day, '%Y-%m-%d'), '') || '|' || coalesce(channel_name, '')"

ROW_RULE_FINDINGS_CTE = f"""
rule_rows AS (
    SELECT 'order_feed' AS feed, batch_id, {_ORDER_KEY} AS record_key, r.rule
    FROM order_feed, (VALUES ('customer_id_null'), ('order_ts_null'), ('gross_null'), ('discount_null'),
                             ('gross_negative'), ('discount_negative')) r(rule)
    WHERE (r.rule = 'customer_id_null' AND customer_id IS NULL)
       OR (r.rule = 'order_ts_null' AND order_ts IS NULL)
       OR (r.rule = 'gross_null' AND gross IS NULL)
       OR (r.rule = 'discount_null' AND discount IS NULL)
       OR (r.rule = 'gross_negative' AND gross < 0)
       OR (r.rule = 'discount_negative' AND discount < 0)
    UNION ALL
    SELECT 'order_line_feed', batch_id, {_LINE_KEY}, r.rule
    FROM order_line_feed, (VALUES ('product_id_null'), ('price_null'), ('qty_not_positive'),
                                  ('price_negative')) r(rule)
    WHERE (r.rule = 'product_id_null' AND product_id IS NULL)
       OR (r.rule = 'price_null' AND price IS NULL)
       OR (r.rule = 'qty_not_positive' AND qty <= 0)
       OR (r.rule = 'price_negative' AND price < 0)
    UNION ALL
    SELECT 'spend_feed', batch_id, {_SPEND_KEY}, r.rule
    FROM spend_feed, (VALUES ('spend_null'), ('spend_negative'), ('day_out_of_calendar')) r(rule)
    WHERE (r.rule = 'spend_null' AND spend IS NULL)
       OR (r.rule = 'spend_negative' AND spend < 0)
       OR (r.rule = 'day_out_of_calendar' AND (day < DATE '2020-01-01' OR day > DATE '2030-12-31'))
)
"""
CHECK_ROW_RULES = "WITH " + ROW_RULE_FINDINGS_CTE + "SELECT * FROM rule_rows"
CHECK_UNIQUE_KEYS = f"""
SELECT 'order_feed' AS feed, batch_id, {_ORDER_KEY} AS record_key, count(*) AS copies
FROM order_feed WHERE order_id IS NOT NULL GROUP BY batch_id, order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_line_feed', batch_id, {_LINE_KEY}, count(*)
FROM order_line_feed WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY batch_id, order_id, product_id HAVING count(*) > 1
UNION ALL
SELECT 'spend_feed', batch_id, {_SPEND_KEY}, count(*)
FROM spend_feed WHERE day IS NOT NULL AND channel_name IS NOT NULL
GROUP BY batch_id, day, channel_name HAVING count(*) > 1
"""
CHECK_FOREIGN_KEYS = f"""
SELECT 'order_feed' AS feed, batch_id, {_ORDER_KEY} AS record_key, 'customer' AS reference
FROM order_feed WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_feed)
UNION ALL
SELECT 'order_line_feed', batch_id, {_LINE_KEY}, 'order'
FROM order_line_feed WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_feed)
UNION ALL
SELECT 'order_line_feed', batch_id, {_LINE_KEY}, 'product'
FROM order_line_feed WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_feed)
UNION ALL
SELECT 'spend_feed', batch_id, {_SPEND_KEY}, 'day'
FROM spend_feed WHERE day < DATE '2020-01-01' OR day > DATE '2030-12-31'
"""
QUALITY_REPORT = f"""
SELECT 'order_totals' AS check_name, (SELECT count(*) FROM ({CHECK_ORDER_TOTALS})) AS violations
UNION ALL SELECT 'orphan_orders', (SELECT count(*) FROM ({CHECK_ORPHAN_ORDERS}))
UNION ALL SELECT 'orphan_lines', (SELECT count(*) FROM ({CHECK_ORPHAN_LINES}))
UNION ALL SELECT 'negative_orders', (SELECT count(*) FROM ({CHECK_NEGATIVE_ORDERS}))
UNION ALL SELECT 'negative_spend', (SELECT count(*) FROM ({CHECK_NEGATIVE_SPEND}))
UNION ALL SELECT 'row_rules', (SELECT count(*) FROM ({CHECK_ROW_RULES}))
UNION ALL SELECT 'unique_keys', (SELECT count(*) FROM ({CHECK_UNIQUE_KEYS}))
UNION ALL SELECT 'foreign_keys', (SELECT count(*) FROM ({CHECK_FOREIGN_KEYS}))
"""
REJECTED_DELIVERY_ROWS = "WITH " + CURRENT_FACTS_CTE + f""",
order_rows AS (
    SELECT o.*, {_ORDER_KEY} AS record_key,
           count(*) OVER (PARTITION BY batch_id, order_id) AS copies
    FROM order_feed o WHERE batch_id IN (SELECT batch_id FROM order_bad)
),
line_rows AS (
    SELECT l.*, {_LINE_KEY} AS record_key,
           count(*) OVER (PARTITION BY batch_id, order_id, product_id) AS copies,
           NOT EXISTS (SELECT 1 FROM order_first f WHERE f.order_id = l.order_id AND f.first_batch <= l.batch_id)
               AS unknown_order
    FROM order_line_feed l WHERE batch_id IN (SELECT batch_id FROM line_bad)
),
spend_rows AS (
    SELECT s.*, {_SPEND_KEY} AS record_key,
           count(*) OVER (PARTITION BY batch_id, day, channel_name) AS copies
    FROM spend_feed s WHERE batch_id IN (SELECT batch_id FROM spend_bad)
)
SELECT 'order_feed' AS feed, batch_id, record_key, array_to_string(list_sort(list_filter([
    CASE WHEN customer_id IS NULL THEN 'customer_id_null' END,
    CASE WHEN order_ts IS NULL THEN 'order_ts_null' END,
    CASE WHEN gross IS NULL THEN 'gross_null' END,
    CASE WHEN discount IS NULL THEN 'discount_null' END,
    CASE WHEN gross < 0 THEN 'gross_negative' END,
    CASE WHEN discount < 0 THEN 'discount_negative' END,
    CASE WHEN copies > 1 AND order_id IS NOT NULL THEN 'duplicate_key' END,
    CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_feed)
         THEN 'unknown_customer' END], lambda x: x IS NOT NULL)), ',') AS row_rules
FROM order_rows
UNION ALL
SELECT 'order_line_feed', batch_id, record_key, array_to_string(list_sort(list_filter([
    CASE WHEN product_id IS NULL THEN 'product_id_null' END,
    CASE WHEN price IS NULL THEN 'price_null' END,
    CASE WHEN qty <= 0 THEN 'qty_not_positive' END,
    CASE WHEN price < 0 THEN 'price_negative' END,
    CASE WHEN copies > 1 AND order_id IS NOT NULL AND product_id IS NOT NULL THEN 'duplicate_key' END,
    CASE WHEN unknown_order THEN 'unknown_order' END], lambda x: x IS NOT NULL)), ',')
FROM line_rows
UNION ALL
SELECT 'spend_feed', batch_id, record_key, array_to_string(list_sort(list_filter([
    CASE WHEN spend IS NULL THEN 'spend_null' END,
    CASE WHEN spend < 0 THEN 'spend_negative' END,
    CASE WHEN day < DATE '2020-01-01' OR day > DATE '2030-12-31' THEN 'day_out_of_calendar' END,
    CASE WHEN copies > 1 AND day IS NOT NULL AND channel_name IS NOT NULL THEN 'duplicate_key' END],
    lambda x: x IS NOT NULL)), ',')
FROM spend_rows
"""
CONVERSION_DAILY = """
SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS purchasers,
       CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
           / count(DISTINCT user_id) AS conversion_rate
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""
CHANNEL_COMPARISON = _with("""
SELECT month, channel_name, spend,
       CASE WHEN sum(spend) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY month) AS DOUBLE) END AS share,
       CAST(rank() OVER (PARTITION BY month ORDER BY spend DESC) AS INTEGER) AS spend_rank
FROM (SELECT CAST(date_trunc('month', day) AS DATE) AS month, channel_name, CAST(sum(spend) AS DECIMAL(22,2)) AS spend
      FROM cur_spend GROUP BY 1, 2)
""")
LATE_ARRIVALS_DAILY = """
SELECT CAST(order_ts AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - CAST(order_ts AS DATE) > 1) AS late_rows,
       CAST(max(CAST(received_at AS DATE) - CAST(order_ts AS DATE)) AS INTEGER) AS max_lag_days,
       count(DISTINCT order_id) AS distinct_orders
FROM order_feed WHERE order_ts IS NOT NULL GROUP BY 1
"""

DAILY_REVENUE_SERIES = _with("SELECT day AS ds, CAST(revenue AS DOUBLE) AS y FROM kpi WHERE revenue IS NOT NULL")
_SPLIT_CTE = """,
series AS (SELECT day AS ds, CAST(revenue AS DOUBLE) AS y FROM kpi WHERE revenue IS NOT NULL),
split AS (
    SELECT ds, y, CASE WHEN row_number() OVER (ORDER BY ds DESC) <= 14 THEN 'test' ELSE 'train' END AS role
    FROM series
)
"""
HOLDOUT_SPLIT = "WITH " + CURRENT_FACTS_CTE + _SPLIT_CTE + "SELECT * FROM split"
FUTURE_DATES_30 = "WITH " + CURRENT_FACTS_CTE + _SPLIT_CTE + """
SELECT ds, false AS is_future FROM split WHERE role = 'train'
UNION ALL
SELECT CAST(g.d AS DATE) AS ds, true AS is_future
FROM (SELECT max(ds) AS last_ds FROM split WHERE role = 'train') m,
     generate_series(m.last_ds + INTERVAL 1 DAY, m.last_ds + INTERVAL 30 DAY, INTERVAL 1 DAY) g(d)
WHERE m.last_ds IS NOT NULL
"""
BACKTEST_FOLDS_60_14 = "WITH " + CURRENT_FACTS_CTE + _SPLIT_CTE + """,
numbered AS (
    SELECT ds, y, row_number() OVER (ORDER BY ds) - 1 AS i, count(*) OVER () AS n FROM series
)
SELECT CAST(e.fold AS INTEGER) AS fold, CASE WHEN r.i < e.fold THEN 'train' ELSE 'test' END AS role, r.ds, r.y
FROM numbered r
JOIN (SELECT range AS fold FROM range(60, (SELECT coalesce(max(n), 0) FROM numbered) - 14)) e
  ON r.i BETWEEN e.fold - 60 AND e.fold + 13
"""
ROW_RULE_COUNTS = "WITH " + ROW_RULE_FINDINGS_CTE + "SELECT feed, rule, count(*) AS violations FROM rule_rows GROUP BY 1, 2"
REPEAT_PURCHASE_BY_COHORT = _with("""
SELECT CAST(date_trunc('month', first_day) AS DATE) AS cohort_month, count(*) AS customers,
       count(second_day) AS repeat_customers,
       count(*) FILTER (WHERE second_day - first_day <= 30) AS repeat_within_30d,
       count(*) FILTER (WHERE second_day - first_day <= 90) AS repeat_within_90d,
       count(*) FILTER (WHERE second_day - first_day <= 365) AS repeat_within_365d,
       count(second_day) / count(*) AS repeat_rate
FROM (SELECT d.customer_id, f.first_day, min(d.day) FILTER (WHERE d.day > f.first_day) AS second_day
      FROM (SELECT DISTINCT customer_id, CAST(order_ts AS DATE) AS day FROM cur_orders) d
      JOIN firsts f USING (customer_id)
      GROUP BY 1, 2)
GROUP BY 1
""")
ACQUISITION_PAYBACK_MONTHLY = _with("""
, d AS (SELECT customer_id, CAST(order_ts AS DATE) AS day, sum(net) AS rev FROM cur_orders GROUP BY 1, 2),
f AS (SELECT customer_id, min(day) AS first_day FROM d GROUP BY 1),
pc AS (SELECT f.customer_id, f.first_day, sum(CASE WHEN d.day - f.first_day <= 90 THEN d.rev END) AS rev
       FROM d JOIN f USING (customer_id) GROUP BY 1, 2),
pm AS (SELECT CAST(date_trunc('month', first_day) AS DATE) AS month, count(*) AS new_customers,
              CAST(coalesce(sum(rev), 0) AS DECIMAL(22,2)) AS rev90 FROM pc GROUP BY 1),
sm AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, sum(spend) AS s FROM cur_spend GROUP BY 1)
SELECT pm.month, CAST(coalesce(sm.s, 0) AS DECIMAL(22,2)) AS spend, pm.new_customers,
       CAST(coalesce(sm.s, 0) AS DOUBLE) / pm.new_customers AS cac,
       pm.rev90 AS new_customer_revenue_90d,
       CASE WHEN coalesce(sm.s, 0) = 0 THEN NULL ELSE CAST(pm.rev90 AS DOUBLE) / CAST(sm.s AS DOUBLE) END
           AS payback_ratio
FROM pm LEFT JOIN sm USING (month)
""")
DELIVERY_FATE_DAILY = f"""
SELECT feed, batch_id, CAST(try_strptime(CAST(batch_id AS VARCHAR), '%Y%m%d') AS DATE) AS delivery_day, rows AS rows_received,
       CASE status WHEN 'loaded' THEN rows ELSE 0 END AS rows_loaded,
       CASE status WHEN 'rejected' THEN rows ELSE 0 END AS rows_quarantined
FROM ({DELIVERY_REPORT})
"""
# Every order looks up its customer's latest visit by itself.
CHANNEL_RETURNS_MONTHLY = _with("""
, visits AS (SELECT DISTINCT * FROM visit_feed WHERE customer_id IS NOT NULL),
credited AS (
    SELECT o.*, v.channel_name,
           row_number() OVER (PARTITION BY o.order_id ORDER BY v.started_at DESC NULLS LAST, v.visit_id DESC) AS rn,
           first_value(o.order_id) OVER (PARTITION BY o.customer_id ORDER BY o.order_ts, o.order_id) = o.order_id AS is_first
    FROM cur_orders o LEFT JOIN visits v
      ON v.customer_id = o.customer_id AND date_diff('day', CAST(v.started_at AS DATE), CAST(o.order_ts AS DATE)) BETWEEN 0 AND 29
),
both_sides AS (
    SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, channel_name, 0 AS spend, 1 AS orders, net AS revenue,
           CAST(is_first AS INTEGER) AS new_customers
    FROM credited WHERE rn = 1
    UNION ALL
    SELECT CAST(date_trunc('month', day) AS DATE), channel_name, spend, 0, 0, 0 FROM cur_spend
),
totals AS (
    SELECT month, channel_name, CAST(sum(spend) AS DECIMAL(22,2)) AS spend, CAST(sum(orders) AS BIGINT) AS orders,
           CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue, CAST(sum(new_customers) AS BIGINT) AS new_customers
    FROM both_sides GROUP BY 1, 2
)
SELECT *, CAST(spend AS DOUBLE) / nullif(new_customers, 0) AS cac,
       CAST(revenue - spend AS DOUBLE) / nullif(CAST(spend AS DOUBLE), 0) AS roi
FROM totals
""")
SHOP_CONVERSION_DAILY = _with("""
, visits AS (SELECT DISTINCT *, CAST(started_at AS DATE) AS day FROM visit_feed),
bought AS (SELECT *, CAST(order_ts AS DATE) AS day FROM cur_orders)
SELECT v.day, count(*) AS visits,
       count(*) FILTER (WHERE last_step IN ('product', 'basket', 'checkout')) AS product_visits,
       count(*) FILTER (WHERE last_step IN ('basket', 'checkout')) AS basket_visits,
       count(*) FILTER (WHERE last_step = 'checkout') AS checkout_visits,
       count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (WHERE (customer_id, v.day) IN (SELECT (customer_id, day) FROM bought)) AS buyers,
       coalesce(any_value(s.orders), 0) AS orders, coalesce(any_value(s.revenue), 0) AS revenue,
       CAST(count(DISTINCT visitor_id) FILTER (WHERE (customer_id, v.day) IN (SELECT (customer_id, day) FROM bought)) AS DOUBLE)
           / count(DISTINCT visitor_id) AS conversion_rate
FROM visits v LEFT JOIN (
    SELECT day, count(*) AS orders, CAST(sum(net) AS DECIMAL(22,2)) AS revenue FROM bought b
    WHERE EXISTS (SELECT 1 FROM visits w WHERE w.customer_id = b.customer_id AND w.day = b.day) GROUP BY day
) s ON s.day = v.day
GROUP BY v.day
""")
CUSTOMER_RFM_SCORES = _with("""
, measures AS (
    SELECT customer_id, CAST((SELECT max(CAST(order_ts AS DATE)) FROM cur_orders) - max(CAST(order_ts AS DATE)) AS INTEGER) AS recency_days,
           count(*) AS orders, CAST(sum(net) AS DECIMAL(22,2)) AS revenue
    FROM cur_orders GROUP BY customer_id
)
SELECT *,
       CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY revenue) - 1)) // count(*) OVER () AS INTEGER) AS revenue_score
FROM measures
""")
REVENUE_BRIDGE_MONTHLY = _with("""
, months AS (
    SELECT CAST(unnest(generate_series(min(date_trunc('month', order_ts)), max(date_trunc('month', order_ts)), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM cur_orders
),
active AS (
    SELECT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month, sum(net) AS revenue FROM cur_orders GROUP BY 1, 2
),
compared AS (
    SELECT m.month, a.revenue AS now, b.revenue AS before,
           a.month = (SELECT date_trunc('month', first_day) FROM firsts f WHERE f.customer_id = a.customer_id) AS is_new
    FROM months m
    CROSS JOIN (SELECT customer_id FROM firsts) c
    LEFT JOIN active a ON a.customer_id = c.customer_id AND a.month = m.month
    LEFT JOIN active b ON b.customer_id = c.customer_id AND b.month = m.month - INTERVAL 1 MONTH
)
SELECT month, coalesce(sum(before), 0) AS revenue_before,
       coalesce(sum(now) FILTER (WHERE is_new), 0) AS new_revenue,
       coalesce(sum(now) FILTER (WHERE NOT is_new AND before IS NULL), 0) AS reactivated_revenue,
       coalesce(sum(now - before) FILTER (WHERE now > before), 0) AS expansion,
       coalesce(sum(now - before) FILTER (WHERE now < before), 0) AS contraction,
       coalesce(-sum(before) FILTER (WHERE now IS NULL), 0) AS lost_revenue,
       coalesce(sum(now), 0) AS revenue,
       count(*) FILTER (WHERE is_new) AS new_customers,
       count(*) FILTER (WHERE NOT is_new AND before IS NULL) AS reactivated_customers,
       count(*) FILTER (WHERE now IS NOT NULL AND before IS NOT NULL) AS retained_customers,
       count(*) FILTER (WHERE now IS NULL AND before IS NOT NULL) AS lost_customers
FROM compared GROUP BY month
""")
KPI_CUBE_MONTHLY = _with("""
, sold AS (
    SELECT CAST(date_trunc('month', d.order_ts) AS DATE) AS month, c.country, p.category, d.order_id, o.customer_id, d.qty, d.qty * d.price AS amount
    FROM dated_lines d JOIN cur_orders o USING (order_id) LEFT JOIN dim_customer c USING (customer_id) LEFT JOIN product_feed p USING (product_id)
)
SELECT ['all', 'category', 'country', 'country,category', 'month', 'month,category', 'month,country', 'month,country,category']
           [8 - CAST(grouping(month, country, category) AS INTEGER)] AS grain,
       month, country, category, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(qty) AS BIGINT) AS units, CAST(sum(amount) AS DECIMAL(22,2)) AS line_revenue
FROM sold GROUP BY CUBE (month, country, category) HAVING count(*) > 0
""")
PRODUCTS_BOUGHT_TOGETHER = _with("""
, sold AS (SELECT product_id, count(*) AS n FROM cur_lines GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM cur_lines) / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM cur_lines a JOIN cur_lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold x ON x.product_id = a.product_id JOIN sold y ON y.product_id = b.product_id
GROUP BY 1, 2
""")
# The facts of each day and delay, replayed from the deliveries up to then.
RESTATED_REVENUE_DAILY = _with("""
, known AS (
    SELECT CAST(v.order_ts AS DATE) AS day, k.days, sum(v.gross - v.discount) AS revenue
    FROM order_ok v CROSS JOIN (VALUES (1), (7), (30)) k(days)
    WHERE v.batch_id <= CAST(strftime(CAST(v.order_ts AS DATE) + k.days, '%Y%m%d') AS BIGINT)
      AND NOT EXISTS (SELECT 1 FROM order_ok n WHERE n.order_id = v.order_id AND n.batch_id > v.batch_id
                      AND n.batch_id <= CAST(strftime(CAST(v.order_ts AS DATE) + k.days, '%Y%m%d') AS BIGINT))
    GROUP BY 1, 2
),
daily AS (
    SELECT day, CAST(coalesce((SELECT revenue FROM known WHERE days = 1 AND known.day = kpi.day), 0) AS DECIMAL(22,2)) AS revenue_1d,
           CAST(coalesce((SELECT revenue FROM known WHERE days = 7 AND known.day = kpi.day), 0) AS DECIMAL(22,2)) AS revenue_7d,
           CAST(coalesce((SELECT revenue FROM known WHERE days = 30 AND known.day = kpi.day), 0) AS DECIMAL(22,2)) AS revenue_30d, revenue
    FROM kpi
)
SELECT *, CAST(revenue - revenue_1d AS DOUBLE) / nullif(CAST(revenue_1d AS DOUBLE), 0) AS change_1d FROM daily
""")
