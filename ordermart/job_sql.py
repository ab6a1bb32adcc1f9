"""Plain SQL (DuckDB dialect) stating what each job in ``queries`` returns.

The statements read the raw tables, registered as views under their own names
(``raw_orders``, ``raw_order_items``, ``raw_customers``, ``raw_products``), and
spell out the same cleaning rules and measures a second, naive way (direct
distinct counts, joins without pre-aggregation), so the tests can run both and
compare.  Averages use whole-number arithmetic so their rounding is exact in
both engines.  Each job's statement is a constant named after the job;
``JOB_SQL`` indexes them by job name.
"""

from __future__ import annotations


def _trim(c: str) -> str:
    return f"trim({c}, ' ')"


def _amount(c: str) -> str:
    t = _trim(c)
    v = f"round(try_cast({t} AS DECIMAL(38,12)), 2)"
    return (
        f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') AND abs({v}) <= 99999999.99 "
        f"THEN CAST({v} AS DECIMAL(10,2)) END"
    )


def _count(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN try_cast({t} AS BIGINT) END"


def _ts(c: str) -> str:
    t = _trim(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"THEN try_strptime({t}, '%d/%m/%Y %H:%M') END"
    )


def _ratio(num: str, den: str, dp: int, num_scale: int = 2) -> str:
    """round(num / den, dp) half away from zero, in HUGEINT arithmetic."""
    unscaled = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    n = f"CAST(({den}) AS HUGEINT)"
    a = f"(abs({unscaled}) * {10 ** (dp - num_scale)})"
    q = f"((2 * {a} + {n}) // (2 * {n}))"
    signed = f"(CASE WHEN {unscaled} < 0 THEN -{q} ELSE {q} END)"
    unit = f"CAST('0.{'0' * (dp - 1)}1' AS DECIMAL({dp + 1},{dp}))"
    return f"(CASE WHEN {n} > 0 THEN CAST(CAST({signed} AS DECIMAL(29,0)) * {unit} AS DECIMAL(38,{dp})) END)"


TIMESTAMP_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

# The cleaned tables every report builds on, as common table expressions.
WAREHOUSE_CTES = f"""
items_parsed AS (
    SELECT {_trim('order_id')} AS order_id, order_id AS stored_order_id,
           {_trim('product_id')} AS product_id,
           {_amount('price')} AS price, {_amount('freight_value')} AS freight_value
    FROM raw_order_items
),
order_rollup AS (
    SELECT order_id, count(*) AS total_items, sum(price) AS product_revenue,
           sum(freight_value) AS freight_revenue, sum(price + freight_value) AS total_revenue
    FROM items_parsed GROUP BY order_id
),
orders_clean AS (
    SELECT {_trim('order_id')} AS order_id, {_trim('customer_id')} AS customer_id,
           {_trim('order_status')} AS order_status,
           {', '.join(f'{_ts(c)} AS {c}' for c in TIMESTAMP_COLUMNS)}
    FROM raw_orders
),
fact_orders AS (
    SELECT o.order_id, o.customer_id, CAST(o.order_purchase_timestamp AS DATE) AS order_date,
           o.order_status, {', '.join(f'o.{c}' for c in TIMESTAMP_COLUMNS)},
           CAST(coalesce(r.total_items, 0) AS BIGINT) AS total_items,
           CAST(coalesce(r.product_revenue, 0) AS DECIMAL(18,2)) AS product_revenue,
           CAST(coalesce(r.freight_revenue, 0) AS DECIMAL(18,2)) AS freight_revenue,
           CAST(coalesce(r.total_revenue, 0) AS DECIMAL(18,2)) AS total_revenue
    FROM orders_clean o LEFT JOIN order_rollup r ON o.order_id = r.order_id
),
dim_customers AS (
    SELECT {_trim('customer_id')} AS customer_id, {_trim('customer_unique_id')} AS customer_unique_id,
           {_trim('customer_state')} AS customer_state, {_trim('customer_city')} AS customer_city,
           {_trim('customer_zip_code_prefix')} AS customer_zip_code_prefix
    FROM raw_customers
),
dim_products AS (
    SELECT {_trim('product_id')} AS product_id,
           nullif({_trim('product_category_name')}, '') AS product_category_name,
           {_count('product_name_length')} AS product_name_length,
           {_count('product_description_length')} AS product_description_length,
           {_count('product_photos_qty')} AS product_photos_qty,
           {_amount('product_weight_g')} AS product_weight_g,
           {_amount('product_length_cm')} AS product_length_cm,
           {_amount('product_height_cm')} AS product_height_cm,
           {_amount('product_width_cm')} AS product_width_cm
    FROM raw_products
),
purchase_days AS (
    SELECT DISTINCT CAST({_ts('order_purchase_timestamp')} AS DATE) AS date_key FROM raw_orders
),
dim_date AS (
    SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(quarter(date_key) AS INTEGER) AS quarter,
           CAST(month(date_key) AS INTEGER) AS month, monthname(date_key) AS month_name,
           CAST(day(date_key) AS INTEGER) AS day, dayname(date_key) AS day_name,
           CAST(dayofweek(date_key) + 1 AS INTEGER) AS day_of_week
    FROM purchase_days WHERE date_key IS NOT NULL
),
fact_people AS (
    SELECT f.*, c.customer_unique_id, c.customer_state, c.customer_city
    FROM fact_orders f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
),
people AS (
    SELECT customer_unique_id, max(order_date) AS last_order_date,
           CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM fact_orders)) AS INTEGER) AS recency_days,
           count(DISTINCT order_id) AS frequency,
           CAST(round(sum(total_revenue), 2) AS DECIMAL(28,2)) AS monetary,
           CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue,
           count(*) AS joined_rows
    FROM fact_people GROUP BY customer_unique_id
),
people_tiers AS (
    SELECT *, CASE WHEN monetary >= 1000 THEN 'High Value' WHEN monetary >= 500 THEN 'Medium Value'
                   ELSE 'Low Value' END AS customer_segment
    FROM people
)
"""


def _with(body: str) -> str:
    return f"WITH {WAREHOUSE_CTES.strip()}\n{body.strip()}"


def _with_known_people(body: str) -> str:
    """Like ``_with``, but a blank person id is NULL."""
    return _with(body).replace(
        "SELECT f.*, c.customer_unique_id", "SELECT f.*, NULLIF(c.customer_unique_id, '') AS customer_unique_id")


def _order_metrics(source: str, keys: list[str], order_by: str) -> str:
    k = ", ".join(keys)
    return _with(f"""
SELECT {k}, count(DISTINCT order_id) AS total_orders,
       CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue,
       {_ratio('sum(total_revenue)', 'count(*)', 2)} AS avg_order_value
FROM {source} GROUP BY {k} ORDER BY {order_by}
""")


def _status_metrics(group: str, name: str, dp: int, with_revenue: bool = True) -> str:
    revenue = "CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue," if with_revenue else ""
    return _with(f"""
SELECT {group} AS {name}, count(*) AS total_orders, {revenue}
       {_ratio('sum(total_revenue)', 'count(*)', dp)} AS avg_order_value
FROM fact_orders GROUP BY 1 ORDER BY total_orders DESC, 1 ASC NULLS FIRST
""")


_FACT_COLS = (
    "order_id, customer_id, order_date, order_status, " + ", ".join(TIMESTAMP_COLUMNS)
    + ", total_items, product_revenue, freight_revenue, total_revenue"
)

_ROLLUP_TYPES = (
    "CAST(product_revenue AS DECIMAL(20,2)) AS product_revenue, "
    "CAST(freight_revenue AS DECIMAL(20,2)) AS freight_revenue, "
    "CAST(total_revenue AS DECIMAL(21,2)) AS total_revenue"
)

_CATEGORY = """
SELECT p.product_category_name, count(*) AS total_items_sold,
       CAST(sum(i.price) AS DECIMAL(20,2)) AS total_product_revenue
FROM items_parsed i LEFT JOIN dim_products p ON i.product_id = p.product_id
GROUP BY p.product_category_name
ORDER BY total_product_revenue DESC NULLS LAST, product_category_name ASC NULLS FIRST
"""

_PER_ORDER_SUMMARY = f"""
SELECT count(DISTINCT order_id) AS total_orders,
       CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue,
       {_ratio('sum(total_revenue)', 'count(DISTINCT order_id)', 2)} AS aov,
       {_ratio('sum(total_revenue)', 'count(*)', 2)} AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_orders
"""


def _bad_rows(table: str, cols: list[str], keys: str, test) -> str:
    parts = [
        f"SELECT {keys}, '{c}' AS column_name, {c} AS raw_value FROM {table} "
        f"WHERE coalesce({_trim(c)}, '') <> '' AND ({test(c)}) IS NULL"
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


def _blank_profile() -> str:
    tables = {
        "raw_orders": ["order_id", "customer_id", "order_status", *TIMESTAMP_COLUMNS],
        "raw_order_items": ["order_id", "order_item_id", "product_id", "seller_id",
                            "shipping_limit_date", "price", "freight_value"],
        "raw_customers": ["customer_id", "customer_unique_id", "customer_state", "customer_city",
                          "customer_zip_code_prefix"],
        "raw_products": ["product_id", "product_category_name", "product_name_length",
                         "product_description_length", "product_photos_qty", "product_weight_g",
                         "product_length_cm", "product_height_cm", "product_width_cm"],
    }
    parts = []
    for t, cols in tables.items():
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
                f"count(*) FILTER (WHERE {_trim(c)} = '') AS blank_values, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS null_values FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)

FACT_ORDERS_SQL = _with(f"SELECT {_FACT_COLS} FROM fact_orders")

WRITE_FACT_WITH_LAYOUT_SQL = _with(f"SELECT {_FACT_COLS} FROM fact_orders")

DIM_CUSTOMERS_SQL = _with("SELECT * FROM dim_customers")

DIM_PRODUCTS_SQL = _with("SELECT * FROM dim_products")

DIM_DATE_SQL = _with("SELECT * FROM dim_date")

PREVIEW_CALENDAR_SQL = _with("SELECT * FROM dim_date ORDER BY date_key LIMIT 100")

ORDER_REVENUE_ROLLUP_SQL = _with(f"SELECT order_id, total_items, {_ROLLUP_TYPES} FROM order_rollup")

ORDER_REVENUE_ROLLUP_UNTRIMMED_SQL = _with(f"""
SELECT order_id, total_items, {_ROLLUP_TYPES} FROM (
    SELECT stored_order_id AS order_id, count(*) AS total_items, sum(price) AS product_revenue,
           sum(freight_value) AS freight_revenue, sum(price + freight_value) AS total_revenue
    FROM items_parsed GROUP BY stored_order_id)
""")

FACT_ORDER_ITEMS_SQL = _with(f"""
SELECT {_trim('i.order_id')} AS order_id, {_trim('i.order_item_id')} AS order_item_id,
       {_trim('i.product_id')} AS product_id, {_trim('i.seller_id')} AS seller_id,
       {_ts('i.shipping_limit_date')} AS shipping_limit_date,
       {_amount('i.price')} AS price, {_amount('i.freight_value')} AS freight_value,
       {_amount('i.price')} + {_amount('i.freight_value')} AS item_revenue,
       (SELECT min(CAST(o.order_purchase_timestamp AS DATE)) FROM orders_clean o
         WHERE o.order_id = {_trim('i.order_id')}) AS order_date
FROM raw_order_items i
""")

ORDERS_WITH_CUSTOMERS_SQL = _with(
        "SELECT order_id, order_date, total_revenue, customer_unique_id, customer_city, customer_state "
        "FROM fact_people"
    )

ORDERS_WITH_DATES_SQL = _with("""
SELECT f.order_id, f.order_date, d.year, d.month, d.month_name, d.day_name, f.total_revenue
FROM fact_orders f LEFT JOIN dim_date d ON f.order_date = d.date_key
""")

ITEMS_WITH_PRODUCTS_SQL = _with(f"""
SELECT i.order_id, i.product_id, i.price, p.product_category_name
FROM (SELECT {_trim('order_id')} AS order_id, {_trim('product_id')} AS product_id,
             {_amount('price')} AS price FROM raw_order_items) i
LEFT JOIN dim_products p ON i.product_id = p.product_id
""")

BUSINESS_SUMMARY_SQL = _with(
        f"SELECT total_orders, total_revenue, aov, first_order_date, last_order_date FROM ({_PER_ORDER_SUMMARY})"
    )

EXECUTIVE_SUMMARY_SQL = _with(_PER_ORDER_SUMMARY)

REVENUE_TOTALS_SQL = _with("""
SELECT CAST(sum(product_revenue) AS DECIMAL(28,2)) AS total_product_revenue,
       CAST(sum(freight_revenue) AS DECIMAL(28,2)) AS total_freight_revenue,
       CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue
FROM fact_orders
""")

AVERAGE_ORDER_VALUE_SQL = _with(
        f"SELECT {_ratio('sum(total_revenue)', 'count(DISTINCT order_id)', 5)} AS aov FROM fact_orders"
    )

DELIVERED_AOV_SQL = _with(
        f"SELECT {_ratio('sum(total_revenue)', 'count(DISTINCT order_id)', 5)} AS delivered_aov "
        "FROM fact_orders WHERE order_status = 'delivered'"
    )

REVENUE_BY_STATUS_SQL = _status_metrics("order_status", "order_status", 5)

AOV_BY_STATUS_SQL = _status_metrics("order_status", "order_status", 8, with_revenue=False)

DELIVERED_SPLIT_SQL = _status_metrics(
        "CASE WHEN order_status = 'delivered' THEN 'delivered' ELSE 'not_delivered' END",
        "status_group", 5,
    )

AOV_PRECISION_CHECK_SQL = _with(f"""
SELECT {', '.join(f"{_ratio('r', 'n', dp)} AS aov_{dp}" for dp in (2, 5, 8))},
       {', '.join(f"{_ratio('dr', 'dn', dp)} AS delivered_aov_{dp}" for dp in (2, 5, 8))},
       {_ratio('dn * 100', 'n', 2, num_scale=0)} AS delivered_share_pct
FROM (SELECT sum(total_revenue) AS r, count(DISTINCT order_id) AS n,
             sum(total_revenue) FILTER (WHERE order_status = 'delivered') AS dr,
             count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS dn
      FROM fact_orders)
""")

MONTHLY_REVENUE_SQL = _order_metrics(
        "(SELECT f.*, d.year, d.month, d.month_name FROM fact_orders f LEFT JOIN dim_date d ON f.order_date = d.date_key)",
        ["year", "month", "month_name"],
        "year ASC NULLS FIRST, month ASC NULLS FIRST",
    )

DAILY_REVENUE_SQL = _order_metrics("fact_orders", ["order_date"], "order_date ASC NULLS FIRST")

REVENUE_BY_STATE_SQL = _order_metrics(
        "fact_people", ["customer_state"], "total_revenue DESC, customer_state ASC NULLS FIRST"
    )

REVENUE_BY_WEEKDAY_SQL = _order_metrics(
        "(SELECT f.*, d.day_name FROM fact_orders f LEFT JOIN dim_date d ON f.order_date = d.date_key)",
        ["day_name"],
        "total_revenue DESC, day_name ASC NULLS FIRST",
    )

MONTHLY_STATE_REVENUE_SQL = _order_metrics(
        "(SELECT f.*, d.year, d.month FROM fact_people f LEFT JOIN dim_date d ON f.order_date = d.date_key)",
        ["year", "month", "customer_state"],
        "year ASC NULLS FIRST, month ASC NULLS FIRST, customer_state ASC NULLS FIRST",
    )

TOP_CATEGORIES_SQL = _with(_CATEGORY + " LIMIT 20")

CATEGORY_REVENUE_ALL_SQL = _with(_CATEGORY)

TOP_CUSTOMERS_SQL = _with(f"""
SELECT customer_unique_id, frequency AS total_orders, total_revenue,
       {_ratio('total_revenue', 'joined_rows', 2)} AS avg_order_value
FROM people ORDER BY total_revenue DESC, customer_unique_id ASC NULLS FIRST LIMIT 20
""")

REPEAT_CUSTOMER_RATE_SQL = _with(f"""
SELECT count(*) AS total_customers, count(*) FILTER (WHERE frequency > 1) AS repeat_customers,
       {_ratio('count(*) FILTER (WHERE frequency > 1) * 100', 'count(*)', 2, num_scale=0)} AS repeat_customer_rate_pct
FROM people
""")

CUSTOMER_RETENTION_SQL = _with("""
SELECT CASE WHEN frequency = 1 THEN 'One-time Customer' ELSE 'Repeat Customer' END AS customer_type,
       count(*) AS total_customers
FROM people GROUP BY 1
""")

CUSTOMER_RFM_SQL = _with("""
SELECT customer_unique_id, last_order_date, recency_days, frequency, monetary
FROM people ORDER BY monetary DESC, customer_unique_id ASC NULLS FIRST LIMIT 20
""")

CUSTOMER_SEGMENTS_SQL = _with("""
SELECT customer_unique_id, recency_days, frequency, monetary, customer_segment
FROM people_tiers ORDER BY monetary DESC, customer_unique_id ASC NULLS FIRST LIMIT 50
""")

CUSTOMER_RFM_ALL_SQL = _with("""
SELECT customer_unique_id, last_order_date, recency_days, frequency, monetary, customer_segment
FROM people_tiers
""")

SEGMENT_COUNTS_SQL = _with("""
SELECT customer_segment, count(*) AS total_customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS total_monetary
FROM people_tiers GROUP BY customer_segment
""")

QUALITY_REPORT_SQL = _with("""
SELECT 'duplicate_order_ids' AS "check",
       (SELECT count(*) FROM (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL
                               GROUP BY order_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'missing_customer_joins', (SELECT count(*) FROM fact_orders f
        WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = f.customer_id))
UNION ALL
SELECT 'missing_date_joins', (SELECT count(*) FROM fact_orders f
        WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.order_date))
UNION ALL
SELECT 'negative_revenue', (SELECT count(*) FROM fact_orders WHERE total_revenue < 0)
UNION ALL
SELECT 'missing_order_dates', (SELECT count(*) FROM fact_orders WHERE order_date IS NULL)
""")

RECONCILE_COUNTS_SQL = _with(
        "SELECT (SELECT count(*) FROM raw_orders) AS raw_orders_count, "
        "(SELECT count(*) FROM fact_orders) AS fact_orders_count"
    )

DUPLICATE_ORDER_IDS_SQL = _with(
        "SELECT order_id, count(*) AS row_count FROM fact_orders WHERE order_id IS NOT NULL "
        "GROUP BY order_id HAVING count(*) > 1"
    )

DUPLICATE_CUSTOMER_IDS_SQL = _with(
        "SELECT customer_id, count(*) AS row_count FROM dim_customers WHERE customer_id IS NOT NULL "
        "GROUP BY customer_id HAVING count(*) > 1"
    )

DUPLICATE_PRODUCT_IDS_SQL = _with(
        "SELECT product_id, count(*) AS row_count FROM dim_products WHERE product_id IS NOT NULL "
        "GROUP BY product_id HAVING count(*) > 1"
    )

PRODUCT_NULL_PROFILE_SQL = _with("""
SELECT count(*) AS total_products,
       count(*) FILTER (WHERE product_category_name IS NULL) AS null_category,
       count(*) FILTER (WHERE product_weight_g IS NULL) AS null_weight,
       count(*) FILTER (WHERE product_length_cm IS NULL) AS null_length,
       count(*) FILTER (WHERE product_height_cm IS NULL) AS null_height,
       count(*) FILTER (WHERE product_width_cm IS NULL) AS null_width
FROM dim_products
""")

DATE_COVERAGE_SQL = _with("SELECT min(date_key) AS first_date, max(date_key) AS last_date FROM dim_date")

NEGATIVE_REVENUE_ORDERS_SQL = _with(f"SELECT {_FACT_COLS} FROM fact_orders WHERE total_revenue < 0")

MISSING_ORDER_DATES_SQL = _with(
        "SELECT count(*) FILTER (WHERE order_date IS NULL) AS missing_order_dates FROM fact_orders"
    )

MISSING_CUSTOMER_JOINS_SQL = _with("""
SELECT count(*) AS missing_customer_joins FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = f.customer_id)
""")

MISSING_DATE_JOINS_SQL = _with("""
SELECT count(*) AS missing_date_joins FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.order_date)
""")

RAW_BLANK_PROFILE_SQL = _blank_profile()

BAD_TIMESTAMP_ROWS_SQL = _bad_rows("raw_orders", TIMESTAMP_COLUMNS, f"{_trim('order_id')} AS order_id", _ts)

BAD_AMOUNT_ROWS_SQL = _bad_rows(
        "raw_order_items", ["price", "freight_value"],
        f"{_trim('order_id')} AS order_id, {_trim('order_item_id')} AS order_item_id", _amount,
    )

UNKNOWN_PRODUCT_ITEMS_SQL = f"""
SELECT {_trim('order_id')} AS order_id, {_trim('order_item_id')} AS order_item_id, {_trim('product_id')} AS product_id
FROM raw_order_items i
WHERE NOT EXISTS (SELECT 1 FROM raw_products p WHERE {_trim('p.product_id')} = {_trim('i.product_id')})
"""

ITEMS_WITHOUT_ORDERS_SQL = f"""
SELECT {_trim('order_id')} AS order_id, {_trim('order_item_id')} AS order_item_id,
       {_trim('product_id')} AS product_id, {_amount('price')} AS price
FROM raw_order_items i
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE {_trim('o.order_id')} = {_trim('i.order_id')})
"""

BUILD_WAREHOUSE_SQL = _with("""
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS row_count
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact_orders)
""")

DELIVERY_PERFORMANCE_SQL = _with(f"""
SELECT year, month, count(*) AS delivered_orders, {_ratio('sum(days)', 'count(*)', 2, num_scale=0)} AS avg_delivery_days,
       count(*) FILTER (WHERE late) AS late_deliveries,
       {_ratio('count(*) FILTER (WHERE late) * 100', 'count(*)', 2, num_scale=0)} AS late_share_pct
FROM (SELECT d.year, d.month, f.order_id,
             max(date_diff('day', f.order_date, CAST(f.order_delivered_customer_date AS DATE))) AS days,
             bool_or(CAST(f.order_delivered_customer_date AS DATE) > CAST(f.order_estimated_delivery_date AS DATE)) AS late
      FROM fact_orders f LEFT JOIN dim_date d ON f.order_date = d.date_key
      WHERE f.order_status = 'delivered' AND f.order_purchase_timestamp IS NOT NULL
        AND f.order_delivered_customer_date IS NOT NULL
      GROUP BY d.year, d.month, f.order_id)
GROUP BY year, month ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST
""")

SELLER_REVENUE_SQL = f"""
SELECT {_trim('seller_id')} AS seller_id, count(*) AS items_sold,
       count(DISTINCT {_trim('order_id')}) AS total_orders,
       CAST(sum({_amount('price')}) AS DECIMAL(20,2)) AS product_revenue,
       CAST(sum({_amount('freight_value')}) AS DECIMAL(20,2)) AS freight_revenue
FROM raw_order_items GROUP BY 1
ORDER BY product_revenue DESC NULLS LAST, seller_id ASC NULLS FIRST
"""

COHORT_RETENTION_SQL = _with_known_people(f"""
SELECT a.cohort_month, a.months_since, a.active_customers, s.cohort_size,
       {_ratio('a.active_customers * 100', 's.cohort_size', 2, num_scale=0)} AS retention_pct
FROM (
    SELECT c.cohort_month,
           CAST(date_diff('month', c.cohort_month, m.activity_month) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_date) AS DATE) AS activity_month
          FROM fact_people WHERE customer_unique_id IS NOT NULL AND order_date IS NOT NULL) m
    JOIN (SELECT customer_unique_id, min(CAST(date_trunc('month', order_date) AS DATE)) AS cohort_month
          FROM fact_people WHERE customer_unique_id IS NOT NULL AND order_date IS NOT NULL
          GROUP BY customer_unique_id) c
      ON m.customer_unique_id = c.customer_unique_id
    GROUP BY 1, 2
) a
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (
        SELECT customer_unique_id, min(CAST(date_trunc('month', order_date) AS DATE)) AS cohort_month
        FROM fact_people WHERE customer_unique_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY customer_unique_id) GROUP BY cohort_month) s
  ON a.cohort_month = s.cohort_month
ORDER BY a.cohort_month, a.months_since
""")

INGEST_RAW_EXTRACTS_SQL = """
SELECT 'raw_orders' AS table_name, (SELECT count(*) FROM raw_orders) AS row_count
UNION ALL SELECT 'raw_order_items', (SELECT count(*) FROM raw_order_items)
UNION ALL SELECT 'raw_customers', (SELECT count(*) FROM raw_customers)
UNION ALL SELECT 'raw_products', (SELECT count(*) FROM raw_products)
"""

PERSONA_RULES_SQL = """CASE WHEN customer_unique_id IS NULL THEN 'Unattributed'
            WHEN recency_days IS NULL THEN 'Undated'
            WHEN frequency >= 2 AND recency_days <= 180 AND monetary >= 1000 THEN 'Champion'
            WHEN frequency >= 2 AND recency_days <= 180 THEN 'Loyal'
            WHEN frequency >= 2 THEN 'Lapsing Regular'
            WHEN monetary >= 1000 THEN 'Big Spender'
            WHEN recency_days <= 90 THEN 'Newcomer'
            WHEN recency_days > 365 THEN 'Dormant'
            ELSE 'Occasional' END"""

CUSTOMER_PERSONAS_SQL = _with_known_people(f"""
SELECT customer_unique_id, frequency, monetary,
       {_ratio('total_revenue', 'joined_rows', 2)} AS avg_order_value, recency_days, tenure_days,
       {PERSONA_RULES_SQL} AS persona
FROM (SELECT p.*, CAST(date_diff('day', f.first_date, p.last_order_date) AS INTEGER) AS tenure_days
      FROM people p
      JOIN (SELECT customer_unique_id, min(order_date) AS first_date FROM fact_people GROUP BY 1) f
        ON p.customer_unique_id IS NOT DISTINCT FROM f.customer_unique_id)
""")

PERSONA_SUMMARY_SQL = _with_known_people(f"""
SELECT persona, count(*) AS total_customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS total_monetary,
       {_ratio('sum(total_revenue)', 'sum(joined_rows)', 2)} AS avg_order_value
FROM (SELECT *, {PERSONA_RULES_SQL} AS persona FROM people)
GROUP BY persona ORDER BY total_customers DESC, persona
""")


# Jobs that maintain or store a table they also return: their result equals the
# batch job of the same name.

_STORED_COLUMNS = {
    "raw_orders": ["order_id", "customer_id", "order_status", *TIMESTAMP_COLUMNS],
    "raw_order_items": ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                        "freight_value"],
}


def _latest(table: str, keys: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["extracted_at", *_STORED_COLUMNS[table]])
    return (f"latest_{table} AS (SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {', '.join(map(_trim, keys))} ORDER BY {order}) = 1)")


_CURRENT_CTES = (
    f"{_latest('raw_orders', ['order_id'])}, {_latest('raw_order_items', ['order_id', 'order_item_id'])}, "
    + WAREHOUSE_CTES.replace("FROM raw_order", "FROM latest_raw_order")
)

CURRENT_FACT_ORDERS_SQL = f"WITH {_CURRENT_CTES} SELECT {_FACT_COLS} FROM fact_orders"

_CHANGING_COLUMNS = [c.strip() for c in """customer_id, order_date, order_status, order_purchase_timestamp,
    order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    total_items, product_revenue, freight_revenue, total_revenue""".split(",")]

ORDER_CHANGE_FEED_SQL = f"""
WITH later AS ({CURRENT_FACT_ORDERS_SQL}),
raw_orders AS (SELECT * FROM main.raw_orders WHERE extracted_at < TIMESTAMP '2021-07-01'),
raw_order_items AS (SELECT * FROM main.raw_order_items WHERE extracted_at < TIMESTAMP '2021-07-01'),
earlier AS ({CURRENT_FACT_ORDERS_SQL}),
compared AS (
    SELECT l.*, CASE WHEN e.order_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
           CASE WHEN e.order_id IS NOT NULL THEN concat_ws(',', {', '.join(
               f"CASE WHEN l.{c} IS DISTINCT FROM e.{c} THEN '{c}' END" for c in _CHANGING_COLUMNS)}) END AS changed_columns
    FROM later l LEFT JOIN earlier e ON l.order_id = e.order_id
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
"""

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH {_CURRENT_CTES}, sales AS (
    SELECT i.order_id, i.order_item_id, i.product_id, o.order_purchase_timestamp AS sold_at, i.price
    FROM (SELECT {_trim('order_id')} AS order_id, {_trim('order_item_id')} AS order_item_id,
                 {_trim('product_id')} AS product_id, {_amount('price')} AS price FROM latest_raw_order_items) i
    JOIN orders_clean o ON i.order_id = o.order_id
    WHERE i.price IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
)
SELECT *, lag(sold_at) OVER w AS previous_sold_at, lag(price) OVER w AS previous_price,
       price - lag(price) OVER w AS price_change
FROM sales WINDOW w AS (PARTITION BY product_id ORDER BY sold_at, order_id, order_item_id)
"""

ORDERS_IN_TRANSIT_SQL = f"""
WITH {_CURRENT_CTES}, sent AS (
    SELECT CAST(order_delivered_carrier_date AS DATE) AS handed, CAST(order_delivered_customer_date AS DATE) AS came
    FROM orders_clean WHERE order_delivered_carrier_date IS NOT NULL
      AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= order_delivered_carrier_date)
), days AS (
    SELECT CAST(unnest(generate_series(min(handed), max(greatest(handed, coalesce(came, handed))), INTERVAL 1 DAY)) AS DATE) AS day
    FROM sent
)
SELECT day, count(*) FILTER (WHERE handed = day) AS handed_over, count(*) FILTER (WHERE came = day) AS arrived,
       count(*) FILTER (WHERE handed <= day AND (came IS NULL OR came > day)) AS in_transit,
       count(*) FILTER (WHERE handed <= day AND came IS NULL) AS no_arrival_known
FROM days, sent GROUP BY day
"""

CUSTOMER_BUYING_SPELLS_SQL = f"""
WITH {_CURRENT_CTES}, known AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM dim_customers WHERE customer_id != '' AND customer_unique_id != ''
), placed AS (
    SELECT k.customer_unique_id, f.order_purchase_timestamp AS placed_at, f.total_revenue,
           lag(f.order_purchase_timestamp) OVER (PARTITION BY k.customer_unique_id ORDER BY f.order_purchase_timestamp) AS before
    FROM fact_orders f JOIN known k ON f.customer_id = k.customer_id WHERE f.order_purchase_timestamp IS NOT NULL
), numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR placed_at > before + INTERVAL 168 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_unique_id ORDER BY placed_at RANGE UNBOUNDED PRECEDING) AS spell
    FROM placed
), spells AS (
    SELECT customer_unique_id, min(placed_at) AS started_at, max(placed_at) AS ended_at, count(*) AS total_orders,
           CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue
    FROM numbered GROUP BY customer_unique_id, spell
)
SELECT *, CAST(CAST(started_at AS DATE) - CAST(lag(ended_at) OVER (PARTITION BY customer_unique_id ORDER BY started_at) AS DATE)
               AS INTEGER) AS days_since_previous
FROM spells
"""

CITY_SPELLING_VARIANTS_SQL = f"""
WITH names AS (
    SELECT upper({_trim('customer_state')}) AS customer_state, lower({_trim('customer_city')}) AS city,
           count(DISTINCT {_trim('customer_id')}) AS customers
    FROM raw_customers WHERE {_trim('customer_state')} != '' AND {_trim('customer_city')} != '' GROUP BY 1, 2
)
SELECT r.customer_state, r.city AS city_name, c.city AS suggested_name, r.customers, c.customers AS suggested_customers
FROM names r JOIN names c ON r.customer_state = c.customer_state AND r.city != c.city
WHERE (r.customers < c.customers OR (r.customers = c.customers AND c.city < r.city))
  AND abs(length(r.city) - length(c.city)) <= 1
  AND CASE WHEN length(r.city) = length(c.city)
      THEN len([i FOR i IN range(1, length(r.city) + 1) IF substring(r.city, i, 1) != substring(c.city, i, 1)]) = 1
      WHEN length(r.city) > length(c.city)
      THEN list_contains([substring(r.city, 1, i - 1) || substring(r.city, i + 1) FOR i IN range(1, length(r.city) + 1)], c.city)
      ELSE list_contains([substring(c.city, 1, i - 1) || substring(c.city, i + 1) FOR i IN range(1, length(c.city) + 1)], r.city)
      END
"""

ORDER_STATUS_HISTORY_SQL = f"""
WITH seen AS (
    SELECT {_trim('order_id')} AS order_id, extracted_at, max({_trim('order_status')}) AS order_status
    FROM raw_orders GROUP BY 1, 2
), compared AS (
    SELECT *, lag(order_status) OVER (PARTITION BY order_id ORDER BY extracted_at) AS earlier FROM seen
), periods AS (
    SELECT order_id, order_status, extracted_at AS valid_from,
           lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to
    FROM compared WHERE earlier IS DISTINCT FROM order_status
)
SELECT *, valid_to IS NULL AS is_current FROM periods
"""

_SOLD_LINES = """first_dates AS (
    SELECT order_id, min(CAST(order_purchase_timestamp AS DATE)) AS order_date FROM orders_clean GROUP BY 1
)"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH {WAREHOUSE_CTES}, {_SOLD_LINES}
SELECT CAST(year(d.order_date) AS INTEGER) AS year, CAST(month(d.order_date) AS INTEGER) AS month,
       p.product_category_name, count(*) AS total_items_sold,
       CAST(sum(i.price) AS DECIMAL(20,2)) AS total_product_revenue
FROM items_parsed i LEFT JOIN first_dates d ON i.order_id = d.order_id
LEFT JOIN dim_products p ON i.product_id = p.product_id GROUP BY 1, 2, 3
"""

SALES_CUBE_SQL = f"""
WITH {WAREHOUSE_CTES}, {_SOLD_LINES}, states AS (
    SELECT order_id, min(nullif(customer_state, '')) AS customer_state FROM fact_people GROUP BY 1
), categories AS (
    SELECT product_id, min(product_category_name) AS product_category_name FROM dim_products GROUP BY 1
), sold AS (
    SELECT i.*, CAST(date_trunc('month', d.order_date) AS DATE) AS sale_month, s.customer_state, c.product_category_name
    FROM items_parsed i LEFT JOIN first_dates d ON i.order_id = d.order_id
    LEFT JOIN states s ON i.order_id = s.order_id LEFT JOIN categories c ON i.product_id = c.product_id
)
SELECT sale_month, customer_state, product_category_name, grouping(sale_month) = 1 AS all_months,
       grouping(customer_state) = 1 AS all_states, grouping(product_category_name) = 1 AS all_categories,
       count(*) AS total_items, count(DISTINCT order_id) AS total_orders,
       CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS product_revenue,
       CAST(coalesce(sum(freight_value), 0) AS DECIMAL(28,2)) AS freight_revenue,
       CAST(coalesce(sum(price + freight_value), 0) AS DECIMAL(28,2)) AS total_revenue
FROM sold GROUP BY CUBE (sale_month, customer_state, product_category_name)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (
    SELECT DISTINCT {_trim('order_id')} AS order_id, {_trim('product_id')} AS product_id FROM raw_order_items
    WHERE {_trim('order_id')} != '' AND {_trim('product_id')} != ''
), sold AS (SELECT product_id, count(*) AS orders FROM bought GROUP BY 1)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS orders_together,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       CAST(count(*) * (SELECT count(DISTINCT order_id) FROM bought) AS DOUBLE)
       / CAST(any_value(x.orders) * any_value(y.orders) AS DOUBLE) AS lift
FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold x ON x.product_id = a.product_id JOIN sold y ON y.product_id = b.product_id GROUP BY 1, 2
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH {WAREHOUSE_CTES}, sold AS (
    SELECT product_id, count(*) AS items_sold, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS product_revenue
    FROM items_parsed GROUP BY 1
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY product_revenue DESC, product_id) AS revenue_rank,
           sum(product_revenue) OVER (ORDER BY product_revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS upto,
           sum(product_revenue) OVER () AS total
    FROM sold
)
SELECT product_id, items_sold, product_revenue, revenue_rank,
       CASE WHEN total != 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN (upto - product_revenue) * 100 < total * 80 THEN 'A'
            WHEN (upto - product_revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


def _malformed(table: str, columns: list[str], parse) -> list[str]:
    return [f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"count(*) FILTER (WHERE {_trim(c)} != '' AND ({parse(c)}) IS NULL) AS malformed_values FROM {table}"
            for c in columns]


STRICT_WAREHOUSE_BUILD_SQL = "SELECT *, sum(malformed_values) OVER () = 0 AS published FROM (" + " UNION ALL ".join([
    *_malformed("raw_orders", TIMESTAMP_COLUMNS, _ts),
    *_malformed("raw_order_items", ["price", "freight_value"], _amount),
    *_malformed("raw_products", ["product_name_length", "product_description_length", "product_photos_qty"], _count),
    *_malformed("raw_products", ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"], _amount),
]) + ")"

BUILD_WAREHOUSE_WITH_LAYOUT_SQL = f"WITH {WAREHOUSE_CTES} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, c in [
        ("dim_customers", "customer_id"), ("dim_customers", "customer_unique_id"), ("dim_products", "product_id"),
        ("dim_date", "date_key"), ("fact_orders", "order_id"), ("fact_orders", "customer_id"),
        ("fact_orders", "order_date"), ("fact_orders", "order_status"),
    ])

STREAM_ORDER_ROLLUP_SQL = ORDER_REVENUE_ROLLUP_SQL
STREAM_FACT_ORDERS_SQL = FACT_ORDERS_SQL
STREAM_MONTHLY_REVENUE_SQL = MONTHLY_REVENUE_SQL
STREAM_REVENUE_BY_STATUS_SQL = REVENUE_BY_STATUS_SQL
INCREMENTAL_FACT_REFRESH_SQL = FACT_ORDERS_SQL
FULL_REFRESH_RUN_SQL = QUALITY_REPORT_SQL


JOB_SQL: dict[str, str] = {
    "customer_personas": CUSTOMER_PERSONAS_SQL,
    "persona_summary": PERSONA_SUMMARY_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "write_fact_with_layout": WRITE_FACT_WITH_LAYOUT_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_date": DIM_DATE_SQL,
    "preview_calendar": PREVIEW_CALENDAR_SQL,
    "order_revenue_rollup": ORDER_REVENUE_ROLLUP_SQL,
    "order_revenue_rollup_untrimmed": ORDER_REVENUE_ROLLUP_UNTRIMMED_SQL,
    "fact_order_items": FACT_ORDER_ITEMS_SQL,
    "orders_with_customers": ORDERS_WITH_CUSTOMERS_SQL,
    "orders_with_dates": ORDERS_WITH_DATES_SQL,
    "items_with_products": ITEMS_WITH_PRODUCTS_SQL,
    "business_summary": BUSINESS_SUMMARY_SQL,
    "executive_summary": EXECUTIVE_SUMMARY_SQL,
    "revenue_totals": REVENUE_TOTALS_SQL,
    "average_order_value": AVERAGE_ORDER_VALUE_SQL,
    "delivered_aov": DELIVERED_AOV_SQL,
    "revenue_by_status": REVENUE_BY_STATUS_SQL,
    "aov_by_status": AOV_BY_STATUS_SQL,
    "delivered_split": DELIVERED_SPLIT_SQL,
    "aov_precision_check": AOV_PRECISION_CHECK_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "revenue_by_state": REVENUE_BY_STATE_SQL,
    "revenue_by_weekday": REVENUE_BY_WEEKDAY_SQL,
    "monthly_state_revenue": MONTHLY_STATE_REVENUE_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "category_revenue_all": CATEGORY_REVENUE_ALL_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "repeat_customer_rate": REPEAT_CUSTOMER_RATE_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "customer_rfm_all": CUSTOMER_RFM_ALL_SQL,
    "segment_counts": SEGMENT_COUNTS_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "reconcile_counts": RECONCILE_COUNTS_SQL,
    "duplicate_order_ids": DUPLICATE_ORDER_IDS_SQL,
    "duplicate_customer_ids": DUPLICATE_CUSTOMER_IDS_SQL,
    "duplicate_product_ids": DUPLICATE_PRODUCT_IDS_SQL,
    "product_null_profile": PRODUCT_NULL_PROFILE_SQL,
    "date_coverage": DATE_COVERAGE_SQL,
    "negative_revenue_orders": NEGATIVE_REVENUE_ORDERS_SQL,
    "missing_order_dates": MISSING_ORDER_DATES_SQL,
    "missing_customer_joins": MISSING_CUSTOMER_JOINS_SQL,
    "missing_date_joins": MISSING_DATE_JOINS_SQL,
    "raw_blank_profile": RAW_BLANK_PROFILE_SQL,
    "bad_timestamp_rows": BAD_TIMESTAMP_ROWS_SQL,
    "bad_amount_rows": BAD_AMOUNT_ROWS_SQL,
    "unknown_product_items": UNKNOWN_PRODUCT_ITEMS_SQL,
    "items_without_orders": ITEMS_WITHOUT_ORDERS_SQL,
    "build_warehouse": BUILD_WAREHOUSE_SQL,
    "delivery_performance": DELIVERY_PERFORMANCE_SQL,
    "seller_revenue": SELLER_REVENUE_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "ingest_raw_extracts": INGEST_RAW_EXTRACTS_SQL,
    "stream_order_rollup": STREAM_ORDER_ROLLUP_SQL,
    "stream_fact_orders": STREAM_FACT_ORDERS_SQL,
    "stream_monthly_revenue": STREAM_MONTHLY_REVENUE_SQL,
    "stream_revenue_by_status": STREAM_REVENUE_BY_STATUS_SQL,
    "incremental_fact_refresh": INCREMENTAL_FACT_REFRESH_SQL,
    "full_refresh_run": FULL_REFRESH_RUN_SQL,
    "current_fact_orders": CURRENT_FACT_ORDERS_SQL,
    "order_status_history": ORDER_STATUS_HISTORY_SQL,
    "order_change_feed": ORDER_CHANGE_FEED_SQL,
    "product_price_changes": PRODUCT_PRICE_CHANGES_SQL,
    "orders_in_transit": ORDERS_IN_TRANSIT_SQL,
    "city_spelling_variants": CITY_SPELLING_VARIANTS_SQL,
    "category_monthly_revenue": CATEGORY_MONTHLY_REVENUE_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "product_abc_classes": PRODUCT_ABC_CLASSES_SQL,
    "strict_warehouse_build": STRICT_WAREHOUSE_BUILD_SQL,
    "build_warehouse_with_layout": BUILD_WAREHOUSE_WITH_LAYOUT_SQL,
}
