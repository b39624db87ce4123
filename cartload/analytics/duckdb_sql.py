"""DuckDB reference queries for the exact analytics, run against the input tables."""

from cartload.duckdb_sql import CLEAN_LINES, rounded_ratio_sql, loyalty_segment_sql

_SHOPPERS_CTE = f"""shoppers AS (
    SELECT user_id, max(order_number) AS highest, {loyalty_segment_sql("highest")} AS segment
    FROM orders_fact GROUP BY user_id
)"""

_BASKETS_CTE = f"""{_SHOPPERS_CTE},
baskets AS (
    SELECT segment, user_id, order_id, order_number, count(*) AS basket_size
    FROM orders_fact JOIN shoppers USING (user_id) GROUP BY ALL
)"""

_PURCHASES_CTE = """visits AS (
    SELECT user_id, order_number, row_number() OVER history AS visit,
           sum(coalesce(max(days_since_prior_order)::DOUBLE, 0)) OVER history AS day,
           count(*) OVER (PARTITION BY user_id) AS user_visits
    FROM orders_fact GROUP BY user_id, order_number
    WINDOW history AS (PARTITION BY user_id ORDER BY order_number)
),
purchases AS (
    SELECT DISTINCT product_id, visits.* FROM orders_fact JOIN visits USING (user_id, order_number)
)"""

_ORDER_COUNT_SUBQUERY = "(SELECT count(DISTINCT order_id) FROM orders_fact)"

_LINKS_CTE = """members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM orders_fact)
),
links AS MATERIALIZED (
    SELECT one.product_id AS a, other.product_id AS b, one.orders AS orders_a,
           other.orders AS orders_b, count(*) AS together
    FROM members one JOIN members other USING (order_id)
    WHERE one.product_id <> other.product_id GROUP BY ALL HAVING together >= 3
)"""

_REORDER_PERCENT = rounded_ratio_sql("100 * sum(reordered)", "count(*)")


def _top_by_reorder_rate_sql(keys: str, lines_alias: str, reorders_alias: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT {keys}, count(*) AS {lines_alias}, sum(reordered)::BIGINT AS {reorders_alias},
               {_REORDER_PERCENT} AS reorder_rate_pct
        FROM orders_fact GROUP BY ALL
    )
    WHERE {lines_alias} >= 5 ORDER BY reorder_rate_pct DESC, {keys} NULLS LAST LIMIT 20
    """


def _count_orders_by_sql(key: str) -> str:
    distinct_orders_sql = f"SELECT DISTINCT {key}, order_id FROM orders_fact"
    return f"SELECT {key}, count(*) AS total_orders FROM ({distinct_orders_sql}) GROUP BY ALL"


AVG_DAYS_BETWEEN_ORDERS = """
SELECT sum(gap) / count(gap) AS avg_days_between_orders
FROM (SELECT days_since_prior_order::DOUBLE AS gap FROM orders_fact)
"""

AVG_BASKET_SIZE = f"SELECT count(*) / nullif({_ORDER_COUNT_SUBQUERY}, 0) AS avg_basket_size FROM orders_fact"

LOYALTY_SEGMENTS = f"""
WITH {_SHOPPERS_CTE} SELECT segment, count(*) AS total_users FROM shoppers GROUP BY ALL
"""

ORDERS_BY_DAY = _count_orders_by_sql("order_dow")

ORDERS_BY_HOUR = _count_orders_by_sql("order_hour_of_day")

TOP_DEPARTMENTS = """
SELECT department, count(*) AS total_orders, sum(lines)::BIGINT AS total_items
FROM (SELECT department, order_id, count(*) AS lines FROM orders_fact GROUP BY ALL)
WHERE department IS NOT NULL GROUP BY ALL
"""

TOP_PRODUCTS = """
SELECT product_name, count(*) AS total_purchases, count(*) FILTER (reordered = 1) AS total_reorder
FROM orders_fact GROUP BY ALL ORDER BY total_purchases DESC, product_name LIMIT 20
"""

PRODUCT_REORDER_RATE = _top_by_reorder_rate_sql(
    "product_name", "total_appearance", "total_reordered"
)

AISLE_PERFORMANCE = _top_by_reorder_rate_sql(
    "aisle, department", "total_items", "total_reorder"
)

PRODUCT_PAIRS = """
WITH items AS (
    SELECT order_id, product_id, product_name, count(*) AS copies FROM orders_fact GROUP BY ALL
),
pairs AS (
    SELECT low.product_name AS product_a, high.product_name AS product_b,
           sum(low.copies * high.copies)::BIGINT AS co_occurrence
    FROM items low JOIN items high USING (order_id)
    WHERE low.product_id < high.product_id GROUP BY ALL
)
SELECT * FROM pairs WHERE co_occurrence >= 3
ORDER BY co_occurrence DESC, product_a, product_b LIMIT 30
"""

BASKET_SIZE_BY_SEGMENT = f"""
WITH {_BASKETS_CTE}
SELECT segment, {rounded_ratio_sql("sum(basket_size)", "count(*)")} AS avg_basket_size,
       count(DISTINCT user_id) AS total_users
FROM baskets GROUP BY ALL
"""

USER_SUMMARY = f"""
WITH {_SHOPPERS_CTE},
favourites AS (
    SELECT user_id, first(department ORDER BY lines DESC, department) AS top_department
    FROM (SELECT user_id, department, count(*) AS lines FROM orders_fact GROUP BY ALL)
    WHERE department IS NOT NULL GROUP BY ALL
)
SELECT user_id, count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS product_count, count(*) AS line_count,
       line_count / order_count AS avg_basket_size, avg(reordered) AS reorder_rate,
       highest AS max_order_number, segment, top_department
FROM orders_fact JOIN shoppers USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY user_id, highest, segment, top_department
"""

REORDER_REMINDERS = """
WITH placed AS (
    SELECT user_id, max(days_since_prior_order)::DOUBLE AS gap, min(order_hour_of_day) AS slot,
           count(*) OVER (PARTITION BY user_id, min(order_hour_of_day)) AS slot_orders
    FROM orders_fact GROUP BY user_id, order_id
)
SELECT user_id, count(gap) AS gap_count, median(gap) AS median_gap,
       greatest(floor(median_gap) - 1, 0)::INT AS remind_after_days,
       first(slot ORDER BY slot_orders DESC, slot) AS usual_hour
FROM placed GROUP BY user_id HAVING gap_count > 0
"""

SUBSCRIPTION_CANDIDATES = f"""
WITH {_PURCHASES_CTE},
starts AS (
    SELECT *, if(lag(visit) OVER bought = visit - 1, NULL, visit) AS streak_start FROM purchases
    WINDOW bought AS (PARTITION BY user_id, product_id ORDER BY visit)
),
streaks AS (
    SELECT *, visit + 1 - max(streak_start) OVER bought AS streak FROM starts
    WINDOW bought AS (PARTITION BY user_id, product_id ORDER BY visit)
)
SELECT user_id, product_id, user_visits, count(*) AS product_visits, max(streak) AS longest_streak,
       max(if(visit = user_visits, streak, 0)) AS current_streak
FROM streaks GROUP BY ALL HAVING longest_streak >= 3
"""

PRODUCT_REPURCHASE_INTERVAL = f"""
WITH {_PURCHASES_CTE},
intervals AS (
    SELECT *, day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY visit) AS waited
    FROM purchases QUALIFY waited IS NOT NULL
)
SELECT product_id, count(*) AS interval_count, count(DISTINCT user_id) AS repeat_buyers,
       avg(waited) AS mean_days, median(waited) AS median_days
FROM intervals GROUP BY ALL HAVING interval_count >= 5
"""

BASKET_TREND_BY_ORDER_NUMBER = """
WITH visits AS (
    SELECT user_id, order_number, list(DISTINCT product_id) AS products,
           count(DISTINCT product_id) FILTER (reordered = 1) AS reorders
    FROM orders_fact GROUP BY ALL
)
SELECT least(this.order_number, 100) AS stage, count(*) AS visit_count,
       avg(len(this.products)) AS avg_products,
       sum(this.reorders) / sum(len(this.products)) AS reorder_share,
       sum(len(list_intersect(this.products, previous.products)))
           / sum(len(this.products)) FILTER (previous.user_id IS NOT NULL) AS carryover_share
FROM visits this LEFT JOIN visits previous
    ON previous.user_id = this.user_id AND previous.order_number = this.order_number - 1
GROUP BY stage
"""

BASKET_SIZE_DISTRIBUTION = f"""
WITH {_BASKETS_CTE}
SELECT segment, basket_size, count(*) AS basket_count, max(share) AS share_at_least
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY segment ORDER BY basket_size DESC) AS share
    FROM baskets
)
GROUP BY ALL
"""

SEGMENT_DEPARTMENT_MIX = f"""
WITH {_SHOPPERS_CTE},
lines AS (
    SELECT segment, department, user_id, count(*) OVER (PARTITION BY segment) AS segment_lines,
           count(*) OVER (PARTITION BY department) / count(*) OVER () AS overall_share
    FROM orders_fact JOIN shoppers USING (user_id) WHERE department IS NOT NULL
)
SELECT segment, department, count(*) AS total_items, count(DISTINCT user_id) AS total_users,
       count(*) / max(segment_lines) AS segment_share, segment_share / max(overall_share) AS lift
FROM lines GROUP BY segment, department
"""

RETENTION_CURVE = f"""
WITH {_SHOPPERS_CTE},
curve AS (
    SELECT highest AS order_number, count(*) AS users_stopped,
           sum(count(*)) OVER (ORDER BY highest DESC)::BIGINT AS users_reached
    FROM shoppers GROUP BY highest
)
SELECT *, users_reached / (SELECT count(*) FROM shoppers) AS reach_rate,
       (users_reached - users_stopped) / users_reached AS continue_rate
FROM curve
"""

FIRST_BASKET_RETENTION = f"""
WITH {_SHOPPERS_CTE},
first_baskets AS (
    SELECT DISTINCT user_id, product_id, highest > 5 AS stayed
    FROM orders_fact JOIN shoppers USING (user_id) WHERE order_number = 1
),
newcomers AS (SELECT DISTINCT user_id, stayed FROM first_baskets)
SELECT product_id, count(*) AS new_shoppers, count(*) FILTER (stayed) AS became_regular,
       became_regular / new_shoppers AS stay_rate,
       stay_rate / (SELECT nullif(avg(stayed::INT), 0) FROM newcomers) AS lift
FROM first_baskets GROUP BY product_id HAVING count(*) >= 5
"""

SEGMENT_MIGRATION = f"""
WITH {_SHOPPERS_CTE}, {CLEAN_LINES},
arrived AS (SELECT user_id, max(order_number) AS newest FROM clean GROUP BY ALL)
SELECT coalesce(segment, 'Unseen') AS segment_before,
       {loyalty_segment_sql("greatest(highest, newest)")} AS segment_after, count(*) AS total_users
FROM shoppers FULL JOIN arrived USING (user_id) GROUP BY ALL
"""

DAY_HOUR_HEATMAP = """
WITH week AS (
    SELECT (slot // 24)::INT AS order_dow, (slot % 24)::INT AS order_hour_of_day
    FROM range(168) slots(slot)
),
demand AS (
    SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT user_id) AS total_users, count(order_id) AS total_items
    FROM week LEFT JOIN orders_fact USING (order_dow, order_hour_of_day) GROUP BY ALL
)
SELECT *, total_orders = greatest(max(total_orders) OVER (PARTITION BY order_dow), 1) AS is_day_peak
FROM demand
"""

CATEGORY_ROLLUP = f"""
SELECT ['aisle', 'department', 'total'][1 + grouping(department) + grouping(aisle)] AS level,
       department, aisle, count(*) AS total_items, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT user_id) AS total_users, {_REORDER_PERCENT} AS reorder_rate_pct
FROM orders_fact GROUP BY ROLLUP (department, aisle) HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_AISLE = """
SELECT aisle_id, (row_number() OVER ranking)::INT AS rank, product_id, total_purchases,
       sum(total_purchases) OVER ranking / sum(total_purchases) OVER (PARTITION BY aisle_id)
           AS cumulative_share
FROM (SELECT aisle_id, product_id, count(*) AS total_purchases FROM orders_fact GROUP BY ALL)
WINDOW ranking AS (PARTITION BY aisle_id ORDER BY total_purchases DESC, product_id)
QUALIFY rank <= 20
"""

PRODUCT_STOCK_CLASSES = """
SELECT product_id, row_number() OVER ranking AS rank, total_purchases,
       sum(total_purchases) OVER ranking / sum(total_purchases) OVER () AS cumulative_share,
       CASE WHEN 100 * (sum(total_purchases) OVER ranking - total_purchases)
                 < 80 * sum(total_purchases) OVER () THEN 'A'
            WHEN 100 * (sum(total_purchases) OVER ranking - total_purchases)
                 < 95 * sum(total_purchases) OVER () THEN 'B'
            ELSE 'C' END AS stock_class
FROM (SELECT product_id, count(*) AS total_purchases FROM orders_fact GROUP BY ALL)
WINDOW ranking AS (ORDER BY total_purchases DESC, product_id)
"""

DEMAND_SPIKES = f"""
WITH {CLEAN_LINES},
sales AS (SELECT batch_id, product_id, count(DISTINCT order_id) AS orders FROM clean GROUP BY ALL),
expectations AS (
    SELECT *, (sum(orders) OVER product - orders + 1)
              / nullif(sum(orders) OVER () - sum(orders) OVER batch, 0)
              * sum(orders) OVER batch AS expected_orders
    FROM sales WINDOW product AS (PARTITION BY product_id), batch AS (PARTITION BY batch_id)
)
SELECT *, orders / expected_orders AS lift,
       (orders - expected_orders) / sqrt(expected_orders) AS deviations
FROM expectations WHERE orders >= 8 AND lift >= 2 AND deviations >= 5
"""

PRODUCT_ASSOCIATION_RULES = f"""
WITH {_LINKS_CTE}
SELECT a AS antecedent_id, b AS consequent_id, together AS pair_orders,
       together / {_ORDER_COUNT_SUBQUERY} AS support, together / orders_a AS confidence,
       (together / orders_a) / (orders_b / {_ORDER_COUNT_SUBQUERY}) AS lift
FROM links WHERE 10 * together >= orders_a
"""

BOUGHT_TOGETHER = f"""
WITH {_LINKS_CTE}
SELECT a AS product_id,
       row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b)::INT AS rank,
       b AS companion_id, together AS pair_orders, similarity
FROM (SELECT *, together / (orders_a + orders_b - together) AS similarity FROM links)
QUALIFY rank <= 5
"""

AISLE_AFFINITY = f"""
WITH stops AS (
    SELECT order_id, aisle_id, min(add_to_cart_order) AS place,
           count(*) OVER (PARTITION BY aisle_id) AS orders
    FROM orders_fact GROUP BY order_id, aisle_id
),
pairs AS (
    SELECT low.aisle_id AS aisle_a, high.aisle_id AS aisle_b, count(*) AS pair_orders,
           low.orders AS orders_a, high.orders AS orders_b,
           count(*) FILTER (low.place < high.place) AS a_first_orders
    FROM stops low JOIN stops high USING (order_id) WHERE low.aisle_id < high.aisle_id GROUP BY ALL
)
SELECT *, pair_orders * {_ORDER_COUNT_SUBQUERY} / (orders_a * orders_b) AS lift
FROM pairs WHERE pair_orders >= 3
"""

FREQUENT_BUNDLES = f"""
WITH RECURSIVE members AS (
    SELECT * FROM (SELECT DISTINCT order_id, product_id FROM orders_fact)
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(20, {_ORDER_COUNT_SUBQUERY} / 500)
),
held AS (
    SELECT order_id, [product_id] AS products FROM members
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM held JOIN members USING (order_id) WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= greatest(20, {_ORDER_COUNT_SUBQUERY} / 500)
)
SELECT array_to_string(products, ',') AS bundle, len(products)::INT AS bundle_size,
       count(*) AS order_count, count(*) / {_ORDER_COUNT_SUBQUERY} AS support
FROM held WHERE len(products) > 1 GROUP BY products
"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE {_LINKS_CTE},
strong AS (SELECT a, b FROM links WHERE 10 * together >= orders_a + orders_b - together),
reachable AS (
    SELECT DISTINCT product_id, product_id AS a FROM orders_fact
    UNION
    SELECT product_id, b FROM reachable JOIN strong USING (a)
)
SELECT product_id, min(a) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM strong WHERE strong.a = product_id) AS link_count
FROM reachable GROUP BY product_id
"""

_PAGERANK_STEPS = ", ".join(f"""step_{iteration + 1} AS MATERIALIZED (
        SELECT b AS a, 0.15 / (SELECT count(*) FROM nodes)
                       + 0.85 * sum(score * together / total_weight) AS score
        FROM step_{iteration} JOIN nodes USING (a) JOIN links USING (a) GROUP BY b
    )""" for iteration in range(20))

PRODUCT_CENTRALITY = f"""
WITH {_LINKS_CTE},
nodes AS MATERIALIZED (
    SELECT a, count(*) AS link_count, sum(together)::BIGINT AS total_weight FROM links GROUP BY a
),
step_0 AS (SELECT a, 1 / count(*) OVER () AS score FROM nodes),
{_PAGERANK_STEPS}
SELECT a AS product_id, link_count, total_weight, score FROM nodes JOIN step_20 USING (a)
"""
