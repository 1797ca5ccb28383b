"""Jobs answering sales and delivery questions from staged exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import analytics as a
from emporium.plans import dimensions as dims
from emporium.plans import star
from emporium.jobs.sql_fragments import key_date, percent as pct, present, quotient, sold, ts, with_categories, with_star
from emporium.sources import read_exports


def _t(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_exports(spark, source_dir)


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per month of 2017-01 to 2018-08 with previous month and changes."""
    t = _t(spark, source_dir)
    return a.monthly_sales(star.sold(star.item_facts(t)), dims.dim_date(spark))


def top_categories_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five English categories by sales per purchase year, with ties."""
    t = _t(spark, source_dir)
    return a.top_categories_by_year(star.sold(star.item_facts(t)), dims.dim_date(spark))


def top_sellers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten sellers by sales per purchase year, with ties."""
    t = _t(spark, source_dir)
    return a.top_sellers_by_year(star.sold(star.item_facts(t, with_sellers=False)), dims.dim_date(spark), t["sellers"])


def late_delivery_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders delivered after their estimated day, all statuses."""
    return a.late_delivery_rate(star.item_facts(_t(spark, source_dir)))


def late_rate_by_seller_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery rate of orders per seller state."""
    return a.late_rate_by_seller_state(star.item_facts(_t(spark, source_dir)))


def multi_location_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People seen in more than one city or state."""
    return a.multi_location_customers(read_exports(spark, source_dir, ["buyers"])["buyers"])


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and orders per ISO weekday."""
    t = _t(spark, source_dir)
    return a.sales_by_weekday(star.sold(star.item_facts(t)), dims.dim_date(spark))


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery reliability per seller."""
    t = read_exports(spark, source_dir, ["order_items", "shop_orders"])
    return a.seller_delivery_performance(t["order_items"], t["shop_orders"])


def delivery_days_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery days per delivery state."""
    t = read_exports(spark, source_dir, ["shop_orders", "buyers"])
    return a.delivery_days_by_state(t["shop_orders"], t["buyers"])


def category_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per English category with previous month and change."""
    return a.category_monthly_sales(star.sold(star.item_facts(_t(spark, source_dir))))


def customer_rfm_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person as of 2018-10-01."""
    return a.customer_rfm_summary(star.sold(star.item_facts(_t(spark, source_dir))))


def approval_lag_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean hours from purchase to approval per purchase month."""
    return a.approval_lag_by_month(read_exports(spark, source_dir, ["shop_orders"])["shop_orders"])


def category_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders holding both categories, per category pair."""
    return a.category_pair_counts(star.sold(star.item_facts(_t(spark, source_dir))))


def seller_to_customer_state_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales flows from seller state to customer state."""
    t = _t(spark, source_dir)
    return a.seller_to_customer_state_sales(star.sold(star.item_facts(t)), star.customer_states(t))


def new_sellers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers making their first sale per month."""
    t = _t(spark, source_dir)
    return a.new_sellers_by_month(star.sold(star.item_facts(t, with_sellers=False)), t["sellers"])


def reorder_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between a person's consecutive orders."""
    t = read_exports(spark, source_dir, ["shop_orders", "buyers"])
    return a.reorder_intervals(t["shop_orders"], t["buyers"])


def order_payment_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose paid total differs from their item total."""
    t = _t(spark, source_dir)
    return a.order_payment_mismatch(star.item_facts(t), star.payment_facts(t))


def monthly_sales_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per purchase month and the person's current state."""
    t = _t(spark, source_dir)
    return a.monthly_sales_by_state(star.sold(star.item_facts(t)), star.customer_states(t))


def sales_by_category_and_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per purchase month, English category and the person's current state."""
    t = _t(spark, source_dir)
    return a.sales_by_category_and_state(star.sold(star.item_facts(t)), star.customer_states(t))


def payment_delay_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from purchase to approval per payment type."""
    t = read_exports(spark, source_dir, ["order_payments", "shop_orders"])
    return a.payment_delay_by_type(t["order_payments"], t["shop_orders"])


def late_deliveries_by_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late orders per purchase month, by seller's handover and transport."""
    t = read_exports(spark, source_dir, ["shop_orders", "order_items"])
    return a.late_deliveries_by_cause(t["shop_orders"], t["order_items"])


def year_to_date_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with a year-to-date running total."""
    return a.year_to_date_sales(star.sold(star.item_facts(_t(spark, source_dir))))


def average_order_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, sales and average order value per purchase month."""
    return a.average_order_value_by_month(star.sold(star.item_facts(_t(spark, source_dir))))


def order_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase month and status."""
    return a.order_status_by_month(read_exports(spark, source_dir, ["shop_orders"])["shop_orders"])


def payment_type_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment type mix per purchase month."""
    return a.payment_type_mix_by_month(star.payment_facts(_t(spark, source_dir)))


def installments_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments by number of instalments."""
    return a.installments_profile(star.payment_facts(_t(spark, source_dir)))


def seller_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, orders, sales and freight per seller and month."""
    t = _t(spark, source_dir)
    return a.seller_monthly_revenue(star.sold(star.item_facts(t, with_sellers=False)), t["sellers"])


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight's share of the amount charged per English category."""
    return a.freight_share_by_category(star.sold(star.item_facts(_t(spark, source_dir))))


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of people with more than one order."""
    t = read_exports(spark, source_dir, ["shop_orders", "buyers"])
    return a.repeat_customer_rate(t["shop_orders"], t["buyers"])


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """People active per month since their first purchase month, by cohort."""
    t = read_exports(spark, source_dir, ["shop_orders", "buyers"])
    return a.customer_cohort_retention(t["shop_orders"], t["buyers"])


# Reference statements of the results above, in DuckDB SQL over the staged
# tables registered as views under their own names.
_TOP_BY_YEAR = """
  WITH totals AS (SELECT c.year, r.{col} AS g, CAST(sum(r.price) AS DECIMAL(38,2)) AS sales
                  FROM {rows} r JOIN calendar c ON r.purchase_date_key = c.date_key
                  WHERE {cond} GROUP BY 1, 2),
  ranked AS (SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY sales DESC NULLS FIRST) AS position FROM totals)
  SELECT CAST(year AS INTEGER), g, sales, CAST(position AS INTEGER) FROM ranked WHERE position <= {n}"""

TOP_CATEGORIES_BY_YEAR_SQL = with_categories(_TOP_BY_YEAR.format(rows="named_items", col="product_category_name_english", cond=sold("r"), n=5))
TOP_SELLERS_BY_YEAR_SQL = with_star(_TOP_BY_YEAR.format(rows="item_rows", col="seller_id", cond=sold("r"), n=10))

LATE_DELIVERY_RATE_SQL = with_star(f"""
  WITH o AS (SELECT order_id, max(delivered_date_key) d, max(estimated_delivery_date_key) e FROM item_rows GROUP BY 1),
  c AS (SELECT count(*) AS n, count(*) FILTER (WHERE d > e) AS late FROM o WHERE d IS NOT NULL AND e IS NOT NULL)
  SELECT n, late, {pct('late', 'n')} FROM c""")

LATE_RATE_BY_SELLER_STATE_SQL = with_star(f"""
  WITH o AS (SELECT order_id, seller_state, max(delivered_date_key) d, max(estimated_delivery_date_key) e
             FROM item_rows GROUP BY 1, 2),
  c AS (SELECT seller_state, count(*) AS n, count(*) FILTER (WHERE d > e) AS late FROM o
        WHERE d IS NOT NULL AND e IS NOT NULL GROUP BY 1)
  SELECT seller_state, n, late, {pct('late', 'n')} FROM c""")

MULTI_LOCATION_CUSTOMERS_SQL = """
SELECT customer_unique_id, count(DISTINCT customer_city), count(DISTINCT customer_state)
FROM buyers GROUP BY 1
HAVING count(DISTINCT customer_city) > 1 OR count(DISTINCT customer_state) > 1
"""

SALES_BY_WEEKDAY_SQL = with_star(f"""
  SELECT c.day_of_week, c.day_name, c.is_weekend, count(DISTINCT r.order_id), count(*), CAST(sum(r.price) AS DECIMAL(38,2))
  FROM item_rows r JOIN calendar c ON r.purchase_date_key = c.date_key WHERE {sold('r')} GROUP BY 1, 2, 3""")

_DELIVERED = f"""
  SELECT order_id, customer_id, CAST({ts('order_purchase_timestamp')} AS DATE) AS p,
         CAST({ts('order_delivered_customer_date')} AS DATE) AS d, CAST({ts('order_estimated_delivery_date')} AS DATE) AS e
  FROM shop_orders WHERE order_status = 'delivered' AND {present('order_purchase_timestamp')}
    AND {present('order_delivered_customer_date')}"""

SELLER_DELIVERY_PERFORMANCE_SQL = f"""
WITH dl AS ({_DELIVERED} AND {present('order_estimated_delivery_date')}),
pairs AS (SELECT DISTINCT seller_id, order_id FROM order_items),
j AS (SELECT pairs.seller_id, dl.* FROM pairs JOIN dl USING (order_id)),
c AS (SELECT seller_id, count(*) AS n, count(*) FILTER (WHERE d > e) AS late, avg(d - p) AS days FROM j GROUP BY 1)
SELECT seller_id, n, late, {pct('late', 'n')}, CAST(days AS DOUBLE) FROM c
"""

DELIVERY_DAYS_BY_STATE_SQL = f"""
WITH dl AS ({_DELIVERED})
SELECT b.customer_state, count(*), CAST(avg(d - p) AS DOUBLE), CAST(max(d - p) AS INTEGER)
FROM dl JOIN buyers b USING (customer_id) GROUP BY 1
"""

CATEGORY_MONTHLY_SALES_SQL = with_categories(f"""
  WITH t AS (SELECT product_category_name_english AS category, date_trunc('month', {key_date('purchase_date_key')})::DATE AS month,
                    sum(price) AS sales
             FROM named_items WHERE {sold()} AND purchase_date_key IS NOT NULL GROUP BY 1, 2),
  b AS (SELECT min(month) lo, max(month) hi FROM t),
  spine AS (SELECT DISTINCT t.category, g.m::DATE AS month FROM t, b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) g(m)),
  f AS (SELECT s.category, s.month, COALESCE(t.sales, 0) AS sales FROM spine s LEFT JOIN t USING (category, month)),
  l AS (SELECT *, lag(sales) OVER (PARTITION BY category ORDER BY month) AS prev FROM f)
  SELECT category, month, CAST(sales AS DECIMAL(38,2)), CAST(prev AS DECIMAL(38,2)), {pct('sales - prev', 'prev')} FROM l""")

CUSTOMER_RFM_SUMMARY_SQL = with_star(f"""
  SELECT customer_unique_id, CAST(DATE '2018-10-01' - {key_date('max(purchase_date_key)')} AS INTEGER),
         count(DISTINCT order_id), CAST(sum(price) AS DECIMAL(38,2))
  FROM item_rows WHERE {sold()} AND purchase_date_key IS NOT NULL GROUP BY 1""")

APPROVAL_LAG_BY_MONTH_SQL = f"""
SELECT date_trunc('month', {ts('order_purchase_timestamp')})::DATE, count(*),
       avg(epoch_us({ts('order_approved_at')}) - epoch_us({ts('order_purchase_timestamp')})) / 3600000000.0
FROM shop_orders WHERE {present('order_purchase_timestamp')} AND {present('order_approved_at')} GROUP BY 1
"""

CATEGORY_PAIR_COUNTS_SQL = with_categories(f"""
  WITH oc AS (SELECT DISTINCT order_id, product_category_name_english AS c FROM named_items WHERE {sold()})
  SELECT a.c, b.c, count(*) FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.c < b.c GROUP BY 1, 2""")

SELLER_TO_CUSTOMER_STATE_SALES_SQL = with_star(f"""
  SELECT r.seller_state, l.customer_state, count(*), CAST(sum(r.price) AS DECIMAL(38,2))
  FROM item_rows r JOIN customer_locs l USING (customer_unique_id) WHERE {sold('r')} GROUP BY 1, 2""")

NEW_SELLERS_BY_MONTH_SQL = with_star(f"""
  WITH f AS (SELECT seller_id, min(purchase_date_key) k FROM item_rows
             WHERE {sold()} AND purchase_date_key IS NOT NULL GROUP BY 1)
  SELECT date_trunc('month', {key_date('k')})::DATE, count(*) FROM f GROUP BY 1""")

REORDER_INTERVALS_SQL = f"""
WITH o AS (SELECT b.customer_unique_id u, o.order_id, {ts('o.order_purchase_timestamp')} t
           FROM shop_orders o JOIN buyers b USING (customer_id) WHERE {present('o.order_purchase_timestamp')}),
g AS (SELECT CAST(t AS DATE) - CAST(lag(t) OVER (PARTITION BY u ORDER BY t, order_id) AS DATE) AS d FROM o)
SELECT CAST(d AS INTEGER), count(*) FROM g WHERE d IS NOT NULL GROUP BY 1
"""

ORDER_PAYMENT_MISMATCH_SQL = with_star("""
  WITH i AS (SELECT order_id, sum(COALESCE(price, 0) + COALESCE(freight_value, 0)) it FROM item_rows GROUP BY 1),
  p AS (SELECT order_id, sum(COALESCE(payment_value, 0)) pt FROM payment_rows GROUP BY 1),
  j AS (SELECT COALESCE(i.order_id, p.order_id) order_id, CAST(COALESCE(it, 0) AS DECIMAL(38,2)) it,
               CAST(COALESCE(pt, 0) AS DECIMAL(38,2)) pt FROM i FULL OUTER JOIN p ON i.order_id = p.order_id)
  SELECT order_id, it, pt, CAST(pt - it AS DECIMAL(38,2)) FROM j WHERE it <> pt""")

MONTHLY_SALES_BY_STATE_SQL = with_star(f"""
  SELECT date_trunc('month', {key_date('r.purchase_date_key')})::DATE, l.customer_state, count(*), CAST(sum(r.price) AS DECIMAL(38,2))
  FROM item_rows r JOIN customer_locs l USING (customer_unique_id)
  WHERE {sold('r')} AND r.purchase_date_key IS NOT NULL GROUP BY 1, 2""")

YEAR_TO_DATE_SALES_SQL = with_star(f"""
  WITH t AS (SELECT date_trunc('month', {key_date('purchase_date_key')})::DATE AS month, sum(price) AS sales
             FROM item_rows WHERE {sold()} AND purchase_date_key IS NOT NULL GROUP BY 1),
  s AS (SELECT g.m::DATE AS month FROM (SELECT min(month) lo, max(month) hi FROM t) b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) g(m)),
  f AS (SELECT s.month, COALESCE(t.sales, 0) sales FROM s LEFT JOIN t USING (month))
  SELECT month, CAST(sales AS DECIMAL(38,2)),
         CAST(sum(sales) OVER (PARTITION BY year(month) ORDER BY month) AS DECIMAL(38,2)) FROM f""")

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = with_star(f"""
  WITH a AS (SELECT date_trunc('month', {key_date('purchase_date_key')})::DATE AS month, count(DISTINCT order_id) n,
                    CAST(sum(price) AS DECIMAL(38,2)) s
             FROM item_rows WHERE {sold()} AND purchase_date_key IS NOT NULL GROUP BY 1)
  SELECT month, n, s, {quotient('s', 'n')} FROM a""")

ORDER_STATUS_BY_MONTH_SQL = f"""
SELECT date_trunc('month', {ts('order_purchase_timestamp')})::DATE, order_status, count(*) FROM shop_orders GROUP BY 1, 2
"""

PAYMENT_TYPE_MIX_BY_MONTH_SQL = with_star(f"""
  WITH a AS (SELECT date_trunc('month', {key_date('purchase_date_key')})::DATE AS month, payment_type, count(*) n,
                    CAST(sum(payment_value) AS DECIMAL(38,2)) v
             FROM payment_rows WHERE purchase_date_key IS NOT NULL GROUP BY 1, 2),
  b AS (SELECT *, sum(v) OVER (PARTITION BY month) AS total FROM a)
  SELECT month, payment_type, n, v, {pct('v', 'total')} FROM b""")

INSTALLMENTS_PROFILE_SQL = with_star(f"""
  WITH a AS (SELECT payment_installments, count(*) n, CAST(sum(payment_value) AS DECIMAL(38,2)) v FROM payment_rows GROUP BY 1)
  SELECT payment_installments, n, v, {quotient('v', 'n')} FROM a""")

SELLER_MONTHLY_REVENUE_SQL = with_star(f"""
  SELECT seller_id, date_trunc('month', {key_date('purchase_date_key')})::DATE, count(*), count(DISTINCT order_id),
         CAST(sum(price) AS DECIMAL(38,2)), CAST(sum(freight_value) AS DECIMAL(38,2))
  FROM item_rows WHERE {sold()} AND purchase_date_key IS NOT NULL GROUP BY 1, 2""")

FREIGHT_SHARE_BY_CATEGORY_SQL = with_categories(f"""
  WITH a AS (SELECT product_category_name_english c, CAST(COALESCE(sum(price), 0) AS DECIMAL(38,2)) s,
                    CAST(COALESCE(sum(freight_value), 0) AS DECIMAL(38,2)) f FROM named_items WHERE {sold()} GROUP BY 1)
  SELECT c, s, f, {pct('f', 's + f')} FROM a""")

REPEAT_CUSTOMER_RATE_SQL = f"""
WITH p AS (SELECT b.customer_unique_id, count(DISTINCT o.order_id) n FROM shop_orders o JOIN buyers b USING (customer_id) GROUP BY 1),
a AS (SELECT count(*) people, count(*) FILTER (WHERE n >= 2) rp FROM p)
SELECT people, rp, {pct('rp', 'people')} FROM a
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH k AS (SELECT b.customer_unique_id u, date_trunc('month', {ts('o.order_purchase_timestamp')})::DATE m
           FROM shop_orders o JOIN buyers b USING (customer_id)
           WHERE {sold('o')} AND {present('o.order_purchase_timestamp')}),
c AS (SELECT u, min(m) cm FROM k GROUP BY 1)
SELECT c.cm, CAST((year(k.m) - year(c.cm)) * 12 + month(k.m) - month(c.cm) AS INTEGER), count(DISTINCT k.u)
FROM k JOIN c USING (u) GROUP BY 1, 2
"""


def approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct people ordering per purchase month."""
    t = read_exports(spark, source_dir, ["shop_orders", "buyers"])
    return a.approx_distinct_buyers_by_month(t["shop_orders"], t["buyers"])


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days."""
    return a.approx_delivery_days_quantiles(read_exports(spark, source_dir, ["shop_orders"])["shop_orders"])


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty products with the most item rows."""
    return a.approx_top_products(read_exports(spark, source_dir, ["order_items"])["order_items"])


def delivery_days_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of delivery days on estimated lead time and order freight."""
    t = read_exports(spark, source_dir, ["shop_orders", "order_items"])
    return a.delivery_days_regression(t["shop_orders"], t["order_items"])

LATE_DELIVERIES_BY_CAUSE_SQL = f"""
WITH limits AS (SELECT order_id, max({ts('shipping_limit_date')})::DATE AS handover_limit FROM order_items GROUP BY order_id),
times AS (
  SELECT order_id, {ts('order_purchase_timestamp')} AS bought, {ts('order_delivered_carrier_date')}::DATE AS handed_over,
         {ts('order_delivered_customer_date')}::DATE AS arrived, {ts('order_estimated_delivery_date')}::DATE AS promised
  FROM shop_orders),
causes AS (
  SELECT date_trunc('month', bought)::DATE AS month,
         CASE WHEN arrived <= promised THEN 'none' WHEN handed_over IS NULL OR handover_limit IS NULL THEN 'unknown'
              WHEN handed_over > handover_limit THEN 'handover' ELSE 'transport' END AS cause
  FROM times JOIN limits USING (order_id) WHERE bought IS NOT NULL AND arrived IS NOT NULL AND promised IS NOT NULL)
SELECT month, count(*), count(*) FILTER (cause <> 'none'), count(*) FILTER (cause = 'handover'),
       count(*) FILTER (cause = 'transport'), count(*) FILTER (cause = 'unknown')
FROM causes GROUP BY month
"""
