"""Sales and delivery analyses over the star's rows.

Every function takes DataFrames and returns a DataFrame; none collects.
Money sums are exact decimals; ratios are rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import date_key_to_date, local_timestamp, missing_to_null, month_start, percent, rounded_quotient
from emporium.functions.text import is_missing
from emporium.operators import consecutive_pairs, fill_gaps, period_spine, previous_period, reduce_grain, top_n_with_ties

MONEY = "decimal(38,2)"


def _purchase_month(key: str = "purchase_date_key") -> Column:
    return F.trunc(date_key_to_date(F.col(key)), "month")


def _month_range(df: DataFrame, month_col: str = "month") -> DataFrame:
    """Every month from the first to the last month present, as ``month``."""
    bounds = df.agg(F.min(month_col).alias("_lo"), F.max(month_col).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month")
    )


def monthly_sales(rows: DataFrame, calendar: DataFrame, start: str = "2017-01-01", end: str = "2018-08-31") -> DataFrame:
    """Sales for every month in [start, end] with previous month and changes.

    ``rows`` are sold item rows.  The range is applied before the previous
    month is looked up, so the first month has no previous value.  Empty
    months show zero; the calendar supplies every month of the range.  Rows
    of a stored fact carry ``purchase_month``, its partition column; the
    range is then also applied to it, so only the months in range are read.
    """
    lo = int(start.replace("-", ""))
    hi = int(end.replace("-", ""))
    # The calendar is one row per day of a fixed range: small enough to broadcast.
    days = F.broadcast(calendar.select(F.col("date_key").alias("purchase_date_key"), "full_date"))
    if "purchase_month" in rows.columns:
        rows = rows.where(
            F.col("purchase_month").between(F.trunc(F.lit(start).cast("date"), "month"), F.lit(end).cast("date"))
        )
    in_range = rows.where(F.col("purchase_date_key").between(lo, hi)).join(days, "purchase_date_key")
    totals = in_range.groupBy(F.trunc("full_date", "month").alias("month")).agg(F.sum("price").alias("sales"))
    spine = period_spine(calendar, "full_date", start, end)
    filled = fill_gaps(spine, totals, ["month"], {"sales": F.lit(0).cast(MONEY)})
    with_prev = previous_period(filled, "month", "sales", "previous_sales")
    change = F.col("sales") - F.col("previous_sales")
    return with_prev.select(
        "month",
        F.col("sales").cast(MONEY).alias("sales"),
        F.col("previous_sales").cast(MONEY).alias("previous_sales"),
        change.cast(MONEY).alias("change"),
        percent(change, F.col("previous_sales")).alias("change_pct"),
    ).orderBy("month")


def of_sellers(df: DataFrame, sellers: DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose ``seller_id`` is listed in ``sellers``, if that is given."""
    return df if sellers is None else df.join(sellers.select("seller_id"), "seller_id", "left_semi")


def top_by_year(rows: DataFrame, calendar: DataFrame, group_col: str, out_col: str, n: int, sellers: DataFrame | None = None) -> DataFrame:
    """Top ``n`` values of ``group_col`` by sales within each purchase year, keeping ties."""
    years = F.broadcast(calendar.select(F.col("date_key").alias("purchase_date_key"), "year"))
    totals = (
        rows.join(years, "purchase_date_key")
        .groupBy("year", F.col(group_col).alias(out_col))
        .agg(F.sum("price").cast(MONEY).alias("sales"))
    )
    ranked = top_n_with_ties(of_sellers(totals, sellers), ["year"], "sales", n)
    return ranked.select(
        F.col("year").cast("int").alias("year"), out_col, "sales", F.col("position").cast("int").alias("position")
    ).orderBy("year", "position", out_col)


def top_categories_by_year(rows: DataFrame, calendar: DataFrame, n: int = 5) -> DataFrame:
    """Top English categories by sales per purchase year (``unknown`` competes too)."""
    return top_by_year(rows, calendar, "product_category_name_english", "category", n)


def top_sellers_by_year(rows: DataFrame, calendar: DataFrame, sellers: DataFrame | None = None, n: int = 10) -> DataFrame:
    """Top sellers by sales per purchase year, keeping ties."""
    return top_by_year(rows, calendar, "seller_id", "seller_id", n, sellers)


def late_delivery_rate(rows: DataFrame) -> DataFrame:
    """Orders with both delivery and estimate days, and how many were late.

    Rows are reduced to one per order first (latest days over its items), so
    an order of several items counts once; same-day delivery is on time.
    """
    per_order = reduce_grain(rows, ["order_id"], ["delivered_date_key", "estimated_delivery_date_key"])
    dated = per_order.where(F.col("delivered_date_key").isNotNull() & F.col("estimated_delivery_date_key").isNotNull())
    counts = dated.agg(
        F.count(F.lit(1)).alias("orders_with_dates"),
        F.count_if(F.col("delivered_date_key") > F.col("estimated_delivery_date_key")).alias("late_orders"),
    )
    return counts.select(
        "orders_with_dates", "late_orders", percent("late_orders", "orders_with_dates").alias("late_pct")
    )


def late_rate_by_seller_state(rows: DataFrame) -> DataFrame:
    """Late-delivery rate of orders per seller state; an order counts once per state."""
    per_pair = reduce_grain(rows, ["order_id", "seller_state"], ["delivered_date_key", "estimated_delivery_date_key"])
    dated = per_pair.where(F.col("delivered_date_key").isNotNull() & F.col("estimated_delivery_date_key").isNotNull())
    counts = dated.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders_with_dates"),
        F.count_if(F.col("delivered_date_key") > F.col("estimated_delivery_date_key")).alias("late_orders"),
    )
    return counts.select("seller_state", "orders_with_dates", "late_orders", percent("late_orders", "orders_with_dates").alias("late_pct"))


def multi_location_customers(buyers: DataFrame) -> DataFrame:
    """People seen in more than one city or state, with both distinct counts.

    Text is compared exactly, so spelling variants are different places.
    """
    counts = buyers.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_city").alias("distinct_cities"),
        F.count_distinct("customer_state").alias("distinct_states"),
    )
    return counts.where((F.col("distinct_cities") > 1) | (F.col("distinct_states") > 1)).orderBy(
        F.col("distinct_states").desc(), F.col("distinct_cities").desc(), "customer_unique_id"
    )


def sales_by_weekday(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales, orders and items per ISO weekday with the weekend flag."""
    days = F.broadcast(
        calendar.select(F.col("date_key").alias("purchase_date_key"), "day_of_week", "day_name", "is_weekend")
    )
    return (
        rows.join(days, "purchase_date_key")
        .groupBy("day_of_week", "day_name", "is_weekend")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("items"),
            F.sum("price").cast(MONEY).alias("sales"),
        )
        .select(F.col("day_of_week").cast("int").alias("day_of_week"), "day_name", "is_weekend", "orders", "items", "sales")
        .orderBy("day_of_week")
    )


def _present_time(c: str) -> Column:
    return ~is_missing(c)


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders with purchase, delivery and estimate days, where present."""
    o = orders.where(
        (F.col("order_status") == "delivered")
        & _present_time("order_purchase_timestamp")
        & _present_time("order_delivered_customer_date")
    )
    return o.select(
        "order_id",
        "customer_id",
        F.to_date(local_timestamp("order_purchase_timestamp")).alias("purchase_day"),
        F.to_date(local_timestamp("order_delivered_customer_date")).alias("delivery_day"),
        F.to_date(local_timestamp("order_estimated_delivery_date")).alias("estimate_day"),
    ).withColumn("delivery_days", F.datediff("delivery_day", "purchase_day"))


def seller_delivery_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered orders, late deliveries, late rate and mean delivery days per seller."""
    pairs = items.select("seller_id", "order_id").distinct()
    delivered = delivered_orders(orders.where(_present_time("order_estimated_delivery_date")))
    joined = pairs.join(delivered, "order_id")
    agg = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("delivery_day") > F.col("estimate_day")).alias("late_orders"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
    )
    return agg.select(
        "seller_id", "delivered_orders", "late_orders", percent("late_orders", "delivered_orders").alias("late_pct"), "avg_delivery_days"
    )


def delivery_days_by_state(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Delivered orders and average and maximum delivery days per delivery state."""
    delivered = delivered_orders(orders).join(buyers.select("customer_id", "customer_state"), "customer_id")
    return delivered.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
        F.max("delivery_days").cast("int").alias("max_delivery_days"),
    )


def category_monthly_sales(rows: DataFrame) -> DataFrame:
    """Monthly sales per English category, empty months filled with zero.

    The months run from the first to the last purchase month of any sold
    row; each category gets every month of that span.
    """
    dated = rows.where(F.col("purchase_date_key").isNotNull())
    totals = dated.groupBy(
        F.col("product_category_name_english").alias("category"), _purchase_month().alias("month")
    ).agg(F.sum("price").alias("sales"))
    # One row per category; the unpartitioned window spans the category list only.
    everywhere = Window.partitionBy()
    spans = totals.groupBy("category").agg(F.min("month").alias("_lo"), F.max("month").alias("_hi")).select(
        "category", F.min("_lo").over(everywhere).alias("_lo"), F.max("_hi").over(everywhere).alias("_hi")
    )
    spine = spans.select("category", F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month"))
    filled = fill_gaps(spine, totals, ["category", "month"], {"sales": F.lit(0).cast(MONEY)})
    with_prev = previous_period(filled, "month", "sales", "previous_sales", partition_by=["category"])
    return with_prev.select(
        "category",
        "month",
        F.col("sales").cast(MONEY).alias("sales"),
        F.col("previous_sales").cast(MONEY).alias("previous_sales"),
        percent(F.col("sales") - F.col("previous_sales"), F.col("previous_sales")).alias("change_pct"),
    )


def customer_rfm_summary(rows: DataFrame, as_of: str = "2018-10-01") -> DataFrame:
    """Recency (days since last purchase), frequency (orders) and monetary value per person."""
    dated = rows.where(F.col("purchase_date_key").isNotNull())
    agg = dated.groupBy("customer_unique_id").agg(
        F.max("purchase_date_key").alias("_last"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast(MONEY).alias("monetary"),
    )
    return agg.select(
        "customer_unique_id",
        F.datediff(F.lit(as_of).cast("date"), date_key_to_date("_last")).cast("int").alias("recency_days"),
        "orders",
        "monetary",
    )


def seconds_between(start: str, end: str) -> Column:
    """Seconds from one zone-less time to another, whatever the session time zone."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("decimal(18,6)").cast("double")


def payment_delay_by_type(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and their mean and longest days from purchase to approval per payment type.

    An order counts once under each type that it was paid with.
    """
    approved = orders.where(_present_time("order_purchase_timestamp") & _present_time("order_approved_at")).select(
        "order_id", local_timestamp("order_purchase_timestamp").alias("p"), local_timestamp("order_approved_at").alias("a")
    )
    days = seconds_between("p", "a") / F.lit(86400.0)
    return payments.select("order_id", "payment_type").distinct().join(approved, "order_id").groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(days).alias("avg_delay_days"), F.max(days).alias("max_delay_days")
    )


def late_deliveries_by_cause(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Late orders per purchase month by what made them late.

    An order that reached the carrier after the day by which its last item had
    to be handed over was held up by a seller, any other by the transport.
    Without one of these times, the cause is unknown.  Items are reduced to
    one row per order before the join.
    """
    limits = items.groupBy("order_id").agg(F.to_date(F.max(local_timestamp("shipping_limit_date"))).alias("limit"))
    days = {"purchased": "order_purchase_timestamp", "handed_over": "order_delivered_carrier_date", "delivered": "order_delivered_customer_date", "estimated": "order_estimated_delivery_date"}
    dated = orders.select("order_id", *[F.to_date(local_timestamp(c)).alias(name) for name, c in days.items()]).dropna(subset=["purchased", "delivered", "estimated"])
    late = F.col("delivered") > F.col("estimated")
    held_up = F.col("handed_over") > F.col("limit")
    return dated.join(limits, "order_id").groupBy(month_start("purchased").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
        F.count_if(late & held_up).alias("late_handover"),
        F.count_if(late & ~held_up).alias("late_transport"),
        F.count_if(late & held_up.isNull()).alias("late_unknown"),
    )


def approval_lag_by_month(orders: DataFrame) -> DataFrame:
    """Approved orders and mean hours from purchase to approval per purchase month."""
    o = orders.where(_present_time("order_purchase_timestamp") & _present_time("order_approved_at")).select(
        local_timestamp("order_purchase_timestamp").alias("p"), local_timestamp("order_approved_at").alias("a")
    )
    lag_hours = seconds_between("p", "a") / F.lit(3600.0)
    return o.groupBy(month_start("p").alias("month")).agg(
        F.count(F.lit(1)).alias("approved_orders"), F.avg(lag_hours).alias("avg_lag_hours")
    )


def category_pair_counts(rows: DataFrame) -> DataFrame:
    """Number of orders holding items of both categories, per unordered category pair.

    Each order's categories are reduced to a sorted set first, so an order
    adds at most one count per pair however many items it has, and the pairs
    of one order are bounded by the number of categories.
    """
    sets = rows.groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_category_name_english")).alias("cats")
    )
    pairs = sets.where(F.size("cats") > 1).select(
        F.explode(
            F.expr(
                "flatten(transform(cats, (a, i) -> "
                "transform(slice(cats, i + 2, size(cats)), b -> named_struct('category_a', a, 'category_b', b))))"
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def seller_to_customer_state_sales(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Items and sales from each seller state to each (current) customer state."""
    joined = rows.join(customers.select("customer_unique_id", "customer_state"), "customer_unique_id")
    return joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast(MONEY).alias("sales")
    )


def new_sellers_by_month(rows: DataFrame, sellers: DataFrame | None = None) -> DataFrame:
    """Sellers making their first sale in each month."""
    first = rows.where(F.col("purchase_date_key").isNotNull()).groupBy("seller_id").agg(
        F.min("purchase_date_key").alias("first_key")
    )
    return of_sellers(first, sellers).groupBy(_purchase_month("first_key").alias("month")).agg(F.count(F.lit(1)).alias("new_sellers"))


def order_payment_mismatch(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose paid total differs from their item total (price plus freight).

    Both facts are reduced to one row per order before they meet, so their
    rows are never multiplied together.
    """
    charged = items.groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).alias("items_total")
    )
    paid = payments.groupBy("order_id").agg(F.sum(F.coalesce("payment_value", F.lit(0))).alias("paid_total"))
    both = charged.join(paid, "order_id", "full_outer").select(
        "order_id",
        F.coalesce("items_total", F.lit(0)).cast(MONEY).alias("items_total"),
        F.coalesce("paid_total", F.lit(0)).cast(MONEY).alias("paid_total"),
    )
    return both.where(F.col("items_total") != F.col("paid_total")).withColumn(
        "difference", (F.col("paid_total") - F.col("items_total")).cast(MONEY)
    )


def monthly_sales_by_state(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Items and sales per purchase month and the person's current state."""
    joined = rows.where(F.col("purchase_date_key").isNotNull()).join(
        customers.select("customer_unique_id", "customer_state"), "customer_unique_id"
    )
    return joined.groupBy(_purchase_month().alias("month"), "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast(MONEY).alias("sales")
    )


def sales_by_category_and_state(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Items and sales per purchase month, English category and the person's current state."""
    joined = rows.where(F.col("purchase_date_key").isNotNull()).join(
        customers.select("customer_unique_id", "customer_state"), "customer_unique_id"
    )
    return joined.groupBy(_purchase_month().alias("month"), F.col("product_category_name_english").alias("category"), "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast(MONEY).alias("sales")
    )


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Sales per purchase month for every month from the first to the last one with sales."""
    totals = rows.where(F.col("purchase_date_key").isNotNull()).groupBy(_purchase_month().alias("month")).agg(
        F.sum("price").alias("sales")
    )
    return fill_gaps(_month_range(totals), totals, ["month"], {"sales": F.lit(0).cast(MONEY)})


def year_to_date_sales(rows: DataFrame) -> DataFrame:
    """Monthly sales with a running total restarting every calendar year."""
    filled = monthly_totals(rows)
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "month", F.col("sales").cast(MONEY).alias("sales"), F.sum("sales").over(ytd).cast(MONEY).alias("ytd_sales")
    )


def average_order_value_by_month(rows: DataFrame) -> DataFrame:
    """Orders, sales and average sales per order for each purchase month."""
    agg = rows.where(F.col("purchase_date_key").isNotNull()).groupBy(_purchase_month().alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("price").cast(MONEY).alias("sales")
    )
    return agg.select("month", "orders", "sales", rounded_quotient("sales", "orders").alias("average_order_value"))


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and status; missing times and statuses are their own groups."""
    return orders.groupBy(
        month_start(local_timestamp("order_purchase_timestamp")).alias("month"), "order_status"
    ).agg(F.count(F.lit(1)).alias("orders"))


def payment_type_mix_by_month(payments: DataFrame) -> DataFrame:
    """Payments, value and share of the month's paid value per type and purchase month."""
    agg = payments.where(F.col("purchase_date_key").isNotNull()).groupBy(_purchase_month().alias("month"), "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast(MONEY).alias("payment_value")
    )
    month_total = F.sum("payment_value").over(Window.partitionBy("month"))
    return agg.select("month", "payment_type", "payments", "payment_value", percent("payment_value", month_total).alias("share_pct"))


def installments_profile(payments: DataFrame) -> DataFrame:
    """Payments, total and average value per number of instalments."""
    agg = payments.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast(MONEY).alias("total_value")
    )
    return agg.select("payment_installments", "payments", "total_value", rounded_quotient("total_value", "payments").alias("average_value"))


def seller_monthly_revenue(rows: DataFrame, sellers: DataFrame | None = None) -> DataFrame:
    """Items, orders, sales and freight per seller and purchase month."""
    totals = rows.where(F.col("purchase_date_key").isNotNull()).groupBy("seller_id", _purchase_month().alias("month")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast(MONEY).alias("sales"),
        F.sum("freight_value").cast(MONEY).alias("freight"),
    )
    return of_sellers(totals, sellers).select("seller_id", "month", "items", "orders", "sales", "freight")


def freight_share_by_category(rows: DataFrame) -> DataFrame:
    """Sales, freight and freight's share of the amount charged per English category."""
    agg = rows.groupBy(F.col("product_category_name_english").alias("category")).agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY).alias("sales"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast(MONEY).alias("freight"),
    )
    return agg.select("category", "sales", "freight", percent("freight", F.col("sales") + F.col("freight")).alias("freight_pct"))


def orders_of_people(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders joined to their buyer record: order, person, status and purchase time."""
    return orders.select(
        "order_id", "customer_id", "order_status", local_timestamp("order_purchase_timestamp").alias("purchased_at")
    ).join(buyers.select("customer_id", "customer_unique_id"), "customer_id")


def repeat_customer_rate(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """People with an order, those with two or more, and the repeat share."""
    per_person = orders.select("order_id", "customer_id").join(
        buyers.select("customer_id", "customer_unique_id"), "customer_id"
    ).groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("n"))
    agg = per_person.agg(F.count(F.lit(1)).alias("people"), F.count_if(F.col("n") >= 2).alias("repeat_people"))
    return agg.select("people", "repeat_people", percent("repeat_people", "people").alias("repeat_pct"))


def customer_cohort_retention(orders: DataFrame, buyers: DataFrame, excluded: tuple[str, ...] = ("canceled", "unavailable")) -> DataFrame:
    """People active in each month after their first purchase month, by cohort."""
    kept = orders_of_people(orders, buyers).where(
        ~F.col("order_status").isin(*excluded) & F.col("purchased_at").isNotNull()
    ).select("customer_unique_id", month_start("purchased_at").alias("m"))
    cohorts = kept.groupBy("customer_unique_id").agg(F.min("m").alias("cohort_month"))
    offsets = kept.join(cohorts, "customer_unique_id").select(
        "customer_unique_id",
        "cohort_month",
        ((F.year("m") - F.year("cohort_month")) * 12 + F.month("m") - F.month("cohort_month")).cast("int").alias("months_since"),
    )
    return offsets.groupBy("cohort_month", "months_since").agg(F.count_distinct("customer_unique_id").alias("people"))


def reorder_intervals(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distribution of days between a person's consecutive orders.

    Orders are paired with the person's previous order (by purchase time,
    then order id) without a per-person window, so one person with very
    many orders does not end up in a single task.
    """
    dated = orders_of_people(orders, buyers).where(F.col("purchased_at").isNotNull())
    pairs = consecutive_pairs(dated, ["customer_unique_id"], ["purchased_at", "order_id"], [])
    gaps = pairs.select(F.datediff(F.to_date("purchased_at"), F.to_date("prev_purchased_at")).alias("days_between"))
    return gaps.groupBy(F.col("days_between").cast("int").alias("days_between")).agg(F.count(F.lit(1)).alias("pairs"))


def approx_distinct_buyers_by_month(orders: DataFrame, buyers: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct people ordering in each purchase month.

    HyperLogLog++ sketches are merged across tasks, so memory per group is
    fixed however many people order; ``relative_sd`` is the standard error.
    """
    dated = orders_of_people(orders, buyers).where(F.col("purchased_at").isNotNull())
    return dated.groupBy(month_start("purchased_at").alias("month")).agg(
        F.approx_count_distinct("customer_unique_id", relative_sd).alias("approx_people")
    )


DELIVERY_QUANTILES = (0.5, 0.9, 0.99)


def approx_delivery_days_quantiles(orders: DataFrame, quantiles: tuple[float, ...] = DELIVERY_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of delivery days of delivered orders.

    The quantile sketch has a rank error of at most ``1 / accuracy``; each
    answer is a value that occurs in the data.  Empty input gives NULL days.
    """
    days = delivered_orders(orders).agg(
        F.percentile_approx("delivery_days", list(quantiles), accuracy).alias("_p")
    )
    return days.select(
        F.posexplode(F.array(*[F.lit(float(x)) for x in quantiles])).alias("_i", "quantile"), "_p"
    ).select("quantile", F.element_at("_p", F.col("_i") + 1).cast("int").alias("delivery_days"))


def approx_top_products(items: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the most item rows and their counts.

    Counting by product is an ordinary aggregate (partial counts are merged
    before the shuffle, so a popular product is cheap), and the final top-n
    keeps only ``n`` rows per task before merging; the counts are exact,
    which is within any error bound.  Ties at the cut go to the smaller id.
    """
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_items"))
    return counts.orderBy(F.col("approx_items").desc(), F.col("product_id").asc_nulls_last()).limit(n)


REGRESSION_TERMS = ("intercept", "estimated_days", "freight_total")


def delivery_days_regression(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Least-squares fit of delivery days on estimated lead time and order freight.

    Training rows are delivered orders with purchase and delivery times and
    at least one item.  The fit needs only first and second moments, which
    one aggregate computes in a single distributed pass; the 2x2 normal
    equations of the centred features are then solved in a projection.
    """
    freight = items.groupBy("order_id").agg(
        F.sum(F.coalesce(missing_to_null("freight_value").cast("double"), F.lit(0.0))).alias("x2")
    )
    base = delivered_orders(orders).select(
        "order_id",
        F.col("delivery_days").cast("double").alias("y"),
        F.datediff("estimate_day", "purchase_day").cast("double").alias("x1"),
    )
    rows = base.join(freight, "order_id")
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.covar_pop("x1", "x1").alias("c11"), F.covar_pop("x2", "x2").alias("c22"), F.covar_pop("x1", "x2").alias("c12"),
        F.covar_pop("x1", "y").alias("c1y"), F.covar_pop("x2", "y").alias("c2y"),
    )
    det = F.col("c11") * F.col("c22") - F.col("c12") * F.col("c12")
    b1 = F.try_divide(F.col("c1y") * F.col("c22") - F.col("c2y") * F.col("c12"), det)
    b2 = F.try_divide(F.col("c2y") * F.col("c11") - F.col("c1y") * F.col("c12"), det)
    fitted = m.select("n", b1.alias("b1"), b2.alias("b2"), "my", "m1", "m2").select(
        "n", (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("b0"), "b1", "b2"
    )
    return fitted.select(
        F.posexplode(F.array(*[F.lit(t) for t in REGRESSION_TERMS])).alias("_i", "term"),
        F.array("b0", "b1", "b2").alias("_b"),
        "n",
    ).select("term", F.element_at("_b", F.col("_i") + 1).alias("coefficient"), F.col("n").alias("rows"))
