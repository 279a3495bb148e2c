"""Order analytics: revenue cohorts, customer retention, merchant fulfilment and item state transitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from tallyhouse.functions.dates import MICROS_PER_HOUR, to_local_month
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_preceding
from tallyhouse.orders.shop import ITEM_KEY


def compute_revenue_cohorts(order_fact: DataFrame, lifecycles: DataFrame) -> DataFrame:
    """Aggregate monthly customers, orders and gross revenue by first-order cohort.

    Shares are relative to the order month's totals, so they are not retention rates. The row whose
    cohort month equals its order month reports the totals for that month. Any split-feed items are
    attributed to their parent order.
    """
    order_key = ["id_sales_order", "business_type"]
    month_key = ["business_type", "order_month"]
    gross_items = lifecycles.where("if_gross = 1").selectExpr(
        "*", "IF(feed = 'flat', fk_sales_order, fk_parent_order) AS id_sales_order"
    )
    sales = (
        order_fact.where("NOT if_test_order AND order_date IS NOT NULL")
        .join(
            aggregate(gross_items, order_key, revenue="sum(item_aggregation_price)"),
            order_key,
        )
        .withColumn("cohort_month", trunc("first_order_date", "month"))
        .withColumn("order_month", trunc("order_date", "month"))
    )
    customer_totals = aggregate(
        sales,
        [*month_key, "cohort_month", "customer_reference"],
        orders="count(*)",
        revenue="sum(revenue)",
    )

    measures = {
        "customers": "count(DISTINCT customer_reference)",
        "orders": "sum(orders)",
        "revenue": "sum(revenue)",
    }
    cohort_totals = aggregate(
        customer_totals,
        [*month_key, "cohort_month"],
        **{f"part_{name}": sql for name, sql in measures.items()},
    )
    monthly_totals = aggregate(
        customer_totals,
        month_key,
        **{f"whole_{name}": sql for name, sql in measures.items()},
    )
    select_exprs = []
    for name in measures:
        unit_conversion = " / 100" if name == "revenue" else ""
        share_expr = f"double(round(try_divide(CAST(part_{name} AS decimal(20, 0)), whole_{name}), 3))"
        select_exprs += [
            f"whole_{name}{unit_conversion} AS month_{name}",
            f"IF(cohort_month = order_month, whole_{name}, part_{name}){unit_conversion} AS cohort_{name}",
            f"IF(cohort_month = order_month, 1, {share_expr}) AS {name}_share",
        ]
    joined = lookup(cohort_totals, monthly_totals, month_key, nulls_match=True)
    return joined.selectExpr(
        "business_type", "cohort_month", "order_month", *select_exprs
    )


def compute_customer_retention(orders: DataFrame) -> DataFrame:
    """Compute the monthly retention rate of each first-order cohort across both feeds."""
    customer_key = ["business_type", "fk_customer"]
    purchases = orders.where(
        "NOT is_test AND fk_parent_order IS NULL AND fk_customer IS NOT NULL AND created_at IS NOT NULL"
    ).withColumn("order_month", to_local_month("created_at"))
    cohorts = aggregate(purchases, customer_key, cohort_month="min(order_month)")
    activity = aggregate(
        lookup(purchases, cohorts, customer_key, "inner"),
        ["business_type", "cohort_month", "order_month"],
        active_customers="count(DISTINCT fk_customer)",
        order_count="count(DISTINCT feed, id_sales_order)",
    )
    # Every customer is active in their first month, so the maximum is the cohort size.
    # Each window partition holds only one row per month.
    cohort_size_expr = (
        "max(active_customers) OVER (PARTITION BY business_type, cohort_month)"
    )
    return activity.selectExpr(
        "business_type",
        "cohort_month",
        "order_month",
        "int(months_between(order_month, cohort_month)) AS months_since",
        f"{cohort_size_expr} AS cohort_size",
        "active_customers",
        "order_count",
        f"active_customers / {cohort_size_expr} AS retention",
    )


def compute_merchant_fulfilment(lifecycles: DataFrame) -> DataFrame:
    """Compute item counts by outcome and delivery times per merchant and month.

    Items are lost (cancelled or rejected), delivered or open. The 90th percentile is exact. It is
    computed from a histogram of delivery days, which stays small regardless of merchant volume.
    """
    group_keys = ["business_type", "merchant_id", "order_month"]
    items = lifecycles.selectExpr(
        "business_type",
        "merchant_id",
        "trunc(order_date_nk, 'month') AS order_month",
        "if_cancelled + if_rejected > 0 AS lost",
        "NOT lost AND if_net = 1 AS delivered",
        "IF(delivered, days_delivery_num, NULL) AS days",
    )
    histogram = aggregate(
        items,
        [*group_keys, "days"],
        items="count(*)",
        lost="count_if(lost)",
        delivered="count_if(delivered)",
        timed="count(days)",
    )
    partition_by = f"PARTITION BY {', '.join(group_keys)}"
    covers_p90 = expr(
        f"10 * sum(timed) OVER ({partition_by} ORDER BY days) >= 9 * sum(timed) OVER ({partition_by})"
    )
    return aggregate(
        histogram.withColumn("covers_p90", covers_p90),
        group_keys,
        item_count="sum(items)",
        lost_count="sum(lost)",
        delivered_count="sum(delivered)",
        open_count="sum(items - lost - delivered)",
        lost_share="sum(lost) / sum(items)",
        mean_delivery_days="try_divide(sum(days * timed), sum(timed))",
        p90_delivery_days="min(IF(covers_p90, days, NULL))",
    )


def compute_state_transitions(states: DataFrame) -> DataFrame:
    """Compute item counts, transition counts and durations for each pair of consecutive states.

    Every state change counts as a transition, including a return to an earlier state.
    Events with the same timestamp are ordered by state id.
    """

    def with_previous_state(df: DataFrame) -> DataFrame:
        return with_preceding(
            df, ITEM_KEY, ["time", "state_id"], before=("max", "struct(time, state_id)")
        )

    valid_states = states.where("state_id IS NOT NULL AND updated_at IS NOT NULL")
    events = valid_states.selectExpr(
        *ITEM_KEY, "state_id", "unix_micros(updated_at) AS time"
    ).distinct()
    state_changes = (
        with_previous_state(events)
        .where("NOT before.state_id <=> state_id")
        .drop("before")
    )
    transitions = with_previous_state(state_changes).where("before IS NOT NULL")
    return aggregate(
        transitions.selectExpr(
            *ITEM_KEY,
            "before.state_id AS from_state_id",
            "state_id AS to_state_id",
            f"(time - before.time) / {MICROS_PER_HOUR} AS hours",
        ),
        ["business_type", "feed", "from_state_id", "to_state_id"],
        item_count="count(DISTINCT fk_sales_order, item_id)",
        move_count="count(*)",
        mean_hours="avg(hours)",
        longest_hours="max(hours)",
    )
