"""App revenue by install date cohort and by acquisition network."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, trunc, when

from tallyhouse.functions.dates import start_of_day, full_days_between
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialize

# Events dated before this come from devices whose clock is wrong.
COHORT_START_DATE = date(2022, 1, 1)
# Windows for reporting a network's cumulative revenue, in days since install.
PAYBACK_DAYS = (1, 7, 30)


def compute_install_cohorts(
    events: DataFrame, since: date = COHORT_START_DATE
) -> DataFrame:
    """Attribute each day's purchases to the install dates of the purchasing devices.

    A purchase counts once per install on its device. Both sides are pre-aggregated by device and
    day, so even the all-zero id shared by many devices does not cause an event-level join explosion.
    """
    daily_keys = ["day", "os_name"]
    activity = aggregate(
        _filter_installs_and_purchases(
            events.where(col("created_at") >= start_of_day(since))
        ),
        [*daily_keys, "device"],
        installs="count_if(is_install)",
        purchases="count_if(is_purchase)",
        revenue="sum(IF(is_purchase, revenue, NULL))",
    )
    activity = materialize(activity)
    totals = aggregate(
        activity,
        daily_keys,
        installs_num="sum(installs)",
        revenue_overall_amnt="CAST(sum(revenue) AS decimal(18, 2))",
    )
    installs = activity.where("installs > 0").selectExpr(
        "device", "day AS install_date_nk", "os_name AS install_os", "installs"
    )
    pairs = aggregate(
        activity.where("purchases > 0").drop("installs").join(installs, "device"),
        [*daily_keys, "install_date_nk", "install_os"],
        pairs="sum(purchases * installs)",
        revenue="sum(CAST(revenue AS decimal(24, 9)) * CAST(installs AS decimal(13, 0)))",
    )
    install_totals = totals.selectExpr(
        "day AS install_date_nk", "os_name AS install_os", "installs_num"
    )
    pairs = lookup(
        lookup(pairs, totals.drop("installs_num"), daily_keys),
        install_totals,
        ["install_date_nk", "install_os"],
    )
    return aggregate(
        pairs.selectExpr(
            "*",
            "day AS date_nk",
            "lower(os_name) AS os_name_en",
            "bigint(datediff(day, install_date_nk)) AS days_since_install_num",
        ),
        [
            "date_nk",
            "os_name_en",
            "revenue_overall_amnt",
            "install_date_nk",
            "installs_num",
            "days_since_install_num",
        ],
        cohort_users_num="sum(pairs)",
        cohort_revenue_amnt="CAST(sum(revenue) AS decimal(18, 2))",
    )


def compute_network_value(
    events: DataFrame, since: date = COHORT_START_DATE
) -> DataFrame:
    """Aggregate devices, buyers and payback-window revenue by the month and network of each device's first install.

    Unlike in the cohorts, every purchase counts exactly once. Purchases with no prior install on their device go
    to the ``unattributed`` row, whose month is null. All-zero ids are not counted as devices or buyers.
    """
    has_device_id = col("device").rlike("[^0-]")
    flagged_events = _filter_installs_and_purchases(events).withColumn(
        "device", when(has_device_id, col("device"))
    )
    first_installs = aggregate(
        flagged_events.where("is_install AND device IS NOT NULL").where(
            col("created_at") >= start_of_day(since)
        ),
        ["device"],
        install="min(struct(created_at AS installed_at, coalesce(network_name, 'undefined') AS network_name))",
    )
    purchases = (
        flagged_events.where("is_purchase")
        .select("device", "created_at", "revenue", "is_purchase")
        .distinct()
    )
    prior_install = expr("IF(install.installed_at <= created_at, install, NULL)")
    enriched_purchases = lookup(purchases, first_installs, ["device"]).withColumn(
        "install", prior_install
    )
    activity = first_installs.unionByName(
        enriched_purchases, allowMissingColumns=True
    ).withColumns(
        {
            "install_month": trunc("install.installed_at", "month"),
            "network_name": coalesce("install.network_name", lit("unattributed")),
            "age": full_days_between("install.installed_at", "created_at"),
        }
    )

    def build_revenue_sql(condition: str) -> str:
        return f"CAST(coalesce(sum(revenue) FILTER (WHERE {condition}), 0) AS decimal(18, 2))"

    return aggregate(
        activity,
        ["install_month", "network_name"],
        device_count="count_if(is_purchase IS NULL)",
        buyer_count="count(DISTINCT IF(is_purchase, device, NULL))",
        **{
            f"revenue_{days}d": build_revenue_sql(f"age < {days}")
            for days in PAYBACK_DAYS
        },
        revenue_total=build_revenue_sql("true"),
    )


def _filter_installs_and_purchases(events: DataFrame) -> DataFrame:
    flagged_events = events.selectExpr(
        "*",
        "date(created_at) AS day",
        "IF(lower(os_name) = 'android', gps_adid, idfv) AS device",
        "startswith(lower(activity_kind), 'install') AS is_install",
        "event_name = 'Revenue' AND lower(os_name) IN ('android', 'ios') AS is_purchase",
        "try_cast(revenue_usd AS decimal(28, 9)) AS revenue",
    )
    return flagged_events.where("is_install OR is_purchase")
