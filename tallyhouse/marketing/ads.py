"""Load advertising insights (one stored API response per campaign and day) and compute return on ad spend."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from tallyhouse.functions.casts import safe_cast_sql, build_cast_exprs
from tallyhouse.functions.naming import literal, plain_name
from tallyhouse.functions.predicates import in_range
from tallyhouse.operators.aggregates import aggregate, get_last_per_key
from tallyhouse.operators.joins import lookup
from tallyhouse.session import cached
from tallyhouse.sinks.marks import resuming
from tallyhouse.sinks.table import Table, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.documents import (
    collect_field_names,
    read_pages,
    expand_map_to_columns,
    build_string_struct,
)
from tallyhouse.sources.lake import Lake
from tallyhouse.web.commerce import get_purchases_with_amounts

AD_ACTIONS = TableSpec("ad_actions", month_of="inserted_at")
INSIGHT_FIELDS = {
    "campaign_id": "string",
    "campaign_name": "string",
    "account_id": "string",
    "spend": "double",
    "impressions": "bigint",
    "date_start": "date",
    "date_stop": "date",
}


def parse_insights(pages: DataFrame) -> DataFrame:
    """Parse the first record of each valid page into its known fields, ``actions`` and an ``extras`` map."""
    known_keys_sql = ", ".join(map(literal, [*INSIGHT_FIELDS, "actions"]))
    return (
        read_pages(
            pages, "ad_insights", build_string_struct(data="array<map<string, string>>")
        )
        .where("size(document.data) > 0")
        .selectExpr("*", "document.data[0] AS record")
        .selectExpr(
            "page_id",
            *build_cast_exprs(INSIGHT_FIELDS, "record"),
            f"from_json(record.actions, 'array<{build_string_struct(['action_type', 'value'])}>') AS actions",
            f"map_filter(record, (key, value) -> key NOT IN ({known_keys_sql})) AS extras",
            "fetched_at",
        )
    )


def load_ad_actions(
    lake: Lake,
    warehouse: Warehouse,
    *,
    since: date | None = None,
    only_new: bool = False,
) -> Table:
    """Upsert one row per campaign page and action; a campaign without actions keeps one row.

    New response fields are added as string columns. Reloading a fetch replaces its rows.
    """
    if only_new:
        pages = lake.table("api_pages").where("api = 'ad_insights'")
        with resuming(
            warehouse, AD_ACTIONS.name, pages, "fetched_at", ["api"]
        ) as resume_date:
            return load_ad_actions(lake, warehouse, since=resume_date)
    table = warehouse.table(AD_ACTIONS)
    with cached(
        parse_insights(lake.table("api_pages").where(in_range("fetched_at", since)))
    ) as campaigns:
        actions = campaigns.selectExpr(
            "*", "explode_outer(actions) AS action"
        ).selectExpr(
            "page_id",
            *INSIGHT_FIELDS,
            "action.action_type",
            f"{safe_cast_sql('action.value', 'double')} AS action_value",
            "fetched_at AS inserted_at",
            "extras",
        )
        extra_keys = collect_field_names(campaigns, "map_keys(extras)")
        table.upsert(
            expand_map_to_columns(actions, "extras", extra_keys, plain_name),
            ["inserted_at"],
            since=since,
        )
    return table


def compute_campaign_returns(pages: DataFrame, visits: DataFrame) -> DataFrame:
    """Compare each campaign's latest reported spend with its attributed web purchases in the same period."""
    join_keys = ["campaign_id"]
    insights = parse_insights(pages).where("campaign_id IS NOT NULL")
    insights = insights.select(
        *join_keys, "date_start", "date_stop", "spend", "fetched_at", "page_id"
    )
    latest_spend = get_last_per_key(
        insights, join_keys, ["fetched_at", "page_id"]
    ).drop("fetched_at", "page_id")
    period_purchases = lookup(
        get_purchases_with_amounts(visits), latest_spend, join_keys, "inner"
    ).where("event_day BETWEEN date_start AND date_stop")
    orders = aggregate(
        period_purchases, [*join_keys, "order_reference"], amount="max(amount)"
    )
    campaign_revenue = aggregate(
        orders, join_keys, order_count="count(*)", revenue="sum(amount)"
    )
    return (
        latest_spend.join(campaign_revenue, join_keys, "left")
        .fillna(0, ["order_count", "revenue"])
        .withColumn("cost_per_order", try_divide("spend", "order_count"))
        .withColumn("return_on_spend", try_divide("revenue", "spend"))
    )
