"""The listing fact: one typed row per listing and crawl date, with a common schema for both portals."""

from pyspark.sql import DataFrame

from tallyhouse.functions.casts import MISSING_VALUE, safe_cast_sql, build_cast_exprs
from tallyhouse.functions.dates import (
    PROPERTY_OFFSET_HOURS,
    to_local_date,
    to_local_time,
    full_days_between,
)
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.sizing import repartition_if_needed
from tallyhouse.realestate.portals import AREA_SEPARATOR

MEASURE_TYPE = "decimal(38, 9)"
UNKNOWN_MEASURE = -9999


def build_location_exprs(path_column: str) -> dict[str, str]:
    """Build a SQL expression for each level of a location path. Portal A lists the city last, portal B first.

    District and project are indexed from the end for both portals, for compatibility with existing reports.
    """
    segment_sql = f"try_element_at(split({path_column}, ','), {{}})".format
    return {
        "city_name_en": f"IF(portal = 'a', {segment_sql(-1)}, {segment_sql(1)})",
        "area_name_en": f"IF(portal = 'a', {segment_sql(-2)}, substring_index({segment_sql(2)}, '{AREA_SEPARATOR}', 1))",
        "district_name_en": f"coalesce({segment_sql(-3)}, 'undefined')",
        "project_name_en": f"coalesce({segment_sql(-4)}, 'undefined')",
    }


def compute_listing_fact(snapshots_df: DataFrame) -> DataFrame:
    """Aggregate snapshots to one row per listing and UTC crawl date, averaging the price.

    Excludes listings without a numeric ID and portal A listings whose price is on request.
    """
    valid_df = (
        repartition_if_needed(
            snapshots_df.where("portal = 'b' OR portal = 'a' AND price_text = '1'")
        )
        .selectExpr(
            "* EXCEPT (listing_nk)",
            *build_cast_exprs({"listing_nk": "bigint"}),
            "date(inserted_at) AS crawl_date",
        )
        .where("listing_nk IS NOT NULL")
    )

    def max_measure_sql(column: str) -> str:
        return (
            f"coalesce(max({safe_cast_sql(column, MEASURE_TYPE)}), {UNKNOWN_MEASURE})"
        )

    listings_df = aggregate(
        valid_df,
        ["listing_nk", "portal", "crawl_date"],
        property_type_name_en="min(type_identifier)",
        bedroom_name="max(bedroom_name)",
        bedroom_text="max(bedroom_value)",
        size=max_measure_sql("size"),
        bedrooms_num=max_measure_sql("bedroom_value"),
        bathrooms_num=max_measure_sql("bathroom_value"),
        price_aed=f"avg({safe_cast_sql('default_price', 'double')})",
        completion_status_en=f"coalesce(max(nullif(completion_status, '{MISSING_VALUE}')), 'undefined')",
        verified="max(verified)",
        verified_by_owner="max(verified_by_owner)",
        path="min(location_tree_path)",
        listed_at=f"max({safe_cast_sql('date_insert', 'timestamp')})",
        crawled_at="max(inserted_at)",
        listing_url="min(share_url)",
    ).withColumns(
        {
            "scrapping_date_nk": to_local_date("crawled_at", PROPERTY_OFFSET_HOURS),
            "listing_created_at": to_local_time("listed_at", PROPERTY_OFFSET_HOURS),
            "inserted_at": to_local_time("crawled_at", PROPERTY_OFFSET_HOURS),
            "listing_ageing_day": full_days_between("listed_at", "crawled_at"),
        }
    )
    bedrooms_expr = safe_cast_sql("bedroom_text", "double")
    bucket_expr = f"CASE WHEN {bedrooms_expr} = 0 THEN 'studio' WHEN {bedrooms_expr} > 7 THEN '7+' ELSE bedroom_text END"
    any_verified_expr = (
        "lower(verified) <=> 'true' OR lower(verified_by_owner) <=> 'true'"
    )
    return listings_df.selectExpr(
        "listing_nk",
        "crawl_date",
        "scrapping_date_nk",
        "property_type_name_en",
        f"IF(portal = 'a', bedroom_name, {bucket_expr}) AS property_type_l1_name_en",
        "listing_created_at",
        "size",
        "bedrooms_num",
        "bathrooms_num",
        "price_aed",
        "completion_status_en",
        f"IF(portal = 'a', {any_verified_expr}, {safe_cast_sql('verified', 'boolean')}) AS if_verified",
        *(f"{expr} AS {name}" for name, expr in build_location_exprs("path").items()),
        "listing_ageing_day",
        "listing_url",
        "IF(portal = 'a', 0, 1) AS listing_source_nk",
        "date(listing_created_at) AS listing_date_nk",
        "inserted_at",
    )
