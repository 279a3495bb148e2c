"""Real estate market analytics: asking prices, price changes, sold prices, rents, supply and time on market."""

from pyspark.sql import DataFrame

from tallyhouse.functions.casts import MISSING_VALUE, build_mapping_exprs, safe_cast_sql
from tallyhouse.functions.dates import MICROS_PER_HOUR
from tallyhouse.operators.aggregates import aggregate, get_last_per_key
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import compute_exact_medians
from tallyhouse.session import materialize

SQFT_PER_SQM = 10.7639
# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
SUPPLY_WINDOW_DAYS = 28


def cast_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Cast the listing ID and size to numeric types, and add a numeric ``price`` and a ``crawl_date``."""
    column_mapping = {
        "listing_nk": ("listing_nk", "bigint"),
        "price": ("default_price", "double"),
        "size": ("size", "double"),
    }
    return snapshots_df.selectExpr(
        "* EXCEPT (listing_nk, size)",
        *build_mapping_exprs(column_mapping),
        "date(inserted_at) AS crawl_date",
    )


def filter_priced_snapshots(snapshots_df: DataFrame) -> DataFrame:
    return cast_snapshots(snapshots_df).where("price > 0")


def detect_price_changes(snapshots_df: DataFrame) -> DataFrame:
    """Return each crawl date on which a listing's minimum price differs from that of its previous priced date."""
    valid_df = filter_priced_snapshots(snapshots_df).where("listing_nk IS NOT NULL")
    daily_df = aggregate(
        valid_df, ["portal", "listing_nk", "crawl_date"], price="min(price)"
    )
    # Each window partition has one row per crawl date, even if the listing has several snapshots that day.
    window_sql = "OVER (PARTITION BY listing_nk, portal ORDER BY crawl_date)"
    lagged_df = daily_df.selectExpr(
        "* EXCEPT (price)",
        f"lag(crawl_date) {window_sql} AS previous_date",
        f"lag(price) {window_sql} AS previous_price",
        "price",
    )
    return lagged_df.where("price <> previous_price").selectExpr(
        "*",
        "price / previous_price - 1 AS change_ratio",
        f"bigint(row_number() {window_sql}) AS change_no",
    )


def compute_unit_price_quantiles(snapshots_df: DataFrame) -> DataFrame:
    """Compute approximate p10, p50 and p90 asking prices per square foot by portal, crawl date and property type."""
    group_keys = ["portal", "crawl_date", "type_identifier"]
    return aggregate(
        filter_priced_snapshots(snapshots_df).where("size > 0"),
        group_keys,
        row_count="count(*)",
        rates=f"percentile_approx(price / size, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})",
    ).selectExpr(
        *group_keys,
        "row_count",
        "rates[0] AS p10",
        "rates[1] AS p50",
        "rates[2] AS p90",
    )


def compare_asking_and_sold_prices(
    listing_fact_df: DataFrame, transaction_fact_df: DataFrame
) -> DataFrame:
    """Compare the exact median price per square foot of the latest listing records and registered sales, by area."""
    listing_keys = ["listing_nk", "listing_source_nk"]
    listings_df = listing_fact_df.select(
        *listing_keys, "crawl_date", "area_name_en", "price_aed", "size"
    )
    asking_df = get_last_per_key(listings_df, listing_keys, ["crawl_date"]).selectExpr(
        "true AS is_asking",
        "area_name_en AS area",
        "price_aed AS price",
        "double(size) AS size",
    )
    sold_df = transaction_fact_df.where(
        "transaction_type_name_en = 'Sales'"
    ).selectExpr(
        "false",
        "district_name_en",
        "double(transaction_value_aed)",
        f"double(size) * {SQFT_PER_SQM}",
    )
    unit_prices_df = (
        asking_df.union(sold_df)
        .where("price > 0 AND size > 0")
        .selectExpr(
            "is_asking", "lower(trim(area)) AS area", "try_divide(price, size) AS rate"
        )
        .where(f"area NOT IN ('', '{MISSING_VALUE}', 'unspecified_area')")
    )
    return aggregate(
        compute_exact_medians(unit_prices_df, ["area", "is_asking"], "rate"),
        ["area"],
        listing_count="sum(IF(is_asking, row_count, 0))",
        sale_count="sum(IF(is_asking, 0, row_count))",
        asking_median="max(IF(is_asking, median, NULL))",
        sold_median="max(IF(is_asking, NULL, median))",
    ).selectExpr("*", "asking_median / sold_median - 1 AS asking_premium")


def compute_rental_yields(sales_df: DataFrame, rents_df: DataFrame) -> DataFrame:
    """Compute gross yield by area and property type: median annual rent over median sale price, per square metre.

    Expects string-typed registry records. Mortgages and gifts are excluded from sales.
    """
    group_keys = ["area", "property_type"]

    def normalize_records(
        records_df: DataFrame, amount_column: str, is_sale: bool
    ) -> DataFrame:
        return records_df.selectExpr(
            "lower(trim(area_en)) AS area",
            "prop_type_en AS property_type",
            f"{is_sale} AS is_sale",
            f"{safe_cast_sql(amount_column, 'double')} AS amount",
            f"{safe_cast_sql('actual_area', 'double')} AS size",
        )

    combined_df = normalize_records(
        sales_df.where("group_en = 'Sales'"), "trans_value", True
    ).union(normalize_records(rents_df, "annual_amount", False))
    valid_df = combined_df.where(
        f"amount > 0 AND size > 0 AND area NOT IN ('', '{MISSING_VALUE}')"
    )
    return aggregate(
        compute_exact_medians(
            valid_df.selectExpr("*", "try_divide(amount, size) AS rate"),
            [*group_keys, "is_sale"],
            "rate",
        ),
        group_keys,
        sale_count="sum(IF(is_sale, row_count, 0))",
        rent_count="sum(IF(is_sale, 0, row_count))",
        sale_median="max(IF(is_sale, median, NULL))",
        rent_median="max(IF(is_sale, NULL, median))",
    ).selectExpr("*", "rent_median / sale_median AS gross_yield")


def compute_time_on_market(snapshots_df: DataFrame) -> DataFrame:
    """Return each listing's first and last crawl dates, and whether it appears in its portal's latest crawl.

    Snapshots without a price count toward time on market but are ignored for the first and last price.
    """
    valid_df = cast_snapshots(snapshots_df).where("listing_nk IS NOT NULL")
    daily_df = aggregate(
        valid_df,
        ["portal", "listing_nk", "crawl_date"],
        price="min(price) FILTER (WHERE price > 0)",
    )
    listing_summary_df = aggregate(
        daily_df,
        ["portal", "listing_nk"],
        first_seen="min(crawl_date)",
        last_seen="max(crawl_date)",
        crawl_count="count(*)",
        first_price="min_by(price, crawl_date) FILTER (WHERE price > 0)",
        last_price="max_by(price, crawl_date) FILTER (WHERE price > 0)",
    )
    latest_crawls_df = aggregate(
        snapshots_df, ["portal"], last_crawl="date(max(inserted_at))"
    )
    return lookup(listing_summary_df, latest_crawls_df, ["portal"]).selectExpr(
        *listing_summary_df.columns,
        "datediff(last_seen, first_seen) AS days_on_market",
        "last_seen = last_crawl AS is_listed",
    )


def compute_daily_supply(
    listing_fact_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Count new listings per portal, city and calendar day, zero-filling gaps and adding a rolling four-week total.

    Listings are deduplicated to their first crawl. A city's dates run from its first listing to its portal's last.
    """
    group_keys = ["listing_source_nk", "city_name_en"]
    listings_df = listing_fact_df.selectExpr(
        "listing_source_nk",
        "listing_nk",
        "crawl_date",
        "trim(city_name_en) AS city_name_en",
        "listing_date_nk AS date_nk",
        "price_aed",
        f"(unix_micros(inserted_at) - unix_micros(listing_created_at)) / {MICROS_PER_HOUR} AS hours",
    )
    week_lookup_df = calendar_df.select("date_nk", "year_week_nk")
    daily_df = aggregate(
        get_last_per_key(
            listings_df, ["listing_nk", "listing_source_nk"], ["-unix_date(crawl_date)"]
        ),
        [*group_keys, "date_nk"],
        new_listings="count(*)",
        mean_price_aed="avg(price_aed)",
        mean_hours_to_crawl="avg(hours)",
    )
    daily_df = materialize(lookup(daily_df, week_lookup_df, ["date_nk"], "left_semi"))
    end_dates_df = aggregate(daily_df, ["listing_source_nk"], last_day="max(date_nk)")
    date_ranges_df = lookup(
        aggregate(daily_df, group_keys, first_day="min(date_nk)"),
        end_dates_df,
        ["listing_source_nk"],
    )
    date_spine_df = lookup(
        date_ranges_df.selectExpr(
            *group_keys, "explode(sequence(first_day, last_day)) AS date_nk"
        ),
        week_lookup_df,
        ["date_nk"],
    )
    # A ROWS frame works because each window partition has one row per day.
    window_sql = f"OVER (PARTITION BY {', '.join(group_keys)} ORDER BY date_nk ROWS {SUPPLY_WINDOW_DAYS - 1} PRECEDING)"
    filled_df = lookup(
        date_spine_df, daily_df, [*group_keys, "date_nk"], nulls_match=True
    ).fillna(0, "new_listings")
    return filled_df.selectExpr(
        *date_spine_df.columns,
        "new_listings",
        f"sum(new_listings) {window_sql} AS new_listings_{SUPPLY_WINDOW_DAYS}d",
        "mean_price_aed",
        "mean_hours_to_crawl",
    )
