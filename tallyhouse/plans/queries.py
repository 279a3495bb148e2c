"""Predefined end-to-end pipelines that run against a snapshot of the lake."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.naming import literal
from tallyhouse.operators.joins import union_by_name
from tallyhouse.orders.builds import update_item_fact
from tallyhouse.orders.item_fact import SPLIT_ID_BASE
from tallyhouse.plans import runs
from tallyhouse.plans.job_list import run_schedule, load_standard_job_list
from tallyhouse.session import materialize
from tallyhouse.snapshot import RUN_AT, open_snapshot
from tallyhouse.web import funnels


def orders_messages_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load split feed messages newer than the history, rebuild the order fact and return its main columns."""
    *_, fact_table = runs.order_run(*open_snapshot(spark, data_dir), run_at=RUN_AT)
    columns = """business_type id_sales_order if_test_order order_reference order_date city_name_en
        customer_order_rank first_order_date previous_order_date"""
    return fact_table.read().select(columns.split())


def orders_messages_to_item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item fact, apply both feeds' new messages and label each item as new, same or changed."""
    lake, warehouse = open_snapshot(spark, data_dir)
    join_keys = ["business_type", "feed", "fk_sales_order", "id_sales_order_item"]
    columns = """order_date_nk order_reference fk_sales_order_item_state order_item_state status_last_changed_date_nk
        quantity item_aggregation_price days_in_process_num days_delivery_num if_cancelled if_rejected if_gross if_net
        order_points_redeemed""".split()
    values_expr = f"struct({', '.join(columns)})"
    initial_df = update_item_fact(lake, warehouse, run_at=RUN_AT).read()
    previous_df = materialize(
        initial_df.selectExpr(*join_keys, f"{values_expr} AS was")
    )
    *_, fact_table = runs.item_run(lake, warehouse, run_at=RUN_AT)
    item_id_expr = f"CAST(id_sales_order_item AS decimal(32, 0)) - IF(feed = 'flat', 0, {SPLIT_ID_BASE})"
    change_expr = f"CASE WHEN was IS NULL THEN 'new' WHEN was <=> {values_expr} THEN 'same' ELSE 'changed' END"
    joined_df = fact_table.read().join(previous_df, join_keys, "left")
    return joined_df.selectExpr(
        *join_keys[:-1],
        f"bigint({item_id_expr}) AS item_id",
        *columns,
        f"{change_expr} AS row_change",
    )


def attribution_files_to_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load attribution files newer than the history and return install cohorts over the combined data."""
    _, cohorts_table = runs.app_run(*open_snapshot(spark, data_dir), run_at=RUN_AT)
    return cohorts_table.read()


def web_shards_to_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all final shards and the two intraday shards, and return the daily funnel built from them."""
    _, funnel_table = runs.web_run(*open_snapshot(spark, data_dir), run_at=RUN_AT)
    return funnel_table.read().select(
        *funnels.PERIOD_KEY,
        *funnels.SEGMENT_COLUMNS,
        *funnels.COUNT_METRICS,
        "number_of_unique_users_overall",
    )


def listings_pages_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both portals' new crawls and return the main columns of the listing fact over all crawls."""
    *_, fact_table = runs.listing_run(*open_snapshot(spark, data_dir))
    columns = """listing_source_nk listing_nk crawl_date scrapping_date_nk property_type_name_en
        property_type_l1_name_en listing_created_at bedrooms_num price_aed city_name_en area_name_en
        listing_ageing_day"""
    return fact_table.read().select(columns.split())


def refresh_configured_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard job list's ``models`` schedule as a full refresh and return row counts per job output."""
    outputs_by_job = run_schedule(
        *open_snapshot(spark, data_dir),
        load_standard_job_list(),
        "models",
        RUN_AT,
        full_history=True,
    )
    return union_by_name(
        output.read().selectExpr(
            f"{literal(job)} AS job",
            f"{literal(output.name)} AS output",
            "count(*) AS row_count",
        )
        for job, outputs in outputs_by_job.items()
        for output in outputs
    )
