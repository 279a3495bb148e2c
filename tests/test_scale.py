"""Tests for the physical plan properties that determine whether jobs scale on a large cluster."""

import re
from datetime import date
from functools import partial
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse import Lake, session
from tallyhouse.catalog.builds import get_current_products
from tallyhouse.operators import sizing
from tallyhouse.operators.aggregates import aggregate, get_two_lowest
from tallyhouse.operators.joins import left_join_children, lookup
from tallyhouse.operators.ordered import with_preceding
from tallyhouse.operators.placement import reduce_by_output_partition, task_count
from tallyhouse.orders import flat_feed, item_fact
from tallyhouse.orders.shop import Shop
from tallyhouse.sinks.rejects import unpacked_once
from tallyhouse.sinks.table import TableSpec
from tallyhouse.sources.delimited import read_blocks, parse_records
from tallyhouse.web import funnels, journeys
from tallyhouse.web.events import merge_repeats
from tallyhouse.web.jobs import (
    build_funnel,
    final_visits,
    load_web_events,
    read_stored_visits,
    trace_orders,
)
from tests.support import (
    at,
    list_data_files,
    make_file_row,
    get_executed_plan,
    populate_lake,
    capture_last_write,
    collect_rows,
    settings,
    make_web_event,
)

# Lower Spark's thresholds so that small test datasets are planned like billions of rows.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB",
}
ROW_COUNT = 60_000
RUN_AT = at("2025-01-05 12:00")


@pytest.fixture
def hot(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with settings(spark, LARGE_SCALE_SETTINGS):
        df = spark.range(0, ROW_COUNT, numPartitions=16)
        yield df.selectExpr(
            "id", "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
        )


@pytest.fixture
def sample(spark, sample_lakes):
    return Lake(spark, str(sample_lakes / "sf0.001"))


def largest_task_share(df) -> float:
    """Return the fraction of rows in ``df`` produced by the largest task of the final stage."""
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return max(
        entry["counts"] for entry in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


def test_lookup_splits_skewed_key_when_joined_to_own_aggregate(hot):
    assert (
        largest_task_share(
            lookup(hot, aggregate(hot, ["key"], size="count(*)"), ["key"])
        )
        < 0.1
    )


def test_left_join_splits_skewed_key_on_right_side(hot):
    assert (
        largest_task_share(
            left_join_children(hot.select("key").distinct(), (hot, "key"))
        )
        < 0.1
    )


def test_running_total_distributes_skewed_key_across_tasks(hot):
    assert (
        largest_task_share(with_preceding(hot, ["key"], ["id"], earlier=("sum", "1")))
        < 0.2
    )


def test_write_uses_many_tasks_for_skewed_partition_and_one_for_small_partition(
    hot, warehouse
):
    table = warehouse.table(TableSpec("uneven", ("part",)))
    table.append(hot.selectExpr("*", "IF(key = 0, 'hot', string(id % 100)) AS part"))
    partition_dirs = [name.partition("/")[0] for name in list_data_files(table.path)]
    assert (
        partition_dirs.count("part=hot") >= 8
        and min(map(partition_dirs.count, partition_dirs)) == 1
    )


def test_task_count_scales_with_row_count(hot):
    assert task_count(hot, 0) == 1
    assert task_count(hot, 10**9) == pytest.approx(
        200 * task_count(hot, 5 * 10**6), rel=0.01
    )


def test_task_count_is_capped_near_threshold_to_avoid_shuffle_buffering(hot):
    assert [task_count(hot, millions * 10**6) for millions in (10, 20)] == [200, 200]


def test_reduces_skewed_key_before_repartitioning_and_splits_only_large_partitions(hot):
    df = hot.selectExpr("key", *(f"payload AS payload_{n}" for n in range(10)))
    partition_col = expr("IF(key % 100 = 1, NULL, 'large')")
    reduce_spy = mock.Mock(side_effect=merge_repeats)
    merged_df = reduce_by_output_partition(
        df, ["key"], reduce_spy, [partition_col], outline=hot
    )
    assert largest_task_share(reduce_spy.call_args.args[0]) < 0.15
    assert collect_rows(merged_df) == collect_rows(merge_repeats(df, ["key"]))
    partition_values = [
        value
        for value, _ in set(
            collect_rows(merged_df.select(partition_col, spark_partition_id()))
        )
    ]
    assert partition_values.count(None) == 1 and partition_values.count("large") >= 8


def test_web_events_are_deduplicated_and_partitioned_in_one_shuffle(
    sample, warehouse, monkeypatch
):
    monkeypatch.setattr(sizing, "cores", lambda df: 1)
    for date_range in (
        {"last_day": date(2024, 11, 30)},
        {"first_day": date(2024, 12, 1)},
    ):
        plan = get_executed_plan(
            capture_last_write(
                partial(load_web_events, sample, warehouse, run_at=RUN_AT, **date_range)
            )
        )
        assert plan.count("REPARTITION_BY_NUM") == 1 and "hashpartitioning" not in plan


def test_large_file_records_are_distributed_across_tasks(spark, lake, warehouse):
    populate_lake(
        lake,
        landing_files=[
            make_file_row(
                "long.csv", "\n".join(["n", *map("{:030}".format, range(ROW_COUNT))])
            )
        ],
    )
    with (
        settings(spark, LARGE_SCALE_SETTINGS),
        unpacked_once(read_blocks(lake.files("*")), warehouse, "long") as blocks_df,
    ):
        assert largest_task_share(parse_records(blocks_df, ["n"])) < 0.25


@pytest.mark.parametrize(("row_groups", "is_shuffled"), [(1, True), (100, False)])
def test_repartitions_only_scans_with_few_row_groups(
    spark, tmp_path, monkeypatch, row_groups, is_shuffled
):
    monkeypatch.setattr(sizing, "cores", lambda df: 8)
    pq.write_table(
        pa.table({"id": range(row_groups)}),
        tmp_path / "a b+c%.parquet",
        row_group_size=1,
    )
    scan_df = spark.read.parquet(str(tmp_path))
    assert (sizing.repartition_if_needed(scan_df) is not scan_df) == is_shuffled


def test_get_two_lowest_applies_group_limit_before_shuffle(hot):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(get_two_lowest(hot, ["key"], {"id": "id"})),
    )


def test_funnel_scans_once_with_predicate_pushdown_and_column_pruning(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            funnels.build_platform_funnel(
                final_visits(sample, ["page_view"], date(2024, 12, 1)), "month"
            )
        )
    (scan,) = set(re.findall(r"PushedFilters: .*", plan))
    assert (
        "EqualTo(event_name,page_view)" in scan
        and "GreaterThanOrEqual(event_timestamp," in scan
    )
    assert (
        "app_info:struct<install_source:string>" in scan
        and "items" not in scan
        and "geo" not in scan
    )
    assert plan.count("FileScan") == 1


def test_funnel_shuffles_stored_events_and_ids_once_each(sample, warehouse):
    load_web_events(sample, warehouse, run_at=RUN_AT)
    with mock.patch.object(
        funnels, "aggregate", side_effect=aggregate
    ) as aggregate_spy:
        build_funnel(sample, warehouse, run_date=RUN_AT.date(), source="event_tables")
    (ids_df,) = (
        call.args[0]
        for call in aggregate_spy.call_args_list
        if funnels.OVERALL_METRICS.keys() <= call.kwargs.keys()
    )
    assert get_executed_plan(ids_df).count("Exchange") == 2


def test_stored_bot_visits_are_distributed_across_tasks(lake, warehouse):
    timestamps = [
        f"2024-12-{day:02} {hour:02}:00" for day in range(1, 11) for hour in range(24)
    ]
    populate_lake(
        lake,
        web_events=[
            make_web_event("view", timestamp, "robot", ga_session_id=1)
            for timestamp in timestamps
        ],
    )
    load_web_events(lake, warehouse, run_at=RUN_AT)
    assert (
        largest_task_share(read_stored_visits(warehouse, None, None, tasks=16)) < 0.15
    )


def test_order_journey_events_are_joined_only_once(lake, warehouse):
    views = [
        make_web_event("view", f"2025-01-01 {hour:02}:00", "u", ga_session_id=1)
        for hour in range(20)
    ]
    populate_lake(
        lake,
        web_events=[
            *views,
            make_web_event(
                "purchase", "2025-01-02", "u", ga_session_id=1, transaction_id="A--1"
            ),
        ],
    )
    load_web_events(lake, warehouse, run_at=RUN_AT)
    with (
        mock.patch.object(journeys, "lookup", side_effect=lookup) as lookup_spy,
        mock.patch.object(
            journeys, "with_preceding", side_effect=with_preceding
        ) as with_preceding_spy,
    ):
        assert trace_orders(lake, warehouse).read().count() == 21
    assert sorted(call.args[0].count() for call in lookup_spy.call_args_list) == [1, 21]
    assert "Join" not in get_executed_plan(with_preceding_spy.call_args.args[0])


def test_page_group_matching_avoids_nested_loop_join(sample):
    plan = get_executed_plan(
        funnels.build_page_funnel(
            final_visits(sample), "day", sample.sheet("page_groups")
        )
    )
    assert "Join" not in plan and "Cartesian" not in plan


def test_messages_are_parsed_once_without_python_udfs(sample):
    plan = get_executed_plan(
        flat_feed.orders(
            flat_feed.parse(sample.messages("flat")), sample.sheet("denylist")
        )
    )
    assert plan.count("from_json(") == 1 and not re.search("Python|Arrow", plan)


def test_item_fact_scans_items_and_states_once_without_window_functions(
    spark, sample, warehouse
):
    shop = Shop.load(sample, warehouse)
    products_df = get_current_products(sample, warehouse)
    items_df = item_fact.compute_item_lifecycles(
        shop, sample.sheet("status"), RUN_AT, products_df
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(items_df) + get_executed_plan(
            item_fact.allocate_points(items_df)
        )
    assert not re.search("Window|Cartesian|NestedLoop", plan)
    assert (
        plan.count("shop_order_items.parquet")
        == plan.count("shop_item_states.parquet")
        == 1
    )


def test_points_allocation_distributes_skewed_order_across_tasks(hot):
    order_exprs = (
        "key AS fk_sales_order",
        "'b2c' AS business_type",
        "'flat' AS feed",
        "9 AS order_points",
    )
    items_df = hot.selectExpr(
        "payload", *order_exprs, "1 AS lowest_rank", "id AS item_aggregation_price"
    )
    assert largest_task_share(item_fact.allocate_points(items_df)) < 0.1


def test_materialize_checkpoints_to_shared_directory(spark):
    materialized_df = session.materialize(spark.range(3))
    assert not materialized_df.storageLevel.useMemory and materialized_df.count() == 3
    assert (
        session.get_shared_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_never_falls_back_to_local_scratch_directory():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(cluster_spark)
