"""Tests for writing and maintaining tables, watermarks and reports."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tallyhouse import Lookback
from tallyhouse.sinks import maintenance, reports
from tallyhouse.sinks.marks import WatermarkLog
from tallyhouse.sinks.rejects import validate_and_replace
from tallyhouse.sinks.table import TableSpec
from tests.support import (
    at,
    list_data_files,
    make_df,
    collect_rows,
    settings,
    stopping_before_write_to,
)

FACT_SCHEMA = "day date, event string, amount int"
MONTHLY_SPEC = TableSpec("fact", month_of="day")
RUN_DATE = date(2025, 1, 5)
WEEK_LOOKBACK = Lookback(days=7)
STORED_ROWS = [
    (None, "view", 0),
    (date(2024, 11, 30), "view", 1),
    (date(2024, 12, 28), "view", 2),
    (date(2024, 12, 29), "buy", 3),
    (date(2025, 1, 2), "view", 4),
]


@pytest.fixture
def fact(spark, warehouse):
    table = warehouse.table(MONTHLY_SPEC)
    table.append(make_df(spark, FACT_SCHEMA, STORED_ROWS))
    return table


def test_date_filtered_read_prunes_month_partitions(spark, warehouse):
    table = warehouse.table(TableSpec("by_event", ("event",), month_of="day"))
    edge_case_rows = [(date(2025, 1, 3), "{a,*}", 5), (date(2025, 1, 4), None, 6)]
    table.append(make_df(spark, FACT_SCHEMA, STORED_ROWS + edge_case_rows))

    def get_input_months(df):
        return {path.partition("part_month=")[2][:7] for path in df.inputFiles()}

    recent_df = table.read(date(2024, 12, 29))
    single_day_df = table.read_days([date(2024, 11, 30)])
    assert collect_rows(recent_df) == STORED_ROWS[
        3:
    ] + edge_case_rows and get_input_months(recent_df) == {"2024-12", "2025-01"}
    assert collect_rows(single_day_df) == STORED_ROWS[1:2] and get_input_months(
        single_day_df
    ) == {"2024-11"}
    assert collect_rows(table.read(last=date(2024, 12, 28))) == STORED_ROWS[1:3]
    assert (
        collect_rows(table.read(date(2030, 1, 1)))
        == collect_rows(table.read_days([]))
        == []
    )


def test_schema_evolution_adds_string_columns_without_rewriting_files(spark, warehouse):
    table = warehouse.table("growing")
    table.append(make_df(spark, "id int, name string", [(1, "a")]))
    files_before = list_data_files(table.path)
    table.append(make_df(spark, "flag boolean, ID bigint", [(True, 2)]))
    assert collect_rows(table) == [(1, "a", None), (2, None, "True")]
    assert [column["type"] for column in json.loads(table.describe())] == [
        "int",
        "string",
        "string",
    ]
    assert files_before < list_data_files(table.path)


def test_reload_preserves_schema_and_skips_empty_batches(spark, warehouse, caplog):
    table = warehouse.table(TableSpec("declared", ("tenant",)))
    table.create(StructType.fromDDL("tenant string, sku string, price double"))
    table.append(make_df(spark, "tenant string, sku string", [("gone", "old")]))
    batch_df = make_df(
        spark, "price int, sku string, tenant string", [(3, "new", "007")]
    )
    assert table.truncate_reload(batch_df)
    assert not table.truncate_reload(batch_df.limit(0))
    assert not table.replace(batch_df.limit(0))
    assert "Skipped an empty batch" in caplog.text
    assert table.read().dtypes == [
        ("tenant", "string"),
        ("sku", "string"),
        ("price", "double"),
    ]
    assert collect_rows(table) == [("007", "new", 3.0)]
    with pytest.raises(ValueError, match="extra"):
        table.truncate_reload(batch_df.withColumn("extra", lit(1)))


def test_replace_overwrites_schema(spark, warehouse):
    table = warehouse.table("copy")
    table.replace(make_df(spark, "a int, b int", [(1, 2)]))
    table.replace(make_df(spark, "b string", [("x",)]))
    assert collect_rows(warehouse.table("copy")) == [("x",)]


def test_replace_preserves_existing_rows_on_write_failure(spark, warehouse):
    table = warehouse.table("copy")
    table.replace(spark.range(1))
    # Spark does not detect the missing codec until the write tasks run.
    with settings(spark, {"spark.sql.parquet.compression.codec": "lzo"}), pytest.raises(
        Exception, match="Lzo"
    ):
        table.replace(spark.range(5))
    assert collect_rows(table) == [(0,)]
    table.replace(spark.range(0), even_if_empty=True)
    assert collect_rows(table) == []


def test_refresh_applies_same_cutoff_to_deletes_and_inserts(spark, fact):
    november_files = {name for name in list_data_files(fact.path) if "2024-11" in name}
    incoming_df = make_df(
        spark,
        FACT_SCHEMA,
        [(date(2024, 12, 28), "view", 20), (date(2024, 12, 29), "view", 30)],
    )
    for _ in range(2):
        maintenance.refresh_window(fact, incoming_df, RUN_DATE, WEEK_LOOKBACK)
        assert collect_rows(fact) == [
            *STORED_ROWS[:3],
            (date(2024, 12, 29), "view", 30),
        ]
    assert november_files and november_files <= list_data_files(fact.path)


def test_refresh_with_empty_input_clears_window(spark, fact):
    assert (
        collect_rows(
            maintenance.refresh_window(
                fact, make_df(spark, FACT_SCHEMA, []), RUN_DATE, WEEK_LOOKBACK
            )
        )
        == STORED_ROWS[:3]
    )


def test_refresh_without_lookback_only_appends(spark, fact):
    maintenance.refresh_window(
        fact, make_df(spark, FACT_SCHEMA, STORED_ROWS[-1:]), RUN_DATE, lookback=None
    )
    assert collect_rows(fact) == [*STORED_ROWS, STORED_ROWS[-1]]


def test_refresh_of_one_event_preserves_other_events_in_same_partitions(spark, fact):
    incoming_df = make_df(
        spark,
        FACT_SCHEMA,
        [(date(2024, 12, 1), "view", 9), (date(2024, 12, 1), "buy", 9)],
    )
    maintenance.refresh_window(
        fact, incoming_df, RUN_DATE, Lookback(months=1), "month", event=["view"]
    )
    assert collect_rows(fact) == [
        *STORED_ROWS[:2],
        (date(2024, 12, 1), "view", 9),
        STORED_ROWS[3],
    ]


def test_failed_refresh_raises_without_data_loss(spark, fact):
    incoming_df = make_df(spark, FACT_SCHEMA, [(date(2025, 1, 1), "view", 5)])
    failing_df = incoming_df.repartition(2).withColumn(
        "amount", expr("IF(amount = 5, raise_error('broken'), amount)")
    )
    with pytest.raises(Exception, match="broken"):
        maintenance.refresh_window(fact, failing_df, RUN_DATE, WEEK_LOOKBACK)
    assert collect_rows(fact) == STORED_ROWS
    maintenance.refresh_window(fact, incoming_df, RUN_DATE, WEEK_LOOKBACK)
    assert collect_rows(fact) == [*STORED_ROWS[:3], (date(2025, 1, 1), "view", 5)]


@pytest.mark.parametrize(
    "rerun_lookback",
    [WEEK_LOOKBACK, Lookback(days=1)],
    ids=["same window", "later window"],
)
def test_rerun_restores_partition_lost_in_interrupted_swap(spark, fact, rerun_lookback):
    new_rows = [(date(2024, 12, 30), "view", 5)]
    with stopping_before_write_to(fact.name):
        maintenance.refresh_window(
            fact, make_df(spark, FACT_SCHEMA, new_rows), RUN_DATE, WEEK_LOOKBACK
        )
    # Simulate a crash after Spark deletes the old partition but before it renames the new one.
    shutil.rmtree(Path(fact.path, "part_month=2024-12-01"))
    maintenance.refresh_window(
        fact, make_df(spark, FACT_SCHEMA, new_rows), RUN_DATE, rerun_lookback
    )
    assert collect_rows(fact) == [*STORED_ROWS[:3], *new_rows]

    fact.append(make_df(spark, FACT_SCHEMA, new_rows))
    fact.repair()
    assert collect_rows(fact) == [*STORED_ROWS[:3], *new_rows * 2]
    assert len(list(Path(f"{fact.path}.staged").iterdir())) == 1


def test_replace_preserves_existing_report_on_write_failure(spark, warehouse):
    report = reports.Report(warehouse, "ids")
    report.replace(spark.range(1), ["id"])
    failing_df = spark.range(0, 9, numPartitions=1).selectExpr(
        "IF(id = 8, raise_error('broken'), id) AS id"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), pytest.raises(
        Exception, match="broken"
    ):
        report.replace(failing_df, ["id"])
    assert collect_rows(report.read()) == [(1, "0")]


@pytest.mark.parametrize(
    "spec",
    [
        TableSpec("plain"),
        TableSpec("folders", ("kind",)),
        TableSpec("hashed", bucket_of="id"),
    ],
    ids=lambda spec: spec.name,
)
def test_upsert_matches_keys_in_any_partition_layout(spark, warehouse, spec):
    table = warehouse.table(spec)
    schema = "id int, kind string"
    table.upsert(
        make_df(spark, schema, [(1, "a/b=c"), (2, None), (3, "stays")]), ["id"]
    )
    table.upsert(
        make_df(spark, schema, [(1, "moved"), (2, "moved"), (4, "stays")]), ["id"]
    )
    assert collect_rows(table) == [
        (1, "moved"),
        (2, "moved"),
        (3, "stays"),
        (4, "stays"),
    ]


def test_overwrite_clears_listed_partitions_whether_or_not_they_exist(spark, warehouse):
    table = warehouse.table(TableSpec("days", ("day",)))
    schema = "id int, day string"
    for rows in ([], [(1, "mon"), (2, "tue"), (3, "wed")], [(4, "mon")]):
        table.overwrite_partitions(
            make_df(spark, schema, rows), also=[{"day": "mon"}, {"day": "tue"}]
        )
    assert collect_rows(table) == [(3, "wed"), (4, "mon")]


def test_append_absent_is_idempotent(spark, fact):
    new_row = (date(2025, 2, 1), None, 5)
    for _ in range(2):
        fact.append_absent(
            make_df(spark, FACT_SCHEMA, [*STORED_ROWS, new_row]), ["day", "event"]
        )
    assert collect_rows(fact) == [*STORED_ROWS, new_row]


def test_single_month_read_does_not_open_other_partitions(fact):
    for name in list_data_files(fact.path):
        if "2024-12" not in name:
            Path(fact.path, name).write_bytes(b"damaged on purpose")
    assert (
        collect_rows(fact.read(date(2024, 12, 1), date(2024, 12, 31)))
        == STORED_ROWS[2:4]
    )


def test_orphan_files_from_interrupted_write_are_never_committed(spark, warehouse):
    table = warehouse.table("plain")
    table.append(spark.range(1).coalesce(1))
    (name,) = list_data_files(table.path)
    orphan_file = Path(
        table.path,
        "_temporary/0/task_202501050000_0001_m_000000/part_bucket=0/part-left.parquet",
    )
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_bytes(Path(table.path, name).read_bytes())
    Path(f"{table.path}.schema", "2.json.unfinished.draft").write_text("{")
    table.append(spark.range(1, 2))
    assert collect_rows(table) == [(0,), (1,)]


def test_refuses_to_write_to_directory_with_unmanaged_files(spark, warehouse):
    for target, options in (
        (warehouse.table("taken"), {}),
        (reports.Report(warehouse, "taken"), {"fields": ["id"]}),
    ):
        Path(target.path).mkdir(parents=True)
        Path(target.path, "notes.txt").write_text("mine")
        with pytest.raises(FileExistsError):
            target.replace(spark.range(1), **options)
        assert Path(target.path, "notes.txt").read_text() == "mine"


def test_untrusted_table_names_cannot_escape_warehouse_directory(warehouse):
    names = ["../up", "_hidden", "a b.c", "größe~"]
    for name in names:
        table = warehouse.table(name)
        table.create(StructType.fromDDL("id int"))
        assert Path(table.path).resolve().parent == Path(warehouse.root, "tables")
    assert sorted(warehouse.table_names()) == sorted(names)


def test_rows_with_null_required_columns_are_rejected(spark, warehouse):
    table = warehouse.table("lines")
    rejects = warehouse.table("rejects")
    df = make_df(
        spark,
        "feed string, sku string",
        [("flat", None), ("flat", ""), ("split", None)],
    )
    validate_and_replace(table, rejects, df, {"sku": "feed = 'flat'"})
    assert collect_rows(table) == [("flat", ""), ("split", None)]
    assert collect_rows(rejects) == [("flat", None, "sku")]


def test_each_scope_resumes_strictly_after_its_own_watermark(spark, warehouse):
    watermark_log = WatermarkLog(warehouse, "files", ["sender"])
    schema = "sender string, modified_at timestamp"
    initial_rows = [
        ("a", at("2025-01-01 10:00")),
        ("a", at("2025-01-03")),
        ("b", at("2025-01-01 08:00")),
    ]
    watermark_log.commit(
        watermark_log.next_batch(make_df(spark, schema, initial_rows)), at("2025-01-04")
    )
    assert watermark_log.marks() == {
        ("a",): at("2025-01-03"),
        ("b",): at("2025-01-01 08:00"),
    }

    files_df = make_df(
        spark,
        schema,
        [*initial_rows, *((sender, at("2025-01-02")) for sender in "abc")],
    )
    assert collect_rows(watermark_log.next_batch(files_df).files, "sender") == [
        ("b",),
        ("c",),
    ]
    assert collect_rows(
        watermark_log.next_batch(files_df, replay_date=date(2025, 1, 2)).files,
        "modified_at",
    ) == [(at("2025-01-03"),)]


def test_report_is_sorted_lexicographically_across_files(spark, warehouse, monkeypatch):
    monkeypatch.setattr(reports, "MAX_RECORDS_PER_FILE", 2)
    notes = [
        (999, ' two\r\nlines, "quoted" \\', True),
        (1000, None, False),
        (1000, "", None),
        *[(5, "same", True)] * 3,
    ]
    report = reports.Report(warehouse, "notes")
    report.replace(make_df(spark, "id int", []), ["id"])
    assert report.read().columns == ["line_no", "id"] and report.read().isEmpty()
    assert report.replace(
        make_df(spark, "id int, note string, flag boolean", notes),
        ["id", "absent", "note", "flag"],
    )
    assert not report.replace(make_df(spark, "id int", []), ["id"])
    assert len(list_data_files(report.path)) >= 3
    assert collect_rows(report.read()) == [
        (1, "1000", "", "nan"),
        (2, "1000", "nan", "False"),
        *((line_no, "5", "same", "True") for line_no in (3, 4, 5)),
        (6, "999", notes[0][1], "True"),
    ]
