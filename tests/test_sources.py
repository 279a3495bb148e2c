"""Tests for reading JSON, delimited files, archives, directories and databases. All malformed input is synthetic."""

import csv
import io
import os
import random
from collections import Counter
from datetime import date
from unittest import mock

import duckdb
import pytest

from tallyhouse import Lake
from tallyhouse.sinks.rejects import unpacked_once
from tallyhouse.sources import delimited, documents, files, unpacking
from tallyhouse.sources.databases import JdbcDatabase
from tests.support import (
    at,
    make_file_row,
    populate_lake,
    make_df,
    make_gzip,
    collect_rows,
    settings,
    make_zip,
)


def parse_json_bodies(spark, bodies, schema, **options):
    return documents.parse_bodies(
        make_df(spark, "body string", [(body,) for body in bodies]), schema, **options
    )


def test_body_must_be_single_complete_json_object(spark):
    valid_bodies = ['{"a": 1}', ' {"a": 1, "a": 2}\n', "{}"]
    invalid_bodies = [
        "",
        "null",
        "[{}]",
        '"text"',
        '{"a": 1',
        '{"a": 1} and more',
        '{"a": 1}{"a": 2}',
        "{'a': 1}",
        None,
    ]
    parsed_df = parse_json_bodies(
        spark, valid_bodies + invalid_bodies, documents.build_string_struct(["a"])
    ).where("document IS NOT NULL")
    assert {body for (body,) in collect_rows(parsed_df, "body")} == set(valid_bodies)


def test_type_mismatch_does_not_affect_other_fields(spark):
    schema = documents.build_string_struct(
        ["last"],
        inner=documents.build_string_struct(["x"]),
        items="array<struct<x: string>>",
    )
    bodies = [
        '{"inner": "", "items": 5, "last": 1}',
        '{"inner": [1], "items": {"x": 1}, "last": "2"}',
    ]
    fields_df = parse_json_bodies(spark, bodies, schema).selectExpr(
        "document.last", "document.inner.x", "document.items"
    )
    assert collect_rows(fields_df) == [("1", None, None), ("2", None, None)]


def test_numbers_as_written_preserves_original_formatting(spark):
    body = r'{"a": 1.50, "b": "x\": 2.50", "c": 1e3, "d": 7}'
    fields_df = parse_json_bodies(
        spark, [body], documents.build_string_struct("abcd"), numbers_as_written=True
    ).select("document.*")
    assert collect_rows(fields_df) == [("1.50", 'x": 2.50', "1e3", "7")]


def test_to_string_map_distinguishes_json_values_from_similar_strings(spark):
    body = r'{"yes": true, "word": "true", "none": null, "list": [1, "é"], "nested": {"a": 1}, "brace": "{\"q\"\n"}'
    string_maps_df = parse_json_bodies(
        spark, [body], documents.VARIANT_MAP_TYPE
    ).selectExpr(
        documents.to_string_map("document", capital_booleans=True),
        documents.to_string_map("document", objects=False),
    )
    common_entries = {
        "word": "true",
        "none": None,
        "list": '[1,"é"]',
        "brace": '{"q"\n',
    }
    assert tuple(string_maps_df.first()) == (
        {"yes": "True", "nested": '{"a":1}', **common_entries},
        {"yes": "true", **common_entries},
    )


def test_columns_are_matched_by_header_in_plain_gzip_and_zip_files(lake):
    populate_lake(
        lake,
        landing_files=[
            make_file_row("plain.csv", '\ufeffa,b\r\n1,"x,\n""y"""\r\n\r\n2\r\n'),
            make_file_row("packed.csv.gz", make_gzip("b,c,a\nz,,3\n,,4")),
            make_file_row(
                "bundle.zip", make_zip({"one.csv": "a\n5\n", "empty.csv": "a,b\n"})
            ),
        ],
    )
    records_df = delimited.parse_records(
        delimited.read_blocks(lake.files("*")), ["a", "b"], keep=["member"]
    )
    assert collect_rows(records_df) == [
        ("one.csv", "5", None),
        ("packed.csv.gz", "3", "z"),
        ("packed.csv.gz", "4", None),
        ("plain.csv", "1", 'x,\n"y"'),
        ("plain.csv", "2", None),
    ]


def test_rejects_truncated_archives_but_keeps_records_with_invalid_bytes(
    lake, warehouse
):
    populate_lake(
        lake,
        landing_files=[
            make_file_row("cut.gz", make_gzip("a\n" + "1\n" * 90_000)[:-9]),
            make_file_row("cut.zip", make_zip({"m": "a\n1"})[:-9]),
            make_file_row("latin.csv", b"a\nfirst\ncaf\xe9\nlast"),
        ],
    )
    with unpacked_once(
        delimited.read_blocks(lake.files("*")), warehouse, "mixed"
    ) as blocks_df:
        assert collect_rows(delimited.parse_records(blocks_df, ["a"])) == [
            ("caf\N{REPLACEMENT CHARACTER}",),
            ("first",),
            ("last",),
        ]
    assert collect_rows(warehouse.table("rejected_mixed_files"), "file_path") == [
        ("cut.gz",),
        ("cut.zip",),
    ]
    assert collect_rows(delimited.read_headers(lake.files("*"))) == [
        ("latin.csv", "latin.csv", ["a"])
    ]


@pytest.mark.parametrize("separator", [",", "|", "\t"])
def test_field_parsing_matches_csv_module(lake, separator):
    rng = random.Random(0)
    fields = [
        "",
        "x",
        " é ",
        '5" disk',
        '""',
        f'"a{separator}b"',
        '"two\r\nlines"',
        '"say ""hi"""',
        '"q"tail',
        "\\",
    ]
    lines = (
        separator.join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(15_000)
    )
    text = separator.join("abc") + "".join(
        rng.choice(["\n", "\r\n"]) + line for line in lines
    )
    _, *expected_records = filter(
        None, csv.reader(io.StringIO(text, newline=""), delimiter=separator)
    )
    populate_lake(lake, landing_files=[make_file_row("mixed.csv", text)])
    blocks_df = delimited.read_blocks(lake.files("*"), separator)
    assert collect_rows(
        delimited.parse_records(blocks_df, "abc", keep=[delimited.RECORD_NO])
    ) == [
        (record_no, *(field or None for field in [*record, "", ""][:3]))
        for record_no, record in enumerate(expected_records, 1)
    ]
    expected_malformed = [
        (record_no, record)
        for record_no, record in enumerate(expected_records, 1)
        if len(record) > 3
    ]
    assert (
        collect_rows(delimited.find_malformed_records(blocks_df), "record_no", "fields")
        == expected_malformed
    )


def test_files_over_content_size_limit_are_streamed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "MAX_CONTENT_BYTES", 5)
    contents = {
        "small.csv": b"a\n1",
        "large a+b%.csv": b'a\n"2\n3"\n',
        "large.zip": make_zip({"m": "a\n4"}),
    }
    for name, content in (contents | {"large.gz": make_gzip("a\n5")}).items():
        (tmp_path / name).write_bytes(content)
    blocks_df = delimited.read_blocks(
        Lake(spark, str(tmp_path), str(tmp_path)).files("*")
    )
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "5"}):
        assert collect_rows(delimited.parse_records(blocks_df, ["a"])) == [
            ("1",),
            ("2\n3",),
            ("4",),
            ("5",),
        ]


def test_record_numbers_are_preserved_across_blocks(lake):
    record_count = unpacking.BYTES_PER_BLOCK // 2
    populate_lake(
        lake,
        landing_files=[
            make_file_row(
                "long.csv", "\n".join(["n", *map(str, range(1, record_count + 1))])
            )
        ],
    )
    records_df = delimited.parse_records(
        delimited.read_blocks(lake.files("*")), ["n"], keep=[delimited.RECORD_NO]
    )
    assert collect_rows(records_df) == [(n, str(n)) for n in range(1, record_count + 1)]


def test_path_patterns(lake):
    paths = ["a/1/x.csv", "a/1/2/x.csv", "a/1/xxcsv", "a/q/x.csv", "b/a/1/x.csv"]
    populate_lake(lake, landing_files=[make_file_row(path, "") for path in paths])
    assert collect_rows(lake.files("a/#/x.csv"), "file_path") == [("a/1/x.csv",)]
    assert lake.files("a/*/x.csv").count() == 2
    assert lake.files("a/**.csv", "b/**").count() == 4


@pytest.mark.parametrize(
    ("start", "first"),
    [
        (None, date(2024, 12, 29)),
        (date(2025, 2, 1), date(2024, 12, 29)),
        (date(2025, 1, 4), date(2025, 1, 4)),
    ],
)
def test_search_defaults_to_last_week_for_missing_or_future_start(start, first):
    days = files.get_search_days(date(2025, 1, 5), start)
    assert (days[0], days[-1]) == (first, date(2025, 1, 5))


def test_reads_files_messages_and_sheets_from_landing_directories(spark, tmp_path):
    contents = {
        "messages/2024/12/31/flat/b2c/1.json": "{}",
        "messages/2025/1/2/split/b2b/a b+c%.json": "{}",
        "messages/2025/01/02/flat/b2c/3.json": "{}",
        "messages/2024/11/01/flat/b2c/old.json": "{}",
        "files/feeds/0/flat.csv": "a\n1\n",
        "sheets/cities.csv": "Business Type,Order City Name,City Name EN\nb2c,oldtown,Old Town\n",
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (0, at("2025-01-03").timestamp()))
    lake = Lake(
        spark,
        *(str(tmp_path / subdir) for subdir in ("", "files", "messages", "sheets")),
    )

    assert collect_rows(
        lake.messages(days=files.get_search_days(date(2025, 1, 5)))
    ) == [
        ("2024/12/31/flat/b2c/1.json", at("2025-01-03"), "flat", "b2c", "{}"),
        ("2025/01/02/flat/b2c/3.json", at("2025-01-03"), "flat", "b2c", "{}"),
        ("2025/1/2/split/b2b/a b+c%.json", at("2025-01-03"), "split", "b2b", "{}"),
    ]
    feed_files = collect_rows(lake.files("feeds/*/flat.csv", "missing/*"))
    assert feed_files == [("feeds/0/flat.csv", at("2025-01-03"), b"a\n1\n", None)]
    assert collect_rows(lake.sheet("cities")) == [(1, "oldtown", "Old Town", "b2c")]


def test_missing_lake_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Lake(spark, str(tmp_path / "nowhere"))


def test_jdbc_read_partitions_on_first_numeric_column(spark):
    reader_calls = []

    # Stub the JDBC reader because these tests do not start a database.
    def fake_reader(**options):
        reader_calls.append(options)
        if "information_schema" in options.get("query", ""):
            return mock.Mock(
                load=lambda: make_df(
                    spark, "table_name string", [("units",), ("leads",)]
                )
            )
        if "query" in options:
            return mock.Mock(load=lambda: make_df(spark, "lo int, hi int", [(3, 90)]))
        return mock.Mock(load=lambda: make_df(spark, "name string, id int", []))

    database = JdbcDatabase(spark, "jdbc:made-up", "sales", connections=4)
    with mock.patch.object(database, "_reader", fake_reader):
        assert database.table_names() == ["leads", "units"]
        database.read("leads")
    assert reader_calls[-1] == {
        "dbtable": '"sales"."leads"',
        "partitionColumn": "id",
        "lowerBound": "3",
        "upperBound": "90",
        "numPartitions": "4",
    }


def test_jdbc_string_range_predicates_match_each_row_exactly_once(spark):
    names = [None, "", *["o'hara"] * 30, *(f"unit {i:02}" for i in range(88))]
    # Use in-process DuckDB in place of the source database to run the generated SQL.
    connection = duckdb.connect()
    connection.execute(
        "CREATE SCHEMA sales; CREATE TABLE sales.units AS SELECT unnest(?) AS name",
        [names],
    )
    jdbc_mock = mock.Mock()

    def fake_reader(**options):
        if "query" in options:
            return mock.Mock(
                load=lambda: make_df(
                    spark,
                    "tile int, hi string",
                    connection.sql(options["query"]).fetchall(),
                )
            )
        return mock.Mock(load=lambda: make_df(spark, "name string", []), jdbc=jdbc_mock)

    database = JdbcDatabase(spark, "jdbc:made-up", "sales", connections=6)
    with mock.patch.object(database, "_reader", fake_reader):
        database.read("units")
    partitions = [
        connection.sql(f"FROM sales.units WHERE {predicate}").fetchall()
        for predicate in jdbc_mock.call_args.kwargs["predicates"]
    ]
    assert Counter(
        name for partition in partitions for (name,) in partition
    ) == Counter(names)
    assert list(map(len, partitions)) == [41, 20, 20, 20, 19]
