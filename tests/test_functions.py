"""Tests for column expressions and naming rules."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.functions import casts, dates, naming
from tallyhouse.functions.dates import Lookback
from tests.support import at, make_df, collect_rows

# Synthetic dirty inputs and their expected cast results, grouped by target type.
CAST_CASES = {
    "bigint": {
        "12": 12,
        " -3 ": -3,
        "12.0": 12,
        "1.2E7": 12_000_000,
        "12.5": None,
        "9" * 20: None,
        "n/a": None,
    },
    "double": {
        "1.5": 1.5,
        ".5": 0.5,
        "2e3": 2000.0,
        "nan": None,
        "Infinity": None,
        "1d": None,
        "": None,
    },
    "decimal(9, 2)": {"1.5": Decimal("1.50"), "NULL": None, "1e20": None},
    "boolean": {"True": True, "0": False, "yes": None, "nan": None},
    "flag": {"1": True, "true": False, None: False},
    "date": {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024": None},
    "timestamp": {
        "2024-01-02 03:04:05": at("2024-01-02 03:04:05"),
        "2024-01-02T03:00:00.000+03:00": at("2024-01-02"),
        "0000-00-00 00:00:00": None,
        "12:00": None,
    },
    "instant": {
        "86400": at("1970-01-02"),
        "2024-01-02T00:00:00Z": at("2024-01-02"),
        "soon": None,
    },
}
HEADER_CASES = {
    "{created_at}": ("_created_at_", "_created_at_"),
    "createdAt": ("createdat", "created_at"),
    "customerID": ("customerid", "customer_id"),
    "AREA_ID": ("area_id", "area__id"),
    "name.en_US": ("name_en_us", "name_en_us"),
    "Price,  net": ("price_net", "price_net"),
    "Größe": ("gr__e", "gr__e"),
}


@pytest.mark.parametrize("kind", CAST_CASES)
def test_safe_cast_returns_typed_value_or_null(spark, kind):
    input_df = make_df(spark, "text string", [(text,) for text in CAST_CASES[kind]])
    assert (
        dict(
            collect_rows(
                input_df.select("text", casts.safe_cast("text", kind).alias("value"))
            )
        )
        == CAST_CASES[kind]
    )


def test_safe_cast_rejects_unknown_type():
    with pytest.raises(ValueError, match="colour"):
        casts.safe_cast_sql("text", "colour")


def test_header_normalization_matches_in_python_and_spark(spark):
    assert {
        header: (naming.plain_name(header), naming.snake_name(header))
        for header in HEADER_CASES
    } == HEADER_CASES
    header = col("header")
    normalized_df = make_df(
        spark, "header string", [(text,) for text in HEADER_CASES]
    ).select(
        header,
        naming.plain_name_of(header).alias("plain"),
        naming.snake_name_of(header).alias("snake"),
    )
    assert {
        raw: (plain, snake) for raw, plain, snake in collect_rows(normalized_df)
    } == HEADER_CASES


def test_timestamp_names_are_detected_by_suffix_only():
    assert [
        naming.is_timestamp_name(name)
        for name in ("created_at", "_seen_at_", "sku_attribute")
    ] == [True, True, False]


@given(st.lists(st.text("aAb_", max_size=3)))
def test_resolved_names_are_unique_ignoring_case(names):
    resolved = naming.resolve_name_collisions(names, taken=["a"])
    assert list(resolved.values()) == names
    assert len({name.lower() for name in resolved} | {"a"}) == len(names) + 1


def test_escapes_special_characters_in_sql_literals_and_identifiers(spark):
    texts = [
        "it's",
        "back\\slash",
        "${spark.master}",
        "`tick`",
        "a.b c",
        "50%_",
        "line\nbreak",
    ]
    row = (
        spark.range(1)
        .selectExpr(
            *(f"{naming.literal(text)} AS c{i}" for i, text in enumerate(texts))
        )
        .first()
    )
    assert list(row) == texts
    assert spark.range(1).selectExpr(f"id AS {naming.quoted('a.`b` c')}").columns == [
        "a.`b` c"
    ]


def test_computes_local_dates_and_full_days_between(spark):
    input_df = make_df(
        spark,
        "early timestamp, late timestamp",
        [(at("2024-01-31 21:00"), at("2024-02-02 20:59"))],
    )
    result_df = input_df.select(
        dates.to_local_date("early"),
        dates.to_local_month("early"),
        dates.full_days_between("early", "late"),
        dates.full_days_between("late", "early"),
    )
    assert tuple(result_df.first()) == (date(2024, 2, 1), date(2024, 2, 1), 1, -1)


@pytest.mark.parametrize(
    ("text", "grain", "first"),
    [
        ("7d", "day", date(2024, 3, 24)),
        ("1 month", "day", date(2024, 2, 29)),
        ("3m", "month", date(2023, 12, 1)),
        ("0 days", "month", date(2024, 3, 1)),
    ],
)
def test_lookback_returns_window_start_date(text, grain, first):
    assert Lookback.parse(text).start(date(2024, 3, 31), grain) == first


def test_lookback_rejects_invalid_format():
    with pytest.raises(ValueError, match="look-back"):
        Lookback.parse("a while")
