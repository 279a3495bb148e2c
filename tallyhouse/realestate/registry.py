"""Land registry sales and rents. Each fetch is a full snapshot of its requested date range."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.casts import MISSING_VALUE, safe_cast_sql
from tallyhouse.functions.dates import PROPERTY_OFFSET_HOURS, to_local_date
from tallyhouse.functions.naming import snake_name
from tallyhouse.functions.predicates import in_range
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.cleaning import drop_columns_by_suffix, fill_missing_strings
from tallyhouse.operators.joins import KeySet
from tallyhouse.realestate.listing_fact import MEASURE_TYPE, UNKNOWN_MEASURE
from tallyhouse.sources.documents import (
    read_pages,
    expand_map_to_columns,
    build_string_struct,
)


@dataclass(frozen=True)
class RegistryDataset:
    """A registry record type: its API, its number, time and amount fields, and other fields that are always stored."""

    api: str
    number: str
    time: str
    amount: str
    others: Sequence[str]


_COMMON_FIELDS = ("AREA_EN", "USAGE_EN", "PROP_TYPE_EN", "ACTUAL_AREA", "PROJECT_EN")
_SALES_FIELDS = (
    "GROUP_EN",
    "PROCEDURE_EN",
    "PROP_SB_TYPE_EN",
    "ROOMS_EN",
    "IS_OFFPLAN_EN",
)
DATASETS = {
    "sales": RegistryDataset(
        "registry_sales",
        "TRANSACTION_NUMBER",
        "INSTANCE_DATE",
        "TRANS_VALUE",
        _SALES_FIELDS + _COMMON_FIELDS,
    ),
    "rents": RegistryDataset(
        "registry_rents",
        "CONTRACT_NUMBER",
        "REGISTRATION_DATE",
        "ANNUAL_AMOUNT",
        _COMMON_FIELDS,
    ),
}
TRANSLATION_SUFFIX = "_ar"


def parse_valid_pages(
    pages: DataFrame,
    dataset: RegistryDataset,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Parse pages that overlap the date range, keeping those with a ``records`` array, even an empty one."""
    overlaps_range = in_range("date_to", first=start_date) & in_range(
        "date_from", last=end_date
    )
    overlapping_pages = pages.where("date_from <= date_to").where(overlaps_range)
    schema = build_string_struct(
        response=build_string_struct(result="array<map<string, string>>")
    )
    return (
        read_pages(overlapping_pages, dataset.api, schema, numbers_as_written=True)
        .selectExpr(
            "fetched_at AS inserted_at",
            "date_from",
            "date_to",
            "document.response.result AS records",
        )
        .where("records IS NOT NULL")
    )


def get_latest_fetches(
    pages: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Return the latest fetch timestamp for each ``record_date`` covered by the valid pages."""
    date_ranges = aggregate(
        pages, ["date_from", "date_to"], inserted_at="max(inserted_at)"
    )
    covered_dates = date_ranges.selectExpr(
        "inserted_at", "explode(sequence(date_from, date_to)) AS record_date"
    )
    return aggregate(
        covered_dates.where(in_range("record_date", start_date, end_date)),
        ["record_date"],
        inserted_at="max(inserted_at)",
    )


def get_current_records(
    pages: DataFrame,
    latest_fetches: DataFrame,
    dataset: RegistryDataset,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Return the string-typed records from the latest fetch for each date.

    This is equivalent to each fetch overwriting its date range in chronological order, but takes a single pass.
    Records without a record number, or dated outside their page's range, are skipped.
    """
    valid_records = (
        pages.selectExpr("*", "explode(records) AS record")
        .selectExpr(
            "*",
            f"date({safe_cast_sql(f'record.{dataset.time}', 'timestamp')}) AS record_date",
        )
        .where(
            f"record.{dataset.number} <> '' AND record_date BETWEEN date_from AND date_to"
        )
    )
    current_records = (
        KeySet(latest_fetches)
        .members(valid_records)
        .select("record", "record_date", "inserted_at")
    )
    field_names = dict.fromkeys(
        [dataset.number, dataset.time, dataset.amount, *dataset.others, *fields]
    )
    flattened_df = expand_map_to_columns(
        current_records, "record", list(field_names), snake_name
    )
    return fill_missing_strings(
        drop_columns_by_suffix(flattened_df, TRANSLATION_SUFFIX)
    )


def build_transaction_fact(sales: DataFrame) -> DataFrame:
    """Cast and rename stored sales records to the reporting schema, with dates in local time."""
    local_date = to_local_date(
        safe_cast_sql("instance_date", "timestamp"), PROPERTY_OFFSET_HOURS
    )
    return sales.withColumn("transaction_date_nk", local_date).selectExpr(
        "transaction_date_nk",
        "transaction_number AS transaction_nk",
        "group_en AS transaction_type_name_en",
        "procedure_en AS transaction_subtype_name_en",
        "usage_en AS deal_type_name_en",
        "area_en AS district_name_en",
        "prop_type_en AS property_type_name_en",
        "prop_sb_type_en AS property_subtype_name_en",
        "rooms_en AS property_room_number_en",
        "is_offplan_en AS property_completion_name_en",
        f"{safe_cast_sql('trans_value', MEASURE_TYPE)} AS transaction_value_aed",
        f"IF(project_en = '{MISSING_VALUE}', 'unidentified', project_en) AS building_name_en",
        f"coalesce({safe_cast_sql('actual_area', MEASURE_TYPE)}, {UNKNOWN_MEASURE}) AS size",
    )
