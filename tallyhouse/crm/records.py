"""Helpers for versioned CRM records. The current version is the one with the latest ``seen_at``."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.casts import build_mapping_exprs
from tallyhouse.functions.naming import literal, string_array_sql
from tallyhouse.operators.aggregates import get_last_per_key
from tallyhouse.operators.ordered import with_preceding
from tallyhouse.operators.sizing import repartition_if_needed
from tallyhouse.sources.documents import parse_bodies, build_string_struct

RECORD_KEY = ("record_id", "object_name")
PAGE_SIZE = 2_000


def extract_body_fields(
    versions: DataFrame, fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Replace ``body`` with columns specified as ``{column: (body field, type)}``. Unparseable values are null."""
    parsed = parse_bodies(
        versions, build_string_struct(source for source, _ in fields.values())
    )
    column_mapping = {
        name: (f"document.{source}", dtype) for name, (source, dtype) in fields.items()
    }
    return parsed.selectExpr(
        "* EXCEPT (body, document)", *build_mapping_exprs(column_mapping)
    )


def field_list_sql(fields: Mapping[str, Sequence[str]]) -> str:
    """Return SQL that looks up the field list for a row's object, or null if the object is not in ``fields``."""
    map_entries = (
        f"{literal(name)}, {string_array_sql(dict.fromkeys(field_names))}"
        for name, field_names in fields.items()
    )
    return f"CAST(map({', '.join(map_entries)}) AS map<string, array<string>>)[object_name]"


def get_current_records(
    versions: DataFrame, object_name: str, **fields: tuple[str, str]
) -> DataFrame:
    """Return the latest version of each record of one object. Only the requested body fields are shuffled."""
    object_versions = versions.where(col("object_name") == object_name).select(
        "record_id", "created_date", "seen_at", "body"
    )
    return get_last_per_key(
        extract_body_fields(repartition_if_needed(object_versions), fields),
        ["record_id"],
        ["seen_at"],
    ).drop("seen_at")


def paginate_by_keyset(
    versions: DataFrame, cursor: datetime, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each object's records created at or after ``cursor``.

    The record id breaks ties in creation time, so no record is skipped or duplicated at a page boundary.
    """
    records = get_last_per_key(
        versions.select(*RECORD_KEY, "created_date", "seen_at"), RECORD_KEY, ["seen_at"]
    )
    filtered = records.select("object_name", "record_id", "created_date").where(
        col("created_date") >= cursor
    )
    return with_preceding(
        filtered, ["object_name"], ["created_date", "record_id"], earlier=("sum", "1")
    ).selectExpr(
        *filtered.columns,
        f"earlier div {page_size} + 1 AS page_no",
        f"int(earlier % {page_size}) + 1 AS position_in_page",
    )
