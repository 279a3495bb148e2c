"""Parse the two listing portals' saved result pages into rows. Pages with the same fetch time form one crawl."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.casts import default_if_empty_sql, safe_cast_sql
from tallyhouse.operators.cleaning import drop_blank_rows, fill_missing_strings
from tallyhouse.sources.documents import (
    NUMBER_MARKER,
    VARIANT_MAP_TYPE,
    to_string_map,
    read_pages,
    expand_map_to_columns,
    build_string_struct,
    strip_number_markers,
)

# Portal A attributes required by the listing fact. Crawls may contain additional attributes.
PORTAL_A_ATTRIBUTES = (
    "name",
    "type_identifier",
    "bedroom_name",
    "bedroom_value",
    "bathroom_value",
    "size",
    "default_price",
    "date_insert",
    "completion_status",
    "verified",
    "verified_by_owner",
    "location_tree_path",
    "share_url",
)
# Maps portal B's paid placement flags to their labels.
PLACEMENTS = {
    "is_premium_ad": "premium",
    "highlighted_ad": "highlighted",
    "featured_listing": "featured",
    "promoted": "promoted",
}
AREA_SEPARATOR = "|/|"

_ENTRY_SCHEMA = build_string_struct(
    ["type", "id"],
    meta=build_string_struct(["price_text"]),
    attributes=VARIANT_MAP_TYPE,
)
_ENGLISH_TEXT_SCHEMA = build_string_struct(["en"])
_NAME_SCHEMA = build_string_struct(name=_ENGLISH_TEXT_SCHEMA)
_ENGLISH_LIST_SCHEMA = build_string_struct(en="array<string>")
_HIT_SCHEMA = build_string_struct(
    [
        "id",
        "size",
        "price",
        "bedrooms",
        "bathrooms",
        "furnished",
        "is_verified",
        "property_reference",
    ]
    + [*PLACEMENTS, "completion_status", "active", "added", "short_url"],
    name=_ENGLISH_TEXT_SCHEMA,
    categories=build_string_struct(name=_ENGLISH_LIST_SCHEMA, slug="array<string>"),
    agent=_NAME_SCHEMA,
    agent_profile=build_string_struct(["id"]),
    neighborhoods=build_string_struct(name=_ENGLISH_LIST_SCHEMA),
    building=_NAME_SCHEMA,
    city=_NAME_SCHEMA,
    listed_by=_ENGLISH_TEXT_SCHEMA,
    _geoloc="map<string, string>",
)
PORTAL_A_PAGE_SCHEMA = build_string_struct(included=f"array<{_ENTRY_SCHEMA}>")
PORTAL_B_PAGE_SCHEMA = build_string_struct(
    results=f"array<{build_string_struct(hits=f'array<{_HIT_SCHEMA}>')}>"
)


def extract_portal_a_entries(pages_df: DataFrame) -> DataFrame:
    """Extract property entries with their ``attributes`` as a string map, keeping duplicates.

    ``price_text`` is ``'0'`` when the price is only available on request.
    """
    parsed_df = read_pages(
        pages_df,
        "portal_a",
        PORTAL_A_PAGE_SCHEMA,
        numbers_as_written=True,
        mark=NUMBER_MARKER,
    )
    return (
        parsed_df.selectExpr("fetched_at", "inline(document.included)")
        .where("type = 'property'")
        .selectExpr(
            f"{to_string_map('attributes', capital_booleans=True)} AS attributes",
            f"{strip_number_markers('id')} AS listing_nk",
            "IF(contains(lower(meta.price_text), 'ask'), '0', '1') AS price_text",
            "fetched_at AS inserted_at",
        )
    )


def extract_portal_a_listings(
    entries_df: DataFrame, extra_attributes: Sequence[str] = ()
) -> DataFrame:
    """Expand the required and extra attributes into string columns, dropping entries without a name."""
    expanded_df = expand_map_to_columns(
        entries_df,
        "attributes",
        list(dict.fromkeys([*PORTAL_A_ATTRIBUTES, *extra_attributes])),
    )
    return drop_blank_rows(fill_missing_strings(expanded_df), "name")


def extract_portal_b_listings(pages_df: DataFrame) -> DataFrame:
    """Extract search hits that have a name as string-typed rows with portal A's column names, keeping duplicates."""
    parsed_df = read_pages(
        pages_df, "portal_b", PORTAL_B_PAGE_SCHEMA, numbers_as_written=True
    )
    areas_expr = "array_compact(neighborhoods.name.en)"
    location_exprs = (
        default_if_empty_sql("city.name.en", "unknown_city"),
        f"IF(size({areas_expr}) > 0, array_join({areas_expr}, '{AREA_SEPARATOR}'), 'unspecified_area')",
        "coalesce(building.name.en, 'unknown_building')",
    )
    label_exprs = (
        f"IF({flag} = 'true', '|{label}', '')" for flag, label in PLACEMENTS.items()
    )
    column_mapping = {
        "name": "name.en",
        "listing_nk": "id",
        "reference": "property_reference",
        "category_identifier": "get(categories.name.en, 0)",
        "offering_type": "get(categories.name.en, 1)",
        "type_identifier": "get(categories.slug, 0)",
        "size": "size",
        "size_unit_identifier": "'sqft'",
        "bedroom_value": "bedrooms",
        "bathroom_value": "bathrooms",
        "furnished": "initcap(furnished)",
        "completion_status": "completion_status",
        "default_price": "price",
        "price_period_label": "'AED'",
        "location_tree_path": f"concat_ws(',', {', '.join(location_exprs)})",
        "coordinates": "to_json(transform_values(_geoloc, (axis, degrees) -> try_cast(degrees AS double)))",
        "broker_id": "agent.name.en",
        "agent_id": "coalesce(agent_profile.id, '-9999')",
        "listed_by": "coalesce(listed_by.en, 'unknown')",
        "listing_level_label": " || ".join(label_exprs),
        "verified": "initcap(is_verified)",
        "is_expired": "IF(active = 'true', 'False', 'True')",
        "date_insert": f"date_format({safe_cast_sql('added', 'instant')}, 'yyyy-MM-dd HH:mm:ss')",
        "share_url": "short_url",
        "inserted_at": "fetched_at",
    }
    hits_df = parsed_df.selectExpr(
        "fetched_at", "inline(get(document.results, 0).hits)"
    )
    listings_df = hits_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_mapping.items())
    )
    return fill_missing_strings(listings_df.where("name <> ''"))
