"""Parsing of upstream JSON documents, with strict syntax validation and permissive field types."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.naming import resolve_name_collisions, literal, quoted
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.sizing import collect_metadata, repartition_if_needed

# The schema of an object whose keys are not known in advance.
VARIANT_MAP_TYPE = "map<string, variant>"
MAX_COLUMNS = 20_000
# Distinguishes numbers quoted by this module from real strings. Unicode reserves this code point for internal use.
NUMBER_MARKER = "\ufdd0"

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_misfit')"""
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*)(?=\.\d|[eE][+-]?\d)(?:\.\d+)?(?:[eE][+-]?\d+)?"
# Captures everything up to the next number with a fraction or an exponent, and then that number.
_NEXT_FLOAT_PATTERN = rf'\G((?:[^":,\[]++|{_STRING_PATTERN}|[:,\[](?!\s*{_FLOAT_PATTERN}))*+[:,\[]\s*)({_FLOAT_PATTERN})'


def build_string_struct(names: Iterable[str] = (), /, **nested: str) -> str:
    """Build a struct DDL string with ``names`` as string fields, plus the typed fields in ``nested``."""
    fields = {**dict.fromkeys(names, "string"), **nested}
    return (
        "struct<"
        + ", ".join(f"{quoted(name)}: {dtype}" for name, dtype in fields.items())
        + ">"
    )


def parse_bodies(
    df: DataFrame, schema: str, numbers_as_written: bool = False, mark: str = ""
) -> DataFrame:
    """Parse ``body`` with ``schema`` into a ``document`` column, which is null unless the body is one JSON object.

    A field with a mismatched type becomes null without affecting other fields. Declare leaf fields as
    strings and cast them afterwards, so that quoted and unquoted numbers parse the same way. With
    ``numbers_as_written``, floats are quoted before parsing, so ``1.50`` yields ``'1.50'`` rather than
    ``'1.5'``. For values that remain JSON, pass ``NUMBER_MARKER`` as ``mark`` and remove the added quotes
    with :func:`strip_number_markers`.
    """
    # from_json is fast but can drop valid fields after a type mismatch. Reparse those bodies as variants.
    build_fallback_sql = "try_variant_get(try_parse_json(_misfit), '$.{}', '{}')".format
    document_sql = f"""CASE
        WHEN _misfit IS NULL THEN IF(complete, document, NULL)
        WHEN {build_fallback_sql("complete", "boolean")} THEN {build_fallback_sql("document", schema)} END"""
    parsed_df = try_parse_bodies(df, schema, numbers_as_written, mark)
    return parsed_df.selectExpr(
        "* EXCEPT (document, complete, _misfit)",
        f"explode(array({document_sql})) AS document",
    )


def try_parse_bodies(
    df: DataFrame, schema: str, numbers_as_written: bool = False, mark: str = ""
) -> DataFrame:
    """Add ``document``, a ``complete`` flag, and ``_misfit``, the corrupt record if it does not match ``schema``."""
    body_sql = (
        f"regexp_replace(body, r'{_NEXT_FLOAT_PATTERN}', '$1\"{mark}$2\"')"
        if numbers_as_written
        else "body"
    )
    # Spark's parsers ignore text after the first value. Wrap the body so they reach "complete" only if it is valid.
    wrapped_sql = f"""concat('{{"document":', {body_sql}, ',"complete":true}}')"""
    from_json_sql = f"from_json({wrapped_sql}, 'document {schema}, complete boolean, _misfit string', {_STRICT_JSON_OPTIONS})"
    # The generator blocks predicate pushdown, so downstream filters do not reparse the JSON.
    return df.selectExpr("*", f"inline_outer(array({from_json_sql}))")


def read_pages(
    pages_df: DataFrame,
    api: str,
    schema: str,
    numbers_as_written: bool = False,
    mark: str = "",
) -> DataFrame:
    """Parse the successful responses of one API, skipping failed, truncated and malformed pages."""
    successful_df = repartition_if_needed(
        pages_df.where(f"api = {literal(api)} AND status_code = 200"), "page_id"
    )
    return (
        parse_bodies(successful_df, schema, numbers_as_written, mark)
        .where("document IS NOT NULL")
        .drop("body")
    )


def strip_number_markers(value_sql: str) -> str:
    """Build SQL that restores the marked numbers in a value or JSON string to their original form."""
    unquoted_sql = f"""replace(regexp_replace({value_sql}, '"{NUMBER_MARKER}([^"]*)"', '$1'), '{NUMBER_MARKER}', '')"""
    return f"IF(contains({value_sql}, '{NUMBER_MARKER}'), {unquoted_sql}, {value_sql})"


def to_string_map(
    map_sql: str, objects: bool = True, capital_booleans: bool = False
) -> str:
    """Build SQL that converts a variant map to a string map, serializing arrays and objects as JSON.

    Object values are dropped if ``objects`` is false. Values are converted via JSON, because casting a
    variant is several times slower.
    """
    json_map_sql = f"transform_values({map_sql}, (key, value) -> to_json(value))"
    if not objects:
        json_map_sql = f"map_filter({json_map_sql}, (key, json) -> startswith(json, '{{') IS NOT TRUE)"
    value_sql = f"""CASE
        WHEN json = 'null' THEN NULL
        WHEN {capital_booleans} AND json IN ('true', 'false') THEN initcap(json)
        WHEN NOT startswith(json, '"') OR startswith(json, '"{NUMBER_MARKER}') THEN {strip_number_markers("json")}
        WHEN contains(json, r'\\') THEN string(parse_json(json))
        ELSE btrim(json, '"') END"""
    return f"transform_values({json_map_sql}, (key, json) -> {value_sql})"


def collect_field_names(df: DataFrame, names_sql: str) -> list[str]:
    """Collect the distinct names in the array expression ``names_sql`` across all rows, ordered by position."""
    return collect_field_names_by(df, names_sql, by="true").get(True, [])


def collect_field_names_by(
    df: DataFrame, names_sql: str, by: str
) -> dict[object, list[str]]:
    """Like :func:`collect_field_names`, but grouped by ``by``, with the group keys in ascending order."""
    exploded_df = df.selectExpr(
        f"{by} AS owner", f"posexplode_outer({names_sql}) AS (position, name)"
    )
    positions_df = aggregate(
        exploded_df.where("owner IS NOT NULL"),
        ["owner", "name"],
        position="min(position)",
    )
    sorted_names_sql = "sort_array(collect_list(struct(position, name)) FILTER (WHERE name IS NOT NULL)).name"
    grouped_df = aggregate(
        positions_df,
        ["owner"],
        names=f"slice({sorted_names_sql}, 1, {MAX_COLUMNS + 1})",
    )
    names_by_group = dict(
        zip(
            *collect_metadata(grouped_df, "tables")
            .sort_by("owner")
            .to_pydict()
            .values()
        )
    )
    if any(len(names) > MAX_COLUMNS for names in names_by_group.values()):
        raise ValueError(
            f"Found more columns than one table can have (at most {MAX_COLUMNS})."
        )
    return names_by_group


def expand_map_to_columns(
    df: DataFrame,
    map_column: str,
    keys: Sequence[str],
    rename: Callable[[str], str] = str,
) -> DataFrame:
    """Replace ``map_column`` with one column per key, placed before the remaining columns.

    Keys that ``rename`` maps to the same name are coalesced into one column.
    """
    other_columns = [name for name in df.columns if name != map_column]
    lookups_by_name: dict[str, list[str]] = {}
    for key in keys:
        lookups_by_name.setdefault(rename(key), []).append(
            f"try_element_at({map_column}, {literal(key)})"
        )
    column_exprs = (
        f"coalesce({', '.join(lookups_by_name[name])}) AS {quoted(column)}"
        for column, name in resolve_name_collisions(
            lookups_by_name, taken=other_columns
        ).items()
    )
    return df.selectExpr(*column_exprs, *map(quoted, other_columns))
