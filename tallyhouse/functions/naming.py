"""Normalize source system headers into column names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

# These regexes behave the same in Python and Spark.
SEPARATOR = r"[^A-Za-z0-9] *"
WORD_START = r"(?=ID)|(?<=[A-Za-z0-9_])(?=[A-Z][a-z])"
TIME_SUFFIX = r"_at_?$"


def plain_name(header: str) -> str:
    """Lowercase a header, replacing each non-alphanumeric character and any spaces after it with one ``_``."""
    return re.sub(SEPARATOR, "_", header).lower()


def snake_name(header: str) -> str:
    """Like :func:`plain_name`, but also split camel case: ``createdAt`` becomes ``created_at``."""
    return plain_name(re.sub(WORD_START, "_", header))


def plain_name_of(header: Column) -> Column:
    """Column expression equivalent of :func:`plain_name`."""
    return lower(regexp_replace(header, SEPARATOR, "_"))


def snake_name_of(header: Column) -> Column:
    """Column expression equivalent of :func:`snake_name`."""
    return plain_name_of(regexp_replace(header, WORD_START, "_"))


def to_camel_case(name: str) -> str:
    """Convert a snake_case name to camelCase."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def is_timestamp_name(name: str) -> bool:
    """Return whether a normalized column name has a timestamp suffix."""
    return re.search(TIME_SUFFIX, name) is not None


def resolve_name_collisions(
    names: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Return a mapping from unique column names to the original ``names``.

    Spark column names are case-insensitive, so ``_`` is appended until a name is unique ignoring case.
    """
    used_names = {name.lower() for name in taken}
    resolved_names = {}
    for name in names:
        candidate = name or "_"
        while candidate.lower() in used_names:
            candidate += "_"
        used_names.add(candidate.lower())
        resolved_names[candidate] = name
    return resolved_names


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def string_array_sql(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"
