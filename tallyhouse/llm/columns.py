"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    transform,
)

# Whitespace that separates words: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def null_to_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"{NON_WHITESPACE}+"), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside an array lambda for every element. Binding it to a lambda variable
    avoids this.
    """
    return transform(array(value), lambda x: body(x))[0]


def array_sum(numbers: Column, data_type: str = "long") -> Column:
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)
