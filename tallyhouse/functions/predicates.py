"""Filter predicates built from job arguments."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tallyhouse.functions.naming import quoted


def all_of(conditions: Iterable[Column]) -> Column:
    return _combine_conditions(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return _combine_conditions(operator.or_, list(conditions) or [lit(False)])


def one_of(column: str, values: Sequence | None) -> Column:
    """Match rows where ``column`` is in ``values``, or all rows if ``values`` is ``None``."""
    return lit(True) if values is None else col(column).isin(list(values))


def has_values(values: Mapping[str, object]) -> Column:
    """Match rows where each named column equals the given value, using null-safe equality."""
    return all_of(col(quoted(name)).eqNullSafe(value) for name, value in values.items())


def in_range(column: str, first: object = None, last: object = None) -> Column:
    """Match rows where ``column`` is between ``first`` and ``last``, inclusive. ``None`` means unbounded."""
    bounds = ((operator.ge, first), (operator.le, last))
    return all_of(
        compare(col(column), bound) for compare, bound in bounds if bound is not None
    )


def _combine_conditions(
    op: Callable[[Column, Column], Column], conditions: list[Column]
) -> Column:
    """Combine conditions into a balanced expression tree so that long lists do not overflow Spark's stack."""
    mid = len(conditions) // 2
    return (
        op(
            _combine_conditions(op, conditions[:mid]),
            _combine_conditions(op, conditions[mid:]),
        )
        if mid
        else conditions[0]
    )
