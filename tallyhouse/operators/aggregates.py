"""Grouped aggregations that use map-side reduction to limit shuffle size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.functions.naming import quoted


def aggregate(frame: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return frame.groupBy(*keys).agg(
        *(expr(f"{sql} AS {quoted(name)}") for name, sql in measures.items())
    )


def get_last_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by the ``order_by`` expressions with nulls first."""
    payload = ", ".join(quoted(name) for name in frame.columns if name not in keys)
    last_rows = aggregate(
        frame, keys, _row=f"max_by(struct({payload}), struct({', '.join(order_by)}))"
    )
    return last_rows.select(*keys, "_row.*")


def concat_sorted_values(
    frame: DataFrame,
    keys: Sequence[str],
    exprs: Mapping[str, str],
    copies: str = "1",
    separator: str = "|",
) -> DataFrame:
    """Concatenate the non-null values of each of ``exprs`` per key in code-point order, keeping duplicates.

    Each row counts ``copies`` times. Values are counted first and expanded last, so a group's aggregation
    state is no larger than its result. Groups without values return null.
    """
    unpivoted = frame.selectExpr(
        *keys,
        f"{copies} AS _copies",
        f"posexplode(array({', '.join(exprs.values())})) AS (_field, _text)",
    )
    value_counts = aggregate(
        unpivoted, [*keys, "_field", "_text"], _copies="CAST(sum(_copies) AS int)"
    )
    repeat_sql = f"repeat(_text || '{separator}', _copies - 1) || _text"
    concat_sql = f"listagg({repeat_sql}, '{separator}') WITHIN GROUP (ORDER BY _text)"
    return aggregate(
        value_counts,
        keys,
        **{
            name: f"{concat_sql} FILTER (WHERE _field = {i})"
            for i, name in enumerate(exprs)
        },
    )


def get_two_lowest(
    frame: DataFrame, keys: Sequence[str], exprs: Mapping[str, str], copies: str = "1"
) -> DataFrame:
    """Return the two lowest non-null values of each of ``exprs`` per key, keeping duplicates.

    The output columns are ``lowest_<name>`` and ``second_<name>``. Each row counts ``copies`` times.
    Spark applies the rank limit before the shuffle, so each task sends at most two rows per key and expression.
    """
    unpivoted = frame.selectExpr(
        *keys,
        f"{copies} AS _copies",
        f"posexplode(array({', '.join(exprs.values())})) AS (_field, _number)",
    ).where("_number IS NOT NULL")
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_field").orderBy("_number")
    )
    measures = {}
    for index, name in enumerate(exprs):
        measures[f"lowest_{name}"] = f"min(_number) FILTER (WHERE _field = {index})"
        measures[f"second_{name}"] = (
            f"min(_number) FILTER (WHERE _field = {index} AND _place + _copies > 2)"
        )
    return aggregate(
        unpivoted.withColumn("_place", row_number).where("_place <= 2"),
        keys,
        **measures,
    )
