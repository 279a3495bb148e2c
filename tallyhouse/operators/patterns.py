"""Match strings against a table of wildcard patterns without a nested-loop join."""

from pyspark.sql import DataFrame

from tallyhouse.functions.naming import literal
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sizing import collect_if_small

MAX_INLINE_PATTERNS = 200
_ANCHOR_LENGTH = 4


def match_patterns(
    df: DataFrame,
    column: str,
    patterns: DataFrame,
    max_inline: int = MAX_INLINE_PATTERNS,
) -> DataFrame:
    """Return each row once per ``pattern`` found anywhere in ``column``, or with a null pattern if none match.

    ``patterns`` has one column, in which ``_`` matches one character and ``%`` matches zero or more.
    Up to ``max_inline`` patterns are inlined as SQL expressions. Larger sets use a join on substrings.
    """
    like_expr = r"concat('%', replace(pattern, '\\', '\\\\'), '%') AS _like"
    # Every match contains the pattern's longest literal substring, which is much cheaper to search for.
    literal_expr = "array_max(transform(split(pattern, '[%_]'), run -> struct(length(run), run))).run AS _run"
    patterns = (
        patterns.toDF("pattern")
        .where("pattern <> ''")
        .distinct()
        .selectExpr("pattern", like_expr, literal_expr)
    )
    inline_patterns = collect_if_small(patterns, max_inline)
    if inline_patterns is None:
        return lookup(
            df,
            _match_by_anchor(df.select(column).distinct(), column, patterns),
            [column],
        )
    match_exprs = [
        _build_match_expr(column, *row.values()) for row in inline_patterns.to_pylist()
    ] or ["''"]
    return df.selectExpr(
        "*",
        f"explode_outer(array_remove(array({', '.join(match_exprs)}), '')) AS pattern",
    )


def _build_match_expr(
    column: str, pattern: str, like_pattern: str, longest_literal: str
) -> str:
    """Build a SQL expression that returns ``pattern`` on a match and an empty string otherwise."""
    return f"IF(contains({column}, {literal(longest_literal)}) AND {column} LIKE {literal(like_pattern)}, {literal(pattern)}, '')"


def _match_by_anchor(
    values_df: DataFrame, column: str, patterns: DataFrame
) -> DataFrame:
    """Evaluate each pattern only on values containing its anchor, the suffix of its longest literal substring."""
    anchors_df = patterns.selectExpr("*", f"right(_run, {_ANCHOR_LENGTH}) AS _anchor")
    substrings_expr = f"""array_distinct(flatten(transform(sequence(0, {_ANCHOR_LENGTH}),
        width -> transform(sequence(1, length({column}) + 1), start -> substring({column}, start, width)))))"""
    candidates = values_df.selectExpr(
        column, f"explode({substrings_expr}) AS _anchor"
    ).join(anchors_df, "_anchor")
    return candidates.where(f"{column} LIKE _like").select(column, "pattern")
