"""Test the operators against brute-force implementations, using synthetic rows with nulls and one hot key."""

import random
import re
import statistics
from collections import Counter

import pytest

from tallyhouse.operators import aggregates, cleaning, graph, joins, ordered, sizing
from tallyhouse.operators.learning import area_under_roc
from tallyhouse.operators.patterns import match_patterns
from tallyhouse.operators.profile import profile_tables
from tests.support import make_df, group_rows, sort_rows, collect_rows, settings

# Disable AQE partition coalescing so that small inputs cross partition boundaries like large ones do.
MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_rows(count: int = 300) -> list[tuple]:
    """Generate ``(key, position, value)`` rows, about half of which have the key ``hot``."""
    rng = random.Random(7)
    keys = ["hot"] * 5 + [None, "a", "b", "c", "d"]
    return [
        (rng.choice(keys), position, rng.choice([None, *range(40)]))
        for position in range(count)
    ]


@pytest.fixture
def skewed(spark):
    return make_df(spark, "key string, position int, value int", make_skewed_rows())


def values_by_key() -> dict[str | None, list[int]]:
    groups = group_rows(make_skewed_rows(), lambda row: row[0])
    return {
        key: sorted(value for _, _, value in rows if value is not None)
        for key, rows in groups.items()
    }


def test_get_last_per_key_prefers_non_null_values(skewed):
    groups = group_rows(make_skewed_rows(), lambda row: row[0]).values()
    expected = (
        max(rows, key=lambda row: (row[2] is not None, row[2] or 0, row[1]))
        for rows in groups
    )
    assert collect_rows(
        aggregates.get_last_per_key(skewed, ["key"], ["value", "position"])
    ) == sort_rows(expected)


def test_get_two_lowest_keeps_duplicates(skewed):
    expected = ((key, *values[:2]) for key, values in values_by_key().items())
    assert collect_rows(
        aggregates.get_two_lowest(skewed, ["key"], {"value": "value"})
    ) == sort_rows(expected)


def test_concat_sorted_values_repeats_values_by_copy_count(spark):
    df = make_df(
        spark,
        "key int, text string, copies int",
        [(1, "b", 2), (1, "Z", 1), (1, None, 3), (2, None, 1)],
    )
    result_df = aggregates.concat_sorted_values(
        df, ["key"], {"texts": "text"}, copies="copies"
    )
    assert collect_rows(result_df) == [(1, "Z|b|b"), (2, None)]


def test_preceding_aggregates_span_range_partitions(spark, skewed):
    expected = []
    for rows in group_rows(make_skewed_rows(), lambda row: row[0]).values():
        for index, row in enumerate(rows):
            preceding = [value for _, _, value in rows[:index] if value is not None]
            expected.append(
                (
                    *row,
                    sum(preceding),
                    min(preceding, default=None),
                    max(preceding, default=None),
                )
            )
    with settings(spark, MANY_PARTITIONS):
        measures = {
            f"{function}_before": (function, "value")
            for function in ("sum", "min", "max")
        }
        assert collect_rows(
            ordered.with_preceding(skewed, ["key"], ["position"], **measures)
        ) == sort_rows(expected)


def test_medians_are_exact(spark, skewed):
    expected = (
        (key, len(values), statistics.median(values))
        for key, values in values_by_key().items()
    )
    with settings(spark, MANY_PARTITIONS):
        assert collect_rows(
            ordered.compute_exact_medians(skewed, ["key"], "value")
        ) == sort_rows(expected)


def test_area_under_roc_counts_ties_as_half(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(8) / 8, rng.random() < 0.4) for _ in range(120)]
    positives, negatives = (
        [score for score, outcome in rows if outcome is label]
        for label in (True, False)
    )
    expected = statistics.mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    auc_df = area_under_roc(
        make_df(spark, "score double, outcome boolean", rows), "score", "outcome"
    )
    assert collect_rows(auc_df) == [(120, pytest.approx(expected))]


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, "key string", [("a",), (None,), ("z",)])
    lookup_df = make_df(spark, "key string, label int", [("a", 1), (None, 2)])
    assert collect_rows(joins.lookup(df, lookup_df, ["key"])) == [
        (None, None),
        ("a", 1),
        ("z", None),
    ]
    assert collect_rows(joins.lookup(df, lookup_df, ["key"], nulls_match=True)) == [
        (None, 2),
        ("a", 1),
        ("z", None),
    ]


def test_left_join_children_matches_chained_left_joins(spark):
    parent_df = make_df(
        spark, "a int, b int", [(1, 1), (1, 1), (2, None), (None, 1), (3, 9)]
    )
    first_df = make_df(
        spark, "a int, x string", [(1, "p"), (1, "q"), (None, "never"), (7, "unused")]
    )
    second_df = make_df(spark, "b int, y string", [(1, "r"), (1, "s"), (None, "never")])
    expected_df = parent_df.join(first_df, "a", "left").join(second_df, "b", "left")
    assert collect_rows(
        joins.left_join_children(parent_df, (first_df, "a"), (second_df, "b"))
    ) == collect_rows(expected_df, "a", "b", "x", "y")


@pytest.fixture(params=["light", "broadcast", "shuffled"])
def any_size(request, monkeypatch):
    """Override the size thresholds so that small DataFrames exercise each join strategy."""
    if request.param != "light":
        monkeypatch.setattr(sizing, "LIGHT_BYTES_PER_CORE", 0)
        monkeypatch.setattr(joins, "MAX_LITERAL_KEYS", 1)
    if request.param == "shuffled":
        monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.usefixtures("any_size")
def test_key_set_splits_rows_without_data_loss(spark, skewed):
    keys = joins.KeySet(
        make_df(spark, "key string", [("hot",), ("hot",), (None,), ("absent",)])
    )
    assert collect_rows(keys.members(skewed)) == sort_rows(
        row for row in make_skewed_rows() if row[0] in ("hot", None)
    )
    assert collect_rows(keys.others(skewed)) == sort_rows(
        row for row in make_skewed_rows() if row[0] not in ("hot", None)
    )


@pytest.mark.usefixtures("any_size")
def test_anti_join_and_distinct_except_exclude_existing_rows(spark):
    df = make_df(
        spark,
        "a string, b int",
        [("x", 1), ("x", 2), ("x", 2), (None, 1), (None, None)],
    )
    existing_df = make_df(
        spark, "a string, b int", [("x", 1), ("x", 1), (None, None), ("y", 5)]
    )
    assert collect_rows(joins.anti_join_null_safe(df, existing_df, ["a", "b"])) == [
        (None, 1),
        ("x", 2),
        ("x", 2),
    ]
    assert collect_rows(joins.distinct_except(df, existing_df)) == [(None, 1), ("x", 2)]


def test_collect_metadata_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more numbers"):
        sizing.collect_metadata(spark.range(5), "numbers", max_rows=4)


@pytest.mark.parametrize("max_inline", [200, 0], ids=["compiled", "joined"])
def test_patterns_match_like_regular_expressions(spark, max_inline):
    texts = ["/en/shop", "/en/shop", "/fr/sh0p/cart", "a\\b", "it's", "x", "", None]
    patterns = ["/en/", "shop", "sh_p", "/%/cart", "a\\b", "'", "___", "nowhere"]
    expected = []
    for text in texts:
        regex_by_pattern = {
            p: re.escape(p).replace("_", ".").replace("%", ".*") for p in patterns
        }
        matches = [
            p
            for p, regex in regex_by_pattern.items()
            if text is not None and re.search(regex, text)
        ]
        expected += [(text, pattern) for pattern in matches or [None]]
    patterns_df = make_df(
        spark, "entry string", [(pattern,) for pattern in [*patterns, "shop", "", None]]
    )
    matched_df = match_patterns(
        make_df(spark, "url string", [(text,) for text in texts]),
        "url",
        patterns_df,
        max_inline,
    )
    assert collect_rows(matched_df) == sort_rows(expected)


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(11)
    chain = rng.sample(range(100), 60)
    edges = [*zip(chain, chain[1:]), *((250, leaf) for leaf in range(200, 250))]
    edges += [tuple(rng.sample(range(300, 380), 2)) for _ in range(50)]
    labels = {node: node for edge in edges for node in edge}
    for _ in labels:
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    edges_df = make_df(
        spark, "a int, b int", [*edges, *edges[:5], (900, 900), (901, None)]
    )
    assert dict(collect_rows(graph.connected_components(edges_df))) == labels


def test_roll_up_hierarchy_handles_deep_chains_and_cycles(spark):
    rng = random.Random(5)
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 20)},
        50: 51,
        51: 52,
        52: 50,
        53: 50,
        54: 53,
        60: None,
    }
    parents |= {
        node: rng.choice([n for n in range(100, 130) if n != node])
        for node in range(100, 130)
    }
    totals, root_and_depth = Counter(), {}
    for start in parents:
        path = [start]
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
        totals.update(dict.fromkeys(path, start + 1))
        root_and_depth[start] = (
            (path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)
        )
    nodes_df = make_df(
        spark,
        "node int, parent int, amount bigint",
        [(n, parent, n + 1) for n, parent in parents.items()],
    )
    assert collect_rows(graph.roll_up_hierarchy(nodes_df, ["amount"])) == [
        (n, *root_and_depth[n], totals[n]) for n in sorted(parents)
    ]


def test_stringify_converts_any_column_type_to_string(spark):
    typed_df = make_df(
        spark,
        "flag boolean, list array<int>, raw binary, note string",
        [(True, [1, 2], b"\xff", "")],
    )
    assert collect_rows(
        cleaning.fill_missing_strings(cleaning.stringify(typed_df))
    ) == [("True", "[1,2]", "FF", "nan")]


def test_profile_counts_rows_non_nulls_and_distinct_values(spark):
    df = make_df(
        spark,
        "`a.b` string, n int",
        [("x", None), ("X", None), ("x", None), (None, None)],
    )
    assert collect_rows(profile_tables(spark, {"t": df})) == [
        ("t", "a.b", 1, "string", 4, 3, 2),
        ("t", "n", 2, "int", 4, 0, 0),
    ]
