"""Tests for source mix targets against iterative budget redistribution, and for weighted fair queueing."""

from collections import Counter

import pytest

from tallyhouse.llm.mixing import plan_mix
from tallyhouse.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    write_corpus,
    make_documents_df,
    generate_text,
    uses_python_udf,
    split_words,
)
from tests.support import make_df, group_rows, collect_rows, settings

WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in sizes
            if s not in capped and budget_per_weight * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, budget_per_weight * weights[source])
                for source in sizes
            }
        capped |= newly_capped


def test_sources_approximate_targets_regardless_of_partitioning(spark, tmp_path):
    sources = ["hot"] * 9 + [
        "B",
        "B",
        "a",
        "a",
        "a",
        "😀",
        "\uffff",
        "\uffff",
        None,
        None,
        None,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 5 + seed % 40) for seed in range(600)),
        generate_text(0, 3000),
    ]
    rows = [
        {"doc_id": n, "text": text, "source": sources[n % len(sources)]}
        for n, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(tmp_path, [*rows, {"doc_id": -1, "source": "void"}])
    result_df = source_mix(spark, corpus_dir)
    report = collect_by_id(result_df)
    rows_by_source = group_rows(report.values(), lambda row: row["source"])
    targets = compute_expected_targets(
        {
            source: sum(row["size"] for row in group)
            for source, group in rows_by_source.items()
        }
    )

    assert all(
        report[row["doc_id"]]["size"] == len(split_words(row["text"])) for row in rows
    )
    for source, group in rows_by_source.items():
        assert {row["source_size"] for row in group} == {
            sum(row["size"] for row in group)
        }
        assert [row["target"] for row in group] == pytest.approx(
            [targets[source]] * len(group)
        )
        assert abs(sum(row["taken"] for row in group) - targets[source]) <= 3000
        copies = {row["copies"] for row in group}
        assert max(copies) <= 2 and max(copies) - min(copies) <= 1
    assert not uses_python_udf(result_df)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_by_id(source_mix(spark, corpus_dir)) == report


def test_every_queue_prefix_follows_source_weights(spark):
    rows = [
        {"doc_id": n, "text": generate_text(n, 10), "source": "abz"[n % 3]}
        for n in range(300)
    ]
    df = make_documents_df(spark, rows)
    mix = plan_mix(
        df,
        make_df(spark, WEIGHT_SCHEMA, [("a", 2.0), ("a", 1.0), ("b", 1.0), ("z", 0.0)]),
        budget_share=0.4,
    )
    ordered_rows = collect_rows(
        mix.apply(df, "position"), "position", "source", "doc_id"
    )
    assert [position for position, *_ in ordered_rows] == list(range(0, 1200, 10))
    assert "".join(source for _, source, _ in ordered_rows) == "aaab" * 30
    assert ordered_rows != sorted(ordered_rows, key=lambda row: row[2])


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [{"doc_id": 1, "text": "a b"}] * 2 + [
        {"doc_id": 1, "text": "c"},
        {"doc_id": None, "text": "d"},
    ]
    df = make_documents_df(spark, rows, "size", "content", "position", "row", "epoch")
    mix = plan_mix(
        df, make_df(spark, WEIGHT_SCHEMA, [(None, 1.0)]), budget_share=5, max_epochs=2
    )
    mixed_df = mix.apply(df)
    assert mixed_df.columns == df.columns
    assert Counter(collect_rows(mixed_df, "text", "position")) == {
        ("a b", "clash"): 4,
        ("c", "clash"): 2,
        ("d", "clash"): 2,
    }
    assert collect_rows(mix.report(), "doc_id", "taken", "target") == [
        (None, 2, 12),
        (1, 2, 12),
        (1, 4, 12),
        (1, 4, 12),
    ]


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert source_mix(spark, write_corpus(tmp_path, [])).isEmpty()
