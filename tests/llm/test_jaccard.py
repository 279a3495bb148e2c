"""Tests for the DivideSkip search and the Jaccard join against a brute-force all-pairs comparison."""

import itertools
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jaccard
from tallyhouse.llm.divide_skip import InvertedIndex, Record
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.queries import near_duplicate_groups
from tests import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_corpus,
    make_documents_df,
    make_document_rows,
    generate_text,
    split_words,
)
from tests.support import collect_rows

KEY_SETS = st.sets(st.integers(0, 9), min_size=1)


def shingles_of(text: str | None, width: int = 5) -> frozenset:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold_pct: int
) -> list[tuple[int, int, int, int]]:
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    overlaps = (
        (left_id, right_id, len(a & b), len(a) + len(b))
        for (left_id, a), (right_id, b) in pairs
        if not a.isdisjoint(b)
    )
    return [
        (left_id, right_id, n, size_sum - n)
        for left_id, right_id, n, size_sum in overlaps
        if 100 * n >= threshold_pct * (size_sum - n)
    ]


def brute_force_components(
    shingle_sets: list[frozenset], threshold_pct: int
) -> list[tuple[int, int, int]]:
    parent = list(range(len(shingle_sets)))

    def find_root(node: int) -> int:
        return node if parent[node] == node else find_root(parent[node])

    for left_id, right_id, *_ in brute_force_similar_pairs(shingle_sets, threshold_pct):
        min_root, max_root = sorted((find_root(left_id), find_root(right_id)))
        parent[max_root] = min_root
    return [
        (doc_id, len(shingles), find_root(doc_id))
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate synthetic texts, each derived from an earlier one by replacing, deleting or inserting a few words."""
    rng = random.Random(seed)
    variants = [generate_text(seed, 80).split()]
    while len(variants) < count:
        words = list(rng.choice(variants))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words))
            words[start : start + rng.randrange(3)] = rng.choices(
                ["the", "of", "and"], k=rng.randrange(3)
            )
        variants.append(words)
    return [" ".join(words) for words in variants]


@given(
    st.lists(st.tuples(KEY_SETS, st.integers(0, 3), st.integers(0, 8)), min_size=2),
    st.integers(1, 100),
)
@settings(deadline=None, max_examples=300, database=None)
def test_divide_skip_returns_one_match_per_higher_rank_with_similar_records(
    record_specs, threshold_pct
):
    def get_weights(keys):
        return [1 + key % 3 for key in keys]

    query, *records = (
        Record(
            node,
            rank,
            sum(get_weights(keys)) + unshared_count,
            list(keys),
            get_weights(keys),
        )
        for node, (keys, unshared_count, rank) in enumerate(record_specs)
    )
    overlaps = {
        record.node: sum(get_weights(set(record.lists) & set(query.lists)))
        for record in records
    }
    similar = [
        r
        for r in records
        if 100 * overlaps[r.node]
        >= threshold_pct * (r.size + query.size - overlaps[r.node])
    ]
    matches = list(InvertedIndex(records, threshold_pct).matches(query))
    assert [record.rank for record, _ in matches] == sorted(
        {record.rank for record in similar if record.rank > query.rank}
    )
    assert all(
        record in similar and overlap == overlaps[record.node]
        for record, overlap in matches
    )


def test_near_duplicate_groups_match_brute_force(
    spark, tmp_path, sample_documents, monkeypatch
):
    monkeypatch.setattr(jaccard, "ENTRIES_PER_BLOCK", 1500)
    long_text = generate_text(1, 60_000)
    passage = generate_text(2, 104, line_words=200)
    borderline = [" ".join(passage.split()[:length]) for length in (104, 79, 60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "FOUR words\nonly  here",
        "É",
        "é",
        long_text,
        f"{long_text} more",
        *borderline,
    ]
    texts += [
        *generate_near_duplicates(3, 400),
        *(
            f"{generate_text(4, 80)} {generate_text(seed, seed % 25)}"
            for seed in range(100, 160)
        ),
    ]
    texts += [row["text"] for row in sample_documents[:500]]
    groups_df = near_duplicate_groups(
        spark, write_corpus(tmp_path, make_document_rows(texts))
    )
    assert collect_rows(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(list(map(shingles_of, texts)), 75)


def test_links_include_every_similar_pair_of_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "ENTRIES_PER_BLOCK", 200)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(12))) for _ in range(300)]
    shingle_sets = [shingles_of(text, 2) for text in texts]
    representatives = {shingle_sets.index(shingles) for shingles in shingle_sets}
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        links = collect_rows(
            JaccardJoin(
                make_documents_df(spark, make_document_rows(texts)), percent=60, width=2
            ).links()
        )
    assert links == [
        link
        for link in brute_force_similar_pairs(shingle_sets, 60)
        if representatives >= set(link[:2])
    ]


def test_deduplication_keeps_one_document_per_group(spark):
    first = generate_text(0, 100)
    second = generate_text(1, 100)
    input_rows = [
        (3, first),
        (3, first),
        (4, f"{first} x"),
        (None, first),
        *[(None, second)] * 2,
        (5, ""),
        (6, ""),
    ]
    df = make_documents_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in input_rows],
        "row",
        "content",
        "size",
    )
    deduplicated_df = JaccardJoin(df).deduplicated()
    assert deduplicated_df.columns == df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (None, second),
        (3, first),
        (5, ""),
        (6, ""),
    ]


def test_empty_input_returns_no_groups(spark, tmp_path):
    assert near_duplicate_groups(spark, write_corpus(tmp_path, [])).isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        JaccardJoin(make_documents_df(spark, []), percent=0)
