"""Tests for the subset-sum solver against brute force, and for reconstructing documents from packed sequences."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_sequences,
)
from tallyhouse.llm.queries import packed_sequences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_corpus,
    make_documents_df,
    encoding_of,
    reference_token_ids,
    make_document_rows,
    generate_text,
)
from tests.support import group_rows

TOKENIZER_NAME = "word_bpe_49k.json"


def get_sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and piece offsets are contiguous."""
    sequences = group_rows(
        sorted(pieces, key=lambda piece: piece["offset"]),
        lambda piece: piece["sequence_id"],
    )
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        assert [piece["offset"] for piece in sequence] == [
            0,
            *itertools.accumulate(piece["length"] for piece in sequence[:-1]),
        ]
    return [
        sum(piece["length"] for piece in sequences[sequence_id])
        for sequence_id in sorted(sequences)
    ]


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=5),
    st.integers(0, 100),
)
@settings(deadline=None, database=None)
def test_subset_sum_matches_brute_force_optimum(length_counts, capacity):
    sums = map(
        sum,
        itertools.product(
            *(
                range(0, length * count + 1, length)
                for length, count in length_counts.items()
            )
        ),
    )
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)
    assert selected <= Counter(length_counts)


def test_plan_fills_sequences_where_greedy_longest_first_fails():
    count = 10**9
    plan = plan_sequences(
        {11: count, 8: count, 6: 3 * count, 3: count}, capacity=20, max_slack=0
    )
    assert [(slots.length, slots.per_window, slots.position) for slots in plan] == [
        (11, 1, 0),
        (6, 1, 11),
        (3, 1, 17),
        (8, 1, 20 * count),
        (6, 2, 20 * count + 8),
    ]


def test_packs_every_token_exactly_once_with_little_padding(
    spark, tmp_path, sample_documents
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 4095,
        "a " * 4096,
        generate_text(0, 50_000),
        *(row["text"] for row in sample_documents),
    ]
    pieces = (
        packed_sequences(spark, write_corpus(tmp_path, make_document_rows(texts)))
        .toArrow()
        .to_pylist()
    )
    pieces_by_doc = group_rows(
        sorted(pieces, key=lambda piece: piece["start"]), lambda piece: piece["doc_id"]
    )
    for doc_id, text in enumerate(texts):
        token_ids = np.array(reference_token_ids(TOKENIZER_NAME, text), "<u4")
        start = 0
        for piece in pieces_by_doc[doc_id]:
            assert (piece["start"], piece["doc_tokens"]) == (
                start,
                len(token_ids),
            ) and piece["length"] > 0
            assert piece["ids_crc32"] == zlib.crc32(
                token_ids[start : start + piece["length"]]
            )
            start += piece["length"]
        assert start == len(token_ids)
    sizes = get_sequence_lengths(pieces)
    assert (
        max(sizes) <= 4096
        and min(sizes[:-1]) >= 4076
        and len(pieces) < 1.1 * len(texts)
    )


@pytest.mark.parametrize(
    ("max_slack_share", "sizes"), [(0, [16] * 10), (0.5, [10] * 16)]
)
def test_duplicate_documents_are_split_only_when_slack_exceeds_limit(
    spark, max_slack_share, sizes
):
    df = make_documents_df(
        spark,
        [{"doc_id": None, "text": "a " * 9}] * 16,
        "length",
        "piece",
        "ids",
        "position",
    )
    assert (
        get_sequence_lengths(
            pack_documents(df, encoding_of(TOKENIZER_NAME), 16, max_slack_share)
            .toArrow()
            .to_pylist()
        )
        == sizes
    )


@pytest.mark.parametrize(("words", "last_length"), [(19, 4), (20, 16)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(
    spark, words, last_length
):
    pieces_df = pack_documents(
        make_documents_df(spark, make_document_rows(["a " * words])),
        encoding_of(TOKENIZER_NAME),
        16,
    )
    sequences = (
        assemble_sequences(pieces_df, 16, pad_id=7).orderBy("sequence_id").collect()
    )
    expected_ids = (reference_token_ids(TOKENIZER_NAME, "a " * words) + [7] * 16)[
        : 16 + last_length
    ]
    assert (
        np.frombuffer(b"".join(row["ids"] for row in sequences), "<u4").tolist()
        == expected_ids
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert packed_sequences(spark, write_corpus(tmp_path, [])).isEmpty()
