"""Tests for the minimal perfect hash and lossless token store round trips."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import token_store
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.queries import stored_token_ids
from tallyhouse.llm.token_store import TokenStore
from tests import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_corpus,
    make_documents_df,
    encoding_of,
    reference_token_ids,
    make_document_rows,
    generate_text,
)
from tests.support import make_df, collect_rows

TOKENIZER_NAME = "byte_bpe_50k.json"


@given(st.sets(st.integers(-(2**63), 2**63 - 1)) | st.just(range(100_000)))
@settings(deadline=None, database=None)
def test_hash_is_minimal_perfect_and_compact(keys):
    keys = np.array(list(keys), np.int64)
    perfect_hash = PerfectHash.build(keys)
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), np.arange(len(keys)))
    assert 8 * perfect_hash.bits.nbytes <= 3.5 * len(keys) + 1024


def test_documents_round_trip_in_key_order(spark, tmp_path, sample_documents):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(row["text"] for row in sample_documents),
    ]
    expected, start = [], 0
    for index, text in enumerate(texts):
        ids = np.array(reference_token_ids(TOKENIZER_NAME, text), "<u4")
        expected.append(((index - 5) * 2**50, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    rows = [{"doc_id": row[0], "text": text} for row, text in zip(expected, texts)]
    assert (
        collect_rows(stored_token_ids(spark, write_corpus(tmp_path, rows[::-1])))
        == expected
    )


def test_shards_store_raw_ids_and_lookups_detect_missing_keys(spark, tmp_path):
    texts = [generate_text(seed, seed % 9) for seed in range(300)]
    store_dir = tmp_path / "a store"
    TokenStore.write(
        make_documents_df(spark, make_document_rows(texts)),
        str(store_dir),
        encoding_of(TOKENIZER_NAME),
        shards=4,
    )
    store = TokenStore.open(str(store_dir))
    expected = [reference_token_ids(TOKENIZER_NAME, text) for text in texts]
    shards = sorted(store_dir.glob("shards/*"))
    assert len(shards) == 4
    assert np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == sum(expected, [])
    assert [store[doc_id].tolist() for doc_id in range(300)] == expected
    for missing_key in range(300, 600):
        with pytest.raises(KeyError):
            store[missing_key]
    keys_df = make_df(
        spark, "doc_id long", [(key,) for key in (None, 7, 7, 8, 250, -1)]
    )
    actual = collect_rows(store.read(keys_df), "doc_id", "ids")
    assert actual == [
        (key, np.array(expected[key], "<u4").tobytes()) for key in (7, 8, 250)
    ]
    with pytest.raises(FileExistsError):
        TokenStore.write(
            make_documents_df(spark, []), str(store_dir), encoding_of(TOKENIZER_NAME)
        )


def test_shard_writes_are_idempotent(spark, tmp_path):
    documents_df = make_documents_df(
        spark, make_document_rows(generate_text(seed, 5) for seed in range(50))
    )
    write_df = token_store._write_shards(
        documents_df, str(tmp_path), encoding_of(TOKENIZER_NAME), 3
    )
    results = []
    for _ in range(2):
        results.append(
            (
                write_df.collect(),
                {path: path.read_bytes() for path in tmp_path.glob("shards/*")},
            )
        )
    assert results[0] == results[1]


def test_write_handles_duplicate_keys_null_keys_and_column_name_collisions(
    spark, tmp_path
):
    rows = [
        {"doc_id": key, "text": text}
        for key, text in [(1, "b"), (1, "a"), (1, "a"), (None, "c"), (2, "d")]
    ]
    documents_df = make_documents_df(spark, rows, "shard", "offset", "part")
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        store = TokenStore.write(
            documents_df, str(tmp_path), encoding_of(TOKENIZER_NAME)
        )
    assert collect_rows(store.read(store.keys(spark)), "doc_id", "start") == [
        (1, 0),
        (2, 2),
    ]
    assert store[1].tolist() == reference_token_ids(TOKENIZER_NAME, "a") and (
        store.n_documents,
        store.n_tokens,
    ) == (2, 4)


def test_empty_table_produces_empty_store(spark, tmp_path):
    assert stored_token_ids(spark, write_corpus(tmp_path, [])).isEmpty()
