"""Tests that word-level encoding produces the same token IDs as the tokenizer library."""

from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tallyhouse.llm.batches import WordCache
from tallyhouse.llm.tokens import Encoding
from tests.llm.support import EDGE_CASE_TEXTS, encoding_of, reference_token_ids

FRAGMENTS = [
    *" \n\t\r.,'_aZ1é\u00a0\u0085\u1680\u2003\u2028\u3000\u0301\u200bΣİ漢😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    max_size=5,
)


def encode_to_lists(encoding: Encoding, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoding.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(texts=TEXTS | st.just(EDGE_CASE_TEXTS[1:]))
@settings(deadline=None, max_examples=500, database=None)
def test_token_ids_match_full_text_encoding(name, texts):
    assert encode_to_lists(encoding_of(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_cross_word_merges_fall_back_to_full_text_encoding(tmp_path):
    vocabulary = {"e": 0, " ": 1, "e ": 70_000}
    Tokenizer(models.BPE(vocabulary, [("e", " ")])).save(str(tmp_path / "made_up.json"))
    assert encode_to_lists(
        Encoding.from_file(tmp_path / "made_up.json", 2), ["e e"]
    ) == [[70_000, 0, 2]]


def test_word_cache_returns_correct_results_after_eviction():
    cache_misses = []

    def to_uppercase(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(to_uppercase, max_bytes=200)
    for i in [*range(30), 20]:
        cached_values, indices = cache.look_up(pa.array(["the", f"w{i}", "the"]))
        assert (
            cached_values.take(indices).to_pylist() == ["THE", f"W{i}", "THE"]
            and len(cached_values) < 20
        )
    assert cache_misses.count("the") == 1 and cache_misses.count("w20") == 2
