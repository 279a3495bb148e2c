"""Encode text as token ids with the ``tokenizers`` library.

A small set of words makes up most of a corpus. If the tokenizer never merges across word boundaries, each worker
encodes a word once and caches its ids, which produces the same output several times faster.
"""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    WordCache,
    to_binary_array,
    split_into_words,
    flatten_bytes,
    lengths_to_offsets,
)

# The dtype of token ids returned to users, regardless of the storage dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")
_ENCODE_BATCH_SIZE = 256
# If full-text and per-word encoding agree on this text, they are assumed to agree on any text.
_PROBE_TEXT = "It's one of the tests, e.g. in the U.S.\nNew  York:\n\n  über 1,234.50 (a.b), 漢字 ...\n x \n"


def get_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON definition and end-of-document token id. Serialized to executors with each task."""

    definition: str = field(repr=False)
    end_id: int
    stored_type: str

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> "Encoding":
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, "<u2" if max_id < 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null ``texts``, appending ``end_id`` to each. Return the flat ids and per-text offsets."""
        ids, offsets = _get_encoder(self).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _Encoder:
    def __init__(self, encoding: Encoding):
        self._type = np.dtype(encoding.stored_type)
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._whole)
        probe = pa.array([_PROBE_TEXT])
        self._splits_at_words = self._word_by_word(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(
            self._word_by_word(texts) if self._splits_at_words else self._whole(texts)
        )
        return data.view(self._type), offsets // self._type.itemsize

    def _whole(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            id_lists = [
                encoded.ids
                for encoded in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids = np.fromiter(chain.from_iterable(id_lists), self._type)
            chunks.append(
                to_binary_array(ids, lengths_to_offsets(list(map(len, id_lists))))
            )
        return pa.concat_arrays(chunks)

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = split_into_words(texts)
        cached_ids, indices = self._memo.look_up(words)
        data, offsets = flatten_bytes(cached_ids.take(indices))
        return to_binary_array(data, offsets[word_offsets])


@lru_cache(maxsize=1)
def _get_encoder(encoding: Encoding) -> _Encoder:
    """Return the worker process's cached encoder, single-threaded because Spark already runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(encoding)
