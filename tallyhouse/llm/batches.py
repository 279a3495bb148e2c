"""Array helpers for tasks that process Arrow batches of text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_BYTES = 32 * 2**20


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary ``values`` and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``values`` between consecutive ``offsets``, without copying the data."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_slices(offsets: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each slice into chunks of at most ``max_length``. Return the chunk offsets and each chunk's slice index."""
    chunk_counts = -(-np.diff(offsets) // max_length)
    slice_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_indices = (
        np.arange(len(slice_indices)) - lengths_to_offsets(chunk_counts)[slice_indices]
    )
    return (
        np.append(offsets[slice_indices] + chunk_indices * max_length, offsets[-1]),
        slice_indices,
    )


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Return the words and each text's offsets into them.

    The split is lossless: concatenating the words restores the text. Splits occur before a space or line feed that is
    guaranteed not to follow other whitespace, and between an ASCII letter and a comma or period.
    """
    data, offsets = flatten_bytes(texts)

    def get_bytes_before(positions: np.ndarray, distance: int) -> np.ndarray:
        return data.take(positions - distance, mode="clip")

    space_positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    # In UTF-8, all non-ASCII whitespace has a leading byte of C2 or E1 to E3.
    may_follow_space = (
        (get_bytes_before(space_positions, 1) <= 0x20)
        | (get_bytes_before(space_positions, 2) == 0xC2)
        | (get_bytes_before(space_positions, 3) - 0xE1 <= 2)
    )
    punct_positions = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[space_positions[~may_follow_space]] = (
        is_boundary[
            punct_positions[
                (get_bytes_before(punct_positions, 1) | 0x20) - ord("a") < 26
            ]
        ]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordCache:
    """Memoizes an expensive per-word function in size-bounded Arrow arrays.

    When the cache is full, the newer half is evicted, because frequent words tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the cached values and each word's index into them, computing values for any cache misses."""
        while self._words.nbytes + self._values.nbytes > self._max_bytes and len(
            self._words
        ):
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        encoded = words.dictionary_encode()
        cache_hits = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[cache_hits.drop_null().to_numpy()] = np.flatnonzero(
            cache_hits.is_valid()
        )
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words, self._values = pa.concat_arrays([self._words, new_words]), values
        return self._values, cache_indices[encoded.indices.to_numpy()]
