"""Build word shingle sets and count how many shingles each set shares with the other sets in the corpus."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    find_run_offsets,
)
from tallyhouse.llm.perfect_hash import hash_keys
from tallyhouse.llm.runtime import get_shuffle_partitions

# Sentinel code for a posting whose shingle is already known to be shared.
_KNOWN_SHARED = 0
# Sentinel owner for a posting that exists only so that other batches can match its shingle.
_NO_OWNER = 0


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each non-null text's distinct ``width``-word shingles, lowercasing A-Z.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    encoded = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]

    multipliers = hash_keys(np.arange(width), 0) | 1
    n_windows = max(len(word_hashes) - width + 1, 0)
    shingle_hashes = sum(
        word_hashes[i : i + n_windows] * multipliers[i] for i in range(width)
    )
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            shingle_sets.append(sorted_hashes[find_run_offsets(sorted_hashes)[:-1]])
        else:
            shingle_sets.append(
                np.cumsum(word_hashes[start:end] * multipliers[: end - start])[-1:]
            )
    return [shingles.view(np.int64) for shingles in shingle_sets]


def hash_shingle_sets(shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the two 64-bit halves of each set's 128-bit hash. The first half is the ``set_key``."""
    halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
    )
    return halves[0::2].copy(), halves[1::2].copy()


def count_shared_shingles(texts_df: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """Return ``n_shared`` per ``set_key``: an upper bound on the number of shingles it shares with other sets.

    Sets with a count of zero are omitted. This is the only shuffle of all shingles, so it is kept small: each
    shingle is sent as a 32-bit code to one of ``n_buckets`` buckets, packed into one row per batch and bucket.
    Hash collisions can only increase a count.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _postings(build_shingle_sets(batch["text"], width), n_buckets)

    def count_bucket(postings: pa.Table) -> pa.Table:
        owners, counts = _count_shared(postings)
        order = np.argsort(owners % n_buckets)
        owner_buckets = (owners % n_buckets)[order]
        offsets = find_run_offsets(owner_buckets)
        packed = {
            "owners": to_binary_array(owners[order], offsets),
            "counts": to_binary_array(counts[order], offsets),
        }
        return pa.table({"home": owner_buckets[offsets[:-1]], **packed})

    def sum_counts(partial_counts: pa.Table) -> pa.Table:
        owners, owner_indices = np.unique(
            _unpack_column(partial_counts, "owners", np.int64), return_inverse=True
        )
        totals = np.bincount(
            owner_indices, _unpack_column(partial_counts, "counts", np.int32)
        )
        return pa.table({"set_key": owners, "n_shared": totals.astype(np.int64)})

    postings_df = texts_df.select("text").mapInArrow(
        emit_postings, "bucket long, owners binary, runs binary, codes binary"
    )
    bucket_counts = postings_df.repartition(
        get_shuffle_partitions(texts_df), "bucket"
    ).groupBy("bucket")
    bucket_counts = bucket_counts.applyInArrow(
        count_bucket, "home long, owners binary, counts binary"
    )
    return bucket_counts.groupBy("home").applyInArrow(
        sum_counts, "set_key long, n_shared long"
    )


def _postings(shingle_sets: list[np.ndarray], n_buckets: int) -> pa.RecordBatch:
    """Pack a batch's shingle ``codes`` into one row per bucket, with ``owners`` run-length encoded by ``runs``.

    Identical sets within the batch are deduplicated. A shingle shared by several sets in the batch is also emitted
    once, and each of those sets gets a ``_KNOWN_SHARED`` posting in the bucket of its set key. This limits skew:
    however common a shingle is, its bucket receives one posting per batch.
    """
    set_keys, first_indices = np.unique(
        hash_shingle_sets(shingle_sets)[0], return_index=True
    )
    shingles = np.concatenate([shingle_sets[i] for i in first_indices])
    owners = np.repeat(set_keys, [len(shingle_sets[i]) for i in first_indices])
    sorted_shingles = np.sort(shingles)
    shared = np.unique(sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]])
    is_shared = pc.is_in(shingles, pa.array(shared)).to_numpy(zero_copy_only=False)

    bucket_ids = (
        np.concatenate([np.where(is_shared, owners, shingles >> 32), shared >> 32])
        % n_buckets
    )
    codes = np.concatenate(
        [np.where(is_shared, _KNOWN_SHARED, shingles), shared]
    ).astype(np.uint32)
    owners = np.concatenate([owners, np.full(len(shared), _NO_OWNER)])
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable")
    bucket_ids = bucket_ids[order]
    owners = owners[order]
    run_offsets = find_run_offsets(bucket_ids, owners)
    bucket_offsets = find_run_offsets(bucket_ids)
    bucket_run_offsets = np.searchsorted(run_offsets, bucket_offsets)
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_offsets[:-1]],
            "owners": to_binary_array(owners[run_offsets[:-1]], bucket_run_offsets),
            "runs": to_binary_array(
                np.diff(run_offsets).astype(np.int32), bucket_run_offsets
            ),
            "codes": to_binary_array(codes[order], bucket_offsets),
        }
    )


def _count_shared(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the owners in one bucket that share codes with another owner, and the number each one shares."""
    codes = _unpack_column(postings, "codes", np.uint32)
    run_lengths = _unpack_column(postings, "runs", np.int32)
    owners, owner_indices = np.unique(
        _unpack_column(postings, "owners", np.int64), return_inverse=True
    )
    pairs = np.sort(
        codes.astype(np.uint64) << 32
        | np.repeat(owner_indices.astype(np.uint32), run_lengths)
    )
    sorted_codes = (pairs >> 32).astype(np.uint32)
    shared_codes = sorted_codes[1:][
        (sorted_codes[1:] == sorted_codes[:-1]) & (pairs[1:] != pairs[:-1])
    ]
    is_shared = pc.is_in(codes, pa.array(shared_codes)).to_numpy(
        zero_copy_only=False
    ) | (codes == _KNOWN_SHARED)
    # Duplicate sets in different batches repeat a run, so take the maximum to avoid double counting.
    counts = np.zeros(len(owners), np.int32)
    np.maximum.at(
        counts,
        owner_indices,
        np.add.reduceat(
            is_shared, lengths_to_offsets(run_lengths)[:-1], dtype=np.int32
        ),
    )
    return owners[counts > 0], counts[counts > 0]


def _unpack_column(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return flatten_bytes(table[column].combine_chunks())[0].view(dtype)
