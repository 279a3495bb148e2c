"""Pack documents into training sequences with the minimum bin slack heuristic.

Each document is split into full-length chunks and a remainder. Planning needs only the histogram of chunk lengths,
which has at most ``capacity`` entries regardless of corpus size. Each sequence starts with the longest remaining
chunk, and a bitset subset-sum picks the lengths that leave the least slack (Gupta and Ho, 1999; Fleszar and Hindi,
2002). The pattern is repeated while enough chunks remain. Spark then ranks the chunks of each length and maps each
rank to a position.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import to_binary_array, flatten_bytes, split_slices
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.runtime import prepare_python_workers, materialize
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE, Encoding
from tallyhouse.operators.ordered import with_preceding

SEQUENCE_LENGTH = 4096
MAX_PADDING_SHARE = 0.005


class SlotRange(NamedTuple):
    """Placement of the chunks of one ``length`` whose rank is in ``[first_rank, end_rank)``.

    ``position`` is a token offset into the concatenation of all sequences. Starting there, each sequence holds
    ``per_window`` consecutive chunks.
    """

    length: int
    first_rank: int
    end_rank: int
    per_window: int
    position: int


def pack_documents(
    documents: DataFrame,
    encoding: Encoding,
    capacity: int = SEQUENCE_LENGTH,
    max_slack_share: float = MAX_PADDING_SHARE,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per chunk.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``
    (little-endian unsigned 32-bit integers). Every token belongs to exactly one chunk, sequences are numbered from 0,
    and the chunks of a sequence are contiguous from offset 0. A remainder is kept whole unless the slack of its best
    sequence would exceed ``max_slack_share``; such remainders are concatenated and split at sequence boundaries.

    Only ``doc_id`` and ``text`` are read. A null or empty text encodes to just the EOS token. Every row is packed,
    so duplicates and null document ids are preserved. An empty input produces no chunks.
    """
    chunks_df = materialize(
        _chunk_documents(documents, encoding, capacity).withColumn(
            "piece", monotonically_increasing_id()
        )
    )
    histogram = dict(chunks_df.groupBy("length").count().collect())
    plan = plan_sequences(histogram, capacity, int(max_slack_share * capacity))
    positioned_df = chunks_df.join(
        _assign_positions(chunks_df, plan, capacity).hint("shuffle_hash"), "piece"
    )

    free_space = capacity - col("position") % capacity
    split_offsets = when(
        col("length") > free_space, array(lit(0), free_space)
    ).otherwise(array(lit(0)))
    split_offset = col("skip")
    bytes_per_id = np.dtype(encoding.stored_type).itemsize
    offset = (col("position") + split_offset) % capacity
    length = least(col("length") - split_offset, capacity - offset)
    ids = substring(
        "ids",
        (split_offset * bytes_per_id + 1).cast("int"),
        (length * bytes_per_id).cast("int"),
    )
    return positioned_df.withColumn("skip", explode(split_offsets)).select(
        "doc_id",
        (col("start") + split_offset).alias("start"),
        length.alias("length"),
        "doc_tokens",
        expr(f"(position + skip) DIV {capacity}").alias("sequence_id"),
        offset.alias("offset"),
        _widen_ids(ids, encoding.stored_type).alias("ids"),
    )


def assemble_sequences(
    chunks_df: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence, with ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    ``ids`` is padded to ``capacity`` unless the token count is a power of two. Sequences are numbered by the length
    of their longest chunk, so shuffle them before training.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_ids = rpad(
        ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[SlotRange]:
    """Build a packing plan for all chunks from a histogram of their lengths (1 to ``capacity``).

    Each pattern reduces the count of one of its lengths by more than half, to fewer chunks than fit in a sequence.
    The size of the plan is therefore bounded by ``capacity`` alone.
    """
    remaining = Counter(histogram)
    lengths = sorted(histogram)
    plan, leftovers, position = [], {}, 0
    while lengths:
        longest = lengths[-1]
        candidates = reversed(lengths[: bisect_right(lengths, capacity - longest)])
        pattern = solve_subset_sum(
            ((size, remaining[size] - (size == longest)) for size in candidates),
            capacity - longest,
        )
        pattern[longest] += 1
        if capacity - sum(size * count for size, count in pattern.items()) > max_slack:
            leftovers[longest] = remaining.pop(lengths.pop())
            continue
        n_sequences = min(remaining[size] // count for size, count in pattern.items())
        offset = 0
        for size, count in sorted(pattern.items(), reverse=True):
            first_rank = histogram[size] - remaining[size]
            plan.append(
                SlotRange(
                    size,
                    first_rank,
                    first_rank + n_sequences * count,
                    count,
                    position + offset,
                )
            )
            remaining[size] -= n_sequences * count
            offset += size * count
            if not remaining[size]:
                lengths.remove(size)
        position += n_sequences * capacity
    for size, count in leftovers.items():
        plan.append(
            SlotRange(size, histogram[size] - count, histogram[size], count, position)
        )
        position += size * count
    return plan


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> Counter[int]:
    """Choose chunk counts from ``(length, available)`` pairs to maximise the total length, up to ``target``.

    Earlier lengths are preferred. Bit ``s`` of the bitset is set if the sum ``s`` is reachable. Chunks of each length
    are added in groups of 1, 2, 4 and so on (binary splitting), which can form any count. The solution is recovered
    by backtracking through the earlier bitsets.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    steps = []
    for length, available in length_counts:
        available = min(available, target // length)
        group_size = 1
        while available:
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & target_mask
            available -= group_size
            group_size = min(2 * group_size, available)
        if reachable >> target:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _chunk_documents(
    documents: DataFrame, encoding: Encoding, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into chunks of ``capacity`` tokens; the last may be shorter."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, doc_offsets = encoding.encode(batch["text"])
            chunk_offsets, doc_indices = split_slices(doc_offsets, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": np.diff(doc_offsets)[doc_indices],
                    "ids": to_binary_array(ids, chunk_offsets),
                }
            )

    prepare_python_workers(documents.sparkSession)
    texts_df = documents.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts_df.mapInArrow(
        encode_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _assign_positions(
    chunks_df: DataFrame, plan: list[SlotRange], capacity: int
) -> DataFrame:
    """Map each chunk id (``piece``) to a ``position``. Equal-length chunks fill slots in deterministic hash order.

    The plan is broadcast because its size does not depend on the corpus size.
    """
    columns = np.array(plan, np.int64).reshape(-1, len(SlotRange._fields)).T
    slots_df = chunks_df.sparkSession.createDataFrame(
        pa.table(list(columns), names=list(SlotRange._fields))
    )
    hashed_df = chunks_df.select(
        "piece", "length", xxhash64("doc_id", "start", "doc_tokens").alias("draw")
    )
    ranked_df = with_preceding(
        hashed_df, ["length"], ["draw", "piece"], rank=("sum", "1")
    )
    matched_df = ranked_df.join(broadcast(slots_df), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    offset_sql = f"(rank - first_rank) DIV per_window * {capacity} + (rank - first_rank) % per_window * length"
    return matched_df.selectExpr("piece", f"position + {offset_sql} AS position")


def _widen_ids(ids: Column, stored_type: str) -> Column:
    """Upcast token ids to ``TOKEN_ID_DTYPE`` for output. They are stored and shuffled in the narrowest dtype."""

    @arrow_udf("binary")
    def widen(stored_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(stored_ids)
        return to_binary_array(
            data.view(stored_type).astype(TOKEN_ID_DTYPE),
            offsets // np.dtype(stored_type).itemsize,
        )

    return widen(ids)
