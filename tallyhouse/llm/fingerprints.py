"""A homomorphic multiset hash of a text's paragraphs, using only Spark SQL functions.

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of those vectors modulo a power
of two (Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997). Paragraph order is therefore
ignored, multiplicity matters, and a paragraph can be inserted or deleted without reading the rest of the text.

A paragraph's vector has two parts. The *digest* lanes change completely with any edit, so they determine
equality. The *sketch* lanes hold its hashed shingles (Weinberger et al., "Feature Hashing for Large Scale Multitask
Learning", 2009), so :func:`tanimoto_similarity` weights paragraphs by length and still matches partly rewritten ones.
The hash detects accidental differences; it is not designed to resist deliberately constructed collisions.

A paragraph is a non-empty line. Null and empty texts have the zero fingerprint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import array_sum, let, words
from tallyhouse.operators.joins import union_by_name

DIGEST_LANES = 32
SKETCH_LANES = 128
LANES = DIGEST_LANES + SKETCH_LANES
LANE_BITS = 32
# Maximum shingle length. A shingle is a word plus the words preceding it in the same paragraph.
SHINGLE_WORDS = 3
_HEX_DIGITS_PER_LANE = LANE_BITS // 4


def with_fingerprint(documents: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``. Duplicate rows are preserved."""
    return documents.withColumn("fingerprint", compute_fingerprint(col("text")))


def merge_fingerprints(fingerprints: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate rows into one combined ``fingerprint`` per key, such as a source or a shard.

    Matching results mean two copies of a corpus contain the same paragraphs, regardless of row order or boundaries.
    Null keys form their own group, null fingerprints are ignored and duplicate rows are counted each time. Map-side
    partial aggregation keeps large groups cheap, and sums use decimals to avoid overflow at any row count.
    """
    lane_totals = (
        F.sum(col("fingerprint")[lane].cast("decimal(20)")) for lane in range(LANES)
    )
    sums = transform(
        array(*lane_totals),
        lambda total: _signed_residue(
            coalesce(total % 2**LANE_BITS, lit(0)).cast("long")
        ),
    )
    return fingerprints.groupBy(*keys).agg(sums.alias("fingerprint"))


def apply_edits(
    fingerprints: DataFrame, edits: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Incrementally update each key's ``fingerprint`` with its ``edits``, without reading the full texts.

    An edit holds the ``inserted`` and ``deleted`` paragraphs as two nullable text columns. Edits may arrive in any
    order, and a key without a fingerprint starts from the empty text.
    """
    delta = delete(compute_fingerprint(col("inserted")), col("deleted")).alias(
        "fingerprint"
    )
    terms = [fingerprints.select(*keys, "fingerprint"), edits.select(*keys, delta)]
    return merge_fingerprints(union_by_name(terms), keys)


def compute_fingerprint(text: Column) -> Column:
    """Compute the fingerprint of ``text`` as an array of ``LANES`` signed residues."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    return let(
        paragraphs, lambda bound: concat(_digest_sums(bound), _sketch_sums(bound))
    )


def add_paragraphs(vector: Column, text: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of ``text`` at any position."""
    return add_fingerprints(vector, compute_fingerprint(text))


def delete(vector: Column, text: Column) -> Column:
    """Return the fingerprint after removing one occurrence of each paragraph of ``text``."""
    return zip_with(
        vector, compute_fingerprint(text), lambda a, b: _signed_residue(a - b)
    )


def add_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of both texts' paragraphs combined."""
    return zip_with(left, right, lambda a, b: _signed_residue(a + b))


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Compute the Tanimoto coefficient of two fingerprints' sketches, from 0 to 1.

    This estimates the Jaccard similarity of the texts' shingles to within about ``1 / sqrt(SKETCH_LANES)``. A digest
    mismatch counts as one extra differing shingle, so only equal fingerprints score 1.
    """
    sketches = [
        F.slice(vector, DIGEST_LANES + 1, SKETCH_LANES).cast("array<double>")
        for vector in (left, right)
    ]
    dot_product = array_sum(zip_with(*sketches, lambda a, b: a * b), "double")
    squared_distance = array_sum(
        zip_with(*sketches, lambda a, b: (a - b) * (a - b)), "double"
    ) + (left != right).cast("int")

    def compute_coefficient(sums: Column) -> Column:
        return when(sums["apart"] == 0, 1.0).otherwise(
            sums["shared"] / (sums["shared"] + sums["apart"])
        )

    return let(
        struct(
            greatest(dot_product, lit(0.0)).alias("shared"),
            squared_distance.alias("apart"),
        ),
        compute_coefficient,
    )


def to_hex(vector: Column) -> Column:
    """Encode a fingerprint as a fixed-length hex string for storage or grouping."""
    hex_lanes = transform(
        vector,
        lambda lane: lpad(
            F.hex(lane.bitwiseAND(2**LANE_BITS - 1)), _HEX_DIGITS_PER_LANE, "0"
        ),
    )
    return lower(array_join(hex_lanes, ""))


def from_hex(hex_string: Column) -> Column:
    lanes = regexp_extract_all(hex_string, lit("." * _HEX_DIGITS_PER_LANE), 0)
    return transform(
        lanes, lambda lane: _signed_residue(conv(lane, 16, 10).cast("long"))
    )


def _digest_sums(paragraphs: Column) -> Column:
    def add_digest(sums: Column, digest: Column) -> Column:
        return transform(
            sums,
            lambda acc, lane: acc + shiftright(xxhash64(lane, digest), 64 - LANE_BITS),
        )

    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))
    zero = array_repeat(lit(0).cast("long"), DIGEST_LANES).cast("array<long>")
    return aggregate(
        digests, zero, add_digest, lambda sums: transform(sums, _signed_residue)
    )


def _sketch_sums(paragraphs: Column) -> Column:
    """Compute each sketch lane as the shingle count of its first hash bucket minus that of its second.

    Buckets are encoded as odd numbers and sorted together with the even numbers, which act as boundary markers. The
    marker positions then give the counts, avoiding a pass over the lanes for every shingle.
    """
    num_buckets = 2 * SKETCH_LANES

    def hash_shingles(tokens: Column) -> Column:
        def get_bucket(_: Column, index: Column) -> Column:
            shingle = (get(tokens, index - offset) for offset in range(SHINGLE_WORDS))
            return 2 * pmod(xxhash64(*shingle), lit(num_buckets)).cast("int") + 1

        return transform(tokens, get_bucket)

    def even_sequence(stop: int) -> Column:
        return sequence(lit(0), lit(stop), lit(2))

    def compute_lanes(boundaries: Column) -> Column:
        return transform(
            even_sequence(num_buckets - 2),
            lambda i: (2 * boundaries[i + 1] - boundaries[i] - boundaries[i + 2]).cast(
                "long"
            ),
        )

    sorted_values = sort_array(
        concat(
            flatten(transform(transform(paragraphs, words), hash_shingles)),
            even_sequence(2 * num_buckets),
        )
    )
    return let(
        array_compact(
            transform(sorted_values, lambda value, index: when(value % 2 == 0, index))
        ),
        compute_lanes,
    )


def _signed_residue(lane: Column) -> Column:
    """Return the residue modulo ``2 ** LANE_BITS`` that is nearest to zero."""
    return shiftright(shiftleft(lane, 64 - LANE_BITS), 64 - LANE_BITS)
