"""Vectorized forward-backward algorithm over all segmentations of words into pieces of a fixed vocabulary."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import flatten_bytes, split_slices

# Longer runs of letters are split into several words, so that word probabilities do not underflow a double.
MAX_WORD_BYTES = 40
# Maximum batch size, measured as words times languages.
_MAX_CELLS = 2**16


class Lattice:
    """Segmentation lattice backed by a trie of byte pieces, which must include every single byte.

    Input strings are split into runs of letters, each lowercased and prefixed with a space before segmentation.
    """

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        # Breadth-first numbering also sorts the nodes by (parent, last byte).
        node_ids = {
            prefix: node_id
            for node_id, prefix in enumerate(
                sorted(prefixes, key=lambda p: (len(p), p))
            )
        }
        self._arcs = np.array(
            [
                node_ids[prefix[:-1]] * 256 + prefix[-1] if prefix else -1
                for prefix in node_ids
            ]
        )
        self._piece_at = np.full(len(node_ids), -1)
        self._piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def log_likelihoods(
        self, strings: pa.Array, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return the log of the total probability of all segmentations, per string and ``probabilities`` column."""
        totals = np.zeros((len(strings), probabilities.shape[1]))
        for string_indices, word_bytes, lengths in _words(
            strings, max(_MAX_CELLS // probabilities.shape[1], 1)
        ):
            forward = _forward_pass(
                self._edges(word_bytes, lengths), word_bytes.shape, probabilities
            )
            np.add.at(
                totals,
                string_indices,
                np.log(forward[lengths, np.arange(len(lengths))]),
            )
        return totals

    def expected_counts(
        self, strings: pa.Array, weights: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, with ``weights`` as the string frequencies."""
        counts = np.zeros_like(probabilities)
        for string_indices, word_bytes, lengths in _words(strings, _MAX_CELLS):
            edges = list(self._edges(word_bytes, lengths))
            word_ends = (lengths, np.arange(len(lengths)))
            forward = _forward_pass(edges, word_bytes.shape, probabilities)
            backward = np.zeros_like(forward)
            backward[word_ends] = weights[string_indices] / forward[word_ends]
            for start, end, word_indices, piece_ids in reversed(edges):
                suffix_scores = probabilities[piece_ids] * backward[end, word_indices]
                backward[start, word_indices] += suffix_scores
                np.add.at(
                    counts, piece_ids, forward[start, word_indices] * suffix_scores
                )
        return counts

    def _edges(
        self, word_bytes: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield the piece matches of each span as ``(start, end, word_indices, piece_ids)``, by ascending start."""
        for start in range(len(word_bytes)):
            word_indices = np.flatnonzero(lengths > start)
            node_ids = np.zeros(len(word_indices), np.int64)
            end = start
            while len(word_indices):
                arcs = node_ids * 256 + word_bytes[end, word_indices]
                node_ids = np.searchsorted(self._arcs, arcs, "right") - 1
                end = end + 1
                has_arc = self._arcs[node_ids] == arcs
                piece_ids = np.where(has_arc, self._piece_at[node_ids], -1)
                yield start, end, word_indices[piece_ids >= 0], piece_ids[
                    piece_ids >= 0
                ]
                can_extend = has_arc & (lengths[word_indices] > end)
                word_indices = word_indices[can_extend]
                node_ids = node_ids[can_extend]


def _forward_pass(
    edges, shape: tuple[int, int], probabilities: np.ndarray
) -> np.ndarray:
    """Compute the probability of every word prefix, indexed by prefix length and word."""
    forward = np.zeros((shape[0] + 1, shape[1], *probabilities.shape[1:]))
    forward[0] = 1
    for start, end, word_indices, piece_ids in edges:
        forward[end, word_indices] += forward[start].take(
            word_indices, axis=0
        ) * probabilities.take(piece_ids, axis=0)
    return forward


def _words(
    strings: pa.Array, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of similar-length words as (source string indices, bytes with a column per word, lengths)."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(strings), r"[^\pL\pM]+")
    is_word = pc.not_equal(tokens.flatten(), "")
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(" ", tokens.flatten().filter(is_word), "")
    )
    offsets, token_indices = split_slices(offsets, MAX_WORD_BYTES)
    string_indices = (
        pc.list_parent_indices(tokens).filter(is_word).to_numpy()[token_indices]
    )
    lengths = np.diff(offsets)
    length_order = np.argsort(lengths, kind="stable")
    for batch_start in range(0, len(length_order), batch_size):
        batch_indices = length_order[batch_start : batch_start + batch_size]
        byte_indices = (
            np.arange(lengths[batch_indices[-1]])[:, None] + offsets[batch_indices]
        )
        yield string_indices[batch_indices], data.take(
            byte_indices, mode="clip"
        ), lengths[batch_indices]
