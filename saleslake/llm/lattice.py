"""Subword segmentation lattices for a fixed vocabulary, and the forward-backward algorithm over them."""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from saleslake.llm.arrays import (
    LookupTable,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_starts,
)
from saleslake.llm.vocabulary import PieceVocabulary
from saleslake.llm.words import code_points, utf8_bytes

CODE_POINT_BITS = 21
# Piece id for any single out-of-vocabulary character.
OTHER_CHARACTER = 0
NONE = -1


class PieceTrie:
    """A trie of the SentencePiece ``pieces`` that can occur in a lowercase word with a leading space."""

    def __init__(self, model: bytes):
        word_pattern = regex.compile(r" ?[\p{L}\p{M}]*")
        valid_pieces = [
            piece
            for piece in PieceVocabulary(model).ids
            if word_pattern.fullmatch(piece) and piece == piece.lower()
        ]
        self.pieces = ["�", *valid_pieces]
        prefixes = sorted(
            {
                piece[:length]
                for piece in valid_pieces
                for length in range(len(piece) + 1)
            }
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        transitions = {
            node_ids[prefix[:-1]] << CODE_POINT_BITS | ord(prefix[-1]): node_ids[prefix]
            for prefix in prefixes[1:]
        }
        self._child = LookupTable(transitions, NONE)
        # Add a trailing sentinel so that indexing with NONE (-1) returns NONE.
        self._piece_at = np.full(len(prefixes) + 1, NONE)
        self._piece_at[[node_ids[piece] for piece in valid_pieces]] = np.arange(
            1, len(self.pieces)
        )

    def matches(
        self, characters: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of every piece that begins at one of ``starts``, shortest first."""
        results = []
        nodes = np.zeros(len(starts), np.int64)
        while len(starts):
            length = len(results) + 1
            nodes = self._child[
                nodes << CODE_POINT_BITS | characters.take(starts + (length - 1))
            ].astype(np.int64)
            pieces = self._piece_at.take(nodes)
            if length == 1:
                pieces = np.maximum(pieces, OTHER_CHARACTER)
            matched_idx = np.flatnonzero(pieces != NONE)
            active_idx = np.flatnonzero(nodes != NONE)
            results.append(
                (
                    starts.take(matched_idx),
                    np.full(len(matched_idx), length),
                    pieces.take(matched_idx),
                )
            )
            starts = starts.take(active_idx)
            nodes = nodes.take(active_idx)
        return tuple(map(np.concatenate, zip(*results)))


@lru_cache(maxsize=2)
def piece_trie(model: bytes) -> PieceTrie:
    """Return the trie for a serialized SentencePiece model, cached per Python process."""
    return PieceTrie(model)


class Lattice:
    """A segmentation lattice for a batch of words, with a node per character boundary and an edge per matching piece.

    ``edge_pieces`` and ``edge_words`` hold each edge's piece id and word index. Methods take edge log-probabilities.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        # Terminate each word with a newline: no piece can cross it, and it serves as the word's final node.
        lines = pc.binary_join_element_wise(" ", words, "\n", "")
        characters = code_points(utf8_bytes(lines)[0])
        sizes = pc.utf8_length(lines).to_numpy()
        self._places = len(characters)
        self._firsts = lengths_to_offsets(sizes)[:-1]
        self._lasts = lengths_to_offsets(sizes)[1:] - 1
        starts, lengths, pieces = trie.matches(
            characters, concat_ranges(self._firsts, sizes - 1)
        )

        # Edges with the same length and in-word offset share no nodes, so they form one vectorized step.
        offsets = (
            concat_ranges(0, sizes).astype(np.min_scalar_type(sizes.max())).take(starts)
        )
        order = np.argsort(offsets, kind="stable")
        self._starts = starts.take(order)
        lengths = lengths.take(order)
        self.edge_pieces = pieces.take(order)
        self._ends, self.edge_words = self._starts + lengths, lengths_to_parent_indices(
            sizes
        ).take(self._starts)
        self._steps = np.append(
            run_starts(lengths << 32 | offsets.take(order)), len(order)
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all segmentations, for each column of ``log_probs``."""
        return self._forward(log_probs)[self._lasts]

    def edge_shares(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability given its word, using the forward-backward algorithm."""
        forward = self._forward(log_probs)
        backward = self._sweep(
            log_probs, self._lasts, self._ends, self._starts, self._steps[::-1]
        )
        log_joint = forward[self._starts] + log_probs + backward[self._ends]
        return np.exp(log_joint - forward[self._lasts][self.edge_words])

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(
            log_probs, self._firsts, self._starts, self._ends, self._steps
        )

    def _sweep(
        self,
        log_probs: np.ndarray,
        start_nodes: np.ndarray,
        src: np.ndarray,
        dst: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Return, for each node, the log of the total probability of all paths to it from its word's start node."""
        node_log_probs = np.full((self._places, *log_probs.shape[1:]), -np.inf)
        node_log_probs[start_nodes] = 0
        for bounds in pairwise(steps):
            step = slice(min(bounds), max(bounds))
            incoming = node_log_probs.take(src[step], axis=0) + log_probs[step]
            node_log_probs[dst[step]] = np.logaddexp(
                node_log_probs.take(dst[step], axis=0), incoming
            )
        return node_log_probs
