"""Byte-pair encoding (BPE) by dynamic programming over the last token of each prefix.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that
encoding the pair's concatenated text yields the same pair. Of the tokens ending at a given position,
exactly one is therefore compatible with the last token of the preceding prefix. An Aho-Corasick
automaton enumerates the candidates, and backtracking through the table recovers the encoding
without applying merges. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from flightbook.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    grouped,
    sizes_to_offsets,
)

_NO_MERGE_RANK = np.iinfo(np.int32).max
_PAIR_CACHE_SIZE = 1_000_003
# Each vectorized step consumes one byte per segment. Longer segments would leave batches nearly empty.
_MAX_VECTORIZED_LENGTH = 512


def _merge_history(
    piece: str, ranks: Mapping[str, int]
) -> list[tuple[int, str, str]] | None:
    """Return (next merge rank, first part, last part) for each BPE merge stage of a piece.

    Returns None if the merges cannot produce the piece, in which case no encoding contains it.
    """
    parts, history = list(piece), []
    while len(parts) > 1:
        rank, idx = min(
            (ranks.get(a + b, _NO_MERGE_RANK), idx)
            for idx, (a, b) in enumerate(pairwise(parts))
        )
        if rank == _NO_MERGE_RANK:
            return None
        history.append((rank, parts[0], parts[-1]))
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return [*history, (_NO_MERGE_RANK, piece, piece)]


class _Automaton:
    """Aho-Corasick automaton over the bytes of the vocabulary's tokens.

    `longest[state]` is the longest token that is a suffix of the input so far, or -1 if none is.
    `shorter[token]` links to the next longest matching token.
    """

    def __init__(self, tokens: Mapping[bytes, int], vocab_size: int):
        prefixes = sorted({t[:n] for t in tokens for n in range(len(t) + 1)}, key=len)
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        alphabet = sorted({prefix[-1] for prefix in prefixes[1:]})
        self.columns = np.zeros(256, np.uint8)
        self.columns[alphabet] = np.arange(1, len(alphabet) + 1)
        self.moves = np.zeros(
            (len(states), len(alphabet) + 1), np.min_scalar_type(len(states))
        )
        self.longest = np.array([tokens.get(prefix, -1) for prefix in prefixes])
        self.shorter = np.full(vocab_size, -1)

        parents = np.array([states[prefix[:-1]] for prefix in prefixes])
        edge_columns = self.columns[
            [prefix[-1] if prefix else 0 for prefix in prefixes]
        ]
        depths = np.array([len(prefix) for prefix in prefixes])
        for depth in range(1, depths.max() + 1):
            level = np.flatnonzero(depths == depth)
            # Until overwritten, the parent's transition is the one inherited from its failure link.
            failure_links = self.moves[parents[level], edge_columns[level]]
            self.moves[parents[level], edge_columns[level]] = level
            self.moves[level] = self.moves[failure_links]
            exact_matches = self.longest[level]
            suffix_matches = self.longest[failure_links]
            self.shorter[exact_matches[exact_matches >= 0]] = suffix_matches[
                exact_matches >= 0
            ]
            self.longest[level] = np.where(
                exact_matches >= 0, exact_matches, suffix_matches
            )


class PrefixTableEncoder:
    """BPE encoder equivalent to merging adjacent parts in rank order, leftmost first on ties.

    `ids` and `ranks` are keyed by piece. Out-of-vocabulary characters fall back to the `byte_ids`
    of their bytes.
    """

    def __init__(
        self, ids: Mapping[str, int], ranks: Mapping[str, int], byte_ids: Sequence[int]
    ):
        self._size = max(*ids.values(), *byte_ids) + 1
        self._byte_ids = np.array(byte_ids)
        self._lengths = np.ones(self._size, np.int64)
        self._joinable = np.zeros(2**16, bool)
        self._first_stage = np.zeros(self._size, np.int64)
        # All byte fallback tokens share stage 0 because they never merge.
        stages = [(_NO_MERGE_RANK, byte_ids[0], byte_ids[0])]
        tokens = {}
        for piece, token in ids.items():
            if history := _merge_history(piece, ranks):
                tokens[piece.encode()] = token
                self._lengths[token] = len(piece.encode())
                self._first_stage[token] = len(stages)
                stages += [
                    (rank, ids[first], ids[last]) for rank, first, last in history
                ]
        self._next_rank, self._first_part, self._last_part = np.array(stages).T.copy()
        self._joinable[[a << 8 | b for token in tokens for a, b in pairwise(token)]] = (
            True
        )
        self._automaton = _Automaton(tokens, self._size)

        merges = sorted(
            (ids[piece[:split_idx]] * self._size + ids[piece[split_idx:]], rank)
            for piece, rank in ranks.items()
            for split_idx in range(1, len(piece))
            if piece[:split_idx] in ids and piece[split_idx:] in ids
        )
        self._merge_pairs, self._merge_ranks = np.array(
            [*merges, (self._size**2, _NO_MERGE_RANK)]
        ).T.copy()
        self._verdicts: np.ndarray | None = None

    def _test_pairs(self, pairs: np.ndarray) -> np.ndarray:
        """Replay both tokens' merges and check that no cross-boundary merge takes priority."""
        compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        left = self._first_stage[pairs // self._size]
        right = self._first_stage[pairs % self._size]
        while len(pending):
            boundary_pairs = (
                self._last_part[left] * self._size + self._first_part[right]
            )
            idx = np.searchsorted(self._merge_pairs, boundary_pairs)
            cross_rank = np.where(
                self._merge_pairs[idx] == boundary_pairs,
                self._merge_ranks[idx],
                _NO_MERGE_RANK,
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            merged = (cross_rank < left_rank) & (cross_rank <= right_rank)
            compatible[pending[merged]] = False
            active = ~merged & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pending = pending[active]
            left = left[active]
            right = right[active]
        return compatible

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair re-encodes to itself. Recent results are cached."""
        if self._verdicts is None:
            self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)
        pairs = left * self._size + right
        cache_entries = self._verdicts[pairs % _PAIR_CACHE_SIZE]
        cache_misses = np.flatnonzero(cache_entries >> 1 != pairs)
        if len(cache_misses):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            new_entries = new_pairs << 1 | self._test_pairs(new_pairs)
            self._verdicts[new_pairs % _PAIR_CACHE_SIZE] = new_entries
            cache_entries[cache_misses] = new_entries[inverse]
        return cache_entries & 1 == 1

    def _fill_in_step(
        self,
        last_tokens: np.ndarray,
        columns: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        automaton = self._automaton
        states = np.zeros(len(starts), np.int64)
        bytes_read = 0
        while len(starts):
            positions = starts + bytes_read
            states = automaton.moves[states, columns[positions]]
            tokens = automaton.longest[states]
            bytes_read += 1
            while (has_candidate := tokens >= 0).any():
                positions = positions[has_candidate]
                tokens = tokens[has_candidate]
                is_valid = self._lengths[tokens] == bytes_read
                non_initial = np.flatnonzero(~is_valid)
                prev_tokens = last_tokens[
                    positions[non_initial] - self._lengths[tokens[non_initial]]
                ]
                is_valid[non_initial] = self.compatible(
                    prev_tokens, tokens[non_initial]
                )
                last_tokens[positions[is_valid]] = tokens[is_valid]
                tokens = np.where(is_valid, -1, automaton.shorter[tokens])
            active = starts + bytes_read < ends
            starts = starts[active]
            ends = ends[active]
            states = states[active]

    def _fill_alone(self, last_tokens: np.ndarray, columns: np.ndarray) -> None:
        automaton = self._automaton
        state = 0
        pair_cache = {}
        for position, column in enumerate(columns.tobytes()):
            state = automaton.moves.item(state, column)
            token = automaton.longest.item(state)
            while (
                token >= 0
                and (prev_position := position - self._lengths.item(token)) >= 0
            ):
                pair = (last_tokens.item(prev_position), token)
                if pair not in pair_cache:
                    pair_cache[pair] = self.compatible(*np.array([pair]).T).item()
                if pair_cache[pair]:
                    break
                token = automaton.shorter.item(token)
            if token >= 0:
                last_tokens[position] = token

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(segments)
        byte_values = np.frombuffer(data, np.uint8)
        starts = offsets[:-1]
        ends = offsets[1:]
        last_tokens = self._byte_ids[byte_values]
        columns = self._automaton.columns[byte_values]
        is_short = ends - starts <= _MAX_VECTORIZED_LENGTH
        self._fill_in_step(last_tokens, columns, starts[is_short], ends[is_short])
        for start, end in zip(starts[~is_short], ends[~is_short], strict=True):
            self._fill_alone(last_tokens[start:end], columns[start:end])

        is_token_end = np.zeros(len(last_tokens), bool)
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self._lengths[last_tokens[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return grouped(
            last_tokens[is_token_end].astype(np.int32),
            sizes_to_offsets(is_token_end)[offsets],
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text.

        Texts are split between bytes that are never adjacent in any piece, since no token can span
        such a boundary. Segments are deduplicated so that each is encoded only once.
        """
        data, offsets = flatten_bytes(texts)
        byte_values = np.frombuffer(data, np.uint8).astype(np.uint16)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[byte_values[:-1] << 8 | byte_values[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = unflatten_bytes(data, boundaries).dictionary_encode()
        ids = self._encode_segments(segments.dictionary).take(segments.indices)
        return grouped(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )
