"""An FM-index over one shard's words, with vectorized search for batches of phrases.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree is laid out level by level, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np

# Suffix array sampling interval; `locate` steps backward to the nearest sampled position.
SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence terminated by a unique 0 sentinel.

    Uses prefix doubling. The first pass sorts by as many symbols as fit in an int64 key. Each
    further pass doubles the prefix length and re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class _BitVector:
    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where zeros are stably partitioned before ones."""
        ones_before = self.rank(positions)
        return np.where(bits, self.zeros + ones_before, positions - ones_before)


class FmIndex:
    """A phrase search index over a sequence of positive symbols.

    The wavelet levels partition on the least significant bit first, so the Burrows-Wheeler
    transform is sorted after the last level. Descending with a symbol therefore gives its rank plus
    the number of smaller symbols, which is exactly one backward search step (LF mapping).
    """

    def __init__(self, symbols: np.ndarray):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % SAMPLE_INTERVAL == 0
        self._size = len(terminated)
        self._sampled = _BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._levels = []
        bwt = terminated[suffix_array - 1]
        for bit in range(int(terminated.max()).bit_length()):
            is_set = bwt & (1 << bit) != 0
            self._levels.append(_BitVector(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count for each phrase `symbols[end - length:end]`.

        Every symbol of a phrase must occur somewhere in the index.
        """
        bounds = np.tile([[0], [self._size]], len(ends))
        active = np.arange(len(ends))
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step) & (bounds[0, active] < bounds[1, active])
            ]
            query_symbols = symbols[ends[active] - 1 - step]
            rows = bounds[:, active]
            for bit, level in enumerate(self._levels):
                rows = level.descend(rows, query_symbols & (1 << bit))
            bounds[:, active] = rows
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position in the sequence for each of the given suffix array rows."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            sampled = self._sampled.get(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            pending, rows = pending[~sampled], rows[~sampled]
            for level in self._levels:
                rows = level.descend(rows, level.get(rows))
        return positions
