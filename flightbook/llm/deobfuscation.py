"""Deobfuscate words such as "1d10t", "s c u m" and "looooser".

Obfuscation is modeled as a noisy channel. Each observed character has a few candidate outputs (a
letter, a word break or a deletion), each with a cost, and a character trigram model adds the cost
of the resulting text. The Viterbi algorithm finds the lowest-cost path through this lattice.

Two consecutive unambiguous letters, or one unambiguous word break, leave the model in a single
state. The lattice therefore splits into short independent segments, and a chunk's segments are
decoded together with vectorized operations.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flightbook.llm.batches import iter_chunks, sizes_to_offsets

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}
# Characters that may be inserted between letters, and those that act as letters only within a word.
SPACERS = ".-_~*+|/\u00ad\u200b\u200c\u200d"
_INTRAWORD_CHARS = SPACERS + "!("

# Channel model costs, in nats.
_SUBSTITUTION_COST = 0.5
_LITERAL_SYMBOL_COST = 4.0
_LITERAL_SPACER_COST = 1.0
_SPACED_OUT_BREAK_COST = 1.0
_ELONGATED_LETTER_COST = 1.5
_DOUBLED_LETTER_COST = 7.0

_NOTHING, _BLANK = 0, ord(" ")
# Symbol IDs: word break, out-of-vocabulary letter, epsilon (no output), then the alphabet.
_BREAK, _OTHER, _SILENT, _SYMBOLS = 0, 1, 2, 64
_NUM_STATES = _SYMBOLS**2
_BACKOFF = 8.0
# Longer ambiguous segments are split, and each part takes its initial state from the literal text.
_MAX_SEGMENT_LENGTH = 256
_DECODE_BATCH_SIZE = 20_000

_LETTER, _LOOKALIKE, _SPACER, _INNER = 1, 2, 4, 8


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _to_lowercase_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of the lowercased, newline-padded texts."""
    padded = [f"\n\n{text}\n\n" for text in pc.utf8_lower(texts).to_pylist()]
    return _to_code_points("".join(padded)), sizes_to_offsets(
        [len(text) for text in padded]
    )


def _shift_flags(flags: np.ndarray, offset: int) -> np.ndarray:
    """Return `flags[i + offset]` for each position i. Newline padding makes wraparound harmless."""
    return np.roll(flags, -offset)


def _count_codes(
    texts: DataFrame | Sequence[str],
    encode: Callable[[pa.Array], np.ndarray],
    num_codes: int,
) -> np.ndarray:
    """Count occurrences of each code below `num_codes`, using Spark if `texts` is a DataFrame."""

    def count(arrays: Iterator[pa.Array]) -> np.ndarray:
        chunks = (chunk for array in arrays for chunk in iter_chunks(array))
        counts = (np.bincount(encode(chunk), minlength=num_codes) for chunk in chunks)
        return sum(counts, np.zeros(num_codes, np.int64))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count(batch.column(0) for batch in batches)
        yield pa.record_batch(
            {"code": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    if isinstance(texts, Sequence):
        return count(iter([pa.array(texts, pa.string())]))
    counts_df = (
        texts.mapInArrow(count_partition, "code long, uses long")
        .groupBy("code")
        .sum("uses")
    )
    codes, frequencies = (column.to_numpy() for column in counts_df.toArrow().columns)
    return np.bincount(codes, frequencies, num_codes)


class NoisyChannel:
    """A noisy channel decoder backed by a character trigram model.

    The model is trained on a list of strings or a DataFrame with a single text column.
    """

    def __init__(self, texts: DataFrame | Sequence[str]):
        is_letter = np.strings.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))
        self._traits = is_letter.astype(np.uint8)
        self._traits[_to_code_points("".join(LOOKALIKES))] |= _LOOKALIKE
        self._traits[_to_code_points(SPACERS)] |= _SPACER
        self._traits[_to_code_points(_INTRAWORD_CHARS)] |= _INNER
        self._readings = np.zeros((128, max(map(len, LOOKALIKES.values()))), np.uint32)
        for char, candidates in LOOKALIKES.items():
            self._readings[ord(char), : len(candidates)] = _to_code_points(candidates)

        letter_counts = (
            _count_codes(
                texts, lambda chunk: _to_lowercase_code_points(chunk)[0], len(is_letter)
            )
            * is_letter
        )
        frequencies = Counter(dict.fromkeys(map(ord, ascii_lowercase), math.inf))
        frequencies.update(
            {int(code): letter_counts[code] for code in np.flatnonzero(letter_counts)}
        )
        alphabet = [code for code, _ in frequencies.most_common(_SYMBOLS - _SILENT - 1)]
        self._symbols = np.where(is_letter, _OTHER, _BREAK).astype(np.uint8)
        self._symbols[alphabet] = np.arange(len(alphabet)) + _SILENT + 1

        def encode_trigrams(chunk: pa.Array) -> np.ndarray:
            symbols = self._symbols[_to_lowercase_code_points(chunk)[0]]
            return (
                self._state_after(symbols[:-2], symbols[1:-1]) * _SYMBOLS + symbols[2:]
            )

        trigram_counts = _count_codes(texts, encode_trigrams, _NUM_STATES * _SYMBOLS)
        self._surprise = self._smooth(trigram_counts.reshape((_SYMBOLS,) * 3))

    @staticmethod
    def _state_after(previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        """Encode the last two symbols as a state ID. A word break resets the context."""
        return (previous.astype(np.int64) * _SYMBOLS + current) * (current != _BREAK)

    @staticmethod
    def _smooth(trigram_counts: np.ndarray) -> np.ndarray:
        """Return the smoothed negative log probability of each symbol in each state.

        Epsilon and repeated word breaks have zero cost.
        """
        trigram_counts[_BREAK, _BREAK, _BREAK] = 0
        probs = 1 / _SYMBOLS
        for counts in (
            trigram_counts.sum(axis=(0, 1)),
            trigram_counts.sum(axis=0),
            trigram_counts,
        ):
            probs = (counts + _BACKOFF * probs) / (
                counts.sum(axis=-1, keepdims=True) + _BACKOFF
            )
        costs = -np.log(probs).reshape(_NUM_STATES, _SYMBOLS).astype(np.float32)
        costs[:, _SILENT] = costs[0, _BREAK] = 0
        return costs

    def _doubts(self, observed: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return masks for ambiguous lookalikes, spacers, gaps in spaced-out words and repeats."""
        flags = self._traits[observed]
        is_letter = flags == _LETTER
        is_word_char = (flags != 0) & (flags & _INNER == 0)
        is_isolated = (
            (flags & (_LETTER | _LOOKALIKE) != 0)
            & ~_shift_flags(is_word_char, -1)
            & ~_shift_flags(is_word_char, 1)
        )
        is_gap = (observed == _BLANK) | (flags & _SPACER != 0)
        is_gap &= _shift_flags(is_isolated, -1) & _shift_flags(is_isolated, 1)
        is_gap &= _shift_flags(is_gap, -2) | _shift_flags(is_gap, 2)

        # A run of special characters next to a letter is ambiguous up to the last letter or digit.
        positions = np.flatnonzero((flags > _LETTER) | is_gap)
        is_run_start = np.diff(positions, prepend=-2) > 1
        run_ids = np.cumsum(is_run_start) - 1
        run_starts = np.flatnonzero(is_run_start)
        follows_letter = is_letter[positions[is_run_start] - 1]
        precedes_letter = is_letter[positions[np.roll(is_run_start, -1)] + 1]
        last_word_char = np.maximum.reduceat(
            positions * is_word_char[positions], run_starts
        )
        is_ambiguous = np.zeros(len(observed), bool)
        is_ambiguous[positions] = precedes_letter[run_ids] | (
            follows_letter[run_ids] & (positions <= last_word_char[run_ids])
        )
        is_lookalike = is_ambiguous & (flags & _LOOKALIKE != 0)
        is_repeat = (is_letter | is_lookalike) & (
            observed == _shift_flags(observed, -1)
        )
        return (
            is_lookalike,
            is_ambiguous & (flags & _SPACER != 0),
            is_ambiguous & is_gap,
            is_repeat,
        )

    def _arcs(
        self,
        observed: np.ndarray,
        literals: np.ndarray,
        masks: tuple,
        positions: np.ndarray,
    ) -> tuple:
        """Return the outputs and costs of the keep, delete and substitute arcs at `positions`."""
        is_lookalike, is_spacer, is_gap, is_repeat = (mask[positions] for mask in masks)
        substitutions = self._readings[observed[positions] * is_lookalike]
        is_elongated = (observed[positions] == observed[positions - 2]) | (
            observed[positions] == observed[positions + 1]
        )
        keep_costs = np.select(
            [is_gap, is_spacer, is_lookalike],
            [_SPACED_OUT_BREAK_COST, _LITERAL_SPACER_COST, _LITERAL_SYMBOL_COST],
            0.0,
        )
        delete_costs = np.select(
            [is_gap, is_spacer, is_repeat & is_elongated, is_repeat],
            [0.0, _LITERAL_SYMBOL_COST, _ELONGATED_LETTER_COST, _DOUBLED_LETTER_COST],
            np.inf,
        )
        outputs = np.column_stack(
            [literals[positions], np.full(len(positions), _NOTHING), substitutions]
        )
        costs = np.column_stack(
            [
                keep_costs,
                delete_costs,
                np.where(substitutions, _SUBSTITUTION_COST, np.inf),
            ]
        )
        return outputs, costs

    def _viterbi(
        self,
        outputs: np.ndarray,
        costs: np.ndarray,
        starts: np.ndarray,
        states: np.ndarray,
    ) -> np.ndarray:
        """Return the output at each position along the lowest-cost path through its segment."""
        symbols = np.where(outputs == _NOTHING, _SILENT, self._symbols[outputs])
        is_segment_end = np.zeros(len(outputs), bool)
        is_segment_end[starts - 1] = True
        positions = starts
        path_costs = np.zeros(len(starts))
        active = np.arange(len(starts))
        backpointers = []
        while len(active):
            paths, arcs = np.nonzero(np.isfinite(costs[positions[active]]))
            parents = active[paths]
            positions = positions[parents]
            states = states[parents]
            emitted = symbols[positions, arcs]
            path_costs = (
                path_costs[parents]
                + costs[positions, arcs]
                + self._surprise[states, emitted]
            )
            next_states = self._state_after(states % _SYMBOLS, emitted)
            states = (
                np.where(emitted == _SILENT, states, next_states)
                * ~is_segment_end[positions]
            )
            nodes = positions * _NUM_STATES + states
            order = np.lexsort((path_costs, nodes))
            best = order[np.diff(nodes[order], prepend=-1) != 0]
            positions = positions[best]
            states = states[best]
            path_costs = path_costs[best]
            backpointers.append((positions, arcs[best], parents[best]))
            active = np.flatnonzero(~is_segment_end[positions])
            positions = positions + 1

        decoded = np.empty(len(outputs), np.uint32)
        best_paths = np.empty(0, np.int64)
        for positions, arcs, parents in reversed(backpointers):
            best_paths = np.concatenate(
                [best_paths, np.flatnonzero(is_segment_end[positions])]
            )
            decoded[positions[best_paths]] = outputs[
                positions[best_paths], arcs[best_paths]
            ]
            best_paths = parents[best_paths]
        return decoded

    def restore(self, texts: pa.Array) -> list[str]:
        """Return each text's most likely original, as lowercase words separated by single spaces."""
        observed, offsets = _to_lowercase_code_points(texts)
        symbols = self._symbols[observed]
        restored = np.where(symbols == _BREAK, np.uint32(_BLANK), observed)
        masks = self._doubts(observed)
        is_ambiguous = np.logical_or.reduce(masks)
        # An ambiguous character stays in the trigram context for two positions, or until a break.
        has_ambiguous_context = _shift_flags(is_ambiguous, -1) | (
            _shift_flags(is_ambiguous, -2) & _shift_flags(symbols != _BREAK, -1)
        )
        positions = np.flatnonzero(is_ambiguous | has_ambiguous_context)
        indices = np.arange(len(positions))
        index_in_segment = indices - np.maximum.accumulate(
            indices * ~has_ambiguous_context[positions]
        )
        is_segment_start = index_in_segment % _MAX_SEGMENT_LENGTH == 0
        segment_starts = np.flatnonzero(is_segment_start)
        splits = segment_starts[
            np.diff(segment_starts // _DECODE_BATCH_SIZE, prepend=0) != 0
        ]
        for batch_positions, is_start in zip(
            np.split(positions, splits), np.split(is_segment_start, splits), strict=True
        ):
            states = self._state_after(
                symbols[batch_positions[is_start] - 2],
                symbols[batch_positions[is_start] - 1],
            )
            arcs = self._arcs(observed, restored, masks, batch_positions)
            restored[batch_positions] = self._viterbi(
                *arcs, np.flatnonzero(is_start), states
            )

        emitted_positions = np.flatnonzero(restored != _NOTHING)
        is_space = restored[emitted_positions] == _BLANK
        output_positions = emitted_positions[~(is_space & _shift_flags(is_space, -1))]
        output_text = restored[output_positions].tobytes().decode("utf-32-le")
        output_offsets = np.searchsorted(output_positions, offsets)
        return [
            output_text[start:end].strip() for start, end in pairwise(output_offsets)
        ]
